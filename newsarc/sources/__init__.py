"""Readers and writers: the archive, lookups, listing, CSV and archive sinks."""
