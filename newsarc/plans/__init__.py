"""The analyses.  Each module pairs lazy ``DataFrame`` functions with ``*_job``
functions that read their inputs from a tables folder, and states what each result
holds as DuckDB SQL (``*_SQL`` constants) used by the tests as an independent check.
"""
