"""newsarc: Spark-native analyses of a multilingual news archive.

The package is organised the way a Spark job is:

* ``sources``   - readers for the archive, its lookups and the dataset listing, and the sinks.
* ``functions`` - ``Column -> Column`` building blocks (date readings, byline names,
  publisher suffixes, term patterns, ratios).
* ``operators`` - reusable ``DataFrame -> DataFrame`` steps (lexicon normalisation,
  size-checked lookup joins, top-k per group, term tagging, glossary segmentation,
  near-duplicate detection).
* ``plans``     - the analyses themselves; each has a pure ``DataFrame`` form and a
  ``*_job(spark, tables_dir)`` form that reads the tables from a folder.
* ``streaming`` - Structured Streaming versions of the incremental analyses.

Every analysis is lazy and returns a ``DataFrame``; nothing creates a session or
changes the caller's session settings.
"""

__version__ = "0.1.0"
