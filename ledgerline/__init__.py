"""ledgerline: change capture and table history for keyed tables on Apache Spark.

Given a series of full extracts of a keyed table, ledgerline works out which
rows were inserted, updated and deleted, applies those changes to a versioned
table stored as plain Parquet, tags each version, and answers questions about
the past: the table as of a tag or version, the change feed between versions,
version and file history, and data-quality gates before a load.

Layout:

- ``functions``  column-level helpers (row comparison, ranks, text rules)
- ``sources``    readers for extracts, raw delimited files and schedules
- ``operators``  pure DataFrame -> DataFrame change operators (diff, merge, ...)
- ``table``      the versioned table (change log, journal, tags, time travel)
- ``plans``      the named jobs built from the pieces above
- ``streaming``  Structured Streaming front ends for arriving files and events
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
