"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

The tables are listed in :mod:`linkset.sources.tables`. Queries that write files or persist state
use a new subdirectory of the session's checkpoint directory. Each ``*_SQL`` constant is the DuckDB
reference implementation of the query above it, and the tests compare their results.
"""
