"""Built-in queries over a directory of Parquet extracts: ``query(spark, data_dir)``.

Queries that write tables also accept ``base``, the lake's root directory. If it is omitted, they
create a new lake in the session's shared scratch directory.

Each ``<NAME>_SQL`` constant is the DuckDB reference SQL for the query of that name. Read it first
as a concise specification; the tests validate the Spark implementation against it.
"""
