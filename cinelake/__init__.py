"""cinelake: movie catalog and rating analytics on Apache Spark.

The package ingests raw movie and rating drops, enriches movies through a cached,
paced lookup service, maintains warehouse tables (upserts, foreign keys, cascading
deletes, surrogate keys) and answers analytical questions by movie, genre,
director, rater and time, all as Spark DataFrame jobs.

Layout:

- ``functions``: column expressions (title parsing, genre lists, times, lookup decoding).
- ``sources``: readers and writers (drops, stored tables, lookup service, warehouse snapshots, JDBC).
- ``operators``: DataFrame-to-DataFrame building blocks (validation, joins, loads, ids, sketches).
- ``plans``: the named jobs; each takes ``(spark, tables_dir)`` and returns a DataFrame.
- ``streaming``: Structured Streaming versions of the ingest and maintenance jobs.
"""

__version__ = "0.1.0"
