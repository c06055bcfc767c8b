"""Named jobs. Each job takes ``(spark, tables_dir)`` (plus keyword parameters),
reads the tables it needs from ``tables_dir`` and returns a DataFrame.

Some modules also hold reference SQL for DuckDB (``*_SQL`` constants) that states
what a job returns over the same tables; the tests compare the two.
"""
