"""Built-in queries: functions that take a session and an extract folder and return a DataFrame.

Queries that depend on the run timestamp take ``settings``. Queries that write take an
``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

``sql/`` holds DuckDB reference implementations of most queries, which the tests compare against.
"""
