"""Built-in queries on the warehouse tables. Each takes a SparkSession and the data directory.

Queries that write data also take ``output``, which defaults to a new folder under
``spark.checkpoint.dir``. The ``sql`` folder contains DuckDB reference SQL for the exact
(non-approximate) queries.
"""
