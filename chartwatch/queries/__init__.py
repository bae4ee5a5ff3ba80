"""Built-in queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write or stream use a new temporary directory and read their output back. Where a
result can be expressed in plain SQL, a DuckDB equivalent follows the query and tests compare the two.
"""
