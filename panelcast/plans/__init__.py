"""Named queries over a directory of retail tables. Each takes ``(spark, data_dir)``.

Queries that write tables use a temporary directory scoped to the application, or ``output_dir``
if they accept one. The ``*_sql`` modules hold equivalent DuckDB reference queries that the tests
compare results against.
"""
