"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The data directory is treated as read-only: queries that write use copies of the stored result
tables in a new working directory. Each module's ``<module>_sql`` counterpart defines equivalent
DuckDB queries that the tests use as a reference.
"""
