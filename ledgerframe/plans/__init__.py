"""Jobs over a folder of Parquet tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` and returns its result. Jobs whose result
is a new table version write it under the session's work folder and return the
written copy. Where a job's result can be stated in SQL, the module defines it
as a constant ending in ``_SQL`` for DuckDB over the same tables.
"""
