"""Named analyses over concrete tables.

Every public function here takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
and returns a DataFrame.  Reference SQL for an analysis, where one can state the result, is
a module-level constant named after what it computes; it runs in DuckDB over the same
tables registered as views under their own names.
"""
