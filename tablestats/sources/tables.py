"""Reading Parquet tables and building literal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A small literal table, with a full schema or only column names.

    With names only, Spark infers the types (Python floats become double, ints bigint).
    """
    return spark.createDataFrame(list(rows), schema)
