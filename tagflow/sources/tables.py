"""Read the input tables of a folder under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``name`` from ``tables_dir``; known tables use their declared schema (no inference)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))
