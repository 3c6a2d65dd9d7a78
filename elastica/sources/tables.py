"""Read the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from elastica.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the declared schema of ``name``.

    The declared schema makes the read independent of what a file happens to
    contain, and lets Parquet push filters and prune columns.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
