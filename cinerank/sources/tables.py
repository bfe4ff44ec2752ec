"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank import schemas


def read_input(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Only ``columns`` are selected when given, so the parquet scan reads just those
    columns (column pruning reaches ``ReadSchema``).
    """
    schema = schemas.INPUT_TABLES[name]
    df = spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if columns:
        df = df.select(*columns)
    return df
