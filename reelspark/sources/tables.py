"""Readers for the stored raw tables and the classifier CSV format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SPECIMEN_COLUMNS = ["sepal_length", "sepal_width", "petal_length", "petal_width", "species"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_header_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV with a header line; types inferred from the data unless a schema is given.

    Inference costs one extra pass over the file; production jobs that know the layout should
    pass ``schema``. Empty fields read as null.
    """
    reader = spark.read.option("header", True).option("nullValue", "").option("emptyValue", None)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)
