"""Loading the input tables of the jobs from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ngram_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw n-gram lines as a single ``value`` column."""
    return load_table(spark, folder, "ngram_lines").select(F.col("line").alias("value"))
