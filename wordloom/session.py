"""Session settings and shared-storage helpers.

The jobs rely on adaptive query execution (runtime broadcast conversion,
partition coalescing and skew-join splitting) rather than on hand-tuned
partition counts, so the recommended settings are collected here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "wordloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate tables and checkpoints.

    It is ``spark.checkpoint.dir`` when the cluster sets it.  Otherwise the
    session's warehouse location (``spark.sql.warehouse.dir``, shared
    storage on a cluster) is used and also registered as the checkpoint
    folder, so ``DataFrame.checkpoint`` writes to the same place.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/wordloom-work"
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/wordloom-{name}-{uuid.uuid4().hex[:12]}"


def save_intermediate(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a fresh folder under the shared folder and
    read it back: later stages start from columnar files with known sizes,
    and a lost executor costs no recomputation.  The folder is removed when
    the application ends."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``save_intermediate`` for a table that only the ``with`` block reads: its
    folder is removed at the end of the block, so it takes up no disk during
    later steps.  Save what is derived from it before the block ends."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    remove_at_exit(spark, path)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Let the file system delete ``path``, made by this run, when the
    application ends."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
