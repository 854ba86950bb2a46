"""Input parallelism for row-wise heavy stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it yields fewer partitions
    than twice the session's default parallelism.

    Spark cuts a small file into a split for each slot, but only a split with the
    start of a row group has rows; few tasks would then parse every line alone.
    Large inputs already arrive in many splits and pass through unchanged, so no shuffle
    is added at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < 2 * slots:
        return df.repartition(2 * slots)
    return df
