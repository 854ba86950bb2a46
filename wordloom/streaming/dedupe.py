"""Dropping reviews delivered again under the same id, in a stream.

Of each id the first arrival stays.  It may come late: a row that arrived earlier can
be read in a later micro-batch.  The stream therefore keeps, per id, the place of the
first arrival known so far, and writes it again whenever an earlier one turns up.
Readers take the earliest place of each id, so the result does not depend on how the
rows fell into micro-batches.

The state holds places, not texts; Spark keeps it in its state store, so it
survives restarts with the query's checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def track_first_arrivals(stream: DataFrame, id_col: str, order: Sequence[str], path: str, checkpoint: str,
                         **trigger) -> StreamingQuery:
    """Start to write the first arrival of each id to ``path``.

    ``order`` are the columns that order the arrivals; together they name one row.
    ``trigger`` is passed on to the writer.  A batch that is run again overwrites
    its own part, so a restart repeats nothing."""
    first = (stream.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
             .agg(F.min(F.struct(*order)).alias("first")))

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (first.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def drop_redelivered(rows: DataFrame, id_col: str, order: Sequence[str], path: str) -> DataFrame:
    """The rows that are the first arrival of their id, by what
    ``track_first_arrivals`` has written to ``path`` so far; rows without an id all stay."""
    without_id = rows.filter(F.col(id_col).isNull())
    try:
        places = rows.sparkSession.read.parquet(path)
    except AnalysisException as err:  # nothing with an id has arrived yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return without_id
        raise
    firsts = places.groupBy("id").agg(F.min("first").alias("first"))
    same = (F.col(id_col) == F.col("id")) & F.struct(*order).eqNullSafe(F.col("first"))
    return rows.join(firsts, same, "left_semi").unionByName(without_id)
