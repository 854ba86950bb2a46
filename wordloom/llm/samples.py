"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    most: int) -> DataFrame:
    """(text, label, weight) of at most ``most`` documents labelled 0 or 1.

    Half of them may be of each kind, chosen by a hash of the id; the weight
    restores the shares that the kinds have among all labels.  Rows without
    an id or label are left out."""
    known = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).dropDuplicates(["_id"]))
    count = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    parts = []
    for kind in (0, 1):
        room = max(most // 2, most - count.get(1 - kind, 0))
        weight = max(1.0, count.get(kind, 0) / room)
        parts.append(known.filter(F.col("label") == kind).orderBy(F.xxhash64("_id"), "_id").limit(room)
                     .withColumn("weight", F.lit(weight)))
    # At most ``most`` small rows, so they can be sent everywhere.
    chosen = F.broadcast(parts[0].union(parts[1]))
    texts = documents.select(F.col(id_col).alias("_document"), F.col(text_col).alias("text"))
    return texts.join(chosen, F.col("_document") == F.col("_id")).select("text", "label", "weight")
