"""Prepare a document table for training a language model.

``STAGES`` run one after another; each reads what its predecessor kept, as
Parquet.  Every stage takes (spark, docs, folder), where ``folder`` holds the
tables ``labels`` and ``benchmark`` besides ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import quality, secrets
from wordloom.llm.decontaminate import find_test_items
from wordloom.llm.jaccard_join import similar_documents
from wordloom.llm.mixing import mix_sources
from wordloom.plans.tables import load_table
from wordloom.session import save_intermediate

LEAST_QUALITY = 0.3


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not among ``ids``."""
    dropped = ids.select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labels, rejects;
    texts without words go too."""
    model = quality.train(docs, load_table(spark, folder, "labels"))
    scored = quality.score_quality(docs, model, keep=docs.columns, name="_quality")
    return scored.filter(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents keep the one with the lowest id."""
    found = similar_documents(docs, words=5, percent=80)
    return _without(docs, found.filter("component_id < doc_id"))


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or all
    of a shorter one."""
    found = find_test_items(docs, load_table(spark, folder, "benchmark"))
    return _without(docs, found.filter("n_hit > 0"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    dictionary = secrets.dictionary_words()
    model = secrets.train(secrets.starter_findings(spark), dictionary)
    findings = secrets.find_secrets(docs, model, dictionary, path_col="source")
    return secrets.redact(docs, findings).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add how often each document goes into the training mix (``copies``), with the
    sizes behind it, and leave out those that don't.  A column whose name the
    documents have already gets ``mix_`` before it."""
    added = [F.col(c).alias(f"mix_{c}" if c in docs.columns else c)
             for c in ("size", "source_size", "target", "copies", "taken")]
    mixed = (mix_sources(docs, weights=(1, 2, 3)).filter("copies > 0")
             .select(F.col("doc_id").alias("_id"), *added).dropDuplicates(["_id"]))
    return docs.join(mixed, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", drop_near_copies),
    ("benchmark items", drop_test_items),
    ("secrets", redact_secrets),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save_intermediate(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
