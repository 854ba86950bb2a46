"""The operators of this subpackage applied to the tables of a folder."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import quality, secrets, toxicity
from wordloom.llm.decontaminate import find_test_items
from wordloom.llm.filter_audit import audit_filters
from wordloom.llm.jaccard_join import similar_documents
from wordloom.llm.merkle_manifest import proof_digest, prove_rows, record_digest
from wordloom.llm.mixing import mix_sources
from wordloom.llm.order_minhash import add_fingerprint, as_text, likeness, with_next
from wordloom.llm.repeated_passages import remove_repeated_passages
from wordloom.llm.token_counts import count_tokens
from wordloom.llm.warc import archive_and_read_back
from wordloom.plans.tables import load_table


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose three-word shingle sets overlap by 90 %, as components."""
    return similar_documents(load_table(spark, folder, "documents"), words=3, percent=90)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_test_items(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def mix_sources_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all documents in which the sources weigh 1, 2, 3, 1, 2, ..."""
    return mix_sources(load_table(spark, folder, "documents"), weights=(1, 2, 3))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(load_table(spark, folder, "documents"), vocabulary)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version whose last
    quarter comes from the next document, and how alike they are."""
    texts = load_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts, "doc_id", ["text", "own"], lambda rows: add_fingerprint(rows, F.col("text"), "own"))
    n = F.length("text")
    changed = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", 1, n - changed), F.substring("next_text", 1, changed))
    both = add_fingerprint(
        paired.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "own", "next_own"),
        F.col("edited"), "changed")
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("own").alias("fingerprint"),
        as_text("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"),
        likeness("own", "next_own").alias("near_next"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC records and read back from the archives."""
    return archive_and_read_back(load_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")


def _fold(count: int) -> Column:
    """A document's fold, by which labels are kept for learning or testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def _judged(scored: DataFrame, held_out: Column, *more: str) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), *more)


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    documents, held_out = load_table(spark, folder, "documents"), _fold(4) == 2
    model = toxicity.train(documents, load_table(spark, folder, "labels").filter(~held_out))
    return _judged(toxicity.score_toxicity(documents, model), held_out, "offending")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    documents, held_out = load_table(spark, folder, "documents"), _fold(5) == 0
    model = quality.train(documents, load_table(spark, folder, "labels").filter(~held_out))
    return _judged(quality.score_quality(documents, model), held_out)


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every string in the documents that may be a credential, judged by a
    forest trained on the starter findings; the string itself is masked."""
    dictionary = secrets.dictionary_words()
    model = secrets.train(secrets.starter_findings(spark), dictionary)
    found = secrets.find_secrets(load_table(spark, folder, "documents"), model, dictionary, path_col="source")
    return found.select("doc_id", "piece", F.length("candidate").alias("length"),
                        F.sha2("candidate", 256).alias("candidate_sha256"), "score", "secret")


def audit_text_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return audit_filters(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))


def remove_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words or more that
    an earlier document holds."""
    return remove_repeated_passages(load_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document checked against a manifest of hash trees per language; a
    third of the documents is received with its capitals lost."""
    fields = lambda text: record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    original = fields(F.col("text"))
    rows = load_table(spark, folder, "documents").select(
        "doc_id", "lang", original.alias("recorded"),
        F.when(_fold(3) == 0, fields(lower)).otherwise(original).alias("received"))
    return prove_rows(rows, "lang", "doc_id", "recorded", "received").select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
