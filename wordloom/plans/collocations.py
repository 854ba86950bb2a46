"""The collocation job and its stages as queries over a table folder.

Every function ``name(spark, folder)`` reads the parquet tables of
``folder`` (``ngram_lines``, ``stop_words``) and returns the DataFrame of
one stage of the job, so each stage can be inspected on its own.
``run_collocation_job`` is the production entry point: it reads n-gram text
or SequenceFile input, quarantines rejected lines, writes the result as
collocation text lines and fails on any error.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import collocations as C
from wordloom.operators import ngrams as G
from wordloom.operators import word_usage as U
from wordloom.plans.tables import load_table, ngram_lines
from wordloom.session import build_session, new_run_dir, save_intermediate
from wordloom.sources import ngram_io, stages

# Thresholds used when a stage query needs some.
DEFAULT_MIN_NPMI = 0.5
DEFAULT_MIN_REL_NPMI = 0.0001
RESCORE_MIN_NPMI = 0.6
RESCORE_MIN_REL_NPMI = 0.0002
# Word whose partners ``collocates_of_word`` lists by default: the Hebrew
# word for "government".
DEFAULT_LOOKUP_WORD = "ממשלה"


def _stop_words(spark, folder):
    return load_table(spark, folder, "stop_words")


def _counts(spark, folder, lang=G.DEFAULT_LANG):
    return C.materialize(C.count_lines(ngram_lines(spark, folder), _stop_words(spark, folder),
                                       lang))


def _scored(spark, folder, lang=G.DEFAULT_LANG):
    return C.score_counts(_counts(spark, folder, lang))


# --- parsing -------------------------------------------------------------

def parse_ngram_lines(spark: SparkSession, folder: str) -> DataFrame:
    return G.parse_ngram_lines(ngram_lines(spark, folder))


def ngram_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines with reasons, written to a quarantine table under the
    shared folder and read back."""
    path = new_run_dir(spark, "ngram-rejects")
    G.ngram_line_rejects(ngram_lines(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def split_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    return G.split_bigrams(G.parse_ngram_lines(ngram_lines(spark, folder)))


def year_to_decade(spark: SparkSession, folder: str) -> DataFrame:
    return G.year_decades(ngram_lines(spark, folder))


def remove_stop_words(spark: SparkSession, folder: str, lang: str = G.DEFAULT_LANG) -> DataFrame:
    return G.remove_stop_words(G.counted_bigrams(ngram_lines(spark, folder)),
                               _stop_words(spark, folder), lang)


# --- counting ------------------------------------------------------------

def bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _counts(spark, folder)


def positional_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return G.positional_word_counts(_counts(spark, folder))


def decade_totals(spark: SparkSession, folder: str) -> DataFrame:
    return G.decade_totals(_counts(spark, folder))


def approx_distinct_pairs_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    pairs = G.remove_stop_words(G.counted_bigrams(ngram_lines(spark, folder)),
                                _stop_words(spark, folder))
    return C.approx_distinct_pairs_per_decade(pairs)


# --- scoring -------------------------------------------------------------

def _attached(spark, folder):
    counts = _counts(spark, folder)
    return C.attach_word_counts(counts, G.positional_word_counts(counts)), counts


def attach_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _attached(spark, folder)[0]


def attach_decade_totals(spark: SparkSession, folder: str) -> DataFrame:
    pairs, counts = _attached(spark, folder)
    return C.attach_decade_totals(pairs, G.decade_totals(counts))


def keep_scorable_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return C.keep_scorable_pairs(attach_decade_totals(spark, folder))


def npmi_scores(spark: SparkSession, folder: str) -> DataFrame:
    return C.npmi_scores(keep_scorable_pairs(spark, folder))


def decade_npmi_sums(spark: SparkSession, folder: str) -> DataFrame:
    return C.decade_npmi_sums(npmi_scores(spark, folder))


def attach_npmi_sums(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("decade", "w1", "w2", "npmi", "npmi_sum")


SCORE_COLUMNS = ("decade", "w1", "w2", "c12", "c1", "c2", "npmi", "rel_npmi")


def relative_npmi(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select(*SCORE_COLUMNS)


def drop_perfect_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return C.drop_perfect_pairs(relative_npmi(spark, folder))


def decade_overview(spark: SparkSession, folder: str) -> DataFrame:
    return C.decade_overview(_counts(spark, folder))


def npmi_quantiles_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    return C.npmi_quantiles_per_decade(npmi_scores(spark, folder))


# --- selection -----------------------------------------------------------

def top_pairs_per_decade(spark: SparkSession, folder: str, k: int = C.DEFAULT_K) -> DataFrame:
    top = C.top_pairs_per_decade(drop_perfect_pairs(spark, folder), k)
    return top.select("decade", "w1", "w2", "npmi", "rel_npmi", F.col("rank").cast("int"))


def top_scores_per_decade(spark: SparkSession, folder: str,
                          k: int = C.DEFAULT_SCORE_K) -> DataFrame:
    top = C.top_scores_per_decade(relative_npmi(spark, folder), k)
    return top.select(*SCORE_COLUMNS, F.col("rank").cast("int"))


def filter_by_thresholds(spark: SparkSession, folder: str,
                         min_npmi: float = DEFAULT_MIN_NPMI,
                         min_rel_npmi: float = DEFAULT_MIN_REL_NPMI) -> DataFrame:
    kept = C.filter_by_thresholds(relative_npmi(spark, folder), min_npmi, min_rel_npmi)
    return kept.select("decade", "w1", "w2", "npmi", "rel_npmi")


def sort_collocations(spark: SparkSession, folder: str) -> DataFrame:
    return C.sort_collocations(top_pairs_per_decade(spark, folder)).select(
        "position", "decade", "w1", "w2", "npmi", "rank")


def collocates_of_word(spark: SparkSession, folder: str,
                       word: str = DEFAULT_LOOKUP_WORD) -> DataFrame:
    return C.collocates_of_word(relative_npmi(spark, folder), word)


def collocation_persistence(spark: SparkSession, folder: str) -> DataFrame:
    return C.collocation_persistence(top_pairs_per_decade(spark, folder))


def extract_collocations(spark: SparkSession, folder: str,
                         min_npmi: float = DEFAULT_MIN_NPMI,
                         min_rel_npmi: float = DEFAULT_MIN_REL_NPMI) -> DataFrame:
    return C.extract_collocations(ngram_lines(spark, folder), _stop_words(spark, folder),
                                  min_npmi, min_rel_npmi)


def extract_collocations_by_score_rank(spark: SparkSession, folder: str,
                                       min_npmi: float = DEFAULT_MIN_NPMI,
                                       min_rel_npmi: float = DEFAULT_MIN_REL_NPMI) -> DataFrame:
    return C.extract_collocations(ngram_lines(spark, folder), _stop_words(spark, folder),
                                  min_npmi, min_rel_npmi, ranking="scores")


def write_collocations_text(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations written as text under the shared folder and read
    back with their line positions."""
    path = new_run_dir(spark, "collocations")
    ngram_io.write_collocations_text(extract_collocations(spark, folder), path)
    return ngram_io.read_collocations_text(spark, path)


def extract_collocations_with_default_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest pairs when the user brings no stop-word list."""
    return C.extract_collocations(ngram_lines(spark, folder), G.default_stop_words(spark),
                                  DEFAULT_MIN_NPMI, DEFAULT_MIN_REL_NPMI)


# --- word usage ------------------------------------------------------------

def decade_vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    return U.decade_vocabulary_growth(positional_word_counts(spark, folder))


def word_usage_shift_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    return U.word_usage_shift(npmi_scores(spark, folder))


def top_collocations_per_word_family(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    counts = _counts(spark, folder)
    return U.top_collocations_per_family(counts, G.positional_word_counts(counts), G.decade_totals(counts),
                                         load_table(spark, folder, "word_families"), k)


# --- saved stages ----------------------------------------------------------

STAGE_TABLES = ("pair_counts", "decade_totals", "decade_sums", "scores")


def save_stages(spark: SparkSession, lines: DataFrame, stop_words: DataFrame, root: str,
                lang: str = G.DEFAULT_LANG) -> str:
    """Count and score once and publish the four stage tables, split by
    decade, as a new version of ``root``.  The counts are saved before the words
    are counted and joined to them, and every later stage is computed from a
    written table, so the raw lines are scanned once."""
    version = stages.new_version()
    counts = C.materialize(C.count_lines(lines, stop_words, lang))
    word_counts = G.positional_word_counts(counts)
    totals = G.decade_totals(counts)
    pairs = C.attach_decade_totals(C.attach_word_counts(counts, word_counts), totals)
    pairs.write.partitionBy("decade").parquet(f"{root}/{version}/pair_counts")
    saved = spark.read.parquet(f"{root}/{version}/pair_counts")
    saved_totals = saved.groupBy("decade").agg(F.sum("c12").alias("n"))
    saved_totals.write.partitionBy("decade").parquet(f"{root}/{version}/decade_totals")
    scores = C.npmi_scores(C.keep_scorable_pairs(saved))
    sums = C.decade_npmi_sums(scores)
    sums.write.partitionBy("decade").parquet(f"{root}/{version}/decade_sums")
    saved_sums = spark.read.parquet(f"{root}/{version}/decade_sums")
    rel = C.relative_npmi(C.attach_npmi_sums(scores, saved_sums))
    rel.select(*SCORE_COLUMNS).write.partitionBy("decade").parquet(f"{root}/{version}/scores")
    stages.write_version(spark, root, {}, meta={"version": version, "lang": lang},
                         version=version)
    return version


def load_scores(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """The saved scores table with its columns in stage order."""
    scores = stages.read_table(spark, root, "scores", version)
    return scores.select(F.col("decade").cast("int"), *SCORE_COLUMNS[1:])


def persist_ngram_stages(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "stages")
    save_stages(spark, ngram_lines(spark, folder), _stop_words(spark, folder), root)
    return load_scores(spark, root)


def rescore_saved_stages(spark: SparkSession, root: str, min_npmi: float, min_rel_npmi: float,
                         k: int | None = None, ranking: str = "pairs") -> DataFrame:
    """Collocations from the newest saved stages and new thresholds; the raw
    lines are not read."""
    return C.select_collocations(load_scores(spark, root), min_npmi, min_rel_npmi, k, ranking)


def rescore_collocations_from_saved_stages(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "stages")
    save_stages(spark, ngram_lines(spark, folder), _stop_words(spark, folder), root)
    found = rescore_saved_stages(spark, root, RESCORE_MIN_NPMI, RESCORE_MIN_REL_NPMI)
    result = save_intermediate(found, "rescored-pairs").orderBy(*C.collocation_order())
    ngram_io.write_collocations_text(result, new_run_dir(spark, "rescored"))
    return result


# --- incremental counts ----------------------------------------------------

COUNTS_KIND = "decade int, w1 string, w2 string, c12 bigint"


def _decade_versions(spark: SparkSession, root: str, commit: dict | None) -> dict[str, str]:
    """Which version holds each decade's counts; at most one entry per decade."""
    if commit is None:
        return {}
    if "decades" not in commit:  # saved with all stages
        saved = stages.read_table(spark, root, "pair_counts", commit["version"]).select("decade").distinct()
        return {str(r["decade"]): commit["version"] for r in saved.collect()}
    return commit["decades"]


def _saved_counts(spark: SparkSession, root: str, versions: dict[str, str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], COUNTS_KIND)
    folders = [f"{root}/{version}/pair_counts/decade={decade}" for decade, version in sorted(versions.items())]
    decade = F.regexp_extract("_metadata.file_path", "/decade=([0-9]+)/[^/]*$", 1).cast("int")
    return (spark.read.schema("w1 string, w2 string, c12 bigint").parquet(*folders)
            .select(decade.alias("decade"), "w1", "w2", "c12"))


def merge_counts(spark: SparkSession, root: str, lines: DataFrame, stop_words: DataFrame,
                 batch_id: str, lang: str = G.DEFAULT_LANG) -> str:
    """Fold the pair counts of a batch of lines into the saved counts of
    ``root`` (an upsert keyed by decade, w1, w2) and publish the result as
    a new version.  Only the decades that occur in the batch are written; the new
    version's record names the folder of every other decade.  A batch already recorded as
    applied is skipped, so a batch re-run after a failure is counted once.  Returns the version."""
    commit = stages.latest_commit(spark, root)
    applied = list(commit.get("batches", [])) if commit else []
    if batch_id in applied:
        return commit["version"]
    versions = _decade_versions(spark, root, commit)
    batch = save_intermediate(C.count_lines(lines, stop_words, lang).select("decade", "w1", "w2", "c12"), "batch-counts")
    touched = {str(r["decade"]) for r in batch.select("decade").distinct().collect()}
    current = _saved_counts(spark, root, {d: v for d, v in versions.items() if d in touched})
    merged = current.unionByName(batch).groupBy("decade", "w1", "w2").agg(F.sum("c12").alias("c12"))
    version = stages.new_version()
    merged.write.partitionBy("decade").parquet(f"{root}/{version}/pair_counts")
    return stages.write_version(spark, root, {}, version=version, meta={
        "batches": applied + [batch_id], "decades": {**versions, **dict.fromkeys(touched, version)}})


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """The saved counts of all decades."""
    return _saved_counts(spark, root, _decade_versions(spark, root, stages.latest_commit(spark, root)))


# --- production entry point ------------------------------------------------

def run_collocation_job(spark: SparkSession, input_path: str, stop_words_path: str | None,
                        output_path: str, quarantine_path: str, min_npmi: float,
                        min_rel_npmi: float, input_format: str = "text",
                        lang: str = G.DEFAULT_LANG, k: int | None = None,
                        ranking: str = "pairs", stages_root: str | None = None) -> None:
    """Run the whole collocation job and write its outputs.

    ``input_format`` is ``text`` or ``sequencefile``; ``stop_words_path`` is
    a parquet table (lang, word), or None for the built-in lists.  Rejected lines go to ``quarantine_path``
    with their reason, the collocations to ``output_path`` as text lines.
    With ``stages_root`` the counting and scoring stages are saved there
    first and selection reads them back.  Any failure raises.
    """
    if input_format == "text":
        lines = ngram_io.read_ngram_text(spark, input_path)
    elif input_format == "sequencefile":
        lines = ngram_io.read_ngram_sequencefile(spark, input_path)
    else:
        raise ValueError(f"unknown input format {input_format!r}")
    stop_words = spark.read.parquet(stop_words_path) if stop_words_path else G.default_stop_words(spark)
    G.ngram_line_rejects(lines).write.mode("errorifexists").parquet(quarantine_path)
    if stages_root:
        save_stages(spark, lines, stop_words, stages_root, lang)
        result = rescore_saved_stages(spark, stages_root, min_npmi, min_rel_npmi, k, ranking)
    else:
        result = C.extract_collocations(lines, stop_words, min_npmi, min_rel_npmi, lang, k,
                                        ranking)
    ngram_io.write_collocations_text(result, output_path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="python -m wordloom.plans.collocations",
        description="Mine the strongest word pairs of each decade from 2-gram count lines.")
    parser.add_argument("min_npmi", type=float, help="absolute NPMI threshold")
    parser.add_argument("min_rel_npmi", type=float, help="threshold on the share of the decade's NPMI sum")
    parser.add_argument("--input", required=True, help="folder of n-gram lines")
    parser.add_argument("--format", default="text", choices=["text", "sequencefile"])
    parser.add_argument("--stop-words", default=None,
                        help="parquet table of (lang, word); without it built-in Hebrew and English lists are used")
    parser.add_argument("--lang", default=G.DEFAULT_LANG)
    parser.add_argument("--output", required=True, help="folder for collocation text lines")
    parser.add_argument("--quarantine", required=True, help="folder for rejected lines")
    parser.add_argument("--k", type=int, default=None)
    parser.add_argument("--ranking", default="pairs", choices=["pairs", "scores"])
    parser.add_argument("--stages", default=None, help="folder to save and reuse stages")
    args = parser.parse_args(argv)
    spark = build_session("wordloom-collocations")
    run_collocation_job(spark, args.input, args.stop_words, args.output, args.quarantine,
                        args.min_npmi, args.min_rel_npmi, args.format, args.lang, args.k,
                        args.ranking, args.stages)
    return 0


if __name__ == "__main__":
    sys.exit(main())
