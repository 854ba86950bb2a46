"""Scoring, capping and ordering of collocations.

From pair counts (``bigram_counts``) each pair gets its first word's
position-1 count c1, its second word's position-2 count c2 and its decade's
total n; NPMI follows, then the decade's NPMI sum and the pair's share of
it.  Per-decade tables have at most one row per decade and are broadcast;
word counts are saved and then joined by a shuffle join on (decade, word),
where adaptive execution splits the partitions of very frequent words.  The
per-decade cap is a ranking window with a limit, which Spark runs as a partial
top-k before the shuffle; longer lists are ranked in chunks of NPMI.  So no task
ever holds a whole decade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import scores as S
from wordloom.operators import ngrams as G
from wordloom.operators.joins import bounded_broadcast
from wordloom.operators.ranking import ordinal_within_groups
from wordloom.session import save_intermediate

DEFAULT_K = 100
DEFAULT_SCORE_K = 99

# Up to this many rows per group Spark limits a ranking before its shuffle.
SPARK_RANK_LIMIT = 1000


def attach_word_counts(counts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Give each pair c1 = count of (decade, 1, w1) and c2 = count of
    (decade, 2, w2).

    The word counts are saved first: Spark splits a very frequent word's rows
    only in a join whose inputs are not aggregated right below it."""
    word_counts = save_intermediate(word_counts, "word-counts")
    first = word_counts.filter(F.col("position") == 1).select(
        "decade", F.col("word").alias("w1"), F.col("count").alias("c1"))
    second = word_counts.filter(F.col("position") == 2).select(
        "decade", F.col("word").alias("w2"), F.col("count").alias("c2"))
    return (counts.join(first, ["decade", "w1"])
            .join(second, ["decade", "w2"])
            .select("decade", "w1", "w2", "c12", "c1", "c2"))


def attach_decade_totals(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the decade total n; a pair whose decade has no total is dropped."""
    return pairs.join(bounded_broadcast(totals), "decade").select(*pairs.columns, "n")


def keep_scorable_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs whose NPMI is defined: c12 > 0 and c12 < n."""
    return pairs.filter((F.col("c12") > 0) & (F.col("c12") < F.col("n")))


def npmi_scores(scorable: DataFrame) -> DataFrame:
    """Add pmi and npmi to every scorable pair."""
    c12, c1, c2, n = (F.col(c) for c in ("c12", "c1", "c2", "n"))
    return scorable.withColumn("pmi", S.pmi(c12, c1, c2, n)).withColumn(
        "npmi", S.npmi(c12, c1, c2, n))


def exact_sum(score: Column) -> Column:
    """Sum of NPMI values as decimals, which is the same in any row order."""
    return F.sum(score.cast("decimal(28,20)")).cast("double")


def decade_npmi_sums(scores: DataFrame) -> DataFrame:
    """Sum of NPMI over every scored pair of each decade, before any cut."""
    return scores.groupBy("decade").agg(exact_sum(F.col("npmi")).alias("npmi_sum"))


def attach_npmi_sums(scores: DataFrame, sums: DataFrame) -> DataFrame:
    """Give every scored pair its decade's NPMI sum."""
    return scores.join(bounded_broadcast(sums), "decade").select(*scores.columns, "npmi_sum")


def relative_npmi(with_sums: DataFrame) -> DataFrame:
    """Add rel_npmi = npmi / npmi_sum when the sum is positive, else 0."""
    return with_sums.withColumn("rel_npmi", S.relative_npmi(F.col("npmi"), F.col("npmi_sum")))


def drop_perfect_pairs(scored: DataFrame) -> DataFrame:
    """Remove pairs whose words occur only with each other (c12 = c1 = c2)."""
    return scored.filter(~S.is_perfect_pair(F.col("c12"), F.col("c1"), F.col("c2")))


def _decade_order():
    return [F.desc(S.rank_score(F.col("npmi"))), F.col("w1"), F.col("w2")]


def _npmi_chunk() -> Column:
    """Bands of rounded NPMI, 0.001 wide, from the strongest."""
    return F.floor((F.lit(1.0) - S.rank_score(F.col("npmi"))) * 1000).cast("int")


def _first_per_decade(rows: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of each decade in ``order``, which starts with the
    highest rounded NPMI; ``rank`` numbers them from 1."""
    if k <= SPARK_RANK_LIMIT:
        ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("decade").orderBy(*order)))
    else:
        ranked = ordinal_within_groups(rows, ["decade"], _npmi_chunk(), order, "rank")
    return ranked.filter(F.col("rank") <= k).select(*rows.columns, F.col("rank").cast("int"))


def top_pairs_per_decade(scored: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k best pairs of each decade by rounded NPMI, ties by w1 then w2;
    ``rank`` numbers them from 1."""
    return _first_per_decade(scored, _decade_order(), k)


def top_scores_per_decade(scored: DataFrame, k: int = DEFAULT_SCORE_K) -> DataFrame:
    """Every pair holding one of the k best distinct rounded NPMI values of
    its decade; ``rank`` is the dense rank of its value.

    Only the distinct values are ranked, so pairs that tie, however many,
    need not meet in one task."""
    score = S.rank_score(F.col("npmi"))
    values = scored.select("decade", score.alias("npmi")).distinct()
    ranks = _first_per_decade(values, [F.desc("npmi")], k).withColumnRenamed("npmi", "_score")
    return scored.withColumn("_score", score).join(ranks, ["decade", "_score"]).select(*scored.columns, "rank")


def filter_by_thresholds(scored: DataFrame, min_npmi: float, min_rel_npmi: float) -> DataFrame:
    """Keep pairs with npmi >= min_npmi OR rel_npmi >= min_rel_npmi."""
    return scored.filter((F.col("npmi") >= F.lit(float(min_npmi)))
                         | (F.col("rel_npmi") >= F.lit(float(min_rel_npmi))))


def collocation_order():
    """Total order of collocations: newest decade, strongest pair, words."""
    return [F.desc("decade"), F.desc(S.rank_score(F.col("npmi"))), F.col("w1"), F.col("w2")]


def sort_collocations(rows: DataFrame) -> DataFrame:
    """The rows in collocation order, with ``position`` = 1, 2, ...

    The input is a capped list (at most k rows per decade), so a single
    ordered window over it is bounded."""
    w = Window.orderBy(*collocation_order())
    return rows.withColumn("position", F.row_number().over(w).cast("bigint")).orderBy("position")


def score_counts(counts: DataFrame) -> DataFrame:
    """From pair counts to every scored pair with c12, c1, c2, n, pmi, npmi,
    npmi_sum and rel_npmi.  Word counts, totals and sums are all derived
    from the same counts, so Spark reuses their shuffle output."""
    word_counts = G.positional_word_counts(counts)
    totals = G.decade_totals(counts)
    pairs = attach_decade_totals(attach_word_counts(counts, word_counts), totals)
    scores = npmi_scores(keep_scorable_pairs(pairs))
    return relative_npmi(attach_npmi_sums(scores, decade_npmi_sums(scores)))


def count_lines(lines: DataFrame, stop_words: DataFrame, lang: str = G.DEFAULT_LANG,
                value_col: str = "value") -> DataFrame:
    """Raw n-gram lines to pair counts per decade, rejects and stop-word
    pairs excluded."""
    pairs = G.remove_stop_words(G.counted_bigrams(lines, value_col), stop_words, lang)
    return G.bigram_counts(pairs)


def select_collocations(scored: DataFrame, min_npmi: float, min_rel_npmi: float,
                        k: int | None = None, ranking: str = "pairs") -> DataFrame:
    """Cap and threshold scored pairs; rows in collocation order.

    ``ranking='pairs'`` drops perfect pairs and keeps the k best pairs of
    each decade (k defaults to 100).  ``ranking='scores'`` keeps every pair
    holding one of the k best distinct scores (k defaults to 99) with
    perfect pairs taking slots, then drops perfect pairs.  The thresholds
    come after the cap, so a decade can return fewer than k rows."""
    if ranking == "pairs":
        capped = top_pairs_per_decade(drop_perfect_pairs(scored), k or DEFAULT_K)
    elif ranking == "scores":
        capped = drop_perfect_pairs(top_scores_per_decade(scored, k or DEFAULT_SCORE_K))
    else:
        raise ValueError(f"ranking must be 'pairs' or 'scores', not {ranking!r}")
    kept = filter_by_thresholds(capped, min_npmi, min_rel_npmi)
    return (kept.select("decade", "w1", "w2", "npmi", "rel_npmi", F.col("rank").cast("int"))
            .orderBy(*collocation_order()))


def materialize(df: DataFrame) -> DataFrame:
    """Compute pair counts once into the shared folder, as columns with known
    sizes, because several later stages read them."""
    return save_intermediate(df, "pair-counts")


def extract_collocations(lines: DataFrame, stop_words: DataFrame, min_npmi: float,
                         min_rel_npmi: float, lang: str = G.DEFAULT_LANG,
                         k: int | None = None, ranking: str = "pairs",
                         value_col: str = "value", checkpoint_counts: bool = True) -> DataFrame:
    """The whole collocation job: raw lines to the strongest pairs of each
    decade (decade, w1, w2, npmi, rel_npmi, rank).

    Pair counts feed word counts, totals and the scores; with
    ``checkpoint_counts`` they are computed once into the shared checkpoint
    folder (one scan of the lines), and everything after them is one lazy
    plan over that much smaller table."""
    counts = count_lines(lines, stop_words, lang, value_col)
    if checkpoint_counts:
        counts = materialize(counts)
    scored = score_counts(counts)
    return select_collocations(scored, min_npmi, min_rel_npmi, k, ranking)


def decade_overview(counts: DataFrame) -> DataFrame:
    """Per decade: n, pairs, scored pairs, perfect pairs and NPMI sum."""
    word_counts = G.positional_word_counts(counts)
    totals = G.decade_totals(counts)
    pairs = attach_decade_totals(attach_word_counts(counts, word_counts), totals)
    scorable = (F.col("c12") > 0) & (F.col("c12") < F.col("n"))
    c12, c1, c2, n = (F.col(c) for c in ("c12", "c1", "c2", "n"))
    per_decade = pairs.groupBy("decade").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(scorable, 1)).alias("scored_pairs"),
        F.count(F.when(scorable & S.is_perfect_pair(c12, c1, c2), 1)).alias("perfect_pairs"),
        exact_sum(F.when(scorable, S.npmi(c12, c1, c2, n))).alias("npmi_sum"))
    return (totals.join(bounded_broadcast(per_decade), "decade")
            .select("decade", "n", "pairs", "scored_pairs", "perfect_pairs", "npmi_sum"))


def collocates_of_word(scored: DataFrame, word: str) -> DataFrame:
    """Every non-perfect scored pair containing ``word`` in either position,
    ranked per decade by rounded NPMI, then w1, then w2; no cap.

    Ranks are exact but computed in chunks of rounded NPMI (0.001 wide), so
    a very frequent word does not put a whole decade into one task."""
    rows = drop_perfect_pairs(scored).filter((F.col("w1") == word) | (F.col("w2") == word))
    rows = rows.withColumn("position", F.when(F.col("w1") == word, 1).otherwise(2))
    ranked = ordinal_within_groups(rows, ["decade"], _npmi_chunk(), _decade_order(), "rank")
    return ranked.select("decade", "w1", "w2", "position", "npmi", "rel_npmi",
                         F.col("rank").cast("int"))


def collocation_persistence(top: DataFrame) -> DataFrame:
    """For each pair in any decade's top list: in how many decades, first
    and last decade, best rank and largest NPMI."""
    return top.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).cast("int").alias("decades"),
        F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"),
        F.min("rank").cast("int").alias("best_rank"),
        F.max("npmi").alias("max_npmi"))


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def npmi_quantiles_per_decade(scores: DataFrame, quantiles=QUANTILES,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate NPMI quantiles per decade (rank error 1/accuracy of the
    decade's pairs) with the exact number of scored pairs.  The sketch is
    merged from partial aggregates, so no decade is gathered in one task."""
    qs = [float(q) for q in quantiles]
    agg = scores.groupBy("decade").agg(
        F.percentile_approx("npmi", qs, accuracy).alias("_values"),
        F.count(F.lit(1)).alias("pairs"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("npmi"))
    return (agg.select("decade", "pairs", F.explode(pairs).alias("_qv"))
            .select("decade", F.col("_qv.q").alias("q"), F.col("_qv.npmi").alias("npmi"), "pairs"))


def approx_distinct_pairs_per_decade(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct (w1, w2) per decade (HyperLogLog++ with
    relative standard deviation ``rsd``), from counted pair rows."""
    return pairs.groupBy("decade").agg(
        F.approx_count_distinct(F.concat_ws(" ", "w1", "w2"), rsd).alias("pairs"))
