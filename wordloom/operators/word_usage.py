"""How words are used over the decades: vocabulary growth, changed company and
partners of whole word families.

All three start from the counts and scores of collocation mining.  A word has at
most one row per decade, so comparing it with the decade before is a small
window per word instead of a self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import scores as S
from wordloom.operators.joins import bounded_broadcast, checked_broadcast
from wordloom.operators.ranking import ordinal_within_groups


def _one_decade_ago(value: str, *entity: str) -> Column:
    """``value`` of the same entity in the previous decade, else NULL."""
    before = Window.partitionBy(*entity).orderBy("decade")
    return F.when(F.lag("decade").over(before) == F.col("decade") - 10, F.lag(value).over(before))


def decade_vocabulary_growth(word_counts: DataFrame) -> DataFrame:
    """Per decade the number of distinct first and second words, and how many
    of them did not stand in that position in the previous decade."""
    words = word_counts.withColumn("new", _one_decade_ago("position", "position", "word").isNull())
    first, second = F.col("position") == 1, F.col("position") == 2
    return words.groupBy("decade").agg(
        F.count_if(first).alias("first_words"), F.count_if(second).alias("second_words"),
        F.count_if(first & F.col("new")).alias("new_first_words"),
        F.count_if(second & F.col("new")).alias("new_second_words"))


def word_usage_shift(scores: DataFrame) -> DataFrame:
    """How similar each word's company is to that of the previous decade.

    A word's profile holds the NPMI of its positively associated partners, apart
    for each position; ``similarity`` is the cosine of two decades' profiles.
    Words without a profile in both decades have no row."""
    seen = [F.struct(F.lit(position).alias("position"), F.col(word).alias("word"), F.col(other).alias("partner"))
            for position, word, other in ((1, "w1", "w2"), (2, "w2", "w1"))]
    entries = (scores.filter(S.rank_score(F.col("npmi")) > 0)
               .select("decade", "npmi", F.inline(F.array(*seen)))
               .withColumn("prev", _one_decade_ago("npmi", "position", "word", "partner")))
    profiles = entries.groupBy("decade", "word").agg(
        F.count("*").alias("partners"), F.count("prev").alias("shared"),
        F.sum(F.col("npmi") * F.col("npmi")).alias("norm"),
        F.coalesce(F.sum(F.col("npmi") * F.col("prev")), F.lit(0.0)).alias("product"))
    compared = (profiles.withColumn("prev_partners", _one_decade_ago("partners", "word"))
                .withColumn("prev_norm", _one_decade_ago("norm", "word"))
                .filter(F.col("prev_partners").isNotNull()))
    cosine = F.col("product") / (F.sqrt("norm") * F.sqrt("prev_norm"))
    return compared.select("decade", "word", "partners", "prev_partners", "shared",
                           F.least(cosine, F.lit(1.0)).alias("similarity"))


def top_collocations_per_family(counts: DataFrame, word_counts: DataFrame, totals: DataFrame,
                                families: DataFrame, k: int = 100) -> DataFrame:
    """The k strongest partners of each family of words per decade.

    The distinct words of a (family, word) table count as one word; position 1
    means that the family's word comes first.  Pairs that occur only with each
    other are left out.  Ties in rounded NPMI go by partner, then position."""
    members = checked_broadcast(families.select("family", "word").distinct())
    with_partner = [
        counts.join(members, F.col(word) == F.col("word"))
        .select("family", "decade", F.lit(position).alias("position"), F.col(other).alias("partner"), "c12")
        for position, word, other in ((1, "w1", "w2"), (2, "w2", "w1"))]
    group = ["family", "decade", "position"]
    pairs = with_partner[0].union(with_partner[1]).groupBy(*group, "partner").agg(F.sum("c12").alias("c12"))
    of_family = word_counts.join(members, "word").groupBy(*group).agg(F.sum("count").alias("cf"))
    of_partner = word_counts.select(
        "decade", (3 - F.col("position")).alias("position"), F.col("word").alias("partner"), F.col("count").alias("cp"))
    c12, cf, cp, n = (F.col(c) for c in ("c12", "cf", "cp", "n"))
    scored = (pairs.join(of_family, group).join(of_partner, ["decade", "position", "partner"])
              .join(bounded_broadcast(totals), "decade")
              .filter((c12 > 0) & (c12 < n) & ~S.is_perfect_pair(c12, cf, cp))
              .withColumn("npmi", S.npmi(c12, cf, cp, n)))
    order = [F.desc(S.rank_score(F.col("npmi"))), F.col("partner"), F.col("position")]
    if k <= 1000:  # Spark limits such a ranking before its shuffle
        ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("family", "decade").orderBy(*order)))
    else:
        band = F.floor((1 - S.rank_score(F.col("npmi"))) * 1000)
        ranked = ordinal_within_groups(scored, ["family", "decade"], band, order, "rank")
    return (ranked.filter(F.col("rank") <= k)
            .select("family", "decade", "position", "partner", "c12", "npmi", F.col("rank").cast("int")))
