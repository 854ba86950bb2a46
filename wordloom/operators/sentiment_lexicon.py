"""A sentiment lexicon learnt from star ratings alone.

For languages or shops that have neither a lexicon nor human labels.  Only first
sentences are read, as ``score_sentiment`` does.  A word's leaning is the mean distance
from three stars of the reviews that hold it.  Words such as "really" or "this" would get a
leaning from the company they keep, so each sentence is then credited to its
strongest word alone, and the leanings are taken again from these credits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.review import first_sentence
from wordloom.operators.annotate import NEGATIONS, sentiment_words
from wordloom.operators.joins import bounded_broadcast
from wordloom.session import save_intermediate

# Typical distance of a rating from three stars.
STAR_SPREAD = 1.5

# Leanings of words in few reviews are drawn to zero as if by this many more reviews.
FEW_REVIEWS = 5


def _leanings(credits: DataFrame) -> DataFrame:
    """Per word its number of reviews and mean stars above (or below) three."""
    return (credits.groupBy("word").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
            .select("word", "n", (F.col("stars") / F.col("n")).alias("leaning")))


def learn_lexicon(reviews: DataFrame, min_leaning: float = 0.4, min_errors: float = 2.0) -> DataFrame:
    """(word, weight) with weights -2, -1, 1 and 2, from the text and rating of reviews.

    A word right after a negation counts with the opposite sign; negations themselves get no
    weight.  Words are left out whose leaning is under ``min_leaning`` stars or under
    ``min_errors`` standard errors.  Words that lean at least as much as the average of their
    side weigh 2.  Ratings outside 1 to 5 count as the nearest of these."""
    stars = F.least(F.greatest(F.col("rating"), F.lit(1)), F.lit(5)) - 3
    negations = F.array(*[F.lit(w) for w in NEGATIONS])
    words = F.col("words")
    signed = F.transform(words, lambda word, i: F.struct(word.alias("word"), F.when(
        (i > 0) & F.array_contains(negations, F.get(words, i - 1)), -1).otherwise(1).alias("sign")))
    # Many reviews open with the same words; they are one row from here on.
    openings = save_intermediate(
        reviews.select(sentiment_words(first_sentence(F.col("text"))).alias("words"), stars.alias("stars"))
        .groupBy("words").agg(F.count("*").alias("n"), F.sum("stars").alias("stars"))
        .select(F.monotonically_increasing_id().alias("opening"), "n", "stars", F.array_distinct(signed).alias("signed")),
        "openings")
    credits = (openings.select("opening", "n", "stars", F.inline("signed")).filter(~F.col("word").isin(*NEGATIONS))
               .withColumn("stars", F.col("stars") * F.col("sign")))
    # Saved, so that Spark can split the rows of very frequent words in the join.
    company = save_intermediate(_leanings(credits).select("word", (
        F.abs("leaning") * F.sqrt(F.col("n") / (F.col("n") + FEW_REVIEWS))).alias("strength")), "leanings")
    strongest = credits.join(company, "word").groupBy("opening").agg(
        F.max(F.struct("strength", "word", "n", "stars")).alias("best")).select("best.*")
    clear = save_intermediate(
        _leanings(strongest).withColumn("side", F.signum("leaning").cast("int")).filter(
            (F.abs("leaning") >= min_leaning)
            & (F.abs("leaning") * F.sqrt("n") >= min_errors * STAR_SPREAD)), "clear-leanings")
    average = clear.groupBy("side").agg((F.sum(F.abs("leaning") * F.col("n")) / F.sum("n")).alias("average"))
    return clear.join(bounded_broadcast(average), "side").select(
        "word", F.when(F.abs("leaning") >= F.col("average"), 2 * F.col("side")).otherwise(F.col("side")).alias("weight"))
