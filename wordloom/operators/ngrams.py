"""Parsing and counting of yearly 2-gram lines.

A line is ``w1 w2<TAB>year<TAB>match_count[<TAB>...]``.  Lines are
validated, split into word pairs, cleared of stop words and summed per
decade.  Every operator is a lazy DataFrame transformation; the counts are
hash aggregations with map-side partial aggregation, so a hot word or pair
is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.scores import parse_count, year_to_decade
from wordloom.operators.joins import checked_broadcast
from wordloom.operators.partitioning import spread_input

# Reasons a line cannot be counted, in the order they are checked.
REJECT_REASONS = ("too_few_fields", "bad_year", "bad_count", "not_a_pair", "empty_word")

DEFAULT_LANG = "heb"

# Hebrew pronouns, prepositions, conjunctions, question words and frequent adverbs.
HEBREW_FUNCTION_WORDS = """
אני אתה את הוא היא אנחנו אנו אתם אתן הם הן זה זו זאת אלה אלו
של שלי שלך שלו שלה שלנו שלהם אל על עם בין אצל ליד תחת מול נגד בלי עד מן לפני אחרי
לי לך לו לה לנו להם בו בה בהם אותו אותה אותם אותי אותנו ממנו ממנה עליו עליה אליו אליה
או גם אבל אך כי אם אלא כאשר כש לכן למרות בגלל כדי אשר
מה מי איך איפה מתי למה מדוע כמה איזה לא אין יש כן רק עוד כבר מאוד כך כאן שם אז
היה היתה היו יהיה להיות כל כמו יותר פחות
"""


def classify_ngram_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """All fields of every line plus ``reason``: NULL for a countable line,
    else the first check it fails.  Columns: line, ngram, year, decade,
    match_count, w1, w2, n_fields, n_words, reason.

    The fields are computed once per line inside a generator (``inline`` of
    a one-element array).  A filter on its outputs cannot be pushed below
    it, so later validity filters read plain columns instead of Catalyst
    substituting (and re-evaluating) the splits into every predicate."""
    lines = spread_input(lines)
    fields = F.split(F.col(value_col), "\t", -1)
    words = F.split(fields.getItem(0), " ", -1)
    parsed = F.struct(
        F.col(value_col).alias("line"),
        F.size(fields).alias("n_fields"),
        fields.getItem(0).alias("ngram"),
        F.get(fields, 1).alias("year"),
        year_to_decade(F.get(fields, 1)).alias("decade"),
        parse_count(F.get(fields, 2)).alias("match_count"),
        F.size(words).alias("n_words"),
        words.getItem(0).alias("w1"),
        F.get(words, 1).alias("w2"),
    )
    reason = (F.when(F.col("n_fields") < 3, F.lit("too_few_fields"))
              .when(F.col("decade").isNull(), F.lit("bad_year"))
              .when(F.col("match_count").isNull(), F.lit("bad_count"))
              .when(F.col("n_words") < 2, F.lit("not_a_pair"))
              .when((F.col("w1") == "") | (F.col("w2") == ""), F.lit("empty_word")))
    return lines.select(F.inline(F.array(parsed))).withColumn("reason", reason)


def parse_ngram_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines whose year and count are valid: ngram, year, decade,
    match_count.  The n-gram is kept as it is, pair or not."""
    return (classify_ngram_lines(lines, value_col)
            .filter((F.col("n_fields") >= 3) & F.col("decade").isNotNull()
                    & F.col("match_count").isNotNull())
            .select("ngram", "year", "decade", "match_count"))


def split_bigrams(parsed: DataFrame) -> DataFrame:
    """First and second word of each accepted n-gram.  Only the single space
    splits; words after the second are ignored; n-grams without two
    non-empty words are dropped (they are rejects)."""
    words = F.split(F.col("ngram"), " ", -1)
    return (parsed
            .select("decade", words.getItem(0).alias("w1"), F.get(words, 1).alias("w2"),
                    "match_count")
            .filter(F.col("w2").isNotNull() & (F.col("w1") != "") & (F.col("w2") != "")))


def ngram_line_rejects(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Every line that cannot be counted, with the first reason it fails."""
    return (classify_ngram_lines(lines, value_col)
            .filter(F.col("reason").isNotNull())
            .select("line", "reason"))


def counted_bigrams(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Countable lines as word pairs (decade, w1, w2, match_count), from one
    projection over the raw lines."""
    return (classify_ngram_lines(lines, value_col)
            .filter(F.col("reason").isNull())
            .select("decade", "w1", "w2", "match_count"))


def default_stop_words(spark: SparkSession) -> DataFrame:
    """Function words to leave out when the user brings no list: (lang, word)
    with Spark's English list and ``HEBREW_FUNCTION_WORDS``."""
    english = StopWordsRemover.loadDefaultStopWords("english")
    rows = [("eng", w) for w in english] + [("heb", w) for w in HEBREW_FUNCTION_WORDS.split()]
    return spark.createDataFrame(rows, "lang string, word string")


def stop_word_set(stop_words: DataFrame, lang: str = DEFAULT_LANG) -> DataFrame:
    """Distinct stop words of ``lang``, trimmed of surrounding white space."""
    return (stop_words
            .filter(F.col("lang") == lang)
            .select(F.regexp_replace("word", r"^\s+|\s+$", "").alias("word"))
            .distinct())


def remove_stop_words(bigrams: DataFrame, stop_words: DataFrame,
                      lang: str = DEFAULT_LANG) -> DataFrame:
    """Drop every pair in which either word is a stop word of ``lang``,
    matched exactly and case-sensitively.  The stop set is a small lookup
    table, broadcast after a size check, so the pairs are not shuffled."""
    stops = checked_broadcast(stop_word_set(stop_words, lang))
    first = stops.select(F.col("word").alias("w1"))
    second = stops.select(F.col("word").alias("w2"))
    return (bigrams
            .join(first, "w1", "left_anti")
            .join(second, "w2", "left_anti")
            .select(*bigrams.columns))


def bigram_counts(pairs: DataFrame) -> DataFrame:
    """``c12``: the summed count of each ordered pair per decade."""
    return pairs.groupBy("decade", "w1", "w2").agg(F.sum("match_count").alias("c12"))


def positional_word_counts(counts: DataFrame) -> DataFrame:
    """Occurrences of each word per decade, separately as first word
    (position 1) and as second word (position 2) of the counted pairs."""
    first = (counts.groupBy("decade", F.col("w1").alias("word"))
             .agg(F.sum("c12").alias("count"))
             .select("decade", F.lit(1).alias("position"), "word", "count"))
    second = (counts.groupBy("decade", F.col("w2").alias("word"))
              .agg(F.sum("c12").alias("count"))
              .select("decade", F.lit(2).alias("position"), "word", "count"))
    return first.unionByName(second)


def decade_totals(counts: DataFrame) -> DataFrame:
    """``n``: the number of bigram occurrences per decade."""
    return counts.groupBy("decade").agg(F.sum("c12").alias("n"))


def year_decades(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Each distinct year field of lines with at least three fields, with its
    decade or NULL when the field is not four ASCII digits."""
    fields = F.split(F.col(value_col), "\t", -1)
    return (lines.filter(F.size(fields) >= 3)
            .select(F.get(fields, 1).alias("year"))
            .distinct()
            .select("year", year_to_decade(F.col("year")).alias("decade")))
