"""Sentences, tokens, sentiment and named entities of reviews.

Sentiment comes from a word lexicon applied to a review's first sentence,
entities from a gazetteer of known phrases matched over the whole text.
Both lookup tables are small and fixed: after a size check they are
turned into map literals and applied row by row with higher-order
functions, so annotation needs no shuffle and runs unchanged in batch and
streaming jobs.  A table too large for a literal is joined instead, once per
different text; the call and the result are the same.
These rules stand in for trained models; ``annotate_with_model`` runs a
caller's model instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions.review import first_sentence, strip_whitespace
from wordloom.operators.joins import checked_broadcast

# Largest lookup table applied as a map literal inside expressions.
MAX_LITERAL_ENTRIES = 50_000

# Words that flip the sign of the word right after them.
NEGATIONS = ("not", "no", "never")

# Sentiment label of each clamped score.
SCORE_LABELS = {-2: "Very negative", -1: "Negative", 0: "Neutral", 1: "Positive",
                2: "Very positive"}

DEFAULT_ENTITY_TYPES = ("PERSON", "ORGANIZATION", "LOCATION")

ENTITY = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("type", T.StringType()),
])
ENTITIES = T.ArrayType(ENTITY)
_ARROW_ENTITIES = pa.list_(pa.struct([("pos", pa.int32()), ("word", pa.string()), ("type", pa.string())]))


def map_literal(table: dict, value_type: str) -> Column:
    """A constant map column from a Python dict (folded into one literal)."""
    if not table:
        return F.create_map().cast(f"map<string,{value_type}>")
    keys = list(table)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]).cast("array<string>"),
                             F.array(*[F.lit(table[k]) for k in keys]).cast(f"array<{value_type}>"))


def _small_table(df: DataFrame, limit: int | None = None):
    """All rows of a lookup table if it has at most ``limit`` rows (default
    ``MAX_LITERAL_ENTRIES``), else None."""
    limit = MAX_LITERAL_ENTRIES if limit is None else limit
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return rows


# Two hashes that together stand for a text.
_TEXT_KEY = ("_text_hash", "_text_check")


def _with_text_key(df: DataFrame) -> DataFrame:
    return df.withColumns({_TEXT_KEY[0]: F.xxhash64("text"), _TEXT_KEY[1]: F.xxhash64(F.lit(1), "text")})


# --- sentences and tokens -------------------------------------------------

def sentences(text: Column) -> Column:
    """The text cut after every run of ``.``, ``!`` or ``?`` followed by
    white space, each piece trimmed, empty pieces dropped."""
    pieces = F.split(text, r"(?<=[.!?])\s+", -1)
    return F.filter(F.transform(pieces, strip_whitespace), lambda s: s != "")


def word_tokens(sentence: Column) -> Column:
    """Maximal runs of Unicode letters and digits, case kept."""
    return F.regexp_extract_all(sentence, F.lit(r"([\p{L}\p{N}]+)"), 1)


def tokenize_reviews(reviews: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per token: key, sentence (from 0), token (from 0), word."""
    by_sentence = reviews.select(*key, F.posexplode(sentences(F.col("text")))
                                 .alias("sentence", "_s"))
    return (by_sentence.select(*key, "sentence", F.posexplode(word_tokens(F.col("_s")))
                               .alias("token", "word"))
            .select(*key, F.col("sentence").cast("int"), F.col("token").cast("int"), "word"))


def first_sentences(reviews: DataFrame, key: Sequence[str]) -> DataFrame:
    return reviews.select(*key, first_sentence(F.col("text")).alias("first_sentence"))


# --- sentiment ----------------------------------------------------------------

def sentiment_words(sentence: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters."""
    return F.regexp_extract_all(F.lower(sentence), F.lit(r"(\p{L}+)"), 1)


def score_label(score: Column) -> Column:
    expr = F.when(F.lit(False), F.lit(None))
    for value, label in SCORE_LABELS.items():
        expr = expr.when(score == value, F.lit(label))
    return expr


def clamp_score(raw: Column) -> Column:
    return F.least(F.greatest(raw, F.lit(-2)), F.lit(2)).cast("int")


def lexicon_score(words: Column, lexicon: dict[str, int]) -> Column:
    """Sum of lexicon weights of ``words``; a word right after a negation
    counts with the opposite sign."""
    weights = map_literal(lexicon, "int")
    negations = F.array(*[F.lit(w) for w in NEGATIONS])

    def signed(word, i):
        # Most words are not in the lexicon, and a list is searched by hash, a map entry by entry.
        weight = F.when(word.isin(*lexicon), F.coalesce(F.try_element_at(weights, word), F.lit(0))).otherwise(0)
        negated = (i > 0) & F.array_contains(negations, F.get(words, i - 1))
        return F.when(negated, -weight).otherwise(weight)

    return F.aggregate(F.transform(words, signed), F.lit(0), lambda acc, x: acc + x)


def score_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``score`` (clamped to -2..2) and ``sentiment`` (five labels) from
    the first sentence of ``text`` and a (word, weight) lexicon."""
    rows = _small_table(lexicon.select("word", "weight"))
    words = sentiment_words(first_sentence(F.col("text")))
    if rows is not None:
        table = {r["word"]: int(r["weight"]) for r in rows}
        with_words = reviews.withColumn("_sentiment_words", words)
        scored = (with_words
                  .withColumn("score", clamp_score(lexicon_score(F.col("_sentiment_words"), table)))
                  .drop("_sentiment_words"))
    else:
        scored = _score_by_join(reviews, lexicon, words)
    return scored.withColumn("sentiment", score_label(F.col("score")))


def _score_by_join(reviews: DataFrame, lexicon: DataFrame, words: Column) -> DataFrame:
    """Lexicon scores for a lexicon too large for a literal: the words of
    each first sentence are joined to the lexicon and summed per text."""
    keyed, key = _with_text_key(reviews), list(_TEXT_KEY)
    before = lambda w, i: F.when(i > 0, F.get(w, i - 1))
    signed = F.transform(F.col("_words"), lambda word, i: F.struct(
        word.alias("word"), F.coalesce(before(F.col("_words"), i).isin(*NEGATIONS), F.lit(False)).alias("negated")))
    found = (keyed.select(*key, words.alias("_words")).dropDuplicates(key).select(*key, F.inline(signed))
             .join(checked_broadcast(lexicon.select("word", "weight")), "word"))
    sums = found.groupBy(*key).agg(
        F.sum(F.when(F.col("negated"), -F.col("weight")).otherwise(F.col("weight"))).alias("_raw"))
    return (keyed.join(sums, key, "left")
            .withColumn("score", clamp_score(F.coalesce(F.col("_raw"), F.lit(0))))
            .drop("_raw", *key))


# --- entities -------------------------------------------------------------------

def entity_tokens(text: Column) -> Column:
    """The text split on white space, each piece stripped of leading and
    trailing characters other than letters, digits and ``&``; empty pieces
    dropped."""
    return F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}&](?:\S*[\p{L}\p{N}&])?)"), 1)


def with_entity_tags(df: DataFrame, tokens_col: str, out: str, phrases: dict[str, str]) -> DataFrame:
    """Add ``out``: greedy left-to-right longest match of gazetteer phrases
    over the token array ``tokens_col``, one entry (pos, word, type) per
    matched token.

    Two projections: the longest phrase starting at each token, then the greedy pass
    over these phrases that skips those inside a taken one."""
    phrases = {phrase: kind for phrase, kind in phrases.items() if kind is not None}
    if not phrases:
        return df.withColumn(out, F.array().cast(ENTITIES))
    phrase_map = map_literal(phrases, "string")
    tokens = F.col(tokens_col)
    n = F.size(tokens)
    first_words = {phrase.split(" ")[0] for phrase in phrases}
    by_length: dict[int, list[str]] = {}
    for phrase in phrases:
        by_length.setdefault(phrase.count(" ") + 1, []).append(phrase)

    def match_at(token, i):
        # Longest phrase starting at token i, as struct(start, len, type), or NULL.  Spark looks a
        # value up in a list by its hash, but in a map entry by entry, so only phrases get that far.
        options = []
        for length, known in sorted(by_length.items(), reverse=True):
            candidate = token if length == 1 else F.array_join(F.slice(tokens, i + 1, length), " ")
            starts = token.isin(*{phrase.split(" ")[0] for phrase in known})
            options.append(F.when(starts & (i + length <= n) & candidate.isin(*known), F.struct(
                i.alias("start"), F.lit(length).alias("len"), F.try_element_at(phrase_map, candidate).alias("type"))))
        return F.when(token.isin(*first_words), F.coalesce(*options))

    matches = f"_{out}_matches"
    df = df.withColumn(matches, F.filter(F.transform(tokens, match_at), lambda found: found.isNotNull()))
    init = F.struct(F.lit(0).alias("next"), F.array().cast(ENTITIES).alias("out"))

    def step(state, found):
        entries = F.transform(
            F.slice(tokens, found["start"] + 1, found["len"]),
            lambda word, k: F.struct((found["start"] + k).cast("int").alias("pos"), word.alias("word"),
                                     found["type"].alias("type")))
        taken = F.struct((found["start"] + found["len"]).alias("next"),
                         F.concat(state["out"], entries).alias("out"))
        return F.when(found["start"] < state["next"], state).otherwise(taken)

    return df.withColumn(out, F.aggregate(matches, init, step)["out"]).drop(matches)


def tag_entities(reviews: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``entities``: gazetteer matches over the whole ``text`` in text
    order, one entry per token, repeats kept, all types."""
    rows = _small_table(gazetteer.select("phrase", "entity_type"))
    if rows is None:
        return _tag_by_join(reviews, gazetteer)
    phrases = {row["phrase"]: row["entity_type"] for row in rows}
    tokens = reviews.withColumn("_entity_tokens", entity_tokens(F.col("text")))
    return with_entity_tags(tokens, "_entity_tokens", "entities", phrases).drop("_entity_tokens")


def _tag_by_join(reviews: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Entity tags for a gazetteer too large for a constant.  Every run of tokens
    that is short enough for a phrase is joined to the gazetteer; the matches of each
    text are gathered (at most its own runs) and the same greedy longest-first pass
    picks them."""
    longest = gazetteer.select(F.max(F.size(F.split("phrase", " ", -1)))).first()[0] or 1
    keyed, key, tokens = _with_text_key(reviews), list(_TEXT_KEY), F.col("_tokens")
    runs = F.flatten(F.transform(tokens, lambda _, i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(longest), F.size(tokens) - i)),
        lambda length: F.struct(i.alias("start"), (-length).alias("neg_len"),
                                F.slice(tokens, i + 1, length).alias("words")))))
    matches = (keyed.select(*key, entity_tokens(F.col("text")).alias("_tokens")).dropDuplicates(key)
               .select(*key, F.inline(runs)).withColumn("phrase", F.array_join("words", " "))
               .join(gazetteer.select("phrase", "entity_type"), "phrase"))
    found = matches.groupBy(*key).agg(F.sort_array(F.collect_list(
        F.struct("start", "neg_len", "words", "entity_type"))).alias("_found"))
    init = F.struct(F.lit(0).alias("next"), F.array().cast(ENTITIES).alias("out"))

    def step(state, match):
        entries = F.transform(match["words"], lambda word, k: F.struct(
            (match["start"] + k).cast("int").alias("pos"), word.alias("word"), match["entity_type"].alias("type")))
        taken = F.struct((match["start"] - match["neg_len"]).alias("next"),
                         F.concat(state["out"], entries).alias("out"))
        return F.when(match["start"] < state["next"], state).otherwise(taken)

    tags = found.select(*key, F.aggregate("_found", init, step)["out"].alias("_tags"))
    return (keyed.join(tags, key, "left")
            .withColumn("entities", F.coalesce("_tags", F.array().cast(ENTITIES))).drop("_tags", *key))


def keep_entity_types(entities: Column, types: Sequence[str] = DEFAULT_ENTITY_TYPES) -> Column:
    kinds = F.array(*[F.lit(t) for t in types])
    return F.filter(entities, lambda e: F.array_contains(kinds, e["type"]))


# --- a caller's model -----------------------------------------------------------

def annotate_with_model(reviews: DataFrame, load_model: Callable[[], object],
                        text_col: str = "text") -> DataFrame:
    """Batch inference with a caller's model.

    ``load_model()`` is called once per task and returns an object whose
    ``annotate(texts: pandas.Series)`` gives a pandas DataFrame with columns
    ``sentiment`` (one of five labels) and ``entities`` (lists of
    (pos, word, type) tuples or dicts).  Rows go through in Arrow batches;
    every input column is carried unchanged, and only the texts become Python objects.
    """
    schema = T.StructType(reviews.schema.fields + [
        T.StructField("sentiment", T.StringType()),
        T.StructField("entities", ENTITIES)])

    def run(batches):
        model = load_model()
        for batch in batches:
            result = model.annotate(batch.column(text_col).to_pandas())
            entities = [[(e["pos"], e["word"], e["type"]) if isinstance(e, dict) else tuple(e) for e in ents]
                        for ents in result["entities"]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(result["sentiment"]), pa.string(), from_pandas=True),
                 pa.array(entities, _ARROW_ENTITIES)], names=schema.names)

    return reviews.mapInArrow(run, schema)


def labels_frame(labels: Sequence[str], entities: Sequence[list]) -> pd.DataFrame:
    """Helper for models: their ``annotate`` result as a pandas DataFrame."""
    return pd.DataFrame({"sentiment": list(labels), "entities": list(entities)})
