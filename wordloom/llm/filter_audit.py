"""Audit how text filters interact: what each removes, alone and after others.

Filters applied one after another hide each other: a document that several
of them reject is counted for the first one only.  The audit judges every document
by every filter once, adds up the documents per combination of failures (a bit
mask), and reads the outcome of every order of the filters from these counts.

One of the filters removes copies: texts that also stand under a smaller id.
Moving all texts to compare them would be the costly part, so a counting Bloom
filter goes first.  Each text adds to two counters; where one of them ends at 1 no
other text equals it.  The counters are rows of a table, added up within each task
before they are merged, so the filter grows with the corpus and needs no machine
that holds all of it.  Only the remaining texts are shuffled and compared in full.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.session import save_intermediate

COUNTERS_PER_TEXT = 16
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 27


def web_text_rules(text: Column) -> dict[str, Column]:
    """Four rules that reject text which is hardly prose: A too few words, B too
    many repeated ones, C many capitals, D symbols of code and markup."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 50,
            "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
            "C": capitals * 100 > F.length(text) * 5,
            "D": text.rlike("[#$%&*|]")}


def possible_repeats(texts: DataFrame) -> DataFrame:
    """The hashes (``key``) of texts that may occur more than once, each once;
    no repeated text is missing."""
    slots = 1 << (COUNTERS_PER_TEXT * max(1, texts.count())).bit_length()
    own = {"first": F.col("key").bitwiseAND(slots - 1),
           "second": F.xxhash64("key").bitwiseAND(slots - 1)}
    counters = (texts.select(F.explode(F.array(*own.values())).alias("slot"))
                .groupBy("slot").agg(F.count("*").alias("texts")))
    crowded = save_intermediate(counters.filter("texts > 1").select("slot"), "crowded-slots")
    marked = texts.select("key", *[c.alias(name) for name, c in own.items()])
    for name in own:
        marked = marked.join(crowded.withColumnRenamed("slot", name), name, "left_semi")
    return marked.select("key").distinct()


def first_copies(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Per repeated text its two hashes and the smallest id.

    ``documents`` has id, text and key.  Texts are compared in full, but only
    those whose key may be among ``keys``: a bitmap of at most 16 MB, which is sent
    to every task, keeps the others from being shuffled."""
    keys = save_intermediate(keys, "repeats")
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (16 * keys.count()).bit_length()))
    bit = F.col("key").bitwiseAND(bits - 1)
    word, place = F.shiftright(bit, 6), bit.bitwiseAND(63).cast("int")
    one_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    bitmap = keys.groupBy(word.alias("word")).agg(F.bit_or(one_bit).alias("bits"))
    passing = (documents.withColumn("word", word).join(F.broadcast(bitmap), "word")
               .filter(F.col("bits").bitwiseAND(one_bit) != 0))
    return (passing.groupBy("text").agg(F.min("id").alias("first_id"), F.count("*").alias("texts"))
            .filter("texts > 1").select(*text_keys("text"), "first_id"))


def text_keys(text: str) -> tuple[Column, Column]:
    """Two independent 64-bit hashes, which together stand for a text."""
    return F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("check")


def failure_counts(documents: DataFrame, labels: DataFrame, copies: str = "E", rules=web_text_rules,
                   id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> tuple[DataFrame, str]:
    """Per part and combination of failed filters: ``n`` documents, ``good`` and
    ``toxic`` ones by their labels.  Bit i of ``mask`` stands for the i-th letter of
    the string that is returned beside the table."""
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    failed = rules(F.col("text"))
    letters = "".join(failed) + copies
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failed.values())), F.lit(0))
    judged = save_intermediate(texts.select("id", "part", mask.alias("mask"), *text_keys("text")), "judged")

    first = save_intermediate(
        first_copies(texts.select("id", "text", text_keys("text")[0]), possible_repeats(judged)), "first-copies")
    repeated = F.coalesce(F.col("first_id") < F.col("id"), F.lit(False))
    known = (labels.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
             .agg(*[F.max((F.col(kind) == 1).cast("int")).alias(kind) for kind in ("quality", "toxic")]))
    counts = (judged.join(first, ["key", "check"], "left").join(known, "id", "left")
              .withColumn("mask", F.col("mask") + F.when(repeated, 1 << len(failed)).otherwise(0))
              .groupBy("part", "mask").agg(
                  F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
                  F.count_if(F.col("toxic") == 1).alias("toxic")))
    return counts, letters


def all_orders(counts: DataFrame, letters: str) -> DataFrame:
    """What happens at each step of every order of the filters, per part.

    The counts per combination are additive, so no document is looked at again: a
    part has at most ``2 ** len(letters)`` of them."""
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": bit[letter],
              "before": sum(bit[c] for c in order[:i])}
             for order in permutations(letters) for i, letter in enumerate(order)]
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    per_part = (counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("counts"))
                .select("part", "counts", F.inline(table)))

    def total(value: str, counted) -> Column:
        return F.aggregate("counts", F.lit(0).cast("bigint"),
                           lambda so_far, c: so_far + F.when(counted(c["mask"]), c[value]).otherwise(0))

    own = lambda mask: mask.bitwiseAND(F.col("own")) != 0
    before = lambda mask: mask.bitwiseAND(F.col("before")) != 0
    removed = lambda mask: own(mask) & ~before(mask)
    # Of the filters that a document fails, each comes first in equally many orders.
    orders = factorial(len(letters))
    share = F.aggregate("counts", F.lit(0).cast("bigint"), lambda so_far, c: so_far + F.when(
        own(c["mask"]), (c["n"] * orders / F.bit_count(c["mask"])).cast("bigint")).otherwise(0))
    return per_part.select(
        "part", "filter_order", "step",
        total("n", lambda mask: ~own(mask) & ~before(mask)).alias("kept"), total("n", removed).alias("removed"),
        total("n", lambda mask: own(mask) & before(mask)).alias("redundant"),
        total("n", lambda mask: mask == F.col("own")).alias("unique_fails"),
        total("good", removed).alias("good_lost"), total("toxic", removed).alias("toxic_lost"),
        share.alias("shapley"))


def audit_filters(documents: DataFrame, labels: DataFrame, **columns) -> DataFrame:
    """One row per part, order of the filters and step.

    ``kept`` documents are left after the step; ``removed`` ones go in it, of which
    ``good_lost`` are labelled good and ``toxic_lost`` toxic; ``redundant`` ones fail
    its filter but went before; ``unique_fails`` fail no other filter; ``shapley`` is
    what the filter removes, summed over all orders.

    Missing and empty texts are equal texts without words.  Missing and empty part
    names are one part.  Rows that share an id are counted each, and equal texts
    under one id are no copies; a document without an id is never a copy.  A
    document labelled several times is good, or toxic, if one label says so.
    Without documents the result is empty."""
    return all_orders(*failure_counts(documents, labels, **columns))
