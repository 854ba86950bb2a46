"""Fingerprints that are sensitive to edit distance (Order MinHash).

A text's k-mers (here each word with the two before it) are numbered by
occurrence, so that repeated ones differ.  Hashes deal them to ``SKETCHES``
groups; in each group the two with the smallest hashes are kept in text order,
and the hash of this tuple is one part of the fingerprint (Marcais et al.,
Locality-sensitive hashing for the edit distance, 2019).  Groups that have fewer than two,
as in short texts, take the smallest of the groups after them, so every part tells of
order.  The share of equal parts estimates how much two texts have in common in the
same order.

Everything is built-in functions on arrays of longs.  A long holds a k-mer's
hash in its upper bits and the word's position in the lower ``POSITION_BITS``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import save_intermediate

SKETCHES = 32
PICKED = 2
POSITION_BITS = 26
HASH_BITS = 37

# Documents whose ids are in the same range of this width stand together.
ID_RANGE = 256

_POSITION = (1 << POSITION_BITS) - 1
_HASH = (1 << HASH_BITS) - 1
_SKETCH_SHIFT = HASH_BITS - SKETCHES.bit_length() + 1


def _hash_of(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, POSITION_BITS)


def _pack(hash_: Column, position: Column) -> Column:
    return F.shiftleft(hash_.bitwiseAND(_HASH), POSITION_BITS).bitwiseOR(position.bitwiseAND(_POSITION))


def _smallest(kmers: str) -> Column:
    """Of sorted k-mers the first PICKED of each sketch: those whose upper bits
    differ from the element PICKED places before."""
    return F.filter(kmers, lambda x, i: (i < PICKED) | (
        x.bitwiseXOR(F.get(F.col(kmers), i - PICKED)) >= 1 << POSITION_BITS + _SKETCH_SHIFT))


def add_fingerprint(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add the fingerprint of ``text``: an array of SKETCHES longs.  Those of empty and
    null texts are all null.

    Steps that are read for every element are columns of their own, so that
    Spark computes them once per text."""
    kept = df.columns
    word, kmer, again, runs, few, best = (f"_{name}_{i}" for i in range(6))
    words = F.when(F.coalesce(text, F.lit("")).rlike(r"\S"), F.split(text, r"\s+"))
    steps = df.withColumn(word, F.coalesce(words, F.array().cast("array<string>"))).select(
        *kept, F.sort_array(F.transform(word, lambda x, i: _pack(
            F.xxhash64(x, F.get(F.col(word), i - 1), F.get(F.col(word), i - 2)), i.cast("bigint")))).alias(kmer))
    # Equal k-mers stand together; all but the first of them are numbered.
    repeats = lambda x, i: (i > 0) & (x.bitwiseXOR(F.get(F.col(kmer), i - 1)) <= _POSITION)
    steps = steps.withColumn(again, F.filter(kmer, repeats))
    first = F.when(F.size(again) == 0, F.col(kmer)).otherwise(F.filter(kmer, lambda x, i: ~repeats(x, i)))
    starts = F.filter(F.transform(again, lambda x, i: F.when((i == 0) | (
        x.bitwiseXOR(F.get(F.col(again), i - 1)) > _POSITION), i)), lambda i: i.isNotNull())
    steps = steps.select(*kept, first.alias(kmer), again, starts.alias(runs))
    numbered = F.flatten(F.transform(runs, lambda start, r: F.transform(
        F.slice(again, start + 1, F.coalesce(F.get(F.col(runs), r + 1), F.size(again)) - start),
        lambda x, n: _pack(F.xxhash64(_hash_of(x), n), x))))
    steps = steps.select(*kept, kmer, F.sort_array(numbered).alias(again))
    steps = steps.select(*kept, F.sort_array(F.concat(_smallest(kmer), _smallest(again))).alias(few))
    steps = steps.select(*kept, _smallest(few).alias(best))
    by_position = lambda x: F.shiftleft(x.bitwiseAND(_POSITION), HASH_BITS).bitwiseOR(_hash_of(x))

    def part(j: Column) -> Column:
        before = F.size(F.filter(best, lambda x: F.shiftrightunsigned(x, POSITION_BITS + _SKETCH_SHIFT) < j))
        picked = F.array(*[by_position(F.get(F.col(best), (before + i) % F.size(best))) for i in range(PICKED)])
        return F.xxhash64(F.transform(F.sort_array(picked), lambda x: x.bitwiseAND(_HASH)))

    hashed = F.transform(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), part)
    # Naming the array twice keeps it a column of its own.
    empty = F.array_repeat(F.lit(None).cast("bigint"), SKETCHES)
    return steps.select(*kept, F.when(F.size(best) > 0, hashed).otherwise(empty).alias(name))


def likeness(a: str, b: str) -> Column:
    """Share of equal parts of two fingerprints, among the parts that either
    has; 1 for two empty texts."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: F.coalesce(same, F.lit(False))))
    present = F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x, y)), lambda x: x.isNotNull()))
    return F.when(present > 0, equal / present).otherwise(F.lit(1.0))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as a string: 16 hex digits for each part, '-' for none."""
    return F.array_join(F.transform(fingerprint, lambda x: F.coalesce(F.lpad(F.hex(x), 16, "0"), F.lit("-"))), "")


def with_next(documents: DataFrame, id_col: str, columns: list[str],
              prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Add ``next_<column>`` of the document with the next higher id; the last
    one gets those of the first.  ``prepare`` adds columns to the rows before
    they are paired.

    Rows are dealt by ranges of ids, which hold few distinct integers each.
    The first document of every range is also sent to the range before it."""
    ranged = documents.withColumn("_range", F.floor(F.col(id_col) / ID_RANGE))
    firsts = (ranged.groupBy("_range").agg(F.min(id_col).alias("_first"))
              .withColumn("_group", F.floor(F.col("_range") / 4096)))
    groups = firsts.groupBy("_group").agg(F.max("_range").alias("_highest"))
    order = Window.orderBy("_group")
    before = groups.select("_group", F.coalesce(
        F.lag("_highest").over(order),
        F.max("_highest").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_end"))
    previous = F.lag("_range").over(Window.partitionBy("_group").orderBy("_range"))
    # Saved, so that Spark knows its size and need not shuffle the texts to join it.
    moved = save_intermediate(
        firsts.withColumn("_previous", previous).join(before, "_group")
        .select("_first", F.coalesce("_previous", "_end").alias("_previous")), "first-ids")
    copies = (documents.join(moved, F.col(id_col) == F.col("_first"))
              .select(*documents.columns, F.col("_previous").alias("_range"), F.lit(True).alias("_copy")))
    following = Window.partitionBy("_range").orderBy("_copy", id_col)
    return (prepare(ranged.withColumn("_copy", F.lit(False)).unionByName(copies))
            .select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
            .filter(~F.col("_copy")).drop("_range", "_copy"))
