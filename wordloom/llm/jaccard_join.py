"""Link texts whose word n-gram sets are similar (Jaccard join).

Two sets with Jaccard similarity of at least t must share a token among the
first ``n - ceil(t n) + 1`` of each (its prefix), whatever the common order.
Rare tokens stand first.  Where a document's prefix holds frequent tokens, it
is lengthened by up to ``MAX_MATCHES - 1`` tokens, and a partner must then share
correspondingly many of them (adaptive prefixes: Wang et al., Can we beat the
prefix filtering?, 2012).  What remains is verified with the whole sets.

How the work stays bounded:

* Equal sets are one class from the start, so copies cost one document.
* Token frequencies are counted in a fixed number of buckets; only the order
  of tokens depends on them, never the result.
* A token shared by up to ``PAIR_LIMIT`` classes is joined with itself; sizes and
  a 256-bit parity sketch drop most pairs inside the join, a larger sketch most
  of the others.
* Classes that share a more frequent token (large groups of near copies) are
  cut into blocks.  Each block, together with a few pivots of the whole group,
  looks for the closest partner of each of its classes by their sketches.
* These partners are verified first.  What is then still apart from most of its
  group is compared with the whole group; as a large group of near copies is
  connected by then, its work grows with its size and not with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.components import connected_components
from wordloom.llm.membership import key_filter, may_contain
from wordloom.llm.words import NOT_SPACE, HashedWords, hashed_words, mix
from wordloom.session import passing_table, save_intermediate

BUCKETS = 1 << 22
FREQUENT_BUCKETS = 100_000
MAX_MATCHES = 4
PAIR_LIMIT = 64
SKETCH_BITS = 4096
BLOCK = 512
PIVOTS = 64


def shingle_sets(words: HashedWords, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``n`` words; of
    a text with fewer words, the hash of all of them; of one without, none."""
    grams, at = words.grams(n)
    bounds = np.searchsorted(at, words.bounds)
    short = {m: words.grams(m) for m in range(1, n) if (words.counts == m).any()}
    for i, count in enumerate(words.counts):
        if count in short:
            hashes, starts = short[count]
            yield hashes[np.searchsorted(starts, words.bounds[i]):][:1]
        else:
            yield np.unique(grams[bounds[i]:bounds[i + 1]])


def set_key(tokens: np.ndarray) -> int:
    """One 64-bit key for a set of tokens."""
    return int(mix(np.array([tokens.sum(dtype=np.uint64) + np.uint64(len(tokens))]))[0].astype(np.int64))


def _parity(tokens: np.ndarray, bits: int) -> np.ndarray:
    """A sketch with one bit for each group of tokens: whether their number is
    odd.  Of two sketches at most as many bits differ as tokens do."""
    group = tokens >> np.uint64(65 - bits.bit_length())
    odd = np.bincount(group.astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _described(texts: DataFrame, n: int) -> DataFrame:
    """Per document its set's size, key and sketch; and per task the buckets
    of tokens that are clearly above the average."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int32)
        names = ["id", "n", "key", "b0", "b1", "b2", "b3", "sketch", "bucket", "count"]
        for batch in batches:
            for words in hashed_words(batch.column(1), NOT_SPACE):
                rows, wide = [], []
                for tokens in shingle_sets(words, n):
                    seen[(tokens & np.uint64(BUCKETS - 1)).astype(np.int64)] += 1
                    rows.append((len(tokens), set_key(tokens), *_parity(tokens, 256).tolist()))
                    wide.append(_parity(tokens, SKETCH_BITS))
                bounds = np.arange(len(rows) + 1, dtype=np.int32) * (SKETCH_BITS // 64)
                columns = [*(pa.array(c, pa.int64()) for c in zip(*rows)),
                           pa.ListArray.from_arrays(bounds, np.concatenate(wide))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(rows)), *columns, *[pa.nulls(len(rows), pa.int64())] * 2],
                    names=names)
        mean = seen.mean()
        frequent = np.flatnonzero(seen > mean + 6 * np.sqrt(mean) + 3)
        nothing = pa.nulls(len(frequent), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [nothing] * 7 + [pa.nulls(len(frequent), pa.list_(pa.int64())), pa.array(frequent), pa.array(seen[frequent].astype(np.int64))], names=names)

    return texts.mapInArrow(scan, "id bigint, n bigint, key bigint, b0 bigint, b1 bigint, b2 bigint, b3 bigint, "
                                  "sketch array<bigint>, bucket bigint, count bigint")


def prefix(tokens: np.ndarray, weight: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set and how many of its tokens a partner must share.

    ``weight`` is the estimated frequency of each token.  Every length is
    safe; the one with the least scanning and verifying is taken."""
    n = len(tokens)
    order = np.argsort(weight, kind="stable")
    length = n - -(-percent * n // 100) + 1
    scanned = np.cumsum(weight[order[:length + MAX_MATCHES - 1]])
    costs = [scanned[min(length + m, len(scanned)) - 1] * (1 + 20 / (m + 1)) for m in range(MAX_MATCHES)]
    matches = int(np.argmin(costs)) + 1 if n >= length + MAX_MATCHES - 1 else 1
    return tokens[order[:length + matches - 1]], matches


def _prefixes(texts: DataFrame, n: int, percent: int, frequent) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(BUCKETS, np.int64)
        weights[frequent.value[0]] = frequent.value[1]
        for batch in batches:
            done = set()
            for words in hashed_words(batch.column(1), NOT_SPACE):
                tokens, keys, matches = [], [], []
                for found in shingle_sets(words, n):
                    key = set_key(found)
                    if not len(found) or key in done:
                        continue
                    done.add(key)
                    first, m = prefix(found, weights[(found & np.uint64(BUCKETS - 1)).astype(np.int64)], percent)
                    tokens.append(first)
                    keys.append(np.full(len(first), key))
                    matches.append(np.full(len(first), m, np.int8))
                if tokens:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(keys)),
                         pa.array(np.concatenate(matches))], names=["token", "key", "matches"])

    return texts.mapInArrow(scan, "token bigint, key bigint, matches tinyint")


def _whole_sets(texts: DataFrame, n: int, wanted) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            keep = may_contain(wanted.value, np.asarray(ids.fill_null(0))) & np.asarray(ids.is_valid())
            for words in hashed_words(batch.column(1).filter(pa.array(keep)), NOT_SPACE):
                sets = [s for s in shingle_sets(words, n) if len(s)]
                if sets:
                    bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([set_key(s) for s in sets], pa.int64()),
                         pa.ListArray.from_arrays(bounds, np.concatenate(sets).view(np.int64))],
                        names=["key", "tokens"])

    return texts.mapInArrow(scan, "key bigint, tokens array<bigint>")


def _comparable(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Keys, sizes, sketches and components of classes, in the order of their keys."""
    rows = rows.sort_values("key")
    keys, size, component = (rows[name].to_numpy(np.int64) for name in ("key", "n", "component"))
    sketch = np.stack(rows["sketch"].to_list()).view(np.uint64)  # numpy counts the bits of a signed number's absolute value
    return keys, size, sketch, component


def near(one: int, left: tuple, right: tuple, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which classes of ``right`` may be similar to the one of ``left``, by their sizes
    and sketches, and are in another component; and how much the sketches differ."""
    _, size, sketch, component = left
    _, sizes, sketches, components = right
    differ = np.bitwise_count(sketches ^ sketch[one]).sum(1, dtype=np.int64)
    found = np.flatnonzero((differ * (100 + percent) <= (sizes + size[one]) * (100 - percent))
                           & (np.minimum(sizes, size[one]) * 100 >= np.maximum(sizes, size[one]) * percent)
                           & (components != component[one]))
    return found, differ[found]


def _pairs(left: list[int], right: list[int]) -> pd.DataFrame:
    left, right = np.array(left, np.int64), np.array(right, np.int64)
    return pd.DataFrame({"key_l": np.minimum(left, right), "key_r": np.maximum(left, right)})


def deal_with_pivots(tokens: DataFrame) -> DataFrame:
    """Classes of frequent tokens (token, key, classes) cut into blocks, each of which
    also holds the group's pivots."""
    blocks = F.ceil(F.col("classes") / BLOCK).cast("int")
    is_pivot = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1 << 20)) * F.col("classes") < PIVOTS << 20
    return tokens.select("token", "key", F.explode(
        F.when(is_pivot, F.sequence(F.lit(0), blocks - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("key"), blocks).cast("int")))).alias("block"))


def _nearest_in_groups(tokens: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """For each class of a frequent token the closest class before it in its block."""
    def closest(rows: pd.DataFrame) -> pd.DataFrame:
        every = _comparable(rows)
        left, right = [], []
        for i in range(1, len(rows)):
            found, differ = near(i, every, tuple(part[:i] for part in every), percent)
            if len(found):
                left.append(every[0][found[np.argmin(differ)]])
                right.append(every[0][i])
        return _pairs(left, right)

    described = classes.select("key", "n", "sketch", F.col("key").alias("component"))
    return (deal_with_pivots(tokens).join(described, "key").groupBy("token", "block")
            .applyInPandas(closest, "key_l bigint, key_r bigint").distinct())


def deal_unconnected(tokens: DataFrame, components: DataFrame) -> DataFrame:
    """Of each group of classes that share a frequent token, those outside its
    largest component (``is_rest``) in blocks ``i``, and all of them in blocks ``j``, so
    that each pair of blocks meets.  A connected group has no rows."""
    members = save_intermediate(
        tokens.select("token", "key").join(components.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key")), "members")
    parts = members.groupBy("token", "component").agg(F.count("*").alias("size"))
    groups = save_intermediate(
        parts.groupBy("token").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("all"))
        .select("token", F.col("main.component").alias("main"), "all", (F.col("all") - F.col("main.size")).alias("rest"))
        .filter("rest > 0"), "open-groups")
    placed = members.join(groups, "token")
    blocks = lambda size: F.ceil(F.col(size) / BLOCK).cast("int")
    own = lambda size: F.pmod(F.xxhash64("key"), blocks(size)).cast("int")
    each = lambda size: F.explode(F.sequence(F.lit(0), blocks(size) - 1))
    return (placed.select("token", "key", "component", F.lit(False).alias("is_rest"), own("all").alias("j"), each("rest").alias("i"))
            .unionByName(placed.filter("component != main").select(
                "token", "key", "component", F.lit(True).alias("is_rest"), own("rest").alias("i"), each("all").alias("j"))))


def _unconnected_in_groups(tokens: DataFrame, classes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """All pairs of classes that share a frequent token, may be similar and are not
    connected."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = [], []
        if rows["is_rest"].nunique() == 2:
            rest, every = (_comparable(rows[rows["is_rest"] == side]) for side in (True, False))
            for i, key in enumerate(rest[0]):
                found = every[0][near(i, rest, every, percent)[0]]
                left += [key] * len(found)
                right += found.tolist()
        return _pairs(left, right)

    return (deal_unconnected(tokens, components).join(classes.select("key", "n", "sketch"), "key").groupBy("token", "i", "j")
            .applyInPandas(compare, "key_l bigint, key_r bigint").distinct())


def _candidate_pairs(tokens: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that share enough rare tokens and may be similar."""
    sized = tokens.join(classes.drop("doc", "sketch"), "key")
    names = ["key", "matches", "n", "b0", "b1", "b2", "b3"]
    left = sized.select("token", *[F.col(c).alias(f"{c}_l") for c in names])
    right = sized.select("token", *[F.col(c).alias(f"{c}_r") for c in names])
    # A similarity of p % allows (100 - p) / (100 + p) of both sizes to differ.
    may_differ = lambda bits: bits * (100 + percent) <= (F.col("n_l") + F.col("n_r")) * (100 - percent)
    differ = sum((F.bit_count(F.col(f"b{i}_l").bitwiseXOR(F.col(f"b{i}_r"))) for i in range(4)), F.lit(0))
    near = (F.least("n_l", "n_r") * 100 >= F.greatest("n_l", "n_r") * percent) & may_differ(differ)
    pairs = (left.join(right, "token").filter(F.col("key_l") < F.col("key_r")).filter(near)
             .groupBy("key_l", "key_r")
             .agg(F.count("*").alias("shared"), F.least(F.first("matches_l"), F.first("matches_r")).alias("needed"))
             .filter("shared >= needed").select("key_l", "key_r"))
    of = lambda side: classes.select(*[F.col(c).alias(f"{c}_{side}") for c in ("key", "n", "sketch")])
    differ = F.aggregate(F.zip_with("sketch_l", "sketch_r", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, bits: total + bits)
    return (pairs.join(of("l"), "key_l").join(of("r"), "key_r").filter(may_differ(differ)).select("key_l", "key_r"))


def _links(pairs: DataFrame, texts: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar.  Sets are made only of the
    documents that stand for these classes."""
    pairs = save_intermediate(pairs.distinct(), "pairs")
    compared = pairs.select("key_l").union(pairs.select("key_r")).distinct()
    needed = save_intermediate(compared.join(classes, F.col("key_l") == F.col("key")).select("doc"), "compared")
    wanted = texts.sparkSession.sparkContext.broadcast(key_filter(needed, "doc"))
    common = F.size(F.array_intersect("tokens_l", "tokens_r"))
    with passing_table(_whole_sets(texts, words, wanted), "whole-sets") as sets:
        sets = sets.dropDuplicates(["key"])  # copies whose ids share bits of the filter pass as well
        of = lambda side: sets.select(F.col("key").alias(f"key_{side}"), F.col("tokens").alias(f"tokens_{side}"))
        return save_intermediate(
            pairs.join(of("l"), "key_l").join(of("r"), "key_r")
            .filter(common * 100 >= (F.size("tokens_l") + F.size("tokens_r") - common) * percent)
            .select(F.col("key_l").alias("a"), F.col("key_r").alias("b")), "links")


def _unconnected(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs whose ends are in different components."""
    of = lambda side: found.select(F.col("node").alias(f"key_{side}"), F.col("component").alias(f"in_{side}"))
    return (pairs.join(of("l"), "key_l", "left").join(of("r"), "key_r", "left")
            .filter(F.coalesce("in_l", "key_l") != F.coalesce("in_r", "key_r")).select("key_l", "key_r"))


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = 5, percent: int = 80) -> DataFrame:
    """Per document ``n_shingles`` (distinct runs of ``words`` words) and
    ``component_id``: the smallest id that it reaches over links between
    documents whose sets have a Jaccard similarity of at least ``percent`` %.

    Words are separated by white space; ASCII case does not matter.  A text of
    fewer words is one run; empty and null texts have none and link with
    nothing.  Ids are integers; a row without an id keeps a null component."""
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    with passing_table(_described(texts, words), "sets") as described:
        top = (described.groupBy("bucket").agg(F.sum("count").alias("count")).filter("bucket is not null")
               .orderBy(F.desc("count"), "bucket").limit(FREQUENT_BUCKETS).toPandas())
        of_documents = save_intermediate(described.filter("bucket is null").select("id", "n", "key"), "document-sets")
        classes = save_intermediate(
            described.filter("bucket is null and n > 0 and id is not null").groupBy("key")
            .agg(F.min("id").alias("doc"), *[F.first(c).alias(c) for c in ("n", "b0", "b1", "b2", "b3", "sketch")]),
            "classes")
    frequent = spark.sparkContext.broadcast((top["bucket"].to_numpy(np.int64), top["count"].to_numpy(np.int64)))

    with passing_table(_prefixes(texts.filter("id is not null"), words, percent, frequent), "prefixes") as saved:
        # Dealt by token once, for all of the steps up to the tokens that classes share.
        prefixes = saved.repartition("token")
        shared = (prefixes.groupBy("token").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                  .filter("low < high").select("token"))
        tokens = prefixes.join(shared, "token").distinct()
        sized = save_intermediate(
            tokens.join(tokens.groupBy("token").agg(F.count("*").alias("classes")), "token"), "shared-tokens")
    rare, common = sized.filter(F.col("classes") <= PAIR_LIMIT), sized.filter(F.col("classes") > PAIR_LIMIT)
    pairs = save_intermediate(_candidate_pairs(rare, classes, percent), "pairs")

    # Most candidates are links, so one partner of each class comes first, and
    # then only pairs that are not yet connected.
    nearest = pairs.groupBy("key_r").agg(F.min("key_l").alias("key_l")).select("key_l", "key_r")
    first = _links(nearest.union(_nearest_in_groups(common, classes, percent)), texts, classes, words, percent)
    found = connected_components(first)
    rest = _unconnected(pairs, found).union(_unconnected_in_groups(common, classes, found, percent))
    links = first.union(_links(rest, texts, classes, words, percent))
    docs = classes.select("key", "doc")
    by_document = (links.join(docs.select(F.col("key").alias("a"), F.col("doc").alias("from")), "a")
                   .join(docs.select(F.col("key").alias("b"), F.col("doc").alias("to")), "b").select("from", "to"))
    components = connected_components(by_document)
    resolved = (docs.join(components, F.col("doc") == F.col("node"), "left")
                .select("key", F.coalesce("component", "doc").alias("component")))
    return (of_documents.withColumn("key", F.when(F.col("n") > 0, F.col("key")))
            .join(resolved, "key", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))
