"""A manifest of hash trees that proves which rows a dataset holds.

The rows of each group (say, of each language) are the leaves of a tree in which
every node is the hash of up to ``ARITY`` nodes below it.  The roots of the groups are the
leaves of one more tree, whose root stands for the whole dataset.  A row's proof
are the hashes beside its path to the root: with them, anyone who has the root
can check the row without the rest of the data.

Nodes are logged in the order in which they are complete (postorder).  A builder takes an
aligned run of ``ARITY ** levels`` leaves and writes the whole subtree as one piece of
the log; further builders do the same with the subtrees' roots.  The sizes of the
subtrees give every node's position in the log, so the hashes of a proof are
looked up by position, and nothing has to search or to hold a whole tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import save_intermediate

ARITY = 8
LEVELS = 4  # of the subtree that one builder makes

NODES = "tree string, n bigint, level int, index bigint, at bigint, digest string, root boolean"
PATH = "array<struct<before:string,after:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 (hex) of a row's fields, each with its length in bytes, or ``-`` if it is
    missing, so that different rows never give the same input."""
    text = lambda field: F.concat(F.octet_length(field.cast("string")).cast("string"), F.lit(":"), field.cast("string"))
    return F.sha2(F.concat(*[F.coalesce(text(field), F.lit("-")) for field in fields]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the hashes beside its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One hash for all the hashes of a proof, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def height(leaves: int) -> int:
    """Levels above the leaves until a single node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // ARITY), levels + 1
    return levels


def log_position(level: int, index: int, leaves: int) -> int:
    """How many nodes of a tree are complete before the ``index``-th of a level."""
    end = min((index + 1) * ARITY ** level, leaves)
    below = sum(-(-end // ARITY ** j) for j in range(level + 1)) - 1
    return below + sum(index // ARITY ** (j - level) for j in range(level + 1, height(leaves) + 1))


def subtree(digests: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level over some neighbouring nodes, these included."""
    out = [digests]
    for _ in range(levels):
        below = out[-1]
        out.append([sha256("".join(below[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(below), ARITY)])
    return out


@dataclass
class Trees:
    """``runs`` has one row per aligned run of leaves: its ``ids``, their ``claimed``
    digests and the run's piece of the log.  ``upper`` has the nodes above."""

    runs: DataFrame
    upper: DataFrame
    levels: int

    @property
    def roots(self) -> DataFrame:
        return self.upper.filter("root").select("tree", "digest")

    def log(self) -> DataFrame:
        """All nodes as (tree, at, digest); ``at`` is the place in the tree's log."""
        low = self.runs.select("tree", "first", F.posexplode("log").alias("i", "digest"))
        # A run's own root is in both tables.
        return (low.select("tree", (F.col("first") + F.col("i")).alias("at"), "digest")
                .union(self.upper.filter(F.col("level") > self.levels).select("tree", "at", "digest")))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``index`` in its tree, by id and digest, and the tree's
    number of leaves ``n``.  The leaves are sorted in ranges; no task sees a whole tree."""
    order = ["tree", "id", "digest"]
    placed = save_intermediate(
        leaves.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "sorted-leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
             .select("tree", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("size").over(tree).alias("n")))
    return placed.join(parts, ["tree", "part"]).withColumn("index", F.col("row") + F.col("shift"))


def _build_run(rows: pa.Table, depth: int) -> pa.Table:
    rows = rows.sort_by("index")
    tree, n, start = (rows.column(name)[0].as_py() for name in ("tree", "n", "index"))
    levels = subtree(rows.column("digest").to_pylist(), min(depth, height(n)))
    log = [""] * sum(map(len, levels))
    first = log_position(0, start, n)
    for level, nodes in enumerate(levels):
        for i, digest in enumerate(nodes):
            log[log_position(level, start // ARITY ** level + i, n) - first] = digest
    whole = lambda name: pa.array([rows.column(name).to_pylist()], pa.list_(rows.column(name).type))
    return pa.table({"tree": [tree], "n": [n], "run": [start // ARITY ** depth], "first": [first],
                     "ids": whole("id"), "claimed": whole("claimed"), "log": [log]})


def _build_upper(rows: pa.Table, depth: int) -> pa.Table:
    rows = rows.sort_by("index")
    tree, n, level, start = (rows.column(name)[0].as_py() for name in ("tree", "n", "level", "index"))
    top = height(n)
    out = []
    for up, nodes in enumerate(subtree(rows.column("digest").to_pylist(), min(depth, top - level))[1:], 1):
        begin = start // ARITY ** up
        out += [(tree, n, level + up, begin + i, log_position(level + up, begin + i, n), digest, level + up == top)
                for i, digest in enumerate(nodes)]
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
    names = ["tree", "n", "level", "index", "at", "digest", "root"]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], names=names)


def build_trees(leaves: DataFrame, levels: int = LEVELS) -> Trees:
    """Trees over leaves (tree, id, digest, claimed), ordered by id; missing ids come
    first, and leaves that share an id are ordered by digest."""
    kind = leaves.schema["id"].dataType.simpleString()
    numbered, size = _numbered(leaves), ARITY ** levels
    runs = save_intermediate(
        numbered.groupBy("tree", F.floor(F.col("index") / size).alias("run")).applyInArrow(
            lambda rows: _build_run(rows, levels), f"tree string, n bigint, run bigint, first bigint, ids array<{kind}>, "
                        "claimed array<string>, log array<string>"), "tree-runs")
    top = F.element_at("log", -1)
    nodes = runs.select("tree", "n", F.lit(levels).alias("level"), F.col("run").alias("index"),
                        (F.col("first") + F.size("log") - 1).alias("at"), top.alias("digest"), (F.col("n") <= size).alias("root"))
    upper = nodes
    for level in range(levels, height(runs.agg(F.max("n")).first()[0] or 0), levels):
        nodes = save_intermediate(
            nodes.filter((F.col("level") == level) & ~F.col("root"))
            .groupBy("tree", F.floor(F.col("index") / size).alias("run"))
            .applyInArrow(lambda rows: _build_upper(rows, levels), NODES), "tree-nodes")
        upper = upper.union(nodes)
    return Trees(runs, upper, levels)


def _paths_above(trees: Trees) -> DataFrame:
    """Per run the hashes beside the path from its root up, found by position."""
    depth = trees.levels

    def addresses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for tree, n, run in zip(*(batch.column(name).to_pylist() for name in ("tree", "n", "run"))):
                index, size = run, -(-n // ARITY ** depth)
                for level in range(depth, height(n)):
                    start = index // ARITY * ARITY
                    out += [(tree, run, level, i > index, log_position(level, i, n))
                            for i in range(start, min(start + ARITY, size)) if i != index]
                    if size - start == 1:  # a node without others on its level still has a parent
                        out.append((tree, run, level, False, None))
                    index, size = index // ARITY, -(-size // ARITY)
            if out:
                kinds = [pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 names=["tree", "run", "level", "after", "at"])

    wanted = trees.runs.select("tree", "n", "run").mapInArrow(
        addresses, "tree string, run bigint, level int, after boolean, at bigint")
    found = wanted.join(trees.upper.select("tree", "at", "digest"), ["tree", "at"], "left")
    beside = lambda after: F.array_join(F.transform(F.filter(
        "nodes", lambda node: node["after"] == after), lambda node: node["digest"]), "")
    return (found.groupBy("tree", "run", "level")
            .agg(F.array_sort(F.collect_list(F.struct("at", "after", "digest"))).alias("nodes"))
            .groupBy("tree", "run").agg(F.array_sort(F.collect_list(F.struct(
                "level", beside(False).alias("before"), beside(True).alias("after")))).alias("levels"))
            .select("tree", "run", F.transform("levels", lambda x: F.struct(x["before"], x["after"])).cast(PATH).alias("above")))


def leaf_paths(trees: Trees) -> DataFrame:
    """Per leaf its tree, id, digest, claimed digest, and the ``path`` for ``fold``."""
    kind, depth = trees.runs.schema["ids"].dataType.elementType.simpleString(), trees.levels

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                run = batch.slice(row, 1)
                tree, n, start, first, log = (run.column(c)[0].as_py() for c in ("tree", "n", "run", "first", "log"))
                ids, claimed = run.column("ids").flatten(), run.column("claimed").flatten()
                levels, size = min(depth, height(n)), len(ids)
                paths = [[]]
                for level in range(levels - 1, -1, -1):
                    begin = start * ARITY ** (depth - level)
                    nodes = [log[log_position(level, begin + i, n) - first] for i in range(-(-size // ARITY ** level))]
                    beside = lambda i: {"before": "".join(nodes[i - i % ARITY:i]),
                                        "after": "".join(nodes[i + 1:i - i % ARITY + ARITY])}
                    paths = [[beside(i), *paths[i // ARITY]] for i in range(len(nodes))]
                digests = [log[log_position(0, start * ARITY ** depth + i, n) - first] for i in range(size)]
                path = pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * size), pa.array([start] * size, pa.int64()), ids, pa.array(digests), claimed, path],
                    names=["tree", "run", "id", "digest", "claimed", "inside"])

    inside = trees.runs.mapInArrow(
        scan, f"tree string, run bigint, id {kind}, digest string, claimed string, inside {PATH}")
    above = save_intermediate(_paths_above(trees), "paths-above")
    return inside.join(above, ["tree", "run"], "left").select(
        "tree", "id", "digest", "claimed",
        F.concat("inside", F.coalesce("above", F.array().cast(PATH))).alias("path"))


def prove_rows(rows: DataFrame, group_col: str, id_col: str, leaf_col: str, claimed_col: str | None = None,
              levels: int = LEVELS) -> DataFrame:
    """Build the manifest and check every row against it.

    ``leaf_col`` holds the digest of a row as it was recorded, ``claimed_col`` that of the
    row as it was received (by default the same).  Returns per row its id, ``leaf``,
    the root of its group (``subroot``) and of the dataset (``root``), the ``path`` of
    hashes that proves it, and ``folded_root``, the root that follows from the claimed
    digest: it equals ``root`` only if the row is unchanged.

    Groups are ordered by their UTF-8 bytes; rows without a group form one, which
    comes first.  A group of one row has its leaf as its root.  No rows give an
    empty result."""
    leaves = save_intermediate(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"),
        F.col(claimed_col or leaf_col).alias("claimed")), "leaves")
    groups = build_trees(leaves, levels)
    subroots = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest",
                                   F.col("digest").alias("claimed"))
    upper = save_intermediate(leaf_paths(build_trees(subroots, levels)).select(
        F.col("id").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("above"),
        fold(F.col("digest"), F.col("path")).alias("root")), "group-paths")
    found = leaf_paths(groups).join(upper, "tree").withColumn("path", F.concat("path", "above"))
    return found.select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "path",
                        fold(F.col("claimed"), F.col("path")).alias("folded_root"))
