"""Mix sources to target weights by min-cost flow.

Documents that belong to the same sources are one pattern.  Patterns supply
their words, each further repetition at a higher cost; sources demand their
target.  The cheapest flow from patterns to sources says how many words each
pattern gives.  Because a repetition costs the same wherever it happens, the
flow is found in layers: as much as possible with every document once, then with
every document twice, and so on, rerouting what earlier layers sent.  Only the
patterns and sources (names and sums) are on the driver.

A pattern then takes all its documents as often as its flow fills, and for the
rest the first documents in an order given by a seeded hash.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wordloom.session import save_intermediate

HASH_CELLS = 1 << 14


def targets(sizes: Sequence[float], weights: Sequence[float], total: float, max_repeats: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``max_repeats`` times its
    source's size; what is cut off is shared again among the others."""
    caps = [max_repeats * s for s in sizes]
    out, open_ = [0.0] * len(sizes), [i for i, w in enumerate(weights) if w > 0]
    left = float(total)
    while open_:
        scale = left / math.fsum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * scale > caps[i]]
        for i in full or open_:
            out[i] = float(caps[i]) if full else weights[i] * scale
        if not full:
            break
        left -= math.fsum(caps[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return out


def _augment(flow: list[dict[int, int]], users: list[set[int]], members: Sequence[Sequence[int]],
             free: list[int], need: list[int]) -> bool:
    """Send more words along one path from a pattern with free words to a
    source in need, taking flow back where that opens the way."""
    came: dict[tuple[str, int], tuple[str, int] | None] = {("p", p): None for p, f in enumerate(free) if f > 0}
    queue = deque(came)
    while queue:
        kind, i = node = queue.popleft()
        if kind == "s" and need[i] > 0:
            path = [node]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            steps = list(zip(path, path[1:]))
            amount = min([free[path[0][1]], need[i], *(flow[b[1]][a[1]] for a, b in steps if a[0] == "s")])
            for a, b in steps:
                p, s, sign = (a[1], b[1], 1) if a[0] == "p" else (b[1], a[1], -1)
                flow[p][s] = flow[p].get(s, 0) + sign * amount
                (users[s].add if flow[p][s] else users[s].discard)(p)
            free[path[0][1]] -= amount
            need[i] -= amount
            return True
        for j in members[i] if kind == "p" else users[i]:
            other = ("s" if kind == "p" else "p", j)
            if other not in came:
                came[other] = node
                queue.append(other)
    return False


def route(sizes: Sequence[int], members: Sequence[Sequence[int]], demand: Sequence[float],
          max_repeats: int) -> list[int]:
    """Words that each pattern gives, at most ``max_repeats`` times its size.

    ``members[p]`` are the sources of pattern p."""
    need = [round(d) for d in demand]
    flow: list[dict[int, int]] = [{} for _ in sizes]
    users: list[set[int]] = [set() for _ in need]
    for layer in range(1, max_repeats + 1):
        free = [layer * size - sum(f.values()) for size, f in zip(sizes, flow)]
        for p in sorted(range(len(sizes)), key=lambda p: len(members[p])):
            for s in members[p]:
                if amount := min(free[p], need[s]):
                    flow[p][s] = flow[p].get(s, 0) + amount
                    users[s].add(p)
                    free[p] -= amount
                    need[s] -= amount
        shared = any(len(m) > 1 for m in members)
        while shared and any(need) and any(free) and _augment(flow, users, members, free, need):
            pass
    return [sum(f.values()) for f in flow]


def word_count(text: Column) -> Column:
    """Number of words separated by white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def mix_sources(documents: DataFrame, weights: Sequence[float] | Mapping[str | None, float],
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often each document goes into a mix as large as the corpus.

    ``source_col`` holds a document's source or an array of its sources; null
    is a source too.  ``weights`` maps sources to weights (others weigh 0), or
    lists weights that the sources take in turn, in code point order, null
    last.  Returns the id, ``size`` (words), ``source_size`` and ``target`` of
    its source (sums over all of them if several), ``copies`` and ``taken``
    (size times copies).  The same input and seed give the same mix; rows that
    share an id are taken alike; empty texts have size 0."""
    source = F.col(source_col)
    if not isinstance(documents.schema[source_col].dataType, ArrayType):
        source = F.array(source.cast("string"))
    source = F.when(F.size(source) > 0, F.array_distinct(source)).otherwise(F.array(F.lit(None).cast("string")))
    sized = save_intermediate(documents.select(
        F.col(id_col).alias("id"), F.array_sort(source).alias("sources"), word_count(F.col(text_col)).alias("size"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(HASH_CELLS)).cast("int").alias("cell")), "sizes")

    patterns = sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()
    patterns.sort(key=lambda r: [(s is None, s or "") for s in r["sources"]])
    names = sorted({s for r in patterns for s in r["sources"]}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    members = [[number[s] for s in r["sources"]] for r in patterns]
    sizes = [r["size"] for r in patterns]
    source_sizes = [0] * len(names)
    for size, own in zip(sizes, members):
        for s in own:
            source_sizes[s] += size
    share = ([weights.get(s, 0) for s in names] if isinstance(weights, Mapping)
             else [weights[i % len(weights)] for i in range(len(names))])
    target = targets(source_sizes, share, sum(sizes), max_repeats)
    given = route(sizes, members, target, max_repeats)

    plan = documents.sparkSession.createDataFrame(
        [(r["sources"], *(divmod(g, size) if size else (0, 0)), sum(source_sizes[s] for s in own),
          math.fsum(target[s] for s in own)) for r, g, size, own in zip(patterns, given, sizes, members)],
        "plan_sources array<string>, whole bigint, rest bigint, source_size bigint, target double")
    same = F.col("sources").eqNullSafe(F.col("plan_sources"))
    # One more copy goes to the cells of the hash order that fit into the rest.
    before = Window.partitionBy("sources").orderBy("cell")
    cells = (sized.groupBy("sources", "cell").agg(F.sum("size").alias("cell_size"))
             .withColumn("upto", F.sum("cell_size").over(before)).join(plan, same)
             .filter("upto - cell_size / 2 <= rest and rest > 0")
             .groupBy("plan_sources").agg(F.max("cell").alias("last")))
    decided = plan.join(cells.withColumnRenamed("plan_sources", "cut_sources"),
                        F.col("plan_sources").eqNullSafe(F.col("cut_sources")), "left")
    copies = (F.col("whole") + F.when(F.col("cell") <= F.col("last"), 1).otherwise(0)).cast("int")
    return (sized.join(F.broadcast(decided), same).withColumn("copies", copies)
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies"))
