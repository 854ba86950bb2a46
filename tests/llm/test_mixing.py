import random
from collections import Counter

from wordloom.llm.mixing import mix_sources, route, targets


def test_targets_stop_at_the_cap_and_share_the_rest():
    assert targets([10, 100, 100], [1, 1, 1], 210, 3) == [30, 90, 90]
    assert targets([], [], 0, 3) == []


def test_overlapping_patterns_are_rerouted():
    # The first pattern may serve both sources, the second only source 0.
    assert route([10, 10], [[0, 1], [0]], [10, 10], 3) == [10, 10]


def test_null_and_empty_documents(spark):
    rows = [(1, "a b", "x"), (2, None, None), (3, "", "x"), (4, "c d e f", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r["doc_id"]: r for r in mix_sources(df, (1, 2)).collect()}
    assert len(got) == 4 and got[2]["taken"] == 0 and got[4]["target"] == 4.0 and got[4]["taken"] == 4


def test_each_source_comes_near_its_target(spark):
    """Made-up documents of uneven size in uneven sources, one long one, repeated rows."""
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(60), rng.choice(["a", "a", "a", "a", "b", None, "c", "d"]), 1) for i in range(6000)]
    rows += [(9000, "w " * 900, "a", 1), rows[0], rows[0]]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int").repartition(5)
    got = mix_sources(df, (1, 2, 3)).collect()

    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(text.split())
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, left, target = {s: i % 3 + 1 for i, s in enumerate(names)}, sum(sizes.values()), {}
    while open_ := [s for s in names if s not in target]:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = [s for s in open_ if share[s] > 3 * sizes[s]]
        target |= {s: 3 * sizes[s] for s in full} if full else share
        left -= sum(3 * sizes[s] for s in full)
    source = {i: s for i, _, s, _ in rows}
    taken = Counter()
    for r in got:
        own = source[r["doc_id"]]
        taken[own] += r["taken"]
        assert r["source_size"] == sizes[own] and abs(r["target"] - target[own]) < 1e-6 * target[own]
        assert r["taken"] <= 3 * r["size"] and r["taken"] == r["size"] * r["copies"]
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) < 0.05 * target[s] for s in names)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(df.repartition(3), (1, 2, 3)).collect()))
    assert mix_sources(df.limit(0), (1, 2, 3)).count() == 0
