"""Ranks per decade against plain sorting, with many ties."""

import random

import pytest

from wordloom.operators import collocations as C

SCORED = "decade int, w1 string, w2 string, npmi double"


def made_pairs():
    rng = random.Random(2)
    return [(rng.choice([1980, 1990]), f"a{i}", f"b{i}", rng.choice([1.0, rng.randrange(-900, 900) / 1000]))
            for i in range(5000)]


@pytest.mark.parametrize("k", [3, 1500])
def test_top_pairs(spark, k):
    rows = made_pairs()
    want = {(*r, n) for d in (1980, 1990) for n, r in enumerate(
        sorted((r for r in rows if r[0] == d), key=lambda r: (-r[3], r[1], r[2]))[:k], 1)}
    got = C.top_pairs_per_decade(spark.createDataFrame(rows, SCORED), k)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


@pytest.mark.parametrize("k", [3, 1500])
def test_top_scores(spark, k):
    rows, want = made_pairs(), set()
    for d in (1980, 1990):
        rank = {s: n for n, s in enumerate(sorted({r[3] for r in rows if r[0] == d}, reverse=True)[:k], 1)}
        want |= {(*r, rank[r[3]]) for r in rows if r[0] == d and r[3] in rank}
    got = C.top_scores_per_decade(spark.createDataFrame(rows, SCORED), k)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
