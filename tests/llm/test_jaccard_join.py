import random
import re

import pyarrow as pa
import pytest

from wordloom.llm.jaccard_join import (
    _links, deal_unconnected, deal_with_pivots, set_key, shingle_sets, similar_documents)
from wordloom.llm.membership import FILTER_BITS
from wordloom.llm.words import NOT_SPACE, hashed_words


def brute_force(rows, n, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[j:j + n]) for j in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}
    label = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {(i, len(sets[i]), label[i]) for i in ids}


def corpus(seed):
    """Made-up texts: families of near copies, one of them large, exact
    copies, a passage that many share, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = [rng.choice(words) for _ in range(40)]
    texts = [None, "", "  ", "one", "ONE", "one two", "a\tb\nc", "same " * 60, "same " * 70]
    for family in range(8):
        base = [rng.choice(words) for _ in range(rng.choice([12, 60, 200]))] + passage * (family % 2)
        for _ in range(130 if family == 3 else 6):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [(1000 - i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, n, percent):
    rows = corpus(n)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, key int, token string")
    got = {tuple(r) for r in similar_documents(df.repartition(3), words=n, percent=percent).collect()}
    assert got == brute_force(rows, n, percent)


def test_no_rows_and_rows_without_id(spark):
    schema = "doc_id bigint, text string"
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (5, "a b c d e f")], schema)
    assert sorted(map(tuple, similar_documents(rows).collect()), key=str) == [(2, 2, 2), (5, 2, 2), (None, 2, None)]


def test_copies_whose_ids_share_filter_bits_are_compared_once(spark):
    one = " ".join(f"w{i}" for i in range(60))
    rows = [(side + copy * FILTER_BITS, one + " more" * side) for copy in range(5) for side in (0, 1)]
    texts = spark.createDataFrame(rows, "id bigint, text string")
    key = lambda text: set_key(next(iter(shingle_sets(next(iter(hashed_words(pa.array([text]), NOT_SPACE))), 3))))
    keys = [key(rows[0][1]), key(rows[1][1])]
    classes = spark.createDataFrame([(keys[0], 0), (keys[1], 1)], "key bigint, doc bigint")
    pairs = spark.createDataFrame([tuple(keys)], "key_l bigint, key_r bigint")
    assert _links(pairs, texts, classes, 3, 80).count() == 1


def test_large_group_of_near_copies_is_one_component(spark):
    """5,000 made-up near copies of one text."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(5000):
        copy = list(base)
        for _ in range(2):
            copy[rng.randrange(120)] = f"x{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(copy)))
    found = similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_work_on_a_group_grows_with_its_size(spark):
    group = lambda n: spark.range(n).selectExpr("1L token", "id key", f"{n}L classes")
    assert deal_with_pivots(group(5000)).count() < 1.3 * 5000
    assert deal_with_pivots(group(50_000)).count() < 1.3 * 50_000
    connected = spark.range(5000).selectExpr("id node", "0L component")
    assert deal_unconnected(group(5000), connected).count() == 0
    # 299 classes are apart from the others: one block of them against all blocks.
    assert deal_unconnected(group(5000), connected.filter("node >= 300")).count() == 5000 + 299 * 10
