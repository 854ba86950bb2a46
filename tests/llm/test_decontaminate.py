import random
import re

from wordloom.llm.decontaminate import find_test_items


def tokens(text):
    low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(documents, items):
    windows = {}
    for item, text in items:
        w = tokens(text)
        n = min(len(w), 10)
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    out = set()
    for doc, text in documents:
        w, hit, found = tokens(text), set(), set()
        for n in range(1, 11):
            for i in range(len(w) - n + 1):
                if names := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= names
        out.add((doc, len(w), len(hit), tuple(sorted(found))))
    return out


def test_hits_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["alpha", "Beta", "gamma7", "été", "x"]) + rng.choice(["", "", "s", "9"])
    run = lambda n: [word() for _ in range(n)]
    items = [(i, " ".join(run(rng.choice([3, 7, 9, 10, 11, 14, 40])))) for i in range(30)]
    items += [(50, items[0][1]), (51, "x " * 30), (52, None), (53, ""), (54, "--- !!"), (55, "lonely")]
    documents = [(0, None), (1, ""), (2, "x-" * 200), (3, "a Lonely, word"), (4, "été")]
    for i in range(5, 60):
        parts = [run(rng.randrange(30)), tokens(rng.choice(items)[1]), run(5)]
        if i % 3 == 0:
            parts[1] = parts[1][:12]
        documents.append((i, ", ".join(w.upper() if i % 2 and w.isascii() else w for p in parts for w in p)))
    df = spark.createDataFrame([(*d, 7) for d in documents], "doc_id bigint, text string, mark int").repartition(3)
    found = find_test_items(df, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r[0], r[1], r[2], tuple(r[3])) for r in found.collect()} == brute_force(documents, items)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in find_test_items(documents, items).collect()] == [(1, 2, 0, [])]
    assert find_test_items(documents.limit(0), items).count() == 0
