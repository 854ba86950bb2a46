import re
from itertools import permutations

from wordloom.llm.filter_audit import audit_filters, possible_repeats, text_keys


def failures(rows):
    """Per row the letters of the filters that it fails, by plain Python."""
    out = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        failed += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        copy = i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows)
        out.append(failed + "E" * copy)
    return out


def brute_force(rows, good, toxic):
    failed, out = failures(rows), set()
    for part in {s or "" for _, _, s in rows}:
        mine = [(i, f) for (i, _, s), f in zip(rows, failed) if (s or "") == part]
        removed = {}
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                removed[order, step] = (letter, len(left), len(gone), sum(letter in f for _, f in mine) - len(gone),
                                        sum(f == letter for _, f in mine), sum(i in good for i in gone),
                                        sum(i in toxic for i in gone))
        for (order, step), (letter, *counts) in removed.items():
            everywhere = sum(c[2] for c in removed.values() if c[0] == letter)
            out.add((part, "".join(order), step + 1, *counts, everywhere))
    return out


def corpus():
    """Made-up texts with every kind of failure, copies and odd rows."""
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", " \t", "short", prose, prose, prose.replace("word1", "Word1"), prose.upper(), prose + " #1",
             "same " * 80, "same " * 80, "SAME & " * 90, prose + " é", prose * 50, "short"]
    rows = [(50 - i, t, ["web", None, "", "books"][i % 4]) for i, t in enumerate(texts)]
    return rows + [rows[4], (None, prose, "web"), (None, prose, "web")]


def test_every_order_equals_applying_the_filters(spark):
    rows = corpus()
    df = spark.createDataFrame([(*r, 1, "x") for r in rows],
                               "doc_id bigint, text string, source string, mask int, part string")
    labels = spark.createDataFrame([(50, 1, 0, 1), (46, 1, 1, 1), (46, 0, 0, 1), (45, None, 1, 1), (None, 1, 1, 1)],
                                   "doc_id bigint, quality int, toxic int, n int")
    got = audit_filters(df.repartition(4), labels)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, {50, 46}, {46, 45})


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert audit_filters(df, labels).count() == 0


def test_single_texts_are_cleared_and_no_repeat_is(spark):
    texts = spark.range(20_000).selectExpr("concat('text ', id % 19000) text").select(*text_keys("text"))
    keys = {r["key"] for r in possible_repeats(texts).collect()}
    repeated = {r["key"] for r in texts.groupBy("key").count().filter("count > 1").collect()}
    assert repeated <= keys and len(keys - repeated) < 1000
