import random
from collections import Counter

from pyspark.sql import functions as F

from wordloom.llm.order_minhash import add_fingerprint, as_text, likeness, with_next


def test_likeness_follows_edits_and_order(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(10_000)}" for _ in range(400)]
    text = " ".join(words)
    others = {
        "same": text,
        "edited": " ".join([*words[:100], "new", *words[101:]]),
        "swapped": " ".join(words[200:] + words[:200]),  # the same runs of words in another order
        "foreign": " ".join(f"v{i}" for i in range(400)),
        "empty": "", "null": None,
    }
    df = spark.createDataFrame([(k, text, v, 1) for k, v in others.items()], "kind string, a string, b string, word int")
    both = add_fingerprint(add_fingerprint(df, F.col("a"), "x"), F.col("b"), "y")
    rows = {r["kind"]: r for r in both.select("kind", likeness("x", "y").alias("near"), as_text("x").alias("x"),
                                              as_text("y").alias("y")).collect()}
    assert rows["same"]["near"] == 1 and rows["same"]["x"] == rows["same"]["y"]
    assert rows["edited"]["near"] >= 0.75
    assert 0.1 < rows["swapped"]["near"] < 0.75
    assert rows["foreign"]["near"] == rows["empty"]["near"] == rows["null"]["near"] == 0
    assert rows["empty"]["y"] == rows["null"]["y"] == "-" * 32


def test_order_counts_in_short_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        words = [f"w{rng.randrange(10_000)}" for _ in range(24)]
        rows.append((" ".join(words), " ".join(words[12:] + words[:12]), " ".join([*words[:23], "new"])))
    df = spark.createDataFrame(rows, "a string, moved string, edited string")
    for name in df.columns:
        df = add_fingerprint(df, F.col(name), f"of_{name}")
    moved, edited = df.agg(F.avg(likeness("of_a", "of_moved")), F.avg(likeness("of_a", "of_edited"))).first()
    # The halves share 20 of 28 k-mers either way; half of all pairs change their order.
    assert 0.1 < moved < 0.55 < 0.7 < edited


def same_parts(a, b, parts=4000):
    """Order MinHash in plain Python: the share of equal tuples, each picked from all k-mers."""
    def kmers(text):
        seen, out, words = Counter(), [], text.split()
        for i in range(len(words)):
            kmer = tuple(words[max(i - 2, 0):i + 1])
            out.append((kmer, seen[kmer]))
            seen[kmer] += 1
        return out
    a, b, rng = kmers(a), kmers(b), random.Random(0)
    equal = 0
    for _ in range(parts):
        order = {kmer: rng.random() for kmer in sorted({*a, *b})}
        pick = lambda kmers: sorted(sorted(range(len(kmers)), key=lambda i: order[kmers[i]])[:2])
        equal += [a[i] for i in pick(a)] == [b[i] for i in pick(b)]
    return equal / parts


def test_likeness_estimates_share_of_equal_tuples(spark):
    rows, expected = [], []
    for start in range(0, 60, 12):
        for copy in range(40):  # the same edit in other words
            words = [f"{copy}-{start}-{i % 50}" for i in range(60)]
            rows.append((start, " ".join(words), " ".join([*words[start:], *words[:start // 2], "new"])))
        expected.append(same_parts(*rows[-1][1:]))
    df = spark.createDataFrame(rows, "start int, a string, b string")
    near = add_fingerprint(add_fingerprint(df, F.col("a"), "x"), F.col("b"), "y").groupBy("start").agg(
        F.avg(likeness("x", "y")).alias("near")).orderBy("start").collect()
    assert all(abs(r["near"] - e) < 0.08 for r, e in zip(near, expected, strict=True)), (near, expected)


def test_repeated_words_and_empty_texts(spark):
    texts = ["la " * 50, "la " * 51, "one", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    near = add_fingerprint(df, F.col("text"), "x").select(likeness("x", "x").alias("near")).collect()
    assert [r["near"] for r in near] == [1.0] * 5


def test_next_document_by_id(spark):
    ids = [5, 6, 255, 256, 70_000, 3_000_000, 3_000_001]
    df = spark.createDataFrame([(i, f"t{i}") for i in reversed(ids)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["next_text"] for r in with_next(df.repartition(3), "doc_id", ["text"]).collect()}
    assert got == {i: f"t{j}" for i, j in zip(ids, ids[1:] + ids[:1])}
