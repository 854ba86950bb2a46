"""Toxicity and quality models on texts made up for these tests, measured on
documents whose labels they have not seen."""

import random

from wordloom.llm import quality, toxicity

DOCUMENTS = "doc_id bigint, text string, score int"
LABELS = "doc_id bigint, toxic int, quality int"
WORDS = [f"{a}{b}" for a in "ba ke lo mi nu".split() for b in "ra se ti vo lu na".split()]


def sentence(rng):
    return " ".join(rng.choice(WORDS) for _ in range(rng.randrange(4, 12))).capitalize() + "."


def made_documents():
    rng, texts, labels = random.Random(3), [], []
    for i in range(600):
        toxic, good = rng.random() < 0.3, rng.random() < 0.5
        parts = [sentence(rng) for _ in range(rng.randrange(3, 15))]
        if toxic:
            parts.insert(rng.randrange(len(parts)), f"You {rng.choice(WORDS)} {rng.choice(['grubble', 'snarfle'])}!")
        if not good:
            parts = [p.upper() + f" $$$ {rng.randrange(10**6)} >>> " * 3 for p in parts]
        texts.append((i, " ".join(parts), 7))
        labels.append((i, int(toxic), int(good)))
    return texts, labels


ODD = [(9000, None, 7), (9001, "", 7), (9002, " \n ", 7), (None, "No id.", 7)]


def accuracy(scored, labels, column, threshold):
    found = {r["doc_id"]: r["score"] for r in scored}
    unseen = [r for r in labels if r[0] % 3 == 0]
    return sum((found[r[0]] >= threshold) == bool(r[column]) for r in unseen) / len(unseen)


def test_toxicity_and_its_sentences(spark):
    texts, labels = made_documents()
    df = spark.createDataFrame(texts + ODD, DOCUMENTS).repartition(4)
    seen = spark.createDataFrame([r for r in labels if r[0] % 3] + [(None, 1, 1), (9001, None, None)], LABELS)
    rows = toxicity.score_toxicity(df, toxicity.train(df, seen)).collect()
    assert len(rows) == len(texts) + len(ODD)
    assert accuracy(rows, labels, 1, 0.3) >= 0.95
    blamed = [s for r in rows for s in r["offending"]]
    assert blamed and all("grubble" in s.lower() or "snarfle" in s.lower() for s in blamed)
    assert all(r["score"] == 0 for r in rows if r["doc_id"] in (9000, 9001, 9002))


def test_quality(spark):
    texts, labels = made_documents()
    df = spark.createDataFrame(texts + ODD, DOCUMENTS).repartition(4)
    seen = spark.createDataFrame([r for r in labels if r[0] % 3] + [(None, 1, 1), (9001, None, None)], LABELS)
    rows = quality.score_quality(df, quality.train(df, seen)).collect()
    assert len(rows) == len(texts) + len(ODD)
    assert accuracy(rows, labels, 2, 0.5) >= 0.95
    assert all(r["score"] == 0 for r in rows if r["doc_id"] in (9000, 9001, 9002))


def test_no_labels_and_no_documents(spark):
    df, none = spark.createDataFrame([(1, "Some text.", 7)], DOCUMENTS), spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], LABELS)
    assert toxicity.score_toxicity(df, toxicity.train(df, labels)).first()["score"] < 0.3
    assert 0 <= quality.score_quality(df, quality.train(df, labels)).first()["score"] <= 1
    assert toxicity.score_toxicity(none, toxicity.train(none, labels)).count() == 0
    assert quality.score_quality(none, quality.train(none, labels)).count() == 0
