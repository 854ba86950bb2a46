import random
import re

import pyarrow as pa
import pytest

from wordloom.llm import repeated_passages
from wordloom.llm.repeated_passages import remove_repeated_passages

KIND = "doc_id bigint, text string, key string, spans int"


def brute_force(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (i, _), own in zip(rows, words):
        for at in range(len(own) - window + 1):
            run = tuple(own[at:at + window])
            if i is not None:
                first[run] = min(i, first.get(run, i))
    out = []
    for (i, _), own in zip(rows, words):
        removed = {at + k for at in range(len(own) - window + 1)
                   if i is not None and first[tuple(own[at:at + window])] < i for k in range(window)}
        out.append((i, len(own), len(removed), " ".join(w for k, w in enumerate(own) if k not in removed)))
    return sorted(out, key=str)


def corpus(window):
    """Made-up texts: copies, a passage that most share, repeated lines, odd rows."""
    rng = random.Random(window)
    prose = lambda n: [rng.choice(["é", "Wort", "wort", *[f"w{i}" for i in range(300)]]) for _ in range(n)]
    passage, long = prose(window + 15), prose(4000)
    texts = [None, "", " \n", "one", " ".join(long), "same " * 3 * window, "same\t" * 2 * window,
             " ".join(passage[:window]), " ".join(passage[:window - 1]), " ".join(passage).upper()]
    for i in range(150):
        middle = passage if i % 3 else long[i * 20:i * 20 + rng.randrange(2 * window)]
        texts.append(rng.choice([" ", "\n", "  "]).join(prose(rng.randrange(60)) + middle + prose(rng.randrange(60))))
    texts += [texts[4], texts[20], texts[20] + " "]
    rng.shuffle(texts)
    return [(1000 - 2 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("window,bucket", [(50, 1 << 18), (50, 200), (12, 1 << 18)])
def test_equals_comparing_all_windows(spark, monkeypatch, window, bucket):
    monkeypatch.setattr(repeated_passages, "BUCKET_WINDOWS", bucket)  # small ones spread the shared passage
    rows = corpus(window)
    rows += [rows[3], (None, rows[3][1]), (rows[5][0], "another text under the same id")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], KIND).repartition(5)
    got = remove_repeated_passages(df, window=window, gram=6)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(rows, window)


def test_text_longer_than_a_block(spark):
    text = " ".join(f"w{i}" for i in range(250_000))
    df = spark.createDataFrame([(1, "start " + text), (2, text + " end")], "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in remove_repeated_passages(df).collect()}
    assert got[1]["kept"] == "start " + text and got[1]["n_removed"] == 0
    assert (got[2]["kept"], got[2]["n_words"], got[2]["n_removed"]) == ("end", 250_001, 250_000)


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], KIND)).count() == 0


def test_rows_of_a_bucket_name_open_windows():
    rows = pa.table({"id": [5, 7], "key": [1, 2], "minimiser": [9, 9], "at": pa.array([4, 0], pa.int32()),
                     "pieces": [2, 2], "words": ["a b c d", "b c d "]})
    found = repeated_passages.repeats_in_bucket(rows, 3).to_pylist()
    assert [(r["id"], r["start"], r["stop"], r["window"] is None) for r in found] == [
        (7, 0, 3, True), (5, 4, 7, False), (5, 5, 8, False)]
