"""Queries over a folder of small tables made up for these tests, checked by hand."""

import json

import pytest

from wordloom.plans import collocations as C
from wordloom.plans import reviews as Q

REVIEWS = [
    ("r1", "http://x/1", 5, "Awful thing! Bought in New Tarrow. Ask Alice."),
    ("r2", "http://x/2", 1, "Awful. Alice agrees."),
    ("r3", "http://x/3", 3, "Nothing to say"),
    ("r4", "http://x/4", 5, "Good \u00e9t\u00e9 2024."),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    def write(name, kind, *rows):
        spark.createDataFrame(list(rows), kind).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    fields = [dict(zip(("id", "link", "rating", "text"), r)) for r in REVIEWS]
    write("submissions", "client_id string, file_key int, path string, sent_at string, received_at timestamp_ntz, terminate boolean",
          *[("c", i, f"/{i}", None, None, False) for i in range(3)])
    write("review_lines", "path string, line_no bigint, line string",
          ("/0", 0, json.dumps({"reviews": fields[:2]})), ("/0", 1, json.dumps({"reviews": fields[2:3]})),
          ("/1", 0, json.dumps({"reviews": fields[3:]})))
    write("sentiment_lexicon", "word string, weight int", ("awful", -2), ("good", 1))
    write("entity_gazetteer", "phrase string, entity_type string", ("New Tarrow", "LOCATION"), ("Alice", "PERSON"), ("2024", "DATE"))
    write("sentiment_labels", "review_id string, sentiment string", ("r1", " very NEGATIVE"), ("r2", "Negative"), ("r3", "Neutral"),
          ("r3", "Positive"), ("r4", "Positive"), ("r4", "positive "), ("r9", "Neutral"), ("r2", None))
    # Forty pairs per decade whose words share nothing, one repeated line, and pairs with a common word.
    lines = [f"a{i} b{i}\t1990\t1" for i in range(40)] + ["a0 b0\t1991\t2", "a0 b0\t1991\t2", "של b1\t1992\t9", "x y\t2001\t3",
                                                        "x z\t2001\t1", "w z\t2002\t1"]
    write("ngram_lines", "line string", *[(line,) for line in lines])
    write("stop_words", "lang string, word string", ("heb", "של"))
    return root


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def test_tokens_are_numbered_by_sentence(spark, folder):
    got = rows(Q.tokenize_reviews(spark, folder), "file_key", "line_no", "pos", "sentence", "token", "word")
    words = {(0, 0, 0): ["Awful thing", "Bought in New Tarrow", "Ask Alice"], (0, 0, 1): ["Awful", "Alice agrees"],
             (0, 1, 0): ["Nothing to say"], (1, 0, 0): ["Good \u00e9t\u00e9 2024"]}
    assert got == sorted((*key, s, t, word) for key, text in words.items()
                         for s, sentence in enumerate(text) for t, word in enumerate(sentence.split()))


def test_entity_lists(spark, folder):
    assert rows(Q.format_entities(spark, folder), "file_key", "line_no", "pos", "entities_text") == [
        (0, 0, 0, "[New, Tarrow, Alice]"), (0, 0, 1, "[Alice]"), (0, 1, 0, "[]"), (1, 0, 0, "[]")]
    assert rows(Q.top_entities_per_type(spark, folder, k=1)) == [("LOCATION", "New", 1, 1), ("PERSON", "Alice", 2, 1)]


def test_counts_over_reviews(spark, folder):
    assert rows(Q.sarcasm_rate_per_file(spark, folder)) == [("c", 0, 3, 1, 1 / 3), ("c", 1, 1, 0, 0.0)]
    assert rows(Q.sentiment_rating_crosstab(spark, folder)) == [
        (1, "Very negative", 1, 0), (3, "Neutral", 1, 0), (5, "Positive", 1, 0), (5, "Very negative", 1, 1)]
    assert rows(Q.evaluate_sentiment_against_labels(spark, folder)) == [
        ("Negative", "Very negative", 1), ("Positive", "Positive", 1), ("Very negative", "Very negative", 1)]


def test_reports_are_paged(spark, folder):
    pages = {(r["file_key"], r["page"]): r["html"] for r in Q.write_html_reports(spark, folder, page_size=2).collect()}
    links = {key: [r[1] for r in REVIEWS if r[1] in html] for key, html in pages.items()}
    assert links == {(0, 0): ["http://x/1", "http://x/2"], (0, 1): ["http://x/3"], (1, 0): ["http://x/4"], (2, 0): []}
    assert all(html.startswith("<!DOCTYPE html>") and html.endswith("</html>") for html in pages.values())
    whole = {r["file_key"]: r["html"] for r in Q.review_client_reports(spark, folder, "c").collect()}
    assert whole == {r["file_key"]: r["html"] for r in Q.write_html_reports(spark, folder).collect()}
    assert Q.review_client_reports(spark, folder, "nobody").count() == 0


def test_sketches_of_pairs(spark, folder):
    assert rows(C.approx_distinct_pairs_per_decade(spark, folder)) == [(1990, 40), (2000, 3)]
    scores = {}
    for r in C.npmi_scores(spark, folder).collect():
        scores.setdefault(r["decade"], []).append(r["npmi"])
    quantiles = rows(C.npmi_quantiles_per_decade(spark, folder), "decade", "q", "npmi", "pairs")
    assert [(d, q, n) for d, q, _, n in quantiles] == [(d, q, n) for d, n in ((1990, 40), (2000, 3)) for q in (0.5, 0.9, 0.99, 0.999)]
    assert all(value in scores[decade] for decade, _, value, _ in quantiles)
    assert {v for d, q, v, _ in quantiles if d == 2000 and q == 0.5} == {sorted(scores[2000])[1]}


def test_default_stop_words_leave_out_function_words(spark, folder):
    given, default = (f(spark, folder) for f in (C.extract_collocations, C.extract_collocations_with_default_stop_words))
    assert rows(given.select("decade", "w1", "w2")) == rows(default.select("decade", "w1", "w2"))


def test_merging_counts_writes_only_the_decades_of_a_batch(spark, tmp_path):
    root, stops = f"{tmp_path}/counts", spark.createDataFrame([], "lang string, word string")
    lines = lambda *rows: spark.createDataFrame([(r,) for r in rows], "value string")
    written = lambda: {(p.parts[-3], p.name) for p in (tmp_path / "counts").glob("v*/pair_counts/decade=*")}
    assert C.load_counts(spark, root).count() == 0
    first = C.merge_counts(spark, root, lines("a b\t1991\t1", "a b\t2001\t2"), stops, "one")
    second = C.merge_counts(spark, root, lines("a b\t2002\t3", "c d\t2001\t1"), stops, "two")
    assert written() == {(first, "decade=1990"), (first, "decade=2000"), (second, "decade=2000")}
    assert C.merge_counts(spark, root, lines("a b\t2002\t3"), stops, "two") == second
    C.merge_counts(spark, root, lines("no count"), stops, "nothing valid")
    assert rows(C.load_counts(spark, root)) == [(1990, "a", "b", 1), (2000, "a", "b", 5), (2000, "c", "d", 1)]


def test_counts_saved_with_all_stages_can_grow(spark, folder, tmp_path):
    root = f"{tmp_path}/stages"
    C.save_stages(spark, C.ngram_lines(spark, folder), C._stop_words(spark, folder), root)
    before = rows(C.load_counts(spark, root))
    assert before == rows(C.bigram_counts(spark, folder), "decade", "w1", "w2", "c12")
    C.merge_counts(spark, root, spark.createDataFrame([("new pair\t1801\t4",)], "value string"), C._stop_words(spark, folder), "x")
    assert rows(C.load_counts(spark, root)) == sorted([*before, (1800, "new", "pair", 4)])
