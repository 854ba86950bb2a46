"""Reports on reviews, checked by hand on small tables made up for these tests."""

import json
from datetime import datetime

import pytest

from wordloom.operators.ngrams import default_stop_words
from wordloom.operators.annotate import annotate_with_model, labels_frame
from wordloom.plans import reviews as Q
from wordloom.sources import review_io


def review(id, text, rating, date="2020-03-04T00:00:00Z"):
    return {"id": id, "link": "http://x/" + str(id), "text": text, "rating": rating, "date": date}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("reviews"))
    lines = [
        ("a", 0, json.dumps({"title": "Kettle", "reviews": [
            review("1", "Awful thing from Berlin. Berlin again.", 5), review("2", "Nice green tea. Strong green tea", 4),
            review(None, "Plain.", 3, "2020-13-01")]})),
        ("b", 0, json.dumps({"title": 7, "reviews": [review("1", "Nice copy.", 1), review("3", "Nice", 2, None)]})),
    ]
    tables = {
        "review_lines": (lines, "path string, line_no bigint, line string"),
        "submissions": ([("c", i, p, datetime(2020, 5, 1 + i), datetime(2020, 5, 1 + i), False)
                         for i, p in enumerate(["a", "b"])],
                        "client_id string, file_key int, path string, sent_at timestamp, received_at timestamp, "
                        "terminate boolean"),
        "sentiment_lexicon": ([("awful", -2), ("nice", 1)], "word string, weight int"),
        "entity_gazetteer": ([("Berlin", "LOCATION")], "phrase string, entity_type string"),
        "stop_words": ([("eng", "the")], "lang string, word string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_entities_count_once_per_review(spark, folder):
    assert [tuple(r) for r in Q.entity_sentiment_summary(spark, folder).collect()] == [
        ("Berlin", "LOCATION", 1, 1, 0, 0, 0, 0)]


def test_product_trend_counts_each_review_once(spark, folder):
    got = {tuple(r) for r in Q.product_review_trend(spark, folder).collect()}
    assert got == {("Kettle", "2020-03", 2, 4.5, 1, 0, 1, 1), ("Kettle", None, 1, 3.0, 0, 1, 0, 0),
                   (None, None, 1, 2.0, 0, 0, 1, 1)}


def test_review_pairs_stay_within_sentences(spark, folder):
    lines = Q.review_ngram_lines(Q.explode_reviews(spark, folder), Q.register_submissions(spark, folder))
    got = {r.value for r in lines.collect()}
    assert "green tea\t2020\t2" in got and "Strong green\t2020\t1" in got
    assert not any(v.startswith("tea Strong") for v in got) and len(got) == 8
    top = Q.extract_collocations_from_reviews(spark, folder)
    assert top.columns == ["decade", "w1", "w2", "npmi", "rel_npmi", "rank"]
    assert all(r.decade == 2020 for r in top.collect())


def test_default_stop_words_cover_both_languages(spark):
    words = {tuple(r) for r in default_stop_words(spark).collect()}
    assert {("eng", "the"), ("heb", "של")} <= words and ("heb", "") not in words


def test_small_pages_are_written_by_several_tasks(spark, tmp_path):
    pages = spark.createDataFrame([("c", i, 0, "<p>") for i in range(20)], "client_id string, file_key int, page int, html string")
    review_io.write_html_reports(pages, f"{tmp_path}/reports")
    written = list((tmp_path / "reports").glob("*/*/*/part-*"))
    assert len(written) == 20 and len({part.name.split("-")[1] for part in written}) > 1
    assert sorted(review_io.read_html_reports(spark, f"{tmp_path}/reports").collect()) == sorted(pages.collect())


def test_model_leaves_other_columns_as_they_are(spark):
    class Model:
        def annotate(self, texts):
            return labels_frame(["Neutral"] * len(texts), [[(0, "Berlin", "LOCATION")], [{"pos": 1, "word": "x", "type": "MISC"}]])

    far = datetime(9999, 12, 31)  # beyond what pandas can hold
    rows = spark.createDataFrame([("a", far), (None, None)], "text string, at timestamp").coalesce(1)
    got = annotate_with_model(rows, Model).collect()
    assert [(r.text, r.at, r.sentiment) for r in got] == [("a", far, "Neutral"), (None, None, "Neutral")]
    assert [tuple(r.entities[0]) for r in got] == [(0, "Berlin", "LOCATION"), (1, "x", "MISC")]


def test_saved_model_job_parses_the_reviews_once(spark, sf0001, monkeypatch):
    calls, parse = [], Q._reviews
    monkeypatch.setattr(Q, "_reviews", lambda *args: calls.append(args) or parse(*args))
    assert Q.analyze_reviews_with_saved_model(spark, sf0001).count() > 0 and len(calls) == 1
