"""The review job and service on small files made up for these tests."""

import json

import pytest

from wordloom.plans.reviews import run_review_job
from wordloom.sources.review_io import read_summary_records, write_review_summary
from wordloom.streaming.service import ReviewService, service_results

REVIEW = {"id": "r1", "link": "http://x/1", "title": "t", "text": "Awful thing. More.", "rating": 5}


@pytest.fixture()
def lookups(spark):
    return (spark.createDataFrame([("awful", -2)], "word string, weight int"),
            spark.createDataFrame([("Berlin", "LOCATION")], "phrase string, entity_type string"))


def test_job_reads_files_by_any_form_of_their_path(spark, tmp_path, lookups):
    (tmp_path / "with space").mkdir()
    for name in ("a.jsonl", "b.jsonl", "with space/c.jsonl"):
        (tmp_path / name).write_text(json.dumps({"reviews": [REVIEW]}) + "\n")
    (tmp_path / "empty.jsonl").write_text("")
    paths = [f"{tmp_path}/a.jsonl", f"file://{tmp_path}/b.jsonl", f"{tmp_path}/with space/c.jsonl",
             f"{tmp_path}/missing.jsonl", f"{tmp_path}/empty.jsonl"]
    spark.createDataFrame([("c", i, p) for i, p in enumerate(paths)],
                          "client_id string, file_key int, path string").write.parquet(f"{tmp_path}/manifest")
    for df, name in zip(lookups, ("lexicon", "gazetteer")):
        df.write.parquet(f"{tmp_path}/{name}")
    run_review_job(spark, *(f"{tmp_path}/{n}" for n in ("manifest", "lexicon", "gazetteer", "out")))
    progress = spark.read.parquet(f"{tmp_path}/out/progress").select("file_key", "lines", "analyzed", "done")
    assert sorted(map(tuple, progress.collect())) == [
        (0, 1, 1, True), (1, 1, 1, True), (2, 1, 1, True), (3, 0, 0, True), (4, 0, 0, True)]


def test_summary_round_trip_keeps_every_character(spark, tmp_path):
    rows = [("c", 0, i, 0, *r) for i, r in enumerate([
        (" lead", "red", "[]", "trail "), ("a,b", '"q"', "x\ny", "r\rs"), ("", "", "", ""), ("l", "red", "[]", "")])]
    df = spark.createDataFrame(rows, "client_id string, file_key int, line_no long, pos int, link string, "
                                     "color string, entities string, verdict string")
    write_review_summary(df, f"{tmp_path}/s")
    (tmp_path / "s/client_id=c/file_key=0/part-99999-added.csv").write_text(
        "l,red,[]," + ",".join(map(str, range(40))) + "\nx,,y,,\ntoo,few,fields\n")
    got = read_summary_records(spark, f"{tmp_path}/s").orderBy("seq").select("link", "color", "entities", "verdict")
    assert [tuple(r) for r in got.collect()] == [r[4:] for r in rows] + [
        ("l", "red", "[]", ",".join(map(str, range(40)))), ("x", "", "y", ",")]


def test_service_survives_a_first_batch_without_reviews(spark, tmp_path, lookups):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "full.jsonl").write_text(json.dumps({"reviews": [REVIEW]}) + "\n")
    for i, name in enumerate(("missing", "full")):
        message = {"client_id": "7", "file_key": i, "path": f"/{name}.jsonl", "sent_at": f"2024-01-0{i + 1}T00:00:00",
                   "received_at": f"2024-01-0{i + 1}T00:00:00", "terminate": False}
        (tmp_path / f"inbox/m{i}.json").write_text(json.dumps(message) + "\n")
        ReviewService(spark, f"{tmp_path}/inbox", str(tmp_path), f"{tmp_path}/out", *lookups).run(drain=True)
    done = service_results(spark, f"{tmp_path}/out")["completions"].select("file_key", "expected")
    assert sorted(map(tuple, done.collect())) == [(0, 0), (1, 1)]


def test_job_finds_many_files_below_a_folder(spark, tmp_path, lookups):
    names = [f"client {i % 7}/a+b%{i}/é.jsonl" for i in range(60)]
    for name in names:
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(json.dumps({"reviews": [{**REVIEW, "link": name}]}) + "\n")
    manifest = [("c", i, f"/{name}") for i, name in enumerate(names[:50])] + [("c", 99, "missing.jsonl"), ("d", 0, names[3])]
    spark.createDataFrame(manifest, "client_id string, file_key int, path string").write.parquet(f"{tmp_path}/manifest")
    for df, name in zip(lookups, ("lexicon", "gazetteer")):
        df.write.parquet(f"{tmp_path}/{name}")
    run_review_job(spark, *(f"{tmp_path}/{n}" for n in ("manifest", "lexicon", "gazetteer", "out")), files_root=f"{tmp_path}/in")
    found = spark.read.parquet(f"{tmp_path}/out/analysis").select("client_id", "file_key", "link").collect()
    assert sorted(map(tuple, found)) == sorted([("c", i, name) for i, name in enumerate(names[:50])] + [("d", 0, names[3])])
    assert spark.read.parquet(f"{tmp_path}/out/progress").filter("not done").count() == 0
