"""Streams over small files made up for these tests."""

import json
import threading

import pytest

from wordloom.operators.reviews import first_arrivals
from wordloom.plans import reviews as Q
from wordloom.streaming import client
from wordloom.streaming.dedupe import drop_redelivered, track_first_arrivals
from wordloom.streaming.service import ReviewService, service_results

ORDER = ["received_at", "client_id", "file_key", "line_no", "pos"]
KIND = "review_id string, received_at int, client_id string, file_key int, line_no bigint, pos int, text string"


@pytest.mark.parametrize("batches", [1, 2, 10])
def test_first_arrival_stays_whenever_it_is_read(spark, tmp_path, batches):
    # Later rows arrived earlier; ids repeat within and across batches, and some are missing.
    rows = [(None if i % 7 == 0 else f"r{i % 9}", 100 - i // 2, "c", i % 2, i, 0, f"text {i}") for i in range(40)]
    for b in range(batches):
        spark.createDataFrame(rows[b * 40 // batches:(b + 1) * 40 // batches], KIND).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/rows")
    stream = spark.readStream.schema(KIND).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/rows")
    track_first_arrivals(stream, "review_id", ORDER, f"{tmp_path}/first", f"{tmp_path}/checkpoint",
                         availableNow=True).awaitTermination()
    everything = spark.createDataFrame(rows, KIND)
    kept = drop_redelivered(everything, "review_id", ORDER, f"{tmp_path}/first")
    assert sorted(kept.collect(), key=str) == sorted(first_arrivals(everything).select(*kept.columns).collect(), key=str)
    assert kept.filter("review_id is not null").count() == 9


@pytest.fixture()
def lookups(spark):
    return (spark.createDataFrame([("awful", -2), ("good", 1)], "word string, weight int"),
            spark.createDataFrame([("Berlin", "LOCATION")], "phrase string, entity_type string"))


def test_client_gets_report_of_each_input(spark, tmp_path, lookups):
    review = {"id": "r", "link": "http://x/1", "text": "Awful <thing> from Berlin. More.", "rating": 5}
    (tmp_path / "inbox").mkdir()
    (tmp_path / "a.jsonl").write_text(json.dumps({"reviews": [review, {**review, "text": "Good."}]}) + "\n")
    (tmp_path / "empty.jsonl").write_text("")
    (tmp_path / "b.jsonl").write_text(json.dumps({"reviews": [{**review, "rating": "x"}]}) + "\n")
    service = ReviewService(spark, f"{tmp_path}/inbox", str(tmp_path), f"{tmp_path}/out", *lookups, until_terminate=True)
    running = threading.Thread(target=service.run, kwargs={"drain": False, "timeout_seconds": 240})
    running.start()
    files = client.input_files(spark, "me", ["/a.jsonl", "/empty.jsonl", "/b.jsonl"])
    with pytest.raises(TimeoutError):
        client.wait(files, f"{tmp_path}/out", timeout=0)
    client.submit(files, f"{tmp_path}/inbox", terminate=True)
    client.wait(files, f"{tmp_path}/out", timeout=200)
    running.join(60)
    assert not running.is_alive() and service.state.terminated
    client.submit(client.input_files(spark, "late", ["/a.jsonl"]), f"{tmp_path}/inbox")
    ReviewService(spark, f"{tmp_path}/inbox", str(tmp_path), f"{tmp_path}/out", *lookups, until_terminate=True).run()

    html = {r["file_key"]: r["html"] for r in client.reports(files, f"{tmp_path}/out").collect()}
    assert sorted(html) == [0, 1, 2] and html[1] == html[2] and "<div" not in html[1]
    assert html[0].index("Sarcasm is detected") < html[0].index("Sarcasm is not detected") and "[Berlin]" in html[0]

    # What the service wrote equals the batch job's rows.
    results = service_results(spark, f"{tmp_path}/out")
    batch = Q.analyze(results["reviews"].select(*Q.KEY, "review_id", "link", "rating", "text"), *lookups)
    assert sorted(results["analyzed"].select(*batch.columns).collect(), key=str) == sorted(batch.collect(), key=str)
    assert sorted((r["file_key"], r["expected"]) for r in results["completions"].collect()) == [(0, 2), (1, 0), (2, 0)]
    routed = results["summaries"].select("client_id", "file_key", "color", "verdict").collect()
    assert sorted(map(tuple, routed)) == [("me", 0, "darkred", "Sarcasm is detected"),
                                          ("me", 0, "lightgreen", "Sarcasm is not detected")]


def test_service_leaves_one_folder_of_each_kind_per_batch(spark, tmp_path, lookups):
    line = json.dumps({"reviews": [{"id": "r", "link": "l", "text": "Good.", "rating": 5}]})
    (tmp_path / "inbox").mkdir()
    for i in range(3):
        (tmp_path / f"{i}.jsonl").write_text(line + "\n")
    files = client.input_files(spark, "me", ["/0.jsonl", "/1.jsonl", "/2.jsonl", "/missing.jsonl"])
    client.submit(files.coalesce(1), f"{tmp_path}/inbox")
    ReviewService(spark, f"{tmp_path}/inbox", str(tmp_path), f"{tmp_path}/out", *lookups).run()
    for table in ("analyzed", "summaries", "completions"):
        assert all(p.name.startswith(("batch_id=", "_", ".")) for p in (tmp_path / "out" / table).iterdir())
    only = service_results(spark, f"{tmp_path}/out", ["summaries"])
    assert list(only) == ["summaries"] and only["summaries"].count() == 3
    done = service_results(spark, f"{tmp_path}/out")["completions"]
    places = {r["file_key"]: r["summary"] for r in done.collect()}
    assert len(places) == 4 and spark.read.text(places[2]).count() == 1


def test_completions_of_many_clients_are_written_by_several_tasks(spark, tmp_path, lookups):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "a.jsonl").write_text("{}\n")
    files = spark.createDataFrame([(f"client-{i}", 0, "/a.jsonl") for i in range(20)],
                                  "client_id string, file_key int, path string")
    client.submit(files.coalesce(1), f"{tmp_path}/inbox")
    ReviewService(spark, f"{tmp_path}/inbox", str(tmp_path), f"{tmp_path}/out", *lookups, max_files_per_trigger=100).run()
    written = list((tmp_path / "out/completions").glob("batch_id=*/client_id=*/part-*"))
    assert len(written) == 20 and len({part.name.split("-")[1] for part in written}) > 1
