"""Small files read and written by tasks; all names and texts are made up for these tests."""

import json

from wordloom.sources import review_io, task_files, text
from wordloom.streaming import client
from wordloom.streaming.service import ReviewService, service_results


def lines_of(df):
    return sorted((r.path, r.line_no, bytes(r.line)) for r in df.selectExpr("path", "line_no", "cast(line as binary) line").collect())


def test_tasks_cut_lines_as_spark_does(spark, tmp_path, monkeypatch):
    # The fifth text is broken UTF-8 on purpose.
    texts = [b"one\ntwo\n\n", b"one\r\ntwo\rthree", b"", b"\xef\xbb\xbfmark\n", b"\xff\xfe broken\nx\x0cy\n", b"long\n" * 50]
    for i, value in enumerate(texts):
        (tmp_path / f"a b+{i}%20.txt").write_bytes(value)
    paths = [f"/a b+{i}%20.txt" for i in range(len(texts))] + ["/missing"]
    names = spark.createDataFrame([(p,) for p in paths * 2], "path string")
    want = lines_of(text.read_named_lines(spark, {p: f"{tmp_path}{p}" for p in paths}))
    assert lines_of(text.read_submitted_lines(names, str(tmp_path))) == want and len(want) == 59
    monkeypatch.setattr(task_files, "WHOLE_FILE_BYTES", 100)
    assert task_files.files_for_spark(names, f"file://{tmp_path}") == [paths[5]]
    assert lines_of(text.read_submitted_lines(names, str(tmp_path))) == want
    monkeypatch.setattr(text, "task_address", lambda *_: None)
    assert lines_of(text.read_submitted_lines(names, str(tmp_path))) == want


def test_summaries_are_those_of_sparks_writer(spark, tmp_path, monkeypatch):
    rows = [(c, f, n, 0, link, "red", "[a, b]", 'said "no"\n') for c in ("x/y=1 é", None, "plain")
            for f in (1, 2) for n, link in enumerate(["", "l,1", None])]
    analyzed = spark.createDataFrame(rows, "client_id string, file_key int, line_no long, pos int, link string, "
                                           "color string, entities string, verdict string")
    review_io.write_review_summary(analyzed, f"{tmp_path}/tasks")
    review_io.write_review_summary(analyzed, f"{tmp_path}/tasks", mode="overwrite")
    # A missing and an empty client share a folder, and keep all their records.
    both = analyzed.unionByName(analyzed.filter("client_id is null").fillna("", ["client_id"])).coalesce(1)
    review_io.write_review_summary(both, f"{tmp_path}/both")
    unnamed = (tmp_path / "both").glob("client_id=__HIVE*/*/part-*")
    assert sum(part.read_bytes().count(b"said") for part in unnamed) == 12
    monkeypatch.setattr(review_io, "task_address", lambda *_: None)
    review_io.write_review_summary(analyzed, f"{tmp_path}/spark")

    def written(name):
        found = {}
        for part in sorted((tmp_path / name).glob("*/*/part-*")):
            folder = str(part.parent.relative_to(tmp_path / name))
            found[folder] = found.get(folder, b"") + part.read_bytes()
        return found

    assert written("tasks") == written("spark") and len(written("tasks")) == 6


def test_service_does_not_look_up_small_files_one_by_one(spark, tmp_path, monkeypatch):
    def refuse(*_):
        raise AssertionError("the driver looks up files")

    monkeypatch.setattr(text, "locate_files", refuse)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "a.jsonl").write_text(json.dumps({"reviews": [{"id": "r", "link": "l", "text": "Good.", "rating": 5}]}))
    client.submit(client.input_files(spark, "me", ["/a.jsonl", "/missing.jsonl"]).coalesce(1), f"{tmp_path}/inbox")
    lookups = (spark.createDataFrame([("good", 1)], "word string, weight int"),
               spark.createDataFrame([("Berlin", "LOCATION")], "phrase string, entity_type string"))
    ReviewService(spark, f"{tmp_path}/inbox", str(tmp_path), f"{tmp_path}/out", *lookups).run()
    done = service_results(spark, f"{tmp_path}/out")["completions"].collect()
    assert sorted((r.file_key, r.expected) for r in done) == [(0, 1), (1, 0)]
