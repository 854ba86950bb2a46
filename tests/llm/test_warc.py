import base64
import hashlib
import io

import pytest

from wordloom.llm.warc import (
    archive_and_read_back, dictionary_frame, make_record, parse_record, payload_digest, read_frames)


def test_records_survive_compression_with_a_dictionary():
    import zstandard
    pages = [f"<html><p>made-up page number {i}, seen {i * 7} times</p></html>".encode() * 5 for i in range(400)] + [b""]
    records = [make_record(f"urn:record:{i}", "http://x/a b", p, None, "2000-01-01T00:00:00Z") for i, p in enumerate(pages)]
    head, dictionary = dictionary_frame(records)
    assert dictionary is not None
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    archive = head + b"".join(map(compressor.compress, records))
    read = [parse_record(r) for r in read_frames(io.BytesIO(archive))]
    assert [r["payload"] for r in read] == pages
    assert read[3]["url"] == "http://x/a%20b" and read[3]["payload_digest"] == payload_digest(pages[3])
    with pytest.raises(ValueError, match="cut off"):
        list(read_frames(io.BytesIO(archive[:-3])))


def test_revisits_and_wrong_lengths():
    record = make_record("urn:record:1", None, b"abc", "urn:record:2", "2000-01-01T00:00:00Z")
    found = parse_record(record)
    assert (found["record_type"], found["refers_to"], found["payload_bytes"]) == ("revisit", "urn:record:2", 3)
    with pytest.raises(ValueError, match="content length"):
        parse_record(record + b"x")


def test_pages_round_trip(spark):
    """Made-up pages: copies, missing and empty ones, one of a megabyte."""
    htmls = [f"<p>é page {i % 40}</p>" * (i % 5 + 1) for i in range(300)] + [None, "", None, "x" * 1_000_000]
    rows = [(1000 - i, f"http://x/{i}" if i % 9 else None, html, 1) for i, html in enumerate(htmls)]
    payloads = {i: (html or "").encode() for i, _, html, _ in rows}
    last = {payload: i for i, payload in sorted(payloads.items())}
    expected = sorted((i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "revisit" if last[p] != i else "response",
                       last[p] if last[p] != i else None) for i, p in payloads.items())
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, payload int").repartition(6)
    got = archive_and_read_back(pages)
    assert got.filter("error is not null").count() == 0
    assert sorted(map(tuple, got.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect())) == expected
    assert archive_and_read_back(pages.limit(0)).count() == 0
