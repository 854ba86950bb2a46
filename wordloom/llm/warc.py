"""WARC archives compressed with Zstandard and a dictionary of their own.

An archive starts with a skippable frame that holds the dictionary; one frame
per record follows.  The writer trains each archive's dictionary on its first
records.  Equal payloads are stored once: one record is the response, the
others are revisits that name it.

Tasks write and read archives through the file system that the folder's
address names (local or shared disk, HDFS, S3, Google Cloud Storage).  Every
attempt of a task writes files of its own, and only those of the attempt that
succeeded are listed, so a lost executor leaves no broken archive behind.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.session import new_run_dir, remove_at_exit, save_intermediate

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = 0xFD2FB528
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVE_BYTES = 256 << 20
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLES = 500
READ_BYTES = 1 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _file_system(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of an address and the path in it; ``file:/x`` is /x."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "/", address))


def make_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers but no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
               "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
               "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to:
        headers |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<{refers_to}>"}
    else:
        block += payload
    headers["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record; ValueError if a header or length is wrong."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError("no WARC version line")
    headers = dict(re.split(r":[ \t]*", line, maxsplit=1) for line in lines)
    headers = {k.lower(): v for k, v in headers.items()}
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise ValueError(f"missing headers: {', '.join(sorted(missing))}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"content length is {length}, the record holds {len(rest) - 4}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    found = re.search(rb"(?im)^content-length:[ \t]*(\d+)", http)
    size = int(found[1]) if found else len(payload)
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers["warc-type"] == "response":
        if size != len(payload):
            raise ValueError(f"the payload should have {size} bytes, not {len(payload)}")
        if digest and digest != payload_digest(payload):
            raise ValueError("the payload does not match its digest")
    return {"record_id": headers["warc-record-id"].strip("<>"), "record_type": headers["warc-type"],
            "url": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
            "payload_bytes": size, "payload_digest": digest or None, "payload": payload}


def dictionary_frame(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressionDict | None]:
    """The leading frame with a dictionary trained on samples; nothing if they
    are too few to train on."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return b"", None
    data = zstandard.compress(trained.as_bytes())
    return struct.pack("<II", DICTIONARY_FRAME, len(data)) + data, trained


def read_frames(stream) -> Iterator[bytes]:
    """The decoded frames of an archive, with its own dictionary."""
    rest = stream.read(8)
    dictionary = None
    if len(rest) == 8 and struct.unpack("<I", rest[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", rest[4:])[0]
        data = stream.read(size)
        if len(data) != size:
            raise ValueError("the dictionary frame is cut off")
        if data[:4] == struct.pack("<I", ZSTD_FRAME):
            data = zstandard.decompress(data)
        dictionary, rest = zstandard.ZstdCompressionDict(data), b""
    context = zstandard.ZstdDecompressor(dict_data=dictionary)
    while rest or (rest := stream.read(READ_BYTES)):
        frame, parts = context.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := stream.read(READ_BYTES)):
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data
        yield b"".join(parts)


def write_archives(records: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write (record_id, url, payload, refers_to) as archives in ``folder``; a
    row with ``refers_to`` becomes a revisit.  Returns the archives' paths and
    numbers of records, from a table in the shared folder."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        stream, path, count, size = None, "", 0, 0
        done = lambda: pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
        for batch in batches:
            for start in range(0, batch.num_rows, DICTIONARY_SAMPLES):
                rows = batch.slice(start, DICTIONARY_SAMPLES).to_pylist()
                made = [make_record(r["record_id"], r["url"], r["payload"] or b"", r["refers_to"], date) for r in rows]
                if stream is None:
                    path = f"{root}/{uuid.uuid4().hex}.warc.zst"
                    files.create_dir(root, recursive=True)
                    stream, (head, dictionary) = files.open_output_stream(path), dictionary_frame(made)
                    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
                    stream.write(head)
                for record in made:
                    size += stream.write(compressor.compress(record)) or 0
                count += len(made)
                if stream.tell() >= ARCHIVE_BYTES:
                    stream.close()
                    yield done()
                    stream, count = None, 0
        if stream is not None:
            stream.close()
            yield done()

    rows = records.select("record_id", "url", F.col("payload").cast("binary").alias("payload"), "refers_to")
    return save_intermediate(rows.mapInArrow(write, "path string, records bigint"), "archives")


RECORD = ("archive string, record_id string, record_type string, url string, refers_to string, "
          "payload_bytes bigint, payload_digest string, payload binary, error string")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives whose ``path`` is listed, in as many tasks
    as there are archives.  A record with a wrong header or length has only ``error``; so
    has a broken frame, after which the rest of its archive is unreadable."""
    names = [c.split()[0] for c in RECORD.split(", ")]
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                        for n in names])

    def parsed(path: str, files) -> Iterator[dict]:
        try:
            with files.open_input_stream(path) as stream:
                for data in read_frames(stream):
                    try:
                        record = parse_record(data)
                        yield record if with_payload else record | {"payload": None}
                    except ValueError as error:
                        yield {"error": str(error)}
        except (ValueError, zstandard.ZstdError) as error:
            yield {"error": str(error)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _file_system(folder)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows, size = [], 0
            for record in parsed(path, files):
                rows.append({n: record.get(n) for n in names} | {"archive": path})
                size += len(record.get("payload") or b"")
                if len(rows) == 1000 or size > READ_BYTES * 16:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, RECORD)


def mark_revisits(pages: DataFrame, id_col: str, payload: Column, least_bytes: int = 0) -> DataFrame:
    """Add ``payload`` (UTF-8 bytes; null is empty) and ``refers_to``: of pages
    with equal payloads of at least ``least_bytes`` bytes, the others refer to
    the one with the largest id."""
    rows = pages.withColumn("payload", F.coalesce(payload, F.lit("")).cast("binary"))
    digest = F.when(F.length("payload") >= least_bytes, F.sha1("payload"))
    rows = rows.withColumn("_digest", digest)
    kept = (rows.filter("_digest is not null").groupBy("_digest").agg(F.max(id_col).alias("_kept"), F.count("*").alias("_n"))
            .filter("_n > 1").drop("_n"))
    return (rows.join(kept, "_digest", "left")
            .withColumn("refers_to", F.when(F.col(id_col) < F.col("_kept"), F.col("_kept"))).drop("_digest", "_kept"))


def archive_and_read_back(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                          html_col: str = "html") -> DataFrame:
    """Write pages as archives in the shared folder and read their records
    back, without payloads.  ``record_id`` and ``refers_to`` are ids again."""
    spark = pages.sparkSession
    folder = new_run_dir(spark, "warc")
    remove_at_exit(spark, folder)
    urn = lambda c: F.concat(F.lit("urn:record:"), F.col(c).cast("string"))
    records = mark_revisits(pages.select(id_col, url_col, html_col), id_col, F.col(html_col)).select(
        F.coalesce(urn(id_col), F.lit("urn:record:")).alias("record_id"), F.col(url_col).alias("url"), "payload",
        urn("refers_to").alias("refers_to"))
    read = read_archives(write_archives(records, folder), folder, with_payload=False)
    number = lambda c: F.expr(f"try_cast(substring({c}, 12) as {pages.schema[id_col].dataType.simpleString()})")
    return read.select(number("record_id").alias(id_col), "url", "payload_bytes", "payload_digest", "record_type",
                       number("refers_to").alias("refers_to"), "error")
