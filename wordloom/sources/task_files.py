"""Very many small files, read and written by the tasks themselves.

Spark's own sources take tens of milliseconds for each file or folder, and its driver
looks at every one of them.  Here the tasks open the files through Arrow's file
systems.  Where Arrow cannot reach a file system, ``task_address`` says so and callers
keep to Spark's sources.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Larger files are left to Spark, which cuts them into splits; so are compressed ones.
WHOLE_FILE_BYTES = 16 << 20
_COMPRESSED = re.compile(r"\.(gz|bz2|deflate|lz4|snappy|zst|zstd)$")
_BATCH_BYTES = 4 << 20

# What Spark escapes in the names of partition folders.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def task_address(spark: SparkSession, path: str) -> str | None:
    """The full address of ``path`` if tasks can open it through Arrow, else None."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    address = re.sub("^file:/+", "file:///", system.makeQualified(target).toUri().toString())
    try:
        pyarrow.fs.FileSystem.from_uri(address)
    except (pa.ArrowException, OSError):
        return None
    return address


def _write_folders(rows: DataFrame, address: str, keys: Sequence[str], suffix: str) -> None:
    """Each run of rows with the same ``keys`` in a task becomes a file in their folder.

    A file gets its name when it is complete, and a task that runs again gives the same
    name, so readers see every row once."""
    keys, escaped = list(keys), _ESCAPED

    def folder_of(values):
        texts = [escaped.sub(lambda m: f"%{ord(m[0]):02X}", "" if v is None else str(v)) for v in values]
        return "/".join(f"{k}={text or '__HIVE_DEFAULT_PARTITION__'}" for k, text in zip(keys, texts))

    def write(batches):
        files, top = pyarrow.fs.FileSystem.from_uri(address)
        task, hidden = TaskContext.get().partitionId(), f".{uuid.uuid4().hex}"
        current, folder, stream, table, written = None, None, None, None, 0

        def finish():
            if table is not None:
                table.close()
            if stream is not None:
                stream.close()
                # A missing and an empty key share a folder, so the task alone would not tell files apart.
                files.move(f"{folder}/{hidden}", f"{folder}/part-{task:05d}-{written:07d}.{suffix}")

        for batch in batches:
            start, values = 0, batch.drop_columns(keys)
            for key, run in itertools.groupby(zip(*(batch.column(k).to_pylist() for k in keys))):
                part = values.slice(start, sum(1 for _ in run))
                start += part.num_rows
                if key != current:
                    finish()
                    current, folder, written = key, f"{top}/{folder_of(key)}", written + 1
                    files.create_dir(folder, recursive=True)
                    stream = files.open_output_stream(f"{folder}/{hidden}")
                    table = pyarrow.parquet.ParquetWriter(stream, part.schema) if suffix == "parquet" else None
                if table is not None:
                    table.write_batch(part)
                else:
                    stream.write("".join(part.column(0).to_pylist()).encode())
        finish()
        yield from ()

    rows.mapInArrow(write, "done boolean").write.format("noop").mode("overwrite").save()


def write_text_folders(texts: DataFrame, address: str, keys: Sequence[str]) -> None:
    """Write the one column besides ``keys`` as text files in a folder for each key.  Rows
    of a key have to be neighbours; each task that has some writes a file."""
    _write_folders(texts, address, keys, "csv")


def write_parquet_folders(rows: DataFrame, address: str, keys: Sequence[str]) -> None:
    """``write_text_folders`` for rows of several columns, as parquet."""
    _write_folders(rows, address, keys, "parquet")


def files_for_spark(names: DataFrame, address: str) -> list[str]:
    """Those of the files ``address`` + ``path`` that are too large to be read whole by
    one task, or compressed."""
    def find(batches):
        files, top = pyarrow.fs.FileSystem.from_uri(address)
        for batch in batches:
            paths = batch.column(0).to_pylist()
            found = files.get_file_info([top + path for path in paths])
            yield pa.record_batch([pa.array([
                path for path, info in zip(paths, found) if info.type == pyarrow.fs.FileType.File
                and (info.size > WHOLE_FILE_BYTES or _COMPRESSED.search(path))], pa.string())], ["path"])

    return [r["path"] for r in names.select("path").distinct().mapInArrow(find, "path string").collect()]


def read_whole_files(names: DataFrame, address: str) -> DataFrame:
    """Every line of the files ``address`` + ``path`` as (path, line_no, line), cut as
    Spark cuts text files; missing files have no lines."""
    def read(batches):
        files, top = pyarrow.fs.FileSystem.from_uri(address)
        paths, numbers, lines, size = [], [], [], 0

        def batch_of_lines():
            return pa.record_batch([pa.array(paths, pa.string()), pa.array(numbers, pa.int64()),
                                    pa.array(lines, pa.binary())], ["path", "line_no", "line"])

        for batch in batches:
            names = batch.column(0).to_pylist()
            for path, info in zip(names, files.get_file_info([top + name for name in names])):
                if info.type != pyarrow.fs.FileType.File:
                    continue
                with files.open_input_stream(info.path, compression=None) as stream:
                    text = stream.read().removeprefix(b"\xef\xbb\xbf")
                found = text.splitlines()
                paths += [path] * len(found)
                numbers += range(len(found))
                lines += found
                size += len(text)
                if size > _BATCH_BYTES:
                    yield batch_of_lines()
                    paths, numbers, lines, size = [], [], [], 0
        yield batch_of_lines()

    tasks = 3 * names.sparkSession.sparkContext.defaultParallelism
    # Lines pass as bytes, since a client's file may hold broken UTF-8.
    return (names.select("path").distinct().repartition(tasks)
            .mapInArrow(read, "path string, line_no long, line binary")
            .withColumn("line", F.col("line").cast("string")))
