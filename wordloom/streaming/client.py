"""A client of the review service: submit files, wait, fetch the reports.

Clients and service share two folders, the inbox and the service's outputs.  A
client may submit one file or a table of very many; all steps are Spark jobs over
that table (client_id, file_key, path), and report i belongs to input file i.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.sources import review_io
from wordloom.streaming.service import ServiceOutputs, read_if_exists

KEY = ["client_id", "file_key"]


def input_files(spark: SparkSession, client_id: str, paths: Sequence[str]) -> DataFrame:
    """The files of one client, numbered in the given order."""
    return spark.createDataFrame([(client_id, i, path) for i, path in enumerate(paths)],
                                 "client_id string, file_key int, path string")


def submit(files: DataFrame, inbox: str, terminate: bool = False) -> None:
    """Send a message for each file.  With ``terminate`` the last one of each client
    asks the service to stop after it."""
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    last = files.groupBy("client_id").agg(F.max("file_key").alias("last"))
    (files.join(last, "client_id")
     .select(*KEY, "path", now.alias("sent_at"), now.alias("received_at"),
             (F.lit(terminate) & (F.col("file_key") == F.col("last"))).alias("terminate"))
     .write.mode("append").json(inbox))


def unfinished(files: DataFrame, service_root: str) -> DataFrame:
    """The submitted files that the service has not completed yet."""
    done = read_if_exists(files.sparkSession, ServiceOutputs(service_root).completions)
    if done is None:
        return files
    done = done.select(F.col("client_id").cast("string"), F.col("file_key").cast("int"))
    return files.join(done, KEY, "left_anti")


def wait(files: DataFrame, service_root: str, timeout: float, poll: float = 2.0) -> None:
    """Return once every file is complete; raise TimeoutError after ``timeout`` seconds."""
    until = time.monotonic() + timeout
    while missing := unfinished(files, service_root).take(1):
        if time.monotonic() > until:
            raise TimeoutError(f"{missing[0]['path']} of client {missing[0]['client_id']} is not complete")
        time.sleep(poll)


def reports(files: DataFrame, service_root: str) -> DataFrame:
    """The whole report of each file: client_id, file_key, html.  A file without
    valid reviews has an empty report."""
    analyzed = read_if_exists(files.sparkSession, ServiceOutputs(service_root).analyzed)
    if analyzed is None:
        analyzed = files.sparkSession.createDataFrame(
            [], "client_id string, file_key int, line_no bigint, pos int, link string, color string, entities string, verdict string")
    mine = analyzed.join(files.select(*KEY), KEY, "left_semi")
    return review_io.html_pages(mine, files, page_size=None).select(*KEY, "html")
