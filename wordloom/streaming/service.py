"""The review service as a Structured Streaming job.

Clients submit a file by dropping a message (client_id, file_key, path,
sent_at, received_at, terminate) as a JSON file into an inbox folder; the
file itself is JSON Lines at ``files_root + path``.  The service streams
the inbox with Spark's file source and handles each micro-batch in
``foreachBatch``:

1. new submissions are registered; repeats of an already registered
   (client_id, file_key), in this or an earlier batch, are dropped;
2. the files of the new submissions are read, exploded into reviews,
   analysed, and their rejects quarantined;
3. each review's summary record is appended under its own client and file;
4. a completion record per file is written after its summary, addressed to
   the client.

Every output of batch N is written into a folder ``batch_id=N`` that is
overwritten as a whole when the batch is replayed (Spark would move the partitions of a
dynamic overwrite one by one, and there is one for each file), and the file source's offsets live
in the checkpoint, so a restart after a failure or a stop resumes without
losing or repeating any record.  A micro-batch holds at most
``max_files_per_trigger`` message files, which bounds the registrations
handled on the driver per batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordloom.operators import reviews as RV
from wordloom.sources import review_io
from wordloom.sources.task_files import task_address, write_parquet_folders
from wordloom.sources.text import few_listing_tasks, read_submitted_lines

MESSAGE_SCHEMA = ("client_id string, file_key int, path string, sent_at timestamp, "
                  "received_at timestamp, terminate boolean")

ARRIVAL_ORDER = ("received_at", "client_id", "file_key")

RESULTS = ("registry", "reviews", "rejects", "analyzed", "completions", "summaries")


@dataclass
class ServiceOutputs:
    """Folders written by the service under one root."""
    root: str

    def __getattr__(self, name):
        if name in ("registry", "reviews", "rejects", "analyzed", "summaries", "completions",
                    "control", "checkpoint"):
            return f"{self.root}/{name}"
        raise AttributeError(name)


@dataclass
class _State:
    terminated: bool = False
    batches: list = field(default_factory=list)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        with few_listing_tasks(spark):
            return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _accept_until_terminate(rows: list, already_terminated: bool) -> tuple[list, bool]:
    """Rows in arrival order up to and including the first terminate."""
    if already_terminated:
        return [], True
    accepted = []
    for row in sorted(rows, key=lambda r: tuple(r[c] for c in ARRIVAL_ORDER)):
        accepted.append(row)
        if row["terminate"]:
            return accepted, True
    return accepted, False


class ReviewService:
    """Analyses submitted review files as they arrive.

    ``until_terminate`` stops accepting submissions after the first message
    with ``terminate`` set (in arrival order), finishes the accepted files
    and stops the query."""

    def __init__(self, spark: SparkSession, inbox: str, files_root: str, out_root: str,
                 lexicon: DataFrame, gazetteer: DataFrame, max_files_per_trigger: int = 1,
                 until_terminate: bool = False):
        self.spark = spark
        self.inbox = inbox
        self.files_root = files_root.rstrip("/")
        self.out = ServiceOutputs(out_root.rstrip("/"))
        self.lexicon = lexicon
        self.gazetteer = gazetteer
        self.max_files_per_trigger = max_files_per_trigger
        self.until_terminate = until_terminate
        self.state = _State()

    # -- one micro-batch ------------------------------------------------------
    def _previous(self, table: str, batch_id: int) -> DataFrame | None:
        df = read_if_exists(self.spark, getattr(self.out, table))
        return None if df is None else df.filter(F.col("batch_id") < batch_id)

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        spark = self.spark
        key = list(RV.SUBMISSION_KEY)
        terminated_before = False
        control = self._previous("control", batch_id)
        if control is not None:
            terminated_before = control.limit(1).count() > 0
        if self.until_terminate and terminated_before:  # nothing is accepted any more
            self.state.terminated = True
            self.state.batches.append(batch_id)
            return
        fresh = messages.dropDuplicates(key)
        earlier = self._previous("registry", batch_id)
        if earlier is not None:
            fresh = fresh.join(earlier.select(*key), key, "left_anti")
        rows = fresh.collect()
        if self.until_terminate:
            rows, terminated = _accept_until_terminate(rows, terminated_before)
        else:
            terminated = False
        registered = spark.createDataFrame(rows, MESSAGE_SCHEMA) if rows else \
            spark.createDataFrame([], MESSAGE_SCHEMA)
        self._write(registered, "registry", batch_id)
        registered = spark.read.schema(registered.schema).parquet(f"{self.out.registry}/batch_id={batch_id}")

        lines = read_submitted_lines(registered, self.files_root)
        # Lines of a few long files would else stay together, and so would their reviews.
        lines = lines.repartition(3 * spark.sparkContext.defaultParallelism)
        judged = RV.judge_lines(RV.assign_lines(registered, lines))
        judged.write.mode("overwrite").parquet(f"{self.out.root}/_judged/batch_id={batch_id}")
        judged = spark.read.schema(judged.schema).parquet(f"{self.out.root}/_judged/batch_id={batch_id}")

        from wordloom.plans.reviews import analyze
        reviews = RV.valid_reviews(judged).join(
            registered.select(*key, "received_at"), key)
        self._write(reviews, "reviews", batch_id)
        self._write(RV.rejected(judged), "rejects", batch_id)
        analyzed = analyze(reviews.drop("received_at"), self.lexicon, self.gazetteer)
        self._write(analyzed, "analyzed", batch_id)
        saved = spark.read.schema(analyzed.schema).parquet(f"{self.out.analyzed}/batch_id={batch_id}")
        summaries = f"{self.out.summaries}/batch_id={batch_id}"
        review_io.write_review_summary(saved, summaries, mode="overwrite")
        progress = RV.file_progress(registered, judged, saved)
        completions = progress.select(
            "client_id", "file_key", "path", "expected",
            F.concat(F.lit(summaries + "/client_id="), F.col("client_id"),
                     F.lit("/file_key="), F.col("file_key").cast("string")).alias("summary"))
        # One task writes a client's completions, and so one file; the number keeps Spark from
        # giving all clients to one task, as they have few bytes but a folder each.
        completions = (completions.repartition(spark.sparkContext.defaultParallelism, "client_id")
                       .sortWithinPartitions("client_id"))
        address = task_address(spark, f"{self.out.completions}/batch_id={batch_id}")
        # Without rows, this only empties the folder.
        self._write(completions.limit(0) if address else completions, "completions", batch_id, "client_id")
        if address:
            write_parquet_folders(completions, address, ["client_id"])
        if terminated and not terminated_before:
            self._write(spark.createDataFrame([(True,)], "terminated boolean"), "control", batch_id)
        self.state.terminated = self.state.terminated or terminated or terminated_before
        self.state.batches.append(batch_id)

    def _write(self, df: DataFrame, table: str, batch_id: int, *partitions: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*partitions).parquet(f"{getattr(self.out, table)}/batch_id={batch_id}"))

    # -- the query --------------------------------------------------------------
    def start(self, drain: bool = False, processing_time: str = "5 seconds") -> StreamingQuery:
        """Start the streaming query.  With ``drain`` it handles every
        message already in the inbox and then stops (``availableNow``)."""
        stream = (self.spark.readStream.schema(MESSAGE_SCHEMA)
                  .option("maxFilesPerTrigger", self.max_files_per_trigger)
                  .json(self.inbox))
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.out.checkpoint))
        writer = writer.trigger(availableNow=True) if drain else \
            writer.trigger(processingTime=processing_time)
        return writer.start()

    def run(self, drain: bool = True, timeout_seconds: float | None = None) -> None:
        """Run until drained (or until a terminate message was handled)."""
        query = self.start(drain=drain)
        waited = 0.0
        try:
            while query.isActive:
                query.awaitTermination(1)
                waited += 1
                if self.until_terminate and self.state.terminated:
                    query.stop()
                if timeout_seconds is not None and waited >= timeout_seconds:
                    query.stop()
        finally:
            if query.isActive:
                query.stop()
        if query.exception() is not None:
            raise query.exception()


def service_results(spark: SparkSession, out_root: str, tables: Sequence[str] = RESULTS) -> dict[str, DataFrame]:
    """The outputs of a service run: reviews, rejects, analysed reviews,
    summary records and completions.  Naming only the ``tables`` that are needed
    saves listing the folders of the others, such as one per summary."""
    out = ServiceOutputs(out_root.rstrip("/"))
    results = {}
    for table in tables:
        if table != "summaries" and (df := read_if_exists(spark, getattr(out, table))) is not None:
            results[table] = df
    if "summaries" not in tables:
        return results
    try:
        results["summaries"] = review_io.read_summary_records(spark, out.summaries)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    return results
