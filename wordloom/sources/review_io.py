"""Sinks and sources of the review job: summaries and HTML reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions.review import review_html
from wordloom.operators.ranking import ordinal_within_groups
from wordloom.sources.task_files import task_address, write_text_folders
from wordloom.sources.text import few_listing_tasks, number_across_files

SUMMARY_FIELDS = ("link", "color", "entities", "verdict")
_ORDER = ("client_id", "file_key", "line_no", "pos")

# CSV dialect of the summaries: comma separated, fields holding a comma,
# quote, CR or LF enclosed in double quotes with inner quotes doubled, no
# header, empty strings written as nothing.
_CSV_WRITE = {"sep": ",", "quote": '"', "escape": '"', "header": "false",
              "emptyValue": "", "lineSep": "\n", "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# What follows the third separator of a record; quoted fields may hold commas.
_AFTER_THIRD = r'(?s)^(?:(?:"(?:[^"]|"")*"|[^,"]*),){3}(.*)$'

# Marker that never occurs in a summary, so that no field reads as NULL.
_NO_NULL = "\u0000<null>\u0000"

HTML_HEADER = (
    "<!DOCTYPE html>\n<html>\n<head>\n<title>Text to HTML Conversion</title>\n<style>\n"
    ".black { color: black; }\n.lightgreen { color: lightgreen; }\n"
    ".darkgreen { color: darkgreen; }\n.red { color: red; }\n</style>\n</head>\n<body>\n")
HTML_FOOTER = "</body>\n</html>"

DEFAULT_PAGE_SIZE = 1000


def write_review_summary(analyzed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one summary per (client_id, file_key) under
    ``path/client_id=.../file_key=.../``: CSV records link, colour, entities,
    verdict in (line_no, pos) order.

    Rows are range-partitioned on (client, file, line, review), so a very
    large file is written by several tasks, as part files whose name order
    is the record order."""
    parts = ["client_id", "file_key"]
    ordered = (analyzed.repartitionByRange(*[F.col(c) for c in _ORDER])
               .sortWithinPartitions(*_ORDER)
               .select(*parts, *SUMMARY_FIELDS))
    address = task_address(analyzed.sparkSession, path)
    # Without rows, this only prepares the folder as ``mode`` says.
    ((ordered.limit(0) if address else ordered).write.mode(mode).option("partitionOverwriteMode", "static")
     .partitionBy(*parts).options(**_CSV_WRITE).csv(path))
    if address:
        record = F.concat(F.to_csv(F.struct(*SUMMARY_FIELDS), _CSV_WRITE), F.lit("\n"))
        write_text_folders(ordered.select(*parts, record.alias("record")), address, parts)


def _csv_reader(spark: SparkSession, fields: int):
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(fields)]
                          + [T.StructField("_corrupt", T.StringType()),
                             T.StructField("client_id", T.StringType()),
                             T.StructField("file_key", T.IntegerType())])
    return (spark.read.schema(schema)
            .options(sep=",", quote='"', escape='"', header="false", multiLine="true",
                     nullValue=_NO_NULL, emptyValue="", encoding="UTF-8",
                     columnNameOfCorruptRecord="_corrupt", mode="PERMISSIVE",
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"))


def _records_with_numbers(spark: SparkSession, path: str, fields: int) -> DataFrame:
    """Records of the summary part files with their place in their file.
    Multi-line CSV files are read whole by one task each, which numbers
    their records consecutively."""
    with few_listing_tasks(spark):
        records = _csv_reader(spark, fields).csv(path)
    raw = records.select(
        "*", F.col("_metadata.file_path").alias("file_path"),
        F.monotonically_increasing_id().alias("_id"))
    firsts = raw.groupBy("file_path").agg(F.min("_id").alias("_first"))
    return (raw.join(firsts, "file_path")
            .withColumn("line_no", F.col("_id") - F.col("_first"))
            .drop("_id", "_first"))


def read_summary_records(spark: SparkSession, path: str) -> DataFrame:
    """Summary records with client_id, file_key and ``seq`` (1-based place
    within the file's summary).  Records with fewer than four fields are
    skipped; of a longer record, all text after the third separator is the
    verdict."""
    recs = _records_with_numbers(spark, path, len(SUMMARY_FIELDS))
    # Spark keeps the text of records that do not have exactly four fields.
    # It refuses queries that read nothing else, so a count has to look at a field too.
    recs = recs.filter((F.col("_corrupt").isNull() & (F.length(F.concat_ws("", "_c0")) >= 0))
                       | F.col("_corrupt").rlike(_AFTER_THIRD))
    rest = F.when(F.col("_corrupt").isNull(), F.coalesce("_c3", F.lit(""))).otherwise(
        F.regexp_extract("_corrupt", _AFTER_THIRD, 1))
    recs = recs.select(
        F.col("client_id").cast("string"), F.col("file_key").cast("int"),
        F.col("file_path").alias("path"), "line_no",
        # Written fields are never NULL; an empty field reads back as "".
        F.coalesce(F.col("_c0"), F.lit("")).alias("link"),
        F.coalesce(F.col("_c1"), F.lit("")).alias("color"),
        F.coalesce(F.col("_c2"), F.lit("")).alias("entities"), rest.alias("verdict"))
    return number_across_files(recs, ["client_id", "file_key"], "seq")


def read_review_summary(spark: SparkSession, path: str) -> DataFrame:
    """Written summaries for rendering: client_id, file_key, link, colour,
    entities, verdict."""
    return read_summary_records(spark, path).select(
        "client_id", "file_key", *SUMMARY_FIELDS)


def review_numbers(analyzed: DataFrame) -> DataFrame:
    """Add ``n`` = 1, 2, ... per (client_id, file_key) in (line_no, pos)
    order, computed in chunks of 1024 lines so a very large file is
    numbered by many tasks."""
    chunk = F.floor(F.col("line_no") / 1024)
    return ordinal_within_groups(analyzed, ["client_id", "file_key"], chunk,
                                 [F.col("line_no"), F.col("pos")], "n")


def html_pages(analyzed: DataFrame, registered: DataFrame,
               page_size: int | None = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One HTML document per registered file and page (client_id, file_key,
    page, html).  Page p holds blocks p*page_size+1 .. (p+1)*page_size; a
    file without valid reviews gets an empty page 0.  ``page_size=None``
    puts a whole file on page 0."""
    blocks = analyzed.withColumn(
        "_html", review_html(F.col("link"), F.col("color"), F.col("entities"),
                             F.col("verdict")))
    numbered = review_numbers(blocks)
    page = (F.lit(0) if page_size is None
            else F.floor((F.col("n") - 1) / int(page_size)).cast("int"))
    pages = (numbered.withColumn("page", page)
             .groupBy("client_id", "file_key", "page")
             .agg(F.sort_array(F.collect_list(F.struct("n", "_html"))).alias("_blocks")))
    body = F.array_join(F.transform("_blocks", lambda b: b["_html"]), "")
    pages = pages.select("client_id", "file_key", "page", body.alias("_body"))
    files = registered.select("client_id", "file_key").distinct()
    empty = (files.join(analyzed.select("client_id", "file_key").distinct(),
                        ["client_id", "file_key"], "left_anti")
             .select("client_id", "file_key", F.lit(0).alias("page"), F.lit("").alias("_body")))
    return (pages.unionByName(empty)
            .select("client_id", "file_key", "page",
                    F.concat(F.lit(HTML_HEADER), F.col("_body"), F.lit(HTML_FOOTER)).alias("html")))


def write_html_reports(pages: DataFrame, path: str) -> None:
    """Write each page as an HTML file under
    ``path/client_id=.../file_key=.../page=.../``.

    The number of tasks is given because Spark would else merge small pages into few
    tasks, while it is the folders that take the time."""
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (pages.repartition(tasks, "client_id", "file_key", "page")
     .write.mode("errorifexists").partitionBy("client_id", "file_key", "page")
     .option("lineSep", "\n").text(path))


def read_html_reports(spark: SparkSession, path: str) -> DataFrame:
    """Pages written by ``write_html_reports``: client_id, file_key, page,
    html."""
    with few_listing_tasks(spark):
        docs = (spark.read.schema("value string, client_id string, file_key int, page int")
                .text(path, wholetext=True))
    return docs.select(F.col("client_id").cast("string"), F.col("file_key").cast("int"),
                       F.col("page").cast("int"),
                       F.regexp_replace("value", r"\n\z", "").alias("html"))


def summary_location(root: str, client_id: str, file_key: int) -> str:
    return f"{root}/client_id={client_id}/file_key={file_key}"
