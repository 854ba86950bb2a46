"""Plain text files with exact line numbers.

``spark.read.text`` yields lines without their position.  Within one input
split the lines keep file order, and ``monotonically_increasing_id`` numbers
the rows of a task consecutively, so a line's number is the number of lines
in earlier splits of its file plus its distance from the first id of its
split.  Both come from one small aggregation per split; no file is ever
gathered into one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.sources.task_files import files_for_spark, read_whole_files, task_address


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """Every line of the text files at ``paths`` as (path, line_no, value),
    ``line_no`` counting from 0 within each file.  ``recursive`` includes the files of
    all folders below."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("recursiveFileLookup", recursive).text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        "value")
    blocks = raw.groupBy("path", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select("path", "_block", "_first",
                            F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"))
    return (raw.join(offsets, ["path", "_block"])
            .select("path",
                    (F.col("_offset") + F.col("_id") - F.col("_first")).alias("line_no"),
                    "value"))


def number_across_files(lines: DataFrame, group_cols: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... over the lines of each group, files taken in
    file-name order (the order of a writer's part files) and lines in
    ``line_no`` order.  Expects columns path and line_no."""
    group_cols = list(group_cols)
    with_file = lines.withColumn("_file", F.regexp_extract("path", r"([^/]*)$", 1))
    sizes = with_file.groupBy(*group_cols, "_file").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_file").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, "_file",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (with_file.join(offsets, [*group_cols, "_file"])
            .withColumn(name, (F.col("_offset") + F.col("line_no") + 1).cast("bigint"))
            .drop("_file", "_offset"))


def _one_form(address: Column) -> Column:
    """Addresses of local files differ in their number of slashes."""
    return F.regexp_replace(address, "^file:/+", "file:/")


def locate_files(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """The full address, encoded as Spark reports it for each line read, of
    every one of the paths that exists."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    # Paths with the same scheme and host are in the same file system.
    system = {path: re.match(r"(?:[^/:]+:)?(?://[^/]*)?", path)[0] for path in paths}
    systems = {name: new_path(path).getFileSystem(hadoop) for name, path in {s: p for p, s in system.items()}.items()}

    def locate(path: str) -> str | None:
        target, files = new_path(path), systems[system[path]]
        return files.makeQualified(target).toUri().toString() if files.exists(target) else None

    with ThreadPoolExecutor(16) as pool:
        return {path: address for path, address in zip(paths, pool.map(locate, paths)) if address is not None}


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark look up many files in a few tasks for each core; it would start one
    task for each file, which takes far longer than the look."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_named_lines(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Every line of files as (path, line_no, line).  ``paths`` maps the name
    that a file goes by to its address; missing files have no lines."""
    addresses = locate_files(spark, sorted(set(paths.values())))
    present = {address: path for path, address in addresses.items()}
    named = [(name, addresses[a]) for name, a in paths.items() if a in addresses]
    if not named:
        return spark.createDataFrame([], "path string, line_no long, line string")
    names = spark.createDataFrame(named, "name string, path string").withColumn("path", _one_form(F.col("path")))
    with few_listing_tasks(spark):
        lines = read_numbered_lines(spark, sorted(present.values())).withColumn("path", _one_form(F.col("path")))
    strange = F.raise_error(F.concat(F.lit("lines were read from "), "path", F.lit(", which no submission names")))
    return lines.join(names, "path", "left").select(
        F.coalesce("name", strange.cast("string")).alias("path"), "line_no", F.col("value").alias("line"))


def read_submitted_lines(names: DataFrame, root: str) -> DataFrame:
    """Every line of the files ``root`` + ``path``, for each ``path`` of ``names``, as (path,
    line_no, line); missing files have no lines.  Tasks read small files whole, and Spark
    cuts the others into splits."""
    spark = names.sparkSession
    address = task_address(spark, root)
    if address is None:
        return read_named_lines(spark, {r["path"]: root + r["path"] for r in names.select("path").distinct().collect()})
    large = files_for_spark(names, address)
    if not large:
        return read_whole_files(names, address)
    rest = names.join(spark.createDataFrame([(path,) for path in large], "path string"), "path", "left_anti")
    return read_whole_files(rest, address).unionByName(read_named_lines(spark, {path: root + path for path in large}))


def read_lines_below(spark: SparkSession, root: str, names: DataFrame) -> DataFrame:
    """Every line of the files below the folder ``root`` whose path in it is in the
    column ``path`` of ``names``, as (path, line_no, line); missing files have no lines.

    Spark lists the folder in parallel and finds the files by a join, so there may be
    very many of them.  Other files in the folder are read too, then left out."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    start = files.makeQualified(target).toUri().getPath().rstrip("/")
    # Spark reports addresses encoded; a plus sign in them stands for itself.
    address = F.url_decode(F.regexp_replace("path", r"\+", "%2B"))
    inside = F.regexp_replace(address, "^[a-zA-Z0-9]+:(//[^/]*)?/*" + re.escape(start.lstrip("/")) + "/*", "")
    wanted = names.select(F.regexp_replace("path", "^/+", "").alias("_inside"), "path").distinct()
    return (read_numbered_lines(spark, root, recursive=True).select(inside.alias("_inside"), "line_no", "value")
            .join(wanted, "_inside").select("path", "line_no", F.col("value").alias("line")))
