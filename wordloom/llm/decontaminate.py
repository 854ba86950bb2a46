"""Find test items inside training texts by winnowing.

Of all runs of ``gram`` words in a window of ``span`` words, the one with the
smallest hash is a text's mark (Schleimer et al., Winnowing, 2003).  Equal
windows choose equal marks, so every shared run of at least ``span`` words
shares a mark.  Marks of training texts that may occur in the test items (a
filter of fixed size tells) are joined with the items' marks, and each match is
extended: the windows around both marks are compared, and the words of equal
windows are hits.

Items with fewer words than ``span`` are one window of their own length and are
looked up with marks for that length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.membership import key_filter, may_contain
from wordloom.llm.words import ALPHANUMERIC, HashedWords, hashed_words, mix
from wordloom.session import save_intermediate

SPAN = 10
GRAM = 5

MARKS = "id {}, n_words bigint, span int, mark bigint, at bigint, windows array<bigint>"


def window_marks(words: HashedWords, span: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The marks of every window of ``span`` words: hashes, positions in
    ``words.hashes``, and for each mark the hashes of the windows around it
    (those that start ``span - gram`` words before it up to at it; 0 where
    none does)."""
    gram = min(gram, span)
    width = span - gram + 1
    window_hash, starts = words.grams(span)
    grams = np.zeros(len(words.hashes), np.uint64)
    found, at = words.grams(gram)
    grams[at] = found
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty((0, width), np.uint64)
    lowest = starts.copy()
    for shift in range(1, width):
        lower = grams[starts + shift] < grams[lowest]
        lowest[lower] = starts[lower] + shift
    marked = np.unique(lowest)
    by_start = np.zeros(len(words.hashes) + width, np.uint64)
    by_start[starts + width - 1] = window_hash
    return mix(grams[marked] + np.uint64(span)), marked, by_start[marked[:, None] + np.arange(width)]


def _rows(ids: pa.Array, n_words, span, mark, at, windows: np.ndarray | None) -> pa.RecordBatch:
    n = len(ids)
    nulls = pa.nulls(n, pa.int64())
    if windows is None:
        columns = [ids, pa.array(n_words, pa.int64()), pa.nulls(n, pa.int32()), nulls, nulls,
                   pa.nulls(n, pa.list_(pa.int64()))]
    else:
        bounds = np.arange(n + 1, dtype=np.int32) * windows.shape[1]
        columns = [ids, nulls, pa.array(np.full(n, span, np.int32)), pa.array(mark.view(np.int64)),
                   pa.array(at), pa.ListArray.from_arrays(bounds, windows.ravel().view(np.int64))]
    return pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "span", "mark", "at", "windows"])


def _marked(texts: DataFrame, id_col: str, text_col: str, gram: int, spans: Sequence[int],
            longest: int, wanted=None) -> DataFrame:
    """One row per text with its number of words, and one per mark.

    With ``wanted`` (a broadcast filter), all ``spans`` are looked for and
    only marks that pass it are returned; without, each text's span is its
    own length or ``longest``."""
    kind = texts.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), ALPHANUMERIC):
                counts = words.counts
                ids = batch.column(0).slice(words.first, len(counts))
                yield _rows(ids, counts, None, None, None, None)
                for span in spans:
                    mark, at, windows = window_marks(words, span, gram)
                    text = np.searchsorted(words.bounds, at, "right") - 1
                    if wanted is None:
                        keep = np.minimum(counts[text], longest) == span
                    else:
                        keep = may_contain(wanted.value, mark)
                    if keep.any():
                        text = text[keep]
                        yield _rows(ids.take(pa.array(text)), None, span, mark[keep],
                                    at[keep] - words.bounds[text], windows[keep])

    return texts.select(id_col, text_col).mapInArrow(scan, MARKS.format(kind))


def find_test_items(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text",
                    span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a window of ``span``
    words that also stands in an item) and ``items`` (the ids, as sorted
    strings, of the items with such windows).

    Words are runs of letters, digits and non-ASCII characters; ASCII case
    does not matter.  An item of fewer words is one window; items and
    documents without words (empty or null texts) match nothing.  Repeated
    items are all named; rows that share a document id are reported as one."""
    spark = documents.sparkSession
    item_marks = save_intermediate(
        _marked(items, item_col, item_text_col, gram, range(1, span + 1), span).filter("mark is not null"),
        "item-marks")
    tests = item_marks.groupBy("span", "mark", "windows").agg(
        F.collect_set(F.col("id").cast("string")).alias("items"))
    spans = sorted(r["span"] for r in item_marks.select("span").distinct().collect())
    wanted = spark.sparkContext.broadcast(key_filter(item_marks, "mark"))
    scanned = save_intermediate(_marked(documents, id_col, text_col, gram, spans, span, wanted), "marks")

    theirs = tests.select("span", "mark", F.col("windows").alias("item_windows"), "items")
    equal = F.zip_with("windows", "item_windows", lambda x, y: (x == y) & (x != 0))
    before = F.size("windows") - 1
    hits = (scanned.filter("mark is not null").join(theirs, ["span", "mark"])
            .withColumn("equal", equal).filter(F.exists("equal", lambda x: x))
            .select("id", "items", F.flatten(F.transform("equal", lambda same, i: F.when(
                same, F.sequence(F.col("at") - before + i, F.col("at") - before + i + F.col("span") - 1))
                .otherwise(F.array().cast("array<bigint>")))).alias("words")))
    per_document = hits.groupBy("id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(F.array_distinct("words"))))).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    counts = scanned.filter("mark is null").groupBy("id").agg(F.sum("n_words").alias("n_words"))
    return (counts.join(per_document.withColumnRenamed("id", "hit_id"), F.col("id").eqNullSafe(F.col("hit_id")), "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
