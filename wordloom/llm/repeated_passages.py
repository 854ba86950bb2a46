"""Remove long passages that also stand in an earlier document.

A window is a run of ``window`` words.  Comparing all windows of a corpus one by
one would move each word many times, so neighbouring windows travel together.
The minimiser of a window is the smallest hash among its runs of ``gram``
words; equal windows have equal minimisers, and neighbouring windows mostly share
theirs.  Each stretch of windows with one minimiser (a super-k-mer, as in KMC 2:
Deorowicz et al., 2015) is sent as one string to the bucket of that minimiser,
where sorting the windows shows which occur in several documents.

How the work stays bounded:

* Only minimisers that occur in several documents send anything.
* A bucket holds about ``BUCKET_WINDOWS`` windows.  A minimiser with more of them (a
  passage that very many documents share) is dealt over many buckets; a window
  that is the first in its bucket is then compared with the firsts of the others.
* Windows are compared by two 64-bit hashes, of the minimiser and of all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.membership import key_filter, may_contain
from wordloom.llm.words import NOT_SPACE, HashedWords, hashed_words, run_hashes, text_bytes
from wordloom.session import passing_table, save_intermediate

WINDOW = 50
GRAM = 10
BUCKET_WINDOWS = 1 << 18

FOUND = "id bigint, key bigint, start int, stop int, minimiser bigint, window bigint"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def window_stretches(words: HashedWords, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of neighbouring windows with the same minimiser: the minimiser,
    and in ``words`` the first word of the first and of the last window."""
    n = len(words.hashes)
    if n < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    lowest = _sliding_minimum(run_hashes(words.hashes, gram), window - gram + 1)
    text = words.text
    starts = np.flatnonzero(text[:n - window + 1] == text[window - 1:])
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) > 1) | (lowest[starts[1:]] != lowest[starts[:-1]])
    first = np.flatnonzero(new)
    return lowest[starts[first]], starts[first], starts[np.append(first[1:], len(starts))[:len(first)] - 1]


def _minimisers(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Per stretch its minimiser, document and number of windows."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), NOT_SPACE, fold_case=False):
                lowest, first, last = window_stretches(words, window, gram)
                if len(lowest):
                    ids = batch.column("id").take(pa.array(words.text[first] + words.first))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lowest.view(np.int64)), ids, pa.array(last - first + 1)],
                        names=["minimiser", "id", "windows"])

    return texts.mapInArrow(scan, "minimiser bigint, id bigint, windows bigint")


def _packed(texts: DataFrame, window: int, gram: int, wanted) -> DataFrame:
    """The stretches whose minimiser may be wanted, each as the string of its
    words; ``at`` is the number of its first word in the text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for words in hashed_words(batch.column("text"), NOT_SPACE, fold_case=False):
                lowest, first, last = window_stretches(words, window, gram)
                keep = may_contain(wanted.value, lowest)
                lowest, first, last = lowest[keep], first[keep], last[keep]
                if not len(lowest):
                    continue
                text, after = words.text[first], last + window
                begin = words.at[first]
                inside = after < words.bounds[text + 1]
                end = np.where(inside, words.at[np.minimum(after, len(words.at) - 1)], bounds[text + words.first + 1])
                strings = [data[b:e].tobytes() for b, e in zip(begin.tolist(), end.tolist())]
                rows = pa.array(text + words.first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lowest.view(np.int64)), batch.column("id").take(rows), batch.column("key").take(rows),
                     pa.array((first - words.bounds[text]).astype(np.int32)), pa.array(strings, pa.binary()).cast(pa.string())],
                    names=["minimiser", "id", "key", "at", "words"])

    return texts.mapInArrow(scan, "minimiser bigint, id bigint, key bigint, at int, words string")


def repeats_in_bucket(rows: pa.Table, window: int) -> pa.Table:
    """Of the windows in a bucket, the stretches that a document with a smaller id
    holds too.  Where a minimiser is spread over several buckets, the first
    document of each window is named with the window's hash."""
    rows = rows.combine_chunks()
    column = lambda name: np.asarray(rows.column(name).combine_chunks())
    hashes, source, offset = [], [], []
    for words in hashed_words(rows.column("words").combine_chunks(), NOT_SPACE, fold_case=False):
        text = words.text
        starts = np.flatnonzero(text[:len(text) - window + 1] == text[window - 1:])
        hashes.append(run_hashes(words.hashes, window)[starts])
        source.append(text[starts] + words.first)
        offset.append(starts - words.bounds[text[starts]])
    hashes, source, offset = (np.concatenate(part) for part in (hashes, source, offset))
    ids, lowest = column("id")[source], column("minimiser")[source]
    order = np.lexsort((ids, hashes, lowest))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(lowest[order]) != 0)
    repeated = np.empty(len(order), bool)
    repeated[order] = ids[order] > ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]

    start = column("at")[source] + offset
    again = np.flatnonzero(repeated)
    new = np.ones(len(again), bool)
    new[1:] = (np.diff(again) > 1) | (np.diff(source[again]) != 0)
    first = again[new]
    last = again[np.append(np.flatnonzero(new)[1:], len(again))[:len(first)] - 1]
    undecided = np.flatnonzero(~repeated & (column("pieces")[source] > 1))
    at = np.concatenate([first, undecided])
    no_window = pa.nulls(len(first), pa.int64())
    return pa.table({
        "id": ids[at], "key": column("key")[source[at]], "start": start[at].astype(np.int32),
        "stop": (np.concatenate([start[last], start[undecided]]) + window).astype(np.int32),
        "minimiser": pa.concat_arrays([no_window, pa.array(lowest[undecided])]),
        "window": pa.concat_arrays([no_window, pa.array(hashes[undecided].view(np.int64))])})


def repeated_spans(texts: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Per document (``id``, and ``key`` for its text) the ``spans`` of words, from
    ``start`` up to before ``stop``, that an earlier document holds too."""
    with passing_table(_minimisers(texts, window, gram), "minimisers") as found:
        shared = save_intermediate(
            found.groupBy("minimiser").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                           F.sum("windows").alias("windows"))
            .filter("low < high").select("minimiser", "windows"), "shared-minimisers")
    total = shared.agg(F.sum("windows")).first()[0] or 0
    wanted = texts.sparkSession.sparkContext.broadcast(key_filter(shared, "minimiser"))
    crowded = (shared.filter(F.col("windows") > BUCKET_WINDOWS)
               .select("minimiser", F.ceil(F.col("windows") / BUCKET_WINDOWS).cast("int").alias("pieces")))
    piece = F.pmod(F.xxhash64("id"), F.col("pieces"))
    buckets = F.lit(total // BUCKET_WINDOWS + 1)
    dealt = (_packed(texts, window, gram, wanted).join(crowded, "minimiser", "left")
             .withColumn("pieces", F.coalesce("pieces", F.lit(1)))
             .withColumn("bucket", F.pmod(F.xxhash64("minimiser", piece), buckets)))
    found = save_intermediate(
        dealt.groupBy("bucket").applyInArrow(lambda rows: repeats_in_bucket(rows, window), FOUND), "repeated-windows")

    # At most one row per window and bucket is left to compare.
    undecided = found.filter("window is not null")
    firsts = save_intermediate(
        undecided.groupBy("minimiser", "window").agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .filter("low < high").drop("high"), "first-windows")
    later = undecided.join(firsts, ["minimiser", "window"]).filter("id > low")
    span = F.struct("start", "stop")
    return (found.filter("window is null").select("id", "key", span.alias("span"))
            .union(later.select("id", "key", span.alias("span")))
            .groupBy("id", "key").agg(F.collect_set("span").alias("spans")))


def _kept_words(words: HashedWords, data: np.ndarray, begin: int, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the words that are not removed, one space between those of a
    text, and the bounds of the texts in them.  ``data`` are the texts' bytes, which
    start at ``begin`` in the column."""
    at, text = words.at - begin, words.text
    keep = NOT_SPACE[data]
    starts = np.zeros(len(data), np.int64)
    starts[at] = 1
    keep[keep] = ~removed[np.cumsum(starts)[keep] - 1]
    left = np.flatnonzero(~removed)
    follows = left[1:][text[left[1:]] == text[left[:-1]]]
    data = data.copy()
    data[at[follows] - 1] = 32
    keep[at[follows] - 1] = True
    return data[keep], np.concatenate([[0], np.cumsum(keep)])


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Per document ``n_words``, ``n_removed`` and ``kept``: its words, joined by one
    space, without those inside a run of ``window`` words that also starts in a
    document with a smaller id.

    Words are separated by white space and compared exactly.  Runs are judged on
    the given texts, not on what is left of them.  Missing and empty texts have no
    words.  Repeats within a document or among rows that share an id stay, and so
    do texts without an id, which make no other text lose words either."""
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("key"),
                             F.col(text_col).alias("text"))
    spans = save_intermediate(repeated_spans(texts.filter("id is not null and text is not null"), window, gram), "spans")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            lists = batch.column("spans")
            listed = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
            start, stop = (np.asarray(column) for column in lists.flatten().flatten())
            for words in hashed_words(batch.column("text"), NOT_SPACE, fold_case=False):
                n = len(words.counts)
                low, high = np.searchsorted(listed, [words.first, words.first + n])
                base = words.bounds[listed[low:high] - words.first]
                change = np.bincount(base + start[low:high], minlength=len(words.hashes) + 1)
                change = change - np.bincount(base + stop[low:high], minlength=len(words.hashes) + 1)
                removed = np.cumsum(change)[:len(words.hashes)] > 0
                begin, end = int(bounds[words.first]), int(bounds[words.first + n])
                kept, place = _kept_words(words, data[begin:end], begin, removed)
                ends = place[bounds[words.first:words.first + n + 1] - begin]
                lost = np.concatenate([[0], np.cumsum(removed)])[words.bounds]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(words.first, n), pa.array(words.counts.astype(np.int64)),
                     pa.array(np.diff(lost).astype(np.int64)),
                     pa.LargeStringArray.from_buffers(n, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(kept)).cast(pa.string())],
                    names=[id_col, "n_words", "n_removed", "kept"])

    return (texts.join(spans, ["id", "key"], "left").select("id", "text", "spans")
            .mapInArrow(scan, f"`{id_col}` bigint, n_words bigint, n_removed bigint, kept string"))
