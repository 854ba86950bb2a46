"""Token counts of whole texts under a byte-level BPE vocabulary.

The texts of a batch are cut into pre-tokens and each distinct one is counted
once.  All new ones are held in one array of symbols (a ragged array: sequences
one after another).  In each step every sequence merges its pair of lowest rank
wherever it occurs, all sequences at the same time; when no pair is left, the
surviving symbols are the tokens.  A very long pre-token is an array of its own, in
which a step touches only the places of its pair.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The usual split of byte-level BPE into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Distinct pre-tokens whose counts a task remembers, and the longest of them.
REMEMBERED = 500_000
REMEMBERED_LENGTH = 64

# From this number of bytes on, a pre-token is merged in an array of its own.
LONG = 2048


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary file:
    printable characters for themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class BpeCounter:
    """Counts the tokens of texts as the vocabulary file's library does."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, ids = spec["model"], spec["model"]["vocab"]
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("the vocabulary is not a plain byte-level BPE")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = len(ids)
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.of_byte = np.array([ids[c] for c in byte_symbols()], np.int64)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(PRE_TOKEN)
        self.prefix = " " if spec["pre_tokenizer"].get("add_prefix_space") else ""
        self.known: dict[str, int] = {}

    def _ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; one more than the highest for none."""
        pair = first * self.size + second
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], len(self.ranks))

    def _merge_long(self, data: bytes) -> int:
        """The number of tokens of one long word.  Places of each rank are kept at hand,
        so that the work grows with the merges and not with steps times length."""
        n, last = len(data), len(self.ranks)
        symbols = np.r_[self.of_byte[np.frombuffer(data, np.uint8)], 0]
        before, after = np.arange(-1, n), np.arange(1, n + 2)
        rank = np.full(n + 1, last)
        places, ranks = defaultdict(list), []

        def look_up(changed: np.ndarray) -> None:
            """Note the ranks of the pairs that start at the changed places."""
            rank[changed] = last
            changed = changed[after[changed] < n]
            found = self._ranks(symbols[changed], symbols[after[changed]])
            rank[changed] = found
            order = np.argsort(found, kind="stable")
            changed, found = changed[order], found[order]
            cuts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]) if len(found) else []
            for start, end in zip(cuts, [*cuts[1:], len(found)]):
                if (r := int(found[start])) < last:
                    if r not in places:
                        heapq.heappush(ranks, r)
                    places[r].append(changed[start:end])

        look_up(np.arange(n))
        while ranks:
            r = heapq.heappop(ranks)
            at = np.unique(np.concatenate(places.pop(r)))
            at = at[rank[at] == r]
            # In a run of overlapping pairs (a a a), the first, third, ... merge.
            place = np.arange(len(at))
            overlaps = np.r_[False, after[at[:-1]] == at[1:]][:len(at)]
            at = at[(place - np.maximum.accumulate(np.where(overlaps, 0, place))) % 2 == 0]
            taken = after[at]
            symbols[at], rank[taken] = self.merged[r], last
            after[at] = after[taken]
            before[after[at]] = at
            left = before[at]
            look_up(np.unique(np.r_[at, left[left >= 0]]))
            symbols[taken] = -1
        return int(np.count_nonzero(symbols[:n] >= 0))

    def _merge(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each non-empty word."""
        data = [w.encode() for w in words]
        if long := [i for i, d in enumerate(data) if len(d) >= LONG]:
            done = np.zeros(len(data), np.int64)
            done[long] = [self._merge_long(data[i]) for i in long]
            if short := [i for i, d in enumerate(data) if len(d) < LONG]:
                done[short] = self._merge([words[i] for i in short])
            return done
        symbols = self.of_byte[np.frombuffer(b"".join(data), np.uint8)]
        sequence = np.repeat(np.arange(len(data)), [len(d) for d in data])
        done = np.zeros(len(data), np.int64)
        last = len(self.ranks)
        while len(symbols):
            rank = np.where(sequence[:-1] == sequence[1:], self._ranks(symbols[:-1], symbols[1:]), last)
            starts = np.flatnonzero(np.r_[True, sequence[1:] != sequence[:-1]])
            lengths = np.diff(np.r_[starts, len(symbols)])
            lowest = np.minimum.reduceat(np.r_[rank, last], starts)
            finished = lowest == last
            done[sequence[starts[finished]]] = lengths[finished]
            hit = np.r_[(rank < last) & (rank == np.repeat(lowest, lengths)[:-1]), False]
            # In a run of overlapping pairs (a a a), the first, third, ... merge.
            place = np.arange(len(hit))
            run_start = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], place, 0))
            hit &= (place - run_start) % 2 == 0
            symbols = np.where(hit, self.merged[np.minimum(np.r_[rank, 0], last - 1)], symbols)
            keep = ~np.r_[False, hit[:-1]] & ~np.repeat(finished, lengths)
            symbols, sequence = symbols[keep], sequence[keep]
        return done

    def _pre_tokens(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text and its number of special tokens."""
        if self.special and (found := self.special.findall(text)):
            words = [w for part in self.special.split(text) if part
                     for w in self.split.findall(self._with_prefix(part))]
            return words, len(found)
        return self.split.findall(self._with_prefix(text) if text else text), 0

    def _with_prefix(self, part: str) -> str:
        return part if part[0].isspace() else self.prefix + part

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        known, out, waiting = self.known, [], []
        for text in texts:
            words, special = self._pre_tokens(text)
            waiting.append(words)
            out.append(special)
        new = list({w for words in waiting for w in words if w not in known})
        counts = dict(zip(new, self._merge(new).tolist())) if new else {}
        known.update(counts)
        out = [n + sum(map(known.__getitem__, words)) for n, words in zip(out, waiting)]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del known[word]
        return out


@lru_cache(1)
def _counter(vocabulary: str) -> BpeCounter:
    return BpeCounter(vocabulary)


def count_tokens(documents: DataFrame, vocabulary_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``vocabulary_file`` is a byte-level BPE in the JSON format of the tokenizers
    library, on the driver.  No tokens are added; special strings inside a text
    count as one token, as is that library's default.  Null texts are empty."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    kind = documents.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(counter.count(texts), pa.int64())],
                    names=["id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    return (documents.select(id_col, text_col, size.alias("n_bytes"))
            .mapInArrow(scan, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col))
