"""Find toxic texts and the sentences that make them so.

Only whole documents are labelled, but one sentence is enough to make a
document toxic (multiple-instance learning).  A sentence's score is a logistic
model over its words; the document's is the noisy-or of its sentences:
``1 - product(1 - score)``.  The word weights are learnt through that formula, so
blame settles on the words, and thereby the sentences, that explain the labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.samples import labelled_sample
from wordloom.llm.words import ALPHANUMERIC, hashed_words, text_bytes
from wordloom.session import save_intermediate

# A model is fitted on at most this many labelled documents.
TRAINING_DOCUMENTS = 8000
STEPS = 300

_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".!?\n|"]] = True


@dataclass
class ToxicityModel:
    """Weights of the words that matter, by word hash, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_logits(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Logits of sentences that start at the given positions."""
        if not len(starts) or not len(self.words):
            return np.full(len(starts), self.bias)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return self.bias + np.add.reduceat(np.where(self.words[at] == words, self.weights[at], 0.0), starts)


def sentences(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per few texts: the first text's number, all word hashes, where each
    sentence starts in them, the number of sentences before each text, and
    where each word starts in the column's bytes."""
    data, _ = text_bytes(column)
    for words in hashed_words(column, ALPHANUMERIC):
        if not len(words.hashes):
            yield words.first, words.hashes, np.empty(0, np.int64), np.zeros(len(words.bounds), np.int64), words.at
            continue
        low, high = words.at[0], words.at[-1]
        ends = np.flatnonzero(_SENTENCE_END[data[low:high]]) + low
        number = np.searchsorted(ends, words.at)
        text = words.text
        starts = np.flatnonzero(np.r_[True, (number[1:] != number[:-1]) | (text[1:] != text[:-1])])
        yield words.first, words.hashes, starts, np.searchsorted(starts, words.bounds), words.at


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def telling_words(sample: DataFrame) -> np.ndarray:
    """Words that stand in more toxic documents than chance explains.

    By Chernoff's bound, a word of n documents is toxic in a share q of them
    with a probability of at most exp(-n KL(q, rate)); that has to be less than
    one in the number of words, so that rare words aren't learnt by heart."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(1)).astype(np.int64)
            for words in hashed_words(batch.column(0), ALPHANUMERIC):
                text = words.text
                order = np.lexsort((text, words.hashes))
                word, text = words.hashes[order], text[order]
                first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (text[1:] != text[:-1])][:len(word)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word[first].view(np.int64)), pa.array(toxic[words.first + text[first]])],
                    names=["word", "toxic"])

    rate = sample.agg(F.avg("label")).first()[0]
    if not rate or rate == 1:
        return np.empty(0, np.uint64)
    counted = save_intermediate(
        sample.select("text", "label").mapInArrow(scan, "word bigint, toxic bigint").groupBy("word")
        .agg(F.count("*").alias("n"), F.avg("toxic").alias("share")), "word-counts")
    term = lambda q, p: F.when(q > 0, q * F.log(q / p)).otherwise(0)
    distance = term(F.col("share"), rate) + term(1 - F.col("share"), 1 - rate)
    told = counted.filter((F.col("share") > rate) & (F.col("n") * distance > math.log(max(2, counted.count()))))
    return np.sort(told.select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64))


def fit(vocabulary: np.ndarray, words: list[np.ndarray], lengths: list[np.ndarray], toxic: np.ndarray,
        weight: np.ndarray) -> ToxicityModel:
    """Fit weights for a vocabulary (sorted hashes) on documents given by their
    words of it and how many of these each sentence has.  Without documents of
    both kinds the model is only a bias."""
    rate = float(np.average(toxic, weights=weight)) if len(toxic) else 0.0
    filled = [i for i, sizes in enumerate(lengths) if len(sizes)]
    if not filled or not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -20.0 if rate < 0.5 else 20.0)
    words, lengths = [words[i] for i in filled], [lengths[i] for i in filled]
    toxic, weight = toxic[filled].astype(bool), weight[filled] / weight[filled].sum()
    at = np.searchsorted(vocabulary, np.concatenate(words))
    sentence = np.repeat(np.arange(sum(map(len, lengths))), np.concatenate(lengths))
    document = np.repeat(np.arange(len(words)), list(map(len, lengths)))

    theta, bias = np.zeros(len(vocabulary)), -6.0
    mean, square = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, STEPS + 1):
        z = bias + np.bincount(sentence, theta[at], len(document))
        total = np.bincount(document, _softplus(z))
        # Loss: total for clean documents, -log(1 - exp(-total)) for toxic ones.
        blame = weight * np.where(toxic, -1 / np.expm1(np.clip(total, 1e-6, 500)), 1.0)
        by_sentence = blame[document] / (1 + np.exp(-np.clip(z, -500, 500)))
        gradient = np.r_[np.bincount(at, by_sentence[sentence], len(theta)), by_sentence.sum()]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        change = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-5)
        theta, bias = theta - change[:-1], bias - change[-1]
    used = np.abs(theta) > 1e-3
    return ToxicityModel(vocabulary[used], theta[used], float(bias))


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from documents whose id has a label of 0 or 1 in ``labels``; above
    ``most`` of them, from a sample that holds as many of each kind as it can."""
    sample = save_intermediate(labelled_sample(documents, labels, id_col, text_col, label_col, most), "labelled")
    vocabulary = telling_words(sample)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, starts, bounds, _ in sentences(batch.column(0)):
                place = np.minimum(np.searchsorted(vocabulary, words), max(len(vocabulary) - 1, 0))
                known = vocabulary[place] == words if len(vocabulary) else np.zeros(len(words), bool)
                at = np.r_[0, np.cumsum(known)][np.r_[starts, len(words)]]
                lengths, n = np.diff(at), len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(at[bounds].astype(np.int32), words[known].view(np.int64)),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), lengths.astype(np.int64)),
                     batch.column(1).slice(first, n), batch.column(2).slice(first, n)],
                    names=["words", "lengths", "label", "weight"])

    rows = sample.mapInArrow(scan, "words array<bigint>, lengths array<bigint>, label int, weight double").toPandas()
    return fit(vocabulary, [np.asarray(w, np.int64).view(np.uint64) for w in rows["words"]], list(rows["lengths"]),
               rows["label"].to_numpy(), rows["weight"].to_numpy())


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per document ``score`` (0 to 1) and ``offending``, the sentences that are
    themselves more likely toxic than not.  A text without words scores 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column(1))
            for first, words, starts, bounds, at in sentences(batch.column(1)):
                n = len(bounds) - 1
                z = shared.value.sentence_logits(words, starts)
                document = np.repeat(np.arange(n), np.diff(bounds))
                score = -np.expm1(-np.bincount(document, _softplus(z), n))
                offending: list[list[str]] = [[] for _ in range(n)]
                for s in np.flatnonzero(z > 0):
                    begin, end = at[starts[s]], ends[first + document[s] + 1]
                    if s + 1 < len(starts):
                        end = min(end, at[starts[s + 1]])
                    offending[document[s]].append(bytes(data[begin:end]).decode().strip())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(score), pa.array(offending, pa.list_(pa.string()))],
                    names=["id", "score", "offending"])

    return (documents.select(id_col, text_col)
            .mapInArrow(scan, f"id {kind}, score double, offending array<string>").withColumnRenamed("id", id_col))
