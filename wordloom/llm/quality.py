"""Judge the quality of whole texts from document labels.

A text is a bag of passages, some of which may say more about it than others
(attention-based multiple-instance learning: Ilse et al., 2018).  Every passage
is encoded from how it is written: its mix of characters, word lengths and
repetitions.  A gated attention, learnt with the rest of the network from
document labels, weighs the passages, and the weighted representation is scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordloom.llm.samples import labelled_sample
from wordloom.llm.words import NOT_SPACE, hashed_words, text_bytes

# A model is fitted on at most this many labelled documents.
TRAINING_DOCUMENTS = 6000
PASSAGE_WORDS = 50
HIDDEN = 12
STEPS = 400

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'-", b"!?", b"\n", b'"()/[]{}<>=_\\', b"#$%&*+@^`|~",
            bytes(range(128, 256))]
_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _number, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _number
FEATURES = len(_CLASSES) + 4


def passage_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per few texts: the first text's number, the features of their passages
    of PASSAGE_WORDS words, and the number of passages before each text."""
    data, ends = text_bytes(column)
    for words in hashed_words(column, NOT_SPACE):
        counts = words.counts
        passages = -(-counts // PASSAGE_WORDS)
        bounds = np.r_[0, np.cumsum(passages)]
        if not bounds[-1]:
            yield words.first, np.empty((0, FEATURES)), bounds
            continue
        text = np.repeat(np.arange(len(counts)), passages)
        starts = words.bounds[text] + (np.arange(len(text)) - bounds[text]) * PASSAGE_WORDS
        size = np.diff(np.r_[starts, len(words.hashes)])
        low, high = int(words.at[0]), int(ends[words.first + len(counts)])
        begin = words.at[starts] - low
        length = np.diff(np.r_[begin, high - low])
        classes = _CLASS[data[low:high]]
        mix = np.column_stack([np.add.reduceat(classes == number, begin, dtype=np.int64)
                               for number in range(len(_CLASSES))]) / length[:, None]
        of_word = np.repeat(np.arange(len(text)), size)
        again = np.r_[False, (words.hashes[1:] == words.hashes[:-1]) & (of_word[1:] == of_word[:-1])]
        order = np.lexsort((words.hashes, of_word))
        repeated = np.r_[False, (words.hashes[order][1:] == words.hashes[order][:-1])
                         & (of_word[order][1:] == of_word[order][:-1])]
        yield words.first, np.column_stack([
            np.sqrt(mix), np.log(length / size), np.bincount(of_word, again, len(text)) / size,
            np.bincount(of_word[order], repeated, len(text)) / size, np.log(size)]), bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class QualityModel:
    """The scaling of the features and the weights of the network."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def forward(self, features: np.ndarray, starts: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """All layers, for passages of texts that begin at ``starts``."""
        encode, shift, tanh_gate, sigmoid_gate, attend, judge, bias = self.weights
        hidden = np.tanh(features @ encode + shift)
        a, b = np.tanh(hidden @ tanh_gate), _sigmoid(hidden @ sigmoid_gate)
        worth = (a * b) @ attend
        worth = np.exp(worth - np.maximum.reduceat(worth, starts)[text])
        attention = worth / np.add.reduceat(worth, starts)[text]
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        return hidden, a, b, attention, pooled, _sigmoid(pooled @ judge + bias)

    def scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Scores of texts; 0 for those without passages."""
        out = np.zeros(len(bounds) - 1)
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            text = np.repeat(np.arange(len(filled)), np.diff(bounds)[filled])
            out[filled] = self.forward((features - self.mean) / self.scale, bounds[filled], text)[-1]
        return out


def fit(features: np.ndarray, bounds: np.ndarray, good: np.ndarray, weight: np.ndarray) -> QualityModel:
    """Fit the network on texts whose passages lie between ``bounds``."""
    rng = np.random.default_rng(0)
    normal = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    mean, scale = (features.mean(0), features.std(0) + 1e-3) if len(features) else (np.zeros(FEATURES), np.ones(FEATURES))
    model = QualityModel(mean, scale, [normal(FEATURES, HIDDEN), np.zeros(HIDDEN), normal(HIDDEN, HIDDEN),
                                       normal(HIDDEN, HIDDEN), normal(HIDDEN), normal(HIDDEN), np.zeros(1)])
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return model
    starts, text = bounds[filled], np.repeat(np.arange(len(filled)), np.diff(bounds)[filled])
    good, weight, x = good[filled], weight[filled] / weight[filled].sum(), (features - mean) / scale
    mean_gradient = [np.zeros_like(w) for w in model.weights]
    square = [np.zeros_like(w) for w in model.weights]
    for step in range(1, STEPS + 1):
        _, _, tanh_gate, sigmoid_gate, attend, judge, _ = model.weights
        hidden, a, b, attention, pooled, score = model.forward(x, starts, text)
        error = (score - good) * weight
        back = (error[:, None] * judge)[text]
        pull = (back * hidden).sum(1)
        worth = attention * (pull - np.add.reduceat(attention * pull, starts)[text])
        gates = worth[:, None] * attend
        to_a, to_b = gates * b * (1 - a * a), gates * a * b * (1 - b)
        to_hidden = (attention[:, None] * back + to_a @ tanh_gate.T + to_b @ sigmoid_gate.T) * (1 - hidden * hidden)
        gradients = [x.T @ to_hidden, to_hidden.sum(0), hidden.T @ to_a, hidden.T @ to_b, (a * b).T @ worth,
                     pooled.T @ error, np.array([error.sum()])]
        for i, gradient in enumerate(gradients):
            mean_gradient[i] = 0.9 * mean_gradient[i] + 0.1 * (gradient + 1e-5 * model.weights[i])
            square[i] = 0.999 * square[i] + 0.001 * gradient ** 2
            model.weights[i] = model.weights[i] - 0.02 * (mean_gradient[i] / (1 - 0.9 ** step)) / (
                np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from documents whose id has a label of 0 or 1 in ``labels``; above
    ``most`` of them, from a sample that holds as many of each kind as it can."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, features, bounds in passage_features(batch.column(0)):
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays((bounds * FEATURES).astype(np.int32), features.ravel()),
                     batch.column(1).slice(first, n), batch.column(2).slice(first, n)],
                    names=["features", "label", "weight"])

    rows = (labelled_sample(documents, labels, id_col, text_col, label_col, most)
            .mapInArrow(scan, "features array<double>, label int, weight double").toPandas())
    features = np.concatenate([np.empty(0), *rows["features"]]).reshape(-1, FEATURES)
    bounds = np.r_[0, np.cumsum([len(f) // FEATURES for f in rows["features"]])].astype(np.int64)
    return fit(features, bounds, rows["label"].to_numpy(float), rows["weight"].to_numpy(float))


def score_quality(documents: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",),
                  text_col: str = "text", name: str = "score") -> DataFrame:
    """The columns ``keep`` of every document and its score from 0 to 1.  A text
    without words scores 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(*keep, documents[text_col].alias("_text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(features, bounds)
                      for _, features, bounds in passage_features(batch.column(len(keep)))]
            column = pa.array(np.concatenate(scores)) if scores else pa.array([], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], names=[*keep, name])

    return rows.mapInArrow(scan, rows.drop("_text").schema.add(name, "double"))
