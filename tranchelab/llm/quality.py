"""Quality classifier: logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates (per-weight
learning rates with L1 and L2 penalties) on a bounded sample of labelled
documents, and scores every document as a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchelab.llm.words import mix, small_batches, split_tokens, text_chunks

# Hashed weights; the last one is the bias.
N_WEIGHTS = 1 << 20
# Labelled documents that train the model.
SAMPLE = 12_000
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all rows in turn, and how many each row has.

    Tokens are runs of letters and digits or runs of other signs, in lower
    case.  Features are the tokens and the pairs of neighbours; a token that
    repeats its neighbour counts as one and the same pair whatever it is.
    """
    words = split_tokens(data, bounds)
    one, row = words.hash, words.row
    pair = mix(one[:-1] * np.uint64(3) + one[1:])
    pair[one[:-1] == one[1:]] = _REPEAT
    inside = row[:-1] == row[1:]
    rows = np.concatenate([row, row[:-1][inside]])
    order = np.argsort(rows, kind="stable")
    numbers = (np.concatenate([one, pair[inside]])[order] % np.uint64(N_WEIGHTS - 1)).astype(np.int32)
    return numbers, np.bincount(rows, minlength=len(bounds) - 1)


def _fit(samples: Iterator[tuple[int, np.ndarray]], weights: _Leader) -> None:
    for label, numbers in samples:
        found, counts = np.unique(numbers, return_counts=True)
        weights.learn(np.append(found, N_WEIGHTS - 1),
                      np.append(counts / max(len(numbers), 1) ** 0.5, 1.0), label)


class _Leader:
    """Follow-the-regularised-leader state of every weight."""

    def __init__(self, rate: float = 0.1, smoothing: float = 1.0, l1: float = 0.01, l2: float = 0.1):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.z, self.n = np.zeros(N_WEIGHTS), np.zeros(N_WEIGHTS)

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        w = (np.sign(z) * self.l1 - z) / ((self.smoothing + np.sqrt(self.n[at])) / self.rate + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, w)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        squares = gradient ** 2
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + squares) - np.sqrt(n)) / self.rate * w
        self.n[at] = n + squares


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, epochs: int = 3,
                  seed: int = 0) -> np.ndarray:
    """Weights learnt from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``.

    At most ``sample`` labelled documents train the model: those whose id
    hashes lowest, so reruns agree.  Other label values and null ids are
    left out.  Without any labels all weights are 0 and every score is 0.5.
    """
    place = F.xxhash64(F.lit(seed), "doc_id")
    chosen = (labels.where("doc_id is not null and quality in (0, 1)")
              .select("doc_id", F.col("quality").cast("int"), place.alias("place"))
              .orderBy("place", "doc_id").limit(sample))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, bounds in text_chunks(batch.column(2)):
                numbers, counts = _features(data, bounds)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), batch.column(1).slice(start, stop - start),
                     pa.ListArray.from_arrays(ends, numbers)], names=["place", "quality", "numbers"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            rows += zip(batch.column(1).to_pylist(), [x.values.to_numpy() for x in batch.column(2)])
        leader = _Leader()
        for _ in range(epochs):
            _fit(iter(rows), leader)
        yield pa.RecordBatch.from_arrays([pa.array([leader.weights().astype("<f4").tobytes()])], names=["weights"])

    # The sample is bounded, so it may be broadcast and fitted in one task.
    featured = (docs.join(F.broadcast(chosen), "doc_id").select("place", "quality", "text")
                .mapInArrow(featurize, "place long, quality int, numbers array<int>"))
    row = featured.repartition(1).sortWithinPartitions("place").mapInArrow(fit, "weights binary").first()
    return np.frombuffer(row.weights, "<f4").astype(float) if row else np.zeros(N_WEIGHTS)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability that a document is of good quality.

    The whole text counts and no other column does.  An empty or null text
    is scored by the bias alone.  All columns and rows are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt = shared.value
        for batch in small_batches(batches):
            scores = [np.zeros(0)]
            for _, _, data, bounds in text_chunks(batch.column(batch.schema.get_field_index("text"))):
                numbers, counts = _features(data, bounds)
                row = np.repeat(np.arange(len(counts)), counts)
                total = np.bincount(row, learnt[numbers], minlength=len(counts))
                margin = total / np.sqrt(np.maximum(counts, 1)) + learnt[-1]
                scores.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))],
                                             names=[*batch.schema.names, "score"])

    docs = docs.drop("score")
    schema = docs.select("*", F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(score, schema)
