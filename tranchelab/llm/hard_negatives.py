"""Hard negatives by exact integer scores from float32 matrix products.

Scores are inner products of integer vectors.  The matrices are multiplied
modulo several small primes, so small that float32 holds every sum exactly,
and Chinese remaindering puts the true signed score together again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchelab.llm.blocks import best_first, compare_blocks, leading, matrix, one_row_per_id
from tranchelab.session import materialize

# Columns multiplied at a time; more of them need smaller primes.
_WIDTH = 1024


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """The remainder of smallest size, from -(prime // 2) to prime // 2."""
    return (x + prime // 2) % prime - prime // 2


class ResidueProduct:
    """Exact products of integer matrices whose entries' size is at most ``largest``."""

    def __init__(self, dimension: int, largest: int):
        # Sums of products of remainders stay below 2**24, where float32 is exact.
        self.width = max(1, min(dimension, _WIDTH))
        candidate, self.primes, range_covered = 2 * int((2 ** 24 / self.width) ** 0.5) - 1, [], 1
        while range_covered <= 2 * largest + 1:
            if all(candidate % factor for factor in range(3, int(candidate ** 0.5) + 1, 2)):
                self.primes.append(candidate)
                range_covered *= candidate
            candidate -= 2

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """a @ b.T in 64-bit integers."""
        value, base = np.zeros((len(a), len(b)), np.int64), 1
        for prime in self.primes:
            left, right = (_centred(x, prime).astype(np.float32) for x in (a, b))
            rest = sum((left[:, at:at + self.width] @ right[:, at:at + self.width].T).astype(np.int64)
                       for at in range(0, a.shape[1], self.width))
            # The next digit of the score, in the mixed base of the primes.
            value += base * _centred((rest - value) % prime * pow(base, -1, prime), prime)
            base *= prime
        return value


def hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """High-scoring vectors of other labels for every anchor and each of its nearest of the same label.

    Both tables have (id, label, x) as from ``scaled_vectors``; rows without
    a label or id take no part, and of rows that repeat an id one does (see
    ``one_row_per_id``).  A score is the inner product with the anchor, and
    higher scores come first, ties by smaller id.  An anchor's positives are
    its first ``n_positives`` other rows of the same label.  A negative has
    another label and a score from ``lowest`` to ``highest`` percent of the
    positive's; the first ``n_negatives`` are returned: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    All rows are compared with all anchors, twice: the second time the
    positives' scores are known and bound what a task has to return.  Empty
    tables, and anchors with no other row of their label, give no rows.
    """
    rows = materialize(one_row_per_id(vectors.where(F.col("label").isNotNull())), "negatives")
    asked = materialize(one_row_per_id(anchors.where(F.col("label").isNotNull())), "anchors")
    size = F.aggregate("x", F.lit(0).cast("long"), lambda total, x: total + x * x)
    known = [table.agg(F.max(F.size("x")), F.max(size)).first() for table in (rows, asked)]
    dimension, squares = (max(row[i] or 0 for row in known) for i in (0, 1))
    multiply = ResidueProduct(dimension, squares)

    def scores(table: pa.Table, queries: pa.Table):
        """The rows by id, and for every query its position, label and scores."""
        table = table.sort_by("id")
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        x, q = matrix(table["x"]), matrix(queries["x"])
        own_ids, own_labels = queries["id"].to_numpy(), queries["label"].to_numpy()
        for at in range(0, len(q), 64):
            for i, score in enumerate(multiply(q[at:at + 64], x), at):
                yield ids, i, own_ids[i], score, (labels == own_labels[i]) & (ids != own_ids[i]), labels != own_labels[i]

    def gathered(parts: list[tuple], names: list[str]) -> pa.Table:
        columns = zip(*parts) if parts else [[np.zeros(0, np.int64)]] * len(names)
        return pa.table([np.concatenate(column) for column in columns], names=names)

    def nearest(table: pa.Table, queries: pa.Table) -> pa.Table:
        parts = []
        if table.num_rows and queries.num_rows:
            for ids, _, anchor, score, same, _ in scores(table, queries):
                near = np.flatnonzero(same)
                near = near[best_first(score[near], n_positives)]
                parts.append((np.full(len(near), anchor), ids[near], score[near]))
        return gathered(parts, ["anchor_id", "positive_id", "positive_score"])

    def below(table: pa.Table, queries: pa.Table) -> pa.Table:
        parts = []
        if table.num_rows and queries.num_rows:
            positives = queries["positives"].to_pylist()
            for ids, i, anchor, score, _, other in scores(table, queries):
                for positive in positives[i]:
                    # Rounded inwards to whole scores.
                    low = -(-lowest * positive["positive_score"] // 100)
                    high = highest * positive["positive_score"] // 100
                    near = np.flatnonzero(other & (score >= low) & (score <= high))
                    near = near[best_first(score[near], n_negatives)]
                    parts.append((*(np.full(len(near), x) for x in (anchor, *positive.values())), ids[near], score[near]))
        return gathered(parts, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = compare_blocks(rows, asked, nearest, "anchor_id long, positive_id long, positive_score long")
    positives = (leading(found, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], n_positives)
                 .groupBy(F.col("anchor_id").alias("id"))
                 .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    known_positives = materialize(asked.join(positives, "id"), "positives")
    found = compare_blocks(rows, known_positives, below,
                           "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return leading(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], n_negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
