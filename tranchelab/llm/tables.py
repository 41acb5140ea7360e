"""Small summaries of large tables, of a size that is known beforehand."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most bits of a membership table (128 MB).
MOST_BITS = 1 << 30


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows of ``counts`` with the largest ``n``, at most ``limit`` of them.

    Rows are taken by steps of ``n`` (four to a doubling), so which rows stay
    does not depend on their order.
    """
    step = F.floor(4 * F.log2("n")).alias("step")
    least, total = 1 << 62, 0
    steps = counts.groupBy(step).agg(F.count(F.lit(1)).alias("rows"), F.min("n").alias("n")).collect()
    for row in sorted(steps, key=lambda r: -r.step):
        total += row.rows
        if total > limit:
            break
        least = row.n
    return counts.where(F.col("n") >= least)


def bit_table(hashes: DataFrame, column: str) -> np.ndarray:
    """A table for ``in_table`` that holds every hash in the long ``column``.

    It has 16 to 32 bits a hash, so it seems to hold few others, but no more
    than MOST_BITS.
    """
    size = 1 << int(np.clip(hashes.count().bit_length() + 4, 16, MOST_BITS.bit_length() - 1))
    bit = F.pmod(column, F.lit(size))
    words = (hashes.groupBy(F.shiftright(bit, 6).cast("int").alias("at"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({column}, 64L) as int))")).alias("bits"))
             .toArrow())
    table = np.zeros(size // 64, np.uint64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be in the table; never false for one that is."""
    bit = hashes.view(np.int64) & (64 * len(table) - 1)
    return (table[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1) > 0
