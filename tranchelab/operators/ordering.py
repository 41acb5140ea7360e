"""Global row positions without a single-partition window.

A window ``row_number()`` with no partition key moves every row into one
task.  ``with_position`` instead range-partitions and sorts the rows, counts
each sorted partition, and adds the partition's starting offset to the row's
index inside it.  Only one row per partition (the counts) is small enough to
broadcast, and that bound holds whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tranchelab.session import materialize


def with_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (which must be a total order to be deterministic)."""
    sorted_df = materialize(df.orderBy(*order)
                            .withColumn("_part", F.spark_partition_id())
                            .withColumn("_mono", F.monotonically_increasing_id()), "positions")
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's index inside the partition in the lower 33 bits.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (sorted_df.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + local + 1)
            .drop("_part", "_mono", "_offset"))


def with_running_totals(df: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    """Add ``<column>_total``: each column summed over all rows up to this one in ``order``.

    The rows are stored in sorted order; each part is summed on its own and
    starts from the totals of the parts before it, one row per part.
    """
    stored = materialize(df.orderBy(*order).withColumn("_part", F.spark_partition_id()), "running-totals")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("_part").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
             .select("_part", *[F.sum(f"_{c}").over(before).alias(f"_{c}") for c in columns]))
    running = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (stored.withColumns({f"{c}_total": F.sum(c).over(running) for c in columns})
            .join(F.broadcast(parts), "_part")
            .withColumns({f"{c}_total": F.col(f"{c}_total") + F.coalesce(f"_{c}", F.lit(0)) for c in columns})
            .drop("_part", *[f"_{c}" for c in columns]))


def large_group_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group, for groups of any size.

    Nulls are skipped; an even count gives the mean of the two middle values;
    groups without values have no row.  Equal values are counted first, the
    counts are sorted over all partitions, and running totals locate each
    group's middle, so neither a common value nor a large group gathers in
    one task.
    """
    order = [*keys, value]
    counts = df.where(F.col(value).isNotNull()).groupBy(*order).agg(F.count(F.lit(1)).alias("_n"))
    placed = with_running_totals(counts, order, ["_n"]).withColumnRenamed("_n_total", "_last")
    groups = placed.groupBy(*[F.col(k).alias(f"_same_{k}") for k in keys]).agg(
        F.min(F.col("_last") - F.col("_n")).alias("_before"), F.sum("_n").alias("_total"))
    same = [F.col(k).eqNullSafe(F.col(f"_same_{k}")) for k in keys]
    low = F.col("_before") + F.floor((F.col("_total") + 1) / 2)
    high = F.col("_before") + F.floor(F.col("_total") / 2) + 1

    def at(place):
        return F.max(F.when((F.col("_last") >= place) & (F.col("_last") - F.col("_n") < place), F.col(value)))

    return (placed.join(groups, same).groupBy(*keys)
            .agg(((at(low) + at(high)) / 2).alias("median")))
