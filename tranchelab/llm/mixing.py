"""Mix sources to target weights without repeating any source too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tranchelab.session import materialize

# Documents of one source that are sampled together.
_GROUP = 10_000


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    The total of all sizes is shared by weight.  Sources above ``max_epochs``
    times their size are clamped there and the excess is shared again among
    the others, until none is above.  A null or negative weight counts as 0;
    with no positive weight left, the remaining targets are 0.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    level = 0.0
    while True:
        full = weight * F.lit(level) >= limit
        row = sources.agg(
            F.sum("source_size"), F.sum(F.when(full & (weight > 0), limit)),
            F.sum(F.when(~full, weight)), F.count(F.when(full, 1))).first()
        total, clamped, open_weight = (float(x or 0) for x in row[:3])
        following = (total - clamped) / open_weight if open_weight else level
        if following <= level:
            return sources.withColumn("target", F.least(limit, weight * F.lit(level)))
        level = following


def _picked(position: Column, share: Column, phase: float) -> Column:
    """Evenly spaced picks: ``share`` of all positions, shifted by ``phase``."""
    return F.floor(position * share + phase) - F.floor((position - 1) * share + phase)


def mix_sources(docs: DataFrame, sources: DataFrame, max_epochs: float = 3.0, seed: int = 0,
                phases: int = 32) -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats`` to every document.

    ``docs`` has ``source`` and ``size`` (null: 0), ``sources`` has one
    (source, weight) row per source; a null source is a source of its own and
    one without a weight has target 0.  Other columns stay as they are, but
    columns named like the new ones are replaced.

    A source whose target is 2.3 times its size has every document twice and
    a sample of 30% a third time.  For the sample, documents are ordered by
    size class (four to a doubling) and within a class by chance, in groups
    of about ten thousand.  It takes evenly spaced ones, and of ``phases``
    possible offsets the one that comes nearest to the target, so the words
    taken miss it by little even where a few long documents hold most of a
    source.  The same rows and seed give the same sample, another seed gives
    another one.
    """
    docs = docs.drop("source_size", "target", "repeats")
    size = F.coalesce("size", F.lit(0)).alias("_size")
    # Null-safe text key, so that equal keys can share one shuffle.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_key")
    sizes = docs.groupBy(key).agg(F.sum(size).alias("source_size"), F.count(F.lit(1)).alias("_n"))
    known = materialize(sizes.join(sources.select(key, "weight"), "_key", "left"), "sources")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (water_fill(known, max_epochs).drop("weight")
            .withColumn("_whole", F.floor(epochs)).withColumn("_share", epochs - F.floor(epochs)))

    place = F.xxhash64(F.lit(seed), *[F.col(c) for c in ("doc_id", "size") if c in docs.columns])
    group = Window.partitionBy("_key", "_group")
    size_class = F.floor(4 * F.log2(F.greatest("_size", F.lit(0)) + F.lit(1)))
    # The row travels as one value, so its columns cannot clash with those used here.
    placed = (docs.select(key, size, place.alias("_hash"), F.struct("*").alias("_row")).join(plan, "_key")
              .withColumn("_group", F.pmod("_hash", F.ceil(F.col("_n") / _GROUP)))
              .withColumn("_position", F.row_number().over(group.orderBy(size_class, "_hash"))))
    position, share = F.col("_position"), F.col("_share")
    taken = F.array(*[F.sum(F.col("_size") * _picked(position, share, i / phases)) for i in range(phases)])
    misses = F.transform("_taken", lambda x: F.abs(x - F.col("_wanted")))
    best = (placed.groupBy("_key", "_group")
            .agg(taken.alias("_taken"), F.sum(F.col("_size") * share).alias("_wanted"))
            .select("_key", "_group",
                    ((F.array_position(misses, F.array_min(misses)) - 1) / phases).alias("_phase")))
    extra = _picked(position, share, F.col("_phase"))
    return placed.join(best, ["_key", "_group"]).select(
        "_row.*", "source_size", "target", (F.col("_whole") + extra).cast("int").alias("repeats"))
