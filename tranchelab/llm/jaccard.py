"""Link documents whose word n-grams overlap, by adaptive prefixes.

A document is the set of its distinct shingles (runs of ``size`` words).  All
sets are put in one order, rarest shingles first.  Two sets that are similar
enough share at least one shingle among their first few, the prefix; and when
both prefixes are k - 1 shingles longer, they share at least k.  Documents
whose prefix holds common shingles, and would meet many others by them, get
a longer prefix and must share more of it before their sets are compared.  Each
must share a few shingles at least, as two texts of a large table often share a
single one by chance.

Documents that meet are compared in blocks, which return a spanning set of
links rather than all pairs.  In a large group of near copies all blocks meet.
There, documents are first compared among those with the same smallest or
largest hash, which connects nearly all of them at a cost in proportion to
their number; blocks of documents that are connected already are then left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchelab.llm.components import connected_components, local_roots
from tranchelab.llm.tables import MOST_BITS, bit_table, in_table, most_frequent
from tranchelab.llm.words import mix, range_hashes, small_batches, split_words, text_chunks
from tranchelab.session import materialize, release

# Shingles whose frequency every task knows; all others count as rare.
KNOWN_SHINGLES = 1_000_000
# Documents of a block, and the ids that may be broadcast to pick texts.
BLOCK, BROADCAST_IDS = 64, 2_000_000
# Shingles that a task sorts at a time, which bounds its temporary arrays.
HELD_SHINGLES = 1_000_000
# Shingles that two prefixes must share at least, if their sets are that large.
LEAST_SHARED = 3
# More documents than this with one smallest or largest hash are compared first.
LARGE_GROUP = 4 * BLOCK
# Bytes of text whose shingles one group counts, once there are 1,024 groups.
GROUP_BYTES = 1 << 26


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for _, _, data, bounds in text_chunks(column):
        words = split_words(data, bounds, lower=True)
        at, shingles = words.windows(size)
        first, cut = words.first(), np.searchsorted(words.row[at], np.arange(len(bounds)))
        short = range_hashes(words.hash, first[:-1], first[1:])
        n_words = np.diff(first)
        for row in range(len(bounds) - 1):
            if n_words[row] >= size:
                yield np.unique(shingles[cut[row]:cut[row + 1]])
            else:
                yield short[row:row + min(n_words[row], 1)]


def _short_key(shingles: np.ndarray, bits: int) -> np.ndarray:
    """The first ``bits`` + 32 bits of each hash, by which shingles are counted."""
    return (shingles >> np.uint64(32 - bits)).view(np.int64)


def _group_bits(docs: DataFrame) -> int:
    """Bits that number the counting groups, so that a group's size stays the same as texts grow."""
    size = docs.agg(F.sum(F.octet_length("text").cast("double"))).first()[0] or 1
    return int(np.clip(np.ceil(np.log2(size / GROUP_BYTES)), 10, 31))


def _shingle_counts(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """(key, n) of the shingles that occur in more than one document.

    Tasks pass sorted arrays of 32-bit keys per bucket instead of one row per
    shingle, each key once with its count, so a shingle that very many
    documents share is no burden.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(sets: list[np.ndarray]) -> pa.RecordBatch:
            keys, counts = np.unique(_short_key(np.concatenate(sets), bits), return_counts=True)
            buckets, starts = np.unique(keys >> 32, return_index=True)
            cut = [(k, slice(a, b)) for k, a, b in zip(buckets, starts, [*starts[1:], len(keys)])]
            low, counts = (keys & 0xFFFFFFFF).astype("<u4"), counts.astype("<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in cut], pa.int32()), pa.array([low[s].tobytes() for _, s in cut], pa.binary()),
                 pa.array([counts[s].tobytes() for _, s in cut], pa.binary())], names=["bucket", "keys", "counts"])

        held, n = [], 0
        for batch in batches:
            for found in _shingle_sets(batch.column(0), size):
                held.append(found)
                n += len(found)
                if n > HELD_SHINGLES:
                    yield rows(held)
                    held, n = [], 0
        if n:
            yield rows(held)

    def count(key: tuple, packed: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(packed["keys"]), "<u4")
        counts = np.frombuffer(b"".join(packed["counts"]), "<u4")
        order = np.argsort(keys, kind="stable")
        keys, starts = np.unique(keys[order], return_index=True)
        total = np.add.reduceat(counts[order].astype(np.int64), starts)
        again = total > 1
        return pd.DataFrame({"key": (np.int64(key[0]) << 32) + keys[again].astype(np.int64), "n": total[again]})

    return (docs.select("text").mapInArrow(pack, "bucket int, keys binary, counts binary")
            .groupBy("bucket").applyInPandas(count, "key long, n long"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    row = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    values = np.concatenate(sets)
    total = np.zeros((len(sets), len(sets)))
    parts = len(values) // HELD_SHINGLES + 1
    for part in range(parts):
        own = slice(None) if parts == 1 else values % parts == part
        total += _shared(values[own], row[own], len(sets))
    return total


def _shared(values: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
    """Number of values that every two rows have in common."""
    _, column, n = np.unique(values, return_inverse=True, return_counts=True)
    shared = n > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((n_rows, n_rows))
    width = 1 << 15
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((n_rows, width), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def _in_blocks(docs: DataFrame) -> DataFrame:
    """Add ``block``, which about BLOCK documents with one ``home`` have in common."""
    homes = materialize(docs.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")), "homes")
    part = F.pmod(F.xxhash64("home", "doc_id"), F.col("blocks"))
    return docs.join(homes, "home").withColumn("block", F.xxhash64("home", part)).drop("blocks")


def _meetings(blocked: DataFrame) -> DataFrame:
    """(shingle, block, crowd, count) of prefix shingles that documents share.

    Shingles that occur in one crowd only are left out.
    """
    met = (blocked.select("block", "crowd", F.explode("prefix").alias("shingle"))
           .groupBy("shingle", "block", "crowd").count())
    again = (met.groupBy("shingle")
             .agg(F.sum("count").alias("docs"), F.min("crowd").alias("low"), F.max("crowd").alias("high"),
                  (F.count("crowd") < F.count(F.lit(1))).alias("others"))
             .where("docs > 1 and (others or low < high)"))
    return materialize(met.join(again.select("shingle"), "shingle").select("shingle", "block", "crowd", "count"), "met")


def _meeting_blocks(met: DataFrame, blocked: DataFrame, percent: int) -> DataFrame:
    """Pairs (low, high) of blocks that may hold similar documents and are not of one crowd.

    Their prefixes share as many shingles as two documents must, and their
    documents' sizes are near enough.
    """
    limits = blocked.groupBy("block").agg(F.min("share").alias("share"), F.min("n").alias("least"),
                                          F.max("n").alias("most"))
    met = materialize(met.join(limits, "block"), "met")
    low, high = (met.select("shingle", *[F.col(c).alias(f"{side}_{c}") for c in met.columns if c != "shingle"])
                 for side in ("low", "high"))
    pairs = materialize(
        low.join(high, "shingle")
        .where("low_block < high_block or low_block = high_block and low_count > 1")
        .where("low_crowd is null or high_crowd is null or low_crowd <> high_crowd")
        .where(f"100 * low_most >= {percent} * high_least and 100 * high_most >= {percent} * low_least")
        .groupBy(F.col("low_block").alias("low"), F.col("high_block").alias("high"))
        .agg(F.count(F.lit(1)).alias("shared"), F.min(F.least("low_share", "high_share")).alias("share"))
        .where("shared >= share").select("low", "high"), "pairs")
    release(met)
    return pairs


def jaccard_components(docs: DataFrame, percent: int = 85, size: int = 4) -> DataFrame:
    """Group documents that a chain of similar pairs connects.

    Words are separated by white space and compared without regard to the
    case of A to Z.  A text shorter than a shingle is one shingle as a whole;
    an empty or null text has none and no links.  Two documents are linked
    when their sets' intersection is at least ``percent`` % of their union.

    Returns doc_id, n_shingles and component_id (the smallest doc_id that
    links reach, the document's own included) for every row of ``docs``
    (doc_id, text).  Ids are expected to be unique; rows that repeat an id
    share its links.  A null id has no links.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    bits = _group_bits(docs)
    counts = materialize(_shingle_counts(docs, size, bits), "shingles")
    known = most_frequent(counts, KNOWN_SHINGLES).orderBy("key").toArrow()
    # The first bits of a key name its group, so a group's keys are neighbours in the table.
    shift = 32 + bits - (MOST_BITS.bit_length() - 1)
    order = spark.sparkContext.broadcast((bit_table(counts.select(F.shiftright("key", shift).alias("key")), "key"), known["key"].to_numpy(),
                                          np.log2(known["n"].to_numpy()).astype(np.int8)))

    def needed(n: int) -> int:
        """Shingles that a similar set must share with a set of n."""
        return -(-percent * n // 100)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, keys, classes = order.value
        for batch in small_batches(batches):
            n, digest, prefixes, must_share, home, ends = [], [], [], [], [], []
            for shingles in _shingle_sets(batch.column(1), size):
                key = _short_key(shingles, bits)
                level = in_table(repeated, key >> shift).astype(np.int8)
                at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
                if len(keys):
                    level += np.where(keys[at] == key, classes[at], 0).astype(np.int8)
                rarest = np.lexsort((shingles, level))
                length = len(shingles) - needed(len(shingles)) + 1
                # Expected meetings decide how many shingles must be shared.
                meetings = float((2.0 ** level[rarest[:length]])[level[rarest[:length]] > 0].sum())
                share = int(min(max(np.log2(meetings + 1) - 5, LEAST_SHARED), max(needed(len(shingles)), 1)))
                prefix = rarest[:length + share - 1]
                prefix = prefix[level[prefix] > 0]
                n.append(len(shingles))
                mixed = mix(shingles)
                digest.append(shingles.tobytes() and np.array([shingles.sum(), mixed.sum()]).tobytes())
                ends.append([shingles[0], shingles[-1], mixed.min()] if len(shingles) else [])
                prefixes.append(shingles[prefix].view(np.int64))
                must_share.append(share)
                home.append(int(prefixes[-1][-1]) if len(prefix) else None)
            cuts = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int64), *prefixes])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
                 pa.ListArray.from_arrays(cuts, flat), pa.array(must_share, pa.int32()), pa.array(home, pa.int64()),
                 pa.array([np.array(e, np.uint64).view(np.int64) for e in ends], pa.list_(pa.int64()))],
                names=["doc_id", "n", "digest", "prefix", "share", "home", "ends"])

    profiles = materialize(docs.mapInArrow(
        profile, "doc_id long, n long, digest binary, prefix array<long>, share int, home long, ends array<long>"),
        "profiles")
    # Equal sets are linked to the smallest id among them, which stands for all.
    first = materialize(profiles.where("n > 0 and doc_id is not null").groupBy("digest")
                        .agg(F.min("doc_id").alias("first")), "first")
    copies = profiles.join(first, "digest").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    distinct = (profiles.where("home is not null")
                .join(first.select("digest", F.col("first").alias("doc_id")), ["digest", "doc_id"], "left_semi")
                .dropDuplicates(["doc_id"]))
    # A document's home is the commonest shingle of its prefix.
    blocked = materialize(_in_blocks(distinct.select("doc_id", "n", "share", "prefix", "home", "ends"))
                          .withColumn("crowd", F.lit(None).cast("long")), "blocks")
    met = _meetings(blocked)
    members = materialize(blocked.join(met.select("block").distinct(), "block", "left_semi"), "members")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = pa.array([s.tobytes() for s in _shingle_sets(batch.column(1), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["doc_id", "shingles"])

    ids = members.select("doc_id")
    if members.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.join(ids, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, shingles binary")
    loaded = materialize(members.join(texts, "doc_id"), "members")
    release(counts, members)
    compared = ["doc_id", "n", "share", "prefix", "shingles"]

    def verify(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        share, ids = rows["share"].to_numpy(), rows["doc_id"].to_numpy()
        candidates = _overlaps([np.asarray(p) for p in rows["prefix"]]) >= np.minimum.outer(share, share)
        np.fill_diagonal(candidates, False)
        some = np.flatnonzero(candidates.any(axis=1))
        if not len(some):
            return pd.DataFrame({"a": [], "b": []})
        shared = _overlaps([np.frombuffer(rows["shingles"].iat[i], np.uint64) for i in some])
        n = rows["n"].to_numpy()[some]
        i, j = np.nonzero(candidates[np.ix_(some, some)] & (100 * shared >= percent * (np.add.outer(n, n) - shared)))
        root = local_roots(len(some), i, j)
        tied = np.flatnonzero(root != np.arange(len(some)))
        return pd.DataFrame({"a": ids[some[tied]], "b": ids[some[root[tied]]]})

    links = copies
    ends = loaded.select("doc_id", F.posexplode("ends").alias("end", "hash")).select(
        "doc_id", F.xxhash64("end", "hash").alias("home"))
    large = materialize(ends.groupBy("home").count().where(F.col("count") > LARGE_GROUP).select("home"), "large")
    if not large.isEmpty():
        first_met = materialize(_in_blocks(ends.join(large, "home", "left_semi")).select("doc_id", "block"),
                                "first-met")
        found = connected_components(first_met.join(loaded.select(*compared), "doc_id")
                                     .groupBy("block").applyInPandas(verify, "a long, b long"))
        links = links.union(found.select("id", "component_id"))
        # A crowd is a connected group that fills blocks of its own.
        crowds = materialize(found.groupBy("component_id").count().where(F.col("count") >= BLOCK)
                             .select("component_id"), "crowds")
        crowded = materialize(found.join(crowds, "component_id").select(
            F.col("id").alias("doc_id"), F.col("component_id").alias("crowd")), "crowded")
        home = F.when(F.col("crowd").isNull(), F.col("home")).otherwise(F.xxhash64("home", "crowd"))
        blocked = materialize(_in_blocks(loaded.select("doc_id", "n", "share", "prefix", "home").join(crowded, "doc_id", "left")
                                         .withColumn("home", home)), "blocks")
        met = _meetings(blocked)
    pairs = _meeting_blocks(met, blocked, percent)
    sides = pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    wanted = sides.join(blocked.select("doc_id", "block"), "block").join(loaded.select(*compared), "doc_id")
    links = links.union(wanted.groupBy("low", "high").applyInPandas(verify, "a long, b long"))
    groups = connected_components(links)
    release(first, loaded)
    return (profiles.select("doc_id", F.col("n").alias("n_shingles"))
            .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
