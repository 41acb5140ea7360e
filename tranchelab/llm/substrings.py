"""Remove passages that occur earlier in the corpus, by relative Lempel-Ziv parsing.

The reference is the corpus itself, indexed by blocks.  A block is a run of
words a little longer than half a window; of all blocks inside a window the
one that hashes lowest goes into the index, so equal windows always share an
indexed block, about every sixth word starts one, and neighbouring blocks
touch.

Every document is factored against the whole index.  A factor starts at a
block that has an earlier place in the corpus and grows for as long as the
next block continues at the same source; because blocks touch, a factor is
one equal stretch of words.  Factors of a window's length or more are
duplicate spans.

A window that crosses the boundary of factors may also be a copy, of a place
that no single factor shows.  Those windows are looked up one by one.  They
are few: a document copied a thousand times is one factor in each copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tranchelab.llm.words import Words, range_hashes, small_batches, split_words, text_chunks
from tranchelab.session import materialize, release

_LAST = (1 << 63) - 1
# A document is known by its id and, should rows repeat an id, its text.
_DOCUMENT = ["place", "tag"]


def _sliding(pick: np.ufunc, x: np.ndarray, span: int) -> np.ndarray:
    """Minimum or maximum of every ``span`` consecutive values."""
    n, width = len(x) - span + 1, 1
    while 2 * width <= span:
        x = pick(x[:-width], x[width:])
        width *= 2
    return pick(x[:n], x[span - width:span - width + n])


def _block_length(size: int) -> int:
    """Words of a block: the fewest with which neighbouring blocks always touch."""
    return size // 2 + 1


def _blocks(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every block that some window of ``size`` words chose."""
    length = _block_length(size)
    span = size - length + 1
    last = len(words.hash) - size + 1
    at = np.flatnonzero(words.row[:last] == words.row[size - 1:]) if last > 0 else np.zeros(0, np.int64)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    first, hashes = words.windows(length)
    by_word = np.zeros(len(words.hash), np.uint64)
    by_word[first] = hashes
    # A word starts an indexed block if one of the windows around it chose it.
    chosen = np.zeros(len(by_word) + span - 1, np.uint64)
    chosen[at + span - 1] = _sliding(np.minimum, by_word, span)[at]
    found = np.flatnonzero((_sliding(np.maximum, chosen, span) == by_word) & (by_word > 0))
    return found, by_word[found]


def _identified(docs: DataFrame) -> DataFrame:
    """``place``, ``tag`` and ``text`` of every row, and the row itself as ``row``."""
    text = F.col("text").cast("string")
    # The row travels as one value, so its columns cannot clash with those used here.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"], F.lit(0).alias("text"))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("place"),
                       F.xxhash64(text).alias("tag"), text.alias("text"), row.alias("row"))


def _parse(rows: DataFrame, size: int) -> DataFrame:
    """Factors of all documents, stored: ``start`` and ``end`` in words, and the source.

    Stretches that others copy are factors too, with themselves as source.
    """
    length = _block_length(size)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, bounds in text_chunks(batch.column(2)):
                words = split_words(data, bounds)
                at, block = _blocks(words, size)
                row = words.row[at]
                place, tag = (batch.column(i).slice(start, stop - start).to_numpy()[row] for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.view(np.int64)), pa.array(place), pa.array(tag),
                     pa.array((at - words.first()[row]).astype(np.int32))], names=["block", "place", "tag", "at"])

    found = rows.select(*_DOCUMENT, "text").mapInArrow(blocks, "block long, place long, tag long, at int")
    # Stored before the join, so that Spark can split a block with very many places.
    index = materialize(found.groupBy("block")
                        .agg(F.min(F.struct("place", "tag", "at")).alias("source"), F.count(F.lit(1)).alias("places"))
                        .where("places > 1").select("block", "source"), "blocks")
    source = [*_DOCUMENT, F.col("source.place").alias("source_place"), F.col("source.tag").alias("source_tag"),
              (F.col("at") - F.col("source.at")).alias("shift"), "at"]
    # Blocks on one line (same source, same shift) that touch form a factor.
    line = [*_DOCUMENT, "source_place", "source_tag", "shift"]
    along = Window.partitionBy(*line).orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(along) > length, F.lit(True)).cast("int")
    factors = (found.join(index, "block").select(*source).repartition(*_DOCUMENT)
               .withColumn("starts", starts).withColumn("factor", F.sum("starts").over(along))
               .groupBy(*line, "factor")
               .agg(F.min("at").alias("start"), (F.max("at") + length).alias("end")))
    own = (F.col("source_place") == F.col("place")) & (F.col("source_tag") == F.col("tag")) & (F.col("shift") == 0)
    stored = materialize(factors.select(*_DOCUMENT, "start", "end", "source_place",
                                        (F.col("start") - F.col("shift")).alias("source_start"),
                                        (~own).alias("copied")), "factors")
    release(index)
    return stored


def copied_factors(docs: DataFrame, size: int = 20) -> DataFrame:
    """Stretches of ``size`` or more words that a document copies from earlier text.

    Returns ``doc_id``, ``start`` and ``n_words`` of each factor and its
    source, ``source_doc_id`` and ``source_start``; positions are counted in
    words from 0.  The source is the earliest place of the factor's blocks.
    Factors of one document may overlap.  Rows without an id have a null id;
    texts that are null, empty or shorter than ``size`` have no factors.
    """
    known = {name: F.when(F.col(column) < _LAST, F.col(column)).alias(name)
             for name, column in (("doc_id", "place"), ("source_doc_id", "source_place"))}
    return (_parse(_identified(docs), size).where(F.col("copied") & (F.col("end") - F.col("start") >= size))
            .select(known["doc_id"], "start", (F.col("end") - F.col("start")).alias("n_words"),
                    known["source_doc_id"], "source_start"))


def _covered(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of n positions lie in one of the ranges start..end - 1."""
    some = end > start
    change = np.bincount(start[some], minlength=n + 1) - np.bincount(end[some], minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _judge(words: Words, factors: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows inside copied factors, and of those to look up.

    The second kind holds a block that repeats but lies in no copied factor.
    """
    n, first = len(words.hash), words.first()
    spare = size - _block_length(size)
    row_start = np.repeat(first[:-1], factors.value_lengths().fill_null(0).to_numpy())
    spans = factors.flatten()
    start, end = (row_start + spans.field(name).to_numpy() for name in ("start", "end"))
    copied = spans.field("copied").to_numpy(zero_copy_only=False)
    inside = _covered(n, start[copied], end[copied] - size + 1)
    near = _covered(n, np.maximum(start - spare, row_start), end - size + spare + 1)
    whole = np.zeros(n, bool)
    if n >= size:
        whole[:n - size + 1] = words.row[:n - size + 1] == words.row[size - 1:]
    return np.flatnonzero(inside), np.flatnonzero(near & whole & ~inside)


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """Cut every word that a window copied from earlier text covers.

    A window is ``size`` consecutive words of one document.  It is a copy if
    the same words also start at an earlier place: in a document with a
    smaller doc_id, or earlier in the same one.  All windows are judged on
    the input.  Adds ``n_words`` and ``n_removed`` and replaces ``text`` by
    what is left, with its white space; a text that loses nothing stays as
    it is.  Other columns are kept.

    A null text has no words and stays null; texts shorter than a window lose
    nothing.  Null ids come last.  Rows that repeat a doc_id with other texts
    are documents of their own, in an order that their texts decide; rows
    that repeat both count as one place, so none of them is a copy of the
    other.
    """
    docs = docs.drop("n_words", "n_removed")
    rows = _identified(docs)
    factors = (_parse(rows, size).groupBy(*_DOCUMENT)
               .agg(F.collect_list(F.struct("start", "end", "copied")).alias("factors")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for start, stop, data, bounds in text_chunks(batch.column(2)):
                words = split_words(data, bounds)
                _, at = _judge(words, batch.column(3).slice(start, stop - start), size)
                row = words.row[at]
                place, tag = (batch.column(i).slice(start, stop - start).to_numpy()[row] for i in (0, 1))
                window = range_hashes(words.hash, at, at + size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window.view(np.int64)), pa.array(place), pa.array(tag),
                     pa.array((at - words.first()[row]).astype(np.int32))], names=["window", "place", "tag", "at"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            column, factors, originals = (batch.column(i) for i in range(3))
            kept, n_words, n_removed = [], [], []
            for start, stop, data, bounds in text_chunks(column):
                words = split_words(data, bounds)
                first = words.first()
                inside, at = _judge(words, factors.slice(start, stop - start), size)
                # Of those looked up, windows at their earliest place are originals, all others copies.
                lists = originals.slice(start, stop - start)
                own = np.repeat(first[:-1], lists.value_lengths().fill_null(0).to_numpy())
                copies = np.concatenate([inside, at[~np.isin(at, own + lists.flatten().to_numpy(zero_copy_only=False))]])
                gone = _covered(len(words.hash), copies, copies + size)
                total = np.concatenate([[0], np.cumsum(gone)])
                n_words.append(np.diff(first))
                n_removed.append(np.diff(total[first]))
                # A removed word goes with the white space after it.
                ends = np.append(words.start[1:], len(data))
                last = first[1:][np.diff(first) > 0] - 1
                ends[last] = bounds[1:][np.diff(first) > 0]
                drop = np.zeros(len(data) + 1, np.int8)
                drop[words.start[gone]] += 1
                np.subtract.at(drop, ends[gone], 1)
                left = np.cumsum(drop[:-1], dtype=np.int8) == 0
                new_ends = np.concatenate([[0], np.cumsum(left)])[bounds].astype(np.int64)
                kept.append(pa.LargeStringArray.from_buffers(
                    stop - start, pa.py_buffer(new_ends), pa.py_buffer(data[left])))
            text = pa.concat_arrays(kept).cast(pa.string()) if kept else pa.array([], pa.string())
            if column.null_count:
                text = pa.compute.if_else(column.is_valid(), text, None)
            counts = [pa.array(np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64)) for x in (n_words, n_removed)]
            yield pa.RecordBatch.from_arrays([text, *counts, batch.column(3)],
                                             names=["text", "n_words", "n_removed", "row"])

    # An earliest place never lies in a copied factor, so looking up the others finds it.
    earliest = (rows.select(*_DOCUMENT, "text").join(factors, _DOCUMENT)
                .mapInArrow(look_up, "window long, place long, tag long, at int")
                .groupBy("window").agg(F.min(F.struct("place", "tag", "at")).alias("first"))
                .groupBy("first.place", "first.tag").agg(F.collect_list("first.at").alias("originals")))
    kind = rows.schema["row"].dataType.simpleString()
    return (rows.join(factors, _DOCUMENT, "left").join(earliest, _DOCUMENT, "left")
            .select("text", "factors", "originals", "row")
            .mapInArrow(cut, f"text string, n_words long, n_removed long, row {kind}")
            .select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
                    "n_words", "n_removed"))
