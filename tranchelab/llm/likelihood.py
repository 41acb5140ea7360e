"""Probability of a text, summed over all ways to spell it.

The model draws one token after another: a word or the end of the text.  A
word is spelled from the pieces of an existing subword vocabulary: one that
begins it, and any number that continue it.  Its spellings form a lattice, and
a forward recursion in log space adds up all of them.  No piece reaches across
white space, so the product over the words is the marginal probability of the
whole text over all segmentations.

Vocabularies of merges come without probabilities.  The pieces' scores are
estimated from all words of the training texts, each piece counted by its share
in every spelling of a word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchelab.llm.tables import most_frequent
from tranchelab.llm.words import byte_values, range_hashes
from tranchelab.session import materialize

# Most frequent words that every task holds; all others are joined.
SHARED_WORDS = 500_000
# Distinct words that a task counts before it passes them on.
_COUNTED = 200_000
_MARK = "▁"


def _hashes(texts: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(text) for text in texts])
    values = byte_values(np.frombuffer(b"".join(texts), np.uint8))
    return range_hashes(values, np.concatenate([[0], ends[:-1]]), ends)


@dataclass
class Spelling:
    """Natural-log probabilities of the pieces that begin a word and of those that continue it.

    ``stop`` is the probability that a word ends after a piece.
    """

    first: dict[bytes, float]
    inner: dict[bytes, float]
    stop: float

    def __post_init__(self):
        self.score = np.array([*self.first.values(), *self.inner.values()], float)
        self.tables = []
        for pieces, at in ((self.first, 0), (self.inner, len(self.first))):
            hashes = _hashes(list(pieces))
            order = np.argsort(hashes)
            self.tables.append((hashes[order], order + at))
        self.longest = max(map(len, [*self.first, *self.inner]))

    def _arcs(self, values: np.ndarray, start: np.ndarray, length: int, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of the substrings of one length are pieces: their starts and piece numbers."""
        hashes, number = self.tables[table]
        found = range_hashes(values, start, start + length)
        at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        hit = hashes[at] == found
        return start[hit], number[at[hit]]

    def spell(self, data: np.ndarray, bounds: np.ndarray, weight: np.ndarray | None = None
              ) -> tuple[np.ndarray, np.ndarray | None]:
        """Marginal log probability of every word data[bounds[i]:bounds[i + 1]] over its segmentations.

        With a weight per word, also how often each piece is expected in them.
        """
        values, n = byte_values(data), np.diff(bounds)
        word = np.repeat(np.arange(len(n)), n)
        place, left = np.arange(len(data)) - bounds[word], bounds[word + 1] - np.arange(len(data))
        # A word has a node before each byte and one at its end; numbered by byte plus word.
        begin, end = bounds[:-1] + np.arange(len(n)), bounds[1:] + np.arange(len(n))
        forward = np.full(len(data) + len(n), -np.inf)
        opening, arcs = [], []
        if b"" in self.first:
            opening.append((begin, np.full(len(n), list(self.first).index(b""))))
        for length in range(1, self.longest + 1):
            start = np.flatnonzero(left >= length)
            at, piece = self._arcs(values, start[place[start] == 0], length, 0)
            opening.append((at + word[at] + length, piece))
            at, piece = self._arcs(values, start, length, 1)
            arcs.append((at + word[at], at + word[at] + length, piece, place[at] + length))
        for node, piece in opening:
            forward[node] = self.score[piece]
        source, target, piece, depth = (np.concatenate(column) for column in zip(*arcs))
        order = np.argsort(depth, kind="stable")
        source, target, piece, depth = source[order], target[order], piece[order], depth[order]
        score = self.score[piece] + math.log1p(-self.stop)
        # Arcs of one depth and length lead to different nodes, so they are added at once.
        steps = np.flatnonzero(np.diff(depth * (self.longest + 1) + target - source, prepend=-1, append=-1))
        steps = [slice(a, b) for a, b in zip(steps[:-1], steps[1:])]
        for step in steps:
            to = target[step]
            forward[to] = np.logaddexp(forward[to], forward[source[step]] + score[step])
        total = forward[end] + math.log(self.stop)
        if weight is None:
            return total, None
        back = np.full(len(forward), -np.inf)
        back[end] = math.log(self.stop)
        for step in reversed(steps):
            at = source[step]
            back[at] = np.logaddexp(back[at], back[target[step]] + score[step])
        owner = np.repeat(np.arange(len(n)), n + 1)
        expected = np.bincount(piece, np.exp(forward[source] + score + back[target] - total[owner[source]]) * weight[owner[source]],
                               len(self.score))
        for node, piece in opening:
            share = np.exp(self.score[piece] + back[node] - total[owner[node]]) * weight[owner[node]]
            expected += np.bincount(piece, share, len(self.score))
        return total, expected


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column without nulls, and where each text ends."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _pieces(model_path: str) -> tuple[list[bytes], list[bytes]]:
    """The vocabulary's distinct pieces that begin a word, and those that continue one."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_path)
    first, inner = {}, {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            inner[bytes([int(piece[1:-1], 16)])] = None
        elif piece.startswith(_MARK):
            first[piece.removeprefix(_MARK).encode()] = None
        elif not model.is_control(i) and not model.is_unknown(i):
            inner[piece.encode()] = None
    return list(first), list(inner)


def learn_spelling(words: DataFrame, model_path: str, rounds: int = 2) -> Spelling:
    """Piece probabilities from all segmentations of all training words.

    ``words`` has ``word`` and its count ``c``.  All pieces start alike, which
    favours spellings of few pieces.  Each round counts how often a piece is
    expected in the spellings of all words (expectation maximisation); half an
    occurrence is added to each, so any text can be spelled.
    """
    first, inner = _pieces(model_path)
    counts, stop = np.ones(len(first) + len(inner)), 0.5
    for done in range(rounds + 1):
        score = np.log(counts)
        score[:len(first)] -= math.log(counts[:len(first)].sum())
        score[len(first):] -= math.log(counts[len(first):].sum())
        spelling = Spelling(dict(zip(first, score.tolist())), dict(zip(inner, score[len(first):].tolist())), stop)
        if done == rounds:
            return spelling
        shared = words.sparkSession.sparkContext.broadcast(spelling)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.score))
            for batch in batches:
                if batch.num_rows:
                    total += shared.value.spell(*_bytes(batch.column(0)), batch.column(1).to_numpy().astype(float))[1]
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

        counts = np.full(len(counts), 0.5)
        # At most one row per piece of the vocabulary.
        for piece, n in words.select("word", "c").mapInArrow(count, "piece long, n double").groupBy("piece").sum("n").collect():
            counts[piece] += n
        stop = float(counts[:len(first)].sum() / counts.sum())


def count_words(docs: DataFrame) -> DataFrame:
    """Every word of (text, held_out) in lower case: n of all rows, c of those that train."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()

        def flush() -> Iterator[pa.RecordBatch]:
            for held_out, words in enumerate(seen):
                n = pa.array(words.values(), pa.int64())
                c = pa.array(np.zeros(len(words), np.int64)) if held_out else n
                yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in words], pa.string()), n, c],
                                                 names=["word", "n", "c"])
                words.clear()

        for batch in batches:
            for text, held_out in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[bool(held_out)].update((text.as_py() or "").encode().lower().split())
                if len(seen[0]) + len(seen[1]) > _COUNTED:
                    yield from flush()
        yield from flush()

    return (docs.select("text", "held_out").mapInArrow(count, "word string, n long, c long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c")))


def score_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Log10 probability of every text under the model and a plain word model.

    ``docs`` has doc_id, text and held_out; rows with held_out false or null
    train the model.  ``model_path`` is a SentencePiece vocabulary.  Returns
    doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (add-one smoothed word frequencies)
    and score.  A null text is empty and consists of its end.  Repeated rows
    are scored and counted one by one; other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce("held_out", F.lit(False)).alias("held_out"))
    words = materialize(count_words(docs), "words")
    n_docs = docs.where("not held_out").count()
    row = words.agg(F.sum("c"), F.sum((F.col("c") > 0).cast("long"))).first()
    seen, distinct = (int(x or 0) for x in row)
    n_train, n_distinct = seen + n_docs, distinct + (n_docs > 0)
    spelling = docs.sparkSession.sparkContext.broadcast(learn_spelling(words.where("c > 0"), model_path))
    end = (n_docs + 1) / (n_train + 2)
    log_base = math.log10(n_train + n_distinct + 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = (spelling.value.spell(*_bytes(batch.column(0)))[0] + math.log1p(-end)) / math.log(10)
                base = np.log10(batch.column(2).to_numpy() + 1) - log_base
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(base), pa.array(score)],
                                                 names=["word", "n", "c", "base", "score"])

    scored = materialize(words.mapInArrow(weigh, "word string, n long, c long, base double, score double"), "words")
    often = most_frequent(scored, SHARED_WORDS).select("word", "c", "base", "score").toArrow()
    table = docs.sparkSession.sparkContext.broadcast((
        {w.encode(): i for i, w in enumerate(often["word"].to_pylist())},
        np.append(often["c"].to_numpy() > 0, False).astype(float),
        np.append(often["base"].to_numpy(), 0.0), np.append(often["score"].to_numpy(), 0.0)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, *values = table.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [text.encode().lower().split() for text in part.column(1).to_pylist()]
                flat = [word for text in texts for word in text]
                found = np.fromiter((index.get(word, -1) for word in flat), np.int64, len(flat))
                n = np.array([len(text) for text in texts])
                row = np.repeat(np.arange(len(texts)), n)
                sums = [np.bincount(row, value[found], len(texts)) for value in values]
                other = np.flatnonzero(found < 0)
                ends = np.concatenate([[0], np.cumsum(np.bincount(row[other], minlength=len(texts)))]).astype(np.int32)
                rare = pa.ListArray.from_arrays(ends, pa.array([flat[i].decode() for i in other], pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(n), *map(pa.array, sums), rare],
                    names=["doc_id", "held_out", "n", "known", "base", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    summed = materialize(docs.mapInArrow(add_up, f"doc_id {kind}, held_out boolean, n long, known double, "
                                                 "base double, score double, rare array<string>")
                         .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (summed.select("row", F.explode("rare").alias("word")).join(scored, "word")
            .groupBy("row").agg(F.sum((F.col("c") > 0).cast("double")).alias("more_known"),
                                F.sum("base").alias("more_base"), F.sum("score").alias("more_score")))
    nothing = F.lit(0.0)
    return summed.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", (F.col("n") + 1).alias("n_tokens"),
        (F.col("known") + F.coalesce("more_known", nothing) + int(n_docs > 0)).cast("long").alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", nothing) + math.log10(n_docs + 1) - log_base).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", nothing) + math.log10(end)).alias("score"))
