"""Cut tokenized documents into power-of-two pieces, one sequence each.

A document of n tokens becomes full pieces of the largest length and then one
piece for each binary digit of the rest, longest first.  Pieces of one length
form a bucket, so a training batch drawn from a bucket needs no padding and
no sequence mixes documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct words whose ids a worker remembers.
_MEMORY = 2_000_000
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts, encoding each distinct word once per worker.

    This is exact for tokenizers that drop white space and never join the
    text on both sides of it.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.pool = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1 << 14, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words],
                                                   add_special_tokens=False)
        ids = [e.ids for e in encoded]
        first = len(self.known)
        begin = int(self.ends[first])
        ends = begin + np.cumsum([len(x) for x in ids])
        if ends[-1] > len(self.pool):
            self.pool = np.resize(self.pool, 2 * int(ends[-1]))
        if first + len(words) >= len(self.ends):
            self.ends = np.resize(self.ends, 2 * (first + len(words) + 1))
        self.pool[begin:ends[-1]] = [i for x in ids for i in x]
        self.ends[first + 1:first + 1 + len(words)] = ends
        self.known.update(zip(words, range(first, first + len(words))))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids end."""
        words = [text.split() for text in texts]
        flat = [word for text in words for word in text]
        if len(self.known) > _MEMORY:
            self._forget()
        new = list(dict.fromkeys(word for word in flat if word not in self.known))
        if new:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        begin, n = self.ends[at], self.ends[at + 1] - self.ends[at]
        total = np.concatenate([[0], np.cumsum(n)])
        ids = self.pool[np.repeat(begin - total[:-1], n) + np.arange(total[-1])]
        return ids, total[np.cumsum([len(text) for text in words], dtype=np.int64)]


def word_encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def piece_lengths(n: int, largest: int) -> list[int]:
    """Power-of-two lengths that add up to n, longest first."""
    rest = n % largest
    return [largest] * (n // largest) + [1 << b for b in range(largest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, largest: int = 2048) -> DataFrame:
    """Pieces of all documents: doc_id, start, length, ids, doc_tokens, sequence_id.

    ``docs`` has doc_id and text.  A document is its token ids and then
    ``end_id``, so an empty or null text is a single id.  Every piece is a
    sequence of its own, whose length is a power of two up to ``largest``
    (itself a power of two); ``start`` counts the document's ids before it.
    Rows are packed one by one: repeated rows and null ids are kept as they
    are, and other columns are ignored.
    """
    if largest < 1 or largest & (largest - 1):
        raise ValueError("largest must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [(t or "").encode() for t in part.column(1).to_pylist()]
                ids, ends = encoder.encode(texts)
                rows, starts, lengths, totals, pieces = [], [], [], [], []
                begin = 0
                for row, end in enumerate(ends.tolist()):
                    own = np.append(ids[begin:end], np.int32(end_id))
                    begin, start = end, 0
                    for length in piece_lengths(len(own), largest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(len(own))
                        pieces.append(own[start:start + length])
                        start += length
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()),
                     pa.ListArray.from_arrays(offsets, np.concatenate(pieces)), pa.array(totals, pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"])

    schema = "doc_id long, start long, length long, ids array<int>, doc_tokens long"
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(pack, schema).withColumn("sequence_id", F.monotonically_increasing_id()))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store sequences by length: every ``length=n`` folder holds equally long ones."""
    pieces.write.partitionBy("length").parquet(path)


def with_crc32(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, over the ids as little-endian 32-bit words."""
    import zlib

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values = lists.flatten().to_numpy().astype("<u4")
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).tolist()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            others = [c for c in batch.schema.names if c != "ids"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(crc, pa.int64())],
                                             names=[*others, "ids_crc32"])

    schema = ", ".join(f"{c} {kind}" for c, kind in pieces.dtypes if c != "ids")
    return pieces.mapInArrow(digest, f"{schema}, ids_crc32 long")
