"""Attribute a document's tokens to its sections."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE of this family cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "share")
_encodings: dict = {}


# White space beyond this length is encoded apart: the pattern's look-ahead overflows on very long runs.
_LONG_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def _encoding(path: str):
    """The encoding of a rank file, one that merges a whole text as a single piece, and each token's bytes."""
    if path not in _encodings:
        import tiktoken
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        _encodings[path] = *(tiktoken.Encoding("sections", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                             for pattern in (PATTERN, r"(?s:.+)")), lengths
    return _encodings[path]


def token_ends(text: str, path: str) -> np.ndarray:
    """Where each token of a text ends, in bytes."""
    encoding, merging, lengths = _encoding(path)
    ids, at = [], 0
    for run in _LONG_RUN.finditer(text):
        # The last white space before a word is cut off with the word.
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at:run.start()]) + merging.encode_ordinary(text[run.start():end])
        at = end
    return np.cumsum(lengths[ids + encoding.encode_ordinary(text[at:])])


def tokens_by_section(ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of every section, from the ends of consecutive tokens and sections.

    "first" gives a token to the section that holds its first byte; "share"
    divides it by the number of its bytes in each section.
    """
    begins = np.concatenate([[0], ends[:-1]])
    if rule == "first":
        return np.bincount(np.searchsorted(sections, begins, side="right"), minlength=len(sections)).astype(float)
    # Tokens completed by each position, with fractions inside a token.
    done = np.interp(sections, np.concatenate([[0], ends]), np.arange(len(ends) + 1))
    return np.diff(done, prepend=0.0)


def section_tokens(docs: DataFrame, rank_path: str, rule: str = "first") -> DataFrame:
    """Tokens per line of every document: doc_id, section, char_start, n_chars, n_tokens.

    ``docs`` has doc_id and text.  Sections are the text's lines, numbered
    from 0, each with its line feed.  The whole text is encoded once, so
    tokens are those that a model sees, and tokens that cross a line's end
    are attributed by ``rule`` (see ``tokens_by_section``); the sections of a
    document always add up to its tokens.  An empty or null text is one empty
    section.  Repeated rows are counted one by one and other columns ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, numbers, starts, chars, tokens = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    lines = (text or "").split("\n")
                    lines = [line + "\n" for line in lines[:-1]] + [lines[-1]] * (len(lines) == 1 or lines[-1] != "")
                    n_chars = np.array([len(line) for line in lines])
                    if text:
                        ends = token_ends(text, rank_path)
                        sections = np.cumsum([len(line.encode()) for line in lines])
                        found = tokens_by_section(ends, sections, rule)
                    else:
                        found = np.zeros(1)
                    rows.append(np.full(len(lines), row))
                    numbers.append(np.arange(len(lines)))
                    starts.append(np.cumsum(n_chars) - n_chars)
                    chars.append(n_chars)
                    tokens.append(found)
                numeric = [pa.array(np.concatenate(x)) for x in (numbers, starts, chars, tokens)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(np.concatenate(rows))), *numeric],
                                                 names=["doc_id", "section", "char_start", "n_chars", "n_tokens"])

    schema = "doc_id long, section long, char_start long, n_chars long, n_tokens double"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, schema)
