"""Every operator over whole tables with production settings, and the corpus pipeline, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tranchelab.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SOURCES = ["web", None, "Books", "code", "news"]


def _texts() -> list[str | None]:
    """Made-up documents: random ones, copies, near copies, a passage that three of them share, junk and odd texts."""
    random = np.random.default_rng(7)
    words = np.array([f"{a}{b}{c}" for a in "bdgkmst" for b in ("a", "é", "Io", "u") for c in ("n", "r.", "", "ß")])
    texts = [" ".join(random.choice(words, int(n))) for n in random.integers(30, 400, 40)]
    near = texts[0].split()
    near[len(near) // 2] = "changed"
    passage = " ".join(random.choice(words, 70))
    texts += [texts[0], " ".join(near), texts[1].upper(), f"{passage}\n{texts[2][:90]}", f"{texts[3][:80]} {passage}", passage]
    texts += ["%% $$ ~~ " * n for n in range(3, 23)]
    return texts + ["", None, " \n\t ", "one", "two words", "a" * 5000, "x" + " " * 3000 + "y"]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {3 * i + 1: text for i, text in enumerate(_texts())}


@pytest.fixture(scope="module")
def vectors() -> dict[int, list[float]]:
    """Made-up vectors with near and exact copies."""
    random = np.random.default_rng(8)
    found = random.standard_normal((230, 16))
    found[50:60] = found[100] + 0.05 * random.standard_normal((10, 16))
    found[60:63] = found[200]
    return {i: v.tolist() for i, v in enumerate(found)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts, vectors) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs = [(i, text, "en", SOURCES[i % 5], len(text or "")) for i, text in texts.items()]
    labels = [(i, int(not (text or "").startswith("%"))) for i, text in texts.items() if i % 4]
    pages = [(i, f"http://a/{i}", text) for i, text in texts.items()]
    bad = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    for name, rows, schema in (
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", labels, "doc_id long, quality int"), ("pages", pages, "page_id long, url string, html string"),
            ("embeddings", [*vectors.items(), *bad], "vec_id long, embedding array<double>")):
        spark.createDataFrame(rows, schema).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def _components(ids, links) -> dict[int, int]:
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_archived_pages(spark, folder, texts):
    newest = {text or "": i for i, text in texts.items()}
    for r in queries.archived_pages(spark, folder).collect():
        payload = (texts[r.page_id] or "").encode()
        keeper = newest[texts[r.page_id] or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if keeper == r.page_id else ("revisit", keeper))
    assert queries.archived_pages(spark, folder).count() == len(texts)


def test_neighbours_and_near_duplicates(spark, folder, vectors):
    x = np.array(list(vectors.values()))
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in queries.vector_neighbours(spark, folder).collect()}
    assert len(found) == 30
    for query in (0, 100, 200):
        apart = np.sqrt(((x - x[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(len(x)), apart)) if i != query]
        assert [found[query, rank][0] for rank in range(1, 11)] == order[:10]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = [(a, b) for a, b in np.argwhere(unit @ unit.T >= 0.9) if a != b]
    groups, degree = _components(vectors, links), Counter(a for a, _ in links)
    rows = queries.near_duplicate_vectors(spark, folder).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows} == {
        i: (degree[i], groups.get(i, i), groups.get(i, i) == i) for i in [*vectors, 900, 901, 902, 903]}


def test_similar_documents(spark, folder, texts):
    def shingles(text):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()

    sets = {i: shingles(text) for i, text in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] | sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    groups = _components(sets, links)
    rows = queries.similar_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), groups[i]) for i in sets}


def test_packed_documents(spark, folder, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = sorted(queries.packed_documents(spark, folder).collect(), key=lambda r: (r.doc_id, r.start))
    reached, filled = Counter(), Counter()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for r in rows:
        assert r.start == reached[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
        reached[r.doc_id] += r.length
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert reached == {i: len(own) for i, own in ids.items()} and max(filled.values()) <= 2048


def test_document_quality(spark, folder, texts, tmp_path):
    rows = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    real = [i for i, text in texts.items() if len(text or "") > 60]
    assert all((rows[i].score > 0.5) == (texts[i][0] != "%") for i in real if texts[i][:2] not in ("aa", "x "))
    # Other labels on held-out rows change nothing.
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "labels":
            table = table.withColumn("quality", F.when(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, 1 - F.col("quality"))
                                     .otherwise(F.col("quality")))
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    again = queries.document_quality(spark, str(tmp_path)).collect()
    assert all(r.score == pytest.approx(rows[r.doc_id].score, abs=1e-6) for r in again)


def test_line_tokens(spark, folder, texts):
    rows = queries.line_tokens(spark, folder).collect()
    lines = {i: (text or "").split("\n") for i, text in texts.items()}
    assert Counter(r.doc_id for r in rows) == {i: len(own) - (not own[-1]) for i, own in lines.items() if own != [""]}
    assert {r.line for r in rows if len(lines[r.doc_id]) == 2} == {1, 2}


def test_mixed_sources(spark, folder, texts):
    size = {i: len(WORD.findall(text or "")) for i, text in texts.items()}
    total = Counter()
    for i, n in size.items():
        total[SOURCES[i % 5]] += n
    weight = dict(zip(sorted(s for s in SOURCES if s) + [None], (1, 2, 3, 1, 2)))
    target, full = {}, set()
    while True:
        left = sum(total.values()) - sum(3 * total[s] for s in full)
        target = {s: 3 * total[s] if s in full else left * weight[s] / sum(weight[o] for o in weight if o not in full) for s in weight}
        above = {s for s in weight if target[s] > 3 * total[s]}
        if not above:
            break
        full |= above
    rows = queries.mixed_sources(spark, folder).collect()
    taken = Counter()
    for r in rows:
        source = SOURCES[r.doc_id % 5]
        assert (r.size, r.source_size) == (size[r.doc_id], total[source]) and r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert len(rows) == len(texts) and all(abs(taken[s] - target[s]) <= max(40, 0.05 * target[s]) for s in weight)


def test_documents_without_repeats(spark, folder, texts):
    seen, rows = set(), {r.doc_id: r for r in queries.documents_without_repeats(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        kept = " ".join(word for at, word in enumerate(words) if at not in gone)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_sha256) == (
            len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_document_likelihood(spark, folder, texts):
    def tokens(text):
        return [*WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), None]

    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    count = Counter(token for i, text in texts.items() if not held_out[i] for token in tokens(text))
    n, distinct = sum(count.values()), len(count)
    rows = queries.document_likelihood(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((count[t] + 1) / (n + distinct + 1)) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[r.doc_id], len(own), sum(count[t] > 0 for t in own), n)
        assert r.score < 0 and math.isfinite(r.score) and r.base_score == pytest.approx(base)
