"""Vector search, vector deduplication, components and the web archive."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from tranchelab.llm import archive, near_vectors, neighbours
from tranchelab.llm.components import connected_components


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with near and exact copies, a shorter one, and rows that take no part."""
    random = np.random.default_rng(0)
    points = random.standard_normal((600, 32))
    points[300:340] = points[0] + 0.05 * random.standard_normal((40, 32))
    points[340:350] = points[1]
    points[350, 20:] = 0
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (905, [])]
    return spark.createDataFrame([(i, p.tolist()[:20 if i == 350 else 32]) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")


def _points(vectors) -> np.ndarray:
    rows = vectors.where("vec_id < 900").orderBy("vec_id").collect()
    return np.array([r.embedding + [0.0] * (32 - len(r.embedding)) for r in rows])


def test_neighbours_equal_all_distances(vectors):
    points = _points(vectors)
    usable = neighbours.usable_vectors(vectors, "vec_id", "embedding")
    assert usable.count() == 600
    found = neighbours.nearest_neighbours(usable, usable.where("id % 50 = 0"), k=10).collect()
    assert len(found) == 120
    for query in range(0, 600, 50):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(600), distance))[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [i for _, i, _ in own] == best.tolist() and np.allclose([s for *_, s in own], distance[best])


def test_fewer_candidates_than_asked_for(vectors):
    usable = neighbours.usable_vectors(vectors.where("vec_id < 4"), "vec_id", "embedding")
    assert neighbours.nearest_neighbours(usable, usable, k=10).count() == 12
    assert neighbours.nearest_neighbours(usable.where("false"), usable, k=10).count() == 0


@pytest.mark.parametrize("tile", [4096, 32])
def test_near_vectors_equal_all_cosines(vectors, monkeypatch, tile):
    monkeypatch.setattr(near_vectors, "TILE", tile)  # small tiles: several tilings and split tiles
    points = _points(vectors)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = {r.vec_id: r for r in near_vectors.near_duplicates(vectors).collect()}
    assert len(found) == 605
    n = np.array([found[i].n_links for i in range(600)])
    assert (n <= links).all() and n.sum() >= 0.9 * links.sum() and (tile == 32 or (n == links).all())
    assert {found[i].component_id for i in range(300, 340)} == {0} and found[345].component_id == 1
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903, 905))


def test_all_pairs_are_found_on_request(vectors, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 32)
    unit = _points(vectors) / np.linalg.norm(_points(vectors), axis=1)[:, None]
    found = {r.vec_id: r.n_links for r in near_vectors.near_duplicates(vectors, recall=1).collect()}
    assert [found[i] for i in range(600)] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()


def test_pairs_at_the_threshold_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 32)
    a, b = np.random.default_rng(3).standard_normal((2, 500, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b = 0.901 * a + np.sqrt(1 - 0.901 ** 2) * b / np.linalg.norm(b, axis=1)[:, None]
    table = spark.createDataFrame(list(enumerate(np.vstack([a, b]).tolist())), "vec_id long, embedding array<double>")
    found = near_vectors.near_duplicates(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (1, i % 500) for i in range(1000)}
    most = near_vectors.near_duplicates(table, recall=0.98).where("n_links = 1").count()
    assert 900 < most <= 1000


def test_no_usable_vector(vectors):
    found = near_vectors.near_duplicates(vectors.where("vec_id >= 901 and vec_id <= 903")).collect()
    assert [(r.n_links, r.kept) for r in found] == [(0, True)] * 3


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 300)] + [(400, 400)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 300)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_archive_gives_back_every_page(spark, tmp_path):
    pages = [(1, "http://a/", "<p>ä</p>"), (2, "http://b/", "<p>ä</p>"), (3, None, None), (4, "http://c/\r\nX: 1", ""),
             (5, "http://d/", "WARC/1.1\r\n\r\n" * 1000), (5, "http://d/", "WARC/1.1\r\n\r\n" * 1000), (None, "http://e/", "<p>ä</p>")]
    path = str(tmp_path / "archive")
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = archive.read_archive(spark, path).collect()
    assert sorted((r.page_id or 0, bytes(r.payload)) for r in found) == sorted((i or 0, (h or "").encode()) for i, _, h in pages)
    assert archive.read_payloads(spark, path).count() == 3
    by = {r.page_id: r for r in found}
    assert (by[1].record_type, by[1].refers_to) == ("revisit", 2) and by[None].refers_to == 2
    assert (by[2].record_type, by[2].refers_to) == ("response", None) and by[3].refers_to == 4
    digest = base64.b32encode(hashlib.sha1("<p>ä</p>".encode()).digest()).decode()
    assert by[1].payload_digest == digest and f"WARC-Payload-Digest: sha1:{digest}\r\n".encode() in bytes(by[1].header)
    assert b"\r\nX: 1" not in bytes(by[4].header) and bytes(by[5].header).endswith(b"\r\n\r\n")


def test_damaged_payload_is_an_error(spark, tmp_path):
    path = str(tmp_path / "archive")
    archive.write_archive(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), path)
    spark.createDataFrame([("0" * 64, bytearray(b"x"))], "content string, payload binary").write.mode("append").parquet(f"{path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_payloads(spark, path).collect()
