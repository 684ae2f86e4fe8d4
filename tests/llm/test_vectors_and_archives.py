"""The pivot index against brute force, and WARC archives as an exact round trip."""

from collections import Counter

import numpy as np

from ekonomi.llm.pivots import similar_vectors
from ekonomi.llm.queries import archived_pages
from ekonomi.llm.warc import chunked, payload_digest, read_archives, unchunked, write_archives
from ekonomi.session import work_dir


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 24))
    vectors = np.concatenate([c + rng.normal(size=(n, 24)) * 0.2 for c, n in zip(centres, [120, *range(1, 30)])])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None), (n + 1, [0.0] * 24), (n + 2, [float("nan")] * 24), (n + 3, [None] * 24), (n + 4, [1.0])]
    got = {r.id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    found = np.array([got[i].n_links for i in range(n)])
    assert (found <= linked.sum(axis=1) - 1).all()
    assert found.sum() >= 0.99 * (linked.sum() - n)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(n, n + 5))
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_dense_cluster_is_linked_with_the_pivots_of_a_large_table(spark, monkeypatch):
    """Two thirds of the vectors vary independently round one centre; the number of pivots is that of a million vectors."""
    monkeypatch.setattr("ekonomi.llm.pivots.BLOCK", 300)
    rng = np.random.default_rng(1)
    around = rng.normal(size=64) + rng.normal(size=(1000, 64)) * 0.3
    vectors = np.concatenate([around, rng.normal(size=(500, 64))])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.id: r.n_links for r in similar_vectors(frame, n_pivots=4_096).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert linked.sum() > 300_000
    found = np.array([got[i] for i in range(len(vectors))])
    assert (found <= linked).all() and found.sum() >= 0.999 * linked.sum()


def test_archives_give_pages_back(spark):
    pages = ["<p>a</p>", None, "", "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n" * 3000, "0\r\n\r\n", "x" * 40_000]
    frame = spark.createDataFrame([(i, f"http://a/{i} b", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    path = work_dir(spark, "archives")
    write_archives(frame, path, "2027-01-10T00:00:00Z", segment=5_000)
    got = {r.record_id: r for r in read_archives(spark, path).collect()}
    assert len(got) == len(pages) and all(r.complete for r in got.values())
    first = {}
    for i, page in enumerate(pages):
        payload, r = (page or "").encode(), got[f"urn:page:{i}:{payload_digest((page or '').encode())}"]
        origin = first.setdefault(payload, i)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), payload_digest(payload))
        if origin == i:
            assert r.record_type == "response" and bytes(r.payload) == payload
        else:
            assert r.record_type == "revisit" and r.refers_to == f"urn:page:{origin}:{r.payload_digest}"


def test_archived_pages_keep_every_row(spark, scratch):
    """Short and segmented payloads alike: repeated rows, an id with two payloads, and pages without an id."""
    short, long = "<p>a</p>", "<p>b</p>" * 5_000
    pages = [(page, key) for page in (short, long) for key in (4, 4, 4, 7, None)] + [(short[::-1], 9), (long[::-1], 9), (long + "c", 9), (None, 2)]
    frame = spark.createDataFrame([(i, "http://a/", page) for page, i in pages], "page_id long, url string, html string")
    frame.write.parquet(f"{scratch}/pages.parquet")
    got = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archived_pages(spark, scratch).collect())
    expected = Counter()
    for page, key in pages:
        payload = (page or "").encode()
        revisit = page in (short, long) and key != 4
        expected[key, len(payload), payload_digest(payload), "revisit" if revisit else "response", 4 if revisit else None] += 1
    assert got == expected


def test_archived_pages_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert archived_pages(spark, scratch).count() == 0


def test_broken_framing_is_noticed():
    assert unchunked(chunked(b"abc" * 3000)) == b"abc" * 3000
    assert unchunked(chunked(b"abc")[:-7]) is None
    assert unchunked(b"zz\r\nabc") is None
