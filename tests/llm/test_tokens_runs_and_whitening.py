"""Byte-pair encoding against tiktoken, periodic runs and whitening against plain versions."""

import hashlib
import random

import numpy as np
import pytest

from ekonomi.llm import queries
from ekonomi.llm.byte_pairs import PrefixTable, Vocabulary, append_texts, decode_ids, default_ranks, encode_texts
from ekonomi.llm.periodic_runs import collapse_runs, find_runs
from ekonomi.llm.whitening import isolate_root, roots_above, whiten

from ..conftest import data_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    with open(default_ranks(), "rb") as file:
        return Vocabulary.read(file)


@pytest.fixture(scope="module")
def reference(vocabulary):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})


def odd_texts():
    """Made-up texts of white space, quotes and characters that Unicode versions class differently."""
    rng = random.Random(0)
    letters = "ab  '\n\té’sret1٣࢏₏\x1c\x85　-<|endoftext|>"
    return [None, "", " ", "<|endoftext|>", "ab" * 3000, *["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(500)]]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, reference):
    rows = [(i, text, "clash") for i, text in enumerate(odd_texts())]
    rows += rows[:3]
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), default_ranks())
    got = decode_ids(encoded, default_ranks()).collect()
    assert len(got) == len(rows)
    for r in got:
        text = rows[r.id][1] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), default_ranks()).count() == 0


def test_appended_texts_equal_whole_texts(spark, reference):
    texts = odd_texts()
    encoded = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), default_ranks())
    ends = [(i, texts[-i]) for i in range(1, len(texts), 2)]
    longer = append_texts(encoded, spark.createDataFrame(ends, "doc_id long, text string"), default_ranks())
    added = dict(ends)
    got = {r.id: np.frombuffer(r.ids, "<u4").tolist() for r in longer.collect()}
    assert got == {i: reference.encode_ordinary((text or "") + (added.get(i) or "")) for i, text in enumerate(texts)}


def test_edited_table_equals_a_new_one_and_stays_local(vocabulary):
    rng = random.Random(1)
    pick = lambda: b"".join(rng.choices(list(vocabulary.ids), k=rng.randrange(1, 60)))
    for _ in range(200):
        data, new = pick(), pick()
        start = rng.randrange(len(data))
        stop = rng.randrange(start, len(data))
        table = PrefixTable(vocabulary, data)
        table.replace(start, stop, new)
        whole = PrefixTable(vocabulary, data[:start] + new + data[stop:])
        assert (table.data, table.last) == (whole.data, whole.last)
    table = PrefixTable(vocabulary, b"the quick brown fox jumps over the lazy dog. " * 200)
    assert table.replace(50, 53, b"hen") < 200


def test_vocabulary_needs_all_single_bytes():
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0, b"aa": 1})


def test_encoded_documents_give_digests(spark, reference):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for r in docs:
        ids = reference.encode_ordinary(r.text or "")
        want.append((r.doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha((r.text or "").encode())))
    got = [tuple(r) for r in queries.encoded_documents(spark, data_dir("odd")).collect()]
    assert sorted(got) == sorted(want)


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        same = "".join("x" if a == b else " " for a, b in zip(words, words[q:]))
        end = 0
        for stretch in same.split():
            start = same.index(stretch, end)
            end = start + len(stretch)
            if end - start + q >= max(24, 3 * q):
                found.setdefault((start, end - start + q), q)
    return sorted((start, length, q) for (start, length), q in found.items())


def periodic_words(rng):
    words = []
    for _ in range(rng.randrange(1, 4)):
        words += rng.choices(range(rng.choice([2, 3, 50])), k=rng.randrange(30))
        period = rng.choices(range(rng.choice([1, 2, 50])), k=rng.randrange(1, 50))
        words += (period * 30)[: rng.randrange(20 + 5 * len(period))]
    return words


def test_runs_equal_comparing_every_distance(monkeypatch):
    rng = random.Random(2)
    for longest in (64, 1 << 23):
        # The small limit makes large blocks go through in halves.
        monkeypatch.setattr("ekonomi.llm.periodic_runs.LONGEST_TRANSFORM", longest)
        for _ in range(400):
            words = periodic_words(rng)
            assert list(map(tuple, find_runs(np.array(words, np.int64)).tolist())) == plain_runs(words)
    assert find_runs(np.arange(200_000) % 60_000).tolist() == [[0, 200_000, 60_000]]
    assert len(find_runs(np.empty(0, np.int64))) == 0


def test_collapsed_texts_keep_one_period(spark):
    rng = random.Random(3)
    texts = [" ".join(map(str, periodic_words(rng))) for _ in range(200)]
    texts += [None, "", " \n", "no run here", "a " * 100_000, "x\x0by " * 30]
    rows = [(i, text, 0) for i, text in enumerate(texts)] + [(0, texts[0], 1)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (texts[r.id] or "").encode().split()
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(run) for run in r.runs] == runs and r.n_words == len(words)
        assert r.text == " ".join(w.decode() for i, w in enumerate(words) if i not in gone)


VECTORS = "vec_id long, embedding array<double>"


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist(), 2) for i in range(50)]
    bad = [None, [], [float("nan")] * 6, [None] * 6, [float("inf")] * 6, [1.0], [1e300] * 6]
    rows += [(2000 + i, v, 0) for i, v in enumerate(bad)]
    got = whiten(spark.createDataFrame(rows, VECTORS + ", component int"), components=4).toPandas()
    assert set(got.id) == {r[0] for r in rows if r[0] < 2000} and len(got) == 350 * 4
    grid = np.floor(64 * vectors)
    values, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (grid - grid.mean(axis=0)) @ directions[:, :4] / np.sqrt(values[:4])
    found = got[got.id < 300].sort_values(["id", "component"])
    whitened = found.whitened.to_numpy().reshape(300, 4)
    assert np.abs(np.abs(whitened) - np.abs(want)).max() < 1e-9
    assert np.abs(whitened.T @ whitened / 300 - np.eye(4)).max() < 1e-12 and (found.identity_error < 1e-12).all()
    assert np.allclose(found.explained[:4], values[:4] / values.sum(), rtol=1e-12)
    exact = ((grid.astype(int) * 300 - grid.astype(int).sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in found.deviation[::4]] == exact.tolist() and (got.n == 300).all()


def test_equal_roots_and_flat_directions(spark):
    """The corners of a cube vary alike in all three directions, and not at all in the fourth."""
    corners = [(i, [float(i & 1), float(i >> 1 & 1), float(i >> 2 & 1), 5.0]) for i in range(8)]
    got = whiten(spark.createDataFrame(corners, VECTORS)).toPandas().sort_values(["id", "component"])
    whitened = got.whitened.to_numpy().reshape(8, 3)
    assert np.abs(whitened.T @ whitened / 8 - np.eye(3)).max() < 1e-12
    assert np.allclose(got.explained, 1 / 3)
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], VECTORS)).count() == 0
    assert whiten(spark.createDataFrame([], VECTORS)).count() == 0


def test_roots_are_counted_and_isolated():
    # (x - 2) squared times (x - 5) times x
    polynomial = [0, -20, 24, -9, 1]
    assert [roots_above(polynomial, x, 1) for x in (0, 3, 4, 9, 10)] == [3, 3, 1, 1, 0]
    places = [isolate_root(polynomial, k) for k in (1, 2, 3)]
    assert [round(low / 2**bits, 9) for low, bits, _, _ in places] == [5, 2, 2]
    assert [p[2:] for p in places] == [(0, 1), (0, 2), (1, 2)]


def test_whitened_embeddings_cover_all_usable_rows(spark):
    table = spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet").collect()
    usable = [r.vec_id for r in table if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    got = queries.whitened_embeddings(spark, data_dir("odd")).toPandas()
    assert sorted(got.vec_id) == sorted(np.repeat(usable, 16).tolist())
    assert got.columns[:7].tolist() == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert got.deviation.notna().all() and got.identity_error.max() < 1e-4
