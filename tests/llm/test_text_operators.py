"""Corpus operators on small invented texts, against brute force, round trips and held-out accuracy."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ekonomi.llm import repeated_passages
from ekonomi.llm.decontamination import benchmark_passages
from ekonomi.llm.language import UNDETERMINED, fit_languages, identify_languages
from ekonomi.llm.near_copies import band_layout, near_copies
from ekonomi.llm.packing import Encoder, best_fit, default_tokenizer, pack, token_pieces
from ekonomi.llm.repeated_passages import remove_repeats
from ekonomi.llm.shards import mixture_shards
from ekonomi.llm.templates import drop_recurring_lines
from ekonomi.llm.toxicity import fit_toxicity, labelled_texts, score_toxicity

SCHEMA = "doc_id long, text string, id string, n long, component string"


def texts(seed=1, n=60):
    """Made-up documents: copies, edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 200))) for _ in range(n // 2)]
    out = list(base)
    while len(out) < n:
        words = rng.choice(base).split()
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        out.append(" ".join(words[:: rng.choice([1, 1, 1, -1])]))
    return [*out, None, "", " \n\t", "one", "One", "two words", " ", "x" * 70_000]


def frame(spark, values):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7, "y") for i, t in enumerate(values)], SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_near_copies_equal_brute_force(spark):
    values = texts()
    sets = []
    for text in values:
        w = words(text)
        w = [bytes(b + 32 if 65 <= b <= 90 else b for b in x) for x in w]
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.id: r for r in near_copies(frame(spark, values), n_words=3, percent=85).collect()}
    assert [got[i].component_id for i in range(len(values))] == root
    assert [got[i].n_shingles for i in range(len(values))] == [len(s) for s in sets]
    assert all(r.kept == (r.component_id == r.id) for r in got.values())


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 95])
def test_bands_miss_few_pairs_at_the_threshold(percent):
    n_bands, n_rows = band_layout(percent)
    assert (1 - (percent / 100) ** n_rows) ** n_bands <= 1 / 25_000


def test_remove_repeats_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 8_000)
    values = texts(2)
    seen, expected = set(), []
    for text in values:
        w = words(text)
        gone = set()
        for i in range(len(w) - 19):
            window = tuple(w[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    got = {r.id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(frame(spark, values)).collect()}
    assert [got[i] for i in range(len(values))] == expected
    assert sum(n for _, n, _ in expected) > 500


def test_shards_match_the_mixture(spark):
    rows = [(i if i % 97 else None, "hot" if i % 3 else (None if i % 2 else "cold"), i) for i in range(1003)]
    got = mixture_shards(spark.createDataFrame(rows, "doc_id long, source string, shard long"), 10).toPandas()
    assert sorted(got.groupby("shard").size()) == [100] * 7 + [101] * 3
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
        assert 66 <= (shard.source == "hot").sum() <= 68


def test_recurring_templates_go_and_copies_stay(spark):
    names = ["Ana", "Jo", "Kim", "Lee", "Max", "Sam", "Eva", "Tom", "Uma", "Zoe", "Ida", "Bo"]
    letters = "abcdefghijkl"
    own = [f"{c * 3} opens {c * 4}\nPosted by {n} on {i} May\n\n{c * 5} ends" for i, (c, n) in enumerate(zip(letters, names))]
    copies = ["A copied text\nwith two lines"] * 30
    docs = frame(spark, [*own, *copies, None, ""])
    got = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    for i, text in enumerate(own):
        assert got[i].text == text.replace(f"Posted by {names[i]} on {i} May\n", "")
        assert (got[i].n_lines, got[i].n_dropped, got[i].component) == (4, 1, "y")
    assert all(got[i].text == copies[0] for i in range(12, 42))
    assert got[42].text is None and got[43].text == ""


def test_a_frequent_line_does_not_hide_its_template(spark):
    """Made-up bylines: most by one author, and a second template that begins alike."""
    bylines = ["Posted by admin on 3 May"] * 60 + [f"Posted by {c * 3} on 4 May" for c in "abcdefghijklmnopqrstuvwxyz"]
    bylines += [f"Posted by {c * 3} via mobile app" for c in "abcdefghijklmnopqrst"]
    docs = frame(spark, [f"{i}x{'abcdefghij'[i % 10] * (i // 10 + 1)} opens\n{line}\nends {'abcdefghij'[i % 10] * (i // 10 + 1)}" for i, line in enumerate(bylines)])
    got = drop_recurring_lines(docs).collect()
    assert len(got) == 106 and all(r.n_dropped == 1 and "Posted" not in r.text for r in got)


def test_shared_boilerplate_does_not_merge_documents(spark):
    """Made-up documents: each has a line of its own and two of twenty footers, one of which all of them share."""
    letters = "abcdefghijklmnopqrst"
    rows = [f"{a * 3}{b * 2} own\nfooter {a}\nshared by all" for a in letters for b in letters]
    got = drop_recurring_lines(frame(spark, rows)).collect()
    assert len(got) == 400 and all(r.n_dropped == 2 and r.text.endswith(" own") for r in got)


def test_languages_are_told_apart(spark):
    """Made-up languages, each with its own syllables."""
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["tsch", "ung", "ei"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang) for i in range(80) for lang in syllables]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 40"))
    got = identify_languages(docs.where("doc_id >= 40"), model, ["doc_id", "lang"]).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in got) and len(got) == 80
    odd = identify_languages(frame(spark, [None, "", "12 !", "kalomi"]), model, ["doc_id"]).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == [UNDETERMINED] * 3 + ["aa"]


def test_toxicity_on_held_out_texts(spark):
    """Made-up labels: a text is toxic if it holds one of two words."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(900):
        toxic = int(rng.random() < 0.3)
        rows.append((i, " ".join(rng.choices(vocabulary, k=25) + [rng.choice(["vile", "rotten"])] * toxic + rng.choices(vocabulary, k=9)), "aa", toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    languages = fit_languages(docs)
    model = fit_toxicity(docs.where("doc_id < 600"), languages)
    got = {r.id: r.score for r in score_toxicity(docs.where("doc_id >= 600"), model, languages).collect()}
    assert sum((got[i] >= 0.5) == bool(toxic) for i, _, _, toxic in rows[600:]) > 285
    odd = score_toxicity(frame(spark, [None, "", "!"]), model, languages).collect()
    assert len({r.score for r in odd}) == 1


def test_benchmark_items_are_found(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [" ".join(rng.choices(vocabulary, k=k)) for k in (3, 14, 30, 59)]
    filler = " ".join(rng.choices(vocabulary, k=80))
    edited = items[3].split()
    edited[30] = "other"
    values = [f"{filler} {x.upper()} {filler}" for x in items] + [f"{filler} {' '.join(edited)}", filler, None, "", items[1]]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id int, text string")
    got = {(r.id, r.item_id, r.start, r.n_words) for r in benchmark_passages(frame(spark, values), benchmark).collect()}
    assert got == {(0, 0, 80, 3), (1, 1, 80, 14), (2, 2, 80, 30), (3, 3, 80, 59), (4, 3, 80, 59), (8, 1, 0, 14)}


def test_packing_round_trip(spark, monkeypatch):
    from tokenizers import Tokenizer

    from ekonomi.llm import packing

    monkeypatch.setattr(packing, "GROUP_PIECES", 15)
    values = texts(6)
    pieces = token_pieces(frame(spark, values), default_tokenizer(), 256, with_ids=True)
    got = pack(pieces, 256).orderBy("sequence_id", "offset").collect()
    filled = {}
    for r in got:
        assert r.offset == filled.get(r.sequence_id, 0) and r.length == len(r.ids)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    assert len(filled) <= sum(filled.values()) / 256 * 1.05 + 2
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for i, text in enumerate(values):
        own = sorted((r for r in got if r.id == i), key=lambda r: r.piece)
        assert sum((r.ids for r in own), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 256 for r in own[1:])


def test_words_are_encoded_as_in_their_text():
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    for text in ["", "  ", "a  b", " a", "a \nb\n c", "x<|endoftext|> y", "it's  'tis é  z 　w", "日本 語 \U0001f389\U0001f389", "a \u0085 b ' s"]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)


@pytest.mark.parametrize("operator", [
    near_copies, remove_repeats, drop_recurring_lines, lambda d: mixture_shards(d, 4, source_col="id"),
    lambda d: pack(token_pieces(d, default_tokenizer(), 64), 64), lambda d: identify_languages(d, fit_languages(d, lang_col="id"), ["doc_id"]),
    lambda d: benchmark_passages(d, d, item_col="n"),
])
def test_empty_tables_and_repeated_rows(spark, operator):
    assert operator(frame(spark, []).limit(0)).count() == 0
    rows = [(1, "same words here", "x", 7, "y")] * 3 + [(None, "same words here", "x", 7, "y"), (None, None, None, None, None)]
    result = operator(spark.createDataFrame(rows, SCHEMA))
    # Each of the four texts holds each of the four items.
    assert result.count() == (16 if "item_id" in result.columns else 5)


@pytest.mark.parametrize("operator", [drop_recurring_lines, lambda d: pack(d, 64)])
def test_columns_named_like_working_columns_are_kept(spark, operator):
    names = ["_id", "_dropped", "cut", "cut_id", "group", "bin", "filled", "into", "shift", "c0", "a.b"]
    rows = [(i, "Shared by all\nown " + "x" * i, 5, *[f"{n}{i}" for n in names]) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "length", *names])
    got = operator(docs).collect()
    assert sorted((r.doc_id, r.length, *[r[n] for n in names]) for r in got) == [(r[0], *r[2:]) for r in rows]


def test_labelled_sample_draws_each_class_alike(spark):
    docs = spark.createDataFrame([(i, f"text {i % 7}") for i in range(3000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, None if i % 50 == 1 else int(i % 10 == 0)) for i in range(2000)], "doc_id long, toxic int")
    counts = {r.toxic: r["count"] for r in labelled_texts(docs, labels).groupBy("toxic").count().collect()}
    assert counts == {1: 200, 0: 1760}
    assert labelled_texts(docs, labels.where("false")).count() == 0


def test_toxicity_is_learned_from_every_text(spark):
    """Made-up labels: only a few of many texts, all of them very long, hold the toxic word."""
    rows = [(f"calm words {i} here", 0) for i in range(300)] + [("mild " * 50_001 + f"vile {i}", 1) for i in range(12)]
    docs = spark.createDataFrame(rows, "text string, toxic int")
    model = fit_toxicity(docs, fit_languages(docs.withColumn("lang", F.lit("aa"))))
    tried = spark.createDataFrame([(1, "calm vile words"), (2, "calm words")], "doc_id long, text string")
    got = {r.id: r.score for r in score_toxicity(tried, model, fit_languages(docs.withColumn("lang", F.lit("aa")))).collect()}
    assert got[1] > got[2] + 0.01
