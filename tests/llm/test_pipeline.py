"""The whole pipeline on a few made-up documents."""

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, scratch):
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "en", "or", "ing")]
    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))

    item, long = text(20), text(300)
    texts = [f"{text(40)}\nShare this page now\n{text(40)}" for _ in range(12)]
    texts += [long, long + " more", f"{text(30)} {item} {text(30)}", "12 34", None]
    rows = [(i, t, "aa" if i % 5 else None, "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
        docs = docs.checkpoint()
        kept.append({r.doc_id: r for r in docs.collect()})
    languages, lines, copies, clean = kept
    assert set(languages) == set(range(15)) and {r.lang for r in languages.values()} == {"aa"}
    assert all("Share" not in r.text and r.n_chars == len(r.text) for r in lines.values())
    assert set(copies) == set(range(15)) - {13}
    assert set(clean) == set(range(13))
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == set(range(13))
