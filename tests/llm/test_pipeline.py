"""The corpus pipeline on small made-up documents."""

import numpy as np

import corpus_pipeline


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "and", "to", *[f"word{i}" for i in range(3000)]], n, p=[.08] * 4 + [.68 / 3000] * 3000))


def test_stages(spark, tmp_path):
    rng = np.random.default_rng(4)
    passage = prose(rng, 90)
    rows = [(i, prose(rng, 60) + " " + (passage if i in (3, 4) else prose(rng, 90)), "en", f"s{i % 3}") for i in range(30)]
    rows += [(100, rows[0][1], "en", "s0"), (101, rows[1][1] + " end", "en", "s1"), (102, None, None, None), (103, "### " * 50, "en", "s1"),
             (104, prose(rng, 80), None, None), (104, rows[5][1], "en", "s2"), (None, prose(rng, 70), "en", "s0")]
    df = spark.createDataFrame([(*r, len(r[1] or ""), "x", True) for r in rows],
                               "doc_id long, text string, lang string, source string, n_chars long, document string, kept boolean")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    docs, sizes = df, []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert out.columns == df.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        sizes.append(docs.count())
    good = spark.read.parquet(str(tmp_path / "quality rules")).select("doc_id").collect()
    assert sizes[0] == len(rows) - 2 and {r.doc_id for r in good}.isdisjoint({102, 103})
    single = {r.doc_id: r for r in spark.read.parquet(str(tmp_path / "near copies")).collect()}
    assert {100, 101}.isdisjoint(single) and {0, 1, None} <= set(single)
    cut = {r.doc_id: r for r in spark.read.parquet(str(tmp_path / "repeated passages")).collect()}
    assert set(cut) == set(single) and all(cut[i].n_chars == len(cut[i].text) for i in cut)
    assert all(passage[5:-5] not in cut[i].text for i in (3, 4)) and cut[7].text == rows[7][1]
    mixed = spark.read.parquet(str(tmp_path / "source mix")).groupBy("doc_id").count().collect()
    assert {r["count"] for r in mixed} <= {1, 2}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == sizes[-1]


def test_passages_of_fifty_words(spark):
    rng = np.random.default_rng(8)
    passage = prose(rng, 52)
    assert 240 < len(passage) < 400
    texts = [prose(rng, 40) + " " + (passage if i in (2, 5, 6) else prose(rng, 52)) + " " + prose(rng, 40) for i in range(9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert all(passage not in cut[i] and len(cut[i]) <= len(texts[i]) - len(passage) for i in (2, 5, 6))
    assert all(cut[i] == texts[i] for i in (0, 1, 3, 4, 7, 8))


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0
