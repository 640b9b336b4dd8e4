"""Compact tries, and model scores against plain counting."""

import io
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import language_model
from cadence.llm.trie import EliasFano, Level, quantise, restore


@pytest.mark.parametrize("top", [1, 50, 10 ** 6, 2 ** 63])
@pytest.mark.parametrize("n", [0, 1, 7, 900])
def test_elias_fano_finds_members(top, n):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, top, n).astype(np.uint64))
    asked = np.r_[values, rng.integers(0, top, 50).astype(np.uint64), np.array([0, 2 ** 64 - 1], np.uint64)]
    at = EliasFano(values).find(asked)
    members = set(values.tolist())
    for value, place in zip(asked.tolist(), at.tolist()):
        assert (place >= 0) == (value in members)
        assert place < 0 or values[place] == value


def test_level_survives_writing():
    contexts, successors = np.array([5, 2 ** 60], np.uint64), np.array([1, 9, 3], np.uint64)
    keys = Level.relative(np.array([0, 0, 1]), successors)
    file = io.BytesIO()
    Level(EliasFano(contexts), EliasFano(keys), np.array([7, 8, 9])).write(file)
    level = Level.read(memoryview(file.getvalue()))
    assert level.find(np.array([5, 5, 2 ** 60, 2 ** 60, 6], np.uint64), np.array([9, 3, 3, 1, 1], np.uint64)).tolist() == [8, 0, 9, 0, 0]
    counts = np.array([0, 1, 2, 3, 1000, 10 ** 12])
    assert np.allclose(restore(quantise(counts)), counts, rtol=4e-4)


def plain(texts, held, order, weight):
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["</s>"] for t in texts]
    words, grams, contexts = Counter(), Counter(), Counter()
    for t, h in zip(tokens, held):
        if not h:
            words.update(t)
            padded = ["</s>"] * order + t
            for i in range(order, len(padded)):
                for n in range(2, order + 1):
                    contexts[tuple(padded[i - n + 1:i])] += 1
                    grams[tuple(padded[i - n + 1:i + 1])] += 1
    total, size = sum(words.values()), len(words)
    ones, twos = (sum(v == k for v in words.values()) for k in (1, 2))
    d = ones / (ones + 2 * twos)
    out = []
    for t in tokens:
        padded, base, full = ["</s>"] * order + t, 0.0, 0.0
        for i in range(order, len(padded)):
            c = words[padded[i]]
            base += math.log10((c + 1) / (total + size + 1))
            p = (c - d if c else d * size) / total
            for n in range(2, order + 1):
                p = (grams[tuple(padded[i - n + 1:i + 1])] + weight * p) / (contexts[tuple(padded[i - n + 1:i])] + weight)
            full += math.log10(p)
        out.append((len(t), sum(words[w] > 0 for w in t), total, base, full))
    return out


@pytest.mark.parametrize("order, common", [(2, 10), (3, 10 ** 6)])
def test_scores_match_plain_counts(spark, monkeypatch, order, common):
    monkeypatch.setattr(language_model, "SHARD", 200)
    monkeypatch.setattr(language_model, "COMMON", common)
    rng = np.random.default_rng(2)
    texts = [None, "", "A a a", "unseen Words only"] + [
        " ".join(rng.choice(["the", "The", "of", "cat", "sat", "on", f"w{i}", "x"], rng.integers(1, 30))) for i in range(60)]
    held = [i % 7 == 3 for i in range(len(texts))]
    df = spark.createDataFrame([(i, t, h, 1) for i, (t, h) in enumerate(zip(texts, held))],
                               "doc_id long, text string, h boolean, tokens int").repartition(4)
    rows = {r.doc_id: r for r in language_model.score(df, F.col("h"), order, 5.0).collect()}
    assert len(rows) == len(texts)
    for i, (n, known, total, base, full) in enumerate(plain(texts, held, order, 5.0)):
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (n, known, total, held[i])
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(full, rel=1e-3)


def test_two_words_of_context_count_by_default(spark):
    texts = ["a b c", "x b d"] * 50 + ["a b c", "a b d"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score(df, F.col("doc_id") >= 100).collect()}
    assert scores[100] > scores[101] + 0.1  # c and d follow b equally often, but only c follows "a b"


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score(df, F.lit(False)).count() == 0


def test_ngrams_take_few_bytes():
    """A context is sent once for two orders, and hashes as sorted bytes: half of 16 bytes a token."""
    rng = np.random.default_rng(5)
    words = np.sort(np.r_[language_model.END, rng.integers(0, 2 ** 63, 20_000).astype(np.uint64)])
    tokens = np.minimum(rng.zipf(1.3, 200_000), 20_000)
    sizes = np.full(1000, 200)
    chunk = language_model.Chunk(*map(language_model.pack, (np.zeros(1000, np.uint8), sizes, words)), language_model.pack_numbers(tokens, 4))
    sent, where = chunk.ngrams(np.ones(len(words), np.int64), 3, 2)
    rows = language_model.send(0, sent, language_model.SUCCESSOR)
    assert sum(rows.column(c).nbytes for c in range(2, 6)) < 8 * len(tokens)
    assert len(where) == 2 and max(w.max() for w in where) == len(sent[0]) - 1


def test_settled_rows_stay_in_place(spark):
    from cadence.llm.texts import settle_by
    left = settle_by(spark.range(100).withColumnRenamed("id", "k"), "k")
    right = spark.range(50).withColumnRenamed("id", "k").groupBy("k").count()
    joined = left.join(right.hint("merge"), "k")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert joined.count() == 50
