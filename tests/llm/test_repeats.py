"""Repeated strings against a plain dictionary of all windows."""

from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from cadence.llm.repeats import remove_repeats, repeated_starts
from cadence.llm.texts import may_match


def expected(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append(bytes(np.frombuffer(t, np.uint8)[~gone]))
    return out


def corpus(seed):
    rng = np.random.default_rng(seed)
    def words(n): return " ".join("".join(rng.choice(list("abcdé"), rng.integers(1, 9))) for _ in range(n))
    passages = [words(n) for n in (8, 12, 20, 60)]
    base = words(150)
    texts = [None, "", "short", "x" * 300, "ab" * 200, base, base, base[:333] + "!" + base[334:]]
    for _ in range(40):
        parts = [words(int(rng.integers(0, 40))) for _ in range(3)]
        texts.append(parts[0] + passages[rng.integers(4)] + parts[1] + passages[rng.integers(4)] + parts[2])
    for _ in range(12):
        at = int(rng.integers(0, len(base)))
        texts.append(base[:at] + "Z" + base[at + int(rng.integers(0, 9)):])
    return texts


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_removed_bytes(spark, crowd):
    texts = corpus(crowd)
    df = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(5)
    rows = {r.doc_id: r for r in remove_repeats(df, 60, 20, 16, crowd).collect()}
    assert len(rows) == len(texts)
    for i, kept in enumerate(expected([(t or "").encode() for t in texts], 60)):
        assert bytes(rows[i].kept) == kept, i
        assert all(a.end < b.start for a, b in zip(rows[i].spans, rows[i].spans[1:]))
        assert rows[i].n_bytes - sum(s.end - s.start for s in rows[i].spans) == len(kept)


def test_equal_rows_are_copies_and_empty_table(spark):
    df = spark.createDataFrame([(1, "y" * 10 + "z" * 70), (1, "y" * 10 + "z" * 70), (None, "q")], "doc_id long, text string")
    assert sorted(bytes(r.kept) for r in remove_repeats(df, 60, 20).collect()) == [b"", b"", b"q"]
    assert remove_repeats(df.limit(0), 60, 20).count() == 0


def test_column_refinement():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 2, (60, 30)).astype(np.uint8)
    found = repeated_starts(rows, 5)
    for s in range(26):
        n = Counter(r[s:s + 5].tobytes() for r in rows)
        assert found[:, s].tolist() == [n[r[s:s + 5].tobytes()] > 1 for r in rows]


def test_texts_without_repeats_are_not_moved(spark):
    table = spark.range(20_000).select(F.xxhash64("id").alias("key"), "id")
    asked = table.where("id % 10 = 3").select("key")
    rows = may_match(table, asked, "key").collect()
    assert len(rows) == 20_000 and all(r.may_match for r in rows if r.id % 10 == 3)
    assert sum(r.may_match for r in rows) < 2_000 + 0.1 * 18_000
    assert not any(r.may_match for r in may_match(table, asked.limit(0), "key").collect())
