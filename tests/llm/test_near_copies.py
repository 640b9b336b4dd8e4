"""Near-duplicate groups against a comparison of all pairs."""

import numpy as np
import pytest

from cadence.llm import near_copies
from cadence.llm.near_copies import components, group_near_copies


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(texts):
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and label[i] != label[j] and 100 * len(a & b) >= 75 * len(a | b):
                x, y = max(label[i], label[j]), min(label[i], label[j])
                label = [y if k == x else k for k in label]
    return label


@pytest.mark.parametrize("small", [3000, 25])
def test_components_match_all_pairs(spark, small):
    rng = np.random.default_rng(5)
    def words(n): return [f"w{i}" for i in rng.integers(0, 400, n)]
    texts = [None, "", " \n", "a", "A", "a b", "one two three four five", "One two three four FIVE"]
    base = words(120)
    for _ in range(60):  # a large group of near copies, some of them too far from all others
        copy = list(base)
        for at in rng.integers(0, 120, rng.integers(0, 6)):
            copy[at] = "new" + str(rng.integers(0, 99))
        texts.append(" ".join(copy))
    for _ in range(30):
        own = words(int(rng.integers(5, 60)))
        texts += [" ".join(own), " ".join([*own[:-1], "end"]), " ".join(own + base[:20])]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int").repartition(6)
    rows = {r.doc_id: r for r in group_near_copies(df, small=small).collect()}
    want = expected(texts)
    assert len(rows) == len(texts)
    assert [rows[i].component_id for i in range(len(texts))] == want
    assert all(rows[i].kept == (want[i] == i) and rows[i].n_shingles == len(shingles(t)) for i, t in enumerate(texts))


def test_no_member_of_a_large_group_is_lost(spark):
    rng = np.random.default_rng(8)
    base, texts = [f"w{i}" for i in range(200)], []
    for i in range(300):
        copy = list(base)
        for at in rng.integers(0, 200, rng.integers(3, 7)):
            copy[at] = f"new{i}"
        texts.append(" ".join(copy))
    for i in range(5):  # pairs of their own
        own = [f"own{i}x{k}" for k in range(200)]
        texts += [" ".join(own), " ".join([*own[:100], "other", *own[101:]])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = {r.doc_id: r.component_id for r in group_near_copies(df, small=20).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_near_copies_of_very_long_texts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "LIGHT", 150)  # less than one of these texts has
    texts = []
    for i, size in enumerate((2, 2, 4)):
        own = [f"own{i}x{k}" for k in range(200)]
        texts += [" ".join(f"new{i}x{k}" if at in (20 * k, 20 * k + 90) else w for at, w in enumerate(own)) for k in range(size)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in group_near_copies(df).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts) == [0, 0, 2, 2, 4, 4, 4, 4]


def test_repeated_rows_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(2, "x y z"), (2, "x y z"), (None, "x y z"), (None, "alone"), (None, None)], "doc_id long, text string")
    assert sorted((str(r.doc_id), str(r.component_id)) for r in group_near_copies(df).collect()) == [
        ("2", "2"), ("2", "2"), ("None", "2"), ("None", "None"), ("None", "None")]
    assert group_near_copies(df.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.doc_id: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}
