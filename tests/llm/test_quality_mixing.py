"""Quality counts and the source mix against plain Python."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import mixing, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text, window=8):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = Counter(tuple(words[i:i + window]) for i in range(len(words) - window + 1))
    again = {j for i in range(len(words) - window + 1) if runs[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def texts():
    rng = np.random.default_rng(8)
    out = [None, "", " \n\t\x0b", "one", "a b \x1c c", "&& || <b> $5% #1 **", "x\nx\n x\nx\n\n\ny", "é ü 日本 🙂", "a " * 30, "a b c d e f g h " * 2]
    for _ in range(40):
        out.append("".join(str(rng.choice(["the", "of", "q", "r\n", "s"])) + str(rng.choice([" ", "\n", "  "])) for _ in range(rng.integers(5, 80))))
    return out


def test_counts_and_base_rules(spark):
    data = texts()
    df = spark.createDataFrame([(i, t, "mine", "other") for i, t in enumerate(data)], "doc_id long, text string, kept string, lang string")
    rows = {r.doc_id: r for r in quality.apply_rules(df).collect()}
    assert len(rows) == len(data) and rows[0].lang == "other"
    for i, text in enumerate(data):
        n, chars, symbols, lines, again = want = counts(text)
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, (i, text)
        assert r.base_failed == (n < 20 or 100 * again > 30 * n)
        assert not (r.kept and (r.base_failed or r.failed_rules))
    assert quality.apply_rules(df.limit(0)).count() == 0


def test_rules_are_one_projection(spark):
    df = quality.apply_rules(spark.createDataFrame([(1, "x")], "doc_id long, text string").repartition(1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and plan.count("Exchange") == 1


def targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, budget, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        level = budget / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: most * sizes[s] for s in full}
        budget -= sum(most * sizes[s] for s in full)
        open_ -= full
    return out


@pytest.mark.parametrize("block", [7, 1024])
def test_mix_reaches_targets(spark, block):
    rng = np.random.default_rng(9)
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 60))), ["b", "a", "c", None, "é", "B"][min(5, int(rng.exponential(1.5)))]) for i in range(300)]
    rows += [(300, None, "a"), (301, "w " * 5000, "zz"), (301, "w " * 5000, "zz"), (302, "", "empty")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    placed, plan = mixing.mix(df, block_words=block)
    got = mixing.taken_words(placed, plan).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want = targets(sizes, (5, 2, 1), 1.5, 2)
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    # Any stretch of the mix is close to the shares: in the first half each source has about half of its slots.
    slots = plan.select("slot", "source_key").distinct()
    n = slots.count()
    for r in slots.groupBy("source_key").agg(F.count("*").alias("all"), F.count_if(F.col("slot") < n // 2).alias("half")).collect():
        assert abs(r.half - r["all"] / 2) <= 3
    assert sorted(got) == sorted(mixing.taken_words(*mixing.mix(df, block_words=block)).collect())


def test_empty_mix(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.taken_words(*mixing.mix(df)).count() == 0
