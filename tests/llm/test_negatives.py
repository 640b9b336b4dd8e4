"""Hard negatives against a full comparison of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import negatives


def brute_force(rows, every, positives=5, count=3):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in rows.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, other) for i, (other, w) in rows.items() if i != a)
        for s, p, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and -50 * s <= -100 * r[0] <= -95 * s][:count]
            out |= {(a, p, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(fits)}
    return out


def found(spark, rows, every=10):
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, score string")
    return {tuple(r) for r in negatives.mine(df, F.col("vec_id") % every == 0).collect()}


@pytest.mark.parametrize("part, width", [(1 << 16, 64), (150, 64), (1 << 16, 10)])
def test_equals_full_comparison(spark, monkeypatch, part, width):
    monkeypatch.setattr(negatives, "PART", part)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, width))
    rows = []
    for i in range(600):
        v = centres[i % 6] + rng.normal(size=width) * 0.7
        rows.append((i, int(rng.integers(3)), [float(np.float32(x)) for x in v / np.linalg.norm(v)]))
    same = rows[0][2]
    rows += [(600 + i, i % 3, same) for i in range(60)]  # equal vectors tie
    rows += [(700, None, same), (701, 1, None), (702, 1, [None, *same[1:]]), (703, 1, [math.nan, *same[1:]]), (710, 1, [math.inf, *same[1:]]),
             (None, 1, same), (720, 2, same[:5]), (720, 2, same[:5]), (730, 2, []), (740, 9, [0.0] * width)]
    want = brute_force(rows, 10)
    assert len(want) > 500 and found(spark, rows) == want


def test_intervals_hold_and_leave_rows_out():
    rng = np.random.default_rng(6)
    rows = np.floor(256 * rng.normal(size=(2000, 64)) / 8).astype(np.int64)
    rows[0] = 0
    codes, along, rest = negatives.encode(rows)
    for anchor, bits in zip(rows[1:21], negatives.quantise(rows[1:21]), strict=True):
        low, high = negatives.intervals(codes.transpose(1, 2, 0), along.T, rest, bits)
        exact = rows @ anchor
        assert (low <= exact).all() and (exact <= high).all()
        assert (high >= exact.max() / 2).mean() < 0.2


def test_empty_and_too_large(spark):
    assert found(spark, []) == set()
    assert found(spark, [(0, 1, [])]) == set()
    with pytest.raises(ValueError, match="too large"):
        found(spark, [(0, 1, [3e30])])
