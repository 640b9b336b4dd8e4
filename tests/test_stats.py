import numpy as np
import pytest

from cadence.operators.stats import exact_quantiles, grouped_quantiles

PROBS = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(11)
    # Many repeats (a third of the rows share one value) and a long tail.
    v = np.concatenate([np.full(3000, 7.0), rng.integers(0, 500, 4000).astype(float), rng.exponential(1e4, 2000)])
    rng.shuffle(v)
    return v


def test_bracketed_global_quantiles_are_exact(spark, values):
    df = spark.createDataFrame([(float(x),) for x in values], "v double").repartition(7)
    n, got = exact_quantiles(df, "v", PROBS, accuracy=100)
    assert n == len(values)
    want = np.percentile(values, [p * 100 for p in PROBS], method="linear")
    assert np.allclose(got, want, rtol=0, atol=1e-9)


def test_bracketed_grouped_quantiles_are_exact(spark, values):
    rows = [(int(i % 3), float(x)) for i, x in enumerate(values)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    out = {r["g"]: r for r in grouped_quantiles(df, ["g"], "v", PROBS, accuracy=100).collect()}
    for g in range(3):
        sub = np.array([x for k, x in rows if k == g])
        want = np.percentile(sub, [p * 100 for p in PROBS], method="linear")
        assert out[g]["n"] == len(sub)
        assert np.allclose([out[g][f"q{i}"] for i in range(len(PROBS))], want, rtol=0, atol=1e-9)
