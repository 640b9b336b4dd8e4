import numpy as np
import pandas as pd

from cadence.operators import impute
from cadence.operators.impute import knn_impute


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vocab = [f"tag{i}" for i in range(12)]
    rows = []
    for i in range(80):
        tags = sorted(set(rng.choice(vocab, size=rng.integers(0, 5), replace=True).tolist()))
        sims = sorted(set(rng.choice(vocab[:6], size=rng.integers(0, 3)).tolist()))
        pc = None if i % 7 == 0 else float(rng.integers(1, 1000))
        rows.append((i, pc, tags, sims))
    df = spark.createDataFrame(rows, "track_id long, playcount double, tags array<string>, similar_tracks array<string>")
    got = {r["track_id"]: r["playcount"] for r in knn_impute(df, k=3, block_rows=16).collect()}

    items = [set([f"t:{t}" for t in r[2]] + [f"s:{s}" for s in r[3]]) for r in rows]
    universe = sorted(set().union(*items))
    x = np.array([[1.0 if u in s else 0.0 for u in universe] for s in items])
    p = x.mean(axis=0)
    scale = np.where((p > 0) & (p < 1), np.sqrt(p * (1 - p)), 1.0)
    z = (x - p) / scale
    donors = [i for i, r in enumerate(rows) if r[1] is not None]
    for i, r in enumerate(rows):
        if r[1] is not None:
            assert got[r[0]] == r[1]
            continue
        d = [(float(((z[i] - z[j]) ** 2).sum()), rows[j][0], rows[j][1]) for j in donors]
        d.sort(key=lambda t: (round(t[0], 9), t[1]))
        want = np.mean([t[2] for t in d[:3]])
        assert abs(got[r[0]] - want) < 1e-9


def test_donors_of_foreign_items_are_not_compared(monkeypatch):
    """5,000 donors hold a heavy item of their own; only the light ones and the one that shares an item count."""
    compared = []
    shared = impute._shared_weights
    monkeypatch.setattr(impute, "_shared_weights", lambda w, lines, lens: compared.append(len(lens)) or shared(w, lines, lens))
    light = impute.DONOR_ROWS
    donors = pd.DataFrame({"id": np.arange(light + 5001), "wsum": [1.0] * light + [5000.0] * 5001,
                           "cols": [[0]] * light + [[i] for i in range(1, 5002)]})
    rows = pd.DataFrame({"id": [9000, 9001], "wsum": [5001.0, 0.0], "cols": [[0, 77], []], "ws": [[1.0, 5000.0], []]})
    got = impute._local_knn(2)(rows, donors)
    assert sum(compared) == light + 1
    assert sorted(zip(got["id"], got["donor_id"], got["dist"], strict=True)) == [
        (9000, 0, 5000.0), (9000, light + 76, 1.0), (9001, 0, 1.0), (9001, 1, 1.0)]
