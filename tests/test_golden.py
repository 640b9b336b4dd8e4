"""Small inputs with independently worked answers."""

import math

import pytest
from pyspark.sql import functions as F

from cadence.operators import metrics as mt
from cadence.operators.clean import clean_tracks
from cadence.operators.features import track_features, track_list_features


@pytest.fixture(scope="module")
def metric_rows(spark):
    df = spark.createDataFrame(
        [("r", 1, [0, 2], [0.9, 0.6, 0.3]), ("r", 2, [1], [0.2, 0.7, 0.4])],
        "run_id string, track_id long, truth array<int>, scores array<float>")
    return df, mt.prepare_rows(df, width=3)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_metric_case(spark, metric_rows):
    raw, rows = metric_rows
    assert _one(mt.cosine_score(rows))["mean_cosine"] == pytest.approx(0.799315, abs=1e-6)
    la = _one(mt.loss_accuracy(rows, width=3))
    assert la["loss"] == pytest.approx(0.552711, abs=1e-6)
    assert la["accuracy"] == pytest.approx(0.666667, abs=1e-6)
    prf = _one(mt.weighted_prf(rows))
    assert (prf["precision"], prf["recall"], prf["f1"]) == pytest.approx((0.5, 0.666667, 0.555556), abs=1e-6)
    assert _one(mt.ndcg(rows))["ndcg"] == pytest.approx(0.959860, abs=1e-6)
    assert _one(mt.map_at_k(rows, 10))["map"] == pytest.approx(0.916667, abs=1e-6)
    at2 = _one(mt.prf_at_k(rows, 2))
    assert (at2["precision"], at2["recall"], at2["f1"]) == pytest.approx((0.5, 0.75, 0.6), abs=1e-6)
    assert _one(mt.exact_match_accuracy(rows))["accuracy"] == pytest.approx(0.5)
    assert _one(mt.label_diversity(raw, 2, width=3))["diversity"] == pytest.approx(0.75)
    pop = spark.createDataFrame([("r", 0, 0.5), ("r", 1, 0.25)], "run_id string, label int, popularity double")
    assert _one(mt.label_novelty(raw, pop, 2, width=3))["novelty"] == pytest.approx(2.910964, abs=1e-6)


def test_feature_case(spark):
    clean = spark.createDataFrame([
        (1, "Track1", "Artist1", 100.0, ["rock", "pop"], ["Track2", "Track3"]),
        (2, "Track2", "Artist2", 200.0, ["jazz", "blues"], ["Track1", "Track3"]),
        (3, "Track3", "Artist1", 300.0, ["rock", "metal"], ["Track1", "Track2"]),
    ], "track_id long, name string, artist string, playcount double, tags array<string>, similar_tracks array<string>")
    got = {r["track_id"]: r for r in track_features(clean).collect()}
    want = {
        "log_playcount": (4.615121, 5.303305, 5.707110),
        "artist_avg_playcount": (5.161115, 5.303305, 5.161115),
        "artist_track_count": (2, 1, 2),
        "avg_tag_popularity": (4.888118, 5.303305, 5.434113),
        "avg_similar_tracks_playcount": (5.505208, 5.161115, 4.959213),
        "num_tags_x_avg_similar_tracks_playcount": (11.010415, 10.322231, 9.918425),
        "artist_target_encoded": (5.176914, 5.255908, 5.176914),
    }
    for col, values in want.items():
        for tid, v in zip((1, 2, 3), values):
            assert got[tid][col] == pytest.approx(v, abs=1e-6), (col, tid)
    assert all(got[t]["tag_count_category"] == "low" for t in got)


def test_size_category_boundaries(spark):
    counts = [0, 10, 11, 50, 51]
    clean = spark.createDataFrame(
        [(i, [f"t{j}" for j in range(n)], []) for i, n in enumerate(counts)],
        "track_id long, tags array<string>, similar_tracks array<string>").withColumn("playcount", F.lit(1.0))
    got = {r["track_id"]: r["tag_count_category"] for r in track_list_features(clean).collect()}
    assert [got[i] for i in range(5)] == [None, "low", "medium", "medium", "high"]


def test_gap_filling_case(spark):
    raw = spark.createDataFrame([
        (1, "Song1", "Artist1", None, "1000", "rock, pop", "Track1, Track2", None),
        (2, "Song2", "Artist2", None, None, None, "Track3, Track4", None),
        (3, "Song3", "Artist3", None, "3000", "electronic, dance", None, None),
    ], "track_id long, name string, artist string, album string, playcount string, tags string, "
       "similar_tracks string, ingested_at timestamp")
    got = {r["track_id"]: r for r in clean_tracks(raw).collect()}
    assert got[2]["playcount"] == 2000.0
    assert got[2]["tags"] == ["dance", "electronic", "pop", "rock"]
    assert got[3]["similar_tracks"] == ["Track1", "Track2", "Track3", "Track4"]
    assert all(got[t]["has_tags"] == 1 and got[t]["has_similar_tracks"] == 1 for t in got)
    assert math.isclose(got[1]["playcount"], 1000.0)
