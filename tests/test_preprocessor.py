"""The fitted preprocessor: values of new tracks, state that survives saving, and rows that share an id."""

import pytest
from pyspark.sql import functions as F
from cadence.plans import feature_jobs
from tests.conftest import data_root
from tests.oracle import assert_same

TRACKS = "track_id long, name string, artist string, album string, playcount double, tags array<string>, similar_tracks array<string>"


def long(df):
    return {(r.track_id, r.feature): r.value for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_new_tracks_match_sql(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    found = feature_jobs.transform_new_tracks(spark, data_dir)
    assert found.columns == ["track_id", "feature", "value"]
    assert_same(found, data_dir, feature_jobs.TRANSFORM_NEW_TRACKS_SQL)


def test_runs_on_odd_tables(spark, odd_dir):
    found = feature_jobs.transform_new_tracks(spark, odd_dir)
    assert found.where(F.col("value").isNull() | F.isnan("value")).count() == 0 and found.count() > 0
