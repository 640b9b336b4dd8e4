"""Schemas that are stored, loaded and applied to later rows."""

import datetime as dt

import pytest

from cadence.operators.encoders import infer_schema
from cadence.plans import validation_jobs as jobs
from cadence.sources.store import latest_version, output_root
from tests.conftest import data_root
from tests.oracle import assert_same

CATALOGUE = ("track_id long, name string, artist string, album string, playcount string, tags string, similar_tracks string, "
             "ingested_at timestamp")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same(jobs.validate_catalogue_batches(spark, data_dir), data_dir, jobs.VALIDATE_CATALOGUE_BATCHES_SQL)


def test_every_kind_and_clean_days(spark, tmp_path):
    def day(n):
        return dt.datetime(2026, 10, n, 12)

    good = ("song", "Ann", None, "5", "rock, pop", "x")
    rows = [(1, *good, day(1)), (2, *good, day(7)), (3, *good, day(8)),
            (4, None, "Bob", "new", " ", " rock,jazz, blues", "x", day(9)), (4, None, "Bob", "new", " ", " rock,jazz, blues", "x", day(9)),
            (5, "song", "Ann", None, "many", None, "x, X", day(9))]
    spark.createDataFrame(rows, CATALOGUE).write.parquet(f"{tmp_path}/catalogue.parquet")
    got = {(r.date.day, r.feature, r.kind, r["rows"]) for r in jobs.validate_catalogue_batches(spark, str(tmp_path)).collect()}
    assert got == {(9, "name", "MISSING_VALUE", 1), (9, "playcount", "MISSING_VALUE", 1), (9, "playcount", "WRONG_TYPE", 1),
                   (9, "artist", "OUT_OF_DOMAIN", 1), (9, "album", "OUT_OF_DOMAIN", 1), (9, "tags", "OUT_OF_DOMAIN", 1),
                   (9, "similar_tracks", "OUT_OF_DOMAIN", 1)}
    stored = spark.read.parquet(latest_version(spark, output_root(spark, "catalogue_statistics")))
    assert {(r.date.day, r["rows"], r.missing) for r in stored.where("feature = 'tags'").collect()} == {(8, 1, 0), (9, 2, 1)}
