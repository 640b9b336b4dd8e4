"""Song versions, tag indicators, playcount growth and CSV input."""

import datetime as dt

from cadence.operators.features import merge_versions
from cadence.operators.ingest import playcount_growth
from cadence.plans import feature_jobs, monitoring_jobs
from cadence.sources.csv import CSV_FORMAT, read_catalogue_csv


def test_versions_of_a_song_become_one(spark):
    rows = [(3, " The  Song", "Ann", 5, ["b", "a"], []), (1, "the song", "ANN ", None, ["c", "a"], ["x"]),
            (2, "The Sóng", "Ann", 7, [], []), (4, "the song", "Bob", 1, [], [])]
    df = spark.createDataFrame(rows, "track_id long, name string, artist string, playcount long, tags array<string>, similar_tracks array<string>")
    got = {r.song_id: r for r in merge_versions(df).collect()}
    assert set(got) == {1, 2, 4}
    assert tuple(got[1])[1:] == ("the song", "ANN ", [1, 3], 5.0, ["a", "b", "c"], ["x"])


def test_every_track_is_in_one_song(spark, small_dir):
    clean = {r.track_id: set(r.tags) for r in feature_jobs.cleaned_catalogue(spark, small_dir).collect()}
    songs = [t for r in feature_jobs.merge_song_versions(spark, small_dir).collect() for t in r.track_ids]
    assert sorted(songs) == sorted(set(songs)) and set(songs) == set(clean)


def test_decoded_tags_equal_tags(spark, small_dir):
    clean = {r.track_id: set(r.tags) for r in feature_jobs.cleaned_catalogue(spark, small_dir).collect()}
    for r in feature_jobs.tag_multi_hot(spark, small_dir).collect():
        assert set(r.decoded_tags) == clean[r.track_id] and r.tag_ids == sorted(r.tag_ids)
        assert r.decoded_tags == sorted(r.decoded_tags) and len(r.tag_ids) == len(r.decoded_tags)


def test_growth_from_first_to_latest(spark, small_dir):
    day = dt.datetime(2026, 10, 1)
    rows = [("s", "a", "10", day), ("s", "a", "20", day), ("s", "a", " 80 ", day + dt.timedelta(hours=12)), ("s", "a", "-1", day), ("t", "a", "n/a", day)]
    catalogue = spark.createDataFrame(rows, "name string, artist string, playcount string, ingested_at timestamp")
    body = '{"tracks": {"track": [{"name": "s", "artist": {"name": "a"}, "playcount": "50"}]}}'
    pages = spark.createDataFrame([(1, "c", 1, day + dt.timedelta(days=1), 200, body), (2, "c", 2, day + dt.timedelta(days=9), 500, body)],
                                  "page_id long, crawl_id string, page int, fetched_at timestamp, http_status int, body string")
    got = [tuple(r) for r in playcount_growth(catalogue, pages).collect()]
    assert got == [("s", "a", 4, day, 20.0, day + dt.timedelta(days=1), 50.0, 30.0)]
    assert monitoring_jobs.playcount_growth(spark, small_dir).count() > 0


def test_csv_fields_come_back_exactly(spark, tmp_path):
    rows = [(1, ' a, "b"\n', "x\r\ny", None, " 12 ", "rock, ,pop,rock", None), (2, "é\\", '"', "\ttab ", "inf", None, "s"), (1, "\\\"", "a\nb", "''", "n/a", "", "q")]
    df = spark.createDataFrame(rows, "track_id long, name string, artist string, album string, playcount string, tags string, similar_tracks string")
    df.repartition(2).write.options(**CSV_FORMAT).csv(str(tmp_path / "files"))
    got = sorted((tuple(r) for r in read_catalogue_csv(spark, str(tmp_path / "files")).collect()), key=repr)
    assert got == sorted([(1, ' a, "b"\n', "x\r\ny", None, 12.0, ["rock", "pop", "rock"], []), (2, "é\\", '"', "\ttab ", None, [], ["s"]),
                          (1, "\\\"", "a\nb", "''", None, [], ["q"])], key=repr)
