"""Physical plan checks: no pair explosions, no row-at-a-time Python, pruned scans."""

import pytest

from cadence.plans import evaluation_jobs, explore_jobs, feature_jobs, monitoring_jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

JOBS = [
    explore_jobs.tag_item_counts, explore_jobs.tag_co_occurrence, explore_jobs.correlation_matrix,
    explore_jobs.playcount_box_by_flag, explore_jobs.playcount_density, explore_jobs.artist_top_items,
    feature_jobs.clean_catalogue, feature_jobs.interaction_features, feature_jobs.tag_tfidf,
    feature_jobs.name_artist_tfidf, feature_jobs.track_label_ids, feature_jobs.knn_impute_playcount,
    evaluation_jobs.recommend_similar_tracks, evaluation_jobs.ndcg, evaluation_jobs.weighted_prf,
    monitoring_jobs.hourly_serving_summary, monitoring_jobs.sustained_alerts, monitoring_jobs.traffic_share_by_day,
    monitoring_jobs.prediction_drift_ks, monitoring_jobs.train_serving_feature_drift,
    monitoring_jobs.cooldown_throttle, monitoring_jobs.ingest_chart_catalogue,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pair_explosion_or_row_udf(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(explore_jobs.top_artists_by_playcount(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        read = line[line.index("ReadSchema"):]
        assert "artist" in read and "playcount" in read
        assert "similar_tracks" not in read and "ingested_at" not in read


def test_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(monitoring_jobs.accuracy_floor_alert(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "accuracy" in scan
