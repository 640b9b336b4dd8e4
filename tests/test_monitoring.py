import datetime as dt
import random

import pytest

from cadence.operators.throttle import cooldown_accept
from cadence.plans import monitoring_jobs as jobs
from tests.oracle import assert_same

CASES = [
    ("measure_online_accuracy", jobs.MEASURE_ONLINE_ACCURACY_SQL),
    ("sample_request_log", jobs.SAMPLE_REQUEST_LOG_SQL),
    ("hourly_serving_summary", jobs.HOURLY_SERVING_SUMMARY_SQL),
    ("late_arrival_report", jobs.LATE_ARRIVAL_REPORT_SQL),
    ("latency_stats", jobs.LATENCY_STATS_SQL),
    ("accuracy_floor_alert", jobs.ACCURACY_FLOOR_ALERT_SQL),
    ("accuracy_drop_alert", jobs.ACCURACY_DROP_ALERT_SQL),
    ("metric_hourly_rollup", jobs.METRIC_HOURLY_ROLLUP_SQL),
    ("traffic_split_audit", jobs.TRAFFIC_SPLIT_AUDIT_SQL),
    ("cooldown_throttle", jobs.COOLDOWN_THROTTLE_SQL),
    ("daily_stats_upsert", jobs.DAILY_STATS_UPSERT_SQL),
    ("best_tuning_trial", jobs.BEST_TUNING_TRIAL_SQL),
    ("tuning_experiment_status", jobs.TUNING_EXPERIMENT_STATUS_SQL),
    ("sustained_alerts", jobs.SUSTAINED_ALERTS_SQL),
    ("traffic_share_by_day", jobs.TRAFFIC_SHARE_BY_DAY_SQL),
    ("latest_snapshot", jobs.LATEST_SNAPSHOT_SQL),
    ("schema_diff", jobs.SCHEMA_DIFF_SQL),
    ("anomaly_drift_score", jobs.ANOMALY_DRIFT_SCORE_SQL),
    ("missing_baseline", jobs.MISSING_BASELINE_SQL),
    ("decode_build_events", jobs.DECODE_BUILD_EVENTS_SQL),
    ("crawl_fetch_report", jobs.CRAWL_FETCH_REPORT_SQL),
    ("served_recommendation_diversity", jobs.SERVED_RECOMMENDATION_DIVERSITY_SQL),
    ("prediction_drift_ks", jobs.PREDICTION_DRIFT_KS_SQL),
    ("ingest_request_log", jobs.INGEST_REQUEST_LOG_SQL),
    ("retrain_decision", jobs.RETRAIN_DECISION_SQL),
    ("ingest_chart_catalogue", jobs.INGEST_CHART_CATALOGUE_SQL),
    ("validate_serving_requests", jobs.VALIDATE_SERVING_REQUESTS_SQL),
    ("train_serving_feature_drift", jobs.TRAIN_SERVING_FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def _brute_cooldown(times, gap):
    last, out = None, []
    for t in times:
        ok = last is None or t - last >= gap
        out.append(ok)
        if ok:
            last = t
    return out


def test_cooldown_boundaries(spark):
    base = dt.datetime(2026, 10, 1)
    secs = [0, 100, 299, 300, 599, 600]
    df = spark.createDataFrame([(i, "t", base + dt.timedelta(seconds=s)) for i, s in enumerate(secs)],
                               "event_id long, trigger string, published_at timestamp")
    marked, _ = cooldown_accept(df, "trigger", "published_at", 300)
    got = {r["event_id"]: r["accepted"] for r in marked.collect()}
    assert [got[i] for i in range(len(secs))] == [True, False, False, True, False, True]


def test_cooldown_chunks_match_sequential_scan(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 10, 1)
    rows, times = [], {}
    for i in range(600):
        key = rng.choice(["a", "b", "c"])
        t = rng.randint(0, 20000)
        rows.append((i, key, base + dt.timedelta(seconds=t)))
        times.setdefault(key, []).append((t, i))
    df = spark.createDataFrame(rows, "event_id long, trigger string, published_at timestamp")
    # Small chunks make many hand-overs between chunks.
    marked, state = cooldown_accept(df, "trigger", "published_at", 300, chunk_s=250)
    got = {r["event_id"]: r["accepted"] for r in marked.collect()}
    for key, evs in times.items():
        evs.sort()
        want = _brute_cooldown([t for t, _ in evs], 300)
        assert [got[i] for _, i in evs] == want, key


def test_sustained_spell_ends_at_first_failing_point(spark):
    from cadence.operators.alerts import sustained_alerts
    start = dt.datetime(2026, 10, 1, 23, 58)
    # A spell crossing midnight: 0.9 at 0 s, 120 s, 240 s, then 0.1 at 360 s.
    values = [(0, 0.9), (120, 0.9), (240, 0.9), (360, 0.1), (400, 0.95)]
    rows = [("m", "cpu_utilization", start + dt.timedelta(seconds=t), v, start) for t, v in values]
    df = spark.createDataFrame(rows, "model string, metric string, ts timestamp, value double, ingested_at timestamp")
    got = sustained_alerts(df).collect()
    assert len(got) == 1
    assert got[0]["points"] == 3 and got[0]["end_ts"] == start + dt.timedelta(seconds=360)
    assert got[0]["peak"] == 0.9


def test_cooldown_continues_from_stored_state(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 10, 1)
    events = sorted((rng.randint(0, 40000), i, rng.choice(["a", "b"])) for i in range(400))
    rows = [(i, key, base + dt.timedelta(seconds=t)) for t, i, key in events]
    cut = base + dt.timedelta(seconds=20000)
    df = spark.createDataFrame(rows, "event_id long, trigger string, published_at timestamp")
    first = df.where(df.published_at < cut)
    second = df.where(df.published_at >= cut)
    m1, state = cooldown_accept(first, "trigger", "published_at", 300, chunk_s=3600)
    m2, _ = cooldown_accept(second, "trigger", "published_at", 300, chunk_s=3600, initial_state=state)
    got = {r["event_id"]: r["accepted"] for r in m1.union(m2).collect()}
    for key in ("a", "b"):
        evs = [(t, i) for t, i, k in events if k == key]
        want = _brute_cooldown([t for t, _ in evs], 300)
        assert [got[i] for _, i in evs] == want, key


def test_cooldown_continues_from_a_state_inside_the_day(spark):
    day = dt.datetime(2026, 10, 1)
    times = [day.replace(hour=12, minute=1), day.replace(hour=23, minute=59), day + dt.timedelta(days=1, minutes=1)]
    events = spark.createDataFrame([(i, "t", t) for i, t in enumerate(times)], "event_id long, trigger string, published_at timestamp")
    state = spark.createDataFrame([("t", day.replace(hour=11, minute=58))], "trigger string, last_accepted timestamp")
    marked, _ = cooldown_accept(events, "trigger", "published_at", 300, initial_state=state)
    assert {r["event_id"]: r["accepted"] for r in marked.collect()} == {0: False, 1: True, 2: False}


@pytest.mark.parametrize("seed", range(6))
def test_cooldown_in_two_runs_matches_sequential_scan(spark, seed):
    rng = random.Random(seed)
    base = dt.datetime(2026, 10, 1)
    secs = sorted(rng.sample(range(3 * 86400), 400))
    cut = rng.randint(1, 399)
    frame = lambda part: spark.createDataFrame(
        [(s, "t", base + dt.timedelta(seconds=s)) for s in part], "event_id long, trigger string, published_at timestamp")
    first, state = cooldown_accept(frame(secs[:cut]), "trigger", "published_at", 3000)
    second, _ = cooldown_accept(frame(secs[cut:]), "trigger", "published_at", 3000, initial_state=state)
    got = {r["event_id"]: r["accepted"] for r in first.unionAll(second).collect()}
    assert [got[s] for s in secs] == _brute_cooldown(secs, 3000)


def test_requests_of_other_dates_stay_in_the_table(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/request_log.parquet")
    day = "DATE'2026-10-05'"
    log.where(f"to_date(ts) < {day}").write.parquet(str(tmp_path / "a/request_log.parquet"))
    log.where(f"to_date(ts) >= {day}").write.parquet(str(tmp_path / "b/request_log.parquet"))
    root = str(tmp_path / "out")
    n = jobs.ingest_request_log(spark, small_dir, str(tmp_path / "whole")).count()
    for part in ("a", "b", "b"):
        table = jobs.ingest_request_log(spark, str(tmp_path / part), root)
    assert table.count() == n and table.select("request_id").distinct().count() == n
