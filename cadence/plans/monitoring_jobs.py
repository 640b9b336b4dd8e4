"""Serving-monitor jobs: request log, gauges, traffic, triggers, stored
statistics, tuning trials and chart ingestion.

Jobs that maintain a table write a new version under the session's shared
folder (see ``cadence.sources.store``) and never delete earlier versions.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import alerts as al
from cadence.operators import drift as dr
from cadence.operators import ingest as ig
from cadence.operators import serving as sv
from cadence.operators import snapshots as sn
from cadence.operators.throttle import cooldown_accept
from cadence.session import prepare
from cadence.sources.store import latest_version, new_version, output_root
from cadence.sources.tables import read_table

log = logging.getLogger(__name__)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def _write_version(df: DataFrame, root: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    path = new_version(root)
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def _store_root(spark: SparkSession, name: str, data_dir: str) -> str:
    """Default location of a merged store: one per input folder, so inputs never mix."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_root(spark, f"{name}/{digest}")


def _metrics_sink(spark: SparkSession, gauges: DataFrame, name: str) -> str:
    """Append (model, metric, ts, value) gauge points to the metrics table."""
    path = new_version(output_root(spark, "metrics") + f"/{name}")
    gauges.select("model", "metric", F.col("ts").cast("timestamp"), F.col("value").cast("double")).write.parquet(path)
    return path


# ------------------------------------------------------------------ request log

def ingest_request_log(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One clean row per request; unparseable requests are quarantined.

    The table is written partitioned by model and date as a new version.  Dates
    of the input replace those stored before; other stored dates stay.
    """
    good, bad = sv.clean_requests(_read(spark, data_dir, "request_log"))
    root = out_root or _store_root(spark, "requests", data_dir)
    previous = latest_version(spark, root + "/table")
    if previous:
        stored = spark.read.parquet(previous)
        good = good.unionByName(stored.join(good.select("date").distinct(), "date", "left_anti").select(*good.columns))
    # Rebalance by the partition columns: adaptive execution splits a hot
    # (model, date) into several writers and merges small ones.
    path = _write_version(good.hint("rebalance", "model", "date"), root + "/table", partition_by=["model", "date"])
    qpath = _write_version(bad, root + "/quarantine")
    log.info("ingest_request_log: wrote %s, quarantine %s", path, qpath)
    return spark.read.parquet(path).select(*sv.REQUEST_COLUMNS)


def sample_request_log(spark: SparkSession, data_dir: str, rate: float = 0.1,
                       out_root: str | None = None) -> DataFrame:
    """A deterministic 10% sample by MD5 of request_id, written as JSON by model and date."""
    kept = sv.sample_requests(_read(spark, data_dir, "request_log"), rate)
    root = out_root or output_root(spark, "request_sample")
    _write_version(kept.withColumn("date", F.to_date("ts")), root, fmt="json", partition_by=["model", "date"])
    return kept


SAMPLE_REQUEST_LOG_SQL = """
SELECT DISTINCT * FROM request_log
WHERE ('0x' || substr(md5(CAST(request_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.1
"""


def hourly_serving_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and hour: requests, errors, exact p50/p95 latency, mean top score."""
    return sv.hourly_serving_summary(_read(spark, data_dir, "request_log"))


_REQ_SQL = """
WITH u AS (SELECT DISTINCT * FROM request_log),
r AS (SELECT *, response IS NULL OR try(json(response)) IS NULL OR json_exists(response, '$.error') AS is_error,
        CAST(json_extract(response, '$.predictions[0].score') AS DOUBLE) AS top_score
      FROM u)
"""

HOURLY_SERVING_SUMMARY_SQL = _REQ_SQL + """
SELECT model, date_trunc('hour', ts) AS hour, count(*) AS requests, count(*) FILTER (WHERE is_error) AS errors,
       count(*) FILTER (WHERE is_error) / count(*) AS error_rate,
       quantile_cont(latency_ms, 0.5) AS p50_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
       avg(top_score) FILTER (WHERE NOT is_error) AS mean_top_score
FROM r GROUP BY ALL
"""


def served_recommendation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and day: lists, slots, distinct tracks, diversity and the ten most served."""
    return sv.served_recommendation_diversity(_read(spark, data_dir, "request_log"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and day: rows, rows later than ten minutes, and the worst delay."""
    return sv.late_arrival_report(_read(spark, data_dir, "request_log"))


LATE_ARRIVAL_REPORT_SQL = """
WITH u AS (SELECT DISTINCT * FROM request_log),
d AS (SELECT model, CAST(ts AS DATE) AS date, (epoch_us(logged_at) - epoch_us(ts)) / 1e6 AS d FROM u)
SELECT model, date, count(*) AS rows, count(*) FILTER (WHERE d > 600) AS late_rows, max(d) AS max_delay_s
FROM d GROUP BY ALL
"""


def latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and minute: requests, latency sum and cumulative bucket counts."""
    return sv.latency_stats(_read(spark, data_dir, "request_log"))


LATENCY_STATS_SQL = """
WITH u AS (SELECT DISTINCT * FROM request_log)
SELECT model, time_bucket(INTERVAL 60 SECOND, ts) AS window_start, count(*) AS requests,
       sum(latency_ms) AS latency_sum,
       [count(*) FILTER (WHERE latency_ms <= 5), count(*) FILTER (WHERE latency_ms <= 10), count(*) FILTER (WHERE latency_ms <= 25), count(*) FILTER (WHERE latency_ms <= 50), count(*) FILTER (WHERE latency_ms <= 100), count(*) FILTER (WHERE latency_ms <= 250), count(*) FILTER (WHERE latency_ms <= 500), count(*) FILTER (WHERE latency_ms <= 1000), count(*) FILTER (WHERE latency_ms <= 2500), count(*) FILTER (WHERE latency_ms <= 5000), count(*) FILTER (WHERE latency_ms <= 10000)] AS buckets,
       count(*) FILTER (WHERE latency_ms > 10000) AS over_max
FROM u GROUP BY ALL
"""


def validate_serving_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and day, anomalies of served instances against the serving schema.

    Writes the anomalies table and a schema_drift gauge per model and day.
    """
    anomalies = dr.instance_anomalies(_read(spark, data_dir, "request_log"))
    path = _write_version(anomalies, output_root(spark, "serving_anomalies"))
    written = spark.read.parquet(path)
    days = _read(spark, data_dir, "request_log").select("model", F.to_date("ts").alias("date")).distinct()
    found = written.select("model", "date", F.lit(1.0).alias("value")).distinct()
    gauges = days.join(found, ["model", "date"], "left").fillna(0.0, ["value"]).select(
        "model", F.lit("schema_drift").alias("metric"), F.col("date").cast("timestamp").alias("ts"), "value")
    _metrics_sink(spark, gauges, "schema_drift")
    return written


def train_serving_feature_drift(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Per model and serving day: playcount JS divergence and artist L-infinity drift."""
    from cadence.plans.feature_jobs import cleaned_catalogue
    train = cleaned_catalogue(spark, data_dir).select("artist", "playcount")
    good, _ = sv.clean_requests(_read(spark, data_dir, "request_log"))
    serving = good.select("model", "date", "artist", "playcount").cache()
    out = dr.playcount_js(train, serving).unionByName(dr.artist_linf(train, serving))
    return out.select("model", "date", "feature", "score", (F.col("score") > threshold).alias("drift"))


def prediction_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and day after the first week: KS distance of served scores to that week."""
    requests = _read(spark, data_dir, "request_log")
    return dr.ks_by_day(sv.served_scores(requests), start=requests.agg(F.min("ts")).first()[0])


# ------------------------------------------------------------------ gauges

def accuracy_floor_alert(spark: SparkSession, data_dir: str, floor: float = 0.85) -> DataFrame:
    """Five-minute windows whose mean accuracy is below the floor."""
    return al.accuracy_floor_alert(_read(spark, data_dir, "metric_points"), floor)


_POINTS_SQL = "WITH p AS (SELECT DISTINCT * FROM metric_points WHERE value IS NOT NULL)\n"

ACCURACY_FLOOR_ALERT_SQL = _POINTS_SQL + """
SELECT model, time_bucket(INTERVAL 300 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 300 SECOND, ts) + INTERVAL 300 SECOND AS window_end,
       avg(value) AS mean_accuracy, count(*) AS points
FROM p WHERE metric = 'accuracy' GROUP BY ALL HAVING avg(value) < 0.85
"""


def accuracy_drop_alert(spark: SparkSession, data_dir: str, drop: float = 0.05) -> DataFrame:
    """Daily windows where accuracy fell by more than the allowed change."""
    return al.accuracy_drop_alert(_read(spark, data_dir, "metric_points"), drop)


ACCURACY_DROP_ALERT_SQL = _POINTS_SQL + """
, w AS (SELECT model, time_bucket(INTERVAL 1 DAY, ts) AS window_start,
          arg_min(value, (ts, -value)) AS first_value, arg_max(value, (ts, value)) AS last_value
        FROM p WHERE metric = 'accuracy' GROUP BY ALL)
SELECT *, last_value - first_value AS change FROM w WHERE last_value - first_value < -0.05
"""


def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells where a gauge stays past its alert threshold for the rule's duration."""
    return al.sustained_alerts(_read(spark, data_dir, "metric_points"))


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: latest drift values, the accuracy change of the last day, and the decision."""
    return al.retrain_decision(_read(spark, data_dir, "metric_points"))


def metric_hourly_rollup(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Hourly count, mean, min, max and last value per model and metric, merged into the rollup."""
    fresh = al.metric_hourly_rollup(_read(spark, data_dir, "metric_points"))
    root = store_root or _store_root(spark, "metric_hourly_rollup", data_dir)
    previous = latest_version(spark, root)
    stored = spark.read.parquet(previous) if previous else None
    merged = al.merge_by_key(stored, fresh, ["model", "metric", "hour"])
    path = _write_version(merged, root)
    return spark.read.parquet(path)


METRIC_HOURLY_ROLLUP_SQL = _POINTS_SQL + """
SELECT model, metric, date_trunc('hour', ts) AS hour, count(*) AS points, avg(value) AS mean,
       min(value) AS min, max(value) AS max, arg_max(value, (ts, value)) AS last
FROM p GROUP BY ALL
"""


# ------------------------------------------------------------------ traffic

def measure_online_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and day, the share of judged recommendations that were played, also kept as accuracy gauges."""
    served = sv.served_recommendations(_read(spark, data_dir, "request_log"))
    accuracy = sv.online_accuracy(served, _read(spark, data_dir, "play_outcomes"))
    written = spark.read.parquet(_write_version(accuracy, output_root(spark, "online_accuracy")))
    _metrics_sink(spark, written.where("judged > 0").select(
        "model", F.lit("accuracy").alias("metric"), F.col("date").alias("ts"), F.col("accuracy").alias("value")), "online_accuracy")
    return written


MEASURE_ONLINE_ACCURACY_SQL = """
WITH r AS (SELECT DISTINCT request_id, model, CAST(ts AS DATE) AS date, response FROM request_log
           WHERE json_valid(response) AND NOT json_exists(response, '$.error')),
s AS (SELECT request_id, model, date, unnest(range(1, CAST(json_array_length(response, '$.predictions') AS BIGINT) + 1)) AS rank FROM r),
o AS (SELECT request_id, rank, arg_max(word = 'played', (ts, word = 'played')) AS played
      FROM (SELECT request_id, rank, ts, lower(trim(outcome)) AS word FROM play_outcomes)
      WHERE word IN ('played', 'skipped') GROUP BY ALL)
SELECT model, date, count(*) AS served, count(played) AS judged, count(*) FILTER (WHERE played) AS played,
       count(*) FILTER (WHERE played) / nullif(count(played), 0) AS accuracy
FROM s LEFT JOIN o USING (request_id, rank) GROUP BY model, date
"""


def playcount_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song, its first and latest playcount over the catalogue and all chart fetches, and plays gained per day."""
    return ig.playcount_growth(_read(spark, data_dir, "catalogue"), _read(spark, data_dir, "chart_pages"))


def traffic_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint snapshot and model: the share, the snapshot total and the rollback flag."""
    return al.traffic_split_audit(_read(spark, data_dir, "traffic_shares"))


TRAFFIC_SPLIT_AUDIT_SQL = """
WITH s AS (SELECT endpoint, ts, model, sum(percent) AS percent FROM (SELECT DISTINCT * FROM traffic_shares) GROUP BY ALL)
SELECT endpoint, ts, model, percent, sum(percent) OVER (PARTITION BY endpoint, ts) AS total,
       sum(percent) OVER (PARTITION BY endpoint, ts) <> 100 AS rollback FROM s
"""


def traffic_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint, model and day: the time-weighted traffic percent."""
    return al.traffic_share_by_day(_read(spark, data_dir, "traffic_shares"))


# ------------------------------------------------------------------ triggers

def decode_build_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trigger message with decoded reason and model; undecodable ones quarantined."""
    decoded = ig.decode_build_events(_read(spark, data_dir, "build_events"))
    path = _write_version(decoded, output_root(spark, "build_events"))
    written = spark.read.parquet(path)
    _write_version(written.where(~F.col("valid")), output_root(spark, "build_events_quarantine"))
    return written


def cooldown_throttle(spark: SparkSession, data_dir: str, cooldown_s: int = 300,
                      state_root: str | None = None) -> DataFrame:
    """Accept a trigger message only 300 s or more after the trigger's last accepted one.

    The last accepted time per trigger is stored after each run; a later run
    over newer messages continues from it when ``state_root`` names a stored state.
    """
    events = _read(spark, data_dir, "build_events").dropDuplicates(["event_id"])
    initial = None
    if state_root:
        previous = latest_version(spark, state_root)
        initial = spark.read.parquet(previous) if previous else None
    marked, _ = cooldown_accept(events, "trigger", "published_at", cooldown_s, initial_state=initial)
    text = F.try_to_binary(F.col("data"), F.lit("base64")).cast("string")
    v = F.try_parse_json(F.when(F.is_valid_utf8(text), text))
    reason = F.try_variant_get(v, "$.reason", "string")
    result = (events.select("event_id", "trigger", "published_at", reason.alias("reason"))
              .join(marked, "event_id").select("event_id", "trigger", "published_at", "accepted", "reason"))
    path = _write_version(result, output_root(spark, "cooldown_decisions"))
    written = spark.read.parquet(path)
    state = (written.where("accepted").groupBy("trigger").agg(F.max("published_at").alias("last_accepted")))
    if initial is not None:
        state = initial.unionByName(state).groupBy("trigger").agg(F.max("last_accepted").alias("last_accepted"))
    _write_version(state, state_root or output_root(spark, "cooldown_state"))
    return written


COOLDOWN_THROTTLE_SQL = """
WITH RECURSIVE e AS (
  SELECT event_id, trigger, published_at, data,
         row_number() OVER (PARTITION BY trigger ORDER BY published_at, event_id) AS n
  FROM (SELECT DISTINCT * FROM build_events)),
walk AS (
  SELECT trigger, n, published_at AS last_acc, TRUE AS accepted FROM e WHERE n = 1
  UNION ALL
  SELECT e.trigger, e.n,
         CASE WHEN epoch_us(e.published_at) - epoch_us(w.last_acc) >= 300000000 THEN e.published_at ELSE w.last_acc END,
         epoch_us(e.published_at) - epoch_us(w.last_acc) >= 300000000
  FROM walk w JOIN e ON e.trigger = w.trigger AND e.n = w.n + 1)
SELECT e.event_id, e.trigger, e.published_at, w.accepted,
       json_extract_string(try(json(try(decode(try(from_base64(e.data)))))), '$.reason') AS reason
FROM e JOIN walk w USING (trigger, n)
"""


# ------------------------------------------------------------------ stored statistics

def daily_stats_upsert(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """One snapshot per model, data type and day (newest wins), merged into the store;
    every snapshot is also appended to the history table."""
    snaps = _read(spark, data_dir, "stat_snapshots")
    fresh = sn.daily_snapshots(snaps)
    root = store_root or _store_root(spark, "daily_stats", data_dir)
    previous = latest_version(spark, root + "/daily")
    if previous:
        stored = spark.read.parquet(previous)
        both = stored.unionByName(fresh)
        merged = sn.daily_snapshots(both.drop("day")).select(*fresh.columns)
    else:
        merged = fresh
    path = _write_version(merged, root + "/daily")
    history = f"{root}/history"
    added = snaps
    if latest_version(spark, history):
        added = snaps.join(spark.read.parquet(f"{history}/v=*").select("snapshot_id"), "snapshot_id", "left_anti")
    _write_version(added.select(*snaps.columns), history)
    return spark.read.parquet(path)


DAILY_STATS_UPSERT_SQL = """
SELECT model, data_type, CAST(ts AS DATE) AS day, snapshot_id, ts, schema_version, statistics, anomalies FROM (
  SELECT *, row_number() OVER (PARTITION BY model, data_type, CAST(ts AS DATE) ORDER BY ts DESC, snapshot_id DESC) AS r
  FROM stat_snapshots) WHERE r = 1
"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and data type: the newest snapshot and the highest schema version."""
    return sn.latest_snapshot(_read(spark, data_dir, "stat_snapshots"))


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, features missing, new or retyped between latest train and serving statistics."""
    return sn.schema_diff(_read(spark, data_dir, "stat_snapshots"))


def anomaly_drift_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and feature: summed anomaly severities, the total and the drift flag."""
    return sn.anomaly_drift_score(_read(spark, data_dir, "stat_snapshots"))


def missing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and statistics type: 1 when no usable stored statistics exist; emits the gauge."""
    out = sn.missing_baseline(_read(spark, data_dir, "stat_snapshots"), _read(spark, data_dir, "request_log"))
    path = _write_version(out, output_root(spark, "missing_baseline"))
    written = spark.read.parquet(path)
    gauges = written.select("model", F.concat(F.lit("missing_statistics_"), "data_type").alias("metric"),
                            F.current_timestamp().alias("ts"), F.col("missing").cast("double").alias("value"))
    _metrics_sink(spark, gauges, "missing_statistics")
    return written


# ------------------------------------------------------------------ tuning trials

def best_tuning_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the succeeded trial with the lowest finite validation loss."""
    return sn.best_tuning_trial(_read(spark, data_dir, "tuning_trials"))


BEST_TUNING_TRIAL_SQL = """
SELECT experiment, trial_id, val_loss, val_cosine, hidden_layers, neurons, batch_size, embedding_dim,
       learning_rate, dropout_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY val_loss, started_at, trial_id) AS r
  FROM tuning_trials WHERE status = 'Succeeded' AND isfinite(val_loss)) WHERE r = 1
"""


def tuning_experiment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, trial counts by status and whether the budgets or the goal were reached."""
    return sn.tuning_experiment_status(_read(spark, data_dir, "tuning_trials"))


TUNING_EXPERIMENT_STATUS_SQL = """
SELECT experiment, count(*) AS trials, count(*) FILTER (WHERE status = 'Succeeded') AS succeeded,
       count(*) FILTER (WHERE status IN ('Failed', 'Killed')) AS failed,
       count(*) FILTER (WHERE status = 'Running') AS running,
       count(*) >= 10 AS budget_reached, count(*) FILTER (WHERE status IN ('Failed', 'Killed')) > 3 AS failure_budget_exceeded,
       coalesce(bool_or(status = 'Succeeded' AND isfinite(val_cosine) AND val_cosine >= 0.9), FALSE) AS goal_reached,
       max(val_cosine) FILTER (WHERE status = 'Succeeded' AND isfinite(val_cosine)) AS best_cosine
FROM tuning_trials GROUP BY experiment
"""


# ------------------------------------------------------------------ chart ingestion

def crawl_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl: fetches, pages, retries, usable pages, failures and completeness."""
    return ig.crawl_fetch_report(_read(spark, data_dir, "chart_pages"))


def ingest_chart_catalogue(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Raw catalogue rows from complete chart crawls, enriched with tag and similar lists."""
    tracks, quarantine, dropped = ig.chart_tracks(_read(spark, data_dir, "chart_pages"))
    lookups = ig.latest_lookups(_read(spark, data_dir, "detail_responses"))
    rows = ig.enrich_tracks(tracks, lookups)
    root = out_root or output_root(spark, "chart_catalogue")
    path = _write_version(rows, root + "/table")
    _write_version(quarantine, root + "/quarantine")
    report = _write_version(dropped, root + "/dropped_crawls")
    log.info("ingest_chart_catalogue: %d crawls dropped as incomplete, listed in %s",
             spark.read.parquet(report).count(), report)
    return spark.read.parquet(path)


SUSTAINED_ALERTS_SQL = _POINTS_SQL + """
, r AS (SELECT * FROM (VALUES ('data_drift', '>', 0.1, 300), ('prediction_drift', '>', 0.1, 300),
          ('schema_drift', '>=', 1.0, 300), ('cpu_utilization', '>', 0.8, 300), ('memory_utilization', '>', 0.8, 300),
          ('gpu_utilization', '>', 0.8, 300), ('prediction_latency_ms', '>', 1000.0, 60),
          ('traffic_split', '<', 100.0, 300), ('retraining_jobs', '>', 0.0, 60)) t(metric, op, thr, held)),
q AS (SELECT p.model, p.metric, p.ts, p.value, r.op, r.held,
        CASE r.op WHEN '>' THEN p.value > r.thr WHEN '>=' THEN p.value >= r.thr ELSE p.value < r.thr END AS ok
      FROM p JOIN r USING (metric)),
k AS (SELECT *, sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (PARTITION BY model, metric ORDER BY ts, value
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS kk FROM q),
k2 AS (SELECT *, coalesce(kk, 0) AS g FROM k),
runs AS (SELECT model, metric, g, any_value(op) AS op, any_value(held) AS held, min(ts) AS start_ts, max(ts) AS last_ts,
           count(*) AS points, max(value) AS vmax, min(value) AS vmin FROM k2 WHERE ok GROUP BY ALL),
ends AS (SELECT model, metric, g, min(ts) AS fail_ts FROM k2 WHERE NOT ok GROUP BY ALL)
SELECT runs.model, runs.metric, start_ts, coalesce(fail_ts, last_ts) AS end_ts, points,
       CASE WHEN op IN ('>', '>=') THEN vmax ELSE vmin END AS peak
FROM runs LEFT JOIN ends USING (model, metric, g)
WHERE epoch_us(coalesce(fail_ts, last_ts)) - epoch_us(start_ts) >= held * 1000000
"""

TRAFFIC_SHARE_BY_DAY_SQL = """
WITH s AS (SELECT endpoint, ts, model, sum(percent) AS percent FROM (SELECT DISTINCT * FROM traffic_shares) GROUP BY ALL),
t AS (SELECT DISTINCT endpoint, ts FROM s),
h AS (SELECT endpoint, ts, coalesce(lead(ts) OVER (PARTITION BY endpoint ORDER BY ts),
        CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMPTZ)) AS until FROM t),
d AS (SELECT endpoint, ts, until, unnest(generate_series(CAST(ts AS DATE), CAST(until - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS day FROM h WHERE until > ts),
p AS (SELECT endpoint, ts, CAST(day AS DATE) AS date,
        (epoch_us(least(until, CAST(CAST(day AS DATE) + INTERVAL 1 DAY AS TIMESTAMPTZ))) - epoch_us(greatest(ts, CAST(CAST(day AS DATE) AS TIMESTAMPTZ)))) / 1e6 AS secs FROM d),
c AS (SELECT endpoint, date, sum(secs) AS covered_s FROM p GROUP BY ALL),
w AS (SELECT p.endpoint, s.model, p.date, sum(s.percent * p.secs) AS ps FROM p JOIN s USING (endpoint, ts) GROUP BY ALL)
SELECT w.endpoint, w.model, w.date, ps / covered_s AS weighted_percent, covered_s FROM w JOIN c USING (endpoint, date)
"""

LATEST_SNAPSHOT_SQL = """
WITH l AS (SELECT model, data_type, arg_max(snapshot_id, (ts, snapshot_id)) AS snapshot_id, max(ts) AS ts,
             arg_max(schema_version, (ts, snapshot_id)) AS schema_version, count(*) AS snapshots
           FROM stat_snapshots GROUP BY ALL),
v AS (SELECT DISTINCT model, data_type, schema_version,
        list_transform(string_split(schema_version, '.'), lambda x: TRY_CAST(x AS BIGINT)) AS parts FROM stat_snapshots),
v2 AS (SELECT *, list_reverse(list_filter(list_reverse(parts), lambda x, i:
          len(list_filter(list_reverse(parts)[1:i], lambda y: coalesce(y, -1) <> 0)) > 0)) AS key FROM v),
b AS (SELECT model, data_type, schema_version AS latest_schema_version FROM (
        SELECT *, row_number() OVER (PARTITION BY model, data_type ORDER BY key DESC, length(schema_version), schema_version) AS r FROM v2)
      WHERE r = 1)
SELECT l.model, l.data_type, snapshot_id, ts, schema_version, latest_schema_version, snapshots FROM l JOIN b USING (model, data_type)
"""

_USABLE_SQL = """
u AS (SELECT * FROM stat_snapshots WHERE try(json(statistics)) IS NOT NULL
        AND json_type(try(json(statistics)), '$.features') = 'ARRAY')
"""

SCHEMA_DIFF_SQL = "WITH " + _USABLE_SQL + """
, l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, data_type ORDER BY ts DESC, snapshot_id DESC) AS r FROM u) WHERE r = 1),
f AS (SELECT model, data_type, json_extract_string(f, '$.name') AS feature, json_extract_string(f, '$.type') AS type
      FROM l, unnest(CAST(json_extract(statistics, '$.features') AS JSON[])) t(f)),
tr AS (SELECT model, feature, type AS train_type FROM f WHERE data_type = 'train'),
sv AS (SELECT model, feature, type AS serving_type FROM f WHERE data_type = 'serving'),
both_models AS (SELECT model FROM l GROUP BY model HAVING count(DISTINCT data_type) = 2),
d AS (SELECT coalesce(tr.model, sv.model) AS model, coalesce(tr.feature, sv.feature) AS feature, train_type, serving_type
      FROM tr FULL JOIN sv ON tr.model = sv.model AND tr.feature = sv.feature)
SELECT model, feature, CASE WHEN serving_type IS NULL AND train_type IS NOT NULL THEN 'missing'
         WHEN train_type IS NULL AND serving_type IS NOT NULL THEN 'new' ELSE 'retyped' END AS change,
       train_type, serving_type, TRUE AS schema_drift
FROM d WHERE model IN (SELECT model FROM both_models)
  AND ((serving_type IS NULL) <> (train_type IS NULL) OR train_type IS DISTINCT FROM serving_type)
"""

ANOMALY_DRIFT_SCORE_SQL = """
WITH a AS (SELECT snapshot_id, model, data_type, unnest(CAST(json(anomalies) AS JSON[])) AS x FROM stat_snapshots
           WHERE try(json(anomalies)) IS NOT NULL AND json_type(try(json(anomalies))) = 'ARRAY'),
f AS (SELECT snapshot_id, model, data_type, json_extract_string(x, '$.feature') AS feature,
        CAST(sum(CASE json_extract_string(x, '$.severity') WHEN 'WARNING' THEN 1 WHEN 'ERROR' THEN 2 ELSE 0 END) AS INTEGER) AS feature_score
      FROM a GROUP BY ALL)
SELECT *, CAST(sum(feature_score) OVER (PARTITION BY snapshot_id) AS INTEGER) AS total_score,
       sum(feature_score) OVER (PARTITION BY snapshot_id) > 0.05 AS drift FROM f
"""

MISSING_BASELINE_SQL = "WITH " + _USABLE_SQL + """
, m AS (SELECT model FROM stat_snapshots UNION SELECT model FROM request_log),
t AS (SELECT model, data_type FROM m, (VALUES ('train'), ('serving')) v(data_type)),
x AS (SELECT t.model, t.data_type, CASE WHEN EXISTS (SELECT 1 FROM u WHERE u.model = t.model AND u.data_type = t.data_type)
        THEN 0 ELSE 1 END AS missing FROM t)
SELECT model, data_type, CAST(missing AS INTEGER) AS missing, max(missing) OVER (PARTITION BY model) = 1 AS skip_drift FROM x
"""

DECODE_BUILD_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM build_events),
d AS (SELECT *, try(json(try(decode(try(from_base64(data)))))) AS j FROM e),
v AS (SELECT *, j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_extract_string(j, '$.reason') IS NOT NULL
        AND json_extract_string(j, '$.model') IS NOT NULL AS ok FROM d)
SELECT event_id, message_id, trigger, published_at,
       CASE WHEN ok THEN json_extract_string(j, '$.reason') END AS reason,
       CASE WHEN ok THEN json_extract_string(j, '$.model') END AS model, coalesce(ok, FALSE) AS valid FROM v
"""

CRAWL_FETCH_REPORT_SQL = """
WITH p AS (SELECT *, http_status = 200 AND try(json(body)) IS NOT NULL
             AND json_type(try(json(body)), '$.tracks.track') = 'ARRAY' AS usable,
             TRY_CAST(json_extract_string(try(json(body)), '$.tracks."@attr".totalPages') AS INTEGER) AS tp FROM chart_pages),
pg AS (SELECT crawl_id, page, count(*) AS n, bool_or(usable) AS ok FROM p GROUP BY ALL),
f AS (SELECT crawl_id, count(*) AS fetches, count(*) FILTER (WHERE http_status = 429) AS status_429,
        count(*) FILTER (WHERE http_status = 500) AS status_500,
        count(*) FILTER (WHERE http_status = 200 AND NOT coalesce(usable, FALSE)) AS bad_bodies,
        max(tp) FILTER (WHERE usable) AS total_pages FROM p GROUP BY crawl_id),
g AS (SELECT pg.crawl_id, count(*) AS pages, count(*) FILTER (WHERE n > 1) AS retried_pages,
        count(*) FILTER (WHERE ok) AS usable_pages,
        count(*) FILTER (WHERE ok AND page BETWEEN 1 AND f.total_pages) AS in_range
      FROM pg JOIN f USING (crawl_id) GROUP BY pg.crawl_id)
SELECT crawl_id, fetches, pages, retried_pages, usable_pages, status_429, status_500, bad_bodies, total_pages,
       coalesce(total_pages IS NOT NULL AND in_range = total_pages, FALSE) AS complete
FROM f JOIN g USING (crawl_id)
"""

SERVED_RECOMMENDATION_DIVERSITY_SQL = """
WITH u AS (SELECT DISTINCT * FROM request_log),
r AS (SELECT model, CAST(ts AS DATE) AS date, json_extract_string(response, '$.predictions[*].track') AS tracks
      FROM u WHERE response IS NOT NULL AND try(json(response)) IS NOT NULL AND NOT json_exists(response, '$.error')
        AND json_type(try(json(response)), '$.predictions') = 'ARRAY'),
l AS (SELECT model, date, count(*) AS lists, sum(len(tracks)) AS slots FROM r GROUP BY ALL),
i AS (SELECT model, date, unnest(tracks) AS track FROM r),
c AS (SELECT model, date, track, count(*) AS n FROM i WHERE track IS NOT NULL GROUP BY ALL),
t AS (SELECT model, date, count(*) AS distinct_tracks,
        list(track ORDER BY n DESC, track) FILTER (WHERE rk <= 10) AS top_tracks FROM (
          SELECT *, row_number() OVER (PARTITION BY model, date ORDER BY n DESC, track) AS rk FROM c) GROUP BY ALL)
SELECT l.model, l.date, lists, CAST(slots AS BIGINT) AS slots, coalesce(distinct_tracks, 0) AS distinct_tracks,
       coalesce(distinct_tracks, 0) / slots AS diversity, coalesce(top_tracks, CAST([] AS VARCHAR[])) AS top_tracks
FROM l LEFT JOIN t USING (model, date)
"""

PREDICTION_DRIFT_KS_SQL = """
WITH u AS (SELECT DISTINCT * FROM request_log),
ok AS (SELECT * FROM u WHERE try(json(request)) IS NOT NULL AND json_type(try(json(request)), '$.instances[0]') IS NOT NULL
         AND response IS NOT NULL AND try(json(response)) IS NOT NULL AND NOT json_exists(response, '$.error')),
s AS (SELECT model, ts, unnest(CAST(json_extract(response, '$.predictions[*].score') AS DOUBLE[])) AS v FROM ok),
s2 AS (SELECT * FROM s WHERE v IS NOT NULL),
t0 AS (SELECT min(ts) + INTERVAL 7 DAY AS cut FROM s2),
b AS (SELECT model, v FROM s2, t0 WHERE ts < cut),
d AS (SELECT model, CAST(ts AS DATE) AS date, v FROM s2, t0 WHERE ts >= cut),
nb AS (SELECT model, count(*) AS nb FROM b GROUP BY model),
nd AS (SELECT model, date, count(*) AS nd FROM d GROUP BY ALL),
pts AS (SELECT nd.model, nd.date, b.v FROM nd JOIN b USING (model) UNION SELECT model, date, v FROM d),
f AS (SELECT pts.model, pts.date, pts.v,
        (SELECT count(*) FROM b WHERE b.model = pts.model AND b.v <= pts.v) AS cb,
        (SELECT count(*) FROM d WHERE d.model = pts.model AND d.date = pts.date AND d.v <= pts.v) AS cd
      FROM (SELECT DISTINCT * FROM pts) pts)
SELECT f.model, f.date, nb.nb AS baseline_scores, nd.nd AS day_scores, max(abs(cb / nb.nb - cd / nd.nd)) AS statistic,
       max(abs(cb / nb.nb - cd / nd.nd)) > 0.1 AS drift
FROM f JOIN nb USING (model) JOIN nd USING (model, date) GROUP BY ALL
"""

INGEST_REQUEST_LOG_SQL = """
WITH u AS (SELECT DISTINCT * FROM request_log),
ok AS (SELECT *, json_extract(request, '$.instances[0]') AS i FROM u
       WHERE try(json(request)) IS NOT NULL AND json_type(try(json(request)), '$.instances[0]') IS NOT NULL),
e AS (SELECT *, response IS NULL OR try(json(response)) IS NULL OR json_exists(response, '$.error') AS is_error FROM ok),
t AS (SELECT *, coalesce(list_filter(list_transform(CAST(json_extract(i, '$.tags') AS VARCHAR[]),
         lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), lambda x: x IS NOT NULL AND x <> ''), []) AS tg FROM e)
SELECT request_id, model, ts, CAST(ts AS DATE) AS date, track_id, json_extract_string(i, '$.name') AS name,
       json_extract_string(i, '$.artist') AS artist,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(i, '$.playcount') AS DOUBLE)) THEN TRY_CAST(json_extract_string(i, '$.playcount') AS DOUBLE) END AS playcount,
       tg AS tags, CAST(len(tg) AS INTEGER) AS num_tags,
       CASE WHEN NOT is_error THEN json_extract_string(response, '$.predictions[0].track') END AS top_track,
       CASE WHEN NOT is_error THEN CAST(json_extract(response, '$.predictions[0].score') AS DOUBLE) END AS top_score,
       CASE WHEN NOT is_error THEN CAST(json_array_length(json_extract(response, '$.predictions')) AS INTEGER) END AS n_predictions,
       is_error, latency_ms
FROM t
"""


RETRAIN_DECISION_SQL = _POINTS_SQL + """
, l AS (SELECT model,
          arg_max(value, (ts, value)) FILTER (WHERE metric = 'data_drift') AS data_drift,
          arg_max(value, (ts, value)) FILTER (WHERE metric = 'prediction_drift') AS prediction_drift,
          max(ts) FILTER (WHERE metric = 'accuracy') AS acc_ts FROM p
   WHERE metric IN ('data_drift', 'prediction_drift', 'accuracy') GROUP BY model),
a AS (SELECT l.model,
        avg(p.value) FILTER (WHERE epoch_us(l.acc_ts) - epoch_us(p.ts) >= 0 AND epoch_us(l.acc_ts) - epoch_us(p.ts) < 86400000000) AS recent,
        avg(p.value) FILTER (WHERE epoch_us(l.acc_ts) - epoch_us(p.ts) >= 86400000000 AND epoch_us(l.acc_ts) - epoch_us(p.ts) < 172800000000) AS before
      FROM l LEFT JOIN p ON p.model = l.model AND p.metric = 'accuracy' GROUP BY l.model),
x AS (SELECT l.model, data_drift, prediction_drift, before - recent AS accuracy_drop FROM l JOIN a USING (model))
SELECT model, data_drift, prediction_drift, accuracy_drop,
       list_filter([CASE WHEN data_drift > 0.1 THEN 'data_drift' END, CASE WHEN prediction_drift > 0.1 THEN 'prediction_drift' END,
                    CASE WHEN accuracy_drop > 0.05 THEN 'accuracy_drop' END], lambda r: r IS NOT NULL) AS reasons,
       len(list_filter([CASE WHEN data_drift > 0.1 THEN 'data_drift' END, CASE WHEN prediction_drift > 0.1 THEN 'prediction_drift' END,
                    CASE WHEN accuracy_drop > 0.05 THEN 'accuracy_drop' END], lambda r: r IS NOT NULL)) > 0 AS retrain
FROM x
"""

INGEST_CHART_CATALOGUE_SQL = """
WITH p AS (SELECT *, http_status = 200 AND try(json(body)) IS NOT NULL
             AND json_type(try(json(body)), '$.tracks.track') = 'ARRAY' AS usable,
             TRY_CAST(json_extract_string(try(json(body)), '$.tracks."@attr".totalPages') AS INTEGER) AS tp FROM chart_pages),
tot AS (SELECT crawl_id, max(tp) FILTER (WHERE usable) AS total_pages FROM p GROUP BY crawl_id),
okp AS (SELECT crawl_id, count(DISTINCT page) FILTER (WHERE usable) AS n_ok FROM p JOIN tot USING (crawl_id)
        WHERE page BETWEEN 1 AND total_pages GROUP BY crawl_id),
complete AS (SELECT crawl_id FROM tot JOIN okp USING (crawl_id) WHERE n_ok = total_pages),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, page ORDER BY fetched_at DESC, page_id DESC) AS r
      FROM p WHERE usable) WHERE r = 1 AND crawl_id IN (SELECT crawl_id FROM complete)),
t AS (SELECT crawl_id, unnest(CAST(json_extract(body, '$.tracks.track') AS JSON[])) AS x FROM k),
rows AS (SELECT crawl_id, TRY_CAST(json_extract_string(x, '$."@attr".rank') AS BIGINT) AS rank,
           json_extract_string(x, '$.name') AS name, json_extract_string(x, '$.artist.name') AS artist,
           json_extract_string(x, '$.album.title') AS album, json_extract_string(x, '$.playcount') AS playcount FROM t),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist, track, method ORDER BY fetched_at DESC, call_id DESC) AS r
      FROM detail_responses) WHERE r = 1),
cb AS (SELECT artist, track, method, http_status <> 200 OR body IS NULL OR try(json(body)) IS NULL OR json_exists(try(json(body)), '$.error') AS bad,
         CASE WHEN method = 'track.gettoptags' THEN CAST(json_extract_string(try(json(body)), '$.toptags.tag[*].name') AS VARCHAR[])
              ELSE CAST(json_extract_string(try(json(body)), '$.similartracks.track[*].name') AS VARCHAR[]) END AS items FROM c),
lk AS (SELECT artist, track AS name, bool_or(bad) AS any_bad,
         any_value(items) FILTER (WHERE method = 'track.gettoptags') AS tags,
         any_value(items) FILTER (WHERE method = 'track.getsimilar') AS sims FROM cb GROUP BY ALL)
SELECT crawl_id, rank, rows.name, rows.artist, album, playcount,
       CASE WHEN coalesce(any_bad, FALSE) THEN CAST([] AS VARCHAR[]) ELSE coalesce(tags, CAST([] AS VARCHAR[])) END AS tags,
       CASE WHEN coalesce(any_bad, FALSE) THEN CAST([] AS VARCHAR[]) ELSE coalesce(sims, CAST([] AS VARCHAR[])) END AS similar_tracks
FROM rows LEFT JOIN lk ON lk.artist = rows.artist AND lk.name = rows.name
"""

VALIDATE_SERVING_REQUESTS_SQL = """
WITH u AS (SELECT DISTINCT * FROM request_log),
ok AS (SELECT model, CAST(ts AS DATE) AS date, json_extract(request, '$.instances[0]') AS i FROM u
       WHERE try(json(request)) IS NOT NULL AND json_type(try(json(request)), '$.instances[0]') = 'OBJECT'),
k AS (SELECT model, date, i, json_keys(i) AS keys FROM ok),
a AS (
  SELECT model, date, f AS feature, 'MISSING_COLUMN' AS kind FROM k, unnest(['track_id', 'name', 'artist', 'playcount']) t(f)
    WHERE NOT list_contains(keys, f)
  UNION ALL SELECT model, date, f, 'MISSING_VALUE' FROM k, unnest(['track_id', 'name', 'artist', 'playcount']) t(f)
    WHERE list_contains(keys, f) AND json_type(i, '$.' || f) = 'NULL'
  UNION ALL SELECT model, date, 'track_id', 'WRONG_TYPE' FROM k
    WHERE list_contains(keys, 'track_id') AND json_type(i, '$.track_id') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
  UNION ALL SELECT model, date, f, 'WRONG_TYPE' FROM k, unnest(['name', 'artist']) t(f)
    WHERE list_contains(keys, f) AND json_type(i, '$.' || f) NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT model, date, 'playcount', 'WRONG_TYPE' FROM k
    WHERE list_contains(keys, 'playcount') AND json_type(i, '$.playcount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT model, date, 'tags', 'WRONG_TYPE' FROM k
    WHERE list_contains(keys, 'tags') AND json_type(i, '$.tags') <> 'NULL' AND (json_type(i, '$.tags') <> 'ARRAY'
      OR len(list_filter(CAST(json_extract(i, '$.tags') AS JSON[]), lambda x: json_type(x) <> 'VARCHAR')) > 0)
  UNION ALL SELECT model, date, f, 'NEW_COLUMN' FROM k, unnest(keys) t(f)
    WHERE f NOT IN ('track_id', 'name', 'artist', 'playcount', 'tags'))
SELECT model, date, feature, kind, count(*) AS instances,
       CASE WHEN kind IN ('MISSING_COLUMN', 'WRONG_TYPE') THEN 'ERROR' ELSE 'WARNING' END AS severity
FROM a GROUP BY ALL
"""


def _train_serving_drift_sql() -> str:
    from cadence.plans.feature_jobs import CLEAN_CATALOGUE_SQL
    return f"""
WITH tr AS (SELECT artist, playcount FROM ({CLEAN_CATALOGUE_SQL})),
u AS (SELECT DISTINCT * FROM request_log),
ok AS (SELECT model, CAST(ts AS DATE) AS date, json_extract(request, '$.instances[0]') AS i FROM u
       WHERE try(json(request)) IS NOT NULL AND json_type(try(json(request)), '$.instances[0]') IS NOT NULL),
sv AS (SELECT model, date, json_extract_string(i, '$.artist') AS artist,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(i, '$.playcount') AS DOUBLE))
              THEN TRY_CAST(json_extract_string(i, '$.playcount') AS DOUBLE) END AS playcount FROM ok),
svp AS (SELECT * FROM sv WHERE playcount IS NOT NULL),
ts AS (SELECT min(playcount) AS tmin, max(playcount) AS tmax, count(*) AS tn FROM tr WHERE playcount IS NOT NULL),
d AS (SELECT model, date, least(min(playcount), any_value(tmin)) AS lo, greatest(max(playcount), any_value(tmax)) AS hi,
        count(*) AS sn FROM svp, ts GROUP BY ALL),
e AS (SELECT model, date, sn, list_transform(range(1, 10), lambda i: lo + i * (hi - lo) / 10) AS inner FROM d),
tb0 AS (SELECT e.model, e.date, len(list_filter(e.inner, lambda x: tr.playcount >= x)) AS bin
        FROM e, tr WHERE tr.playcount IS NOT NULL),
tb AS (SELECT model, date, bin, count(*) AS c FROM tb0 GROUP BY model, date, bin),
sb0 AS (SELECT e.model, e.date, e.sn, len(list_filter(e.inner, lambda x: svp.playcount >= x)) AS bin
        FROM e JOIN svp USING (model, date)),
sb AS (SELECT model, date, bin, count(*) AS c, any_value(sn) AS sn FROM sb0 GROUP BY model, date, bin),
g AS (SELECT model, date, b AS bin FROM e, range(10) r(b)),
h AS (SELECT g.model, g.date, coalesce(tb.c, 0) / (SELECT tn FROM ts) AS p, coalesce(sb.c / sb.sn, 0) AS q
      FROM g LEFT JOIN tb USING (model, date, bin) LEFT JOIN sb USING (model, date, bin)),
js AS (SELECT model, date, 'playcount' AS feature,
         sum(CASE WHEN p > 0 THEN 0.5 * p * log2(p / ((p + q) / 2)) ELSE 0 END
           + CASE WHEN q > 0 THEN 0.5 * q * log2(q / ((p + q) / 2)) ELSE 0 END) AS score FROM h GROUP BY ALL),
tsh AS (SELECT artist, count(*) / (SELECT count(*) FROM tr) AS s FROM tr GROUP BY artist),
sa0 AS (SELECT model, date, artist, count(*) AS c FROM sv WHERE artist IS NOT NULL GROUP BY model, date, artist),
sa AS (SELECT model, date, artist, c / sum(c) OVER (PARTITION BY model, date) AS s FROM sa0),
days AS (SELECT DISTINCT model, date FROM sa),
diffs AS (SELECT sa.model, sa.date, abs(sa.s - coalesce(tsh.s, 0)) AS d FROM sa LEFT JOIN tsh USING (artist)
          UNION ALL
          SELECT days.model, days.date, tsh.s FROM days CROSS JOIN tsh
          WHERE NOT EXISTS (SELECT 1 FROM sa WHERE sa.model = days.model AND sa.date = days.date AND sa.artist IS NOT DISTINCT FROM tsh.artist)),
li AS (SELECT model, date, 'artist' AS feature, max(d) AS score FROM diffs GROUP BY ALL)
SELECT model, date, feature, score, score > 0.1 AS drift FROM (SELECT * FROM js UNION ALL SELECT * FROM li)
"""


TRAIN_SERVING_FEATURE_DRIFT_SQL = _train_serving_drift_sql()
