"""Composite monitoring jobs built from the operators of the other jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import alerts as al
from cadence.operators import drift as dr
from cadence.operators import encoders as enc
from cadence.operators import serving as sv
from cadence.operators import snapshots as sn
from cadence.operators.throttle import cooldown_accept
from cadence.plans.feature_jobs import cleaned_catalogue
from cadence.plans.validation_jobs import catalogue_faults
from cadence.session import prepare
from cadence.sources.schemas import load_schema, save_schema
from cadence.sources.store import new_version, output_root
from cadence.sources.tables import read_table

log = logging.getLogger(__name__)

FINDINGS = "scope string, model string, date date, feature string, kind string, score double, flagged boolean"


def validate_train_serving(spark: SparkSession, data_dir: str, model: str = "catalogue",
                           version: str = "1", threshold: float = 0.1) -> DataFrame:
    """Profile training and serving data, store the training schema, and list findings.

    Findings (one table): faults of the raw training rows against the stored
    schema, serving instance anomalies per model and day, feature drift between
    cleaned training tracks and served instances, and schema changes between
    the latest stored train and serving statistics.
    """
    prepare(spark)
    clean = cleaned_catalogue(spark, data_dir)
    path = save_schema(spark, enc.infer_schema(clean), model, version)
    log.info("validate_train_serving: schema stored at %s", path)
    faults = catalogue_faults(load_schema(spark, model, version))
    training = read_table(spark, data_dir, "catalogue").select(F.explode(faults).alias("f")).groupBy("f.feature", "f.kind").agg(
        F.count("*").cast("double").alias("score")).select(
        F.lit("training").alias("scope"), F.lit(model).alias("model"), F.lit(None).cast("date").alias("date"), "feature", "kind", "score",
        F.lit(True).alias("flagged"))
    log_df = read_table(spark, data_dir, "request_log")
    anomalies = dr.instance_anomalies(log_df).select(
        F.lit("serving").alias("scope"), "model", "date", "feature", "kind",
        F.col("instances").cast("double").alias("score"), F.lit(True).alias("flagged"))
    good, _ = sv.clean_requests(log_df)
    serving = good.select("model", "date", "artist", "playcount")
    train = clean.select("artist", "playcount")
    drift = dr.playcount_js(train, serving).unionByName(dr.artist_linf(train, serving))
    drift = drift.select(F.lit("drift").alias("scope"), "model", "date", "feature", F.lit("DRIFT").alias("kind"),
                         "score", (F.col("score") > threshold).alias("flagged"))
    changes = sn.schema_diff(read_table(spark, data_dir, "stat_snapshots")).select(
        F.lit("schema").alias("scope"), "model", F.lit(None).cast("date").alias("date"), "feature",
        F.upper("change").alias("kind"), F.lit(1.0).alias("score"), F.lit(True).alias("flagged"))
    return training.unionByName(anomalies).unionByName(drift).unionByName(changes)


def monitor_and_retrain(spark: SparkSession, data_dir: str, drift_threshold: float = 0.05,
                        prediction_threshold: float = 0.1, cooldown_s: int = 300) -> DataFrame:
    """One monitoring run per model: baselines, data and prediction drift, alerts and the decision.

    Data drift is the summed anomaly severity of the model's latest serving
    snapshot with readable anomalies, 0 if it has none; prediction drift is the KS distance of its latest served day to
    its first week.  Drift checks are skipped when a baseline is missing.  A
    retrain is requested when drift is past its threshold and no trigger was
    accepted within the cooldown before the model's latest gauge.  Gauges are
    appended to the metrics table.
    """
    prepare(spark)
    snaps = read_table(spark, data_dir, "stat_snapshots")
    log_df = read_table(spark, data_dir, "request_log")
    points = read_table(spark, data_dir, "metric_points")
    events = read_table(spark, data_dir, "build_events").dropDuplicates(["event_id"])

    baseline = sn.missing_baseline(snaps, log_df).groupBy("model").agg(F.max("skip_drift").alias("skip_drift"))
    newest = sn.latest_serving(snaps)
    totals = sn.anomaly_drift_score(newest).select("snapshot_id", "total_score").distinct()
    data_drift = newest.join(totals, "snapshot_id", "left").select(
        "model", F.coalesce("total_score", F.lit(0)).cast("double").alias("data_drift"))
    ks = dr.ks_by_day(sv.served_scores(log_df), start=log_df.agg(F.min("ts")).first()[0])
    pred = ks.groupBy("model").agg(F.max_by("statistic", "date").alias("prediction_drift"))
    alerts = al.sustained_alerts(points).groupBy("model").agg(F.count("*").alias("sustained_alerts"))
    last_gauge = points.groupBy("model").agg(F.max("ts").alias("as_of"))

    from cadence.operators.ingest import decode_build_events
    decoded = decode_build_events(events).where("valid").select("event_id", "model")
    marked, _ = cooldown_accept(events, "trigger", "published_at", cooldown_s)
    accepted = (marked.where("accepted").join(events.select("event_id", "published_at"), "event_id")
                .join(decoded, "event_id").groupBy("model").agg(F.max("published_at").alias("last_trigger")))

    models = baseline.select("model").union(last_gauge.select("model")).distinct()
    out = (models.join(baseline, "model", "left").join(data_drift, "model", "left").join(pred, "model", "left")
           .join(alerts, "model", "left").join(last_gauge, "model", "left").join(accepted, "model", "left"))
    skip = F.coalesce("skip_drift", F.lit(True))
    reasons = F.filter(F.array(
        F.when(~skip & (F.col("data_drift") > drift_threshold), F.lit("data_drift")),
        F.when(~skip & (F.col("prediction_drift") > prediction_threshold), F.lit("prediction_drift"))),
        lambda x: x.isNotNull())
    cooling = F.coalesce(F.col("as_of") < F.col("last_trigger") + F.expr(f"INTERVAL {cooldown_s} SECONDS"), F.lit(False))
    result = out.select(
        "model", skip.alias("skip_drift"), "data_drift", "prediction_drift",
        F.coalesce("sustained_alerts", F.lit(0)).alias("sustained_alerts"), "last_trigger",
        reasons.alias("reasons"), ((F.size(reasons) > 0) & ~cooling).alias("retrain"))
    path = new_version(output_root(spark, "monitoring_runs"))
    result.write.parquet(path)
    written = spark.read.parquet(path)
    gauges = written.select("model", F.explode(F.array(
        F.struct(F.lit("data_drift").alias("metric"), F.col("data_drift").alias("value")),
        F.struct(F.lit("prediction_drift").alias("metric"), F.col("prediction_drift").alias("value")),
        F.struct(F.lit("retraining_jobs").alias("metric"), F.col("retrain").cast("double").alias("value")),
    )).alias("g")).select("model", "g.metric", F.current_timestamp().alias("ts"), "g.value").where(
        F.col("value").isNotNull())
    gauges.write.parquet(new_version(output_root(spark, "metrics") + "/monitor"))
    return written
