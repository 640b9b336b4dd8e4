"""Alert rules over monitoring gauges (metric_points) and traffic snapshots.

Ordered logic (runs of points, holds between snapshots) is computed without
a window over a whole series: windows run per series and UTC day, and the
few per-day summaries carry the state across day boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Alert rules (metric, comparison, threshold, seconds the condition must hold).
SUSTAINED_RULES = (
    ("data_drift", ">", 0.1, 300),
    ("prediction_drift", ">", 0.1, 300),
    ("schema_drift", ">=", 1.0, 300),
    ("cpu_utilization", ">", 0.8, 300),
    ("memory_utilization", ">", 0.8, 300),
    ("gpu_utilization", ">", 0.8, 300),
    ("prediction_latency_ms", ">", 1000.0, 60),
    ("traffic_split", "<", 100.0, 300),
    ("retraining_jobs", ">", 0.0, 60),
)


def unique_points(points: DataFrame) -> DataFrame:
    """Exact repeated rows once, null values dropped."""
    return points.dropDuplicates().where(F.col("value").isNotNull())


def accuracy_floor_alert(points: DataFrame, floor: float = 0.85) -> DataFrame:
    acc = unique_points(points).where(F.col("metric") == "accuracy")
    w = F.window("ts", "300 seconds")
    agg = acc.groupBy("model", w.alias("w")).agg(F.avg("value").alias("mean_accuracy"),
                                                 F.count("*").alias("points"))
    return agg.where(F.col("mean_accuracy") < floor).select(
        "model", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "mean_accuracy", "points")


def accuracy_drop_alert(points: DataFrame, drop: float = 0.05) -> DataFrame:
    acc = unique_points(points).where(F.col("metric") == "accuracy")
    agg = acc.groupBy("model", F.window("ts", "86400 seconds").start.alias("window_start")).agg(
        F.min_by("value", F.struct("ts", (-F.col("value")).alias("nv"))).alias("first_value"),
        F.max_by("value", F.struct("ts", "value")).alias("last_value"))
    return (agg.withColumn("change", F.col("last_value") - F.col("first_value"))
            .where(F.col("change") < -drop))


def _rule_table(points: DataFrame, rules) -> DataFrame:
    spark = points.sparkSession
    return spark.createDataFrame([(m, op, float(t), int(h)) for m, op, t, h in rules],
                                 "metric string, op string, threshold double, held_s long")


def sustained_alerts(points: DataFrame, rules=SUSTAINED_RULES) -> DataFrame:
    """Maximal runs of points past the threshold that last at least the held time.

    A run's points all have the same number of failing points before them;
    that count is a per-day running count plus the failing points of earlier
    days (from a table with one row per series and day).
    """
    pts = unique_points(points).select("model", "metric", "ts", "value")
    # The rule table has one row per rule.
    pts = pts.join(F.broadcast(_rule_table(points, rules)), "metric")
    v, t = F.col("value"), F.col("threshold")
    meets = (F.when(F.col("op") == ">", v > t).when(F.col("op") == ">=", v >= t)
             .when(F.col("op") == "<", v < t).otherwise(v <= t))
    pts = pts.withColumns({"ok": meets, "day": F.to_date("ts")})
    series = ["model", "metric"]
    order = [F.col("ts"), F.col("value")]
    w_day = Window.partitionBy(*series, "day").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    pts = pts.withColumn("fails_in_day_before",
                         F.coalesce(F.sum((~F.col("ok")).cast("long")).over(w_day), F.lit(0)))
    days = pts.groupBy(*series, "day").agg(F.sum((~F.col("ok")).cast("long")).alias("fails"))
    w_off = Window.partitionBy(*series).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("offset", F.coalesce(F.sum("fails").over(w_off), F.lit(0)))
    pts = (pts.join(days.select(*series, "day", "offset"), [*series, "day"])
           .withColumn("k", F.col("offset") + F.col("fails_in_day_before")))
    up = F.col("op").isin(">", ">=")
    runs = pts.where("ok").groupBy(*series, "k", "held_s", "op").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("points"),
        F.max("value").alias("vmax"), F.min("value").alias("vmin"))
    enders = pts.where(~F.col("ok")).groupBy(*series, "k").agg(F.min("ts").alias("fail_ts"))
    out = runs.join(enders, [*series, "k"], "left").withColumn(
        "end_ts", F.coalesce("fail_ts", "last_ts"))
    held = F.unix_micros("end_ts") - F.unix_micros("start_ts") >= F.col("held_s") * 1_000_000
    return out.where(held).select(*series, "start_ts", "end_ts", "points",
                                  F.when(up, F.col("vmax")).otherwise(F.col("vmin")).alias("peak"))


def latest_value(metric: str):
    return F.max_by(F.when(F.col("metric") == metric, F.col("value")),
                    F.when(F.col("metric") == metric, F.struct("ts", "value")))


def retrain_decision(points: DataFrame, data_drift: float = 0.1, prediction_drift: float = 0.1,
                     accuracy_drop: float = 0.05) -> DataFrame:
    """Whether to retrain each model: drift past its threshold, or accuracy fallen from one day to the next."""
    pts = unique_points(points).where(F.col("metric").isin("data_drift", "prediction_drift", "accuracy"))
    latest = pts.groupBy("model").agg(
        latest_value("data_drift").alias("data_drift"),
        latest_value("prediction_drift").alias("prediction_drift"),
        F.max(F.when(F.col("metric") == "accuracy", F.col("ts"))).alias("acc_ts"))
    acc = pts.where(F.col("metric") == "accuracy").select("model", "ts", "value").join(
        latest.select("model", "acc_ts"), "model")
    age = F.unix_micros("acc_ts") - F.unix_micros("ts")
    day = 86_400_000_000
    windows = acc.groupBy("model").agg(
        F.avg(F.when((age >= 0) & (age < day), F.col("value"))).alias("recent"),
        F.avg(F.when((age >= day) & (age < 2 * day), F.col("value"))).alias("before"))
    out = latest.join(windows, "model", "left").withColumn(
        "accuracy_drop", F.col("before") - F.col("recent"))
    reasons = F.filter(F.array(
        F.when(F.col("data_drift") > data_drift, F.lit("data_drift")),
        F.when(F.col("prediction_drift") > prediction_drift, F.lit("prediction_drift")),
        F.when(F.col("accuracy_drop") > accuracy_drop, F.lit("accuracy_drop"))), lambda x: x.isNotNull())
    return out.select("model", "data_drift", "prediction_drift", "accuracy_drop",
                      reasons.alias("reasons"), (F.size(reasons) > 0).alias("retrain"))


def metric_hourly_rollup(points: DataFrame) -> DataFrame:
    pts = unique_points(points).withColumn("hour", F.date_trunc("hour", "ts"))
    return pts.groupBy("model", "metric", "hour").agg(
        F.count("*").alias("points"), F.avg("value").alias("mean"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.max_by("value", F.struct("ts", "value")).alias("last"))


def merge_by_key(stored: DataFrame | None, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key is not in ``fresh``, plus every fresh row."""
    if stored is None:
        return fresh
    return stored.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh)


def traffic_split_audit(shares: DataFrame) -> DataFrame:
    per_model = shares.dropDuplicates().groupBy("endpoint", "ts", "model").agg(
        F.sum("percent").alias("percent"))
    totals = per_model.groupBy("endpoint", "ts").agg(F.sum("percent").alias("total"))
    return per_model.join(totals, ["endpoint", "ts"]).withColumn(
        "rollback", F.col("total") != 100)


def traffic_share_by_day(shares: DataFrame) -> DataFrame:
    """Time-weighted percent per endpoint, model and UTC day.

    Each snapshot holds until the endpoint's next snapshot; the next snapshot
    is found within the day, or else as the first snapshot of a later day
    from a table with one row per endpoint and day.
    """
    snaps = shares.dropDuplicates().groupBy("endpoint", "ts", "model").agg(F.sum("percent").alias("percent"))
    times = snaps.select("endpoint", "ts").distinct().withColumn("day", F.to_date("ts"))
    w = Window.partitionBy("endpoint", "day").orderBy("ts")
    times = times.withColumn("next_in_day", F.lead("ts").over(w))
    days = times.groupBy("endpoint", "day").agg(F.min("ts").alias("first_ts"))
    wd = Window.partitionBy("endpoint").orderBy("day")
    days = days.withColumn("next_day_first", F.lead("first_ts").over(wd))
    times = times.join(days.select("endpoint", "day", "next_day_first"), ["endpoint", "day"])
    end_of_day = F.to_timestamp(F.date_add("day", 1))
    until = F.coalesce("next_in_day", "next_day_first", end_of_day)
    holds = times.select("endpoint", "ts", until.alias("until"))
    span_days = F.sequence(F.to_date("ts"), F.to_date(F.col("until") - F.expr("INTERVAL 1 MICROSECOND")))
    pieces = holds.where(F.col("until") > F.col("ts")).select(
        "endpoint", "ts", "until", F.explode(span_days).alias("date"))
    lo = F.greatest(F.col("ts"), F.to_timestamp("date"))
    hi = F.least(F.col("until"), F.to_timestamp(F.date_add("date", 1)))
    pieces = pieces.withColumn("secs", (F.unix_micros(hi) - F.unix_micros(lo)) / 1e6)
    covered = pieces.groupBy("endpoint", "date").agg(F.sum("secs").alias("covered_s"))
    weighted = (pieces.join(snaps, ["endpoint", "ts"])
                .groupBy("endpoint", "model", "date")
                .agg(F.sum(F.col("percent") * F.col("secs")).alias("ps")))
    return weighted.join(covered, ["endpoint", "date"]).select(
        "endpoint", "model", "date", (F.col("ps") / F.col("covered_s")).alias("weighted_percent"),
        "covered_s")
