"""Sustained alerts and retraining triggers over gauges read as a stream.

The state of the stream is keyed by model, metric and day and holds that day's distinct points, so a
point counts however late it comes and a key never outgrows a day.  Whenever points arrive, a day gives
its segments: runs of points that all meet the alert condition or all fail it.  Segments are few.  Joined
over all days they give the same spells as the batch job, whatever the order of arrival, the split into
batches and the restarts in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cadence.operators.alerts import SUSTAINED_RULES
from cadence.operators.ordering import dense_positions
from cadence.operators.throttle import cooldown_accept
from cadence.session import prepare
from cadence.sources.store import exists, new_version
from cadence.sources.tables import table_path
from cadence.streaming.jobs import _stream, _stream_root
from cadence.streaming.ledger import BatchLedger

MICRO = 1_000_000
DRIFT_METRICS = ("data_drift", "prediction_drift")
MEETS = {">": np.greater, ">=": np.greater_equal, "<": np.less, "<=": np.less_equal}
SEGMENTS = ("model string, metric string, day date, batch_id long, "
            "segments array<struct<ok:boolean,start:long,last:long,points:long,vmax:double,vmin:double>>")


def day_segments(ts: np.ndarray, values: np.ndarray, ok: np.ndarray) -> list[dict]:
    """Runs of equal ``ok`` over points in the order of time, then value."""
    cuts = np.flatnonzero(np.diff(ok)) + 1
    bounds = [0, *cuts.tolist(), len(ts)]
    return [{"ok": bool(ok[a]), "start": int(ts[a]), "last": int(ts[b - 1]), "points": b - a,
             "vmax": float(values[a:b].max()), "vmin": float(values[a:b].min())} for a, b in zip(bounds, bounds[1:], strict=False)]


def _update_day(rules: dict[str, tuple]):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        model, metric, day = key
        known = list(state.get) if state.exists else [[], []]
        points = pd.concat([pd.DataFrame({"t": np.array(known[0], np.int64), "value": np.array(known[1], np.float64)}), *[b[["t", "value"]] for b in batches]])
        points = points.drop_duplicates().sort_values(["t", "value"])
        state.update((points["t"].tolist(), points["value"].tolist()))
        op, threshold = rules[metric]
        values = points["value"].to_numpy()
        yield pd.DataFrame({"model": [model], "metric": [metric], "day": [day],
                            "segments": [day_segments(points["t"].to_numpy(), values, MEETS[op](values, threshold))]})
    return run


def spells(segments: DataFrame, rules=SUSTAINED_RULES) -> DataFrame:
    """The alert spells that the newest segments of all days add up to."""
    newest = segments.groupBy("model", "metric", "day").agg(F.max_by("segments", "batch_id").alias("s"))
    rows = newest.select("model", "metric", "day", F.posexplode("s").alias("place", "s")).select("model", "metric", "day", "place", "s.*")
    series = Window.partitionBy("model", "metric")
    order = series.orderBy("day", "place")
    changed = (F.lag("ok").over(order) != F.col("ok")).cast("int")
    runs = rows.withColumn("run", F.sum(F.coalesce(changed, F.lit(0))).over(order)).groupBy("model", "metric", "run", "ok").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.sum("points").alias("points"), F.max("vmax").alias("vmax"), F.min("vmin").alias("vmin"))
    runs = runs.withColumn("end", F.coalesce(F.lead("start").over(series.orderBy("run")), "last"))
    held = F.create_map(*[F.lit(x) for m, _, _, h in rules for x in (m, h * MICRO)])[F.col("metric")]
    upward = [m for m, op, _, _ in rules if op in (">", ">=")]
    return runs.where(F.col("ok") & (F.col("end") - F.col("start") >= held)).select(
        "model", "metric", F.timestamp_micros("start").alias("start_ts"), F.timestamp_micros("end").alias("end_ts"), "points",
        F.when(F.col("metric").isin(upward), F.col("vmax")).otherwise(F.col("vmin")).alias("peak"))


def run_alert_stream(spark: SparkSession, source: str, root: str, checkpoint: str, rules=SUSTAINED_RULES,
                     files_per_batch: int | None = None) -> DataFrame:
    """Read all gauge points that have come in since the last run; return every spell so far."""
    prepare(spark)
    ledger = BatchLedger(spark, root)
    points = _stream(spark, source, "metric_points", files_per_batch).where(
        F.col("value").isNotNull() & F.col("metric").isin([r[0] for r in rules]))
    keyed = points.select("model", "metric", F.to_date("ts").alias("day"), F.unix_micros("ts").alias("t"), "value").groupBy("model", "metric", "day")
    updates = keyed.applyInPandasWithState(
        _update_day({m: (op, t) for m, op, t, _ in rules}), SEGMENTS.replace("batch_id long, ", ""), "t array<long>, value array<double>",
        "update", GroupStateTimeout.NoTimeout)

    def each(batch: DataFrame, batch_id: int) -> None:
        ledger.write(batch_id, {"segments": batch.withColumn("batch_id", F.lit(batch_id).cast("long"))})

    query = (updates.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spells(ledger.read("segments", SEGMENTS), rules)


TRIGGER = ["model", "metric", "start_ts", "trigger_ts"]


def retraining_triggers(found: DataFrame, held_s: int = 300, cooldown_s: int = 300) -> DataFrame:
    """One trigger per drift spell, accepted if the model's last accepted one is ``cooldown_s`` or more before it."""
    asked = found.select("model", "metric", "start_ts", (F.col("start_ts") + F.make_dt_interval(secs=F.lit(held_s))).alias("trigger_ts"))
    asked = dense_positions(asked, ["trigger_ts", "metric", "model"], "event_id")
    decided, _ = cooldown_accept(asked, "model", "trigger_ts", cooldown_s)
    return asked.join(decided, "event_id").select(*TRIGGER, "accepted")


def run_trigger_stream(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Every retraining trigger so far.  Accepted ones are added to ``root``/requests, each once.

    A point that comes late can change the decision on a trigger; a request once written stays.
    """
    rules = [r for r in SUSTAINED_RULES if r[0] in DRIFT_METRICS]
    found = retraining_triggers(run_alert_stream(spark, source, root, checkpoint, rules, files_per_batch)).checkpoint()
    accepted, requests = found.where("accepted").select(*TRIGGER), f"{root}/requests"
    if exists(spark, requests):
        accepted = accepted.join(spark.read.parquet(requests).select(*TRIGGER), TRIGGER, "left_anti")
    accepted.write.parquet(new_version(requests))
    return found


def trigger_retraining_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retraining triggers of lasting drift, from the whole gauge table read as a stream."""
    source = table_path(data_dir, "metric_points")
    root = _stream_root(spark, "retraining_triggers", source)
    return run_trigger_stream(spark, source, f"{root}/out", f"{root}/checkpoint")


TRIGGER_RETRAINING_SQL = """
WITH RECURSIVE p AS (
  SELECT DISTINCT model, metric, ts, value, value > 0.1 AS ok FROM metric_points
  WHERE value IS NOT NULL AND metric IN ('data_drift', 'prediction_drift')),
k AS (SELECT *, coalesce(sum(CAST(NOT ok AS INTEGER)) OVER (
        PARTITION BY model, metric ORDER BY ts, value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS k FROM p),
s AS (SELECT model, metric, min(ts) FILTER (WHERE ok) AS start_ts, max(ts) AS end_ts FROM k GROUP BY model, metric, k),
t AS (SELECT model, metric, start_ts, start_ts + INTERVAL 300 SECOND AS trigger_ts,
             row_number() OVER (PARTITION BY model ORDER BY start_ts, metric) AS n
      FROM s WHERE epoch_us(end_ts) - epoch_us(start_ts) >= 300000000),
w AS (SELECT *, TRUE AS accepted, trigger_ts AS last FROM t WHERE n = 1
      UNION ALL
      SELECT t.*, epoch_us(t.trigger_ts) - epoch_us(w.last) >= 300000000,
             CASE WHEN epoch_us(t.trigger_ts) - epoch_us(w.last) >= 300000000 THEN t.trigger_ts ELSE w.last END
      FROM w JOIN t ON t.model = w.model AND t.n = w.n + 1)
SELECT model, metric, start_ts, trigger_ts, accepted FROM w
"""
