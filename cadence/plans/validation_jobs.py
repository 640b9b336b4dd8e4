"""Checks of newly ingested catalogue rows against a schema learned from earlier ones."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.lists import parse_list, strip_ws
from cadence.functions.numeric import parse_number
from cadence.operators.clean import LIST_COLUMNS, clean_tracks
from cadence.operators.encoders import infer_schema
from cadence.plans.feature_jobs import INFER_CATALOGUE_SCHEMA_SQL
from cadence.plans.sqlparts import WS, distinct_items, num
from cadence.session import prepare
from cadence.sources.schemas import load_schema, save_schema
from cadence.sources.store import new_version, output_root
from cadence.sources.tables import read_table

log = logging.getLogger(__name__)

FEATURES = ("name", "artist", "album", "playcount", *LIST_COLUMNS)


def catalogue_faults(schema: DataFrame) -> Column:
    """The faults (feature, kind) of a raw catalogue row, each once.

    Value domains hold at most 100 values each, so they are part of the expression and no row moves.
    """
    faults = []

    def fault(feature: str, kind: str, when: Column) -> None:
        faults.append(F.when(when, F.struct(F.lit(feature).alias("feature"), F.lit(kind).alias("kind"))))

    text = F.coalesce(strip_ws("playcount"), F.lit(""))
    fault("playcount", "MISSING_VALUE", text == "")
    fault("playcount", "WRONG_TYPE", (text != "") & parse_number("playcount").isNull())
    for r in schema.collect():
        name = r["feature"]
        if r["required"] and name not in ("playcount", *LIST_COLUMNS):
            fault(name, "MISSING_VALUE", F.col(name).isNull())
        if r["domain"] is not None:
            allowed = F.array(*[F.lit(v) for v in r["domain"]]).cast("array<string>")
            values = parse_list(name) if name in LIST_COLUMNS else F.array_compact(F.array(name))
            fault(name, "OUT_OF_DOMAIN", F.size(F.array_except(values, allowed)) > 0)
    return F.array_compact(F.array(*faults))


def daily_statistics(rows: DataFrame) -> DataFrame:
    """(date, feature, rows, missing, mean, min, max) of raw rows; the last three for playcount and list sizes."""
    measures = {c: F.size(parse_list(c)).cast("double") for c in LIST_COLUMNS} | {"playcount": parse_number("playcount")}
    stacked = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).isNull().alias("gone"), measures.get(c, F.lit(None)).cast("double").alias("x"))
                        for c in FEATURES])
    return rows.select("date", F.explode(stacked).alias("s")).groupBy("date", "s.feature").agg(
        F.count("*").alias("rows"), F.count_if("s.gone").alias("missing"), F.avg("s.x").alias("mean"), F.min("s.x").alias("min"), F.max("s.x").alias("max"))


def validate_catalogue_batches(spark: SparkSession, data_dir: str, days: int = 7, model: str = "catalogue_batches",
                               version: str = "1") -> DataFrame:
    """Anomalies of each day's new rows against a schema inferred from the first ``days`` days.

    The schema is stored and loaded again before any row is checked, and each later day's statistics
    are stored by date.  Equal rows count once, and a row counts once per feature and kind.
    """
    prepare(spark)
    raw = read_table(spark, data_dir, "catalogue").withColumn("date", F.to_date("ingested_at"))
    start = raw.agg(F.min("date")).first()[0] or dt.date.min
    later = F.col("date") >= F.lit(start + dt.timedelta(days=days))
    path = save_schema(spark, infer_schema(clean_tracks(raw.where(~later).drop("date"))), model, version)
    new = raw.where(later).dropDuplicates()
    statistics = new_version(output_root(spark, "catalogue_statistics"))
    daily_statistics(new).repartition("date").write.partitionBy("date").parquet(statistics)
    log.info("validate_catalogue_batches: schema %s, statistics %s", path, statistics)
    found = new.select("date", F.explode(catalogue_faults(load_schema(spark, model, version))).alias("f"))
    return found.groupBy("date", "f.feature", "f.kind").agg(F.count("*").alias("rows"))


VALIDATE_CATALOGUE_BATCHES_SQL = f"""
WITH start AS (SELECT CAST(min(ingested_at) AS DATE) + 7 AS day FROM main.catalogue),
s AS (WITH catalogue AS (SELECT * FROM main.catalogue WHERE CAST(ingested_at AS DATE) < (SELECT day FROM start)),
           inferred AS ({INFER_CATALOGUE_SCHEMA_SQL}) SELECT * FROM inferred),
n AS MATERIALIZED (
  SELECT *, row_number() OVER () AS r FROM (
    SELECT DISTINCT *, CAST(ingested_at AS DATE) AS date FROM main.catalogue WHERE CAST(ingested_at AS DATE) >= (SELECT day FROM start))),
v AS (
  SELECT r, date, 'name' AS feature, [name] AS items FROM n UNION ALL SELECT r, date, 'artist', [artist] FROM n
  UNION ALL SELECT r, date, 'album', [album] FROM n UNION ALL SELECT r, date, 'tags', {distinct_items('tags')} FROM n
  UNION ALL SELECT r, date, 'similar_tracks', {distinct_items('similar_tracks')} FROM n),
f AS (
  SELECT r, date, 'playcount' AS feature, CASE WHEN trim(coalesce(playcount, ''), {WS}) = '' THEN 'MISSING_VALUE' ELSE 'WRONG_TYPE' END AS kind
  FROM n WHERE {num('playcount')} IS NULL
  UNION ALL SELECT r, date, feature, 'MISSING_VALUE' FROM v JOIN s USING (feature)
  WHERE required AND feature IN ('name', 'artist', 'album') AND items[1] IS NULL
  UNION ALL SELECT DISTINCT r, date, feature, 'OUT_OF_DOMAIN' FROM (SELECT r, date, feature, unnest(items) AS item FROM v) JOIN s USING (feature)
  WHERE domain IS NOT NULL AND item IS NOT NULL AND NOT list_contains(domain, item))
SELECT date, feature, kind, count(*) AS rows FROM f GROUP BY ALL
"""
