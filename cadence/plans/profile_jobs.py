"""Weekly profiles of what the deployed models are asked, kept up from stored daily profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.profiles import daily_profiles, weekly_figures
from cadence.operators.serving import unique_requests
from cadence.session import prepare
from cadence.sources.store import latest_version, new_version, output_root
from cadence.sources.tables import read_table


def refresh_profiles(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """Bring the daily profiles stored under ``root`` up to date with ``log`` and return them.

    Only requests that arrived since the last stored arrival date, or on it, are read.  Redelivered
    copies carry the same arrival time, so each request counts once.
    """
    stored = latest_version(spark, root)
    path = new_version(root)
    if stored is None:
        daily_profiles(unique_requests(log)).write.parquet(path)
        return spark.read.parquet(path)
    known = spark.read.parquet(stored)
    last = known.agg(F.max("arrived")).first()[0]
    if last is not None:
        log = log.where(F.col("logged_at") >= F.lit(last).cast("timestamp"))
        known = known.where(F.col("arrived") < F.lit(last))
    known.unionByName(daily_profiles(unique_requests(log))).write.parquet(path)
    return spark.read.parquet(path)


def profile_serving_weeks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """How did the features sent to each model look, week by week?

    One row per model, week (its Monday) and feature: counts, moments, quartiles, distinct and frequent
    values.  ``root`` is the store of daily profiles to go on from; by default a new one is made.
    """
    prepare(spark)
    log = read_table(spark, data_dir, "request_log")
    return weekly_figures(refresh_profiles(spark, log, root or new_version(output_root(spark, "serving_profiles"))))


#: The exact figures; quartiles, distinct and frequent values are compared within their stated error.
PROFILE_SERVING_WEEKS_SQL = """
WITH u AS (SELECT DISTINCT ON (request_id) * FROM request_log),
i AS (SELECT model, CAST(date_trunc('week', ts) AS DATE) AS week,
             CASE WHEN json_valid(request) THEN json_extract(request, '$.instances[0]') END AS j FROM u),
f AS (SELECT model, week, unnest(['playcount', 'num_tags', 'artist']) AS feature,
             unnest([TRY_CAST(j->>'$.playcount' AS DOUBLE),
                     CASE WHEN json_type(j, '$.tags') = 'ARRAY' THEN json_array_length(j, '$.tags') END, NULL]) AS x,
             unnest([NULL, NULL, j->>'$.artist']) AS word FROM i)
SELECT model, week, feature, count(*) AS count, count(*) - count(x) - count(word) AS missing, avg(x) AS mean,
       stddev_pop(x) AS std_dev, min(x) AS min, max(x) AS max, list(x) FILTER (x IS NOT NULL) AS numbers,
       list(word) FILTER (word IS NOT NULL) AS words
FROM f GROUP BY ALL
"""
