"""Mergeable daily profiles of served features, and weekly figures made from them.

A profile holds sums, extremes and sketches of one model's requests of one day.  Profiles of a
day, or of several days, merge without reading a request again.  A day's profile has one part for each
date on which its requests arrived, so late requests only add a part.

Sketches keep a bounded number of values: ranks of quantiles are off by under 1 % of the values, distinct
counts by under 5 %, and shares of frequent values by under 0.1 %.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.serving import served_features

KEYS = ["model", "date", "arrived", "feature"]
#: Sizes of the sketches: values kept by level for quantiles, log2 of the registers for distinct counts, and
#: values tracked for the frequent ones.
QUANTILE_SIZE, DISTINCT_SIZE, TRACKED = 1000, 14, 6000
#: Share of the present values from which a value counts as frequent.
FREQUENT = 0.0075


def daily_profiles(requests: DataFrame) -> DataFrame:
    """One profile per model, date of ``ts``, date of arrival and feature of distinct ``requests``."""
    features = served_features(requests, F.to_date("ts").alias("date"), F.to_date("logged_at").alias("arrived"))
    no_word, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    rows = features.select("model", "date", "arrived", F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), x.alias("x"), word.alias("word")) for name, x, word in (
            ("playcount", F.col("playcount"), no_word), ("num_tags", F.col("num_tags"), no_word),
            ("artist", no_number, F.col("artist")))])))
    return rows.groupBy(*KEYS).agg(
        F.count("*").alias("count"), F.count_if(F.col("x").isNull() & F.col("word").isNull()).alias("missing"),
        F.avg("x").alias("mean"), F.var_pop("x").alias("variance"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.kll_sketch_agg_double("x", QUANTILE_SIZE).alias("quantiles"), F.hll_sketch_agg("word", DISTINCT_SIZE).alias("distinct"),
        F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("top"))


def merge_profiles(profiles: DataFrame, *keys: str | Column) -> DataFrame:
    """One profile for all ``profiles`` with equal ``keys``."""
    n = F.col("count") - F.col("missing")
    parts = F.collect_list(F.when(n > 0, F.struct(n.cast("double").alias("n"), "mean", "variance", "quantiles")))
    merged = profiles.groupBy(*keys).agg(
        F.sum("count").alias("count"), F.sum("missing").alias("missing"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.hll_union_agg("distinct").alias("distinct"), F.expr("approx_top_k_combine(top)").alias("top"),
        F.first("quantiles").alias("_any"), parts.alias("parts"))

    def total(value) -> Column:
        return F.aggregate("parts", F.lit(0.0), lambda so_far, p: so_far + value(p))

    present = F.col("count") - F.col("missing")
    merged = merged.withColumn("mean", F.try_divide(total(lambda p: p["n"] * p["mean"]), present))
    spread = total(lambda p: p["n"] * (p["variance"] + (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean"))))
    sketch = F.aggregate(F.slice("parts", 2, F.greatest(F.size("parts"), F.lit(1))), F.get("parts", F.lit(0))["quantiles"],
                         lambda so_far, p: F.kll_sketch_merge_double(so_far, p["quantiles"]))
    return merged.withColumns({"variance": F.try_divide(spread, present), "quantiles": F.coalesce(sketch, "_any")}).drop("parts", "_any")


def weekly_figures(profiles: DataFrame) -> DataFrame:
    """Figures per model, week (its Monday) and feature from daily profiles alone."""
    weeks = merge_profiles(profiles, "model", F.to_date(F.date_trunc("week", "date")).alias("week"), "feature")
    present = F.col("count") - F.col("missing")
    number, word = (F.col("feature") != "artist") & (present > 0), (F.col("feature") == "artist") & (present > 0)
    top = F.expr(f"approx_top_k_estimate(top, {int(1 / FREQUENT) + 1})")
    frequent = F.sort_array(F.transform(F.filter(top, lambda t: t["count"] >= FREQUENT * present), lambda t: t["item"]))
    quantile = {name: F.when(number, F.kll_sketch_get_quantile_double("quantiles", F.lit(q)))
                for name, q in (("p25", 0.25), ("median", 0.5), ("p75", 0.75))}
    return weeks.select(
        "model", "week", "feature", "count", "missing", F.when(number, F.col("mean")).alias("mean"),
        F.when(number, F.sqrt("variance")).alias("std_dev"), "min", *[c.alias(n) for n, c in quantile.items()], "max",
        F.when(word, F.hll_sketch_estimate("distinct")).alias("distinct"), F.when(word, frequent).alias("frequent"))
