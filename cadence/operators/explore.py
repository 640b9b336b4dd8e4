"""Exploration of the raw catalogue: frequencies, summaries, quality checks.

Every function takes the raw catalogue as read by ``read_table`` and counts
all rows, repeats included.  Aggregations are partial-then-final, so a hot
artist or tag only costs one row per task before the shuffle.  Top-n results
use ``orderBy(...).limit(n)`` (a per-task top-n then a merge) or a
``row_number`` filter, which Spark turns into a partial group limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.hashing import md5_prefix_u32
from cadence.functions.lists import parse_list, split_items, strip_ws
from cadence.functions.numeric import log1p_nonneg, parse_number
from cadence.operators.stats import exact_quantiles, grouped_quantiles

LIST_COLUMNS = ("tags", "similar_tracks")
CATALOGUE_COLUMNS = ("track_id", "name", "artist", "album", "playcount", "tags",
                     "similar_tracks", "ingested_at")


def _ranked(df: DataFrame, order: list[Column], n: int, partition: list[str] | None = None,
            name: str = "rank") -> DataFrame:
    """Keep the first n rows (per partition) in the given order, numbered from 1."""
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    if partition:
        return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    # Global top-n: limit first (per-task top-n and a merge), then number the n rows.
    return df.orderBy(*order).limit(n).withColumn(name, F.row_number().over(w))


def list_items(raw: DataFrame, dedupe: bool = False) -> DataFrame:
    """(list_column, item, plus carried columns) for every list item of every row."""
    def items(c):
        arr = parse_list(c)
        return F.array_distinct(arr) if dedupe else arr
    stacked = raw.select(
        "*", F.explode(F.array(*[
            F.struct(F.lit(c).alias("list_column"), items(c).alias("items"))
            for c in LIST_COLUMNS])).alias("_s"))
    return stacked.select("*", F.col("_s.list_column").alias("list_column"),
                          F.explode("_s.items").alias("item")).drop("_s")


def item_frequencies(raw: DataFrame) -> DataFrame:
    """(list_column, item, occurrences), every occurrence counted."""
    return (list_items(raw.select(*LIST_COLUMNS)).groupBy("list_column", "item")
            .agg(F.count("*").alias("occurrences")))


def artist_track_counts(raw: DataFrame) -> DataFrame:
    counts = raw.groupBy("artist").agg(F.count("*").alias("tracks"))
    single = counts.agg(F.count_if(F.col("tracks") == 1)).first()[0]
    return counts.withColumn("single_track_artists", F.lit(single).cast("bigint"))


def tag_item_counts(raw: DataFrame) -> DataFrame:
    freq = item_frequencies(raw)
    distinct = freq.groupBy("list_column").agg(F.count("*").alias("distinct_items"))
    # One row per list column: a proven two-row side.
    return freq.join(F.broadcast(distinct), "list_column").select(
        "list_column", "item", "occurrences", "distinct_items")


def vocabulary_sizes(raw: DataFrame) -> DataFrame:
    cols = ("name", "artist", "tags", "similar_tracks")
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), split_items(c).alias("terms")) for c in cols
    ])).alias("s"))
    terms = stacked.select("s.column_name", F.explode("s.terms").alias("term")).distinct()
    return terms.groupBy("column_name").agg(F.count("*").alias("distinct_terms"))


def tag_co_occurrence(raw: DataFrame, n: int = 10) -> DataFrame:
    tags = raw.select(F.array_sort(F.array_distinct(parse_list("tags"))).alias("t"))
    first = tags.select("t", F.posexplode("t").alias("i", "tag_a"))
    pairs = first.select("tag_a", F.explode(F.slice("t", F.col("i") + 2, F.size("t"))).alias("tag_b"))
    counts = pairs.groupBy("tag_a", "tag_b").agg(F.count("*").alias("pair_count"))
    top = _ranked(counts, [F.desc("pair_count"), F.asc("tag_a"), F.asc("tag_b")], n)
    return top.select(F.col("rank").cast("int"), "tag_a", "tag_b", "pair_count")


def playcount_values(raw: DataFrame) -> DataFrame:
    return raw.select(parse_number("playcount").alias("playcount"))


def playcount_describe(spark: SparkSession, raw: DataFrame) -> DataFrame:
    pc = playcount_values(raw)
    s = pc.agg(F.count("playcount").alias("count"), F.avg("playcount").alias("mean"),
               F.stddev_samp("playcount").alias("std"), F.min("playcount").alias("min"),
               F.max("playcount").alias("max"),
               F.count_if(F.col("playcount").isNull()).alias("nulls")).first()
    _, q = exact_quantiles(pc, "playcount", [0.25, 0.5, 0.75])
    std = s["std"] if s["count"] >= 2 else None
    schema = ("count bigint, mean double, std double, min double, q25 double, q50 double, "
              "q75 double, max double, nulls bigint")
    return spark.createDataFrame(
        [(s["count"], s["mean"], std, s["min"], q[0], q[1], q[2], s["max"], s["nulls"])], schema)


def _unpivot_row(df: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias(name_col), F.col(n).alias(value_col)) for n in names
    ])).alias("u")).select("u.*")


def null_counts(raw: DataFrame) -> DataFrame:
    wide = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in CATALOGUE_COLUMNS])
    long = _unpivot_row(wide, list(CATALOGUE_COLUMNS), "column_name", "missing")
    return long.withColumn("has_missing", F.col("missing") > 0)


def extreme_counts(df: DataFrame, table: str, columns: list[str],
                   threshold: float = 1e18) -> DataFrame:
    """Per column: infinite values, and finite values beyond the threshold."""
    aggs = []
    for c in columns:
        x = F.col(c)
        inf = F.abs(x) == F.lit(float("inf"))
        finite = x.isNotNull() & ~F.isnan(x) & ~inf
        aggs.append(F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                             F.count_if(inf).alias("infinite"),
                             F.count_if(finite & (F.abs(x) > threshold)).alias("large")))
    out = df.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("s")).select("s.*")
    return out.withColumn("any_extreme", (F.col("infinite") + F.col("large")) > 0)


def consistency_checks(raw: DataFrame) -> DataFrame:
    pc = parse_number("playcount")
    rules = {
        "negative_playcount": pc < 0,
        "unparsed_playcount": F.col("playcount").isNotNull() & pc.isNull(),
        "tags_text_but_empty": F.col("tags").isNotNull() & (F.size(parse_list("tags")) == 0),
        "similar_text_but_empty": (F.col("similar_tracks").isNotNull()
                                   & (F.size(parse_list("similar_tracks")) == 0)),
        "blank_name": strip_ws("name") == "",
    }
    wide = raw.agg(*[F.count_if(F.coalesce(r, F.lit(False))).alias(k) for k, r in rules.items()])
    return _unpivot_row(wide, list(rules), "rule", "violations")


def duplicate_report(raw: DataFrame) -> DataFrame:
    groups = raw.groupBy(*CATALOGUE_COLUMNS).agg(F.count("*").alias("copies"))
    return groups.where(F.col("copies") > 1).select("track_id", "copies")


def track_measures(raw: DataFrame) -> DataFrame:
    pc = parse_number("playcount")
    return raw.select(
        pc.alias("playcount"), log1p_nonneg(pc).alias("log_playcount"),
        F.size(parse_list("tags")).cast("double").alias("num_tags"),
        F.size(parse_list("similar_tracks")).cast("double").alias("num_similar"))


MEASURES = ("playcount", "log_playcount", "num_tags", "num_similar")


def correlation_matrix(raw: DataFrame) -> DataFrame:
    m = track_measures(raw)
    aggs = []
    for x in MEASURES:
        for y in MEASURES:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
            n = F.count_if(both)
            ok = (n >= 2) & (F.stddev_samp(xs) > 0) & (F.stddev_samp(ys) > 0)
            aggs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                 F.when(ok, F.corr(xs, ys)).alias("correlation"),
                                 n.alias("n")))
    return m.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


def log_playcounts(raw: DataFrame) -> DataFrame:
    return raw.select(log1p_nonneg(parse_number("playcount")).alias("v")).where(
        F.col("v").isNotNull())


def playcount_histogram(spark: SparkSession, raw: DataFrame, bins: int = 30) -> DataFrame:
    v = log_playcounts(raw)
    lo, hi = v.agg(F.min("v"), F.max("v")).first()
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    else:
        b = F.lit(0)
    counts = v.groupBy(b.cast("int").alias("bin")).agg(F.count("*").alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def playcount_density(spark: SparkSession, raw: DataFrame, points: int = 200) -> DataFrame:
    v = log_playcounts(raw)
    s = v.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
              F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "idx int, x double, density double"
    if s["n"] < 2 or not s["s"]:
        return spark.createDataFrame([], schema)
    n, h = s["n"], s["s"] * s["n"] ** (-0.2)
    step = (s["hi"] - s["lo"]) / (points - 1)
    # Kernel sums run on distinct values with their counts; each value meets the
    # fixed grid by a generated index, not by a join.
    distinct = v.groupBy("v").agg(F.count("*").alias("c"))
    grid = distinct.select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("idx"))
    x = F.lit(s["lo"]) + F.col("idx") * F.lit(step)
    k = F.col("c") * F.exp(-F.pow((x - F.col("v")) / F.lit(h), 2) / 2)
    dens = grid.groupBy("idx").agg(F.sum(k).alias("k"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return dens.select(F.col("idx").cast("int"), (F.lit(s["lo"]) + F.col("idx") * F.lit(step)).alias("x"),
                       (F.col("k") * F.lit(norm)).alias("density"))


def playcount_box_by_flag(raw: DataFrame) -> DataFrame:
    base = raw.select(parse_number("playcount").alias("pc"),
                      *[(F.size(parse_list(c)) > 0).cast("int").alias(c) for c in LIST_COLUMNS])
    flags = base.select("pc", F.explode(F.array(
        F.struct(F.lit("has_tags").alias("flag"), F.col("tags").alias("value")),
        F.struct(F.lit("has_similar_tracks").alias("flag"), F.col("similar_tracks").alias("value")),
    )).alias("f")).select("pc", "f.flag", "f.value").where(F.col("pc").isNotNull())
    q = grouped_quantiles(flags, ["flag", "value"], "pc", [0.25, 0.5, 0.75])
    q = q.select("flag", "value", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                 F.col("q2").alias("q3"))
    fences = q.withColumns({"iqr": F.col("q3") - F.col("q1")}).withColumns({
        "lo_fence": F.col("q1") - 1.5 * F.col("iqr"), "hi_fence": F.col("q3") + 1.5 * F.col("iqr")})
    # One row per (flag, value): four rows at most.
    joined = flags.join(F.broadcast(fences), ["flag", "value"])
    whisk = joined.groupBy("flag", "value").agg(
        F.min(F.when(F.col("pc") >= F.col("lo_fence"), F.col("pc"))).alias("lower_whisker"),
        F.max(F.when(F.col("pc") <= F.col("hi_fence"), F.col("pc"))).alias("upper_whisker"),
        F.count_if((F.col("pc") < F.col("lo_fence")) | (F.col("pc") > F.col("hi_fence"))).alias("outliers"))
    return fences.join(whisk, ["flag", "value"]).select(
        "flag", F.col("value").cast("int"), "n", "q1", "median", "q3", "lower_whisker",
        "upper_whisker", "outliers")


def playcount_outliers(raw: DataFrame) -> DataFrame:
    rows = raw.select("track_id", "name", parse_number("playcount").alias("playcount"))
    _, (q1, q3) = exact_quantiles(rows, "playcount", [0.25, 0.75])
    if q1 is None:
        return rows.where(F.lit(False))
    iqr = q3 - q1
    return rows.where((F.col("playcount") < q1 - 1.5 * iqr) | (F.col("playcount") > q3 + 1.5 * iqr))


def tag_mean_playcount(raw: DataFrame, n: int = 20) -> DataFrame:
    items = list_items(raw.select("playcount", *LIST_COLUMNS)).where(F.col("list_column") == "tags")
    freq = items.groupBy("item").agg(F.count("*").alias("frequency"))
    top = [r["item"] for r in freq.orderBy(F.desc("frequency"), F.asc("item")).limit(n).collect()]
    rows = raw.select(parse_number("playcount").alias("pc"),
                      F.array_distinct(parse_list("tags")).alias("t"))
    hits = rows.select("pc", F.explode(F.array_intersect(
        "t", F.array(*[F.lit(x) for x in top]).cast("array<string>"))).alias("tag"))
    means = hits.groupBy("tag").agg(F.avg("pc").alias("mean_playcount"))
    chosen = freq.where(F.col("item").isin(top)).select(F.col("item").alias("tag"), "frequency")
    out = chosen.join(means, "tag", "left")
    w = Window.orderBy(F.desc_nulls_last("mean_playcount"), F.asc("tag"))
    return out.select(F.row_number().over(w).cast("int").alias("rank"), "tag", "frequency",
                      "mean_playcount")


def tag_track_rank_zip(raw: DataFrame, n: int = 20) -> DataFrame:
    freq = item_frequencies(raw)
    ranked = _ranked(freq, [F.desc("occurrences"), F.asc("item")], n, ["list_column"])
    tags = ranked.where(F.col("list_column") == "tags").select(
        "rank", F.col("item").alias("tag"), F.col("occurrences").alias("tag_count"))
    tracks = ranked.where(F.col("list_column") == "similar_tracks").select(
        "rank", F.col("item").alias("track"), F.col("occurrences").alias("track_count"))
    return tags.join(tracks, "rank", "full").select(
        F.col("rank").cast("int"), "tag", "tag_count", "track", "track_count")


def top_artists_by_playcount(raw: DataFrame, n: int = 20) -> DataFrame:
    per = (raw.select("artist", parse_number("playcount").alias("pc"))
           .groupBy("artist").agg(F.avg("pc").alias("mean_playcount"),
                                  F.count("pc").alias("tracks"))
           .where(F.col("tracks") > 0))
    top = _ranked(per, [F.desc("mean_playcount"), F.asc("artist")], n)
    return top.select(F.col("rank").cast("int"), "artist", "mean_playcount", "tracks")


def sample_tracks(raw: DataFrame, n: int = 5) -> DataFrame:
    ids = raw.groupBy("track_id").agg(F.first("name").alias("name"),
                                      F.first("artist").alias("artist"))
    return (ids.withColumn("h", md5_prefix_u32("track_id"))
            .orderBy("h", "track_id").limit(n).select("track_id", "name", "artist"))


def global_top_items(raw: DataFrame, n: int = 10) -> DataFrame:
    ranked = _ranked(item_frequencies(raw), [F.desc("occurrences"), F.asc("item")], n,
                     ["list_column"])
    return ranked.select("list_column", F.col("rank").cast("int"), "item", "occurrences")


def artist_top_items(raw: DataFrame, n: int = 3) -> DataFrame:
    counts = (list_items(raw.select("artist", *LIST_COLUMNS))
              .groupBy("artist", "list_column", "item").agg(F.count("*").alias("occurrences")))
    ranked = _ranked(counts, [F.desc("occurrences"), F.asc("item")], n, ["artist", "list_column"])
    return ranked.select("artist", "list_column", F.col("rank").cast("int"), "item", "occurrences")


def drop_incomplete_rows(raw: DataFrame) -> DataFrame:
    return raw.na.drop("any", subset=list(CATALOGUE_COLUMNS))


def catalogue_profile(raw: DataFrame, top_n: int = 10) -> DataFrame:
    pc = parse_number("playcount")
    numeric = raw.agg(
        F.count(pc).alias("count"), F.count_if(pc.isNull()).alias("missing"),
        F.avg(pc).alias("mean"), F.stddev_pop(pc).alias("std_dev"),
        F.count_if(pc == 0).alias("zeros"), F.min(pc).alias("min"), F.max(pc).alias("max"))
    median = exact_quantiles(raw.select(pc.alias("pc")), "pc", [0.5])[1][0]
    numeric = numeric.select(
        F.lit("playcount").alias("feature"), "count", "missing", "mean", "std_dev", "zeros", "min",
        F.lit(median).cast("double").alias("median"), "max",
        F.lit(None).cast("bigint").alias("distinct"), F.lit(None).cast("double").alias("mean_length"),
        F.lit(None).cast("array<string>").alias("top_values"))
    text_cols = ("name", "artist", "album")
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in text_cols
    ])).alias("s")).select("s.*")
    values = stacked.groupBy("feature", "value").agg(F.count("*").alias("c"))
    summary = values.groupBy("feature").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("c")).otherwise(0)).cast("bigint").alias("count"),
        F.sum(F.when(F.col("value").isNull(), F.col("c")).otherwise(0)).cast("bigint").alias("missing"),
        F.count("value").alias("distinct"),
        (F.sum(F.char_length("value") * F.col("c")) / F.sum(F.when(F.col("value").isNotNull(), F.col("c")))).alias("mean_length"))
    top = _ranked(values.where(F.col("value").isNotNull()), [F.desc("c"), F.asc("value")], top_n,
                  ["feature"], "r")
    tops = top.groupBy("feature").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "value"))), lambda s: s["value"])
        .alias("top_values"))
    text = summary.join(tops, "feature", "left").select(
        "feature", "count", "missing", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("mean", "double"), ("std_dev", "double"), ("zeros", "bigint"), ("min", "double"),
            ("median", "double"), ("max", "double")]],
        "distinct", "mean_length", "top_values")
    return numeric.unionByName(text)
