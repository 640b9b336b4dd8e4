"""Catalogue cleaning: parse lists, coerce and impute playcount, backfill
empty lists from the artist's (or the catalogue's) most frequent items, set
presence flags and collapse duplicate rows.

All counting happens on the input rows, before duplicates collapse, so the
result does not depend on row order.  The only values brought to the driver
are the median and the five globally most frequent items of each list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.lists import parse_list
from cadence.functions.numeric import parse_number
from cadence.operators.stats import exact_median

LIST_COLUMNS = ("tags", "similar_tracks")


def parse_catalogue(raw: DataFrame) -> DataFrame:
    """Raw text rows to typed rows: lists deduplicated in first-seen order, numeric playcount."""
    return raw.select(
        "track_id", "name", "artist", "album",
        parse_number("playcount").alias("playcount"),
        *[F.array_distinct(parse_list(c)).alias(c) for c in LIST_COLUMNS],
    )


def item_counts_by_artist(parsed: DataFrame) -> DataFrame:
    """(artist, list_column, item, n): rows of the artist whose list holds the item."""
    stacked = parsed.select(
        "artist",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("list_column"), F.col(c).alias("items")) for c in LIST_COLUMNS
        ])).alias("s"))
    return (stacked.select("artist", "s.list_column", F.explode("s.items").alias("item"))
            .groupBy("artist", "list_column", "item").agg(F.count("*").alias("n")))


def top_items_per_artist(counts: DataFrame, n: int) -> DataFrame:
    """One row per artist: its n most frequent items per list column, best first."""
    w = Window.partitionBy("artist", "list_column").orderBy(F.desc("n"), F.asc("item"))
    ranked = (counts.where(F.col("artist").isNotNull())
              .withColumn("r", F.row_number().over(w)).where(F.col("r") <= n))
    aggs = []
    for c in LIST_COLUMNS:
        picked = F.filter(
            F.array_sort(F.collect_list(F.when(F.col("list_column") == c,
                                               F.struct("r", "item")))),
            lambda s: s.isNotNull())
        aggs.append(F.transform(picked, lambda s: s["item"]).alias(f"top_{c}"))
    return ranked.groupBy("artist").agg(*aggs)


def global_top_items(counts: DataFrame, n: int) -> dict[str, list[str]]:
    """The n most frequent items of each list column over all rows (ties by item)."""
    totals = counts.groupBy("list_column", "item").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("list_column").orderBy(F.desc("n"), F.asc("item"))
    rows = totals.withColumn("r", F.row_number().over(w)).where(F.col("r") <= n).collect()
    out: dict[str, list[str]] = {c: [] for c in LIST_COLUMNS}
    for r in sorted(rows, key=lambda r: (r["list_column"], r["r"])):
        out[r["list_column"]].append(r["item"])
    return out


def clean_tracks(raw: DataFrame, artist_items: int = 3, global_items: int = 5,
                 median: float | None = None) -> DataFrame:
    """The cleaned catalogue, one row per kept track_id.

    Columns: track_id, name, artist, album, playcount (double), tags,
    similar_tracks (arrays), has_tags, has_similar_tracks (0/1 ints).
    """
    parsed = parse_catalogue(raw)
    if median is None:
        median = exact_median(parsed, "playcount")
    counts = item_counts_by_artist(parsed)
    per_artist = top_items_per_artist(counts, artist_items)
    fallback = global_top_items(counts, global_items)

    filled = parsed.join(per_artist, "artist", "left")
    cols = {"playcount": F.coalesce(F.col("playcount"), F.lit(median).cast("double"))}
    for c in LIST_COLUMNS:
        artist_top = F.col(f"top_{c}")
        backfill = F.when(F.size(artist_top) > 0, artist_top).otherwise(
            F.array(*[F.lit(x) for x in fallback[c]]).cast("array<string>"))
        cols[c] = F.when(F.size(c) > 0, F.col(c)).otherwise(backfill)
    filled = filled.withColumns(cols)

    key = ["name", "artist", "album", "playcount",
           F.array_sort("tags").alias("tag_set"), F.array_sort("similar_tracks").alias("sim_set")]
    kept = (filled.groupBy(*key)
            .agg(F.min(F.struct("track_id", "tags", "similar_tracks")).alias("k")))
    return kept.select(
        F.col("k.track_id").alias("track_id"), "name", "artist", "album", "playcount",
        F.col("k.tags").alias("tags"), F.col("k.similar_tracks").alias("similar_tracks"),
        (F.size("k.tags") > 0).cast("int").alias("has_tags"),
        (F.size("k.similar_tracks") > 0).cast("int").alias("has_similar_tracks"),
    )
