"""Ingestion of chart pages, per-track lookups and retraining trigger messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.numeric import parse_number
from cadence.functions.payloads import CHART_PAGE, SIMILAR, TOP_TAGS, has_key, is_json


def parse_pages(pages: DataFrame) -> DataFrame:
    """Chart fetches with ``usable`` (status 200 and a tracks.track list) and a ``reason``."""
    body = F.from_json("body", CHART_PAGE)
    parsed = pages.withColumn("_b", body).withColumn(
        "usable", (F.col("http_status") == 200) & is_json("body") & F.col("_b.tracks.track").isNotNull())
    reason = (F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
              .when(F.col("body").isNull(), "null_body")
              .when(~is_json("body"), "unparseable_body")
              .when(F.col("_b.tracks.track").isNull(), "no_track_list"))
    return parsed.withColumns({
        "reason": F.when(~F.col("usable"), reason),
        "total_pages": F.col("_b.tracks.`@attr`.totalPages").try_cast("int")})


def crawl_fetch_report(pages: DataFrame) -> DataFrame:
    p = parse_pages(pages)
    per_page = p.groupBy("crawl_id", "page").agg(F.count("*").alias("n"), F.bool_or("usable").alias("ok"))
    pages_agg = per_page.groupBy("crawl_id").agg(
        F.count("*").alias("pages"), F.count_if(F.col("n") > 1).alias("retried_pages"),
        F.count_if("ok").alias("usable_pages"))
    fetch_agg = p.groupBy("crawl_id").agg(
        F.count("*").alias("fetches"), F.count_if(F.col("http_status") == 429).alias("status_429"),
        F.count_if(F.col("http_status") == 500).alias("status_500"),
        F.count_if((F.col("http_status") == 200) & ~F.col("usable")).alias("bad_bodies"),
        F.max(F.when(F.col("usable"), F.col("total_pages"))).alias("total_pages"))
    usable_in_range = per_page.join(fetch_agg.select("crawl_id", "total_pages"), "crawl_id").groupBy("crawl_id").agg(
        F.count_if(F.col("ok") & (F.col("page") >= 1) & (F.col("page") <= F.col("total_pages"))).alias("in_range"))
    out = fetch_agg.join(pages_agg, "crawl_id").join(usable_in_range, "crawl_id")
    complete = F.coalesce(F.col("total_pages").isNotNull() & (F.col("in_range") == F.col("total_pages")),
                          F.lit(False))
    return out.select("crawl_id", "fetches", "pages", "retried_pages", "usable_pages", "status_429",
                      "status_500", "bad_bodies", "total_pages", complete.alias("complete"))


def chart_tracks(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(tracks, quarantine, dropped crawls) from chart fetches.

    The latest usable fetch of each (crawl, page) is kept; a crawl missing a
    usable page 1..totalPages yields no rows.
    """
    p = parse_pages(pages)
    quarantine = p.where(~F.col("usable")).select("page_id", "crawl_id", "page", "fetched_at",
                                                   "http_status", "reason")
    w = Window.partitionBy("crawl_id", "page").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    kept = p.where("usable").withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    report = crawl_fetch_report(pages)
    complete = report.where("complete").select("crawl_id")
    dropped = report.where(~F.col("complete")).select("crawl_id", "total_pages", "usable_pages")
    rows = (kept.join(complete, "crawl_id")
            .select("crawl_id", F.explode("_b.tracks.track").alias("t"))
            .select("crawl_id", F.col("t.`@attr`.rank").try_cast("bigint").alias("rank"),
                    F.col("t.name").alias("name"), F.col("t.artist.name").alias("artist"),
                    F.col("t.album.title").alias("album"), F.col("t.playcount").alias("playcount")))
    return rows, quarantine, dropped


def latest_lookups(details: DataFrame) -> DataFrame:
    """One row per (artist, track): tag and similar lists from the latest call of each method."""
    w = Window.partitionBy("artist", "track", "method").orderBy(F.desc("fetched_at"), F.desc("call_id"))
    last = details.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    bad = (F.col("http_status") != 200) | F.col("body").isNull() | ~is_json("body") | has_key("body", "error")
    tags = F.coalesce(F.transform(F.from_json("body", TOP_TAGS)["toptags"]["tag"], lambda t: t["name"]),
                      F.array().cast("array<string>"))
    sims = F.coalesce(F.transform(F.from_json("body", SIMILAR)["similartracks"]["track"], lambda t: t["name"]),
                      F.array().cast("array<string>"))
    items = F.when(F.col("method") == "track.gettoptags", tags).otherwise(sims)
    last = last.select("artist", "track", "method", bad.alias("bad"), items.alias("items"))
    per = last.groupBy("artist", "track").agg(
        F.bool_or("bad").alias("any_bad"),
        F.max(F.when(F.col("method") == "track.gettoptags", F.col("items"))).alias("tags"),
        F.max(F.when(F.col("method") == "track.getsimilar", F.col("items"))).alias("similar_tracks"))
    empty = F.array().cast("array<string>")
    return per.select("artist", F.col("track").alias("name"),
                      F.when(F.col("any_bad"), empty).otherwise(F.coalesce("tags", empty)).alias("tags"),
                      F.when(F.col("any_bad"), empty).otherwise(F.coalesce("similar_tracks", empty))
                      .alias("similar_tracks"))


def enrich_tracks(tracks: DataFrame, lookups: DataFrame) -> DataFrame:
    empty = F.array().cast("array<string>")
    return tracks.join(lookups, ["artist", "name"], "left").select(
        "crawl_id", "rank", "name", "artist", "album", "playcount",
        F.coalesce("tags", empty).alias("tags"), F.coalesce("similar_tracks", empty).alias("similar_tracks"))


def decode_build_events(events: DataFrame) -> DataFrame:
    ev = events.dropDuplicates(["event_id"])
    raw = F.try_to_binary(F.col("data"), F.lit("base64"))
    text = raw.cast("string")
    v = F.try_parse_json(F.when(F.is_valid_utf8(text), text))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    reason = F.try_variant_get(v, "$.reason", "string")
    model = F.try_variant_get(v, "$.model", "string")
    valid = is_obj & reason.isNotNull() & model.isNotNull()
    return ev.select("event_id", "message_id", "trigger", "published_at",
                     F.when(valid, reason).alias("reason"), F.when(valid, model).alias("model"),
                     F.coalesce(valid, F.lit(False)).alias("valid"))


def playcount_growth(catalogue: DataFrame, pages: DataFrame) -> DataFrame:
    """First and latest playcount of each song (exact name and artist) and the plays gained per day.

    A song is seen in every catalogue row and in every usable chart page, retries and
    incomplete crawls included.
    """
    charts = parse_pages(pages).where("usable").select("fetched_at", F.explode("_b.tracks.track").alias("t"))
    seen = catalogue.select("name", "artist", F.col("ingested_at").alias("at"), parse_number("playcount").alias("n")).unionAll(
        charts.select("t.name", "t.artist.name", "fetched_at", parse_number("t.playcount")))
    seen = seen.where("name IS NOT NULL AND artist IS NOT NULL AND n >= 0").distinct()
    by_song = seen.groupBy("name", "artist").agg(
        F.count("*").alias("observations"), F.min(F.struct("at", (-F.col("n")).alias("minus"))).alias("a"), F.max(F.struct("at", "n")).alias("z"))
    first, last = -F.col("a.minus"), F.col("z.n")
    days = (F.unix_micros("z.at") - F.unix_micros("a.at")) / 86_400_000_000
    return by_song.select("name", "artist", "observations", F.col("a.at").alias("first_at"), first.alias("first_playcount"),
                          F.col("z.at").alias("latest_at"), last.alias("playcount"),
                          F.when(days > 0, (last - first) / days).alias("plays_per_day"))
