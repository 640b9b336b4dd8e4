"""Per-track features of the cleaned catalogue.

Group statistics (per artist, per tag, per name) are aggregated once and
joined back, never recomputed per row; adaptive execution broadcasts the
aggregated side when it turns out small and splits hot keys otherwise.
Values that are the same for every row (global means, the top tags) are
bounded scalars computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.hashing import unit_hash
from cadence.functions.numeric import log_one_plus

LP = "lp"
NUMERIC_FEATURES = ["log_playcount", "num_tags", "num_similar_tracks", "high_tag_count",
                    "artist_avg_playcount", "artist_track_count", "avg_tag_popularity",
                    "avg_similar_tracks_playcount", "artist_target_encoded"]
CATEGORY_COLUMNS = ["tag_count_category", "similar_tracks_category"]


def with_lp(clean: DataFrame) -> DataFrame:
    return clean.withColumn(LP, log_one_plus("playcount"))


def _category(n, low_max: int, mid_max: int):
    return (F.when(n > mid_max, "high").when(n > low_max, "medium").when(n >= 1, "low"))


def track_list_features(clean: DataFrame, high_tags: int = 50) -> DataFrame:
    nt, ns = F.size("tags"), F.size("similar_tracks")
    return clean.select(
        "track_id", log_one_plus("playcount").alias("log_playcount"),
        nt.alias("num_tags"), ns.alias("num_similar_tracks"),
        (nt > high_tags).cast("int").alias("high_tag_count"),
        _category(nt, 10, 50).alias("tag_count_category"),
        _category(ns, 50, 100).alias("similar_tracks_category"))


def _artist_means(clean: DataFrame) -> DataFrame:
    return (with_lp(clean).where(F.col("artist").isNotNull()).groupBy("artist")
            .agg(F.avg(LP).alias("artist_avg_playcount"),
                 F.count("name").alias("artist_track_count"),
                 F.count("*").alias("artist_rows")))


def _tag_popularity_by_track(clean: DataFrame) -> DataFrame:
    """(track_id, avg_tag_popularity) for tracks with tags; one row per track_id."""
    rows = with_lp(clean).select("track_id", LP, F.explode(F.array_distinct("tags")).alias("tag"))
    pop = rows.groupBy("tag").agg(F.avg(LP).alias("pop"))
    return (rows.select("track_id", "tag").join(pop, "tag")
            .groupBy("track_id").agg(F.avg("pop").alias("avg_tag_popularity")))


def _similar_mean_by_track(clean: DataFrame) -> DataFrame:
    """(track_id, m): mean lp of the similar tracks matched by name, unknown names as 0."""
    lp = with_lp(clean)
    by_name = lp.groupBy("name").agg(F.max_by(LP, "track_id").alias("v"))
    items = lp.select("track_id", F.explode("similar_tracks").alias("name"))
    return (items.join(by_name, "name", "left")
            .groupBy("track_id").agg(F.avg(F.coalesce("v", F.lit(0.0))).alias("m")))


def track_features(clean: DataFrame, weight: float = 1.0) -> DataFrame:
    """Every per-track feature on one row per input row.

    Only group aggregates are joined back (per artist, per tag, per name), so
    the row count of ``clean`` is preserved whatever its keys.
    """
    g = with_lp(clean).agg(F.avg(LP)).first()[0]
    nt, ns = F.size("tags"), F.size("similar_tracks")
    base = (with_lp(clean)
            .join(_artist_means(clean), "artist", "left")
            .join(_tag_popularity_by_track(clean), "track_id", "left")
            .join(_similar_mean_by_track(clean), "track_id", "left"))
    enc = ((F.col("artist_rows") * F.col("artist_avg_playcount") + F.lit(weight) * F.lit(g))
           / (F.col("artist_rows") + F.lit(weight)))
    m = F.coalesce("m", F.lit(0.0))
    tp = F.coalesce("avg_tag_popularity", F.lit(0.0))
    return base.select(
        "track_id", "artist", F.col(LP).alias("log_playcount"),
        nt.alias("num_tags"), ns.alias("num_similar_tracks"),
        (nt > 50).cast("int").alias("high_tag_count"),
        _category(nt, 10, 50).alias("tag_count_category"),
        _category(ns, 50, 100).alias("similar_tracks_category"),
        "artist_avg_playcount", "artist_track_count",
        tp.alias("avg_tag_popularity"),
        m.alias("avg_similar_tracks_playcount"),
        (nt * m).alias("num_tags_x_avg_similar_tracks_playcount"),
        F.when(F.col("artist_rows").isNull(), F.lit(g)).otherwise(enc).cast("double")
        .alias("artist_target_encoded"),
        (F.col(LP) * nt).alias("log_playcount_x_num_tags"),
        (F.col(LP) * ns).alias("log_playcount_x_num_similar_tracks"),
        (F.col("artist_avg_playcount") * tp).alias("artist_avg_x_tag_popularity"),
        (F.col("artist_avg_playcount") * nt).alias("artist_avg_x_num_tags"))


def artist_playcount_stats(clean: DataFrame) -> DataFrame:
    return (clean.select("track_id", "artist").join(_artist_means(clean), "artist", "left")
            .select("track_id", "artist", "artist_avg_playcount", "artist_track_count"))


def tag_popularity(clean: DataFrame) -> DataFrame:
    per_track = _tag_popularity_by_track(clean)
    return (clean.select("track_id").join(per_track, "track_id", "left")
            .select("track_id", F.coalesce("avg_tag_popularity", F.lit(0.0)).alias("avg_tag_popularity")))


def similar_tracks_playcount(clean: DataFrame) -> DataFrame:
    out = clean.select("track_id", F.size("tags").alias("nt")).join(
        _similar_mean_by_track(clean), "track_id", "left")
    m = F.coalesce("m", F.lit(0.0))
    return out.select("track_id", m.alias("avg_similar_tracks_playcount"),
                      (F.col("nt") * m).alias("num_tags_x_avg_similar_tracks_playcount"))


def artist_target_encoding(clean: DataFrame, weight: float = 1.0) -> DataFrame:
    return track_features(clean, weight).select("track_id", "artist_target_encoded")


INTERACTIONS = ["log_playcount_x_num_tags", "log_playcount_x_num_similar_tracks",
                "artist_avg_x_tag_popularity", "artist_avg_x_num_tags"]


def interaction_features(clean: DataFrame) -> DataFrame:
    return track_features(clean).select("track_id", *INTERACTIONS)


def top_tags(clean: DataFrame, n: int = 10) -> list[str]:
    """The n tags carried by most tracks, ties by tag ascending."""
    counts = (clean.select(F.explode(F.array_distinct("tags")).alias("tag"))
              .groupBy("tag").agg(F.count("*").alias("c")))
    return [r["tag"] for r in counts.orderBy(F.desc("c"), F.asc("tag")).limit(n).collect()]


def top_tag_flags(clean: DataFrame, n: int = 10,
                  synonyms: tuple[tuple[str, str, str], ...] = (("favorites", "Favorite", "favorites_combined"),),
                  noise: tuple[str, ...] = ("MySpotigramBot",)) -> DataFrame:
    top = top_tags(clean, n)
    flags: list[tuple[str, object]] = []
    merged: set[str] = set()
    for a, b, combined in synonyms:
        members = [t for t in (a, b) if t in top]
        if members:
            merged.update(members)
            flags.append((combined, F.greatest(*[F.array_contains("tags", t).cast("int")
                                                  for t in members], F.lit(0))))
    for t in top:
        if t not in merged and t not in noise:
            flags.append((t, F.array_contains("tags", t).cast("int")))
    if not flags:
        return clean.select("track_id", F.lit(None).cast("string").alias("tag"),
                            F.lit(None).cast("int").alias("flag"),
                            F.lit(None).cast("double").alias("tag_popularity_score")).where(F.lit(False))
    arr = F.array(*[F.struct(F.lit(t).alias("tag"), f.alias("flag")) for t, f in flags])
    score = sum((f for _, f in flags), F.lit(0)) / F.lit(float(len(flags)))
    return (clean.select("track_id", arr.alias("a"), score.alias("tag_popularity_score"))
            .select("track_id", F.explode("a").alias("s"), "tag_popularity_score")
            .select("track_id", "s.tag", "s.flag", "tag_popularity_score"))


def quantile_bins(clean: DataFrame, edges: list[float]) -> DataFrame:
    """Assign playcount to the bins between distinct edges (inner edges go up)."""
    distinct = sorted(set(edges))
    inner = distinct[1:-1]
    pc = F.col("playcount")
    b = sum((F.when(pc >= F.lit(e), 1).otherwise(0) for e in inner), F.lit(0)) if inner else F.lit(0)
    lowers = F.array(*[F.lit(e) for e in distinct[:-1]]) if len(distinct) > 1 else F.array(F.lit(distinct[0]))
    uppers = F.array(*[F.lit(e) for e in distinct[1:]]) if len(distinct) > 1 else F.array(F.lit(distinct[0]))
    return (clean.select("track_id", "playcount", b.cast("int").alias("playcount_bin"))
            .withColumn("bin_lower", F.element_at(lowers, F.col("playcount_bin") + 1).cast("double"))
            .withColumn("bin_upper", F.element_at(uppers, F.col("playcount_bin") + 1).cast("double")))


def split_tracks(clean: DataFrame, seed: int = 42, test_share: float = 0.2,
                 validation_share: float = 0.2) -> DataFrame:
    """Repeatable train/validation/test assignment from a hash of seed and track_id."""
    u = unit_hash("track_id", seed)
    val_cut = test_share + (1 - test_share) * validation_share
    return clean.select("track_id", F.when(u < test_share, "test")
                        .when(u < val_cut, "validation").otherwise("train").alias("split"))


def merge_versions(clean: DataFrame) -> DataFrame:
    """Tracks whose name and artist agree but for case and white space, as one row per song."""
    def plain(c: str):
        return F.btrim(F.regexp_replace(F.lower(c), r"(?U)\s+", " "))

    def items(c: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)

    songs = clean.groupBy(plain("name").alias("_name"), plain("artist").alias("_artist")).agg(
        F.min(F.struct("track_id", "name", "artist")).alias("first"), F.array_sort(F.collect_set("track_id")).alias("track_ids"),
        F.max("playcount").cast("double").alias("playcount"), items("tags"), items("similar_tracks"))
    return songs.select(F.col("first.track_id").alias("song_id"), "first.name", "first.artist", "track_ids", "playcount",
                        "tags", "similar_tracks")
