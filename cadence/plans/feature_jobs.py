"""Cleaning and per-track feature jobs.

``cleaned_catalogue`` runs the cleaning once per job, writes the result as
a versioned Parquet table under the shared folder and reads it back, so the
several joins of a feature job start from a short lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadence.functions.lists import format_list
from cadence.operators import encoders as enc
from cadence.operators import features as ft
from cadence.operators.clean import clean_tracks
from cadence.operators.features import CATEGORY_COLUMNS, NUMERIC_FEATURES
from cadence.operators.preprocessor import TrackEncoder, TrackEncoderModel
from cadence.operators.stats import exact_quantiles
from cadence.plans.sqlparts import distinct_items, num
from cadence.session import prepare
from cadence.sources.store import latest_version, new_version, output_root
from cadence.sources.tables import read_table

log = logging.getLogger(__name__)


def write_clean_catalogue(spark: SparkSession, data_dir: str, out_root: str | None = None) -> str:
    """Clean the raw catalogue, write it as a new version and return its path."""
    prepare(spark)
    raw = read_table(spark, data_dir, "catalogue")
    before, after = Observation("rows_in"), Observation("rows_out")
    raw_counted = raw.observe(before, F.count(F.lit(1)).alias("rows"))
    cleaned = clean_tracks(raw_counted).observe(after, F.count(F.lit(1)).alias("rows"))
    path = new_version(out_root or output_root(spark, "clean_catalogue"))
    cleaned.write.parquet(path)
    log.info("clean_catalogue: %s rows in, %s rows out, written to %s",
             before.get.get("rows"), after.get.get("rows"), path)
    return path


def cleaned_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(write_clean_catalogue(spark, data_dir))


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tracks: parsed lists, imputed playcount, backfilled lists, flags, no duplicates."""
    return cleaned_catalogue(spark, data_dir)


CLEAN_CATALOGUE_SQL = f"""
WITH p AS (
  SELECT track_id, name, artist, album, {num('playcount')} AS playcount,
         {distinct_items('tags')} AS tags, {distinct_items('similar_tracks')} AS similar_tracks
  FROM catalogue),
med AS (SELECT quantile_cont(playcount, 0.5) AS m FROM p),
ic AS (SELECT artist, 'tags' AS col, unnest(tags) AS item FROM p
       UNION ALL SELECT artist, 'similar_tracks', unnest(similar_tracks) FROM p),
cnt AS (SELECT artist, col, item, count(*) AS n FROM ic GROUP BY ALL),
art AS (SELECT artist, col, list(item ORDER BY n DESC, item) AS top FROM (
          SELECT *, row_number() OVER (PARTITION BY artist, col ORDER BY n DESC, item) AS r
          FROM cnt WHERE artist IS NOT NULL) WHERE r <= 3 GROUP BY ALL),
gc AS (SELECT col, item, sum(n) AS n FROM cnt GROUP BY ALL),
gtop AS (SELECT col, list(item ORDER BY n DESC, item) AS top FROM (
          SELECT *, row_number() OVER (PARTITION BY col ORDER BY n DESC, item) AS r FROM gc)
         WHERE r <= 5 GROUP BY col),
f AS (
  SELECT p.track_id, p.name, p.artist, p.album, coalesce(p.playcount, (SELECT m FROM med)) AS playcount,
    CASE WHEN len(p.tags) > 0 THEN p.tags
         ELSE coalesce(a1.top, (SELECT top FROM gtop WHERE col = 'tags'), []) END AS tags,
    CASE WHEN len(p.similar_tracks) > 0 THEN p.similar_tracks
         ELSE coalesce(a2.top, (SELECT top FROM gtop WHERE col = 'similar_tracks'), []) END AS similar_tracks
  FROM p LEFT JOIN art a1 ON a1.artist = p.artist AND a1.col = 'tags'
         LEFT JOIN art a2 ON a2.artist = p.artist AND a2.col = 'similar_tracks')
SELECT min(track_id) AS track_id, name, artist, album, playcount,
       arg_min(tags, track_id) AS tags, arg_min(similar_tracks, track_id) AS similar_tracks,
       CAST(len(arg_min(tags, track_id)) > 0 AS INTEGER) AS has_tags,
       CAST(len(arg_min(similar_tracks, track_id)) > 0 AS INTEGER) AS has_similar_tracks
FROM f GROUP BY name, artist, album, playcount, list_sort(tags), list_sort(similar_tracks)
"""

_CLEAN = f"WITH clean AS ({CLEAN_CATALOGUE_SQL}), cl AS (SELECT *, ln(1 + playcount) AS lp FROM clean)\n"


def track_list_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log playcount, list sizes, high tag count flag and right-closed size categories."""
    return ft.track_list_features(cleaned_catalogue(spark, data_dir))


TRACK_LIST_FEATURES_SQL = _CLEAN + """
SELECT track_id, lp AS log_playcount, CAST(len(tags) AS INTEGER) AS num_tags,
       CAST(len(similar_tracks) AS INTEGER) AS num_similar_tracks,
       CAST(len(tags) > 50 AS INTEGER) AS high_tag_count,
       CASE WHEN len(tags) > 50 THEN 'high' WHEN len(tags) > 10 THEN 'medium' WHEN len(tags) >= 1 THEN 'low' END
         AS tag_count_category,
       CASE WHEN len(similar_tracks) > 100 THEN 'high' WHEN len(similar_tracks) > 50 THEN 'medium'
            WHEN len(similar_tracks) >= 1 THEN 'low' END AS similar_tracks_category
FROM cl
"""


def artist_playcount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's artist mean log playcount and artist track count."""
    return ft.artist_playcount_stats(cleaned_catalogue(spark, data_dir))


ARTIST_PLAYCOUNT_STATS_SQL = _CLEAN + """
, a AS (SELECT artist, avg(lp) AS m, count(name) AS c FROM cl WHERE artist IS NOT NULL GROUP BY artist)
SELECT track_id, cl.artist, a.m AS artist_avg_playcount, a.c AS artist_track_count
FROM cl LEFT JOIN a ON a.artist = cl.artist
"""


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's mean over its tags of the tag's mean log playcount."""
    return ft.tag_popularity(cleaned_catalogue(spark, data_dir))


TAG_POPULARITY_SQL = _CLEAN + """
, t AS (SELECT track_id, lp, unnest(tags) AS tag FROM cl),
p AS (SELECT tag, avg(lp) AS pop FROM t GROUP BY tag),
m AS (SELECT track_id, avg(pop) AS v FROM t JOIN p USING (tag) GROUP BY track_id)
SELECT cl.track_id, coalesce(m.v, 0.0) AS avg_tag_popularity FROM cl LEFT JOIN m USING (track_id)
"""


def similar_tracks_playcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log playcount of each track's similar tracks matched by name; unknown names count 0."""
    return ft.similar_tracks_playcount(cleaned_catalogue(spark, data_dir))


SIMILAR_TRACKS_PLAYCOUNT_SQL = _CLEAN + """
, n AS (SELECT name, arg_max(lp, track_id) AS v FROM cl GROUP BY name),
i AS (SELECT track_id, unnest(similar_tracks) AS name FROM cl),
m AS (SELECT track_id, avg(coalesce(n.v, 0.0)) AS v FROM i LEFT JOIN n USING (name) GROUP BY track_id)
SELECT cl.track_id, coalesce(m.v, 0.0) AS avg_similar_tracks_playcount,
       len(cl.tags) * coalesce(m.v, 0.0) AS num_tags_x_avg_similar_tracks_playcount
FROM cl LEFT JOIN m USING (track_id)
"""


def artist_target_encoding(spark: SparkSession, data_dir: str, weight: float = 1.0) -> DataFrame:
    """Artist mean log playcount shrunk toward the global mean with weight w."""
    return ft.artist_target_encoding(cleaned_catalogue(spark, data_dir), weight)


ARTIST_TARGET_ENCODING_SQL = _CLEAN + """
, g AS (SELECT avg(lp) AS g FROM cl),
a AS (SELECT artist, count(*) AS n, avg(lp) AS m FROM cl WHERE artist IS NOT NULL GROUP BY artist)
SELECT track_id, CASE WHEN a.n IS NULL THEN g.g ELSE (a.n * a.m + g.g) / (a.n + 1) END AS artist_target_encoded
FROM cl LEFT JOIN a ON a.artist = cl.artist CROSS JOIN g
"""


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of log playcount, list sizes, artist mean and tag popularity."""
    return ft.interaction_features(cleaned_catalogue(spark, data_dir))


INTERACTION_FEATURES_SQL = _CLEAN + """
, a AS (SELECT artist, avg(lp) AS m FROM cl WHERE artist IS NOT NULL GROUP BY artist),
t AS (SELECT track_id, lp, unnest(tags) AS tag FROM cl),
p AS (SELECT tag, avg(lp) AS pop FROM t GROUP BY tag),
tp AS (SELECT track_id, avg(pop) AS v FROM t JOIN p USING (tag) GROUP BY track_id)
SELECT cl.track_id, lp * len(tags) AS log_playcount_x_num_tags,
       lp * len(similar_tracks) AS log_playcount_x_num_similar_tracks,
       a.m * coalesce(tp.v, 0.0) AS artist_avg_x_tag_popularity, a.m * len(tags) AS artist_avg_x_num_tags
FROM cl LEFT JOIN a ON a.artist = cl.artist LEFT JOIN tp ON tp.track_id = cl.track_id
"""


def top_tag_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flags for the ten most common tags, synonyms merged, noise dropped, and their mean."""
    return ft.top_tag_flags(cleaned_catalogue(spark, data_dir))


def playcount_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-frequency playcount bins from exact interpolated percentiles."""
    clean = cleaned_catalogue(spark, data_dir)
    _, edges = exact_quantiles(clean, "playcount", [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])
    return ft.quantile_bins(clean, edges)


PLAYCOUNT_QUANTILE_BINS_SQL = _CLEAN + """
, e AS (SELECT list_sort(list_distinct([quantile_cont(playcount, 0.0), quantile_cont(playcount, 0.2),
          quantile_cont(playcount, 0.4), quantile_cont(playcount, 0.6), quantile_cont(playcount, 0.8),
          quantile_cont(playcount, 1.0)])) AS ed FROM cl),
b AS (SELECT track_id, playcount, ed,
        CAST(len(list_filter(ed[2:len(ed) - 1], lambda x: x <= playcount)) AS INTEGER) AS bin FROM cl, e)
SELECT track_id, playcount, bin AS playcount_bin,
       ed[bin + 1] AS bin_lower, CASE WHEN len(ed) > 1 THEN ed[bin + 2] ELSE ed[1] END AS bin_upper FROM b
"""


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted similar-track labels with 0-based ids and the tracks carrying each."""
    return enc.fit_label_vocabulary(cleaned_catalogue(spark, data_dir))


LABEL_VOCABULARY_SQL = _CLEAN + """
, l AS (SELECT unnest(similar_tracks) AS label FROM cl)
SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id, label, count(*) AS tracks
FROM l GROUP BY label
"""


def track_label_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's multi-hot target as ascending label ids."""
    clean = cleaned_catalogue(spark, data_dir)
    return enc.apply_label_ids(clean, enc.fit_label_vocabulary(clean))


TRACK_LABEL_IDS_SQL = _CLEAN + """
, v AS (SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id, label
        FROM (SELECT DISTINCT unnest(similar_tracks) AS label FROM cl)),
i AS (SELECT track_id, unnest(similar_tracks) AS label FROM cl),
m AS (SELECT track_id, list_sort(list_distinct(list(label_id))) AS ids FROM i JOIN v USING (label) GROUP BY track_id)
SELECT cl.track_id, coalesce(m.ids, CAST([] AS INTEGER[])) AS label_ids,
       CAST(len(coalesce(m.ids, CAST([] AS INTEGER[]))) AS INTEGER) AS num_labels
FROM cl LEFT JOIN m USING (track_id)
"""


def tag_tfidf(spark: SparkSession, data_dir: str, cap: int = 300) -> DataFrame:
    """TF-IDF of each track's tag text over the 300 most frequent terms, L2-normalized."""
    return enc.tag_tfidf(cleaned_catalogue(spark, data_dir), cap)


_TERM = r"'[\p{L}\p{N}_]{2,}'"

TAG_TFIDF_SQL = _CLEAN + f"""
, d AS (SELECT track_id, unnest(regexp_extract_all(lower(array_to_string(tags, ', ')), {_TERM})) AS term FROM cl),
tf AS (SELECT track_id, term, count(*) AS tf FROM d GROUP BY ALL),
st AS (SELECT term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY term ORDER BY total DESC, term LIMIT 300),
v AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index,
             ln((1 + (SELECT count(*) FROM cl)) / (1 + df)) + 1 AS idf FROM st),
w AS (SELECT track_id, term, term_index, tf * idf AS raw FROM tf JOIN v USING (term))
SELECT track_id, term, term_index, raw / sqrt(sum(raw * raw) OVER (PARTITION BY track_id)) AS weight FROM w
"""


def name_artist_tfidf(spark: SparkSession, data_dir: str, name_cap: int = 8000) -> DataFrame:
    """TF-IDF of artist (uncapped) and name (capped) fitted on distinct values, per track."""
    clean = cleaned_catalogue(spark, data_dir)
    return (enc.distinct_value_tfidf(clean, "artist", None)
            .unionByName(enc.distinct_value_tfidf(clean, "name", name_cap)))


def _distinct_tfidf_sql(column: str, cap: int | None) -> str:
    limit = f"ORDER BY total DESC, term LIMIT {cap}" if cap else ""
    return f"""
SELECT cl.track_id, '{column}' AS column_name, w.term, w.weight FROM cl JOIN (
  WITH docs AS (SELECT DISTINCT {column} AS doc FROM cl WHERE {column} IS NOT NULL),
  t AS (SELECT doc, unnest(regexp_extract_all(lower(doc), {_TERM})) AS term FROM docs),
  tf AS (SELECT doc, term, count(*) AS tf FROM t GROUP BY ALL),
  st AS (SELECT term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY term {limit}),
  r AS (SELECT doc, term, tf * (ln((1 + (SELECT count(*) FROM docs)) / (1 + df)) + 1) AS raw
        FROM tf JOIN st USING (term))
  SELECT doc, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc)) AS weight FROM r) w
ON w.doc = cl.{column}
"""


NAME_ARTIST_TFIDF_SQL = (_CLEAN + _distinct_tfidf_sql("artist", None) + "UNION ALL"
                         + _distinct_tfidf_sql("name", 8000))


def tag_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned track's tags as ids of a sorted vocabulary, and the tags decoded from the ids."""
    clean = cleaned_catalogue(spark, data_dir)
    vocabulary = enc.fit_label_vocabulary(clean, "tags").select("label_id", "label").cache()
    ids = enc.apply_label_ids(clean, vocabulary, "tags").select("track_id", F.col("label_ids").alias("tag_ids"))
    return enc.decode_label_ids(ids, vocabulary, "tag_ids", "decoded_tags")


def merge_song_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per song, near copies with other case or spacing merged under the smallest track id."""
    return ft.merge_versions(cleaned_catalogue(spark, data_dir))


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot levels of the two size categories, null as the level 'missing'."""
    cats = ft.track_list_features(cleaned_catalogue(spark, data_dir))
    levels = enc.fit_levels(cats, CATEGORY_COLUMNS)
    return enc.apply_levels(cats, "track_id", CATEGORY_COLUMNS, levels)


CATEGORY_ONE_HOT_SQL = f"WITH f AS ({TRACK_LIST_FEATURES_SQL}),\n" + """
s AS (SELECT track_id, 'tag_count_category' AS column_name, coalesce(tag_count_category, 'missing') AS level FROM f
      UNION ALL SELECT track_id, 'similar_tracks_category', coalesce(similar_tracks_category, 'missing') FROM f),
l AS (SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS level_index,
             CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS levels
      FROM (SELECT DISTINCT column_name, level FROM s))
SELECT track_id, column_name, level, level_index, levels FROM s JOIN l USING (column_name, level)
"""


def numeric_feature_table(clean: DataFrame) -> DataFrame:
    """One row per track with the nine numeric features."""
    return ft.track_features(clean).select("track_id", *NUMERIC_FEATURES)


def numeric_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-imputed, standardized numeric features in long form; non-finite results are 0."""
    wide = numeric_feature_table(cleaned_catalogue(spark, data_dir)).cache()
    state = enc.fit_standardizer(wide, NUMERIC_FEATURES)
    return enc.apply_standardizer(wide, "track_id", state)


def split_tracks(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Repeatable train/validation/test split by a hash of seed and track_id."""
    return ft.split_tracks(cleaned_catalogue(spark, data_dir), seed)


def export_catalogue_csv(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         single_file: bool = True) -> DataFrame:
    """Write the cleaned catalogue as one headed CSV file, published as a new version.

    Lists are joined with ', ' and an empty list is written as 'Unknown'.
    """
    clean = cleaned_catalogue(spark, data_dir)
    flat = clean.select("track_id", "name", "artist", "album", "playcount",
                        format_list("tags").alias("tags_text"),
                        format_list("similar_tracks").alias("similar_tracks_text"))
    root = out_root or output_root(spark, "catalogue_csv")
    path = new_version(root)
    # A single file is what the export format asks for; the write then runs in
    # one task.  With single_file=False each partition writes its own headed part.
    writer_df = flat.coalesce(1) if single_file else flat
    writer_df.write.option("header", True).option("escape", '"').csv(path)
    log.info("export_catalogue_csv: published %s (latest: %s)", path, latest_version(spark, root))
    return flat


EXPORT_CATALOGUE_CSV_SQL = _CLEAN + """
SELECT track_id, name, artist, album, playcount,
       CASE WHEN len(tags) > 0 THEN array_to_string(tags, ', ') ELSE 'Unknown' END AS tags_text,
       CASE WHEN len(similar_tracks) > 0 THEN array_to_string(similar_tracks, ', ') ELSE 'Unknown' END
         AS similar_tracks_text
FROM cl
"""


def infer_catalogue_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, presence and small value domains of the cleaned track columns."""
    return enc.infer_schema(cleaned_catalogue(spark, data_dir))


def knn_impute_playcount(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Playcount filled by the mean of the ten nearest tracks on standardized item indicators.

    Lists are parsed and de-duplicated as in cleaning; only rows without a
    usable playcount are filled, from rows that have one.
    """
    from cadence.operators.clean import parse_catalogue
    from cadence.operators.impute import knn_impute
    prepare(spark)
    parsed = parse_catalogue(read_table(spark, data_dir, "catalogue")).dropDuplicates(["track_id"])
    return knn_impute(parsed, k)


TOP_TAG_FLAGS_SQL = _CLEAN + """
, tt AS (SELECT tag, count(*) AS c FROM (SELECT unnest(tags) AS tag FROM cl) GROUP BY tag ORDER BY c DESC, tag LIMIT 10),
syn AS (SELECT count(*) > 0 AS present FROM tt WHERE tag IN ('favorites', 'Favorite')),
kept AS (SELECT tag AS flag_tag, [tag] AS members FROM tt WHERE tag NOT IN ('favorites', 'Favorite', 'MySpotigramBot')
         UNION ALL SELECT 'favorites_combined', (SELECT list(tag) FROM tt WHERE tag IN ('favorites', 'Favorite'))
         FROM syn WHERE present),
f AS (SELECT cl.track_id, kept.flag_tag AS tag,
        CAST(len(list_filter(kept.members, lambda m: list_contains(cl.tags, m))) > 0 AS INTEGER) AS flag FROM cl, kept)
SELECT track_id, tag, flag, avg(flag) OVER (PARTITION BY track_id) AS tag_popularity_score FROM f
"""

SPLIT_TRACKS_SQL = _CLEAN + """
, u AS (SELECT track_id, ('0x' || substr(md5('42:' || CAST(track_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 AS u FROM cl)
SELECT track_id, CASE WHEN u < 0.2 THEN 'test' WHEN u < 0.2 + 0.8 * 0.2 THEN 'validation' ELSE 'train' END AS split FROM u
"""

_FEATURES_SQL = _CLEAN + """
, a AS (SELECT artist, avg(lp) AS m, count(name) AS c, count(*) AS n FROM cl WHERE artist IS NOT NULL GROUP BY artist),
g AS (SELECT avg(lp) AS g FROM cl),
t AS (SELECT track_id, lp, unnest(tags) AS tag FROM cl),
p AS (SELECT tag, avg(lp) AS pop FROM t GROUP BY tag),
tp AS (SELECT track_id, avg(pop) AS v FROM t JOIN p USING (tag) GROUP BY track_id),
nm AS (SELECT name, arg_max(lp, track_id) AS v FROM cl GROUP BY name),
si AS (SELECT track_id, unnest(similar_tracks) AS name FROM cl),
sm AS (SELECT track_id, avg(coalesce(nm.v, 0.0)) AS v FROM si LEFT JOIN nm USING (name) GROUP BY track_id),
wide AS (SELECT cl.track_id, lp AS log_playcount, CAST(len(tags) AS DOUBLE) AS num_tags,
           CAST(len(similar_tracks) AS DOUBLE) AS num_similar_tracks, CAST(len(tags) > 50 AS DOUBLE) AS high_tag_count,
           a.m AS artist_avg_playcount, CAST(a.c AS DOUBLE) AS artist_track_count, coalesce(tp.v, 0.0) AS avg_tag_popularity,
           coalesce(sm.v, 0.0) AS avg_similar_tracks_playcount,
           CASE WHEN a.n IS NULL THEN g.g ELSE (a.n * a.m + g.g) / (a.n + 1) END AS artist_target_encoded
         FROM cl LEFT JOIN a ON a.artist = cl.artist LEFT JOIN tp ON tp.track_id = cl.track_id
           LEFT JOIN sm ON sm.track_id = cl.track_id CROSS JOIN g)
"""

NUMERIC_STANDARDIZE_SQL = _FEATURES_SQL + """
, long AS (UNPIVOT wide ON log_playcount, num_tags, num_similar_tracks, high_tag_count, artist_avg_playcount,
             artist_track_count, avg_tag_popularity, avg_similar_tracks_playcount, artist_target_encoded
           INTO NAME feature VALUE x),
allrows AS (SELECT w.track_id, f.feature, l.x FROM wide w CROSS JOIN (SELECT DISTINCT feature FROM long) f
            LEFT JOIN long l ON l.track_id = w.track_id AND l.feature = f.feature),
m AS (SELECT feature, avg(x) AS mean FROM allrows GROUP BY feature),
imp AS (SELECT a.track_id, a.feature, coalesce(a.x, m.mean) AS x, m.mean FROM allrows a JOIN m USING (feature)),
sd AS (SELECT feature, stddev_pop(x) AS sd FROM imp GROUP BY feature),
z AS (SELECT track_id, feature, (x - mean) / CASE WHEN sd IS NULL OR sd = 0 THEN 1 ELSE sd END AS z, mean,
        CASE WHEN sd IS NULL OR sd = 0 THEN 1 ELSE sd END AS scale FROM imp JOIN sd USING (feature))
SELECT track_id, feature, CASE WHEN z IS NULL OR isnan(z) OR isinf(z) THEN 0.0 ELSE z END AS value, mean, scale FROM z
"""

INFER_CATALOGUE_SCHEMA_SQL = _CLEAN + """
, v AS (SELECT 'name' AS feature, name AS value FROM cl UNION ALL SELECT 'artist', artist FROM cl
        UNION ALL SELECT 'album', album FROM cl UNION ALL SELECT 'tags', unnest(tags) FROM cl
        UNION ALL SELECT 'similar_tracks', unnest(similar_tracks) FROM cl),
d AS (SELECT feature, count(DISTINCT value) AS n, list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)) AS dom
      FROM v GROUP BY feature),
r AS (SELECT 'name' AS feature, count(*) FILTER (WHERE name IS NULL) = 0 AS required FROM cl
      UNION ALL SELECT 'artist', count(*) FILTER (WHERE artist IS NULL) = 0 FROM cl
      UNION ALL SELECT 'album', count(*) FILTER (WHERE album IS NULL) = 0 FROM cl
      UNION ALL SELECT 'tags', count(*) FILTER (WHERE tags IS NULL) = 0 FROM cl
      UNION ALL SELECT 'similar_tracks', count(*) FILTER (WHERE similar_tracks IS NULL) = 0 FROM cl)
SELECT 'playcount' AS feature, 'FLOAT' AS type, count(*) FILTER (WHERE playcount IS NULL) = 0 AS required,
       CAST(NULL AS VARCHAR[]) AS domain FROM cl
UNION ALL
SELECT r.feature, 'STRING', r.required, CASE WHEN coalesce(d.n, 0) <= 100 THEN coalesce(d.dom, CAST([] AS VARCHAR[])) END
FROM r LEFT JOIN d USING (feature)
"""


def transform_new_tracks(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Features of the newest tracks by a preprocessor that was fitted on all older ones.

    A track is new if it was first ingested less than ``days`` days before the latest row.  The
    fitted preprocessor is saved as a new version and loaded from there before it is applied.
    """
    clean = cleaned_catalogue(spark, data_dir)
    raw = read_table(spark, data_dir, "catalogue").select("track_id", "ingested_at")
    first = raw.groupBy("track_id").agg(F.min("ingested_at").alias("first"))
    newest = raw.agg((F.max("ingested_at") - F.make_dt_interval(F.lit(days))).alias("t")).first()["t"]
    dated = clean.join(first, "track_id").withColumn("is_new", F.coalesce(F.col("first") > F.lit(newest), F.lit(False))).drop("first")
    path = new_version(output_root(spark, "track_encoder"))
    TrackEncoder().fit(dated.where(~F.col("is_new"))).save(path)
    log.info("transform_new_tracks: preprocessor %s", path)
    return TrackEncoderModel.load(spark, path).transform(dated.where("is_new"))


TRANSFORM_NEW_TRACKS_SQL = f"""
WITH clean AS ({CLEAN_CATALOGUE_SQL}),
seen AS (SELECT track_id, min(ingested_at) AS first FROM catalogue GROUP BY track_id),
cl AS MATERIALIZED (
  SELECT clean.*, row_number() OVER () AS r, CASE WHEN playcount > -1 THEN ln(1 + playcount) ELSE 0 END AS lp,
         first > (SELECT max(ingested_at) FROM catalogue) - INTERVAL 7 DAY AS is_new
  FROM clean JOIN seen USING (track_id)),
old AS (SELECT * FROM cl WHERE NOT is_new),
g AS (SELECT avg(lp) AS g FROM old),
a AS (SELECT artist, avg(lp) AS m, count(name) AS c, count(*) AS n FROM old WHERE artist IS NOT NULL GROUP BY artist),
t AS (SELECT tag, avg(lp) AS m FROM (SELECT lp, unnest(tags) AS tag FROM old) GROUP BY tag),
n AS (SELECT name, arg_max(lp, track_id) AS v FROM old GROUP BY name),
tp AS (SELECT r, avg(m) AS v FROM (SELECT r, unnest(tags) AS tag FROM cl) JOIN t USING (tag) GROUP BY r),
sp AS (SELECT r, avg(coalesce(v, 0)) AS v FROM (SELECT r, unnest(similar_tracks) AS name FROM cl) LEFT JOIN n USING (name) GROUP BY r),
f AS (
  SELECT r, track_id, is_new, unnest([
    {{'feature': 'log_playcount', 'x': lp}}, {{'feature': 'num_tags', 'x': len(tags)}},
    {{'feature': 'num_similar_tracks', 'x': len(similar_tracks)}}, {{'feature': 'high_tag_count', 'x': CAST(len(tags) > 50 AS INTEGER)}},
    {{'feature': 'artist_avg_playcount', 'x': a.m}}, {{'feature': 'artist_track_count', 'x': a.c}},
    {{'feature': 'avg_tag_popularity', 'x': coalesce(tp.v, 0)}}, {{'feature': 'avg_similar_tracks_playcount', 'x': coalesce(sp.v, 0)}},
    {{'feature': 'artist_target_encoded', 'x': coalesce((a.n * a.m + g.g) / (a.n + 1), g.g)}}], recursive := true)
  FROM cl CROSS JOIN g LEFT JOIN a USING (artist) LEFT JOIN tp USING (r) LEFT JOIN sp USING (r)),
m AS (SELECT feature, avg(x) AS m FROM f WHERE NOT is_new GROUP BY feature),
s AS (SELECT feature, m, stddev_pop(coalesce(x, m)) AS s FROM f JOIN m USING (feature) WHERE NOT is_new GROUP BY feature, m),
c AS (
  SELECT track_id, is_new, 'tag_count_category=' || CASE WHEN len(tags) > 50 THEN 'high' WHEN len(tags) > 10 THEN 'medium'
         WHEN len(tags) >= 1 THEN 'low' ELSE 'missing' END AS feature FROM cl
  UNION ALL
  SELECT track_id, is_new, 'similar_tracks_category=' || CASE WHEN len(similar_tracks) > 100 THEN 'high' WHEN len(similar_tracks) > 50 THEN 'medium'
         WHEN len(similar_tracks) >= 1 THEN 'low' ELSE 'missing' END FROM cl),
d AS (
  SELECT r, track_id, is_new, 'tags' AS field, CAST(r AS VARCHAR) AS doc, array_to_string(tags, ', ') AS text FROM cl
  UNION ALL SELECT r, track_id, is_new, 'name', name, name FROM cl WHERE name IS NOT NULL
  UNION ALL SELECT r, track_id, is_new, 'artist', artist, artist FROM cl WHERE artist IS NOT NULL),
docs AS (SELECT DISTINCT field, doc, text FROM d WHERE NOT is_new),
tf AS (SELECT field, doc, term, count(*) AS tf FROM (
         SELECT field, doc, unnest(regexp_extract_all(lower(text), {_TERM})) AS term FROM docs) GROUP BY ALL),
st AS (SELECT field, term, count(*) AS df, row_number() OVER (PARTITION BY field ORDER BY sum(tf) DESC, term) AS k FROM tf GROUP BY field, term),
v AS (SELECT field, term, ln((1 + total) / (1 + df)) + 1 AS idf
      FROM st JOIN (SELECT field, count(*) AS total FROM docs GROUP BY field) USING (field)
      WHERE k <= CASE field WHEN 'tags' THEN 300 WHEN 'name' THEN 8000 ELSE k END),
w AS (SELECT r, track_id, field, term, count(*) * any_value(idf) AS raw FROM (
        SELECT r, track_id, field, unnest(regexp_extract_all(lower(text), {_TERM})) AS term FROM d WHERE is_new)
      JOIN v USING (field, term) GROUP BY r, track_id, field, term)
SELECT track_id, feature, coalesce((coalesce(x, m) - m) / CASE WHEN s = 0 THEN 1 ELSE s END, 0) AS value
FROM f JOIN s USING (feature) WHERE is_new
UNION ALL SELECT track_id, feature, 1 FROM c WHERE is_new AND feature IN (SELECT feature FROM c WHERE NOT is_new)
UNION ALL SELECT track_id, field || ':' || term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY r, field)) FROM w
"""
