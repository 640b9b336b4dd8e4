"""Catalogue exploration jobs over the raw ``catalogue`` table.

Each job reads the whole table and counts every row, repeats included.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import explore as ex
from cadence.plans.sqlparts import items, num
from cadence.session import prepare
from cadence.sources.tables import read_table

log = logging.getLogger(__name__)


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "catalogue")


def artist_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per artist (exact text) and the number of single-row artists."""
    return ex.artist_track_counts(_catalogue(spark, data_dir))


ARTIST_TRACK_COUNTS_SQL = """
WITH c AS (SELECT artist, count(*) AS tracks FROM catalogue GROUP BY artist)
SELECT artist, tracks, (SELECT count(*) FROM c WHERE tracks = 1) AS single_track_artists FROM c
"""


def tag_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every list item, with distinct items per list column."""
    return ex.tag_item_counts(_catalogue(spark, data_dir))


ITEM_OCCURRENCES_SQL = f"""
SELECT list_column, item, count(*) AS occurrences FROM (
  SELECT 'tags' AS list_column, unnest({items('tags')}) AS item FROM catalogue
  UNION ALL
  SELECT 'similar_tracks', unnest({items('similar_tracks')}) FROM catalogue)
GROUP BY ALL
"""

TAG_ITEM_COUNTS_SQL = f"""
WITH f AS ({ITEM_OCCURRENCES_SQL})
SELECT list_column, item, occurrences, count(*) OVER (PARTITION BY list_column) AS distinct_items
FROM f
"""


def vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct comma-separated terms of name, artist, tags and similar_tracks."""
    return ex.vocabulary_sizes(_catalogue(spark, data_dir))


VOCABULARY_SIZES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT t) AS distinct_terms "
    f"FROM (SELECT unnest({items(c)}) AS t FROM catalogue WHERE {c} IS NOT NULL)"
    for c in ("name", "artist", "tags", "similar_tracks"))


def tag_co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent unordered pairs of distinct tags on one track."""
    return ex.tag_co_occurrence(_catalogue(spark, data_dir))


TAG_CO_OCCURRENCE_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, unnest(list_distinct({items('tags')})) AS tag FROM catalogue),
p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pair_count
      FROM t a JOIN t b ON a.rid = b.rid AND a.tag < b.tag GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, tag_a, tag_b) AS INTEGER) AS rank,
       tag_a, tag_b, pair_count
FROM p ORDER BY pair_count DESC, tag_a, tag_b LIMIT 10
"""


def playcount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles, max and nulls of playcount."""
    return ex.playcount_describe(spark, _catalogue(spark, data_dir))


PLAYCOUNT_DESCRIBE_SQL = f"""
WITH v AS (SELECT {num('playcount')} AS pc FROM catalogue)
SELECT count(pc) AS count, avg(pc) AS mean,
       CASE WHEN count(pc) >= 2 THEN stddev_samp(pc) END AS std, min(pc) AS min,
       quantile_cont(pc, 0.25) AS q25, quantile_cont(pc, 0.5) AS q50, quantile_cont(pc, 0.75) AS q75,
       max(pc) AS max, count(*) - count(pc) AS nulls
FROM v
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per catalogue column (empty text is not missing)."""
    return ex.null_counts(_catalogue(spark, data_dir))


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, "
    f"count(*) FILTER (WHERE {c} IS NULL) > 0 AS has_missing FROM catalogue"
    for c in ex.CATALOGUE_COLUMNS)


EXTREME_COLUMNS = {
    "request_log": ["latency_ms"],
    "metric_points": ["value"],
    "tuning_trials": ["learning_rate", "dropout_rate", "val_loss", "val_cosine"],
}


def extreme_values(spark: SparkSession, data_dir: str, threshold: float = 1e18) -> DataFrame:
    """Infinite and beyond-threshold values of the numeric monitoring columns."""
    prepare(spark)
    out = None
    for table, cols in EXTREME_COLUMNS.items():
        part = ex.extreme_counts(read_table(spark, data_dir, table).select(*cols), table, cols,
                                 threshold)
        out = part if out is None else out.unionByName(part)
    return out


EXTREME_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE isinf({c})) AS infinite, "
    f"count(*) FILTER (WHERE isfinite({c}) AND abs({c}) > 1e18) AS large, "
    f"count(*) FILTER (WHERE isinf({c}) OR (isfinite({c}) AND abs({c}) > 1e18)) > 0 AS any_extreme "
    f"FROM {t}"
    for t, cols in EXTREME_COLUMNS.items() for c in cols)


def consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each consistency rule of parsed tracks."""
    return ex.consistency_checks(_catalogue(spark, data_dir))


CONSISTENCY_CHECKS_SQL = f"""
WITH c AS (SELECT * FROM catalogue)
SELECT 'negative_playcount' AS rule, count(*) FILTER (WHERE {num('playcount')} < 0) AS violations FROM c
UNION ALL SELECT 'unparsed_playcount', count(*) FILTER (WHERE playcount IS NOT NULL AND {num('playcount')} IS NULL) FROM c
UNION ALL SELECT 'tags_text_but_empty', count(*) FILTER (WHERE tags IS NOT NULL AND len({items('tags')}) = 0) FROM c
UNION ALL SELECT 'similar_text_but_empty', count(*) FILTER (WHERE similar_tracks IS NOT NULL AND len({items('similar_tracks')}) = 0) FROM c
UNION ALL SELECT 'blank_name', count(*) FILTER (WHERE trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') FROM c
"""


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical raw rows: their track_id and number of copies."""
    return ex.duplicate_report(_catalogue(spark, data_dir))


DUPLICATE_REPORT_SQL = """
SELECT track_id, count(*) AS copies FROM catalogue
GROUP BY track_id, name, artist, album, playcount, tags, similar_tracks, ingested_at
HAVING count(*) > 1
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric track measures."""
    return ex.correlation_matrix(_catalogue(spark, data_dir))


_MEASURES_SQL = f"""
SELECT {num('playcount')} AS playcount,
       CASE WHEN {num('playcount')} >= 0 THEN ln(1 + {num('playcount')}) END AS log_playcount,
       CAST(len({items('tags')}) AS DOUBLE) AS num_tags,
       CAST(len({items('similar_tracks')}) AS DOUBLE) AS num_similar
FROM catalogue
"""

CORRELATION_MATRIX_SQL = "WITH m AS (" + _MEASURES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, "
    f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2 "
    f"AND stddev_samp({x}) FILTER (WHERE {y} IS NOT NULL) > 0 "
    f"AND stddev_samp({y}) FILTER (WHERE {x} IS NOT NULL) > 0 "
    f"THEN corr({y}, {x}) END AS correlation, "
    f"count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n FROM m"
    for x in ex.MEASURES for y in ex.MEASURES)


def playcount_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of ln(1 + playcount), empty bins included."""
    return ex.playcount_histogram(spark, _catalogue(spark, data_dir), bins)


_LOG_VALUES_SQL = f"""
SELECT ln(1 + {num('playcount')}) AS v FROM catalogue WHERE {num('playcount')} >= 0
"""

PLAYCOUNT_HISTOGRAM_SQL = f"""
WITH v AS ({_LOG_VALUES_SQL}), s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30 AS w FROM v),
b AS (SELECT CASE WHEN s.w > 0 THEN least(floor((v - s.lo) / s.w), 29) ELSE 0 END AS bin, count(*) AS c
      FROM v, s GROUP BY 1)
SELECT CAST(g.i AS INTEGER) AS bin, s.lo + g.i * s.w AS lower, s.lo + (g.i + 1) * s.w AS upper,
       coalesce(b.c, 0) AS count
FROM range(30) g(i) CROSS JOIN s LEFT JOIN b ON b.bin = g.i WHERE s.lo IS NOT NULL
"""


def playcount_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ln(1 + playcount) on an even grid of 200 points."""
    return ex.playcount_density(spark, _catalogue(spark, data_dir), points)


PLAYCOUNT_DENSITY_SQL = f"""
WITH v AS ({_LOG_VALUES_SQL}),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo, (hi - lo) / 199 AS step FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(i AS INTEGER) AS idx, lo + i * step AS x, h, n FROM range(200) r(i), p)
SELECT idx, x, sum(exp(-pow((x - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY idx, x, h, n
"""


def playcount_box_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box summary of playcount split by the has_tags and has_similar_tracks flags."""
    return ex.playcount_box_by_flag(_catalogue(spark, data_dir))


PLAYCOUNT_BOX_BY_FLAG_SQL = f"""
WITH b AS (
  SELECT 'has_tags' AS flag, CAST(len({items('tags')}) > 0 AS INTEGER) AS value, {num('playcount')} AS pc FROM catalogue
  UNION ALL
  SELECT 'has_similar_tracks', CAST(len({items('similar_tracks')}) > 0 AS INTEGER), {num('playcount')} FROM catalogue),
q AS (SELECT flag, value, count(pc) AS n, quantile_cont(pc, 0.25) AS q1, quantile_cont(pc, 0.5) AS median,
             quantile_cont(pc, 0.75) AS q3 FROM b WHERE pc IS NOT NULL GROUP BY ALL)
SELECT q.flag, q.value, n, q1, median, q3,
       min(pc) FILTER (WHERE pc >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(pc) FILTER (WHERE pc <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE pc < q1 - 1.5 * (q3 - q1) OR pc > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN b ON b.flag = q.flag AND b.value = q.value AND b.pc IS NOT NULL
GROUP BY q.flag, q.value, n, q1, median, q3
"""


def playcount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with playcount strictly outside the 1.5 IQR fences."""
    return ex.playcount_outliers(_catalogue(spark, data_dir))


PLAYCOUNT_OUTLIERS_SQL = f"""
WITH r AS (SELECT track_id, name, {num('playcount')} AS playcount FROM catalogue),
q AS (SELECT quantile_cont(playcount, 0.25) AS q1, quantile_cont(playcount, 0.75) AS q3 FROM r)
SELECT track_id, name, playcount FROM r, q
WHERE playcount < q1 - 1.5 * (q3 - q1) OR playcount > q3 + 1.5 * (q3 - q1)
"""


def tag_mean_playcount(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Mean playcount of tracks carrying each of the 20 most frequent tags."""
    return ex.tag_mean_playcount(_catalogue(spark, data_dir), n)


TAG_MEAN_PLAYCOUNT_SQL = f"""
WITH f AS (SELECT item AS tag, occurrences AS frequency FROM ({ITEM_OCCURRENCES_SQL}) WHERE list_column = 'tags'
           ORDER BY occurrences DESC, item LIMIT 20),
r AS (SELECT {num('playcount')} AS pc, unnest(list_distinct({items('tags')})) AS tag FROM catalogue),
m AS (SELECT f.tag, f.frequency, avg(r.pc) AS mean_playcount FROM f LEFT JOIN r ON r.tag = f.tag GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY mean_playcount DESC NULLS LAST, tag) AS INTEGER) AS rank,
       tag, frequency, mean_playcount FROM m
"""


def tag_track_rank_zip(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Top 20 tags and top 20 similar-track names side by side by rank."""
    return ex.tag_track_rank_zip(_catalogue(spark, data_dir), n)


TAG_TRACK_RANK_ZIP_SQL = f"""
WITH f AS ({ITEM_OCCURRENCES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY list_column ORDER BY occurrences DESC, item) AS rank FROM f),
t AS (SELECT rank, item AS tag, occurrences AS tag_count FROM r WHERE list_column = 'tags' AND rank <= 20),
s AS (SELECT rank, item AS track, occurrences AS track_count FROM r WHERE list_column = 'similar_tracks' AND rank <= 20)
SELECT CAST(coalesce(t.rank, s.rank) AS INTEGER) AS rank, tag, tag_count, track, track_count
FROM t FULL JOIN s ON t.rank = s.rank
"""


def top_artists_by_playcount(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The 20 artists with the highest mean playcount."""
    return ex.top_artists_by_playcount(_catalogue(spark, data_dir), n)


TOP_ARTISTS_BY_PLAYCOUNT_SQL = f"""
WITH a AS (SELECT artist, avg({num('playcount')}) AS mean_playcount, count({num('playcount')}) AS tracks
           FROM catalogue GROUP BY artist HAVING count({num('playcount')}) > 0)
SELECT CAST(row_number() OVER (ORDER BY mean_playcount DESC, artist) AS INTEGER) AS rank, artist,
       mean_playcount, tracks FROM a ORDER BY mean_playcount DESC, artist LIMIT 20
"""


def sample_tracks(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A repeatable sample of n tracks chosen by an MD5 hash of track_id."""
    return ex.sample_tracks(_catalogue(spark, data_dir), n)


SAMPLE_TRACKS_SQL = """
WITH d AS (SELECT track_id, any_value(name) AS name, any_value(artist) AS artist FROM catalogue GROUP BY track_id)
SELECT track_id, name, artist FROM d
ORDER BY ('0x' || substr(md5(CAST(track_id AS VARCHAR)), 1, 8))::UBIGINT, track_id LIMIT 5
"""


def global_top_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most frequent tags and similar-track names."""
    return ex.global_top_items(_catalogue(spark, data_dir), n)


GLOBAL_TOP_ITEMS_SQL = f"""
SELECT list_column, CAST(rank AS INTEGER) AS rank, item, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY list_column ORDER BY occurrences DESC, item) AS rank
  FROM ({ITEM_OCCURRENCES_SQL})) WHERE rank <= 10
"""


def artist_top_items(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each artist's three most frequent tags and similar-track names."""
    return ex.artist_top_items(_catalogue(spark, data_dir), n)


ARTIST_TOP_ITEMS_SQL = f"""
WITH i AS (
  SELECT artist, 'tags' AS list_column, unnest({items('tags')}) AS item FROM catalogue
  UNION ALL SELECT artist, 'similar_tracks', unnest({items('similar_tracks')}) FROM catalogue),
c AS (SELECT artist, list_column, item, count(*) AS occurrences FROM i GROUP BY ALL)
SELECT artist, list_column, CAST(rank AS INTEGER) AS rank, item, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY artist, list_column ORDER BY occurrences DESC, item) AS rank FROM c)
WHERE rank <= 3
"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no null column; logs the row counts before and after."""
    raw = _catalogue(spark, data_dir)
    kept = ex.drop_incomplete_rows(raw)
    before, after = raw.count(), kept.count()
    log.info("drop_incomplete_rows: %d rows before, %d after", before, after)
    return kept


DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM catalogue WHERE track_id IS NOT NULL AND name IS NOT NULL AND artist IS NOT NULL
  AND album IS NOT NULL AND playcount IS NOT NULL AND tags IS NOT NULL AND similar_tracks IS NOT NULL
  AND ingested_at IS NOT NULL
"""


def catalogue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature statistics of the raw catalogue: numeric playcount and text columns."""
    return ex.catalogue_profile(_catalogue(spark, data_dir))


CATALOGUE_PROFILE_SQL = f"""
WITH p AS (SELECT {num('playcount')} AS pc FROM catalogue),
t AS (SELECT 'name' AS feature, name AS value FROM catalogue UNION ALL SELECT 'artist', artist FROM catalogue
      UNION ALL SELECT 'album', album FROM catalogue),
vc AS (SELECT feature, value, count(*) AS c FROM t WHERE value IS NOT NULL GROUP BY ALL),
top AS (SELECT feature, list(value ORDER BY c DESC, value) AS top_values FROM (
          SELECT *, row_number() OVER (PARTITION BY feature ORDER BY c DESC, value) AS r FROM vc) WHERE r <= 10
        GROUP BY feature)
SELECT 'playcount' AS feature, count(pc) AS count, count(*) - count(pc) AS missing, avg(pc) AS mean,
       stddev_pop(pc) AS std_dev, count(*) FILTER (WHERE pc = 0) AS zeros, min(pc) AS min,
       quantile_cont(pc, 0.5) AS median, max(pc) AS max, CAST(NULL AS BIGINT) AS distinct,
       CAST(NULL AS DOUBLE) AS mean_length, CAST(NULL AS VARCHAR[]) AS top_values FROM p
UNION ALL
SELECT t.feature, count(value), count(*) - count(value), NULL, NULL, NULL, NULL, NULL, NULL,
       count(DISTINCT value), avg(length(value)), any_value(top.top_values)
FROM t LEFT JOIN top ON top.feature = t.feature GROUP BY t.feature
"""
