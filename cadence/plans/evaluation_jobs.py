"""Evaluation jobs over held-out scores (``test_scores``, ``label_popularity``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import metrics as mt
from cadence.operators.similarity import group_top_n
from cadence.session import prepare
from cadence.sources.store import latest_version, output_root
from cadence.sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "test_scores")


def _rows(spark, data_dir):
    return mt.prepare_rows(_scores(spark, data_dir))


def cosine_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, mean cosine between true label vectors and score vectors."""
    return mt.cosine_score(_rows(spark, data_dir))


def loss_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, mean clipped binary cross-entropy and cell accuracy at 0.5."""
    return mt.loss_accuracy(_rows(spark, data_dir))


def weighted_prf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, support-weighted precision, recall and F1 over labels."""
    return mt.weighted_prf(_rows(spark, data_dir))


def ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, mean NDCG of the full label ranking with tied scores averaged."""
    return mt.ndcg(_rows(spark, data_dir))


def map_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per run, mean average precision of the ten best-scored labels."""
    return mt.map_at_k(_rows(spark, data_dir), k)


def prf_at_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per run, precision, recall and F1 of the five best-scored labels."""
    return mt.prf_at_k(_rows(spark, data_dir), k)


def score_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, mean squared and mean absolute error of scores against true labels."""
    return mt.score_errors(_rows(spark, data_dir))


SCORE_ERRORS_SQL = """
SELECT run_id, count(DISTINCT rid) AS rows, avg((y - s) * (y - s)) AS mse, avg(abs(y - s)) AS mae FROM (
  SELECT run_id, rid, CAST(scores[i + 1] AS DOUBLE) AS s, CAST(list_contains(truth, i) AS INT) AS y
  FROM (SELECT *, row_number() OVER () AS rid FROM test_scores
        WHERE truth IS NOT NULL AND len(scores) = 64
          AND len(list_filter(scores, lambda x: x IS NULL OR isnan(x))) = 0), range(64) r(i))
GROUP BY run_id
"""


def exact_match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, share of rows whose thresholded scores equal the truth everywhere."""
    return mt.exact_match_accuracy(_rows(spark, data_dir))


def top_k_labels(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per usable test row, its five best-scored labels."""
    return mt.top_k_labels(_scores(spark, data_dir), k)


def label_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, distinct labels over all slots of the five-best lists."""
    return mt.label_diversity(_scores(spark, data_dir))


def label_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, mean of -log2(popularity) over the five-best lists."""
    pop = read_table(spark, data_dir, "label_popularity")
    return mt.label_novelty(_scores(spark, data_dir), pop)


def recommend_similar_tracks(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per run and track, the five tracks with the largest raw dot product of scores."""
    rows = _scores(spark, data_dir).where(mt.usable_scores(F.col("scores"), 64))
    return group_top_n(rows, "run_id", "track_id", "scores", 64, n)


EVAL_METRICS = ("mean_cosine", "loss", "accuracy", "precision", "recall", "f1", "ndcg", "map",
                "precision_at_5", "recall_at_5", "f1_at_5", "exact_match", "diversity", "novelty")


def test_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_id, metric, value) for every test metric of every run."""
    rows = _rows(spark, data_dir)
    scores = _scores(spark, data_dir)
    pop = read_table(spark, data_dir, "label_popularity")
    wide = (mt.cosine_score(rows).select("run_id", "mean_cosine")
            .join(mt.loss_accuracy(rows).select("run_id", "loss", "accuracy"), "run_id", "full")
            .join(mt.weighted_prf(rows).select("run_id", "precision", "recall", "f1"), "run_id", "full")
            .join(mt.ndcg(rows).select("run_id", "ndcg"), "run_id", "full")
            .join(mt.map_at_k(rows).select("run_id", "map"), "run_id", "full")
            .join(mt.prf_at_k(rows).select("run_id", F.col("precision").alias("precision_at_5"),
                                           F.col("recall").alias("recall_at_5"),
                                           F.col("f1").alias("f1_at_5")), "run_id", "full")
            .join(mt.exact_match_accuracy(rows).select("run_id", F.col("accuracy").alias("exact_match")),
                  "run_id", "full")
            .join(mt.label_diversity(scores).select("run_id", "diversity"), "run_id", "full")
            .join(mt.label_novelty(scores, pop).select("run_id", "novelty"), "run_id", "full"))
    return wide.unpivot("run_id", list(EVAL_METRICS), "metric", "value").where(
        F.col("value").isNotNull())


def merge_metrics(saved: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Union saved and fresh (run_id, metric, value) rows; the fresh value wins per metric."""
    tagged = fresh.withColumn("priority", F.lit(1)).withColumn("source", F.lit("test"))
    if saved is not None:
        tagged = tagged.unionByName(saved.select("run_id", "metric", F.col("value").cast("double"))
                                    .withColumn("priority", F.lit(0)).withColumn("source", F.lit("training")))
    return tagged.groupBy("run_id", "metric").agg(
        F.max_by("value", "priority").alias("value"), F.max_by("source", "priority").alias("source"))


def evaluation_report(spark: SparkSession, data_dir: str, saved_metrics: str | None = None) -> DataFrame:
    """Per run, all test metrics merged with saved training metrics (fresh values win).

    ``saved_metrics`` is a Parquet table of (run_id, metric, value).  By default every run gets the
    metrics that the training job saved with the newest model, if there is one.
    """
    fresh = test_metrics_long(spark, data_dir)
    if saved_metrics:
        return merge_metrics(spark.read.parquet(saved_metrics), fresh)
    model = latest_version(spark, output_root(spark, "model"))
    if model is None:
        return merge_metrics(None, fresh)
    # A model has a dozen metrics.
    trained = [F.struct(F.lit(r["metric"]).alias("metric"), F.lit(r["value"]).alias("value"))
               for r in spark.read.parquet(f"{model}/metrics").collect()]
    runs = _scores(spark, data_dir).select("run_id").distinct()
    return merge_metrics(runs.select("run_id", F.explode(F.array(*trained)).alias("m")).select("run_id", "m.*"), fresh)


_ROWS_SQL = """
WITH r AS (
  SELECT run_id, track_id, list_transform(scores, lambda x: CAST(x AS DOUBLE)) AS s,
         list_distinct(list_filter(truth, lambda t: t IS NOT NULL AND t >= 0 AND t < 64)) AS t
  FROM test_scores
  WHERE scores IS NOT NULL AND len(scores) = 64 AND truth IS NOT NULL
    AND len(list_filter(scores, lambda x: x IS NULL OR isnan(x))) = 0),
y AS (SELECT *, list_transform(range(64), lambda i: CASE WHEN list_contains(t, i) THEN 1.0 ELSE 0.0 END) AS y FROM r)
"""

COSINE_SCORE_SQL = _ROWS_SQL + """
SELECT run_id, count(*) AS rows, avg(CASE WHEN len(t) = 0 OR list_dot_product(s, s) = 0 THEN 0.0
  ELSE list_dot_product(y, s) / (sqrt(len(t)) * sqrt(list_dot_product(s, s))) END) AS mean_cosine
FROM y GROUP BY run_id
"""

LOSS_ACCURACY_SQL = _ROWS_SQL + """
, c AS (SELECT run_id, unnest(y) AS yy, unnest(s) AS ss FROM y)
SELECT run_id, count(*) // 64 AS rows,
  avg(-(yy * ln(least(greatest(ss, 1e-7), 1 - 1e-7)) + (1 - yy) * ln(1 - least(greatest(ss, 1e-7), 1 - 1e-7)))) AS loss,
  avg(CASE WHEN (ss > 0.5) = (yy = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM c GROUP BY run_id
"""

WEIGHTED_PRF_SQL = _ROWS_SQL + """
, c AS (SELECT run_id, unnest(range(64)) AS label, unnest(y) AS yy, unnest(s) AS ss FROM y),
l AS (SELECT run_id, label, sum(yy * (ss > 0.5)::INT) AS tp, sum((1 - yy) * (ss > 0.5)::INT) AS fp,
             sum(yy * (1 - (ss > 0.5)::INT)) AS fn FROM c GROUP BY ALL),
m AS (SELECT run_id, tp + fn AS sup,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r FROM l),
a AS (SELECT run_id, sum(sup) AS tot, sum(p * sup) AS wp, sum(r * sup) AS wr,
        sum(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END * sup) AS wf FROM m GROUP BY run_id)
SELECT a.run_id, n.rows, CASE WHEN tot > 0 THEN wp / tot ELSE 0 END AS precision,
       CASE WHEN tot > 0 THEN wr / tot ELSE 0 END AS recall, CASE WHEN tot > 0 THEN wf / tot ELSE 0 END AS f1
FROM a JOIN (SELECT run_id, count(*) AS rows FROM y GROUP BY run_id) n USING (run_id)
"""

NDCG_SQL = _ROWS_SQL + """
, c AS (SELECT run_id, rid, yy, ss, s FROM (SELECT *, row_number() OVER () AS rid FROM y)
        , LATERAL (SELECT unnest(y) AS yy, unnest(s) AS ss)),
g AS (SELECT run_id, rid, yy, len(list_filter(s, lambda v: v > ss)) AS above,
             len(list_filter(s, lambda v: v = ss)) AS ties FROM c),
d AS (SELECT run_id, rid,
        sum(CASE WHEN yy > 0 THEN list_sum(list_transform(range(above + 1, above + ties + 1),
            lambda r: 1.0 / log2(r + 1))) / ties ELSE 0 END) AS dcg,
        sum(yy) AS m FROM g GROUP BY ALL),
v AS (SELECT run_id, CASE WHEN m > 0 THEN dcg / list_sum(list_transform(range(1, CAST(m AS BIGINT) + 1),
            lambda r: 1.0 / log2(r + 1))) ELSE 0 END AS val FROM d)
SELECT run_id, count(*) AS rows, avg(val) AS ndcg FROM v GROUP BY run_id
"""

_RANKED_SQL = _ROWS_SQL + """
, k AS (SELECT run_id, t, list_transform(list_sort(list_transform(s, lambda x, i: {'neg': -x, 'label': i - 1})),
          lambda p: p.label) AS ranked FROM y)
"""

MAP_AT_K_SQL = _RANKED_SQL + """
, h AS (SELECT run_id, t, list_transform(ranked[1:10], lambda l: CASE WHEN list_contains(t, l) THEN 1 ELSE 0 END) AS hits FROM k)
SELECT run_id, count(*) AS rows, avg(CASE WHEN least(len(t), 10) > 0 THEN
  list_sum(list_transform(hits, lambda x, i: CASE WHEN x = 1 THEN list_sum(hits[1:i]) / i ELSE 0.0 END)) / least(len(t), 10)
  ELSE 0.0 END) AS map
FROM h GROUP BY run_id
"""

PRF_AT_K_SQL = _RANKED_SQL + """
, h AS (SELECT run_id, t, len(list_intersect(ranked[1:5], t)) AS hits FROM k),
a AS (SELECT run_id, count(*) AS rows, avg(hits / 5) AS p,
        coalesce(avg(CASE WHEN len(t) > 0 THEN hits / len(t) END), 0) AS r FROM h GROUP BY run_id)
SELECT run_id, rows, p AS precision, r AS recall, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM a
"""

EXACT_MATCH_ACCURACY_SQL = _ROWS_SQL + """
, m AS (SELECT run_id, len(list_filter(range(64), lambda i: (s[i + 1] > 0.5) <> (y[i + 1] = 1))) = 0 AS ok FROM y)
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE ok) AS matches,
       count(*) FILTER (WHERE ok) / count(*) AS accuracy FROM m GROUP BY run_id
"""

_LISTS_SQL = """
WITH u AS (SELECT run_id, track_id, scores FROM test_scores
           WHERE scores IS NOT NULL AND len(scores) = 64 AND len(list_filter(scores, lambda x: x IS NULL OR isnan(x))) = 0),
l AS (SELECT run_id, track_id, scores, row_number() OVER () AS lid,
        list_transform(list_sort(list_transform(scores, lambda x, i: {'neg': -x, 'label': i - 1}))[1:5],
          lambda p: p.label) AS labels FROM u)
"""

TOP_K_LABELS_SQL = _LISTS_SQL + """
, q AS (SELECT *, row_number() OVER (PARTITION BY run_id, track_id ORDER BY scores) AS row_seq FROM l)
SELECT run_id, track_id, CAST(row_seq AS INTEGER) AS row_seq, CAST(r AS INTEGER) AS rank,
       CAST(labels[r] AS INTEGER) AS label, scores[labels[r] + 1] AS score
FROM q, range(1, 6) g(r)
"""

LABEL_DIVERSITY_SQL = _LISTS_SQL + """
SELECT run_id, count(DISTINCT lid) AS lists, count(DISTINCT lab) AS distinct_labels,
       count(DISTINCT lab) / (count(DISTINCT lid) * 5) AS diversity
FROM (SELECT run_id, lid, unnest(labels) AS lab FROM l) GROUP BY run_id
"""

LABEL_NOVELTY_SQL = _LISTS_SQL + """
, p AS (SELECT run_id, label, avg(popularity) AS p FROM label_popularity GROUP BY ALL),
i AS (SELECT run_id, lid, unnest(labels) AS label FROM l),
pl AS (SELECT i.run_id, lid, avg(-log2(coalesce(p.p, 0.01))) AS n FROM i LEFT JOIN p USING (run_id, label) GROUP BY ALL)
SELECT run_id, count(*) AS lists, avg(n) AS novelty FROM pl GROUP BY run_id
"""

RECOMMEND_SIMILAR_TRACKS_SQL = """
WITH u AS (SELECT run_id, track_id, list_transform(scores, lambda x: CAST(x AS DOUBLE)) AS s FROM test_scores
           WHERE scores IS NOT NULL AND len(scores) = 64 AND len(list_filter(scores, lambda x: x IS NULL OR isnan(x))) = 0),
p AS (SELECT a.run_id, a.track_id, b.track_id AS similar_track_id, max(list_dot_product(a.s, b.s)) AS score
      FROM u a JOIN u b ON a.run_id = b.run_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, track_id ORDER BY score DESC, similar_track_id) AS rank FROM p)
SELECT run_id, track_id, CAST(rank AS INTEGER) AS rank, similar_track_id, score FROM r WHERE rank <= 5
"""
