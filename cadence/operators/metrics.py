"""Ranking and multi-label metrics over rows of (truth ids, score vector).

Score vectors are short (one score per label), so per-row work runs as
higher-order array expressions inside codegen; per-run results are plain
partial-then-final aggregates.  Only per-label counts (labels x runs rows)
are exploded, never rows x labels after the map-side combine.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-7


def usable_scores(scores: Column, width: int) -> Column:
    """The array is present, has ``width`` entries and no null or NaN entry."""
    return (scores.isNotNull() & (F.size(scores) == width)
            & F.forall(scores, lambda x: x.isNotNull() & ~F.isnan(x)))


def prepare_rows(df: DataFrame, width: int = 64, need_truth: bool = True) -> DataFrame:
    """Usable rows with ``s`` (double scores) and ``y`` (0/1 vector of distinct truth ids)."""
    ok = usable_scores(F.col("scores"), width)
    if need_truth:
        ok = ok & F.col("truth").isNotNull()
    rows = df.where(ok)
    truth = F.array_distinct(F.filter(F.coalesce("truth", F.array().cast("array<int>")),
                                      lambda t: t.isNotNull() & (t >= 0) & (t < width)))
    return rows.select(
        "*", F.transform("scores", lambda x: x.cast("double")).alias("s"), truth.alias("t"),
        F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                    lambda i: F.array_contains(truth, i).cast("double")).alias("y"))


def _dot(a, b) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def ranked_labels(s: Column, k: int) -> Column:
    """Labels by score descending, ties by label ascending, the first k."""
    pairs = F.transform(s, lambda x, i: F.struct((-x).alias("neg"), i.alias("label")))
    return F.transform(F.slice(F.array_sort(pairs), 1, k), lambda p: p["label"])


def cosine_score(rows: DataFrame) -> DataFrame:
    dot = _dot("y", "s")
    ny = F.sqrt(F.size("t").cast("double"))
    ns = F.sqrt(_dot("s", "s"))
    cos = F.when((ny == 0) | (ns == 0), F.lit(0.0)).otherwise(dot / (ny * ns))
    return rows.groupBy("run_id").agg(F.count("*").alias("rows"), F.avg(cos).alias("mean_cosine"))


def loss_accuracy(rows: DataFrame, width: int = 64) -> DataFrame:
    clipped = F.transform("s", lambda x: F.least(F.greatest(x, F.lit(EPS)), F.lit(1 - EPS)))
    bce = F.aggregate(F.zip_with("y", clipped, lambda y, p: -(y * F.log(p) + (1 - y) * F.log(1 - p))),
                      F.lit(0.0), lambda a, v: a + v)
    hits = F.aggregate(F.zip_with("y", "s", lambda y, p: ((p > 0.5).cast("double") == y).cast("double")),
                       F.lit(0.0), lambda a, v: a + v)
    return rows.groupBy("run_id").agg(
        F.count("*").alias("rows"), (F.sum(bce) / (F.count("*") * width)).alias("loss"),
        (F.sum(hits) / (F.count("*") * width)).alias("accuracy"))


def weighted_prf(rows: DataFrame) -> DataFrame:
    cells = rows.select("run_id", F.posexplode(F.zip_with("y", "s", lambda y, p: F.struct(
        y.alias("y"), (p > 0.5).cast("double").alias("p")))).alias("label", "c"))
    per_label = cells.groupBy("run_id", "label").agg(
        F.sum(F.col("c.y") * F.col("c.p")).alias("tp"),
        F.sum((1 - F.col("c.y")) * F.col("c.p")).alias("fp"),
        F.sum(F.col("c.y") * (1 - F.col("c.p"))).alias("fn"))
    p = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    r = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    scored = per_label.select("run_id", p.alias("p"), r.alias("r"),
                              (F.col("tp") + F.col("fn")).alias("support"))
    f1 = F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    tot = F.sum("support")
    agg = scored.groupBy("run_id").agg(
        tot.alias("tot"), F.sum(F.col("p") * F.col("support")).alias("wp"),
        F.sum(F.col("r") * F.col("support")).alias("wr"), F.sum(f1 * F.col("support")).alias("wf"))
    counts = rows.groupBy("run_id").agg(F.count("*").alias("rows"))

    def w(c):
        return F.when(F.col("tot") > 0, F.col(c) / F.col("tot")).otherwise(0.0)
    return counts.join(agg, "run_id").select("run_id", "rows", w("wp").alias("precision"),
                                             w("wr").alias("recall"), w("wf").alias("f1"))


def _discount_sum(lo: Column, hi: Column) -> Column:
    """Sum of 1/log2(r+1) for r in [lo, hi]."""
    return F.aggregate(F.sequence(lo, hi), F.lit(0.0),
                       lambda acc, r: acc + F.lit(1.0) / F.log2(r + 1))


def ndcg(rows: DataFrame) -> DataFrame:
    def tied_discount(x):
        above = F.size(F.filter("s", lambda v: v > x))
        ties = F.size(F.filter("s", lambda v: v == x))
        return _discount_sum(above + 1, above + ties) / ties
    gains = F.zip_with("y", "s", lambda y, x: F.when(y > 0, tied_discount(x)).otherwise(F.lit(0.0)))
    dcg = F.aggregate(gains, F.lit(0.0), lambda a, v: a + v)
    m = F.size("t")
    ideal = F.when(m > 0, _discount_sum(F.lit(1), m)).otherwise(F.lit(0.0))
    val = F.when(ideal > 0, dcg / ideal).otherwise(F.lit(0.0))
    return rows.groupBy("run_id").agg(F.count("*").alias("rows"), F.avg(val).alias("ndcg"))


def average_precision(ranked: Column, truth: Column, k: int) -> Column:
    hits = F.transform(ranked, lambda lab: F.array_contains(truth, lab).cast("int"))
    prec = F.transform(hits, lambda h, i: F.when(
        h == 1, F.aggregate(F.slice(hits, 1, i + 1), F.lit(0), lambda a, v: a + v) / (i + 1))
        .otherwise(F.lit(0.0)))
    total = F.aggregate(prec, F.lit(0.0), lambda a, v: a + v)
    denom = F.least(F.size(truth), F.lit(k))
    return F.when(denom > 0, total / denom).otherwise(F.lit(0.0))


def map_at_k(rows: DataFrame, k: int = 10) -> DataFrame:
    ap = average_precision(ranked_labels(F.col("s"), k), F.col("t"), k)
    return rows.groupBy("run_id").agg(F.count("*").alias("rows"), F.avg(ap).alias("map"))


def prf_at_k(rows: DataFrame, k: int = 5) -> DataFrame:
    top = ranked_labels(F.col("s"), k)
    hits = F.size(F.array_intersect(top, F.col("t")))
    rec = F.when(F.size("t") > 0, hits / F.size("t"))
    agg = rows.groupBy("run_id").agg(F.count("*").alias("rows"), F.avg(hits / F.lit(k)).alias("precision"),
                                     F.avg(rec).alias("recall"))
    p, r = F.col("precision"), F.coalesce(F.col("recall"), F.lit(0.0))
    return agg.select("run_id", "rows", "precision", r.alias("recall"),
                      F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0).alias("f1"))


def score_errors(rows: DataFrame, width: int = 64) -> DataFrame:
    """Mean squared and mean absolute difference of scores and 0/1 labels, over all rows and labels."""
    gaps = F.zip_with("y", "s", lambda y, s: F.abs(y - s))
    total = lambda f: F.aggregate(gaps, F.lit(0.0), f)
    return rows.groupBy("run_id").agg(
        F.count("*").alias("rows"), (F.sum(total(lambda a, g: a + g * g)) / (width * F.count("*"))).alias("mse"),
        (F.sum(total(lambda a, g: a + g)) / (width * F.count("*"))).alias("mae"))


def exact_match_accuracy(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    match = F.forall(F.zip_with("y", "s", lambda y, p: (p > threshold).cast("double") == y), lambda b: b)
    return rows.groupBy("run_id").agg(F.count("*").alias("rows"),
                                      F.count_if(match).alias("matches")).withColumn(
        "accuracy", F.col("matches") / F.col("rows"))


def top_k_labels(df: DataFrame, k: int = 5, width: int = 64) -> DataFrame:
    rows = df.where(usable_scores(F.col("scores"), width))
    seq = F.row_number().over(Window.partitionBy("run_id", "track_id").orderBy("scores"))
    ranked = rows.select("run_id", "track_id", seq.cast("int").alias("row_seq"),
                         F.slice(F.array_sort(F.transform("scores", lambda x, i: F.struct(
                             (-x).alias("neg"), i.alias("label"), x.alias("score")))), 1, k).alias("top"))
    return ranked.select("run_id", "track_id", "row_seq",
                         F.posexplode("top").alias("pos", "l")).select(
        "run_id", "track_id", "row_seq", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("l.label").cast("int").alias("label"), F.col("l.score").alias("score"))


def top_lists(df: DataFrame, k: int = 5, width: int = 64) -> DataFrame:
    rows = df.where(usable_scores(F.col("scores"), width))
    return rows.select("run_id", ranked_labels(F.col("scores"), k).alias("labels"))


def label_diversity(df: DataFrame, k: int = 5, width: int = 64) -> DataFrame:
    lists = top_lists(df, k, width)
    counts = lists.groupBy("run_id").agg(F.count("*").alias("lists"))
    distinct = (lists.select("run_id", F.explode("labels").alias("label")).distinct()
                .groupBy("run_id").agg(F.count("*").alias("distinct_labels")))
    return counts.join(distinct, "run_id", "left").select(
        "run_id", "lists", F.coalesce("distinct_labels", F.lit(0)).alias("distinct_labels"),
        (F.coalesce("distinct_labels", F.lit(0)) / (F.col("lists") * k)).alias("diversity"))


def label_novelty(df: DataFrame, popularity: DataFrame, k: int = 5, unknown: float = 0.01,
                  width: int = 64) -> DataFrame:
    lists = top_lists(df, k, width).withColumn("list_id", F.monotonically_increasing_id())
    pop = popularity.groupBy("run_id", "label").agg(F.avg("popularity").alias("p"))
    items = lists.select("run_id", "list_id", F.explode("labels").alias("label"))
    nov = (items.join(pop, ["run_id", "label"], "left")
           .select("run_id", "list_id", (-F.log2(F.coalesce("p", F.lit(unknown)))).alias("n")))
    per_list = nov.groupBy("run_id", "list_id").agg(F.avg("n").alias("n"))
    return per_list.groupBy("run_id").agg(F.count("*").alias("lists"), F.avg("n").alias("novelty"))


