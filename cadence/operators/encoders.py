"""Fitted encoders over the cleaned catalogue: label vocabulary, TF-IDF,
one-hot levels and standardization.

Each ``fit_*`` returns the learned state as a small DataFrame (or bounded
scalars) and each ``apply_*`` joins it to rows, so state fitted on training
rows can be applied to serving rows.  Vocabularies with a proven cap are
broadcast; uncapped ones are joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.text import tokenize
from cadence.operators.ordering import dense_positions


# ---------------------------------------------------------------- labels

def fit_label_vocabulary(clean: DataFrame, column: str = "similar_tracks") -> DataFrame:
    """(label_id, label, tracks): distinct list items sorted by code point."""
    labels = (clean.select("track_id", F.explode(F.array_distinct(column)).alias("label"))
              .groupBy("label").agg(F.count("*").alias("tracks")))
    return dense_positions(labels, ["label"], "label_id").select(
        F.col("label_id").cast("int"), "label", "tracks")


def apply_label_ids(clean: DataFrame, vocabulary: DataFrame,
                    column: str = "similar_tracks") -> DataFrame:
    """(track_id, label_ids, num_labels): ascending distinct ids of the track's labels."""
    items = clean.select("track_id", F.explode(F.array_distinct(column)).alias("label"))
    ids = (items.join(vocabulary.select("label", "label_id"), "label")
           .groupBy("track_id").agg(F.array_sort(F.collect_set("label_id")).alias("label_ids")))
    out = clean.select("track_id").join(ids, "track_id", "left")
    label_ids = F.coalesce("label_ids", F.array().cast("array<int>"))
    return out.select("track_id", label_ids.alias("label_ids"), F.size(label_ids).alias("num_labels"))


def decode_label_ids(encoded: DataFrame, vocabulary: DataFrame, ids: str, out: str) -> DataFrame:
    """Add the labels behind the ids of each track, in id order."""
    items = encoded.select("track_id", F.explode(ids).alias("label_id")).join(vocabulary.select("label_id", "label"), "label_id")
    labels = items.groupBy("track_id").agg(F.transform(
        F.array_sort(F.collect_set(F.struct("label_id", "label"))), lambda x: x["label"]).alias(out))
    return encoded.join(labels, "track_id", "left").withColumn(out, F.coalesce(out, F.array().cast("array<string>")))


# ---------------------------------------------------------------- TF-IDF

def term_counts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, term, tf) for every term of every document."""
    return (docs.select(key, F.explode(tokenize(text)).alias("term"))
            .groupBy(key, "term").agg(F.count("*").alias("tf")))


def fit_idf(tf: DataFrame, key: str, n_docs: int, cap: int | None) -> DataFrame:
    """(term, idf) for the kept terms; with a cap, the most frequent ones (ties by term)."""
    stats = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(key).alias("df"))
    if cap is not None:
        stats = stats.orderBy(F.desc("total"), F.asc("term")).limit(cap)
    idf = F.log(F.lit(1.0 + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return stats.select("term", idf.alias("idf"))


def apply_tfidf(tf: DataFrame, key: str, idf: DataFrame, broadcast_vocab: bool) -> DataFrame:
    """(key, term, weight): tf * idf over kept terms, L2-normalized per document."""
    vocab = F.broadcast(idf) if broadcast_vocab else idf
    w = tf.join(vocab, "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norms = w.groupBy(key).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return (w.join(norms, key).select(key, "term", (F.col("raw") / F.col("norm")).alias("weight")))


def tag_tfidf(clean: DataFrame, cap: int = 300) -> DataFrame:
    docs = clean.select("track_id", F.array_join("tags", ", ").alias("text"))
    n_docs = clean.count()
    tf = term_counts(docs, "track_id", "text")
    idf = fit_idf(tf, "track_id", n_docs, cap)
    # The capped vocabulary has at most `cap` rows; number its terms in order.
    idf = idf.withColumn("term_index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    weights = apply_tfidf(tf, "track_id", idf.select("term", "idf"), broadcast_vocab=True)
    return weights.join(F.broadcast(idf.select("term", "term_index")), "term").select(
        "track_id", "term", "term_index", "weight")


def distinct_value_tfidf(clean: DataFrame, column: str, cap: int | None) -> DataFrame:
    """TF-IDF fitted on the distinct non-null values of a column, mapped back to tracks."""
    docs = clean.select(F.col(column).alias("doc")).where(F.col("doc").isNotNull()).distinct()
    n_docs = docs.count()
    tf = term_counts(docs, "doc", "doc")
    idf = fit_idf(tf, "doc", n_docs, cap)
    vectors = apply_tfidf(tf, "doc", idf, broadcast_vocab=cap is not None)
    return (clean.select("track_id", F.col(column).alias("doc")).join(vectors, "doc")
            .select("track_id", F.lit(column).alias("column_name"), "term", "weight"))


# ---------------------------------------------------------------- one-hot

def fit_levels(df: DataFrame, columns: list[str], missing: str = "missing") -> DataFrame:
    """(column_name, level, level_index, levels): sorted distinct values per column."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(missing)).alias("level"))
        for c in columns])).alias("s")).select("s.*").distinct()
    w = Window.partitionBy("column_name").orderBy("level")
    return stacked.select(
        "column_name", "level", (F.row_number().over(w) - 1).cast("int").alias("level_index"),
        F.count("*").over(Window.partitionBy("column_name")).cast("int").alias("levels"))


def apply_levels(df: DataFrame, key: str, columns: list[str], levels: DataFrame,
                 missing: str = "missing") -> DataFrame:
    """(key, column_name, level, level_index, levels); unseen levels get a null index."""
    stacked = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(missing)).alias("level"))
        for c in columns])).alias("s")).select(key, "s.*")
    sizes = levels.groupBy("column_name").agg(F.max("levels").alias("n_levels"))
    return (stacked.join(levels.select("column_name", "level", "level_index"),
                         ["column_name", "level"], "left")
            .join(sizes, "column_name", "left")
            .select(key, "column_name", "level", "level_index",
                    F.coalesce("n_levels", F.lit(0)).cast("int").alias("levels")))


# ---------------------------------------------------------------- scaling

def fit_standardizer(wide: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Per feature (mean, scale): the mean of non-null values and the population
    deviation after mean imputation, with scale 1 for a zero deviation."""
    means = wide.agg(*[F.avg(c).alias(c) for c in features]).first()
    imputed = wide.select(*[F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c)
                            for c in features])
    devs = imputed.agg(*[F.stddev_pop(c).alias(c) for c in features]).first()
    out = {}
    for c in features:
        m, d = means[c], devs[c]
        scale = 1.0 if d is None or d == 0 else d
        out[c] = (m, scale)
    return out


def apply_standardizer(wide: DataFrame, key: str, state: dict[str, tuple[float, float]]) -> DataFrame:
    """(key, feature, value, mean, scale) with non-finite results set to 0."""
    parts = []
    for c, (m, s) in state.items():
        m_lit = F.lit(m).cast("double")
        x = F.coalesce(F.col(c).cast("double"), m_lit)
        z = (x - m_lit) / F.lit(s).cast("double")
        z = F.when(z.isNull() | F.isnan(z) | (F.abs(z) == F.lit(float("inf"))), F.lit(0.0)).otherwise(z)
        parts.append(F.struct(F.lit(c).alias("feature"), z.alias("value"),
                              m_lit.alias("mean"), F.lit(s).cast("double").alias("scale")))
    return wide.select(key, F.explode(F.array(*parts)).alias("s")).select(key, "s.*")


# ---------------------------------------------------------------- schema

def infer_schema(clean: DataFrame, domain_max: int = 100) -> DataFrame:
    """(feature, type, required, domain) for the cleaned track columns."""
    spark: SparkSession = clean.sparkSession
    text = ["name", "artist", "album"]
    lists = ["tags", "similar_tracks"]
    nulls = clean.agg(*[F.count_if(F.col(c).isNull()).alias(c)
                        for c in text + lists + ["playcount"]]).first()
    values = clean.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("feature"), F.array(F.col(c)).alias("v")) for c in text],
        *[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in lists],
    )).alias("s")).select("s.feature", F.explode("s.v").alias("value")).where(
        F.col("value").isNotNull()).distinct()
    sizes = {r["feature"]: r["n"] for r in values.groupBy("feature").agg(F.count("*").alias("n")).collect()}
    small = [f for f in text + lists if sizes.get(f, 0) <= domain_max]
    domains = {}
    if small:
        for r in (values.where(F.col("feature").isin(small)).groupBy("feature")
                  .agg(F.array_sort(F.collect_list("value")).alias("d")).collect()):
            domains[r["feature"]] = r["d"]
    rows = [("playcount", "FLOAT", nulls["playcount"] == 0, None)]
    for f in text + lists:
        dom = domains.get(f, [] if sizes.get(f, 0) == 0 else None) if f in small else None
        rows.append((f, "STRING", nulls[f] == 0, dom))
    return spark.createDataFrame(rows, "feature string, type string, required boolean, domain array<string>")
