"""Mix sources to target weights by a low-discrepancy schedule.

Each source gets a target number of words.  The mix is a sequence of equal
slots.  Slot k sits at the golden-ratio lattice point k * g mod n, and belongs to
the source whose stretch of the cumulative weights holds that point, so every part
of the mix is close to the target shares and every source gets exactly its number
of slots.  The shuffled documents of a source lie end to end, are cut into blocks of
one slot, and are gone through again when the target asks for more than there is;
the r-th slot of a source takes its r-th block.

Ranks and running sums go through fixed buckets, so no window spans a source.

Defined results: a null or blank text has size 0 and is never taken; null is a
source of its own and comes last; an empty table gives an empty table; repeated rows
count as separate documents; other input columns, whatever their names, are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.texts import read, settle, word_count

GOLDEN = 0.6180339887498949
WEIGHTS = (5.0, 2.0, 1.0)
BUCKETS = 2048
SLOT_RUN = 65536
CELL = 1024


def running_total(df: DataFrame, bucket: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same ``source_key`` that come before.

    Rows are ordered by ``bucket``, then by ``order``.  The total of each bucket is
    summed first, so a window holds one bucket or one row per bucket.
    """
    df = df.withColumn("_bucket", bucket).withColumn("_value", value)
    earlier = Window.partitionBy("source_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("source_key", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy("source_key", "_bucket").agg(F.sum("_value").alias("_total"))
              .select("source_key", "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")))
    return (df.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(starts, ["source_key", "_bucket"])
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_bucket", "_value", "_start", "_inside"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """The target of each source; ``sizes`` has source_key, source and source_size.

    ``weights`` repeat over the sources in code-point order, null last, and the
    targets sum to ``total_share`` of all sizes.  A target above ``most_repeats`` times
    its source's size stops there and the excess is shared again by weight until none is
    above: source i gets min(cap_i, level * weight_i).  With sources sorted by
    cap_i / weight_i, the level follows from running sums.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    fill = Window.orderBy("fullness", F.col("source").isNull(), "source")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    table = F.array(*[F.lit(float(w)) for w in weights])
    out = sizes.withColumn("weight", F.get(table, (F.row_number().over(order) - 1) % len(weights)))
    out = out.withColumn("cap", most_repeats * F.col("source_size"))
    out = out.withColumn("fullness", F.col("cap") / F.col("weight"))
    left = (total_share * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    out = out.withColumn("level", left / sharing)
    # Levels fall once a source is not filled by its share; the first such source sets the level.
    out = out.withColumn("level", F.max(F.when(F.col("level") <= F.col("fullness"), F.col("level"))).over(everything))
    target = F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap"))
    return out.select("source_key", "source", "source_size", target.alias("target"))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: slot, source_key and rank of the slot within its source."""
    upto = Window.orderBy("source_key")
    ends = (targets.withColumn("slots", F.ceil(F.round("target") / block_words))
            .withColumn("hi", F.sum("slots").over(upto)).withColumn("lo", F.col("hi") - F.col("slots")))
    n = ends.agg(F.sum("slots")).first()[0] or 0
    step = max(1, round(n * GOLDEN))
    while math.gcd(step, max(n, 1)) > 1:
        step += 1
    point = F.col("id").cast("decimal(19,0)") * F.lit(step).cast("decimal(18,0)") % F.lit(max(n, 1)).cast("decimal(18,0)")
    points = (targets.sparkSession.range(n).select(F.col("id").alias("slot"), point.cast("long").alias("point"))
              .withColumn("cell", F.floor(F.col("point") / CELL)))
    stretches = ends.where("slots > 0").select("source_key", "lo", "hi", F.explode(F.sequence(
        F.floor(F.col("lo") / CELL), F.floor((F.col("hi") - 1) / CELL))).alias("cell"))
    owned = (points.join(stretches, "cell").where("lo <= point and point < hi").select("slot", "source_key"))
    return running_total(owned, F.floor(F.col("slot") / SLOT_RUN), [F.col("slot")], F.lit(1), "rank")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5, most_repeats: float = 2.0,
        block_words: int = 1024, seed: int = 17, doc_id: str = "doc_id", text: str = "text",
        source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Plan the mix of ``docs``.

    Returns the documents (doc_id, source, size, source_size, target and their place
    ``start`` in their source) and the plan: one row per slot and document in it, with the
    words [from_word, to_word) that the slot takes of the document.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sized = settle(docs.select(docs[doc_id].alias("doc_id"), docs[source].cast("string").alias("source"),
                               word_count(docs[text]).alias("size")).withColumn("source_key", key))
    sizes = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    targets = settle(source_targets(sizes, weights, total_share, most_repeats))
    mixed = F.xxhash64("doc_id", F.lit(seed))
    placed = running_total(sized, F.pmod(mixed, F.lit(BUCKETS)), [mixed, F.col("doc_id")], F.col("size"), "start")
    placed = settle(placed.join(targets.drop("source"), "source_key"))

    rounds = placed.where("size > 0").withColumn("quota", F.round("target").cast("long"))
    rounds = rounds.withColumn("turn", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor(F.col("quota") / F.col("source_size")))))
    begin = F.col("turn") * F.col("source_size") + F.col("start")
    rounds = rounds.withColumn("lo", begin).withColumn("hi", F.least(begin + F.col("size"), F.col("quota")))
    pieces = rounds.where("lo < hi").withColumn("rank", F.explode(F.sequence(
        F.floor(F.col("lo") / block_words), F.floor((F.col("hi") - 1) / block_words))))
    first = F.greatest("lo", F.col("rank") * block_words) - F.col("lo")
    last = F.least("hi", (F.col("rank") + 1) * block_words) - F.col("lo")
    plan = (pieces.join(schedule(targets, block_words), ["source_key", "rank"])
            .select("slot", "doc_id", "source_key", "start", "turn", first.alias("from_word"), last.alias("to_word")))
    return placed, plan


def taken_words(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """Each document with ``taken``, the words that the plan takes of it, repeats counted."""
    taken = plan.groupBy("source_key", "start", "doc_id").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    taken = taken.withColumn("has_words", F.lit(True))
    return (placed.withColumn("has_words", F.col("size") > 0)
            .join(taken, ["source_key", "start", "doc_id", "has_words"], "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    placed, plan = mix(read(spark, data_dir, "documents", "doc_id", "text", "source"))
    return taken_words(placed, plan).select("doc_id", "size", "source_size", "target", "taken", "source")
