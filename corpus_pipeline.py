"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), works on all documents that the stage before kept, and
returns a DataFrame that is written as Parquet and read again as the next stage's documents.
All stages but the last return the columns of the documents table.

Null texts count as empty, an empty table passes through all stages, repeated rows are copies of each other,
and further columns are carried along unless a stage says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import mixing, near_copies, packing, quality, repeats
from cadence.sources.store import new_version, output_root

#: Bytes of a repeated passage: about fifty words, which are shorter than the 400 bytes that ``repeats`` takes by default.
PASSAGE, GRAM = 240, 60


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return quality.apply_rules(whole).where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of rows that are equal in id and text one stays.  Rows without an id are kept unless equal.
    """
    copies = near_copies.group_near_copies(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the passages of ``PASSAGE`` bytes that occur more than once; ``n_chars`` follows the text.

    A character that a cut leaves incomplete goes too.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"])
    whole = docs.select(F.struct(others.alias("others"), F.isnull("text").alias("no_text")).alias("row"), "text")
    found = repeats.remove_repeats(whole, PASSAGE, GRAM, doc_id="row").withColumnRenamed("doc_id", "row")
    kept = F.col("kept").cast("string")
    left = F.when(F.size("spans") > 0, F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit(""))).otherwise(kept)
    found = found.select(F.when(~F.col("row.no_text"), left).alias("text"), "row.others")
    values = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return found.select(*[values.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, to the nearest whole time; those without words are not taken."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct(*docs.columns).alias("document"))
    sized = keyed.select("row_key", "document.text", "document.source")
    taken = mixing.taken_words(*mixing.mix(sized, doc_id="row_key"))
    times = (taken.where("taken > 0").groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("times"))
             .where("times > 0").select(F.col("doc_id").alias("row_key"), F.sequence(F.lit(1), "times").alias("turns")))
    return keyed.join(times, "row_key").select("document", F.explode("turns")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack_table(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = new_version(output_root(spark, f"corpus/{name.replace(' ', '-')}"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
