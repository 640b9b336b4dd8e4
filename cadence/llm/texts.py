"""Expressions and helpers that several text operators share.

A word is a maximal run of characters other than space and the ASCII
controls tab to carriage return, in every operator of this package.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.reduce import freed_shuffles
from cadence.session import shared_dir
from cadence.sources.store import new_version, output_root

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
#: Bytes of rows that go to a Python worker at a time.  Spark counts rows alone by default, and 10,000 texts can be large.
SENT, SENT_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20
#: Bits that ``may_match`` keeps per hash, and at most; with more hashes it lets more other rows through.
HASH_BITS, MOST_BITS = 16, 1 << 27


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one table under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)


@contextmanager
def small_batches(spark: SparkSession):
    """What is computed inside the block sends ``SENT_BYTES`` at a time to Python workers, or one row."""
    before = spark.conf.get(SENT, None)
    spark.conf.set(SENT, str(SENT_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SENT)
        else:
            spark.conf.set(SENT, before)


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    with small_batches(df.sparkSession):
        return df.checkpoint()


def settle_by(df: DataFrame, key: str) -> DataFrame:
    """As ``settle``, dealt by ``key`` in a way that Spark remembers: a later join on it moves only the other side.

    Adaptive plans do not tell how their rows are dealt, so this step runs without them.
    """
    conf, adaptive = df.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(adaptive)
    with freed_shuffles(df.sparkSession):
        conf.set(adaptive, "false")
        try:
            return settle(df.repartition(int(conf.get("spark.sql.shuffle.partitions")), key))
        finally:
            conf.set(adaptive, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and keep it as Parquet in the shared folder, which takes far less room than a checkpoint."""
    path = new_version(output_root(df.sparkSession, name))
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def may_match(df: DataFrame, hashes: DataFrame, column: str) -> DataFrame:
    """``df`` with a column ``may_match`` that is true wherever ``column`` is among ``hashes``, and for few other rows.

    ``hashes`` has that column too and is computed twice.  Only a map of bits goes to the tasks, so wide rows
    without a match can be left out before a join moves them.
    """
    bits = min(MOST_BITS, max(1, hashes.count()) * HASH_BITS)
    place = F.pmod(F.col(column), F.lit(bits)) + 1
    marks = (hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))
    return (df.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "bucket", "left")
            .select(*df.columns, found.alias("may_match")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.size(words(text)).cast("long")
