"""Remove long byte strings that occur more than once in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else.  The order of all
suffixes would show such strings as neighbours with a long common prefix.  Sorting every suffix of a
large corpus is out of reach, so the suffixes that can matter are lined up first:

1. Each window of ``length`` bytes is assigned to the stretch of ``gram`` bytes in it with the smallest hash,
   its anchor.  Equal windows have equal anchors at equal places, so windows whose anchor
   occurs once are unique, and neighbours that share an anchor and all their text are repeated.
2. What is left is the text around anchors that occur again in other surroundings.  These contexts,
   lined up at their anchors, come in shards from all documents.  Their orders are merged as Burrows-Wheeler
   transforms are: the interleaving of all rows is refined by one column after the other, a stable
   step each, and the start of the match between neighbours (the common prefix of the reversed contexts)
   is carried along.  Where it reaches ``length``, both neighbours hold a repeated string.

Contexts of an anchor with very many surroundings do not meet in one task; their windows are
counted by hash instead.

Defined results: a null text counts as empty; rows with equal id and text have equal results, and each is a
copy of the other; an empty table gives an empty table; other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cadence.llm.hashes import mixed, parts, prefix_sums, stretch_hashes, text_bytes
from cadence.llm.texts import may_match, read, settle, stored

LENGTH, GRAM = 400, 100
#: Contexts whose orders one task merges, and those of one anchor from which windows are counted instead.
BUCKET, CROWD = 8192, 20_000
OUTSIDE = 255  # is in no UTF-8 text
#: Bytes of text in which anchors are looked for at a time; some ten numbers per byte are held at once.
SCANNED = 1 << 19


def anchors(data: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """The anchors of all windows in texts that lie end to end.

    Returns, per anchor and text: the text's number, the anchor's place, the first and last start of its
    windows, the anchor's hash and the hash of all text under its windows.
    """
    width = length - gram + 1
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sums = prefix_sums(data)
    grams = np.arange(len(data) - gram + 1)
    hashes = stretch_hashes(sums, grams, grams + gram)
    bits = np.uint64(len(hashes).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    keys = (hashes >> bits << bits) | (low - grams.astype(np.uint64))  # of equal hashes the last wins
    blocks = np.full((-(-len(keys) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[:len(keys)] = keys
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    place = (low - (np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & low)).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:starts]
    whole = np.flatnonzero(np.arange(starts) + length <= bounds[1:][text])  # windows inside one text
    place, text = place[whole], text[whole]
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])]) if len(whole) else np.zeros(0, np.int64)
    first, last = whole[new], whole[np.r_[new[1:] - 1, len(whole) - 1]] if len(new) else new
    place, text = place[new], text[new]
    shape = ((place - first) * length + (last - first)).astype(np.uint64)
    around = mixed(stretch_hashes(sums, first, last + length) + mixed(shape + np.uint64(1)))
    base = bounds[text]
    return text, place - base, first - base, last - base, hashes[place].view(np.int64), around.view(np.int64)


def repeated_starts(contexts: np.ndarray, length: int) -> np.ndarray:
    """For rows of bytes in line with each other, whether the ``length`` bytes from each column on are in two rows or more.

    ``order`` interleaves the rows by their text up to the current column, last column first, and
    ``match`` has the column from which each row agrees with the one before it.  A column refines both.
    """
    rows, columns = contexts.shape
    found = np.zeros((rows, columns - length + 1), bool)
    order, match = np.arange(rows), np.zeros(rows, np.int64)
    for column in range(columns):
        symbols = contexts[order, column]
        places, starts = [], []
        for symbol in np.flatnonzero(np.bincount(symbols, minlength=256)):
            at = np.flatnonzero(symbols == symbol)
            places.append(at)
            starts.append([column + 1])
            if len(at) > 1:
                starts.append(np.maximum.reduceat(match[:at[-1] + 1], at[:-1] + 1))
        order, match = order[np.concatenate(places)], np.concatenate(starts)
        begin = column + 1 - length
        if begin >= 0:
            same = np.flatnonzero(match <= begin)
            same = same[same > 0]
            found[order[same], begin] = found[order[same - 1], begin] = True
    return found


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last index of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return [(int(a), int(b) - 1) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def repeated_ranges(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, bucket: int = BUCKET, crowd: int = CROWD) -> DataFrame:
    """Where repeated strings start: key, first and last start of each range.  ``docs`` has key and text."""
    width = length - gram

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 1, SCANNED):
            text, *columns = anchors(*text_bytes(batch.column(1)), length, gram)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), *[
                pa.array(c.astype(t)) for c, t in zip(columns, (np.int32,) * 3 + (np.int64,) * 2, strict=True)]],
                names=["key", "place", "first", "last", "anchor", "around"])

    found = docs.mapInArrow(scan, "key long, place int, first int, last int, anchor long, around long")
    found = stored(found, "anchors")
    alike = found.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min(F.struct("key", "place", "first", "last")).alias("one"))
    again = settle(alike.join(alike.groupBy("anchor").agg(F.sum("copies").alias("all"), F.count("*").alias("kinds")).where("all > 1"), "anchor"))
    copied = again.where("copies > 1").select("anchor", "around")
    whole = (may_match(found, copied, "around").where("may_match").join(copied, ["anchor", "around"])
             .select("key", "first", "last"))

    # One context of each kind of surroundings; only those that occur once still need an answer.
    open_ = again.where("kinds > 1").select("one.*", "anchor", (F.col("copies") == 1).alias("asked"), (F.col("kinds") > crowd).alias("crowded"))
    asked = settle(open_.groupBy("key").agg(F.collect_list(F.struct("place", "first", "last", "anchor", "asked", "crowded")).alias("wanted")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for batch in parts(iter([whole_batch]), 1):
                rows = []
                for key, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                    data = text.as_buffer()
                    for w in wanted:
                        rows.append((key, w["place"], w["first"], w["last"], w["anchor"], w["asked"], w["crowded"],
                                     bytes(data[w["first"]:w["last"] + length])))
                columns = zip(*rows, strict=True) if rows else [[]] * 8
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary()), strict=True)],
                    names=["key", "place", "first", "last", "anchor", "asked", "crowded", "context"])

    contexts = stored(may_match(docs, asked, "key").where("may_match").drop("may_match").join(asked, "key").mapInArrow(
        cut, "key long, place int, first int, last int, anchor long, asked boolean, crowded boolean, context binary"), "contexts")
    buckets = max(1, -(-contexts.count() // bucket))

    def refine(rows: pd.DataFrame) -> pd.DataFrame:
        lined = np.full((len(rows), width + length), OUTSIDE, np.uint8)
        shift = width - (rows.place - rows["first"]).to_numpy()
        for i, (at, text) in enumerate(zip(shift, rows.context, strict=True)):
            lined[i, at:at + len(text)] = np.frombuffer(text, np.uint8)
        repeated = repeated_starts(lined, length)
        out = []
        for i, (key, first, last, asked) in enumerate(zip(rows.key, rows["first"], rows["last"], rows.asked, strict=True)):
            if asked:
                out += [(key, first + a, first + b) for a, b in runs(repeated[i, shift[i]:shift[i] + last - first + 1])]
        return pd.DataFrame(out, columns=["key", "first", "last"])

    schema = "key long, first int, last int"
    merged = (contexts.where("not crowded").withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
              .groupBy("bucket").applyInPandas(refine, schema))

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 3):
            for key, first, asked, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                sums = prefix_sums(np.frombuffer(text, np.uint8))
                at = np.arange(len(text) - length + 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(at), key)), pa.array((first + at).astype(np.int32)), pa.array(np.full(len(at), asked)),
                    pa.array(stretch_hashes(sums, at, at + length).view(np.int64))], names=["key", "start", "asked", "window"])

    windows = (contexts.where("crowded").select("key", "first", "asked", "context")
               .mapInArrow(count_windows, "key long, start int, asked boolean, window long"))
    shared = windows.groupBy("window").count().where("count > 1").select("window")
    counted = windows.where("asked").join(shared, "window").select("key", F.col("start").alias("first"), F.col("start").alias("last"))
    return whole.unionAll(merged).unionAll(counted)


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, bucket: int = BUCKET, crowd: int = CROWD,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, the removed ``spans`` (start, end) and the ``kept`` bytes."""
    value = F.coalesce(docs[text].cast("string"), F.lit(""))
    keyed = docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[doc_id], value).alias("key"), value.alias("text"))
    ranges = repeated_ranges(keyed.select("key", "text"), length, gram, bucket, crowd)
    ranges = settle(ranges.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("ranges")))
    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType), *StructType.fromDDL(
        "n_bytes long, spans array<struct<start:long,end:long>>, kept binary").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 1):
            sizes, spans, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_buffer().to_pybytes()
                gone: list[list[int]] = []
                for first, last in sorted((r["first"], r["last"]) for r in found.as_py() or []):
                    if gone and first <= gone[-1][1]:
                        gone[-1][1] = max(gone[-1][1], last + length)
                    else:
                        gone.append([first, last + length])
                edges = [0, *[x for span in gone for x in span], len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])

    # Texts without a repeated string stay where they are.
    held = may_match(keyed, ranges, "key")
    moved = held.where("may_match").join(ranges, "key", "left").select("doc_id", "text", "ranges")
    still = held.where("not may_match").select("doc_id", "text", F.lit(None).cast(ranges.schema["ranges"].dataType).alias("ranges"))
    return moved.unionAll(still).mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from each document, and the digest of what stays."""
    found = remove_repeats(read(spark, data_dir, "documents", "doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
