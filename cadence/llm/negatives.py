"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are indexed by one-bit codes.  A vector is rotated, the signs of its coordinates are its
code, and the stored alignment says how much of the vector lies along that code.  What is left is
rotated and coded again, ``LEVELS`` times.  Counting common bits of these codes and of an anchor's
quantised coordinates estimates their inner product, and by the Cauchy-Schwarz inequality the
remainder can shift it by no more than the product of two lengths.  Rows whose interval cannot
reach the wanted scores are left out; all others are scored exactly with integers, so results are
those of a full comparison.

Anchors meet all rows in parts of bounded size; only each anchor's best rows of a part leave it.

Defined results: rows with a null id or label, a null vector or a null or non-finite component take
no part; shorter vectors count as ending in zeros; of several rows with one id that with the
smallest label and vector counts; ties go to the smaller id; an empty table gives an empty table;
further columns are ignored.  Inner products must fit a long, else the job fails.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cadence.llm.hashes import constants
from cadence.llm.texts import settle

LEVELS = 4
#: Bits of an anchor's quantised coordinates.
DEPTH = 6
#: Most rows and most anchors that meet in one task.
PART = 1 << 16
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def rotate(x: np.ndarray, level: int) -> np.ndarray:
    """Flip signs by a fixed pattern and apply a normed Hadamard transform to each row."""
    width = x.shape[1]
    x = x * np.where(constants(width, 100 + level) >> np.uint64(63), 1.0, -1.0)
    half = 1
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        half *= 2
    return x / math.sqrt(width)


def padded(x: np.ndarray) -> np.ndarray:
    """Zeros at the end of each row up to a power of two, 64 at least."""
    width = max(64, 1 << (x.shape[1] - 1).bit_length()) if x.shape[1] else 64
    return np.pad(x.astype(np.float64), ((0, 0), (0, width - x.shape[1])))


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (row, level, word), their alignments with the vector (row, level), and the length left over."""
    left, codes, along = padded(vectors), [], []
    for level in range(LEVELS):
        left = rotate(left, level)
        up = left >= 0
        codes.append(packed(up))
        along.append(np.abs(left).mean(axis=1))
        left = left - np.where(up, along[-1][:, None], -along[-1][:, None])
    return np.stack(codes, axis=1), np.stack(along, axis=1), np.linalg.norm(left, axis=1)


def quantise(anchors: np.ndarray) -> list[tuple]:
    """For each anchor its length and, for each level, what ``intervals`` needs of its rotated coordinates.

    These are bit planes (highest first), the lowest value, the step between values, the sum of all
    quantised coordinates and the sum of their errors.
    """
    q, levels = padded(anchors), []
    lengths = np.linalg.norm(q, axis=1)
    for level in range(LEVELS):
        q = rotate(q, level)
        low = q.min(axis=1, keepdims=True)
        step = (q.max(axis=1, keepdims=True) - low) / (2 ** DEPTH - 1)
        step[step == 0] = 1.0
        steps = np.rint((q - low) / step).astype(np.int64)
        near = low + step * steps
        planes = np.stack([packed((steps >> bit & 1).astype(bool)) for bit in reversed(range(DEPTH))], axis=1)
        levels.append(list(zip(planes, low[:, 0], step[:, 0], near.sum(axis=1), np.abs(q - near).sum(axis=1), strict=True)))
    return list(zip(lengths, zip(*levels, strict=True), strict=True))


def intervals(codes: np.ndarray, along: np.ndarray, rest: np.ndarray, anchor: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of a quantised anchor's inner product with every coded row.

    ``codes`` is laid out as (level, word, row) and ``along`` as (level, row), so each step runs over one stretch of memory.
    """
    length, levels = anchor
    middle, off = np.zeros(len(rest)), length * rest
    for code, part_along, (planes, low, step, total, error) in zip(codes, along, levels, strict=True):
        inside, ones = np.zeros(len(rest), np.int32), np.zeros(len(rest), np.int32)
        for word, bits in enumerate(code):
            ones += np.bitwise_count(bits)
            common = np.zeros(len(rest), np.int16)
            for plane in planes:
                common <<= 1
                common += np.bitwise_count(bits & plane[word])
            inside += common
        middle += part_along * ((2 * step) * inside + (2 * low) * ones - total)
        off += part_along * error
    off += 1e-9 * (np.abs(middle) + off) + 1e-6  # rounding of the floating-point sums
    return middle - off, middle + off


def best_rows(ids: np.ndarray, vectors: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], anchor: np.ndarray,
              n: int, ranges: list[tuple[int, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each range of scores, ids and scores of the ``n`` best rows in it, best first."""
    near = np.flatnonzero(bounds[1] >= min(least for least, _ in ranges))
    low, high = bounds[0][near], bounds[1][near]
    open_ = np.zeros(len(near), bool)
    for least, most in ranges:
        sure = low[(low >= least) & (high <= most)]
        reached = np.partition(sure, len(sure) - n)[len(sure) - n] if len(sure) >= n else least
        open_ |= (high >= reached) & (low <= most)
    near = near[open_]
    scores, out = vectors[near] @ anchor, []
    for least, most in ranges:
        fits = np.flatnonzero((scores >= least) & (scores <= most))
        order = fits[np.lexsort((ids[near[fits]], -scores[fits]))[:n]]
        out.append((ids[near[order]], scores[order]))
    return out


def matrix(column: pa.ChunkedArray, rows: int, kind: type) -> np.ndarray:
    """A column of equally long lists as an array with one row each."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(rows, -1)


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and vector (``scale`` times the embedding, rounded down) of the usable rows."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", whole.alias("vector"))).alias("x"))
    return rows.select("vec_id", "x.label", "x.vector")


def add_codes(rows: DataFrame, width: int) -> DataFrame:
    """The index: codes, alignments and the length left over beside each vector of ``width`` components."""
    ids = ["vec_id", "label"]

    def run(batches):
        for batch in batches:
            vectors = matrix(pa.chunked_array([batch.column("vector")]), batch.num_rows, np.int64)
            codes, along, rest = encode(vectors)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), x[0].size) for x in (codes.view(np.int64), along)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ids], batch.column("vector"), lists[0].cast(pa.list_(pa.int64())),
                 lists[1].cast(pa.list_(pa.float64())), pa.array(rest)], names=[*ids, "vector", "codes", "along", "rest"])

    full = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    kind = rows.schema["label"].dataType.simpleString()
    return rows.select(*ids, full.alias("vector")).mapInArrow(
        run, f"vec_id long, label {kind}, vector array<long>, codes array<long>, along array<double>, rest double")


def _search(index: DataFrame, anchors: DataFrame, parts: int, slices: int, same: bool, n: int) -> DataFrame:
    """The ``n`` best rows of every anchor and of each of its score ranges (``wanted``), from each part of the index."""

    def meet(table: pa.Table, asked: pa.Table) -> pa.Table:
        found = {name: [] for name in ("anchor_id", "wanted_id", "wanted_score", "vec_id", "score")}
        if table.num_rows and asked.num_rows:
            order = np.argsort(table["label"].to_numpy(), kind="stable")
            ids, label, rest = (table[c].to_numpy()[order] for c in ("vec_id", "label", "rest"))
            vectors = matrix(table["vector"], len(ids), np.int64)[order]
            codes = matrix(table["codes"], len(ids), np.int64).view(np.uint64)[order]
            codes = np.ascontiguousarray(codes.T).reshape(LEVELS, -1, len(ids))
            along = np.ascontiguousarray(matrix(table["along"], len(ids), np.float64)[order].T)
            begin, end = (np.searchsorted(label, asked["anchor_label"].to_numpy(), side) for side in ("left", "right"))
            queries = matrix(asked["anchor"], asked.num_rows, np.int64)
            asked_bits, wanted = quantise(queries), asked["wanted"].to_pylist()
            for i, anchor in enumerate(asked["anchor_id"].to_pylist()):
                own = slice(begin[i], end[i])
                of = own if same else slice(None)
                low, high = intervals(codes[:, :, of], along[:, of], rest[of], asked_bits[i])
                high[(ids[of] == anchor) if same else own] = -np.inf
                for r, (near, scores) in zip(wanted[i], best_rows(ids[of], vectors[of], (low, high), queries[i], n,
                                                                  [(r["least"], r["most"]) for r in wanted[i]]), strict=True):
                    found["vec_id"] += near.tolist()
                    found["score"] += scores.tolist()
                    for name, value in (("anchor_id", anchor), ("wanted_id", r["id"]), ("wanted_score", r["score"])):
                        found[name] += [value] * len(near)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    def dealt(rows: DataFrame, key: str, own: str, count: int, other: str, others: int) -> GroupedData:
        return (rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))).groupBy("part", "slice"))

    found = dealt(index, "vec_id", "part", parts, "slice", slices).cogroup(dealt(anchors, "anchor_id", "slice", slices, "part", parts)).applyInArrow(
        meet, "anchor_id long, wanted_id long, wanted_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "wanted_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """The hardest negatives of each anchor and each of its closest rows of the same label.

    ``rows`` has vec_id, label and embedding.  A negative scores from ``least`` % to ``most`` % of
    the positive.  Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    vectors = settle(whole_vectors(rows))
    count, asked, width, top = vectors.agg(
        F.count("*"), F.count_if(is_anchor), F.max(F.size("vector")),
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    if (top or 0) >= 2.0 ** 63:
        raise ValueError("embeddings are too large: their inner products do not fit a long")
    index = settle(add_codes(vectors, width or 0))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-count // PART), min(2 * cores, count // 1024))
    slices = max(1, -(-asked // PART))
    anchors = index.where(is_anchor).select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor"))

    def bound(value: Column, of: str, kind: str = "long") -> Column:
        return value.cast(kind).alias(of)

    anything = F.array(F.struct(bound(F.lit(0), "id"), bound(F.lit(0), "score"), bound(F.lit(LEAST), "least"), bound(F.lit(MOST), "most")))
    near = _search(index, anchors.withColumn("wanted", anything), parts, slices, True, positives)
    # Scores are whole numbers, so the range in per cent is rounded inwards.
    ranges = F.struct(F.col("vec_id").alias("id"), "score", bound(F.ceil(F.col("score") * F.lit(least).cast("decimal(3,0)") / 100), "least"),
                      bound(F.floor(F.col("score") * F.lit(most).cast("decimal(3,0)") / 100), "most"))
    wanted = near.groupBy("anchor_id").agg(F.collect_list(ranges).alias("wanted"))
    found = _search(index, anchors.join(wanted, "anchor_id"), parts, slices, False, negatives)
    return found.select("anchor_id", F.col("wanted_id").alias("positive_id"), F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
                        F.col("wanted_score").alias("positive_score"), F.col("score").alias("negative_score"))
