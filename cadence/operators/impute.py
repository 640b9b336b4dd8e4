"""Exact k-nearest-neighbour imputation of playcount.

Rows are compared on standardized 0/1 indicators of their tag and
similar-track items; playcount is missing in the rows being filled, so it
takes no part in their distances.  With p the share of rows holding an item
and w = 1/(p(1-p)) (0 when p is 0 or 1), the squared distance of two rows
is W(a) + W(b) - 2 W(a ∩ b), W summing w over a set of items.

Large blocks of rows to fill meet large blocks of donor rows as cogroups, so
a row is copied once per block of the other side and no row pair becomes a
Spark row.  Inside a pair of blocks a few hundred rows are filled at a time.
The donors of least W come first; a donor whose weight lies mostly in items
that none of these rows has cannot be nearer and is left out.  NumPy keeps
each row's k nearest donors (ties by donor id), a final per-row top-k merges
the blocks, and the fill is the plain mean of the donors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.ordering import dense_positions

QUERY_ROWS, DONOR_ROWS = 256, 1024


def _item_weights(rows: DataFrame) -> DataFrame:
    n = rows.count()
    items = rows.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("c"))
    p = F.col("c") / F.lit(float(n))
    w = F.when((p > 0) & (p < 1), 1.0 / (p * (1 - p))).otherwise(0.0)
    return dense_positions(items.select("item", w.alias("w")), ["item"], "col")


def _flat(lists, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of the lists in one array, and where each list starts."""
    starts = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    return np.concatenate([np.zeros(0, dtype), *lists]).astype(dtype), starts


def _nearest(found: pd.DataFrame, k: int) -> pd.DataFrame:
    return found.sort_values(["row", "dist", "donor_id"]).groupby("row", sort=False).head(k)


def _shared_weights(weights: np.ndarray, lines: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per donor and row to fill, the summed weight of common items; -1 marks items that no row to fill has."""
    owner = np.repeat(np.arange(len(lengths)), lengths)[lines >= 0]
    shared = np.zeros((len(lengths), weights.shape[1]))
    if len(owner):
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        shared[owner[begins]] = np.add.reduceat(weights[lines[lines >= 0]], begins, axis=0)
    return shared


def _local_knn(k: int):
    def run(queries: pd.DataFrame, donors: pd.DataFrame) -> pd.DataFrame:
        queries, donors = queries.sort_values(["wsum", "id"]), donors.sort_values(["wsum", "id"])
        d_ids, d_w = donors["id"].to_numpy(), donors["wsum"].to_numpy()
        d_cols, d_starts = _flat(donors["cols"], np.int64)
        d_lens = np.diff(d_starts)
        line_of = np.full(max([0, *map(max, filter(len, [*donors["cols"], *queries["cols"]]))]) + 1, -1)
        out = [pd.DataFrame({"id": np.zeros(0, np.int64), "donor_id": np.zeros(0, np.int64), "dist": np.zeros(0)})]
        for at in range(0, len(queries) if len(donors) else 0, QUERY_ROWS):
            part = queries.iloc[at:at + QUERY_ROWS]
            q_w = part["wsum"].to_numpy()
            cols, starts = _flat(part["cols"], np.int64)
            items, place = np.unique(cols, return_inverse=True)
            weights = np.zeros((len(items), len(part)))
            weights[place, np.repeat(np.arange(len(part)), np.diff(starts))] = _flat(part["ws"], np.float64)[0]
            line_of[items] = np.arange(len(items))
            lines = line_of[d_cols]
            line_of[items] = -1
            # W(b) - 2 W(b ∩ all items of these rows) is the least that a donor can add to a row's own W.
            known = np.append(weights.max(axis=1, initial=0.0), 0.0)[lines]
            least = d_w - 2 * np.diff(np.concatenate([[0.0], np.cumsum(known)])[d_starts])
            best, reached, todo = pd.DataFrame(), np.full(len(part), np.inf), np.arange(len(donors))
            while len(todo):
                now, todo = todo[:DONOR_ROWS], todo[DONOR_ROWS:]
                lens = d_lens[now]
                at_item = np.repeat(d_starts[now] - np.cumsum(lens) + lens, lens) + np.arange(lens.sum())
                dist = q_w + d_w[now, None] - 2 * _shared_weights(weights, lines[at_item], lens)
                first = best.empty and len(now) > k
                donor, row = np.nonzero(dist <= (np.partition(dist, k - 1, axis=0)[k - 1] if first else reached))
                if len(row):
                    best = _nearest(pd.concat([best, pd.DataFrame({"row": row, "donor_id": d_ids[now[donor]], "dist": dist[donor, row]})]), k)
                    full = best.groupby("row")["dist"].agg(["size", "max"]).query("size >= @k")
                    reached[full.index] = full["max"]
                slack = 1e-9 * (d_w[todo] + q_w.max()) + 1e-12 * (1 + known.sum())
                todo = todo[least[todo] <= (reached - q_w).max() + slack]
            out.append(best.assign(id=part["id"].to_numpy()[best["row"]])[["id", "donor_id", "dist"]])
        return pd.concat(out)
    return run


def knn_impute(clean: DataFrame, k: int = 10, block_rows: int = 32768) -> DataFrame:
    """(track_id, playcount, imputed, donors): playcount filled from the k nearest donors.

    ``clean`` needs track_id, playcount (null where missing), tags and similar_tracks.
    """
    rows = clean.select("track_id", "playcount", F.array_distinct(F.concat(
        F.transform("tags", lambda t: F.concat(F.lit("t:"), t)),
        F.transform("similar_tracks", lambda t: F.concat(F.lit("s:"), t)))).alias("items"))
    weights = _item_weights(rows).cache()
    exploded = rows.select("track_id", F.explode("items").alias("item")).join(weights, "item")
    # Items in one order everywhere, so that rows with equal items have equal sums.
    vec = exploded.groupBy("track_id").agg(F.array_sort(F.collect_list(F.struct("col", "w"))).alias("e")).select(
        "track_id", F.col("e.col").alias("cols"), F.col("e.w").alias("ws"),
        F.aggregate("e.w", F.lit(0.0), lambda total, w: total + w).alias("wsum"))
    base = rows.select("track_id", "playcount").join(vec, "track_id", "left").select(
        F.col("track_id").alias("id"), "playcount", F.coalesce("cols", F.array().cast("array<long>")).alias("cols"),
        F.coalesce("ws", F.array().cast("array<double>")).alias("ws"), F.coalesce("wsum", F.lit(0.0)).alias("wsum")).checkpoint()
    sizes = base.agg(F.count_if(F.col("playcount").isNull()).alias("q"), F.count("playcount").alias("d")).first()
    q_blocks, d_blocks = (max(1, -(-n // block_rows)) for n in sizes)

    def copies(own: str, own_blocks: int, other: str, other_blocks: int, *columns: str) -> DataFrame:
        side = base.where(F.col("playcount").isNull() if own == "q_b" else F.col("playcount").isNotNull())
        return side.select("id", "wsum", *columns, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<long>")).alias(other))
    queries = copies("q_b", q_blocks, "d_b", d_blocks, "cols", "ws").groupBy("q_b", "d_b")
    donors = copies("d_b", d_blocks, "q_b", q_blocks, "cols").groupBy("q_b", "d_b")
    local = queries.cogroup(donors).applyInPandas(_local_knn(k), "id long, donor_id long, dist double")
    w = Window.partitionBy("id").orderBy("dist", "donor_id")
    best = local.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    fills = (best.join(base.select(F.col("id").alias("donor_id"), F.col("playcount").alias("dp")), "donor_id")
             .groupBy("id").agg(F.avg("dp").alias("fill"), F.count("*").alias("donors")))
    return (base.join(fills, "id", "left")
            .select(F.col("id").alias("track_id"), F.coalesce("playcount", "fill").alias("playcount"),
                    F.col("playcount").isNull().alias("imputed"),
                    F.coalesce("donors", F.lit(0)).alias("donors")))
