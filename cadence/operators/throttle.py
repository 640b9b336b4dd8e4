"""Cooldown throttle: accept an event only if ``cooldown`` seconds passed since
the last accepted event of the same key.

Acceptance is sequential, so a hot key must not be scanned in one task.
Events are cut into fixed time chunks per key:

1. per (key, chunk), the entering state can only change which of the events
   in the chunk's first ``cooldown`` seconds (or up to that long after a
   stored state that lies in the chunk) is accepted first; for each such
   choice the chain of accepted events and its last time follow from a
   next-acceptable pointer (one sorted search).  Choices with the same
   outcome collapse, leaving a few (threshold, exit time) pieces;
2. per key, the pieces of all chunks (a few rows per chunk, bounded by the
   time span rather than the data) are run in order to find the state
   entering each chunk;
3. per (key, chunk), the accepted events are marked from that state.

Every task holds at most one chunk of one key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MICRO = 1_000_000


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["t", "event_id"], kind="mergesort").reset_index(drop=True)


def _next_pointers(t: np.ndarray, gap: int) -> np.ndarray:
    return np.searchsorted(t, t + gap, side="left")


def _pieces(gap: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        t = pdf["t"].to_numpy(np.int64)
        n = len(t)
        nxt = _next_pointers(t, gap)
        exit_t = np.empty(n, np.int64)
        for i in range(n - 1, -1, -1):
            exit_t[i] = t[i] if nxt[i] >= n else exit_t[nxt[i]]
        start, known = int(pdf["chunk_start"].iloc[0]), pdf["init_last"].iloc[0]
        if not pd.isna(known):  # a stored state may lie inside the chunk
            start = max(start, int(known))
        m = int(np.searchsorted(t, start + gap, side="left"))
        last = min(m, n - 1)
        rows = []
        # Candidate c is accepted first when t[c-1] < x <= t[c], x = entering last + gap.
        for c in range(last + 1):
            if rows and rows[-1][2] == exit_t[c]:
                rows[-1][1] = int(t[c])
            else:
                rows.append([int(t[c - 1]) if c > 0 else None, int(t[c]), int(exit_t[c])])
        return pd.DataFrame({"key": pdf["key"].iloc[0], "chunk": pdf["chunk"].iloc[0],
                             "x_lo": [r[0] for r in rows], "x_hi": [r[1] for r in rows],
                             "exit_t": [r[2] for r in rows], "first_t": int(t[0]),
                             "init_last": pd.array([None if pd.isna(known) else int(known)] * len(rows), dtype="Int64")})
    return run


def _stitch(gap: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["chunk", "x_hi"], kind="mergesort")
        init = pdf["init_last"].iloc[0]
        last = None if pd.isna(init) else int(init)
        chunks = pdf["chunk"].to_numpy()
        x_hi = pdf["x_hi"].to_numpy()
        exits = pdf["exit_t"].to_numpy()
        bounds = np.flatnonzero(np.diff(chunks)) + 1
        starts = np.concatenate([[0], bounds])
        ends = np.concatenate([bounds, [len(chunks)]])
        out_chunks, out_in = [], []
        for a, b in zip(starts, ends):
            out_chunks.append(int(chunks[a]))
            out_in.append(last)
            if last is None:
                last = int(exits[a])
                continue
            j = a + int(np.searchsorted(x_hi[a:b], last + gap, side="left"))
            if j < b:
                last = int(exits[j])
        return pd.DataFrame({"key": pdf["key"].iloc[0], "chunk": out_chunks,
                             "last_in": pd.array(out_in, dtype="Int64")})
    return run


def _mark(gap: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        t = pdf["t"].to_numpy(np.int64)
        n = len(t)
        nxt = _next_pointers(t, gap)
        last_in = pdf["last_in"].iloc[0]
        i = 0 if pd.isna(last_in) else int(np.searchsorted(t, int(last_in) + gap, side="left"))
        accepted = np.zeros(n, bool)
        while i < n:
            accepted[i] = True
            i = nxt[i]
        return pd.DataFrame({"event_id": pdf["event_id"], "accepted": accepted})
    return run


def cooldown_accept(events: DataFrame, key: str, ts: str, cooldown_s: int = 300,
                    chunk_s: int = 86400, initial_state: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(event_id, accepted) for every event, and the final (key, last_accepted) state.

    ``events`` needs ``event_id``, ``key`` and ``ts`` columns, one row per event.
    ``initial_state`` (key, last_accepted timestamp) continues an earlier run.
    """
    gap = int(cooldown_s * MICRO)
    chunk_us = int(chunk_s * MICRO)
    base = events.select("event_id", F.col(key).alias("key"), F.unix_micros(ts).alias("t"))
    base = base.withColumns({"chunk": F.floor(F.col("t") / chunk_us).cast("long")}).withColumn(
        "chunk_start", F.col("chunk") * chunk_us)
    if initial_state is not None:
        init = initial_state.select(F.col(key).alias("key"), F.unix_micros("last_accepted").alias("init_last"))
        entries = base.join(init, "key", "left")
    else:
        entries = base.withColumn("init_last", F.lit(None).cast("long"))
    pieces = entries.groupBy("key", "chunk").applyInPandas(
        _pieces(gap), "key string, chunk long, x_lo long, x_hi long, exit_t long, first_t long, init_last long")
    entering = pieces.groupBy("key").applyInPandas(_stitch(gap), "key string, chunk long, last_in long")
    marked = (base.join(entering, ["key", "chunk"]).groupBy("key", "chunk")
              .applyInPandas(_mark(gap), "event_id long, accepted boolean"))
    state = (base.join(marked.where("accepted"), "event_id").groupBy("key")
             .agg(F.timestamp_micros(F.max("t")).alias("last_accepted"))
             .withColumnRenamed("key", key))
    return marked, state
