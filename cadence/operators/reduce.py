"""Sum NumPy arrays computed per task without funnelling them through one task.

Each task flattens its partial result into fixed-size chunks; Spark groups
the chunks by position and a grouped pandas function adds the task partials
of one chunk.  A chunk travels as the bytes of its numbers, so none of them
becomes a Python object on the way.  The driver then holds exactly one copy of the result, whose
size is set by the model or basis, not by the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

CHUNK = 65536
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CHUNK_SCHEMA = "chunk int, data binary"


@contextmanager
def freed_shuffles(spark: SparkSession):
    """Delete the shuffle files of each query inside the block as soon as it has ended.

    Many rounds of summed weights would otherwise fill the disk before the driver's next collection.
    """
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def _emit(flat: np.ndarray) -> pd.DataFrame:
    n_chunks = max(1, (len(flat) + CHUNK - 1) // CHUNK)
    return pd.DataFrame({"chunk": np.arange(n_chunks, dtype=np.int32),
                         "data": [flat[i * CHUNK:(i + 1) * CHUNK].tobytes() for i in range(n_chunks)]})


def _add(pdf: pd.DataFrame) -> pd.DataFrame:
    total = np.sum(np.stack([np.frombuffer(d) for d in pdf["data"]]), axis=0)
    return pd.DataFrame({"chunk": [int(pdf["chunk"].iloc[0])], "data": [total.tobytes()]})


def sum_partials(df: DataFrame, partial: Callable[[Iterator[pd.DataFrame]], np.ndarray],
                 size: int) -> np.ndarray:
    """Sum over tasks of ``partial(batches)``, a flat float array of length ``size``."""
    def run(batches):
        yield _emit(np.asarray(partial(batches), dtype=np.float64).ravel())
    chunks = (df.mapInPandas(run, CHUNK_SCHEMA).groupBy("chunk")
              .applyInPandas(_add, CHUNK_SCHEMA).collect())
    out = np.zeros(size)
    for r in chunks:
        start = r["chunk"] * CHUNK
        data = np.frombuffer(r["data"])
        out[start:start + len(data)] = data
    return out
