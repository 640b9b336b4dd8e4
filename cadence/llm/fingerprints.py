"""Document fingerprints: bottom-k sketches of five-word shingles.

A fingerprint is the k smallest hashes of a text's shingles, as text.  Fingerprints of the
parts of a text can be merged, and two of them estimate how alike their texts are, how
much of one lies in the other, and how many distinct shingles each has.  With k hashes
the error of a likeness is about 1 / (2 * sqrt(k)) at most; texts with fewer than k shingles
are compared exactly.

Defined results: a null or blank text has an empty fingerprint, which is fully alike to another
empty one and not at all to the rest; repeated rows have equal fingerprints; an empty table
gives an empty table; an input column with the name of a result column is replaced.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cadence.llm.hashes import parts, shingle_hashes

SIZE = 128


def encode(hashes: np.ndarray) -> str:
    return b64encode(hashes.astype(">u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint), ">u8").astype(np.uint64)


def smallest(hashes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` smallest distinct hashes in order."""
    if len(hashes) > 8 * size:  # few of a long text's hashes can be among the smallest
        few = hashes[hashes <= np.partition(hashes, 4 * size)[4 * size]]
        found = np.unique(few)
        if len(found) >= size:
            return found[:size]
    return np.unique(hashes)[:size]


def merge(fingerprints: list[str], size: int = SIZE) -> str:
    """The fingerprint of all parts together."""
    return encode(smallest(np.concatenate([decode(f) for f in fingerprints] or [np.zeros(0, np.uint64)]), size))


def distinct_shingles(fingerprint: str, size: int = SIZE) -> float:
    hashes = decode(fingerprint)
    return float(len(hashes)) if len(hashes) < size else (size - 1) / (float(hashes[-1]) / 2.0 ** 64)


def resemblance(a: str, b: str, size: int = SIZE) -> float:
    """Estimated share of common shingles among those of either text."""
    if a == b:
        return 1.0
    x, y = decode(a), decode(b)
    both = np.sort(np.concatenate([x, y]))
    same = both[1:] == both[:-1]
    union = both[np.r_[True, ~same]][:size]
    return float(np.count_nonzero(both[1:][same] <= union[-1]) / len(union))


def containment(a: str, b: str, size: int = SIZE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too."""
    if not a:
        return 1.0
    alike = resemblance(a, b, size)
    common = alike / (1 + alike) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return min(1.0, common / distinct_shingles(a, size))


def add_fingerprints(df: DataFrame, columns: dict[str, str], size: int = SIZE) -> DataFrame:
    """Replace each text column in ``columns`` by its fingerprint, under the name given there."""
    made = {name.lower() for name in columns.values()}
    others = [c for c in df.columns if c not in columns and c.lower() not in made]
    fields = [df.schema[c] for c in others] + [StructField(n, StringType()) for n in columns.values()]

    def sketch(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        out = []
        for part in parts(iter([batch]), 0):
            hashes, bounds = shingle_hashes(part.column(0))
            out += [encode(smallest(hashes[a:b], size)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(out, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                kept = batch.columns[:len(others)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *[sketch(c) for c in batch.columns[len(others):]]], names=[*others, *columns.values()])

    return df.select(*[df[c] for c in others], *[df[c].cast("string") for c in columns]).mapInArrow(run, StructType(fields))


def likeness(size: int = SIZE):
    """A column function of two fingerprints: their estimated resemblance."""

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([resemblance(x, y, size) for x, y in zip(a, b, strict=True)], dtype="float64")

    return alike


def compare_versions(texts: DataFrame, size: int = SIZE) -> DataFrame:
    """Fingerprint each ``text`` and its ``edited`` form, and compare it with that and with ``next_text``."""
    facts = texts.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                         F.sha2(F.coalesce("edited", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
                         "text", "edited", "next_text")
    alike = likeness(size)
    return (add_fingerprints(facts, {"text": "fingerprint", "edited": "edited_fingerprint", "next_text": "next_fingerprint"}, size)
            .withColumn("near_edited", alike("fingerprint", "edited_fingerprint"))
            .withColumn("near_next", alike("fingerprint", "next_fingerprint")).drop("next_fingerprint"))
