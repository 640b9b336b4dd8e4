"""Hash whole batches of texts at once with NumPy.

``prefix_sums`` makes the hash of any stretch of a buffer a matter of one subtraction and
one multiplication: position j adds table[byte] * BASE**j modulo 2**64.  Word and shingle
hashes build on it, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SHINGLE = 5
#: Bytes of text hashed at a time; a longer text is hashed alone.
STEP = 2 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64 (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(BASE) + np.uint64(seed)) | np.uint64(1)


BYTES = constants(256, 1)
FOLDED = BYTES.copy()
FOLDED[65:91] = BYTES[97:123]  # A-Z as a-z
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    return of(BASE), of(pow(BASE, -1, 1 << 64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**j and BASE**-j modulo 2**64 for j up to ``size`` at least."""
    return _powers(max(STEP + 1, 1 << size.bit_length()))


def prefix_sums(data: np.ndarray, table: np.ndarray = BYTES) -> np.ndarray:
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(len(data))[0][:len(data)], out=out[1:])
    return out


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes [start, end) for each pair; equal bytes have equal hashes wherever they are."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def parts(batches: Iterator[pa.RecordBatch], column: int, step: int = STEP) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of ``column`` have ``step`` bytes at most, or one row."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            begin = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, begin + step, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the n + 1 bounds between them; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the n + 1 bounds of each text's words."""
    data, bounds = text_bytes(texts)
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = BLANK[data]
    first = blank[:-1] & ~blank[1:]  # a word begins at i
    last = blank[1:] & ~blank[:-1]  # and ends before i
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    inside = cuts[~blank[cuts] & ~blank[cuts + 1]]  # texts that touch without a blank between them
    first[inside] = last[inside] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return stretch_hashes(prefix_sums(data, FOLDED), starts, ends), np.searchsorted(starts, bounds)


def shingle_hashes(texts: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word shingles, repeats included, and the bounds of each text's.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    hashes, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.r_[0, np.cumsum(made)]
    starts = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], made)
    sizes = np.repeat(np.minimum(counts, width), made)
    padded = np.r_[hashes, np.zeros(width, np.uint64)]
    total = sizes.astype(np.uint64)
    for k, c in enumerate(constants(width, 2)):
        total += np.where(k < sizes, padded[starts + k], np.uint64(0)) * c
    return mixed(total), out_bounds
