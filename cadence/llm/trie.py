"""Compact sorted integers and n-gram levels that can be read from a memory map."""

from __future__ import annotations

import numpy as np

#: Bits of a successor's hash kept in a level, and steps per doubling of a quantised count.
SUCCESSOR_BITS, STEPS = 40, 1024


def quantise(counts: np.ndarray) -> np.ndarray:
    """Counts on a 16-bit logarithmic scale; 0 stays 0 and the error is under 0.04 percent."""
    return np.where(counts > 0, 1 + np.rint(STEPS * np.log2(np.maximum(counts, 1))), 0).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, np.exp2((codes.astype(np.float64) - 1) / STEPS), 0.0)


class EliasFano:
    """A non-decreasing sequence of integers.

    The upper bits are written in unary, one set bit per number, and the lower bits as whole bytes.
    ``find`` goes to the numbers with the same upper bits and searches their lower bits.
    """

    def __init__(self, values: np.ndarray | None = None, buffers: list[np.ndarray] | None = None):
        if buffers is None:
            values = np.asarray(values, np.uint64)
            n, top = len(values), int(values[-1]) if len(values) else 0
            low_bytes = min(7, max(0, -(-((top // max(n, 1)).bit_length() - 1) // 8)))
            upper = (values >> np.uint64(8 * low_bytes)).astype(np.int64)
            bits = np.zeros((int(upper[-1]) if n else 0) + n + 1, bool)
            bits[upper + np.arange(n)] = True
            lower = values.astype("<u8").view(np.uint8).reshape(n, 8)[:, :low_bytes]
            buffers = [np.array([n, low_bytes], np.int64), np.packbits(bits), np.ascontiguousarray(lower)]
        self.buffers = buffers
        self.size, self.low_bytes = map(int, buffers[0])
        ones = np.flatnonzero(np.unpackbits(buffers[1]))
        upper = ones - np.arange(self.size)
        self.starts = np.searchsorted(upper, np.arange((int(upper[-1]) if self.size else 0) + 2))
        self.lower = buffers[2].reshape(self.size, self.low_bytes)

    def low(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for b in range(self.low_bytes):
            out |= self.lower[at, b].astype(np.uint64) << np.uint64(8 * b)
        return out

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, or -1."""
        if not self.size:
            return np.full(len(values), -1)
        shift = np.uint64(8 * self.low_bytes)
        upper = np.minimum((values >> shift), np.uint64(len(self.starts) - 1)).astype(np.int64)
        known = upper < len(self.starts) - 1
        low = values & ((np.uint64(1) << shift) - np.uint64(1))
        a = self.starts[np.where(known, upper, 0)]
        end = b = np.where(known, self.starts[np.minimum(upper + 1, len(self.starts) - 1)], a)
        a, b, unsettled = a.copy(), b.copy(), np.flatnonzero(a < b)
        while len(unsettled):  # the first number in the range whose lower bits are not smaller
            middle = (a[unsettled] + b[unsettled]) // 2
            less = self.low(middle) < low[unsettled]
            a[unsettled[less]] = middle[less] + 1
            b[unsettled[~less]] = middle[~less]
            unsettled = unsettled[a[unsettled] < b[unsettled]]
        hit = np.minimum(a, self.size - 1)
        return np.where(known & (a < end) & (self.low(hit) == low), hit, -1)


class Level:
    """N-grams as successors of their contexts, with a value each.

    Contexts are sorted hashes.  Successors are kept relative to their context: number i << 40 | hash, which
    makes the whole level one non-decreasing sequence.
    """

    def __init__(self, contexts: EliasFano, successors: EliasFano, values: np.ndarray):
        self.contexts, self.successors, self.values = contexts, successors, values

    @staticmethod
    def relative(number: np.ndarray, successors: np.ndarray) -> np.ndarray:
        return (number.astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | successors

    def find(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The value of each n-gram, 0 where it is not there."""
        new = np.ones(len(contexts), bool)
        new[1:] = contexts[1:] != contexts[:-1]
        number = self.contexts.find(contexts[new])[np.cumsum(new) - 1]
        at = self.successors.find(self.relative(np.maximum(number, 0), successors))
        return np.where((number >= 0) & (at >= 0), self.values[at] if len(self.values) else 0, 0)

    def write(self, file) -> None:
        """Write the level as NumPy arrays one after another."""
        for array in (*self.contexts.buffers, *self.successors.buffers, self.values):
            np.save(file, array)

    @classmethod
    def read(cls, data: memoryview) -> Level:
        """A level over the bytes that ``write`` made; arrays stay where they are, such as in a memory map."""
        arrays, at = [], 0
        for _ in range(7):
            head = 10 + int.from_bytes(data[at + 8:at + 10], "little")
            about = eval_header(bytes(data[at + 10:at + head]))
            kind, shape = np.dtype(about["descr"]), about["shape"]
            count = int(np.prod(shape))
            arrays.append(np.frombuffer(data, kind, count, at + head).reshape(shape))
            at += head + count * kind.itemsize
        return cls(EliasFano(buffers=arrays[:3]), EliasFano(buffers=arrays[3:6]), arrays[6])


def eval_header(text: bytes) -> dict:
    from ast import literal_eval

    return literal_eval(text.decode("latin1").strip())
