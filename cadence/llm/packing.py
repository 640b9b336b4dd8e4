"""Pack tokenized documents into training sequences with a grouping genetic algorithm.

Documents become token ids followed by an end id; those longer than a sequence are
cut into full pieces and a rest.  Pieces are dealt into blocks of a bounded number, and
each block is packed by several islands.  An island keeps a few packings.  A crossover
injects the well-filled sequences of one packing into another, drops the sequences that
now hold a piece twice, and puts the displaced pieces back by best fit.  After each epoch
the best packing of an island moves on to the next island as well.

Defined results: a null text counts as empty and takes one end id; an empty table gives
an empty table; repeated rows are packed separately; ties between packings go to the one
with fuller sequences; other input columns, whatever their names, are ignored.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from itertools import compress, count
from operator import not_
from threading import Timer
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.texts import read, settle

SEQUENCE = 2048
#: Words whose ids a worker remembers before it starts afresh, and seconds after its last text until it forgets them all.
REMEMBERED, RESTED = 1_000_000, 5.0

_known: dict[str, dict[str, bytes]] = {}


class WordEncoder:
    """Encode texts word by word, remembering each word's ids.

    It fits tokenizers that fold case, split letters and digits from punctuation, and drop white
    space, so a text's ids are those of its words in order.

    ``rest`` leaves the words to the worker's next encoder.  Workers go on to other jobs, which need the memory,
    so what no encoder takes up soon is dropped.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.path, self.tokenizer = path, Tokenizer.from_file(path)
        self.known = _known.pop(path, None) or {"": b""}

    def rest(self) -> None:
        """Leave the words for the next encoder, for ``RESTED`` seconds."""
        known = _known[self.path] = self.known

        def drop() -> None:
            if _known.get(self.path) is known:
                _known.pop(self.path, None)

        timer = Timer(RESTED, drop)
        timer.daemon = True
        timer.start()

    @staticmethod
    def fold(text: str) -> str:
        """The text with A-Z in lower case, unless that changes how its accents are composed.

        The tokenizer composes accents and then folds case, so far fewer folded words are new.
        """
        if text.isascii():
            return text.lower()
        folded = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        return folded if is_normalized("NFC", text) and is_normalized("NFC", folded) else text

    @staticmethod
    def core(word: str) -> str:
        """A word without the punctuation after its last letter or digit, where the tokenizer starts a new token."""
        core = word.rstrip(".,!?;:%$#*&")
        return core if core and core[-1].lower()[-1].isalnum() else word

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        split = [self.fold(t).replace("\n", " ").split(" ") for t in texts]
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
            known[""] = b""
        found = [list(map(known.get, words)) for words in split]
        gaps = [list(compress(count(), map(not_, ids))) for ids in found]
        new = {words[i] for words, at in zip(split, gaps, strict=True) for i in at}.difference(known)
        cores = {word: core for word in new if (core := self.core(word)) is not word}
        new.difference_update(cores)
        new.update(cores.values(), [word[len(core):] for word, core in cores.items()])
        missing = list(new.difference(known))
        for i in range(0, len(missing), 20_000):
            part = missing[i:i + 20_000]
            for word, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                ids = e.ids
                known[word] = struct.pack(f"<{len(ids)}I", *ids)
        for word, core in cores.items():
            known[word] = known[core] + known[word[len(core):]]
        for words, ids, at in zip(split, found, gaps, strict=True):
            for i in at:
                ids[i] = known[words[i]]
        return list(map(b"".join, found))


def tokenize(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE, doc_id: str = "doc_id",
             text: str = "text", end: int = 0, with_ids: bool = False) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length, ids_crc32 and, if asked, ids."""
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows, took = [], []
                for i, ids in enumerate(encoder.encode([t or "" for t in batch.column(1).to_pylist()])):
                    ids += last
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        took.append(i)
                        rows.append((piece, start // 4, len(part) // 4, crc32(part), part))
                columns = [*zip(*rows, strict=True)][:4 + with_ids]
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(took)), *[pa.array(c, t) for c, t in zip(columns, types)]],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])
        encoder.rest()

    return docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, free: np.ndarray, capacity: int) -> np.ndarray:
    """Put ``items`` into the bin with the least sufficient room, or a new one; returns the free room of all bins.

    ``bins`` (a bin per piece) is filled in place.  The rooms on offer are the bits of one integer,
    so the tightest fit is its lowest set bit above the length.
    """
    room = free.tolist()
    by_room: dict[int, list[int]] = {}
    for b, r in enumerate(room):
        if r:
            by_room.setdefault(r, []).append(b)
    offered = sum(1 << r for r in by_room)
    for i, size in zip(items.tolist(), lengths[items].tolist(), strict=True):
        fitting = offered >> size
        if fitting:
            r = size + (fitting & -fitting).bit_length() - 1
            stack = by_room[r]
            b = stack.pop()
            if not stack:
                offered ^= 1 << r
        else:
            b, r = len(room), capacity
            room.append(capacity)
        bins[i] = b
        room[b] = left = r - size
        if left:
            stack = by_room.setdefault(left, [])
            if not stack:
                offered |= 1 << left
            stack.append(b)
    return np.array(room)


def tidy(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Number the used bins from 0; returns the bins and their free room."""
    _, bins = np.unique(bins, return_inverse=True)
    return bins, (capacity - np.bincount(bins, lengths)).astype(np.int64)


def cost(free: np.ndarray, capacity: int) -> float:
    """Number of sequences, less a fraction that grows with how unevenly they are filled."""
    return len(free) - float(np.mean((1 - free / capacity) ** 2)) if len(free) else 0.0


def crossover(lengths: np.ndarray, base: np.ndarray, donor: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """A packing with whole well-filled sequences of ``donor`` in ``base``."""
    donor, donor_free = tidy(lengths, donor, capacity)
    base, free = tidy(lengths, base, capacity)
    good = (donor_free <= np.median(donor_free)) & (rng.random(len(donor_free)) < 0.3)
    injected = good[donor]
    broken = np.zeros(len(free), bool)
    broken[base[injected]] = True
    broken[np.argsort(-free)[:1 + len(free) // 50]] = True
    displaced = np.flatnonzero(broken[base] & ~injected)
    child = np.where(injected, len(free) + donor, base)
    child[displaced] = -1
    settled = child >= 0
    child[settled], free = tidy(lengths[settled], child[settled], capacity)
    best_fit(lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], child, free, capacity)
    return child


def evolve(lengths: np.ndarray, packings: list[np.ndarray], capacity: int, generations: int, size: int,
           rng: np.random.Generator) -> list[np.ndarray]:
    """The ``size`` best packings of one island after some generations, best first."""
    least = -(-int(lengths.sum()) // capacity)
    packings = list(packings)
    while len(packings) < size:
        noise = rng.random(len(lengths)) * 0.1 * len(packings)
        bins = np.full(len(lengths), -1, np.int64)
        best_fit(lengths, np.argsort(-lengths * (1 - noise), kind="stable"), bins, np.zeros(0, np.int64), capacity)
        packings.append(bins)
        if bins.max(initial=-1) + 1 <= least:
            break
    ranked = sorted(((cost(tidy(lengths, p, capacity)[1], capacity), k, p) for k, p in enumerate(packings)))[:size]
    for k in range(generations):
        if ranked[0][0] <= least or len(ranked) < 2:
            break
        a, b = rng.choice(len(ranked), 2, replace=False)
        child = crossover(lengths, ranked[a][2], ranked[b][2], capacity, rng)
        ranked = sorted([*ranked, (cost(tidy(lengths, child, capacity)[1], capacity), 1000 + k, child)])[:size]
        ranked = [(c, i, p) for i, (c, _, p) in enumerate(ranked)]
    return [p for _, _, p in ranked]


def pack(pieces: DataFrame, capacity: int = SEQUENCE, block_pieces: int = 8192, islands: int = 3,
         epochs: int = 2, generations: int = 8, population: int = 3, seed: int = 11) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``."""
    fields = pieces.columns
    blocks = max(1, -(-pieces.count() // block_pieces))
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64(*[c for c in fields if c != "ids"]), F.lit(blocks)))
    items = F.sort_array(F.collect_list(F.struct(F.col("length").alias("_size"), *fields)), asc=False)
    grouped = settle(dealt.groupBy("block").agg(items.alias("items")))
    schema = "block long, island int, lengths array<int>, packing array<int>, cost double"

    def epoch(number: int):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            block, island = int(rows.block[0]), int(rows.island[0])
            lengths = np.asarray(rows.lengths[0], np.int64)
            rng = np.random.default_rng([seed, number, island, block])
            found = evolve(lengths, [np.asarray(p, np.int64) for p in rows.packing if p is not None and len(p)],
                           capacity, generations, population, rng)
            costs = [cost(tidy(lengths, p, capacity)[1], capacity) for p in found]
            out = [(block, island, lengths, p, c) for p, c in zip(found, costs, strict=True)]
            out.append((block, (island + 1) % islands, lengths, found[0], costs[0]))
            return pd.DataFrame(out, columns=["block", "island", "lengths", "packing", "cost"])
        return run

    state = grouped.select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                           F.transform("items", lambda x: x["_size"].cast("int")).alias("lengths"),
                           F.array().cast("array<int>").alias("packing"), F.lit(0.0).alias("cost"))
    for number in range(epochs):
        state = (state.repartition(min(blocks * islands, 10_000), "block", "island")
                 .groupBy("block", "island").applyInPandas(epoch(number), schema))
    best = state.groupBy("block").agg(F.min_by("packing", F.struct("cost", "island")).alias("packing"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            offsets = []
            for lengths, bins in zip(frame.lengths, frame.packing, strict=True):
                order = np.argsort(bins, kind="stable")
                ends = np.cumsum(np.asarray(lengths)[order])
                begins = ends - np.asarray(lengths)[order]
                first = np.r_[True, np.diff(np.asarray(bins)[order]) != 0]
                begins -= np.maximum.accumulate(np.where(first, begins, 0))
                offset = np.empty(len(order), np.int64)
                offset[order] = begins
                offsets.append(offset)
            yield pd.DataFrame({"block": frame.block, "packing": frame.packing, "offsets": offsets})

    lengths = F.transform("items", lambda x: x["_size"]).alias("lengths")
    placed = (grouped.select("block", lengths).join(best, "block")
              .mapInPandas(place, "block long, packing array<int>, offsets array<long>"))
    rows = grouped.join(placed, "block").select(
        "block", F.explode(F.arrays_zip("items", "packing", "offsets")).alias("x"))
    return rows.select(*[F.col(f"x.items.{c}").alias(c) for c in fields],
                       (F.col("block") * (1 << 20) + F.col("x.packing")).alias("sequence_id"),
                       F.col("x.offsets").alias("offset"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and place there.

    ``tokenizer`` is the path of a tokenizer file that all executors can open; by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    return pack_table(read(spark, data_dir, "documents", "doc_id", "text"), tokenizer)


def pack_table(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenize and pack the rows of a documents table; ``with_ids`` adds each piece's token ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(settle(tokenize(docs, tokenizer, with_ids=with_ids)))
