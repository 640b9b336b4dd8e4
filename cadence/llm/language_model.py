"""Score texts with an n-gram model kept as compact tries.

Training texts are counted as n-grams of lower-cased words, each text with an end.  Probabilities are
interpolated from order to order:

    p(w | context) = (count(context w) + weight * p(w | shorter context)) / (count(context) + weight)

and a single word has (count - d) / total, what the discount d frees going to unknown words as one more word.

No task holds the model.  Texts are kept as numbered chunks.  Each chunk sends its distinct n-grams, with their
training counts, to the shards they belong to.  A shard builds its part of the trie (``trie.Level``), looks
up what each chunk sent and returns the values.  Chunks then score their own texts.  An n-gram goes from
a chunk to a shard once, however frequent it is, and the successors of a very common context are spread over
shards, so no shard grows with a common word.

Defined results: a null text counts as empty and has its end only; repeated rows count as often as they are
there; a null id is a training text; an empty table gives an empty table; other input columns are ignored.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.hashes import constants, mixed, parts, word_hashes
from cadence.llm.texts import read, settle, settle_by
from cadence.llm.trie import SUCCESSOR_BITS, EliasFano, Level, quantise, restore
from cadence.operators.reduce import freed_shuffles

ORDER, WEIGHT = 3, 100.0
#: Tokens in a chunk, n-grams in a shard, and occurrences of a word from which its successors are spread.
CHUNK, SHARD, COMMON = 1_500_000, 3_000_000, 1_000_000
#: Bytes sent of a word's hash where words are counted, and where it follows a context, which far fewer words do.
WORD, SUCCESSOR = SUCCESSOR_BITS // 8, 4
END = constants(1, 9)[0]
MIX = constants(16, 10)


def pack(array: np.ndarray) -> bytes:
    data = array.tobytes()
    return len(data).to_bytes(8, "little") + (pa.compress(data, "zstd", asbytes=True) if data else b"")


def unpack(data: bytes, kind: str | type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b"", kind)


def pack_numbers(values: np.ndarray, size: int) -> bytes:
    """The lowest ``size`` bytes of each number, all first bytes before all second ones.

    Upper bytes that are small or in order then lie together and take next to no room.
    """
    data = np.ascontiguousarray(values).astype("<u8").view(np.uint8).reshape(-1, 8)
    return pack(np.ascontiguousarray(data[:, :size].T))


def unpack_numbers(data: bytes, size: int) -> np.ndarray:
    columns = unpack(data, np.uint8).reshape(size, -1)
    out = np.zeros(columns.shape[1], np.uint64)
    for b in range(size):
        out |= columns[b].astype(np.uint64) << np.uint64(8 * b)
    return out


def stable_order(keys: np.ndarray) -> np.ndarray:
    """The stable order of ``keys``, from the faster plain sort: only equal keys are put in order afterwards."""
    order = np.argsort(keys)
    ranked = keys[order]
    equal = ranked[1:] == ranked[:-1]
    tied = np.flatnonzero(np.r_[False, equal] | np.r_[equal, False]) if len(keys) else order
    order[tied] = order[tied][np.lexsort((order[tied], ranked[tied]))]
    return order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct key, by rising key, and the number of every key's own one."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    del ranked
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[new], inverse


def chunk_texts(docs: DataFrame) -> DataFrame:
    """Texts as chunks of numbered words: ``docs`` has doc_id, text and held_out."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, sizes, tokens, number = [], [], [], [], TaskContext.get().partitionId() << 32

        def chunk() -> pa.RecordBatch:
            words, places, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")  # common words get small numbers
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            columns = [pa.array([number], pa.int64()), pa.ListArray.from_arrays(pa.array([0, sum(map(len, ids))], pa.int32()), pa.concat_arrays(ids)),
                       *[pa.array([x], pa.binary()) for x in (pack(np.concatenate(held)), pack(np.concatenate(sizes)), pack(words[order]),
                                                       pack_numbers(rank[places], 4))]]
            return pa.RecordBatch.from_arrays(columns, names=["chunk", "ids", "held", "sizes", "words", "tokens"])

        for batch in parts(batches, 1):
            hashes, bounds = word_hashes(batch.column(1))
            ids.append(batch.column(0))
            held.append(np.asarray(batch.column(2).fill_null(False)).astype(np.uint8))
            sizes.append((np.diff(bounds) + 1).astype(np.int64))
            tokens.append(np.insert(hashes, bounds[1:], END))
            if sum(map(len, tokens)) >= CHUNK:
                yield chunk()
                ids, held, sizes, tokens, number = [], [], [], [], number + 1
        if ids:
            yield chunk()

    return docs.select("doc_id", "text", "held_out").mapInArrow(
        run, f"chunk long, ids array<{kind}>, held binary, sizes binary, words binary, tokens binary")


class Chunk:
    """One chunk's tokens and the distinct n-grams it sends, in a fixed order."""

    def __init__(self, held: bytes, sizes: bytes, words: bytes, tokens: bytes):
        self.held, self.sizes = unpack(held, np.uint8), unpack(sizes, np.int64)
        self.words, self.tokens = unpack(words, np.uint64), unpack_numbers(tokens, 4).astype(np.uint32)
        self.end = int(np.flatnonzero(self.words == END)[0])
        self.training = np.repeat(1 - self.held, self.sizes)

    def vocabulary(self, shards: int) -> list[np.ndarray]:
        """Context, successor, training count and shard of each distinct word."""
        counts = np.bincount(self.tokens, self.training, len(self.words)).astype(np.uint32)
        return [np.zeros(len(self.words), np.uint64), self.words, counts, mixed(self.words) % np.uint64(shards)]

    def ngrams(self, counts: np.ndarray, order: int, shards: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """As ``vocabulary``, for all orders from 2 on; and per order, where each token's n-gram is.

        ``counts`` has how often each word of the chunk occurs in training.  Every second order goes to the shard as
        a context of the next one with no successor (0), so that its hash is sent once for both.
        """
        words = self.words[self.tokens]
        place = np.arange(len(words), dtype=np.int32) - np.repeat((np.cumsum(self.sizes) - self.sizes).astype(np.int32), self.sizes)
        before = np.where(place > 0, np.roll(self.tokens, 1), np.uint32(self.end))
        context, whole = np.zeros(len(words), np.uint64), words * MIX[1]
        sent, where, at = [], [], 0
        for n in range(2, order + 1):
            k = n - 1
            earlier = np.where(place >= k, np.r_[np.zeros(k, np.uint64), words[:-k]][:len(words)], END)
            context, whole = context + earlier * MIX[k], whole + earlier * MIX[n]
            del earlier  # arrays as long as the chunk are kept no longer than needed
            alone = (order - n) % 2
            first, inverse = distinct(mixed(mixed(whole + MIX[0] * np.uint64(n + 1)) if alone else
                                            mixed(context + MIX[0] * np.uint64(n)) + words))
            held = mixed(whole[first] + MIX[0] * np.uint64(n + 1)) if alone else mixed(context[first] + MIX[0] * np.uint64(n))
            last = np.zeros(len(first), np.uint64) if alone else words[first]
            home = mixed(held + last % (1 + counts[before[first]] // COMMON).astype(np.uint64)) % np.uint64(shards)
            sent.append([held, last, np.bincount(inverse, self.training, len(first)).astype(np.uint32), home])
            where.append(inverse + at)
            at += len(first)
        return [np.concatenate(x) for x in zip(*sent, strict=True)], where


def sending_order(sent: list[np.ndarray]) -> np.ndarray:
    """By shard, in a shard by the upper bits of the context, and then by those of the successor."""
    return stable_order((sent[3] << np.uint64(44)) | (sent[0] >> np.uint64(40) << np.uint64(20)) | (sent[1] >> np.uint64(44)))


def send(chunk: int, sent: list[np.ndarray], size: int) -> pa.RecordBatch:
    """One row per shard: contexts with their numbers of successors, successors and counts.

    Of a successor's hash the upper ``size`` bytes are sent, of a context's as many as a level keeps of a successor.
    """
    order = sending_order(sent)
    contexts, successors, counts, home = (x[order] for x in sent)
    contexts, successors = contexts >> np.uint64(64 - SUCCESSOR_BITS), successors >> np.uint64(64 - 8 * size)
    edges = np.flatnonzero(np.r_[True, home[1:] != home[:-1], True]) if len(home) else np.zeros(1, np.int64)
    rows = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        runs = np.flatnonzero(np.r_[True, contexts[a + 1:b] != contexts[a:b - 1]])
        rows.append((int(home[a]), chunk, pack_numbers(contexts[a:b][runs], SUCCESSOR_BITS // 8),
                     pack_numbers(np.diff(np.r_[runs, b - a]), 4), pack_numbers(successors[a:b], size), pack_numbers(counts[a:b], 4)))
    types = (pa.int64(), pa.int64(), *[pa.binary()] * 4)
    columns = zip(*rows, strict=True) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      names=["shard", "chunk", "contexts", "runs", "successors", "counts"])


SENT = "shard long, chunk long, contexts binary, runs binary, successors binary, counts binary"
ANSWERED = "chunk long, shard long, found binary, words long, once long, twice long"


def answer(exact: bool, size: int):
    """Build the level of one shard from all chunks and look up each chunk's n-grams."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asked = []
        for r in rows.itertuples():
            contexts = np.repeat(unpack_numbers(r.contexts, SUCCESSOR_BITS // 8), unpack_numbers(r.runs, 4).astype(np.int64))
            asked.append((contexts, unpack_numbers(r.successors, size), unpack_numbers(r.counts, 4).astype(np.uint32)))
        contexts, successors, counts = (np.concatenate([a[k][a[2] > 0] for a in asked]) for k in range(3))
        known, number = np.unique(contexts, return_inverse=True)
        keys, place = np.unique(Level.relative(number, successors), return_inverse=True)
        totals = np.bincount(place, counts, len(keys)).astype(np.int64)
        with tempfile.TemporaryFile() as file:
            Level(EliasFano(known), EliasFano(keys), totals if exact else quantise(totals)).write(file)
            file.flush()
            level = Level.read(memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)))
            kind = np.uint64 if exact else np.uint16
            found = [pack(level.find(a[0], a[1]).astype(kind)) for a in asked]
        first = np.arange(len(rows)) == 0  # the shard's own numbers are told once
        return pd.DataFrame({"chunk": rows.chunk, "shard": rows.shard, "found": found, "words": len(keys) * first,
                             "once": int(np.sum(totals == 1)) * first, "twice": int(np.sum(totals == 2)) * first})

    return run


def score(docs: DataFrame, held_out: Column, order: int = ORDER, weight: float = WEIGHT,
          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows of ``docs`` that are not ``held_out`` and score all of them.

    ``order`` is 2 or more.  Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words alone, one added to each
    count) and score, both the log10 probability of the whole text with its end.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    chunks = chunk_texts(docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"),
                                     F.coalesce(held_out, F.lit(False)).alias("held_out")))
    chunks = settle_by(chunks, "chunk")  # so chunks stay in place when the values found for them arrive

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sizes, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                n = unpack(sizes, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([int(n.sum())]), pa.array([int(n[unpack(held, np.uint8) == 0].sum())])], names=["n", "t"])

    total, training = (x or 0 for x in chunks.select("sizes", "held").mapInArrow(count, "n long, t long").agg(F.sum("n"), F.sum("t")).first())
    shards = max(1, -(-total // SHARD))
    many = max(1, -(-total * order // SHARD))

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, *data in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                yield send(number, Chunk(*data).vocabulary(shards), WORD)

    columns = ["chunk", "held", "sizes", "words", "tokens"]
    with freed_shuffles(docs.sparkSession):
        words = settle(chunks.select(columns).mapInArrow(ask_words, SENT).groupBy("shard").applyInPandas(answer(True, WORD), ANSWERED))
    vocabulary, once, twice = (x or 0 for x in words.agg(F.sum("words"), F.sum("once"), F.sum("twice")).first())
    discount = once / (once + 2 * twice) if once and twice else 0.5

    def together(found: DataFrame, name: str) -> DataFrame:
        return found.groupBy("chunk").agg(F.transform(F.sort_array(F.collect_list(F.struct("shard", "found"))), lambda x: x["found"]).alias(name))

    def values(sent: list[np.ndarray], found: list[bytes], kind: type) -> np.ndarray:
        order = sending_order(sent)
        out = np.empty(len(order), kind)
        out[order] = np.concatenate([unpack(f, kind) for f in found])
        return out

    def ask_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, number, *data, found in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                chunk = Chunk(*data)
                counts = values(chunk.vocabulary(shards), found, np.uint64)
                yield send(number, chunk.ngrams(counts.astype(np.int64), order, many)[0], SUCCESSOR)

    known = chunks.join(together(words, "word_counts"), "chunk")
    ngrams = known.select("ids", *columns, "word_counts").mapInArrow(ask_ngrams, SENT).groupBy("shard").applyInPandas(answer(False, SUCCESSOR), ANSWERED)
    known = known.join(together(ngrams, "ngram_counts"), "chunk")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, *data, found, more = (c[row].as_py() for c in batch.columns[1:])
                chunk = Chunk(*data)
                by_word = values(chunk.vocabulary(shards), found, np.uint64).astype(np.int64)
                counts = by_word[chunk.tokens]
                base = np.log10((counts + 1) / (training + vocabulary + 1))
                p = np.where(counts > 0, counts - discount, max(discount * vocabulary, 1)) / max(training, 1)
                sent, where = chunk.ngrams(by_word, order, many)
                seen = restore(values(sent, more, np.uint16))
                del sent
                starts = np.cumsum(chunk.sizes) - chunk.sizes
                before, texts = counts, by_word[chunk.end]
                for ngram in where:
                    context = np.r_[0, before[:-1]]  # a context is the n-gram that ends one token earlier,
                    context[starts] = texts  # and at the start of a text the end of any other
                    before = seen[ngram]
                    p = (before + weight * p) / (context + weight)
                per = [np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), base, np.log10(p))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row].values, pa.array(chunk.held == 1), pa.array(chunk.sizes), pa.array(per[0]),
                     pa.array(np.full(len(starts), training, np.int64)), pa.array(per[1]), pa.array(per[2])],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return known.select("ids", *columns, "word_counts", "ngram_counts").mapInArrow(
        finish, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one in seven, by the checksum of its id, is held out from training."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return score(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
