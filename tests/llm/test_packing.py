"""Tokenizing and packing."""

import os
import time
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadence.llm import packing
from cadence.llm.texts import settle

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "The cat's mat.\nIT'S 12,5%!! (ok).", "<|endoftext|> x<|startoftext|>y.", "ΑΣ. Σ İ! é. é. ß:", "a b\tc\r\nd  ",
         "it's. ''' #### &amp; ̸ ≠ x=", "1.2.3. v2.0! ?! ...", "日本語。 日本語!", "J\u030c J\u030c. H\u0331 E\u0301A KÉ ÉCOLE!", "word " * 5000]


def test_word_encoder_equals_tokenizer():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(PATH)
    texts = [t or "" for t in TEXTS]
    for text, got in zip(texts, packing.WordEncoder(PATH).encode(texts)):
        assert np.frombuffer(got, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_case_makes_no_new_words():
    encoder = packing.WordEncoder(PATH)
    encoder.encode(["zyxwvé zyxwvo"])
    before = len(encoder.known)
    assert len({*encoder.encode(["zyxwvé zyxwvo", "ZYXwvé Zyxwvo"])}) == 1 and len(encoder.known) == before


def test_words_are_left_to_the_next_encoder_and_then_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "RESTED", 0.2)
    encoder = packing.WordEncoder(PATH)
    encoder.encode(["some words"])
    encoder.rest()
    encoder = packing.WordEncoder(PATH)
    assert "words" in encoder.known
    encoder.rest()
    del encoder
    time.sleep(1)
    assert "words" not in packing.WordEncoder(PATH).known


def test_long_texts_go_to_workers_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    assert settle(texts.mapInArrow(sizes, "size long")).agg(F.max("size")).first()[0] < 8 << 20


def test_pieces_and_packing(spark):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS * 12)], "doc_id long, text string, block int")
    pieces = packing.tokenize(df, PATH, with_ids=True)
    rows = packing.pack(pieces, block_pieces=40).collect()
    docs, seqs = {}, {}
    for r in rows:
        assert crc32(bytes(r.ids)) == r.ids_crc32 and len(r.ids) == 4 * r.length
        docs.setdefault(r.doc_id, []).append((r.piece, r.start, bytes(r.ids)))
        seqs.setdefault(r.sequence_id, []).append((r.offset, r.length))
    encoder = packing.WordEncoder(PATH)
    for i, t in enumerate(TEXTS * 12):
        parts = sorted(docs[i])
        assert b"".join(p[2] for p in parts) == encoder.encode([t or ""])[0] + bytes(4)
        assert [p[1] for p in parts] == [2048 * k for k in range(len(parts))]
    for parts in seqs.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack_table(df.limit(0), PATH).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_evolution_is_valid_and_no_worse_than_best_fit(seed):
    rng = np.random.default_rng(seed)
    lengths = -np.sort(-rng.integers(1, 101, 400))
    start = packing.evolve(lengths, [], 100, 0, 1, rng)[0]
    found = packing.evolve(lengths, [], 100, 30, 4, rng)
    for bins in found:
        assert bins.min() >= 0 and np.bincount(bins, lengths).max() <= 100
    used = len(np.unique(found[0]))
    assert -(-lengths.sum() // 100) <= used <= len(np.unique(start))
