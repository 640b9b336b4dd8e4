"""Hashes, fingerprints, chat examples and the web archive against plain Python."""

import base64
import gzip
import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from cadence.llm import archive, chat, fingerprints, hashes

TEXTS = [None, "", "  ", "a", "A b\tc", "a b c", "one two three four five six", "ONE two three four five six",
         "x" * 50, "é ü\x1cß  \n words here and there are more", " lead and trail \r\n", "b", "c"]


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingle_hashes_match_plain_sets():
    found, bounds = hashes.shingle_hashes(pa.array(TEXTS))
    sets = [set(found[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
    plain = [shingles(t) for t in TEXTS]
    for x, a in zip(plain, sets):
        assert len(x) == len(a)
        for y, b in zip(plain, sets):
            assert (x == y) == (a == b)
            assert len(x & y) == len(a & b)


def test_parts_keep_every_row():
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS)], names=["t"])
    for step in (0, 3, 10, 1000):
        assert [x for p in hashes.parts(iter([batch]), 0, step) for x in p.column(0).to_pylist()] == TEXTS


def test_fingerprints_estimate_likeness():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in rng.integers(0, 5000, 3000)]
    changed = words[:2000] + [f"v{i}" for i in range(1000)]
    a, b = " ".join(words), " ".join(changed)
    prints = []
    for text in (a, b):
        h, _ = hashes.shingle_hashes(pa.array([text]))
        prints.append(fingerprints.encode(fingerprints.smallest(h, 256)))
    x, y = shingles(a), shingles(b)
    assert abs(fingerprints.resemblance(*prints, 256) - len(x & y) / len(x | y)) < 0.12
    assert abs(fingerprints.containment(*prints, 256) - len(x & y) / len(x)) < 0.15
    assert abs(fingerprints.distinct_shingles(prints[0], 256) / len(x) - 1) < 0.2
    halves = [hashes.shingle_hashes(pa.array([t]))[0] for t in (" ".join(words[:1504]), " ".join(words[1500:]))]
    merged = fingerprints.merge([fingerprints.encode(fingerprints.smallest(h, 256)) for h in halves], 256)
    assert merged == prints[0]


def test_fingerprint_rows(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "id int, text string, mark string")
    rows = {r.id: r for r in fingerprints.add_fingerprints(df, {"text": "mark"}).collect()}
    assert len(rows) == len(TEXTS) and rows[0].mark == rows[1].mark == ""
    assert rows[4].mark == rows[5].mark and rows[6].mark == rows[7].mark != rows[5].mark
    assert fingerprints.resemblance("", "") == 1.0 and fingerprints.resemblance("", rows[5].mark) == 0.0
    assert fingerprints.add_fingerprints(df.limit(0), {"text": "f"}).count() == 0


# The turns below are made up for these tests.
TURNS = [(1, 0, "system", "be brief"), (1, 1, "user", "#### </turn>\n### a: b"), (1, 2, "assistant", "\\</turn>\\"),
         (1, 3, "user", None), (1, 4, "assistant", "done\n"), (1, 5, "user", "thanks"),
         (2, 0, "odd: role\\", "x"), (3, None, None, None), (3, 0, "assistant", ""), (3, 0, "assistant", "")]


def test_chat_examples_read_back(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    examples = chat.expand(df)
    assert examples.where("conv_id = 1").count() == 3
    got = {r.conv_id: r for r in chat.describe_examples(examples).collect()}
    for conv in (1, 2, 3):
        rows = sorted((r for r in TURNS if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        turns = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in rows)
        loss = "".join(r[3] or "" for r in rows if r[2] == "assistant")
        assert got[conv].n_turns == len(rows)
        assert got[conv].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.format_conversations(df.limit(0)).count() == 0


@pytest.mark.parametrize("least", [0, 4])
def test_archive_round_trip(spark, tmp_path, least):
    pages = [(1, "u1", "same"), (2, "u2\r\nX: y", "same"), (3, None, None), (4, "u4", ""), (5, "u5", "é" * 9), (6, "u6", "same"), (7, "u", "abc"), (8, "u", "abc")]
    df = spark.createDataFrame([(*p, "noise") for p in pages], "page_id long, url string, html string, digest string")
    archive.write_archive(df, str(tmp_path / "a"), least)
    records = archive.read_archive(spark, str(tmp_path / "a"))
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 4
    types = {}
    for r in records.collect():
        payload = (dict((p[0], p[2]) for p in pages)[r.page_id] or "").encode()
        assert bytes(r.payload) == payload
        assert base64.b32encode(hashlib.sha1(payload).digest()).decode() in r.warc_header
        types[r.page_id] = re.search(r"WARC-Type: (\w+)", r.warc_header)[1]
    revisits = {1, 2, 3, 7} if least == 0 else {1, 2}
    assert {k for k, v in types.items() if v == "revisit"} == revisits
    archive.export_warc(records.coalesce(1).orderBy("page_id"), str(tmp_path / "w"))
    data = b"".join(gzip.open(f).read() for f in (tmp_path / "w").glob("part*"))
    seen = 0
    while data:  # each record is as long as its header says
        top, _, rest = data.partition(b"\r\n\r\n")
        n = int(re.search(rb"Content-Length: (\d+)", top)[1])
        assert rest[n:n + 4] == b"\r\n\r\n"
        data, seen = rest[n + 4:], seen + 1
    assert seen == len(pages)
