"""Fill-in-the-middle examples built as piece tables.

A text is never copied while it is rearranged.  It starts as one piece, a descriptor (buffer,
start, end) over the immutable text; cutting splits descriptors, a form of example puts them in
another order with descriptors of the sentinel buffer between, and the inverse order restores the
text.  Digests run over the descriptors, so no joined text is needed for them.

Whether and where a document is cut depends on its id alone, so reruns agree.

Defined results: null and empty texts, and texts that hold a sentinel themselves, stay as they are
(form ``plain``); a null id counts as an id without digits; repeated rows give equal results; an
empty table gives an empty table; an input column with the name of a result column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cadence.llm.hashes import parts
from cadence.llm.texts import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
#: Each form's order of parts; a part follows its sentinel.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
IN_TEXT = (PREFIX, MIDDLE, SUFFIX)
#: Characters encoded at a time for a digest.
STEP = 1 << 20

Piece = tuple[str, int, int]


def split(piece: Piece, at: int) -> tuple[Piece, Piece]:
    """Cut a piece ``at`` characters after its start."""
    buffer, start, end = piece
    return (buffer, start, start + at), (buffer, start + at, end)


def arrange(pieces: dict[str, Piece], form: str) -> list[Piece]:
    """The parts in the order of ``form``, each after its sentinel."""
    out = []
    for name in FORMS[form]:
        at = SENTINELS.index(name)
        out += [(SENTINELS, at, at + len(name)), pieces[name]]
    return out


def restore(output: str, form: str) -> list[Piece]:
    """Pieces of ``output`` that make up the original text."""
    if form not in FORMS:
        return [(output, 0, len(output))]
    found, rest = {}, (output, 0, len(output))
    names = FORMS[form]
    for name, following in zip(names, (*names[1:], None), strict=True):
        _, rest = split(rest, len(name))
        end = output.index(following, rest[1]) if following else rest[2]
        found[name], rest = split(rest, end - rest[1])
    return [found[name] for name in IN_TEXT]


def joined(pieces: list[Piece]) -> str:
    return "".join(buffer[start:end] for buffer, start, end in pieces)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the joined pieces in UTF-8."""
    out = sha256()
    for buffer, start, end in pieces:
        for at in range(start, end, STEP):
            out.update(buffer[at:min(at + STEP, end)].encode())
    return out.hexdigest()


def plan(key: int | None, text: str, seed: int, share: int, suffix_first: int) -> tuple[str, int, int]:
    """Form of the example and the ends of its prefix and middle."""
    if not text or any(name in text for name in IN_TEXT):
        return "plain", 0, 0
    drawn = sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    cuts = sorted(x % (len(text) + 1) for x in h[:2])
    form = "plain" if h[2] % 100 >= share else "spm" if h[3] % 100 < suffix_first else "psm"
    return form, *cuts


def _kept(df: DataFrame, made: tuple[str, ...]) -> list[str]:
    return [c for c in df.columns if c.lower() not in made]


def to_examples(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, share: int = 90,
                suffix_first: int = 20) -> DataFrame:
    """Rearrange ``share`` % of all texts, ``suffix_first`` % of these with the suffix in front.

    Adds n (characters of the text), form, prefix_chars, middle_chars, output and output_sha256,
    and leaves the text out.
    """
    made = ("n", "form", "prefix_chars", "middle_chars", "output", "output_sha256")
    others = [c for c in _kept(df, made) if c.lower() != text.lower()]
    fields = [StructField(n, LongType() if n in ("n", "prefix_chars", "middle_chars") else StringType()) for n in made]
    types = [pa.int64() if isinstance(f.dataType, LongType) else pa.string() for f in fields]

    def example(number: int | None, value: str | None) -> tuple:
        value = value or ""
        form, first, second = plan(number, value, seed, share, suffix_first)
        whole = (value, 0, len(value))
        if form == "plain":
            return len(value), form, None, None, value, digest([whole])
        prefix, rest = split(whole, first)
        middle, suffix = split(rest, second - first)
        pieces = arrange({PREFIX: prefix, MIDDLE: middle, SUFFIX: suffix}, form)
        return len(value), form, first, second - first, joined(pieces), digest(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, len(others) + 1):
            keys, texts = (c.to_pylist() for c in batch.columns[len(others):])
            rows = [example(k, t) for k, t in zip(keys, texts, strict=True)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], *columns], names=[*others, *made])

    source = df.select(*[df[c] for c in others], df[key].cast("long").alias("_key"), df[text].cast("string").alias("_text"))
    return source.mapInArrow(run, StructType([*[df.schema[c] for c in others], *fields]))


def to_texts(examples: DataFrame) -> DataFrame:
    """Rebuild every text from output and form alone: adds restored and restored_sha256, drops output."""
    made = ("restored", "restored_sha256")
    others = [c for c in _kept(examples, made) if c != "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, len(others) + 1):
            forms, outputs = (c.to_pylist() for c in batch.columns[len(others):])
            pieces = [restore(o or "", f) for o, f in zip(outputs, forms, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(others)], pa.array([joined(p) for p in pieces], pa.string()),
                 pa.array([digest(p) for p in pieces], pa.string())], names=[*others, *made])

    source = examples.select(*others, examples["form"].alias("_form"), "output")
    return source.mapInArrow(run, StructType([*[examples.schema[c] for c in others], *[StructField(n, StringType()) for n in made]]))


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of its output and of the text rebuilt from it."""
    examples = to_examples(read(spark, data_dir, "documents", "doc_id", "text"))
    return to_texts(examples).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
