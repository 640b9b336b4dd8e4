"""Personal data in texts, and the terms that give its owners away.

E-mail and IP addresses, card and phone numbers follow patterns.  Each distinct one is a protected
entity.  Other terms can reveal an entity too, such as a name that hardly occurs without one address.
How much a term tells is taken from the corpus: the pointwise mutual information of term and entity,
as a share of all the information that the entity holds.  A term that tells more than one threshold
is generalised to its shape (``Room 4711`` to ``Xxxx 0000``), above a higher one it is removed,
wherever it occurs.  A term counts as near an entity within ``WINDOW`` terms of it, and only terms
seen near it in ``CONTEXTS`` different surroundings are judged, so copies of a text prove nothing.

Terms are runs of characters other than blanks and ASCII punctuation, A-Z lower-cased, and are
compared by 64-bit hashes.  A bitmap of fixed size leaves out most other terms before the exact joins.

Defined results: null and empty texts have no spans; rows with equal id and text have equal spans;
an empty table gives an empty table; further columns are ignored.  Long texts are hashed in stretches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.hashes import FOLDED, STEP, parts, prefix_sums, stretch_hashes, text_bytes
from cadence.llm.texts import read, settle

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
SPACED = re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\x00-\x20\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
IN_TERM = np.array([TERM.match(chr(b)) is not None or b > 127 for b in range(256)])

WINDOW, CONTEXTS = 8, 5
#: Shares of an entity's information above which a term is generalised or removed.
GENERALISE, REMOVE = 0.95, 0.98
#: Most bits of a bitmap of terms: 8 MB.
BITS = 1 << 26

Span = tuple[int, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        local = text[done:at]
        start = at - (len(local) - len(local.rstrip(LOCAL)))
        found = DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Numbers joined by dots, taken four at a time."""
    for run in DOTTED.finditer(text):
        numbers, start = run[0].split("."), run.start()
        for i in range(0, len(numbers) - 3, 4):
            four = numbers[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(n) <= 3 or not n[:-3].strip("0") for n in four) and all(int(n[-3:]) <= 255 for n in four):
                yield start, end
            start = end + 1


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for run in SPACED.finditer(text):
        if 12 <= run.end() - run.start() <= 37:
            digits = run[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                yield run.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for run in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in run[0]) <= 15:
            yield run.span()


FINDERS = (emails, addresses, cards, phones)


def pattern_spans(text: str) -> list[Span]:
    """(start, number of the kind, end) of all matches, in order."""
    return sorted((start, kind, end) for kind, find in enumerate(FINDERS) for start, end in find(text))


def masked(text: str, spans: list[Span]) -> str:
    """The text with all spans blanked out."""
    out, at = [], 0
    for start, _, end in spans:
        out += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    return "".join([*out, text[at:]])


def neighbours(text: str, start: int, end: int, count: int = WINDOW) -> list[tuple[int, str]]:
    """Start and text of the terms in [start, end) and of ``count`` terms on either side."""
    reach = 16 * count
    while True:
        low = max(0, start - reach)
        before = [(low + m.start(), m[0]) for m in TERM.finditer(text[low:start])]
        if low == 0 or len(before) > count:  # one more than wanted, as the first may be cut
            break
        reach *= 2
    inside = [(start + m.start(), m[0]) for m in TERM.finditer(text[start:end])]
    after = [(m.start(), m[0]) for m, _ in zip(TERM.finditer(text, end), range(count), strict=False)]
    return before[-count:] + inside + after


def hashed(values: list[str]) -> np.ndarray:
    data, bounds = text_bytes(pa.array(values, pa.string()))
    return stretch_hashes(prefix_sums(data, FOLDED), bounds[:-1], bounds[1:]).view(np.int64)


def near_terms(text: str, spans: list[Span]) -> list[tuple[int, int, int]]:
    """(entity, term, surroundings) for each term near each entity of the text, as hashes."""
    found, seen = [], set()
    for start, kind, end in spans:
        value = text[start:end]
        entity = f"{kind}:{value if kind < 2 else re.sub('[^0-9]', '', value)}"
        near = neighbours(text, start, end)
        around = " ".join(term for _, term in near)
        found += [(entity, term, around) for at, term in near if (entity, at) not in seen]
        seen.update((entity, at) for at, _ in near)
    columns = [hashed(list(c)).tolist() for c in zip(*found, strict=True)]
    return list(zip(*columns, strict=True))


SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
NEAR = pa.struct([("entity", pa.int64()), ("term", pa.int64()), ("around", pa.int64())])


def scan(texts: DataFrame) -> DataFrame:
    """doc_id, row (a key of id and text), spans of all patterns and the terms near them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 2):
            values = [t or "" for t in batch.column(2).to_pylist()]
            spans = [pattern_spans(t) for t in values]
            near = [near_terms(t, s) if s else [] for t, s in zip(values, spans, strict=True)]
            lists = [pa.array([[dict(zip(kind.names, x, strict=True)) for x in row] for row in rows], pa.list_(kind))
                     for rows, kind in ((spans, SPAN), (near, NEAR))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *lists], names=["doc_id", "row", "spans", "near"])

    return texts.mapInArrow(run, "doc_id long, row long, spans array<struct<start:long,kind:int,end:long>>, "
                                 "near array<struct<entity:long,term:long,around:long>>")


def stretches(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of stretches of about ``STEP`` bytes that cut no term."""
    at = 0
    while at < len(data):
        stop = at + STEP
        while stop < len(data) and IN_TERM[data[stop]]:
            gaps = np.flatnonzero(~IN_TERM[data[stop:stop + STEP]])
            stop += int(gaps[0]) if len(gaps) else STEP
        yield at, min(stop, len(data))
        at = stop


def listed_terms(texts: pa.Array, bitmap: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each stretch: its number of terms, and row, hash, start and end of those that may be in the bitmap."""
    data, bounds = text_bytes(texts)
    bits, chars, base = np.int64(8 * len(bitmap) - 1), 0, np.zeros(len(bounds), np.int64)
    pieces = stretches(data) if len(texts) == 1 else [(0, len(data))]
    for low, high in pieces:
        part = data[low:high]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = IN_TERM[part]
        first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = bounds[(bounds > low) & (bounds < high)] - low
        touching = cuts[inside[cuts] & inside[cuts + 1]]
        first[touching] = last[touching] = True
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        terms = stretch_hashes(prefix_sums(part, FOLDED), starts, ends).view(np.int64)
        place = terms & bits
        kept = np.flatnonzero(bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1)
        places = np.r_[0, np.cumsum((part & 0xC0) != 0x80)] + chars  # characters before each byte
        here = (bounds >= low) & (bounds < high)
        base[here] = places[bounds[here] - low]
        row = np.searchsorted(bounds, starts[kept] + low, "right") - 1
        yield len(terms), row, terms[kept], places[starts[kept]] - base[row], places[ends[kept]] - base[row]
        chars = places[-1]


def bitmap_of(terms: DataFrame, count: int) -> np.ndarray:
    """A bitmap with a bit set for every term; of at most ``BITS`` bits, whatever ``count`` is."""
    bits = min(BITS, max(1 << 15, 1 << (16 * count).bit_length()))
    place = F.col("term").bitwiseAND(F.lit(bits - 1)) + 1
    rows = terms.groupBy(F.bitmap_bucket_number(place).alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("m"))
    out = np.zeros(bits // 8, np.uint8)
    for r in rows.collect():
        out[(r.b - 1) * 4096:r.b * 4096] = np.frombuffer(r.m, np.uint8)
    return out


def count_terms(texts: DataFrame, terms: DataFrame, count: int) -> DataFrame:
    """How often each of ``terms`` occurs in all texts; the row without a term counts all terms."""
    bitmap = texts.sparkSession.sparkContext.broadcast(bitmap_of(terms, count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 2):
            for total, _, found, _, _ in listed_terms(batch.column(2), bitmap.value):
                distinct, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([None, *distinct.tolist()], pa.int64()), pa.array([total, *n.tolist()], pa.int64())],
                                                 names=["term", "n"])

    return texts.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def disclosing_terms(texts: DataFrame, found: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """term, disclosure (the largest share of an entity's information that it tells) and whether to remove it."""
    near = found.select(F.explode("near").alias("x")).select("x.*")
    pairs = settle(near.groupBy("entity", "term").agg(F.count("*").alias("both"), F.count_distinct("around").alias("contexts"))
                   .where(F.col("contexts") >= CONTEXTS))
    terms = pairs.select("term").distinct()
    counts = settle(count_terms(texts, terms, terms.count()))
    total = (counts.where(F.col("term").isNull()).first() or [0, 0])[1]
    entities = near.groupBy("entity").agg(F.count("*").alias("of_entity"))
    joined = pairs.join(counts, "term").join(entities, "entity")
    told = F.log(F.col("both") * F.lit(float(total)) / (F.col("n") * F.col("of_entity")))
    share = F.try_divide(told, F.log(F.lit(float(total)) / F.col("of_entity")))
    return (joined.groupBy("term").agg(F.max(share).alias("disclosure")).where(F.col("disclosure") >= generalise)
            .withColumn("remove", F.col("disclosure") >= remove))


def term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """row, and places of all ``terms`` in its text that lie outside the spans of patterns."""
    bitmap = texts.sparkSession.sparkContext.broadcast(bitmap_of(terms, terms.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 2):
            plain: dict[int, tuple[str, str]] = {}
            for _, rows, found, starts, ends in listed_terms(batch.column(2), bitmap.value):
                free = np.zeros(len(rows), bool)
                for i, (row, start, end) in enumerate(zip(rows.tolist(), starts, ends, strict=True)):
                    if row not in plain:
                        text = batch.column(2)[row].as_py()
                        plain[row] = text, masked(text, pattern_spans(text))
                    text, blanked = plain[row]
                    free[i] = text[start:end] == blanked[start:end]
                yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(rows[free])), *[pa.array(x[free]) for x in (found, starts, ends)]],
                                                 names=["row", "term", "start", "end"])

    place = F.struct("start", F.lit(len(KINDS)).alias("kind"), "end", "remove")
    return (texts.mapInArrow(run, "row long, term long, start long, end long").join(terms, "term")
            .groupBy("row").agg(F.array_sort(F.collect_set(place)).alias("terms")))


def find_disclosures(docs: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """doc_id, row, spans (start, kind, end of patterns) and terms (the same of disclosing terms, and remove)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), F.col("text").cast("string"))
    found = settle(scan(texts))
    terms = settle(disclosing_terms(texts, found, generalise, remove))
    none = F.array().cast("array<struct<start:long,kind:int,end:long,remove:boolean>>")
    return found.drop("near").join(term_spans(texts, terms), "row", "left").withColumn("terms", F.coalesce("terms", none))


def sanitise(docs: DataFrame, disclosures: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind, and disclosing terms by their shape or by nothing."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 0):
            out = []
            for text, spans, terms in zip(*[c.to_pylist() for c in batch.columns[:3]], strict=True):
                new, at = [], 0
                for s in sorted([*(spans or []), *(terms or [])], key=lambda s: (s["start"], s["kind"])):
                    new.append(text[at:s["start"]])
                    if s["start"] >= at:
                        new.append(f"[{KINDS[s['kind']].upper()}]" if s["kind"] < len(KINDS) else "" if s["remove"] else shape(text[s["start"]:s["end"]]))
                    at = max(at, s["end"])
                out.append(None if text is None else "".join([*new, text[at:]]))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()), *batch.columns[3:]], names=["text", *others])

    others = [c for c in docs.columns if c.lower() != "text"]
    places = disclosures.where((F.size("spans") > 0) | (F.size("terms") > 0)).select(
        F.col("row").alias("_row"), F.col("spans").alias("_spans"), F.col("terms").alias("_terms")).distinct()
    joined = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(places, "_row", "left")
    fields = ", ".join(["text string", *[f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]])
    return joined.select("text", "_spans", "_terms", *[f"`{c}`" for c in others]).mapInArrow(clean, fields).select(*[f"`{c}`" for c in docs.columns])


def shape(term: str) -> str:
    """Letters as X or x and digits as 0."""
    return "".join("0" if c.isdigit() else "X" if c.isupper() else "x" for c in term)


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas in their order."""
    names = F.array(*[F.lit(k) for k in (*KINDS, "term")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing terms of every document."""
    found = find_disclosures(read(spark, data_dir, "documents", "doc_id", "text"))
    terms = F.transform("terms", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    counts = []
    for i, kind in enumerate(KINDS):
        counts.append(F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}"))  # called at once
    return found.select("doc_id", *counts, F.sha2(written(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
                        written(F.array_sort(F.concat("spans", terms))).alias("spans"), F.size("terms").cast("long").alias("n_terms"))
