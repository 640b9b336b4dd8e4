"""Rule-based text quality: a threshold table compiled into one projection.

``measure`` computes counts of a text (words, symbols, repeated lines, repeated
passages, stop words) as one struct of built-in expressions, and ``apply_rules``
turns a table of thresholds over ratios of those counts into the failed rules of
each row.  Nothing is shuffled and nothing leaves the JVM.

Defined results: a null or blank text has zero counts and fails the base rules;
repeated rows are judged alike; an empty table gives an empty table; other
columns of the input pass through, and a column that has the name of a result
column is replaced by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.texts import BLANKS, let, read, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Frequent function words of English, German, French and Spanish.  They are
#: compared as written, so text in capitals does not count as running prose.
STOP_WORDS = (
    "the of and to in is that for it as was with be on by at from are or an a this not have had "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le les et en un une du que qui dans pour est sur pas par au avec "
    "el los las del y con por se una para lo su al").split()


@dataclass(frozen=True)
class Rule:
    """``least <= numerator / denominator <= most``; a side that is None is open."""

    name: str
    numerator: str
    denominator: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.5, 12.0),
    Rule("symbols_per_word", "n_symbols", "n_words", None, 0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.06, None),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", None, 0.5),
)


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs more than once."""

    def covered(hashes: Column) -> Column:
        entries = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            again = F.filter(s, lambda e, i: F.coalesce(F.get(s, i - 1)["h"] == e["h"], F.lit(False))
                             | F.coalesce(F.get(s, i + 1)["h"] == e["h"], F.lit(False)))
            return F.sort_array(F.transform(again, lambda e: e["i"]))

        def total(p: Column) -> Column:
            steps = F.transform(p, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - x, F.lit(window))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(entries, starts), total))

    def widen(values: Column, by: int) -> Column:
        return let(values, lambda v: F.transform(v, lambda x, i: F.xxhash64(x, F.get(v, i + by))))

    hashes, width = tokens, 1
    while width < window:  # the hash of 2n words from those of its two overlapping parts
        by = min(width, window - width)
        hashes, width = widen(hashes, by), width + by
    hashes = F.slice(hashes, 1, F.greatest(F.size(tokens) - window + 1, F.lit(0)))
    return F.when(F.size(tokens) < window, F.lit(0)).otherwise(let(hashes, covered))


def measure(text: Column) -> Column:
    """All counts of a text that the rules use, as one struct of longs."""
    value = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(value, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (
                F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"))

    return let(words(text), counts)


def apply_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Add the counts, ``base_failed``, ``failed_rules`` (names) and ``kept``.

    A text fails the base when it has under ``min_words`` words or when over
    ``max_repeat_percent`` percent of them lie in repeated passages.
    """
    made = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_repeat_words", "n_lines",
            "n_dup_lines", "base_failed", "failed_rules", "kept")
    keep = [c for c in docs.columns if c.lower() not in made]
    # A generated column is computed once per row, also under a later filter on the verdict.
    measured = docs.select(*[docs[c] for c in keep], F.explode(F.array(measure(docs[text]))).alias("_m"))
    counts = {n: F.col(f"_m.{n}") for n in made[:5]} | {n: F.col(f"_m.lines.{n}") for n in made[5:7]}

    def broken(rule: Rule) -> Column:
        ratio = counts[rule.numerator] / F.greatest(counts[rule.denominator], F.lit(1))
        out = F.lit(False)
        if rule.least is not None:
            out = out | (ratio < rule.least)
        if rule.most is not None:
            out = out | (ratio > rule.most)
        return F.when(out, F.lit(rule.name))

    base = ((counts["n_words"] < min_words)
            | (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]))
    failed = F.array_compact(F.array(*[broken(r) for r in rules])) if rules else F.array().cast("array<string>")
    return measured.select(*[F.col(f"`{c}`") for c in keep], *[v.alias(n) for n, v in counts.items()],
                           base.alias("base_failed"), failed.alias("failed_rules"),
                           (~base & (F.size(failed) == 0)).alias("kept"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return apply_rules(docs).select(*first, "n_stop_words", "n_lines", "failed_rules")
