"""Exact order statistics without gathering a column into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, and the global form merges them in a single task.  For a global
column we instead bracket each target rank with ``percentile_approx``
(its rank error is bounded by n / accuracy), then count exactly inside the
brackets.  Only the distinct values inside the brackets reach the driver,
a set bounded by the accuracy, not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100_000


def exact_quantiles(df: DataFrame, column: str, probs: list[float],
                    accuracy: int = ACCURACY) -> tuple[int, list[float | None]]:
    """Linearly interpolated quantiles at position p*(n-1) over non-null values.

    Two passes: count, range and approximate brackets (p +/- a rank margin of
    4 / accuracy, or the whole range for small inputs), then one grouped
    count that yields the number of values below each bracket and the
    distinct values inside it.  Returns ``(n, values)``; values are None
    when the column has no values.
    """
    v = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    margin = 4.0 / accuracy
    approx_p = []
    for p in probs:
        approx_p += [max(0.0, p - margin), min(1.0, p + margin)]
    first = v.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                  F.percentile_approx("v", approx_p, accuracy).alias("ap")).first()
    n = int(first["n"])
    if n == 0:
        return 0, [None for _ in probs]
    big = n >= 4 * accuracy
    brackets = []
    for i in range(len(probs)):
        a = first["ap"][2 * i] if big and approx_p[2 * i] > 0 else first["lo"]
        b = first["ap"][2 * i + 1] if big and approx_p[2 * i + 1] < 1 else first["hi"]
        brackets.append((a, b))
    # One pass grouped by (value if inside a bracket, brackets the value lies
    # below): every input value falls in exactly one group, and the groups
    # are the distinct in-bracket values plus at most one per bracket set.
    inside = None
    for a, b in brackets:
        cond = (F.col("v") >= a) & (F.col("v") <= b)
        inside = cond if inside is None else (inside | cond)
    marks = F.filter(F.array(*[F.when(F.col("v") < a, F.lit(i)) for i, (a, _) in enumerate(brackets)]),
                     lambda m: m.isNotNull())
    rows = (v.select(F.when(inside, F.col("v")).alias("x"), marks.alias("marks"))
            .where(F.col("x").isNotNull() | (F.size("marks") > 0))
            .groupBy("x", "marks").agg(F.count("*").alias("c")).collect())
    below = [0] * len(brackets)
    counts: dict[float, int] = {}
    for r in rows:
        for m in r["marks"]:
            below[m] += r["c"]
        if r["x"] is not None:
            counts[r["x"]] = counts.get(r["x"], 0) + r["c"]
    ordered = sorted(counts.items())
    out: list[float | None] = []
    for i, p in enumerate(probs):
        a, b = brackets[i]
        pos = p * (n - 1)
        k_lo, k_hi = int(math.floor(pos)), int(math.ceil(pos))
        sel = [(x, c) for x, c in ordered if a <= x <= b]

        def nth(k: int) -> float:
            acc = below[i]
            for x, c in sel:
                acc += c
                if acc > k:
                    return x
            raise ValueError("rank outside bracket")

        lo_val = nth(k_lo)
        hi_val = nth(k_hi) if k_hi != k_lo else lo_val
        out.append(lo_val + (hi_val - lo_val) * (pos - k_lo))
    return n, out


def exact_median(df: DataFrame, column: str) -> float | None:
    return exact_quantiles(df, column, [0.5])[1][0]


def grouped_quantiles(df: DataFrame, keys: list[str], column: str, probs: list[float],
                      accuracy: int = ACCURACY, prefix: str = "q") -> DataFrame:
    """Exact interpolated quantiles per group, as columns ``{prefix}0, {prefix}1, ...``.

    Each group's target ranks are bracketed with ``percentile_approx``; exact
    counts are then taken only for the values inside the brackets, so no
    task ever holds a whole group.  Also returns ``n``, the group's count.
    """
    whole = not keys
    if whole:
        df, keys = df.withColumn("_all", F.lit(0)), ["_all"]
    v = df.select(*keys, F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    margin = 4.0 / accuracy
    approx_p = []
    for p in probs:
        approx_p += [max(0.0, p - margin), min(1.0, p + margin)]
    stats = v.groupBy(*keys).agg(
        F.count("*").alias("n"), F.min("v").alias("vmin"), F.max("v").alias("vmax"),
        F.percentile_approx("v", approx_p, accuracy).alias("ap"))
    bounds = []
    for i, p in enumerate(probs):
        # Groups too small for the rank margin are bracketed by their whole
        # range; they hold fewer than 4 * accuracy values.
        big = F.col("n") >= F.lit(4 * accuracy)
        a = F.when(big & (F.lit(approx_p[2 * i]) > 0), F.col("ap")[2 * i]).otherwise(F.col("vmin"))
        b = F.when(big & (F.lit(approx_p[2 * i + 1]) < 1), F.col("ap")[2 * i + 1]).otherwise(F.col("vmax"))
        pos = F.lit(p) * (F.col("n") - 1)
        bounds.append(F.struct(F.lit(i).alias("i"), a.alias("a"), b.alias("b"),
                               F.floor(pos).cast("long").alias("k_lo"),
                               F.ceil(pos).cast("long").alias("k_hi"),
                               (pos - F.floor(pos)).alias("frac")))
    stats = stats.select(*keys, "n", F.array(*bounds).alias("br"))
    # With no grouping keys the statistics are a single row: broadcast it.
    joined = v.join(F.broadcast(stats) if whole else stats, keys)
    per_bracket = joined.select(*keys, "v", F.explode("br").alias("br"))
    below = (per_bracket.groupBy(*keys, "br")
             .agg(F.count_if(F.col("v") < F.col("br.a")).alias("below")))
    inside = (per_bracket.where((F.col("v") >= F.col("br.a")) & (F.col("v") <= F.col("br.b")))
              .groupBy(*keys, "br", "v").agg(F.count("*").alias("c")))
    w = (Window.partitionBy(*keys, "br").orderBy("v")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (inside.join(below, [*keys, "br"])
           .withColumn("cum", F.col("below") + F.sum("c").over(w)))
    picked = cum.groupBy(*keys, "br").agg(
        F.min(F.when(F.col("cum") > F.col("br.k_lo"), F.col("v"))).alias("x_lo"),
        F.min(F.when(F.col("cum") > F.col("br.k_hi"), F.col("v"))).alias("x_hi"))
    picked = picked.withColumn(
        "q", F.col("x_lo") + (F.col("x_hi") - F.col("x_lo")) * F.col("br.frac"))
    out = picked.groupBy(*keys).agg(*[
        F.max(F.when(F.col("br.i") == i, F.col("q"))).alias(f"{prefix}{i}")
        for i in range(len(probs))])
    result = stats.select(*keys, "n").join(out, keys, "left")
    return result.drop("_all") if whole else result
