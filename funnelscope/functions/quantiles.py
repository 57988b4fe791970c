"""Exact quantiles without holding a whole group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one task. Here
the line of values is cut at whole numbers, and the values in each part are counted.
These counts tell in which parts a wanted rank lies, and only the values there are
shuffled and put in order. It is one lazy plan for groups of every size; it reads its
input twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interpolate(n: Column, q: float, lo_value: Column, hi_value: Column) -> Column:
    """Spark's linear interpolation between the order statistics at floor and ceil of (n-1)q."""
    pos = _position(n, q)
    lower, higher = F.floor(pos), F.ceil(pos)
    mixed = (higher.cast("double") - pos) * lo_value + (pos - lower.cast("double")) * hi_value
    return F.when(n == 0, F.lit(None).cast("double")).when(
        (lower == higher) | (lo_value == hi_value), lo_value
    ).otherwise(mixed)


def _position(n: Column, q: float) -> Column:
    return (n - F.lit(1)).cast("double") * F.lit(float(q))


def exact_quantiles(df: DataFrame, value: str, qs, by=(), prefix: str = "q") -> DataFrame:
    """One row per group of ``by``: ``n`` (non-null values) and ``{prefix}{i}`` per quantile ``qs[i]``.

    Null values are skipped, and groups without values are absent; without
    ``by`` there is always one row, with ``n`` = 0 and null quantiles where there
    are no values. Suited to values that spread over many whole numbers, such as
    hours: what lies between two of them is put in order by one task. Groups are those
    of a report, such as sales reps: every task gets the places of their wanted ranks.
    """
    by = [by] if isinstance(by, str) else list(by)
    x, n, part = F.col("_x"), F.col("_n"), F.floor("_x")
    values = df.select(*by, F.col(value).cast("double").alias("_x")).where(x.isNotNull())

    parts = values.groupBy(*by, part.alias("_part")).agg(F.count(F.lit(1)).alias("_held"))
    group = Window.partitionBy(*by)
    parts = parts.select(
        *(F.col(c).alias(f"_of_{c}") for c in by),
        "_part",
        "_held",
        (F.sum("_held").over(group.orderBy("_part")) - F.col("_held")).alias("_before"),
        F.sum("_held").over(group).alias("_n"),
    )
    ranks = [end(_position(n, q)) for q in qs for end in (F.floor, F.ceil)]
    wanted = parts.where(F.exists(F.array(*ranks), lambda k: (k >= F.col("_before")) & (k < F.col("_before") + F.col("_held"))))

    same = part == F.col("_part")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    within = Window.partitionBy(*by, "_part").orderBy("_x")
    counts = values.join(F.broadcast(wanted), same).groupBy(*by, "_part", "_before", "_n", "_x").agg(F.count(F.lit(1)).alias("_count"))
    placed = counts.withColumn("_last", F.col("_before") + F.sum("_count").over(within))
    at = lambda k: F.max(F.when((k < F.col("_last")) & (k >= F.col("_last") - F.col("_count")), x))
    found = placed.groupBy(*by).agg(
        F.coalesce(F.max(n), F.lit(0)).alias("_total"), *(at(k).alias(f"_at{i}") for i, k in enumerate(ranks))
    )
    total = F.col("_total")
    return found.select(
        *by, total.alias("n"), *(interpolate(total, q, F.col(f"_at{2 * i}"), F.col(f"_at{2 * i + 1}")).alias(f"{prefix}{i}") for i, q in enumerate(qs))
    )
