"""Exact quantiles per group without holding a group in one task.

Spark's ``percentile`` and ``median`` keep a map of distinct values per group,
so a group's state grows with its size and is merged in a single task. Here the
values are sorted globally by (group, value) with range partitioning, so a large
group is spread over many tasks; each row's rank inside its group comes from the
global position (per-partition offsets) minus the group's first position. Only
the rows at the ranks a quantile needs are kept and combined.

Quantiles use linear interpolation between order statistics: for n values and
probability p, h = (n - 1) p, a = v[floor h], b = v[ceil h] and t = h - floor h. As in
NumPy, the median is (a + b) / 2 and other quantiles are a + (b - a) t below t = 0.5
and b - (b - a)(1 - t) from it, so results agree bit for bit with pandas and NumPy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermospark.sources.files import numbered_in_order


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return _constant_join(left, right)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def _constant_join(left: DataFrame, right: DataFrame) -> DataFrame:
    key = "_all_rows"
    return left.withColumn(key, F.lit(0)).join(F.broadcast(right.withColumn(key, F.lit(0))), key).drop(key)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """One row per group (NULL keys are groups) with the exact quantiles of the non-NULL ``value``s.

    Groups without a non-NULL value are absent; callers left-join the result.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    numbered = numbered_in_order(rows, [*[F.col(k).asc_nulls_first() for k in keys], F.col("_v").asc()], "_pos")
    sizes = numbered.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    ranked = _null_safe_join(numbered, sizes, keys).withColumn("_rank", F.col("_pos") - F.col("_first"))

    def lo_hi(p: float) -> tuple[Column, Column]:
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        return F.floor(h).cast("long"), F.ceil(h).cast("long")

    needed = F.array(*[r for p in probs for r in lo_hi(p)])
    picked = ranked.where(F.array_contains(needed, F.col("_rank")))
    aggs = []
    for i, p in enumerate(probs):
        lo, hi = lo_hi(p)
        aggs.append(F.max(F.when(F.col("_rank") == lo, F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(F.col("_rank") == hi, F.col("_v"))).alias(f"_hi{i}"))
        aggs.append(F.max((F.col("_n") - 1).cast("double") * F.lit(float(p)) - lo).alias(f"_frac{i}"))
    grouped = picked.groupBy(*keys).agg(*aggs)
    out = [_interpolate(F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_frac{i}"), p).alias(name)
           for i, (p, name) in enumerate(zip(probs, names))]
    return grouped.select(*keys, *out)


def _interpolate(a: Column, b: Column, t: Column, p: float) -> Column:
    if p == 0.5:
        return F.when(t == 0, a).otherwise((a + b) / 2)
    return F.when(t >= 0.5, b - (b - a) * (1 - t)).otherwise(a + (b - a) * t)


def attach_quantiles(
    df: DataFrame, stats: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Left-join exact quantiles of ``df`` onto ``stats`` (one row per group) by null-safe key match."""
    q = exact_quantiles(df, keys, value, probs, names)
    if not keys:
        return _constant_join_left(stats, q)
    renamed = q
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_q_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_q_{k}"))
        cond = c if cond is None else cond & c
    return stats.join(renamed, cond, "left").drop(*[f"_q_{k}" for k in keys])


def _constant_join_left(left: DataFrame, right: DataFrame) -> DataFrame:
    key = "_all_rows"
    return left.withColumn(key, F.lit(0)).join(F.broadcast(right.withColumn(key, F.lit(0))), key, "left").drop(key)
