"""Fisher's exact test on 2x2 tables, one table per row, without SciPy.

For a table [[a, b], [c, d]] with row totals r1 = a + b, r2 = c + d and first
column total m = a + c, the top-left cell k ranges over
[max(0, m - r2), min(r1, m)] and follows the hypergeometric law. Successive
weights satisfy w(k) / w(k - 1) = (r1 - k + 1)(m - k + 1) / (k (r2 - m + k)),
so log weights are a running sum of log ratios. The two-sided p-value is the
share of weight on tables no likelier than the observed one (relative
tolerance 1e-7). Beyond both the mode and the observed cell the weights fall at
least as fast as those of a Poisson law: 40 standard deviations and 60 cells
further on, they are below the last bit of the sum. The sum runs that far and
not over the whole support, which may hold billions of cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOLERANCE = 1e-7
WINDOW_SDS = 40
TAIL_CELLS = 60


def fisher_exact(tables: DataFrame, key_cols, a: str, b: str, c: str, d: str, alpha: float = 0.05) -> DataFrame:
    """Adds p_value, odds_ratio, rate_diff_points and reject to each 2x2 table row.

    odds_ratio = (a * d) / (b * c): infinite when only the denominator is zero,
    NULL when both are. rate_diff_points = 100 a / (a + b) - 100 c / (c + d).
    A zero margin gives p = 1.
    """
    keys = list(key_cols)
    t = tables.select(
        *keys,
        F.col(a).cast("long").alias("_a"),
        F.col(b).cast("long").alias("_b"),
        F.col(c).cast("long").alias("_c"),
        F.col(d).cast("long").alias("_d"),
    )
    r1 = F.col("_a") + F.col("_b")
    r2 = F.col("_c") + F.col("_d")
    m = F.col("_a") + F.col("_c")
    n = r1 + r2
    t = t.withColumn("_r1", r1).withColumn("_r2", r2).withColumn("_m", m).withColumn("_n", n)
    kmin = F.greatest(F.lit(0).cast("long"), F.col("_m") - F.col("_r2"))
    kmax = F.least(F.col("_r1"), F.col("_m"))
    mean = F.when(F.col("_n") > 0, F.col("_r1") * F.col("_m") / F.col("_n"))
    var = F.when(
        F.col("_n") > 1,
        F.col("_r1").cast("double") * F.col("_r2") * F.col("_m") * (F.col("_n") - F.col("_m"))
        / (F.col("_n").cast("double") * F.col("_n") * (F.col("_n") - 1)),
    )
    half = F.ceil(F.lit(WINDOW_SDS) * F.sqrt(F.coalesce(var, F.lit(0.0)))) + TAIL_CELLS
    center = F.round(F.coalesce(mean, F.lit(0.0))).cast("long")
    lo = F.greatest(kmin, F.least(center, F.col("_a")) - half)
    hi = F.least(kmax, F.greatest(center, F.col("_a")) + half)
    t = t.withColumn("_lo", lo).withColumn("_hi", hi)

    support = t.select(*keys, "_a", "_r1", "_r2", "_m", "_lo", F.explode(F.sequence("_lo", "_hi")).alias("_k"))
    k = F.col("_k").cast("double")
    step = F.when(
        F.col("_k") == F.col("_lo"), F.lit(0.0)
    ).otherwise(
        F.log((F.col("_r1") - k + 1) * (F.col("_m") - k + 1)) - F.log(k * (F.col("_r2") - F.col("_m") + k))
    )
    w = Window.partitionBy(*keys).orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    logw = support.withColumn("_lw", F.sum(step).over(w))
    per = logw.groupBy(*keys).agg(
        F.max("_lw").alias("_max"),
        F.max(F.when(F.col("_k") == F.col("_a"), F.col("_lw"))).alias("_obs"),
    )
    scored = logw.join(per, on=keys, how="inner")
    threshold = F.col("_obs") + F.lit(math.log1p(TOLERANCE))
    p = scored.groupBy(*keys).agg(
        F.sum(F.exp(F.col("_lw") - F.col("_max"))).alias("_total"),
        F.sum(F.when(F.col("_lw") <= threshold, F.exp(F.col("_lw") - F.col("_max"))).otherwise(0.0)).alias("_tail"),
    ).select(*keys, F.least(F.lit(1.0), F.col("_tail") / F.col("_total")).alias("p_value"))

    num = F.col("_a").cast("double") * F.col("_d")
    den = F.col("_b").cast("double") * F.col("_c")
    odds = F.when((num == 0) & (den == 0), F.lit(None).cast("double")).when(
        den == 0, F.lit(float("inf"))
    ).otherwise(num / den)
    rate_a = F.when(F.col("_r1") > 0, 100.0 * F.col("_a") / F.col("_r1"))
    rate_b = F.when(F.col("_r2") > 0, 100.0 * F.col("_c") / F.col("_r2"))
    out = t.join(p, on=keys, how="left").select(
        *keys,
        "p_value",
        odds.alias("odds_ratio"),
        (rate_a - rate_b).alias("rate_diff_points"),
        (F.col("p_value") < alpha).alias("reject"),
    )
    return out


def room_pairs(contingency: DataFrame) -> DataFrame:
    """Each unordered pair of rooms (room_a < room_b) with its 2x2 table.

    The contingency table holds one row per room, so the pairs grow with the
    square of the number of rooms, not with the number of readings.
    """
    a = contingency.select(
        F.col("room_id").alias("room_a"), F.col("out_of_range").alias("out_a"), F.col("compliant").alias("ok_a")
    )
    b = contingency.select(
        F.col("room_id").alias("room_b"), F.col("out_of_range").alias("out_b"), F.col("compliant").alias("ok_b")
    )
    return a.join(b, F.col("room_a") < F.col("room_b"), "inner")


def room_fisher_tests(contingency: DataFrame, alpha: float = 0.05) -> DataFrame:
    return fisher_exact(room_pairs(contingency), ["room_a", "room_b"], "out_a", "ok_a", "out_b", "ok_b", alpha)
