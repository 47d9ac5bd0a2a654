"""As-of join: the latest earlier row of another table, however long ago, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(left: DataFrame, right: DataFrame, by: str, at: str, right_at: str, tie: Column, out: str) -> DataFrame:
    """``left`` with ``out``: the row (struct) of ``right`` with the same ``by`` and the latest ``right_at`` at or before ``at``.

    Of rows at the same time the highest ``tie`` counts. ``out`` is null where
    there is no such row, or ``by`` or ``at`` is null.

    Both sides are laid out in time order by key and day, where a running "last
    seen" finds the answer; the last row of each earlier day is handed on through
    a summary with one row per key and day. So no task holds more than one day of one key.
    """
    seen = right.where(F.col(by).isNotNull() & F.col(right_at).isNotNull())
    seen = seen.groupBy(F.col(by).alias("_key"), F.col(right_at).alias("_at")).agg(F.max_by(F.struct(*right.columns), tie).alias("_seen"))
    asked = left.select(F.col(by).alias("_key"), F.col(at).alias("_at"), F.struct(*left.columns).alias("_row"))
    both = seen.withColumn("_asks", F.lit(0)).unionByName(asked.withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    both = both.withColumn("_day", F.to_date("_at"))
    sofar = Window.partitionBy("_key", "_day").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("_key", "_day").agg(F.max_by("_seen", F.when(F.col("_seen").isNotNull(), F.col("_at"))).alias("_last"))
    days = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    found = both.withColumn("_own", F.last("_seen", ignorenulls=True).over(sofar)).where("_asks = 1").join(days, ["_key", "_day"], "left")
    return found.select("_row.*", F.coalesce("_own", "_before").alias(out))
