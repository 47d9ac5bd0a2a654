"""Ordered scans over a key's whole history without putting the history in one task.

A machine can send a large share of all readings. A window partitioned by the
machine alone would sort that share in a single task. These helpers partition
by the machine *and* a time bucket (a UTC day by default), then patch the first
and last row of each bucket from a per-bucket summary that is tiny next to the
data (one row per machine and day). The result equals the unbucketed window.

A machine's readings in one day are bounded by its sampling rate (86400 s over
its expected interval), not by the size of the data, so the largest task of a
scan stays the same however many days or machines the table holds. A finer
bucket (an hour) can be passed where a sensor reports faster than that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_bucket(ts: Column) -> Column:
    """UTC calendar day, the default bucket of per-machine scans."""
    return F.to_date(ts)


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    lag_cols: Sequence[str] = (),
    lead_cols: Sequence[str] = (),
    prefix_prev: str = "prev_",
    prefix_next: str = "next_",
) -> DataFrame:
    """Add ``prev_<c>`` (previous row's c) and ``next_<c>`` (next row's c) per key in ``order``.

    ``order`` must be a total order within each key (add a unique column as the
    last tie-break). ``bucket`` must be non-decreasing along ``order``.
    Returns all input columns plus the new ones.
    """
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order)
    order_key = F.struct(*[F.col(c) for c in order])
    local = df.withColumn("_rn", F.row_number().over(w)).withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
    for c in lag_cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))
    for c in lead_cols:
        local = local.withColumn(f"_lead_{c}", F.lead(c).over(w))

    aggs = []
    if lag_cols:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in lag_cols]), order_key).alias("_last"))
    if lead_cols:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in lead_cols]), order_key).alias("_first"))
    edges = df.groupBy(*part).agg(*aggs)
    wb = Window.partitionBy(*keys).orderBy(bucket)
    edge_cols = [*part]
    if lag_cols:
        edge_cols.append(F.lag("_last").over(wb).alias("_prev_bucket_last"))
    if lead_cols:
        edge_cols.append(F.lead("_first").over(wb).alias("_next_bucket_first"))
    edges = edges.select(*edge_cols)

    joined = local.join(edges, on=part, how="left")
    for c in lag_cols:
        joined = joined.withColumn(
            f"{prefix_prev}{c}",
            F.when(F.col("_rn") == 1, F.col(f"_prev_bucket_last.{c}")).otherwise(F.col(f"_lag_{c}")),
        )
    for c in lead_cols:
        joined = joined.withColumn(
            f"{prefix_next}{c}",
            F.when(F.col("_is_last"), F.col(f"_next_bucket_first.{c}")).otherwise(F.col(f"_lead_{c}")),
        )
    drop = ["_rn", "_is_last", *[f"_lag_{c}" for c in lag_cols], *[f"_lead_{c}" for c in lead_cols]]
    if lag_cols:
        drop.append("_prev_bucket_last")
    if lead_cols:
        drop.append("_next_bucket_first")
    return joined.drop(*drop)


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    flag: str,
    out: str,
) -> DataFrame:
    """``out`` = number of rows with ``flag`` true up to and including this row, per key in ``order``.

    Counted within each (key, bucket) and offset by the totals of the key's
    earlier buckets, so no task holds more than one bucket of one key.
    """
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = F.col(flag).cast("long")
    local = df.withColumn("_local_count", F.sum(flagged).over(w))
    totals = df.groupBy(*part).agg(F.sum(flagged).alias("_bucket_total"))
    wb = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, F.coalesce(F.sum("_bucket_total").over(wb), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, on=part, how="left")
        .withColumn(out, F.col("_offset") + F.col("_local_count"))
        .drop("_local_count", "_offset")
    )
