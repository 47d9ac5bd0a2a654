"""Combining one-row aggregates without Cartesian products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with distinct columns into a single row.

    The frames are unioned (each fills only its own columns) and folded with
    one global aggregate, so each input is computed once and no join is needed.
    """
    columns: list[str] = []
    for frame in frames:
        columns.extend(frame.columns)
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in columns])


def attach_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Append the columns of a one-row frame to every row of ``df`` (broadcast equi-join on a constant)."""
    key = "_one_row_key"
    return (
        df.withColumn(key, F.lit(0))
        .join(F.broadcast(row.withColumn(key, F.lit(0))), on=key, how="left")
        .drop(key)
    )
