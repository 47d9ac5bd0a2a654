"""Small helpers that the operators share: stored intermediate tables, held-out rows and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermospark.session import scratch_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once as Parquet in the shared checkpoint folder and read it back.

    Later steps read the written rows, so costly work runs once, and rows keep
    the values they were given even if executors are lost in between.
    """
    spark = frame.sparkSession
    path = scratch_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from; a null id counts as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def row_key(*columns: Column) -> Column:
    """A 64-bit key of a row's values; equal rows share it."""
    return F.xxhash64(*columns)


def sampled(frame: DataFrame, by: Column, rows: int, total: int | Column) -> DataFrame:
    """About ``rows`` of every ``total`` rows, picked by a hash of ``by``: the same rows on every run.

    ``total`` can be a column, such as the size of each row's class.
    """
    parts = 1 << 30
    share = F.floor(F.lit(parts * rows) / F.greatest(F.lit(total), F.lit(rows)))
    return frame.where(F.pmod(F.xxhash64(by, F.lit(17)), F.lit(parts)) < share)
