"""Dashboard queries over raw events and qualified readings.

Time ranges are inclusive on event_time; ``None`` leaves a side open. Latest
values use ``max_by`` aggregates (combined map-side) instead of ranking windows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermospark import config
from thermospark.operators.qualify import OUT_OF_RANGE, QUALIFIED_SQL, STATUS_NA


def in_range(df: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    if start is not None:
        df = df.where(F.col("event_time") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("event_time") <= F.lit(end))
    return df


def latest_by_room(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Latest non-null temperature per room by event time (ties: highest raw_hash)."""
    rows = in_range(raw, start, end).where(F.col("room_id").isNotNull() & F.col("temperature_c").isNotNull())
    order = F.struct("event_time", "raw_hash")
    return rows.groupBy("room_id").agg(F.max_by(F.struct("event_time", "temperature_c"), order).alias("_l")).select(
        "room_id", "_l.event_time", "_l.temperature_c"
    )


def room_range_status(
    raw: DataFrame,
    start=None,
    end=None,
    cold_prefixes: Sequence[str] = ("CF-", "QF-"),
    cold_range=(2.0, 8.0),
    other_range=(18.0, 24.0),
) -> DataFrame:
    """Min, max and latest temperature per room against its range; alert when the latest is outside."""
    rows = in_range(raw, start, end).where(F.col("room_id").isNotNull() & F.col("temperature_c").isNotNull())
    order = F.struct("event_time", "raw_hash")
    agg = rows.groupBy("room_id").agg(
        F.min("temperature_c").alias("min_c"),
        F.max("temperature_c").alias("max_c"),
        F.max_by("temperature_c", order).alias("latest_c"),
    )
    cold = F.lit(False)
    for prefix in cold_prefixes:
        cold = cold | F.col("room_id").startswith(prefix)
    lo = F.when(cold, F.lit(cold_range[0])).otherwise(F.lit(other_range[0]))
    hi = F.when(cold, F.lit(cold_range[1])).otherwise(F.lit(other_range[1]))
    return agg.select(
        "room_id", "min_c", "max_c", "latest_c", lo.alias("range_min"), hi.alias("range_max"),
        ((F.col("latest_c") < lo) | (F.col("latest_c") > hi)).alias("alert"),
    )


def mosaic_column(room_id: str) -> str:
    return room_id.lower().replace("-", "_")


def room_mosaic(raw: DataFrame, rooms: Sequence[str] = config.MOSAIC_ROOMS, start=None, end=None) -> DataFrame:
    """One row, one column per listed room: its latest temperature (NULL when none)."""
    latest = latest_by_room(raw.where(F.col("room_id").isin(*rooms)), start, end)
    pivoted = latest.groupBy().pivot("room_id", list(rooms)).agg(F.first("temperature_c"))
    return pivoted.select(*[F.col(f"`{r}`").cast("decimal(7,3)").alias(mosaic_column(r)) for r in rooms])


def threshold_series(qualified: DataFrame, room: str = "CF-001") -> DataFrame:
    """One room's eligible temperatures with both limits, oldest first."""
    return (
        qualified.where((F.col("room_id") == room) & (F.col("temperature_status") != STATUS_NA))
        .select("raw_hash", "event_time", "temperature_c", "threshold_min_c", "threshold_max_c")
        .orderBy("event_time", "raw_hash")
    )


def out_of_range_readings(qualified: DataFrame) -> DataFrame:
    """Every out-of-range reading, newest first."""
    return (
        qualified.where(F.col("temperature_status").isin(*OUT_OF_RANGE))
        .select(
            "raw_hash", "event_time", "room_id", "machine_id", "batch_id", "temperature_c", "temperature_status",
            "deviation_c", "alarm_code",
        )
        .orderBy(F.desc("event_time"), F.asc("raw_hash"))
    )


def latest_signals(raw: DataFrame, n: int = 12, start=None, end=None) -> DataFrame:
    """The n newest events in the range; a missing alarm shows as a dash."""
    return (
        in_range(raw, start, end)
        .orderBy(F.desc("event_time"), F.desc("raw_hash"))
        .limit(n)
        .select(
            "raw_hash", "event_time", "machine_id", "room_id", "temperature_c", "state",
            F.coalesce(F.col("alarm_code"), F.lit("-")).alias("alarm"),
        )
    )


def room_series(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Non-null temperatures as (time, value, room), oldest first."""
    return (
        in_range(raw, start, end)
        .where(F.col("temperature_c").isNotNull())
        .select("raw_hash", "event_time", "temperature_c", "room_id")
        .orderBy("event_time", "raw_hash")
    )


# Reference SQL (DuckDB) over the whole time range.

# Latest non-null temperature per room (ties: highest raw_hash).
LATEST_BY_ROOM_SQL = """
SELECT room_id, event_time, temperature_c FROM (
  SELECT room_id, event_time, temperature_c,
    row_number() OVER (PARTITION BY room_id ORDER BY event_time DESC, raw_hash DESC) AS rn
  FROM raw_events WHERE room_id IS NOT NULL AND temperature_c IS NOT NULL) WHERE rn = 1
"""

# Min, max and latest temperature per room against its range.
ROOM_RANGE_STATUS_SQL = f"""
WITH a AS (SELECT room_id, min(temperature_c) AS min_c, max(temperature_c) AS max_c
           FROM raw_events WHERE room_id IS NOT NULL AND temperature_c IS NOT NULL GROUP BY room_id),
l AS ({LATEST_BY_ROOM_SQL}),
r AS (SELECT a.*, l.temperature_c AS latest_c,
        CASE WHEN a.room_id LIKE 'CF-%' OR a.room_id LIKE 'QF-%' THEN 2.0 ELSE 18.0 END AS range_min,
        CASE WHEN a.room_id LIKE 'CF-%' OR a.room_id LIKE 'QF-%' THEN 8.0 ELSE 24.0 END AS range_max
      FROM a JOIN l USING (room_id))
SELECT *, latest_c < range_min OR latest_c > range_max AS alert FROM r
"""

# Latest temperature of each mosaic room, one column per room.
ROOM_MOSAIC_SQL = f"""
WITH l AS ({LATEST_BY_ROOM_SQL})
SELECT max(temperature_c) FILTER (WHERE room_id = 'CF-001') AS cf_001,
  max(temperature_c) FILTER (WHERE room_id = 'CF-002') AS cf_002,
  max(temperature_c) FILTER (WHERE room_id = 'QF-001') AS qf_001,
  max(temperature_c) FILTER (WHERE room_id = 'A-121') AS a_121,
  max(temperature_c) FILTER (WHERE room_id = 'U-015') AS u_015
FROM l
"""

THRESHOLD_SERIES_SQL = f"""
SELECT raw_hash, event_time, temperature_c, threshold_min_c, threshold_max_c FROM ({QUALIFIED_SQL})
WHERE room_id = 'CF-001' AND temperature_status <> 'NOT_APPLICABLE'
"""

OUT_OF_RANGE_READINGS_SQL = f"""
SELECT raw_hash, event_time, room_id, machine_id, batch_id, temperature_c, temperature_status, deviation_c,
  alarm_code
FROM ({QUALIFIED_SQL}) WHERE temperature_status IN ('TOO_COLD', 'TOO_HOT')
"""

LATEST_SIGNALS_SQL = """
SELECT raw_hash, event_time, machine_id, room_id, temperature_c, state, coalesce(alarm_code, '-') AS alarm
FROM raw_events ORDER BY event_time DESC, raw_hash DESC LIMIT 12
"""

ROOM_SERIES_SQL = """
SELECT raw_hash, event_time, temperature_c, room_id FROM raw_events WHERE temperature_c IS NOT NULL
"""
