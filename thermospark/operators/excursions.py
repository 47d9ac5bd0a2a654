"""Temperature excursions: runs of out-of-range readings per machine.

Readings of one machine are ordered by event time, then raw_hash as a stable
tie-break. An out-of-range reading starts an excursion when its predecessor is
absent, in range (a NULL temperature counts as in range), or more than
``max_gap`` seconds earlier; a jump from too cold to too hot continues it.
Each reading represents the time until the next eligible reading of its
machine, capped at the rule's expected interval; the last gets the full interval.

The per-machine scans run per machine and UTC day (see functions.windows), so a
machine that sends a large share of the data does not land in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermospark import config
from thermospark.functions.numeric import micros_between
from thermospark.functions.windows import day_bucket, neighbours, running_count
from thermospark.operators.qualify import OUT_OF_RANGE, QUALIFIED_SQL, STATUS_NA
from thermospark.session import cut_lineage

ORDER = ("event_time", "raw_hash")


def reading_neighbours(qualified: DataFrame) -> DataFrame:
    """Eligible readings with is_out, the previous reading's flag and time, and the next reading's time."""
    eligible = (
        qualified.where(F.col("temperature_status") != STATUS_NA)
        .withColumn("is_out", F.col("temperature_status").isin(*OUT_OF_RANGE))
        .withColumn("_day", day_bucket(F.col("event_time")))
    )
    out = neighbours(
        eligible,
        keys=["machine_id"],
        order=ORDER,
        bucket="_day",
        lag_cols=["is_out", "event_time"],
        lead_cols=["event_time"],
    )
    return out


def number_excursions(neighboured: DataFrame, max_gap_seconds: int = config.EXCURSION_MAX_GAP_SECONDS) -> DataFrame:
    """Number excursions per machine from 1; returns the out-of-range rows with ``excursion_number``."""
    gap_us = micros_between(F.col("event_time"), F.col("prev_event_time"))
    starts = F.col("is_out") & (
        F.col("prev_is_out").isNull() | ~F.col("prev_is_out") | (gap_us > F.lit(max_gap_seconds * 1_000_000))
    )
    # The flags feed both the per-day counts and the per-day totals; checkpointing
    # them keeps the readings from being scanned and shuffled twice.
    flagged = cut_lineage(neighboured.withColumn("_starts", starts))
    numbered = running_count(flagged, ["machine_id"], ORDER, "_day", "_starts", "excursion_number")
    return numbered.where(F.col("is_out")).drop("_starts")


def represented_minutes(interval_seconds: F.Column) -> F.Column:
    """least(next - this, interval) in minutes; the full interval when there is no next reading."""
    gap_us = micros_between(F.col("next_event_time"), F.col("event_time"))
    cap_us = interval_seconds.cast("long") * F.lit(1_000_000)
    return F.least(F.coalesce(gap_us, cap_us), cap_us) / F.lit(60_000_000.0)


def represented_duration(neighboured: DataFrame, expected_interval_seconds: int | None = None) -> DataFrame:
    """Adds ``represented_minutes``; by default the rule's expected interval caps each reading."""
    interval = (
        F.lit(expected_interval_seconds) if expected_interval_seconds is not None else F.col("expected_interval_seconds")
    )
    return neighboured.withColumn("represented_minutes", represented_minutes(interval))


EXCURSION_INPUT = (
    "raw_hash", "event_time", "machine_id", "zone", "room_id", "batch_id", "temperature_c", "temperature_status", "deviation_c",
    "alarm_code", "expected_interval_seconds",
)
EXCURSION_KEY = ("machine_id", "zone", "room_id", "batch_id", "excursion_number")


def excursions(
    qualified: DataFrame,
    max_gap_seconds: int = config.EXCURSION_MAX_GAP_SECONDS,
    expected_interval_seconds: int | None = None,
    columns: Sequence[str] = (),
    more: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per machine, zone, room, batch and excursion number (NULL keys are groups).

    ``more`` adds aggregates over each excursion's readings by name; ``columns``
    names what they need beside ``EXCURSION_INPUT``.

    is_confirmed is three-valued: two or more readings, or a TEMP_EXCURSION alarm,
    confirm; a single reading with no alarm gives NULL, with another alarm false.
    """
    needed = qualified.select(*EXCURSION_INPUT, *columns)  # before the shuffle, which would carry whole payloads otherwise
    neighboured = represented_duration(reading_neighbours(needed), expected_interval_seconds)
    numbered = number_excursions(neighboured, max_gap_seconds)
    weighted = numbered.withColumn(
        "_degree_minutes", F.col("deviation_c").cast("double") * F.col("represented_minutes")
    )
    grouped = weighted.groupBy(*EXCURSION_KEY).agg(
        F.min("event_time").alias("excursion_start"),
        F.max("event_time").alias("excursion_end"),
        F.count(F.lit(1)).alias("reading_count"),
        F.bool_or(F.col("alarm_code") == F.lit("TEMP_EXCURSION")).alias("_temp_alarm"),
        F.max("deviation_c").alias("max_deviation_c"),
        F.sum("_degree_minutes").alias("degree_minutes"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        *(value.alias(name) for name, value in (more or {}).items()),
    )
    return grouped.select(
        *EXCURSION_KEY,
        "excursion_start",
        "excursion_end",
        (micros_between(F.col("excursion_end"), F.col("excursion_start")) / F.lit(60_000_000.0)).alias(
            "observed_minutes"
        ),
        "reading_count",
        ((F.col("reading_count") >= 2) | F.col("_temp_alarm")).alias("is_confirmed"),
        F.col("max_deviation_c").cast("decimal(8,3)").alias("max_deviation_c"),
        "degree_minutes",
        F.col("min_temperature_c").cast("decimal(7,3)").alias("min_temperature_c"),
        F.col("max_temperature_c").cast("decimal(7,3)").alias("max_temperature_c"),
        *(more or {}),
    )


# Reference SQL (DuckDB). Plain per-machine windows over the eligible readings.

# Eligible readings with their neighbours, excursion numbers and represented minutes.
NUMBERED_READINGS_SQL = f"""
WITH q AS ({QUALIFIED_SQL}), n AS (
  SELECT *, temperature_status IN ('TOO_COLD', 'TOO_HOT') AS is_out,
    lag(temperature_status IN ('TOO_COLD', 'TOO_HOT')) OVER w AS prev_is_out,
    lag(event_time) OVER w AS prev_event_time, lead(event_time) OVER w AS next_event_time
  FROM q WHERE temperature_status <> 'NOT_APPLICABLE'
  WINDOW w AS (PARTITION BY machine_id ORDER BY event_time, raw_hash)
)
SELECT *,
  sum(CASE WHEN is_out AND (prev_is_out IS NULL OR NOT prev_is_out
        OR epoch_us(event_time) - epoch_us(prev_event_time) > 300000000) THEN 1 ELSE 0 END)
    OVER (PARTITION BY machine_id ORDER BY event_time, raw_hash ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS excursion_number,
  least(coalesce(epoch_us(next_event_time) - epoch_us(event_time), expected_interval_seconds * 1000000),
        expected_interval_seconds * 1000000) / 60000000.0 AS represented_minutes
FROM n
"""

READING_NEIGHBOURS_SQL = f"""
SELECT raw_hash, machine_id, is_out, prev_is_out, prev_event_time, next_event_time FROM ({NUMBERED_READINGS_SQL})
"""

NUMBER_EXCURSIONS_SQL = f"""
SELECT raw_hash, machine_id, excursion_number::BIGINT AS excursion_number FROM ({NUMBERED_READINGS_SQL}) WHERE is_out
"""

REPRESENTED_DURATION_SQL = f"""
SELECT raw_hash, represented_minutes FROM ({NUMBERED_READINGS_SQL})
"""

# Excursions with the default 300 s gap and the rule's expected interval.
EXCURSIONS_SQL = f"""
SELECT machine_id, zone, room_id, batch_id, excursion_number::BIGINT AS excursion_number,
  min(event_time) AS excursion_start, max(event_time) AS excursion_end,
  (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 60000000.0 AS observed_minutes,
  count(*)::BIGINT AS reading_count,
  (count(*) >= 2) OR bool_or(alarm_code = 'TEMP_EXCURSION') AS is_confirmed,
  max(deviation_c) AS max_deviation_c, sum(CAST(deviation_c AS DOUBLE) * represented_minutes) AS degree_minutes,
  min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c
FROM ({NUMBERED_READINGS_SQL}) WHERE is_out
GROUP BY machine_id, zone, room_id, batch_id, excursion_number
"""
