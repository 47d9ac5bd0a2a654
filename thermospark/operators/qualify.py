"""Staging and temperature qualification of raw events.

``stage_events`` cleans the raw table, ``qualify_readings`` judges every staged
reading against its machine type's rule and ``reading_facts`` is the fact
table built from it. ``qualify_fixed_range`` is the simpler fixed 2-8 °C
judgement used by the distributed daily job on exported payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermospark import config
from thermospark.functions.numeric import seconds_between

STATUS_OK = "OK"
STATUS_COLD = "TOO_COLD"
STATUS_HOT = "TOO_HOT"
STATUS_NA = "NOT_APPLICABLE"
OUT_OF_RANGE = (STATUS_COLD, STATUS_HOT)

RULE_COLUMNS = (
    "measurement_context",
    "threshold_min_c",
    "threshold_max_c",
    "temperature_rule_eligible",
    "expected_interval_seconds",
)


def stage_events(raw: DataFrame) -> DataFrame:
    """Drop rows without event time or machine, upper-case state and alarm, add the ingestion delay.

    The state keeps its white space; an empty alarm code becomes NULL. The delay
    is received_at minus event_time in fractional seconds and may be negative.
    """
    return (
        raw.where(F.col("event_time").isNotNull() & F.col("machine_id").isNotNull())
        .withColumn("state", F.upper("state"))
        .withColumn("alarm_code", F.nullif(F.upper("alarm_code"), F.lit("")))
        .withColumn("ingestion_delay_seconds", seconds_between(F.col("received_at"), F.col("event_time")))
    )


def rules_lookup(rules: DataFrame) -> DataFrame:
    """The rule table's join columns: one row per machine type.

    No broadcast hint: the table is a few hundred bytes, so Spark's own size
    check broadcasts it, and a rule table that ever outgrew the threshold would
    fall back to a shuffled join instead of failing on the driver.
    """
    return rules.select("machine_type", *RULE_COLUMNS)


def temperature_status(temp, lo, hi, eligible) -> F.Column:
    """NOT_APPLICABLE without an eligible rule; NULL temperature is OK; limits are inclusive."""
    return (
        F.when(F.coalesce(eligible, F.lit(False)) == F.lit(False), F.lit(STATUS_NA))
        .when(temp.isNull(), F.lit(STATUS_OK))
        .when(temp < lo, F.lit(STATUS_COLD))
        .when(temp > hi, F.lit(STATUS_HOT))
        .otherwise(F.lit(STATUS_OK))
    )


def deviation(temp, lo, hi, status) -> F.Column:
    """Distance past the crossed limit; 0 inside the range; NULL when the rule does not apply."""
    return (
        F.when(status == STATUS_NA, F.lit(None))
        .when(status == STATUS_COLD, lo - temp)
        .when(status == STATUS_HOT, temp - hi)
        .otherwise(F.lit(0))
        .cast("decimal(8,3)")
    )


def qualify_readings(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Left-join each staged reading to its machine type's rule and judge the temperature."""
    joined = staged.join(rules_lookup(rules), on="machine_type", how="left")
    status = temperature_status(
        F.col("temperature_c"), F.col("threshold_min_c"), F.col("threshold_max_c"), F.col("temperature_rule_eligible")
    )
    return joined.withColumn("temperature_status", status).withColumn(
        "deviation_c",
        deviation(F.col("temperature_c"), F.col("threshold_min_c"), F.col("threshold_max_c"), F.col("temperature_status")),
    )


FACT_COLUMNS = (
    "raw_hash", "event_time", "received_at", "machine_id", "machine_type", "site_id", "zone", "room_id",
    "batch_id", "state", "alarm_code", "temperature_c", "humidity_pct", "measurement_context",
    "threshold_min_c", "threshold_max_c", "temperature_rule_eligible", "expected_interval_seconds",
    "temperature_status", "deviation_c", "ingestion_delay_seconds",
)


def reading_facts(qualified: DataFrame) -> DataFrame:
    """The fact table: every qualified reading, none dropped or added."""
    return qualified.select(*FACT_COLUMNS)


def qualify_fixed_range(
    payloads: DataFrame,
    machine_types=config.COLD_MACHINE_TYPES,
    lo: float = config.COLD_RANGE_C[0],
    hi: float = config.COLD_RANGE_C[1],
) -> DataFrame:
    """Judge cold-room and dispatch payload rows against a fixed range; NULL temperatures are dropped.

    Deviations are computed on the decimal value of each reading so that
    3.01 past the limit is 3.01, not 3.0099999999999998.
    """
    temp = F.col("temperature_c")
    exact = temp.cast("decimal(20,6)")
    lo_d, hi_d = F.lit(lo).cast("decimal(20,6)"), F.lit(hi).cast("decimal(20,6)")
    status = (
        F.when(exact < lo_d, F.lit(STATUS_COLD)).when(exact > hi_d, F.lit(STATUS_HOT)).otherwise(F.lit(STATUS_OK))
    )
    dev = (
        F.when(exact < lo_d, lo_d - exact).when(exact > hi_d, exact - hi_d).otherwise(F.lit(0).cast("decimal(20,6)"))
    )
    return (
        payloads.where(F.col("machine_type").isin(*machine_types) & temp.isNotNull())
        .withColumn("observation_date", F.to_date(F.col("timestamp").try_cast("timestamp")))
        .withColumn("status", status)
        .withColumn("deviation_c", dev.cast("double"))
    )


# Reference SQL (DuckDB, tables registered as views under their names).

# Staged readings: cleaned state and alarm, ingestion delay in seconds.
STAGED_SQL = """
SELECT raw_hash, source_event_id, event_time, received_at, machine_id, machine_type, site_id, zone, room_id,
  batch_id, upper(state) AS state, nullif(upper(alarm_code), '') AS alarm_code, temperature_c, humidity_pct,
  (epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 AS ingestion_delay_seconds
FROM raw_events WHERE event_time IS NOT NULL AND machine_id IS NOT NULL
"""

# Every staged reading judged against its machine type's rule.
QUALIFIED_SQL = f"""
WITH s AS ({STAGED_SQL}), j AS (
  SELECT s.*, r.measurement_context, r.threshold_min_c, r.threshold_max_c, r.temperature_rule_eligible,
    r.expected_interval_seconds,
    CASE WHEN coalesce(r.temperature_rule_eligible, false) = false THEN 'NOT_APPLICABLE'
         WHEN s.temperature_c IS NULL THEN 'OK'
         WHEN s.temperature_c < r.threshold_min_c THEN 'TOO_COLD'
         WHEN s.temperature_c > r.threshold_max_c THEN 'TOO_HOT' ELSE 'OK' END AS temperature_status
  FROM s LEFT JOIN measurement_rules r ON s.machine_type = r.machine_type
)
SELECT *, CAST(CASE WHEN temperature_status = 'NOT_APPLICABLE' THEN NULL
                    WHEN temperature_status = 'TOO_COLD' THEN threshold_min_c - temperature_c
                    WHEN temperature_status = 'TOO_HOT' THEN temperature_c - threshold_max_c
                    ELSE 0 END AS DECIMAL(8,3)) AS deviation_c
FROM j
"""

STAGE_EVENTS_SQL = f"""
SELECT raw_hash, machine_id, machine_type, event_time, state, alarm_code, temperature_c, ingestion_delay_seconds
FROM ({STAGED_SQL})
"""

QUALIFY_READINGS_SQL = f"""
SELECT raw_hash, machine_id, machine_type, measurement_context, threshold_min_c, threshold_max_c,
  temperature_rule_eligible, temperature_status, deviation_c
FROM ({QUALIFIED_SQL})
"""

READING_FACTS_SQL = f"""
SELECT raw_hash, event_time, machine_id, room_id, batch_id, temperature_c, temperature_status, deviation_c,
  ingestion_delay_seconds
FROM ({QUALIFIED_SQL})
"""
