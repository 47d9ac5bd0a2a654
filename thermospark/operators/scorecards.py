"""Reports that people act on: the temperature record of each lot and the weekly ranking of zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from thermospark.functions.numeric import pct
from thermospark.operators.excursions import EXCURSIONS_SQL
from thermospark.operators.kpis import week_start
from thermospark.operators.qualify import QUALIFIED_SQL, STATUS_NA, STATUS_OK

WEEK_SECONDS = 7 * 86400


def lot_readings(qualified: DataFrame) -> DataFrame:
    """Eligible readings with a batch and a temperature, counted per batch, temperature and site.

    Counting first keeps a lot with very many readings from moving as rows.
    """
    rows = qualified.where(
        F.col("temperature_rule_eligible") & F.col("batch_id").isNotNull() & F.col("temperature_c").isNotNull()
    )
    return rows.groupBy("batch_id", "temperature_c", "site_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")
    )


def batch_temperature_record(qualified: DataFrame, batches: DataFrame, products: DataFrame) -> DataFrame:
    """Every lot's readings judged against its own product's limits; lots without readings are kept."""
    limits = products.select("product_code", "temp_min_c", "temp_max_c")
    lots = batches.select("batch_id", "product_code", "status").join(limits, "product_code", "left")
    cold = F.col("temperature_c") < F.col("temp_min_c")
    hot = ~cold & (F.col("temperature_c") > F.col("temp_max_c"))
    lot = ["batch_id", "product_code", "status", "temp_min_c", "temp_max_c"]
    judged = lots.join(lot_readings(qualified), "batch_id", "left").groupBy(*lot).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("readings"),
        F.coalesce(F.sum(F.when(cold, F.col("n"))), F.lit(0)).alias("_cold"),
        F.coalesce(F.sum(F.when(hot, F.col("n"))), F.lit(0)).alias("_hot"),
        F.min("first_at").alias("first_reading_at"),
        F.max("last_at").alias("last_reading_at"),
        F.min("temperature_c").alias("lowest_c"),
        F.max("temperature_c").alias("highest_c"),
        F.array_sort(F.collect_set("site_id")).alias("site_ids"),
    )
    known = F.col("temp_min_c").isNotNull()
    return judged.select(
        *lot, "readings",
        F.when(known, F.col("_cold")).alias("too_cold"),
        F.when(known, F.col("_hot")).alias("too_hot"),
        F.when(known, pct(F.col("readings") - F.col("_cold") - F.col("_hot"), F.col("readings"))).alias("compliance_pct"),
        "first_reading_at", "last_reading_at", "lowest_c", "highest_c", "site_ids",
    )


def unlisted_lots(qualified: DataFrame, batches: DataFrame) -> DataFrame:
    """Lots that readings name but ``batches`` lacks, with their number of readings."""
    named = lot_readings(qualified).groupBy("batch_id").agg(F.sum("n").alias("readings"))
    return named.join(batches.select("batch_id"), "batch_id", "left_anti")


def zone_scorecard(qualified: DataFrame, excursion_rows: DataFrame) -> DataFrame:
    """Zones ranked per week by the degree-minutes of their confirmed excursions, with their data coverage.

    Coverage compares distinct machine times with what the machines seen that
    week would send in a full week, so silent hours lower it.
    """
    key = ["week_start", "zone"]
    eligible = qualified.where(F.col("temperature_status") != STATUS_NA).withColumn("week_start", week_start(F.col("event_time")))
    # Per machine and time first, so that a busy zone is counted in many tasks.
    times = eligible.groupBy(*key, "machine_id", "machine_type", "event_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("temperature_status") == STATUS_OK).alias("compliant"),
        F.max("expected_interval_seconds").alias("interval"),
    )
    machines = times.groupBy(*key, "machine_id", "machine_type").agg(
        F.sum("n").alias("n"), F.sum("compliant").alias("compliant"), F.max("interval").alias("interval")
    )
    received = times.select(*key, "machine_id", "event_time").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("received"))
    zones = machines.groupBy(*key).agg(
        F.sum("n").alias("eligible_readings"),
        F.sum("compliant").alias("compliant"),
        F.sum(F.try_divide(F.lit(float(WEEK_SECONDS)), F.col("interval"))).alias("expected"),
    )
    exposure = excursion_rows.where("is_confirmed").groupBy(week_start(F.col("excursion_start")).alias("week_start"), "zone").agg(
        F.count(F.lit(1)).alias("confirmed_excursions"),
        F.sum("degree_minutes").alias("degree_minutes"),
        F.count_distinct("batch_id").alias("exposed_batches"),
    )

    def with_zone(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Join on week and zone, where no zone is a zone too."""
        right = right.withColumnsRenamed({"week_start": "_week", "zone": "_zone"})
        same = (F.col("week_start") == F.col("_week")) & F.col("zone").eqNullSafe(F.col("_zone"))
        return left.join(right, same, how).drop("_week", "_zone")

    scored = with_zone(with_zone(zones, received, "inner"), exposure, "left")
    scored = scored.fillna(0, ["confirmed_excursions", "degree_minutes", "exposed_batches"])
    coverage = F.round(F.try_divide(F.lit(100.0) * F.col("received"), F.col("expected")), 2)
    return scored.select(
        *key, "eligible_readings",
        pct(F.col("compliant"), F.col("eligible_readings")).alias("compliance_pct"),
        "confirmed_excursions", "degree_minutes", "exposed_batches",
        coverage.cast("decimal(9,2)").alias("coverage_pct"),
        F.rank().over(W.partitionBy("week_start").orderBy(F.desc("degree_minutes"))).cast("bigint").alias("priority"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).

BATCH_TEMPERATURE_RECORD_SQL = f"""
WITH r AS (SELECT * FROM ({QUALIFIED_SQL}) WHERE temperature_rule_eligible AND temperature_c IS NOT NULL),
c AS (
  SELECT b.batch_id, b.product_code, b.status, p.temp_min_c, p.temp_max_c, count(r.raw_hash) AS readings,
    count(r.raw_hash) FILTER (r.temperature_c < p.temp_min_c) AS cold,
    count(r.raw_hash) FILTER (r.temperature_c > p.temp_max_c AND r.temperature_c >= p.temp_min_c) AS hot,
    min(r.event_time) AS first_reading_at, max(r.event_time) AS last_reading_at,
    min(r.temperature_c) AS lowest_c, max(r.temperature_c) AS highest_c,
    coalesce(list_sort(list(DISTINCT r.site_id) FILTER (r.site_id IS NOT NULL)), []) AS site_ids
  FROM batches b LEFT JOIN products p ON b.product_code = p.product_code LEFT JOIN r ON b.batch_id = r.batch_id
  GROUP BY ALL)
SELECT * EXCLUDE (cold, hot), CASE WHEN temp_min_c IS NOT NULL THEN cold END AS too_cold,
  CASE WHEN temp_min_c IS NOT NULL THEN hot END AS too_hot,
  CASE WHEN temp_min_c IS NOT NULL AND readings > 0
    THEN ((2 * 10000 * (readings - cold - hot) + readings) // (2 * readings)) / 100.0 END AS compliance_pct
FROM c
"""

ZONE_SCORECARD_SQL = f"""
WITH e AS (
  SELECT *, CAST(date_trunc('week', event_time) AS DATE) AS week_start FROM ({QUALIFIED_SQL})
  WHERE temperature_status <> 'NOT_APPLICABLE'),
z AS (
  SELECT week_start, zone, count(*) AS eligible_readings, count(*) FILTER (temperature_status = 'OK') AS fine,
    count(DISTINCT (machine_id, event_time)) AS received
  FROM e GROUP BY ALL),
m AS (
  SELECT week_start, zone, sum(604800.0::DOUBLE / expected_interval_seconds) AS expected
  FROM (SELECT DISTINCT week_start, zone, machine_id, machine_type, expected_interval_seconds FROM e) GROUP BY ALL),
x AS (
  SELECT CAST(date_trunc('week', excursion_start) AS DATE) AS week_start, zone, count(*) AS n,
    sum(degree_minutes) AS degree_minutes, count(DISTINCT batch_id) AS lots
  FROM ({EXCURSIONS_SQL}) WHERE is_confirmed GROUP BY ALL)
SELECT z.week_start, z.zone, eligible_readings,
  ((2 * 10000 * fine + eligible_readings) // (2 * eligible_readings)) / 100.0 AS compliance_pct,
  coalesce(n, 0) AS confirmed_excursions, coalesce(degree_minutes, 0) AS degree_minutes,
  coalesce(lots, 0) AS exposed_batches, round(100.0::DOUBLE * received / expected, 2) AS coverage_pct,
  rank() OVER (PARTITION BY z.week_start ORDER BY coalesce(degree_minutes, 0) DESC) AS priority
FROM z JOIN m ON z.week_start = m.week_start AND z.zone IS NOT DISTINCT FROM m.zone
LEFT JOIN x ON z.week_start = x.week_start AND z.zone IS NOT DISTINCT FROM x.zone
"""
