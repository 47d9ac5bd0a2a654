"""Data tests and the publication gate.

Each check returns its failing rows, so a test passes when its result is
empty. ``run_checks`` evaluates the whole suite with one aggregate per table:
the not-null tests of a table share a single scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermospark import config
from thermospark.functions.frames import one_row
from thermospark.operators.excursions import EXCURSION_KEY, EXCURSIONS_SQL
from thermospark.operators.marts import DAILY_KEY, DAILY_QUALITY_SQL


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Values (non-NULL) that occur more than once, with their number of occurrences."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    present = df
    if len(cols) == 1:
        present = df.where(F.col(cols[0]).isNotNull())
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose value lies outside the accepted list; NULL passes."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))


def check_relationship(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL child values with no parent row, with the number of child rows carrying each."""
    keys = parent.select(F.col(parent_col).alias(child_col)).distinct()
    orphans = child.where(F.col(child_col).isNotNull()).join(keys, on=child_col, how="left_anti")
    return orphans.groupBy(F.col(child_col).alias("child_value")).agg(F.count(F.lit(1)).alias("rows"))


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the constraint is false (NULL passes)."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def source_freshness(
    raw: DataFrame,
    as_of: dt.datetime = config.DEFAULT_AS_OF,
    warn_after: int = config.FRESHNESS_WARN_SECONDS,
    error_after: int = config.FRESHNESS_ERROR_SECONDS,
) -> DataFrame:
    """Age of the newest loaded_at: pass up to ``warn_after`` seconds, then warn, error above ``error_after``."""
    newest = raw.agg(F.max("loaded_at").alias("max_loaded_at"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("max_loaded_at")) / F.lit(1_000_000.0)
    return newest.select(
        "max_loaded_at",
        age.alias("age_seconds"),
        F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
        .when(age > error_after, F.lit("error"))
        .when(age > warn_after, F.lit("warn"))
        .otherwise(F.lit("pass"))
        .alias("status"),
    )


def _not_null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One scan of ``df`` giving a failure count per not-null test."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(f"not_null_{model}_{c}").alias("test_name"), F.col(c).alias("failures"))
                      for c in columns])
        ).alias("t")
    ).select("t.*")


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures")


def run_checks(raw: DataFrame, rules: DataFrame, facts: DataFrame, daily: DataFrame, excursion_rows: DataFrame) -> DataFrame:
    """The 20 data tests: 12 not-null, 5 unique, 2 accepted-values and 1 relationship.

    ``failures`` counts failing rows (duplicated values for unique tests);
    ``passed`` is true when there are none.
    """
    parts = [
        _not_null_counts(raw, "raw_events", ["raw_hash", "machine_id", "machine_type", "event_time", "received_at",
                                             "loaded_at"]),
        _not_null_counts(facts, "reading_facts", ["raw_hash", "machine_id", "temperature_status",
                                                  "measurement_context"]),
        _not_null_counts(rules, "measurement_rules", ["machine_type", "measurement_context"]),
        _count(check_unique(raw, "raw_hash"), "unique_raw_events_raw_hash"),
        _count(check_unique(facts, "raw_hash"), "unique_reading_facts_raw_hash"),
        _count(check_unique(rules, "machine_type"), "unique_measurement_rules_machine_type"),
        _count(check_unique(daily, list(DAILY_KEY)), "unique_daily_quality_observation_date_zone_room_id"),
        _count(check_unique(excursion_rows, list(EXCURSION_KEY)), "unique_excursions_key"),
        _count(check_accepted_values(facts, "state", config.ACCEPTED_STATES), "accepted_values_reading_facts_state"),
        _count(
            check_accepted_values(facts, "temperature_status", config.ACCEPTED_STATUSES),
            "accepted_values_reading_facts_temperature_status",
        ),
        check_relationship(facts, "machine_type", rules, "machine_type")
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures"))
        .select(F.lit("relationships_reading_facts_machine_type").alias("test_name"), "failures"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("test_name", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed"))


def quality_gate(raw: DataFrame, facts: DataFrame, daily: DataFrame, excursion_rows: DataFrame) -> DataFrame:
    """Passes when raw is non-empty, facts equal raw and the daily mart is non-empty; reports four counts."""
    counts = one_row(
        raw.agg(F.count(F.lit(1)).alias("raw_rows")),
        facts.agg(F.count(F.lit(1)).alias("fact_rows")),
        daily.agg(F.count(F.lit(1)).alias("daily_rows")),
        excursion_rows.agg(F.count(F.lit(1)).alias("excursion_rows")),
    )
    return counts.withColumn(
        "passed",
        (F.col("raw_rows") > 0) & (F.col("fact_rows") == F.col("raw_rows")) & (F.col("daily_rows") > 0),
    )


# Reference SQL (DuckDB) for the default checks.

CHECK_NOT_NULL_SQL = "SELECT * FROM machines WHERE zone IS NULL"

CHECK_UNIQUE_SQL = """
SELECT source_event_id AS value, count(*)::BIGINT AS occurrences FROM raw_events
WHERE source_event_id IS NOT NULL GROUP BY source_event_id HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT raw_hash, upper(state) AS state FROM raw_events
WHERE event_time IS NOT NULL AND machine_id IS NOT NULL AND state IS NOT NULL
  AND upper(state) NOT IN ('RUNNING', 'IDLE', 'ALARM')
"""

CHECK_RELATIONSHIP_SQL = """
SELECT 'type_rule' AS relation, machine_type AS child_value, count(*)::BIGINT AS rows FROM raw_events
WHERE machine_type IS NOT NULL AND machine_type NOT IN (SELECT machine_type FROM measurement_rules
                                                        WHERE machine_type IS NOT NULL)
GROUP BY machine_type
UNION ALL
SELECT 'batch_product', product_code, count(*)::BIGINT FROM batches
WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM products
                                                        WHERE product_code IS NOT NULL)
GROUP BY product_code
"""

CHECK_EXPRESSION_SQL = """
SELECT product_code, temp_min_c, temp_max_c FROM products WHERE NOT coalesce(temp_min_c < temp_max_c, true)
"""

SOURCE_FRESHNESS_SQL = """
WITH m AS (SELECT max(loaded_at) AS max_loaded_at FROM raw_events)
SELECT max_loaded_at,
  (epoch_us(TIMESTAMPTZ '2026-03-16 00:00:00+00') - epoch_us(max_loaded_at)) / 1000000.0 AS age_seconds,
  CASE WHEN max_loaded_at IS NULL THEN 'error'
       WHEN (epoch_us(TIMESTAMPTZ '2026-03-16 00:00:00+00') - epoch_us(max_loaded_at)) / 1000000.0 > 7200 THEN 'error'
       WHEN (epoch_us(TIMESTAMPTZ '2026-03-16 00:00:00+00') - epoch_us(max_loaded_at)) / 1000000.0 > 1800 THEN 'warn'
       ELSE 'pass' END AS status
FROM m
"""

# The publication gate's four counts and verdict.
QUALITY_GATE_SQL = f"""
WITH q AS (SELECT count(*) AS n FROM raw_events WHERE event_time IS NOT NULL AND machine_id IS NOT NULL)
SELECT (SELECT count(*) FROM raw_events)::BIGINT AS raw_rows, (SELECT n FROM q)::BIGINT AS fact_rows,
  (SELECT count(*) FROM ({DAILY_QUALITY_SQL}))::BIGINT AS daily_rows,
  (SELECT count(*) FROM ({EXCURSIONS_SQL}))::BIGINT AS excursion_rows,
  (SELECT count(*) FROM raw_events) > 0 AND (SELECT n FROM q) = (SELECT count(*) FROM raw_events)
    AND (SELECT count(*) FROM ({DAILY_QUALITY_SQL})) > 0 AS passed
"""
