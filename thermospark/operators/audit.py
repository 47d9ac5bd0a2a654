"""Data-quality audit of the capture journal.

``flatten_journal`` expands the payload keys the audit needs into typed
columns; the other operators profile the journal, compare temperature rules,
summarize machines and gaps, and build the room contingency table that
``stats.fisher_exact`` tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermospark.functions import json as J
from thermospark.functions.frames import attach_row, one_row
from thermospark.functions.numeric import pct, seconds_between
from thermospark.functions.quantiles import attach_quantiles, exact_quantiles
from thermospark.functions.windows import day_bucket, neighbours
from thermospark.operators.qualify import QUALIFIED_SQL, STATUS_COLD, STATUS_HOT, STATUS_NA, STATUS_OK

FLAT_COLUMNS = (
    "id", "parse_error", "event_timestamp", "event_machine_id", "event_machine_type", "event_room_id",
    "event_temperature_c", "ingestion_delay_seconds",
)
JOURNAL_AUDIT_COLUMNS = 10  # id, received_at_utc, broker, topic, qos, retained, raw_hash, classification, machine_id, supplier
REQUIRED_PAYLOAD_FIELDS = ("machine_id", "machine_type", "zone", "room_id", "temperature_c", "state")


def flatten_journal(journal: DataFrame) -> DataFrame:
    """One row per journal row with typed payload fields, a parse-error flag and the ingestion delay."""
    rows = J.with_strict_json(journal, F.col("payload_json"), "_p")
    ts = J.parse_utc_timestamp(J.text_field(F.col("_p"), "timestamp"))
    return rows.select(
        "id",
        "received_at_utc",
        "raw_hash",
        F.col("payload_json").isNull().alias("parse_error"),
        ts.alias("event_timestamp"),
        J.text_field(F.col("_p"), "machine_id").alias("event_machine_id"),
        J.text_field(F.col("_p"), "machine_type").alias("event_machine_type"),
        J.text_field(F.col("_p"), "room_id").alias("event_room_id"),
        J.text_field(F.col("_p"), "state").alias("event_state"),
        J.text_field(F.col("_p"), "alarm_code").alias("event_alarm_code"),
        J.number_field(F.col("_p"), "temperature_c").alias("event_temperature_c"),
        _missing_cells(ts).alias("missing_cells"),
    ).withColumn("ingestion_delay_seconds", seconds_between(F.col("received_at_utc"), F.col("event_timestamp")))


def _missing_cells(event_time: Column) -> Column:
    """How many of the nine required values a journal row lacks; a value that is no time counts as lacking one."""
    absent = [F.col("raw_hash").isNull(), F.col("received_at_utc").isNull(), event_time.isNull()]
    absent += [~F.coalesce(J.has_value(F.col("_p"), key), F.lit(False)) for key in REQUIRED_PAYLOAD_FIELDS]
    return sum((x.cast("long") for x in absent[1:]), absent[0].cast("long"))


def payload_fields(journal: DataFrame) -> DataFrame:
    """Every field of every payload object: ``id``, ``received_at_utc``, ``field`` and its ``value`` (VARIANT).

    The inner fields of a nested object count instead of the object itself, with
    the keys joined by dots; an array is one field, and an empty object is none.
    """
    parsed = J.with_strict_json(journal.select("id", "received_at_utc", "payload_json"), F.col("payload_json"), "value")
    level = parsed.where(J.is_object(F.col("value"))).select("id", "received_at_utc", F.lit("").alias("path"), "value")
    found = None
    while found is None or not level.isEmpty():
        inner = F.explode(F.try_variant_get("value", "$", "map<string,variant>")).alias("key", "value")
        fields = level.select("id", "received_at_utc", "path", inner).withColumn("field", F.concat("path", "key"))
        nested = F.coalesce(J.is_object(F.col("value")), F.lit(False))
        leaves = fields.where(~nested).select("id", "received_at_utc", "field", "value")
        found = leaves if found is None else found.unionByName(leaves)
        level = fields.where(nested).select("id", "received_at_utc", F.concat("field", F.lit(".")).alias("path"), "value")
    return found


def payload_field_profile(journal: DataFrame) -> DataFrame:
    """Per payload field, unknown ones included: rows with it, how often it is missing or null, its types, range and first and last receipt."""
    parsed = J.with_strict_json(journal.select("payload_json"), F.col("payload_json"), "_p")
    objects = parsed.agg(F.count_if(J.is_object(F.col("_p"))).alias("objects"))
    value = F.col("value")
    kind = F.schema_of_variant(value)
    types = (
        F.when(value.isNull() | F.is_variant_null(value), F.lit(None)).when(J.is_number(value), "number").when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("ARRAY"), "array").otherwise("string")
    )
    rows = payload_fields(journal).select("field", "received_at_utc", types.alias("type"), F.try_variant_get(value, "$", "double").alias("number"))
    number = F.when(F.col("type") == "number", F.col("number"))
    fields = rows.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows_present"), F.count_if(F.col("type").isNull()).alias("rows_null"),
        F.sort_array(F.collect_set("type")).alias("json_types"), F.min(number).alias("min_number"), F.max(number).alias("max_number"),
        F.min("received_at_utc").alias("first_received"), F.max("received_at_utc").alias("last_received"),
    )
    missing = F.col("objects") - F.col("rows_present") + F.col("rows_null")
    return attach_row(fields, objects).select(
        "field", "rows_present", "rows_null", pct(missing, F.col("objects")).alias("missing_pct"), "json_types", "min_number", "max_number",
        "first_received", "last_received",
    )


def reading_gaps(flat: DataFrame) -> DataFrame:
    """Seconds since the same machine's previous event (ordered by event time, then id); NULL first."""
    rows = flat.where(F.col("event_machine_id").isNotNull() & F.col("event_timestamp").isNotNull()).withColumn(
        "_day", day_bucket(F.col("event_timestamp"))
    )
    out = neighbours(rows, ["event_machine_id"], ["event_timestamp", "id"], "_day", lag_cols=["event_timestamp"])
    return out.withColumn(
        "gap_seconds", seconds_between(F.col("event_timestamp"), F.col("prev_event_timestamp"))
    ).drop("_day", "prev_event_timestamp")


def gap_summary(gaps: DataFrame) -> DataFrame:
    """Per machine: events, median and maximum gap (NULL gaps ignored; exact median, see functions.quantiles)."""
    stats = gaps.groupBy("event_machine_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("gap_seconds").alias("max_gap_seconds")
    )
    out = attach_quantiles(gaps, stats, ["event_machine_id"], "gap_seconds", [0.5], ["median_gap_seconds"])
    return out.select("event_machine_id", "events", "median_gap_seconds", "max_gap_seconds")


def dataset_profile(journal: DataFrame, flat: DataFrame) -> DataFrame:
    """One row: rows, columns, receive range, duplicated-hash rows, unreadable JSON, missing required cells.

    Columns are those of the journal, one per payload field found anywhere, and the ingestion delay.
    """
    fields = payload_fields(journal).agg((F.count_distinct("field") + JOURNAL_AUDIT_COLUMNS + 1).cast("int").alias("column_count"))
    return one_row(_row_profile(flat), fields).select(
        "row_count", "column_count", "first_received", "last_received", "duplicated_hash_rows", "unreadable_json", "missing_required_cells")


def _row_profile(flat: DataFrame) -> DataFrame:
    """The figures of the profile that need no payload fields.

    Rows are first combined per raw_hash (map-side), then folded into one row,
    so every member of a repeated hash is counted without a second scan.
    """
    per_hash = flat.groupBy("raw_hash").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("received_at_utc").alias("_first"),
        F.max("received_at_utc").alias("_last"),
        F.count_if(F.col("parse_error")).alias("_bad"),
        F.sum("missing_cells").alias("_missing"),
    )
    return per_hash.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("duplicated_hash_rows"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("bigint").alias("unreadable_json"),
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("bigint").alias("missing_required_cells"),
    )


def hourly_counts(journal: DataFrame) -> DataFrame:
    """Rows per UTC hour of receive time; empty hours are absent."""
    return journal.groupBy(F.date_trunc("hour", "received_at_utc").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def _eligible_types(rules: DataFrame) -> DataFrame:
    return rules.where(F.col("temperature_rule_eligible")).select(F.col("machine_type").alias("event_machine_type"))


def rule_comparison(flat: DataFrame, rules: DataFrame, lo: float = 2.0, hi: float = 8.0) -> DataFrame:
    """Out-of-range counts under a blanket range for all rows and for eligible machine types only.

    A missing temperature counts as out of range in both.
    """
    rows = flat.where(~F.col("parse_error"))
    temp = F.col("event_temperature_c")
    out = temp.isNull() | (temp < lo) | (temp > hi)
    eligible = rows.join(_eligible_types(rules).withColumn("_eligible", F.lit(True)), "event_machine_type", "left")
    agg = eligible.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(out).alias("_all_out"),
        F.count_if(F.col("_eligible")).alias("_el"),
        F.count_if(F.col("_eligible") & out).alias("_el_out"),
    )
    stacked = agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("blanket").alias("rule"), F.col("_all").alias("d"), F.col("_all_out").alias("o")),
                F.struct(F.lit("eligible_only").alias("rule"), F.col("_el").alias("d"), F.col("_el_out").alias("o")),
            )
        ).alias("r")
    )
    return stacked.select(
        "r.rule",
        F.col("r.d").alias("denominator"),
        F.col("r.o").alias("out_of_range"),
        pct(F.col("r.o"), F.col("r.d")).alias("out_of_range_pct"),
    )


def machine_summary(flat: DataFrame, rules: DataFrame) -> DataFrame:
    """Per machine, type and context (NULL keys kept): readings, min / median / max temperature, receive range."""
    ctx = rules.select(F.col("machine_type").alias("event_machine_type"), "measurement_context")
    rows = flat.where(~F.col("parse_error")).join(ctx, "event_machine_type", "left")
    keys = ["event_machine_id", "event_machine_type", "measurement_context"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("event_temperature_c").alias("min_c"),
        F.max("event_temperature_c").alias("max_c"),
        F.min("received_at_utc").alias("first_received"),
        F.max("received_at_utc").alias("last_received"),
    )
    out = attach_quantiles(rows, stats, keys, "event_temperature_c", [0.5], ["median_c"])
    return out.select(*keys, "readings", "min_c", "median_c", "max_c", "first_received", "last_received")


def temperature_distribution(flat: DataFrame) -> DataFrame:
    """Box-plot numbers per machine type: quartiles (linear), 1.5 IQR whiskers and the outlier count.

    Readings without a machine type have no box of their own and are left out.
    """
    rows = flat.where(F.col("event_temperature_c").isNotNull() & F.col("event_machine_type").isNotNull()).select(
        "event_machine_type", F.col("event_temperature_c").alias("t")
    )
    q = exact_quantiles(rows, ["event_machine_type"], "t", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    q = q.withColumnRenamed("event_machine_type", "_type")
    joined = rows.join(q, on=F.col("event_machine_type").eqNullSafe(F.col("_type")), how="inner").drop("_type")
    agg = joined.groupBy("event_machine_type").agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("t") >= F.col("_lo"), F.col("t"))).alias("whisker_low"),
        F.max(F.when(F.col("t") <= F.col("_hi"), F.col("t"))).alias("whisker_high"),
        F.count_if((F.col("t") < F.col("_lo")) | (F.col("t") > F.col("_hi"))).alias("outliers"),
    )
    return agg


def room_contingency(qualified: DataFrame, rooms: DataFrame | None = None) -> DataFrame:
    """Compliant and out-of-range counts per room over eligible readings, with the out-of-range share.

    With ``rooms`` (a column ``room_id``) the result has exactly those rooms; one without readings counts 0 and
    has no share. Without it, every room that has eligible readings is listed.
    """
    eligible = qualified.where((F.col("temperature_status") != STATUS_NA) & F.col("room_id").isNotNull())
    agg = eligible.groupBy("room_id").agg(
        F.count_if(F.col("temperature_status") == STATUS_OK).alias("compliant"),
        F.count_if(F.col("temperature_status").isin(STATUS_COLD, STATUS_HOT)).alias("out_of_range"),
    )
    if rooms is not None:
        agg = rooms.select("room_id").distinct().join(agg, "room_id", "left").fillna(0, ["compliant", "out_of_range"])
    return agg.withColumn(
        "out_of_range_pct", pct(F.col("out_of_range"), F.col("compliant") + F.col("out_of_range"))
    )


def stale_runs(runs: DataFrame) -> DataFrame:
    """Runs with no end time, or still marked running in any letter case."""
    return runs.where(F.col("ended_at_utc").isNull() | (F.lower("status") == "running"))


def audit_summary(flat: DataFrame, rules: DataFrame, runs: DataFrame, journal: DataFrame) -> DataFrame:
    """One row: events, eligible count and share, active hours, stale runs, duplicates and missing cells."""
    rows = flat.where(~F.col("parse_error")).join(
        _eligible_types(rules).withColumn("_eligible", F.lit(True)), "event_machine_type", "left"
    )
    counts = rows.agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("_eligible")).alias("eligible"))
    hours = hourly_counts(journal).agg(F.count(F.lit(1)).alias("active_hours"))
    stale = stale_runs(runs).agg(F.count(F.lit(1)).alias("stale_runs"))
    profile = _row_profile(flat).select("duplicated_hash_rows", "missing_required_cells")
    return (
        one_row(counts, hours, stale, profile)
        .select(
            "events",
            "eligible",
            pct(F.col("eligible"), F.col("events")).alias("eligible_share_pct"),
            "active_hours",
            "stale_runs",
            "duplicated_hash_rows",
            "missing_required_cells",
        )
    )


# Reference SQL (DuckDB).

HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', received_at_utc) AS hour_start, count(*)::BIGINT AS row_count
FROM capture_journal GROUP BY 1
"""

STALE_RUNS_SQL = """
SELECT id, started_at_utc, ended_at_utc, status FROM capture_runs
WHERE ended_at_utc IS NULL OR lower(status) = 'running'
"""

ROOM_CONTINGENCY_SQL = f"""
WITH g AS (
  SELECT room_id, count(*) FILTER (WHERE temperature_status = 'OK')::BIGINT AS compliant,
    count(*) FILTER (WHERE temperature_status IN ('TOO_COLD', 'TOO_HOT'))::BIGINT AS out_of_range
  FROM ({QUALIFIED_SQL}) WHERE temperature_status <> 'NOT_APPLICABLE' AND room_id IS NOT NULL GROUP BY room_id)
SELECT room_id, compliant, out_of_range,
  ((2 * 10000 * out_of_range + compliant + out_of_range) // (2 * (compliant + out_of_range))) / 100.0
    AS out_of_range_pct
FROM g
"""
