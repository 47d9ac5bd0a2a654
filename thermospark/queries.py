"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the tables
(``<root>/<table>.parquet``) and returns a DataFrame with the query's columns.
These are the entry points a scheduler or notebook calls; the operators they
compose live in ``thermospark.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermospark.operators import excursions as exc
from thermospark import config
from thermospark.operators import alerts, audit, checks, dashboards, ingest, investigation, legacy, monitoring, qualify, scorecards, stats, weather
from thermospark.plans import jobs
from thermospark.session import scratch_dir
from thermospark.sources import archive, files
from thermospark.sources.tables import read_stream, read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- qualification ---------------------------------------------------------------------------


def staged(spark: SparkSession, root: str) -> DataFrame:
    return qualify.stage_events(_t(spark, root, "raw_events"))


def qualified(spark: SparkSession, root: str) -> DataFrame:
    return qualify.qualify_readings(staged(spark, root), _t(spark, root, "measurement_rules"))


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root).select(
        "raw_hash", "machine_id", "machine_type", "event_time", "state", "alarm_code", "temperature_c",
        "ingestion_delay_seconds",
    )


def qualify_readings(spark: SparkSession, root: str) -> DataFrame:
    return qualified(spark, root).select(
        "raw_hash", "machine_id", "machine_type", "measurement_context", "threshold_min_c", "threshold_max_c",
        "temperature_rule_eligible", "temperature_status", "deviation_c",
    )


def reading_facts(spark: SparkSession, root: str) -> DataFrame:
    return qualify.reading_facts(qualified(spark, root)).select(
        "raw_hash", "event_time", "machine_id", "room_id", "batch_id", "temperature_c", "temperature_status",
        "deviation_c", "ingestion_delay_seconds",
    )


# --- excursions ------------------------------------------------------------------------------


def reading_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return exc.reading_neighbours(qualified(spark, root)).select(
        "raw_hash", "machine_id", "is_out", "prev_is_out", "prev_event_time", "next_event_time"
    )


def number_excursions(spark: SparkSession, root: str) -> DataFrame:
    return exc.number_excursions(exc.reading_neighbours(qualified(spark, root))).select(
        "raw_hash", "machine_id", "excursion_number"
    )


def represented_duration(spark: SparkSession, root: str) -> DataFrame:
    return exc.represented_duration(exc.reading_neighbours(qualified(spark, root))).select(
        "raw_hash", "represented_minutes"
    )


def excursions(spark: SparkSession, root: str) -> DataFrame:
    return exc.excursions(qualified(spark, root))


# --- marts -----------------------------------------------------------------------------------


# --- ingestion -------------------------------------------------------------------------------


def filter_topics(spark: SparkSession, root: str) -> DataFrame:
    return ingest.filter_topics(_t(spark, root, "broker_messages")).select(
        "seq", "topic", "payload", "qos", "retained", "broker", "received_at"
    )


def fingerprint_messages(spark: SparkSession, root: str) -> DataFrame:
    return ingest.fingerprint_messages(_t(spark, root, "broker_messages")).select("seq", "raw_hash")


def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_payloads(_t(spark, root, "broker_messages")).select("seq", "payload_text", "is_object", "keys")


def classify_messages(spark: SparkSession, root: str) -> DataFrame:
    parsed = ingest.parse_payloads(_t(spark, root, "broker_messages"))
    return ingest.classify_messages(parsed).select("seq", "classification", "matched_keywords", "supplier", "machine_id")


def capture_journal_rows(spark: SparkSession, root: str) -> DataFrame:
    return ingest.capture_journal_rows(_t(spark, root, "broker_messages"))


def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    return ingest.validate_messages(_t(spark, root, "broker_messages")).select("seq", "accepted", "reason")


def validated_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return ingest.validate_envelopes(_t(spark, root, "envelope_records"))


def validate_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return validated_envelopes(spark, root).select("partition", "offset", "valid", "reason")


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return ingest.dead_letters(validated_envelopes(spark, root))


def assign_source_ids(spark: SparkSession, root: str) -> DataFrame:
    return ingest.assign_source_ids(_t(spark, root, "envelope_records"))


def normalized_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_envelopes(validated_envelopes(spark, root))


def normalize_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return normalized_envelopes(spark, root).select(
        "raw_hash", "source_event_id", "event_time", "received_at", "broker_alias", "topic",
        F.col("qos").cast("smallint").alias("qos"), "retained", "machine_id", "machine_type", "batch_id",
        "temperature_c", "state", "alarm_code", "payload_json",
    )


def normalize_journal(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_journal(_t(spark, root, "capture_journal")).select(
        "raw_hash", "source_event_id", "event_time", "received_at", "machine_id", "machine_type", "supplier",
        "classification", "temperature_c",
    )


def enforce_raw_schema(spark: SparkSession, root: str) -> DataFrame:
    return ingest.enforce_raw_schema(normalized_envelopes(spark, root)).select(
        "raw_hash", "source_event_id", "ok", "reason", "temperature_c"
    )


def append_if_absent(spark: SparkSession, root: str) -> DataFrame:
    normalized = ingest.normalize_envelopes(validated_envelopes(spark, root), payload_text=False)
    passing = ingest.enforce_raw_schema(normalized).where(F.col("ok"))
    target = _t(spark, root, "raw_events")
    done = jobs.append_if_absent(spark, ingest.raw_rows(passing), target, scratch_dir(spark, "appended"))
    return done.output.select("raw_hash", "source_event_id", "received_at")


# --- live views ------------------------------------------------------------------------------


# --- dashboards ------------------------------------------------------------------------------


def latest_by_room(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.latest_by_room(_t(spark, root, "raw_events"))


def room_range_status(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.room_range_status(_t(spark, root, "raw_events"))


def room_mosaic(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.room_mosaic(_t(spark, root, "raw_events"))


def threshold_series(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.threshold_series(qualified(spark, root))


def out_of_range_readings(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.out_of_range_readings(qualified(spark, root))


def latest_signals(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.latest_signals(_t(spark, root, "raw_events"))


def room_series(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.room_series(_t(spark, root, "raw_events"))


# --- audit -----------------------------------------------------------------------------------


def flat_journal(spark: SparkSession, root: str) -> DataFrame:
    return audit.flatten_journal(_t(spark, root, "capture_journal"))


def flatten_journal(spark: SparkSession, root: str) -> DataFrame:
    return flat_journal(spark, root).select(*audit.FLAT_COLUMNS)


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    return audit.reading_gaps(flat_journal(spark, root)).select("id", "event_machine_id", "gap_seconds")


def gap_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.gap_summary(audit.reading_gaps(flat_journal(spark, root)))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return audit.dataset_profile(_t(spark, root, "capture_journal"), flat_journal(spark, root))


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    return audit.payload_field_profile(_t(spark, root, "capture_journal"))


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.hourly_counts(_t(spark, root, "capture_journal"))


def rule_comparison(spark: SparkSession, root: str) -> DataFrame:
    return audit.rule_comparison(flat_journal(spark, root), _t(spark, root, "measurement_rules"))


def machine_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.machine_summary(flat_journal(spark, root), _t(spark, root, "measurement_rules"))


def temperature_distribution(spark: SparkSession, root: str) -> DataFrame:
    return audit.temperature_distribution(flat_journal(spark, root))


def room_contingency(spark: SparkSession, root: str) -> DataFrame:
    return audit.room_contingency(qualified(spark, root))


def fisher_exact(spark: SparkSession, root: str) -> DataFrame:
    return stats.room_fisher_tests(room_contingency(spark, root))


def stale_runs(spark: SparkSession, root: str) -> DataFrame:
    return audit.stale_runs(_t(spark, root, "capture_runs")).select("id", "started_at_utc", "ended_at_utc", "status")


def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_summary(
        flat_journal(spark, root), _t(spark, root, "measurement_rules"), _t(spark, root, "capture_runs"),
        _t(spark, root, "capture_journal"),
    )


# --- data checks -----------------------------------------------------------------------------


def check_not_null(spark: SparkSession, root: str, table: str = "machines", column: str = "zone") -> DataFrame:
    """Whole rows of ``table`` whose ``column`` is NULL, by default machines without a zone."""
    return checks.check_not_null(_t(spark, root, table), column)


def check_unique(spark: SparkSession, root: str, table: str = "raw_events", column: str = "source_event_id") -> DataFrame:
    return checks.check_unique(_t(spark, root, table), column).select(F.col(column).alias("value"), "occurrences")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_accepted_values(staged(spark, root), "state", config.ACCEPTED_STATES).select("raw_hash", "state")


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    type_rule = checks.check_relationship(
        _t(spark, root, "raw_events"), "machine_type", _t(spark, root, "measurement_rules"), "machine_type"
    ).select(F.lit("type_rule").alias("relation"), "child_value", "rows")
    batch_product = checks.check_relationship(
        _t(spark, root, "batches"), "product_code", _t(spark, root, "products"), "product_code"
    ).select(F.lit("batch_product").alias("relation"), "child_value", "rows")
    return type_rule.unionByName(batch_product)


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_expression(_t(spark, root, "products"), F.col("temp_min_c") < F.col("temp_max_c")).select(
        "product_code", "temp_min_c", "temp_max_c"
    )


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return checks.source_freshness(_t(spark, root, "raw_events"))


# --- monitoring ------------------------------------------------------------------------------


def pipeline_counters(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.pipeline_counters(_t(spark, root, "pipeline_outcomes"))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.consumer_lag(_t(spark, root, "envelope_records"), _t(spark, root, "pipeline_outcomes"))


def throughput(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.throughput(_t(spark, root, "pipeline_outcomes"))


def error_increase(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.error_increase(_t(spark, root, "pipeline_outcomes"))


def latency_quantile(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.latency_quantile(_t(spark, root, "pipeline_outcomes"))


def component_freshness(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.component_freshness(_t(spark, root, "pipeline_outcomes"))


def capture_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.capture_run_summary(_t(spark, root, "capture_runs"), _t(spark, root, "pipeline_outcomes"))


def evaluate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of all five alert rules, from scraped gauges and logged outcomes."""
    return alerts.evaluate_alerts(_t(spark, root, "metric_samples"), _t(spark, root, "pipeline_outcomes"))


def outcome_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Minute ends at which the delivery-error or dead-letter alert fires, with the events behind it."""
    return monitoring.outcome_alerts(_t(spark, root, "pipeline_outcomes"))


def platform_health(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.platform_health(_t(spark, root, "metric_samples"))


# --- indicators ------------------------------------------------------------------------------


def batch_temperature_record(spark: SparkSession, root: str) -> DataFrame:
    """The record of every listed lot; lots that only readings name are reported in a table of their own."""
    q, batches = qualified(spark, root), _t(spark, root, "batches")
    scorecards.unlisted_lots(q, batches).write.parquet(scratch_dir(spark, "unlisted-lots"))
    return scorecards.batch_temperature_record(q, batches, _t(spark, root, "products"))


def zone_scorecard(spark: SparkSession, root: str) -> DataFrame:
    q = qualified(spark, root)
    return scorecards.zone_scorecard(q, exc.excursions(q))


def weather_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_snapshots(weather.weather_records(_t(spark, root, "weather_responses")))


def loaded_weather(spark: SparkSession, root: str) -> DataFrame:
    return weather.first_snapshot_per_hash(weather_snapshot_rows(spark, root))


# --- weather ---------------------------------------------------------------------------------


def weather_records(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_records(_t(spark, root, "weather_responses")).select(
        "response_id", "site_id", "fetched_at", "payload_hash"
    )


def weather_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return weather_snapshot_rows(spark, root).select(
        "response_id", "payload_hash", "site_id", "requested_latitude", "requested_longitude", "observed_at",
        "temperature_c", "relative_humidity_pct", "weather_code", "wind_speed_kmh",
    )


def weather_load_status(spark: SparkSession, root: str) -> DataFrame:
    records = weather.weather_records(_t(spark, root, "weather_responses"))
    return weather.weather_load_status(records, loaded_weather(spark, root))


# --- legacy sensors --------------------------------------------------------------------------


def legacy_events(spark: SparkSession, root: str) -> DataFrame:
    return legacy.legacy_sensor_events(legacy.legacy_payloads(_t(spark, root, "broker_messages")))


def legacy_sensor_events(spark: SparkSession, root: str) -> DataFrame:
    return legacy_events(spark, root)


def qualify_by_product(spark: SparkSession, root: str) -> DataFrame:
    return legacy.qualify_by_product(legacy_events(spark, root), _t(spark, root, "batches"), _t(spark, root, "products"))


def replay_status(spark: SparkSession, root: str) -> DataFrame:
    return legacy.replay_status(_t(spark, root, "replay_lines"), _t(spark, root, "batches"), _t(spark, root, "products"))


# --- jobs and file round trips ---------------------------------------------------------------


def export_payload_jsonl(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_dir(spark, "payload-jsonl")
    files.export_payload_jsonl(_t(spark, root, "raw_events"), path)
    return files.payload_lines(_t(spark, root, "raw_events"))


def read_payload_jsonl(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_dir(spark, "payload-jsonl")
    files.export_payload_jsonl(_t(spark, root, "raw_events"), path)
    return files.read_payload_jsonl(spark, path)


def qualify_fixed_range(spark: SparkSession, root: str) -> DataFrame:
    return qualify.qualify_fixed_range(read_payload_jsonl(spark, root)).select(
        "observation_date", "site_id", "machine_id", "room_id", "temperature_c", "status", "deviation_c"
    )


def distributed_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return jobs.distributed_daily_metrics(spark, _t(spark, root, "raw_events"), scratch_dir(spark, "daily-metrics")).output


def run_evidence(spark: SparkSession, root: str) -> DataFrame:
    """The record that a run of the daily metrics leaves behind; the job saves it with five sample rows."""
    done = jobs.distributed_daily_metrics(spark, _t(spark, root, "raw_events"), scratch_dir(spark, "daily-metrics"))
    return spark.createDataFrame([done.counts], "input_rows bigint, eligible_rows bigint, output_rows bigint, status string")


def write_partitioned(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_dir(spark, "qualified-by-date")
    rows = qualified(spark, root).withColumn("observation_date", F.to_date("event_time")).select(
        "raw_hash", "event_time", "machine_id", "machine_type", "zone", "room_id", "batch_id", "temperature_c",
        "temperature_status", "deviation_c", "observation_date",
    )
    files.write_partitioned(rows, path, "observation_date")
    return spark.read.parquet(path)


def daily_build(spark: SparkSession, root: str) -> DataFrame:
    return jobs.daily_build(
        spark, _t(spark, root, "raw_events"), _t(spark, root, "measurement_rules"), scratch_dir(spark, "daily-build")
    ).output


def journal_load(spark: SparkSession, root: str) -> DataFrame:
    target = scratch_dir(spark, "raw-from-journal")
    return jobs.journal_load(spark, _t(spark, root, "capture_journal"), target).output.select(
        "raw_hash", "source_event_id", "event_time", "received_at", "machine_id", "machine_type", "temperature_c",
        "payload_json",
    )


def envelope_load(spark: SparkSession, root: str) -> DataFrame:
    """Batch load of the envelope log into an empty raw table: the rows appended, one per new hash."""
    out = scratch_dir(spark, "envelope-load")
    result = jobs.envelope_load(spark, _t(spark, root, "envelope_records"), f"{out}/raw", f"{out}/dead_letters")
    return result.output.select(
        "raw_hash", "source_event_id", "event_time", "received_at", "machine_id", "machine_type", "temperature_c",
        "state", "alarm_code", "payload_json",
    )


def weather_load(spark: SparkSession, root: str) -> DataFrame:
    return jobs.weather_load(spark, _t(spark, root, "weather_responses"), scratch_dir(spark, "weather")).output


def legacy_sensor_load(spark: SparkSession, root: str) -> DataFrame:
    return jobs.legacy_sensor_load(
        spark, _t(spark, root, "broker_messages"), _t(spark, root, "batches"), _t(spark, root, "products"),
        scratch_dir(spark, "legacy"),
    ).output


def quality_audit(spark: SparkSession, root: str) -> DataFrame:
    return jobs.quality_audit(
        spark, _t(spark, root, "capture_journal"), _t(spark, root, "capture_runs"),
        _t(spark, root, "measurement_rules"), _t(spark, root, "raw_events"), scratch_dir(spark, "audit"),
    ).output


# --- streams ---------------------------------------------------------------------------------


def raw_message_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all broker deliveries and list them with the hash of what the archive gives back."""
    path = scratch_dir(spark, "message-archive")
    archive.archive_messages(_t(spark, root, "broker_messages"), path)
    restored = ingest.fingerprint_messages(archive.read_archive(spark, path))
    return restored.select(
        "seq", "broker", "topic", "received_at", F.date_trunc("hour", "received_at").alias("archive_hour"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"), "raw_hash",
    )


def read_weather_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive the records of all weather responses and read them back for reloading."""
    path = scratch_dir(spark, "weather-archive")
    files.write_weather_records(weather.weather_records(_t(spark, root, "weather_responses")), path)
    records = files.read_weather_records(spark, path)
    asked = {"asked_latitude": F.col("requested_latitude"), "asked_longitude": F.col("requested_longitude")}
    snapshots = weather.weather_snapshots(records.withColumns(asked), keep=tuple(asked))
    return snapshots.select(
        "source_url", "site_id", "fetched_at", F.col("asked_latitude").alias("requested_latitude"), F.col("asked_longitude").alias("requested_longitude"),
        "payload_hash", "observed_at", "temperature_c",
    )


def excursion_investigation(spark: SparkSession, root: str) -> DataFrame:
    return investigation.excursion_investigation(qualified(spark, root), _t(spark, root, "batches"), _t(spark, root, "products"), loaded_weather(spark, root))
