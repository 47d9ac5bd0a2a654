"""Table readers and the declared schemas of every input table.

Tables are Parquet folders or files named after the table under one root.
Streaming readers need a declared schema, so each table has one here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "broker_messages": (
        "seq bigint, topic string, payload binary, qos smallint, retained boolean, broker string, "
        "received_at timestamp"
    ),
    "envelope_records": (
        "key binary, value binary, topic string, `partition` int, `offset` bigint, `timestamp` timestamp"
    ),
    "capture_journal": (
        "id bigint, received_at_utc timestamp, broker string, topic string, qos smallint, retained boolean, "
        "payload_text string, payload_json string, raw_hash string, classification string, "
        "matched_keywords array<string>, machine_id string, supplier string"
    ),
    "capture_runs": (
        "id bigint, started_at_utc timestamp, ended_at_utc timestamp, broker string, topics array<string>, "
        "duration_seconds int, status string"
    ),
    "raw_events": (
        "raw_hash string, source_event_id bigint, event_time timestamp, received_at timestamp, "
        "loaded_at timestamp, broker_alias string, topic string, qos smallint, retained boolean, "
        "classification string, machine_id string, machine_type string, supplier string, site_id string, "
        "zone string, room_id string, batch_id string, temperature_c decimal(7,3), humidity_pct decimal(7,3), "
        "pressure_bar decimal(9,3), vibration_mm_s decimal(9,3), motor_current_a decimal(9,3), rpm int, "
        "cycle_count bigint, state string, alarm_code string, payload_json string"
    ),
    "measurement_rules": (
        "machine_type string, measurement_context string, threshold_min_c decimal(7,3), "
        "threshold_max_c decimal(7,3), temperature_rule_eligible boolean, expected_interval_seconds int"
    ),
    "machines": (
        "machine_id string, machine_type string, supplier string, site_id string, site_label string, "
        "zone string, room_id string, latitude double, longitude double, commissioned_at timestamp"
    ),
    "products": (
        "product_code string, product_name string, temp_min_c decimal(5,2), temp_max_c decimal(5,2), "
        "product_family string"
    ),
    "batches": (
        "batch_id string, product_code string, expiry_date date, status string, manufactured_at timestamp"
    ),
    "weather_responses": (
        "response_id bigint, site_id string, latitude double, longitude double, source_url string, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "pipeline_outcomes": (
        "ts timestamp, component string, outcome string, reason string, `partition` int, `offset` bigint, "
        "duration_s double, run_id bigint"
    ),
    "replay_lines": "line_no bigint, line string",
    "metric_samples": "ts timestamp, metric string, labels map<string,string>, value double",
}

RAW_COLUMNS = [f.strip().split(" ")[0] for f in SCHEMAS["raw_events"].split(", ")]


def schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table (Parquet) under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table with its declared schema: the files of ``<root>/<name>.parquet`` whether it is
    a single file or a folder of files."""
    import os

    path = table_path(root, name)
    reader = spark.readStream.schema(schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
