"""Notes on payloads and the typing of booleans. The payloads are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from thermospark.operators import ingest


def journal(spark, payloads):
    rows = [(i, json.dumps(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "id long, payload_json string")


def test_booleans_are_no_numbers(spark):
    base = {"timestamp": "2026-03-02T00:00:00Z", "machine_id": "M", "machine_type": "sensor"}
    rows = journal(spark, [base | {"temperature_c": True}, base | {"rpm": False}, base | {"temperature_c": 1}])
    rows = rows.select("*", F.lit("m").alias("machine_id"), F.lit(None).cast("string").alias("supplier"), F.timestamp_seconds(F.lit(1)).alias("received_at_utc"),
                       F.lit("b").alias("broker"), F.lit("t").alias("topic"), F.lit(0).alias("qos"), F.lit(False).alias("retained"),
                       F.col("id").cast("string").alias("raw_hash"), F.lit("c").alias("classification"))
    checked = ingest.enforce_raw_schema(ingest.normalize_journal(rows)).orderBy("source_event_id").collect()
    assert [r.reason for r in checked] == ["temperature_c", "rpm", None]
