"""Sources and sinks: message and envelope readers, JSON Lines round trip, model materialization."""

from __future__ import annotations
from thermospark.session import scratch_dir
from thermospark.sources import files, messages
from thermospark.sources.tables import read_table


def test_message_readers_batch_and_stream(spark, sf0001):
    batch = messages.read_messages(spark, sf0001)
    assert batch.columns[:3] == ["seq", "topic", "payload"]
    stream = messages.read_messages(spark, sf0001, streaming=True)
    assert stream.isStreaming and stream.schema == batch.schema
    envelopes = messages.read_envelopes(spark, sf0001, streaming=False)
    assert envelopes.columns == list(messages.ENVELOPE_COLUMNS)


def test_payload_jsonl_round_trip(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_events")
    path = scratch_dir(spark, "jsonl")
    files.export_payload_jsonl(raw, path)
    lines = files.payload_lines(raw)
    assert [r.line_number for r in lines.orderBy("line_number").collect()] == list(range(1, raw.count() + 1))
    back = files.read_payload_jsonl(spark, path)
    assert back.count() == raw.count()
    first = lines.orderBy("line_number").first()
    ordered = raw.orderBy("event_time", "raw_hash").first()
    assert first.raw_hash == ordered.raw_hash


def test_partitioned_write_round_trip(spark, sf001):
    from pyspark.sql import functions as F

    from thermospark import queries

    rows = queries.qualified(spark, sf001).withColumn("observation_date", F.to_date("event_time")).select(
        "raw_hash", "event_time", "machine_id", "temperature_c", "observation_date"
    )
    path = scratch_dir(spark, "partitioned-round-trip")
    files.write_partitioned(rows, path, "observation_date")
    back = spark.read.parquet(path).select(*rows.columns)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    days = {r[0] for r in rows.select("observation_date").distinct().collect()}
    folders = {r[0] for r in spark.read.parquet(path).select("observation_date").distinct().collect()}
    assert folders == days
