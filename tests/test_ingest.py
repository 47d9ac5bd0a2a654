"""Ingestion: hashing, parsing, validation, classification, normalization and idempotent loads.

The payloads below are small made-up messages written for these tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from decimal import Decimal

import pytest

from thermospark.operators import ingest

MSG_SCHEMA = "seq bigint, topic string, payload binary, qos smallint, retained boolean, broker string, received_at timestamp"
T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def messages(spark, rows):
    data = [(i + 1, topic, payload, 0, False, broker, T0 + dt.timedelta(seconds=i)) for i, (topic, payload, broker) in
            enumerate(rows)]
    return spark.createDataFrame(data, MSG_SCHEMA)


def test_fingerprint_known_value(spark):
    df = messages(spark, [("site-042/sensor", b'{"temperature_c":5.2}', "a"), ("site-042/hvac", b'{"temperature_c":5.2}', "a")])
    got = [r.raw_hash for r in ingest.fingerprint_messages(df).orderBy("seq").collect()]
    assert got[0] == "a158e423f7622086797c8c72fcc41ef97f9f7e591a2d806f06ff98fad1968319"
    assert got[1] != got[0] and len(got[1]) == 64


def test_fingerprint_matches_standard_library_on_odd_bytes(spark):
    payloads = [b"a\xff", b"", b"{ }", "zé°".encode("utf-8"), bytes(range(256))]
    df = messages(spark, [("t/é", p, "a") for p in payloads])
    got = [r.raw_hash for r in ingest.fingerprint_messages(df).orderBy("seq").collect()]
    assert got == [hashlib.sha256("t/é".encode() + b"\0" + p).hexdigest() for p in payloads]


def test_validate_messages_cases(spark):
    cases = [
        (b"a\xff", "invalid_json"),
        (b"{bad", "invalid_json"),
        (b'{"timestamp": "x", "machine_id": "M", "machine_type": "sensor"} tail', "invalid_json"),
        (b'{"timestamp": NaN, "machine_id": "M", "machine_type": "sensor"}', "invalid_json"),
        (b"[1]", "missing_required_field"),
        (b"null", "missing_required_field"),
        (b"{}", "missing_required_field"),
        (b'"text"', "missing_required_field"),
        (b'{"timestamp": "x", "machine_id": null, "machine_type": "sensor"}', None),
        (b'{"timestamp": "x", "machine_type": "sensor"}', "missing_required_field"),
    ]
    df = messages(spark, [("t", p, "a") for p, _ in cases])
    got = [r.reason for r in ingest.validate_messages(df).orderBy("seq").collect()]
    assert got == [reason for _, reason in cases]


def test_parse_payloads_strictness(spark):
    cases = [b'{"b": 1, "a": null}', b"{}", b"[1]", b'{"a":1} tail', b"{'a': 1}", b'{"a": NaN}']
    df = messages(spark, [("t", p, "a") for p in cases])
    rows = ingest.parse_payloads(df).orderBy("seq").collect()
    assert [r.is_object for r in rows] == [True, True, False, False, False, False]
    assert rows[0]["keys"] == ["a", "b"] and rows[1]["keys"] == [] and rows[2]["keys"] is None


def test_classification_substring_and_supplier(spark):
    df = messages(spark, [("t", b"pilot rabbit", "a"), ("t", b"nothing here", "a"),
                          ("x/hvac_cold_room/M1", b'{"machine_id": "", "asset_id": "A7", "rpm": 3, "x": "brumac"}', "a")])
    rows = ingest.classify_messages(ingest.parse_payloads(df)).orderBy("seq").collect()
    assert rows[0].classification == "possible_production_signal"
    assert rows[0].matched_keywords == ["lot"] and rows[0].supplier is None
    assert rows[1].classification == "unclassified" and rows[1].matched_keywords == []
    assert rows[2].classification == "production_machine_signal"
    assert rows[2].machine_id == "A7" and rows[2].supplier == "Brumac"
    assert rows[2].matched_keywords == sorted(set(rows[2].matched_keywords))


def test_capture_journal_dedupes_first_arrival(spark):
    payload = b'{"timestamp": "2026-03-02T10:00:00+00:00", "machine_id": "M1", "machine_type": "sensor", "temperature_c": 5.0}'
    df = messages(spark, [
        ("pharma/coldchain/s/sensor/M1", payload, "edge-b"),
        ("pharma/coldchain/s/sensor/M1", payload, "edge-a"),
        ("other/topic", payload, "edge-a"),
        ("pharma/coldchain/s/sensor/M1", b"a\xff", "edge-a"),
    ])
    rows = ingest.capture_journal_rows(df).orderBy("id").collect()
    assert [r.id for r in rows] == [1, 4]
    assert rows[0].broker == "edge-b"
    assert rows[0].payload_json == json.dumps(json.loads(payload), ensure_ascii=False)
    assert rows[1].payload_json is None and rows[1].payload_text == "a�"


ENVELOPE_SCHEMA = "key binary, value binary, topic string, `partition` int, `offset` bigint, `timestamp` timestamp"


# A made-up freezer message and the envelope around it.
FREEZER = {"timestamp": "2026-03-09T06:15:30+01:00", "machine_id": "FRZ-77", "machine_type": "freezer", "site_id": "203",
           "zone": "Zone Süd – Tür 4", "room_id": "B-12", "temperature_c": -18.4, "state": "IDLE"}


def envelope(payload, without=(), **changes):
    fields = {"raw_hash": "0f" * 32, "received_at": "2026-03-09T05:15:32Z", "mqtt_topic": "pharma/coldchain/site-203/freezer/FRZ-77",
              "payload": payload, "broker_alias": "north", "mqtt_qos": 2, "mqtt_retained": True, "schema_version": 1, **changes}
    return json.dumps({k: v for k, v in fields.items() if k not in without}).encode()


@pytest.mark.parametrize("value, reason", [
    (envelope(FREEZER), None),
    (None, "incomplete_envelope"),
    (envelope(FREEZER)[:-9], "incomplete_envelope"),
    (envelope(FREEZER) + b"] more", "incomplete_envelope"),
    (envelope(FREEZER, without=["mqtt_topic"]), "incomplete_envelope"),
    (envelope("cold"), "payload_not_object"),
    (envelope({**FREEZER, "machine_type": None}), None),
    (envelope({"machine_id": "FRZ-77", "machine_type": "freezer"}), "missing_business_fields"),
])
def test_envelope_reasons(spark, value, reason):
    df = spark.createDataFrame([(None, value, "log", 1, 5, T0)], ENVELOPE_SCHEMA)
    assert ingest.validate_envelopes(df).first().reason == reason


def test_text_after_a_value_is_no_json_and_the_last_repeated_key_counts(spark):
    good = b'{"timestamp": "x", "machine_id": "M", "machine_type": "a", "machine_type": "b", "list": [1, {"c": [2]}]}'
    df = messages(spark, [("t", good + tail, "a") for tail in (b"", b" ", b"] tail", b"} tail", b", 1", b"]", b"] [", b"}]")])
    rows = ingest.validate_messages(df).orderBy("seq").collect()
    assert [r.reason for r in rows] == [None, None, *["invalid_json"] * 6]


def test_normalized_envelope_keeps_times_in_utc_and_text(spark):
    df = spark.createDataFrame([(b"FRZ-77", envelope(FREEZER), "log", 2, 17, T0)], ENVELOPE_SCHEMA)
    (row,) = ingest.normalize_envelopes(ingest.validate_envelopes(df)).collect()
    assert (row.source_event_id, row.machine_id, row.room_id, row.temperature_c) == (-3000000000018, "FRZ-77", "B-12", -18.4)
    assert row.event_time == dt.datetime(2026, 3, 9, 5, 15, 30) and row.received_at == dt.datetime(2026, 3, 9, 5, 15, 32)
    assert json.loads(row.payload_json) == FREEZER


def test_envelope_defaults_apply_only_when_absent(spark):
    optional = ["broker_alias", "mqtt_qos", "mqtt_retained"]
    values = [envelope(FREEZER, without=optional), envelope(FREEZER, mqtt_qos=None)]
    df = spark.createDataFrame([(None, v, "log", 0, i, T0) for i, v in enumerate(values)], ENVELOPE_SCHEMA)
    absent, null = ingest.enforce_raw_schema(ingest.normalize_envelopes(ingest.validate_envelopes(df))).orderBy("offset").collect()
    assert (absent.ok, absent.qos, absent.retained) == (True, 0, False)
    assert (null.ok, null.qos, null.reason) == (False, None, "qos")


@pytest.mark.parametrize("partition, offset, expected", [(0, 0, -1000000000001), (0, 9, -1000000000010), (4, 0, -5000000000001)])
def test_source_id_of_a_log_position(spark, partition, offset, expected):
    at = spark.createDataFrame([(partition, offset)], "`partition` int, `offset` bigint")
    assert ingest.assign_source_ids(at).first().source_event_id == expected


@pytest.mark.parametrize("partition, offset", [(-1, 3), (2, -7)])
def test_negative_log_positions_fail(spark, partition, offset):
    at = spark.createDataFrame([(partition, offset)], "`partition` int, `offset` bigint")
    with pytest.raises(Exception, match="(?i)negative|partition|offset"):
        ingest.assign_source_ids(at).collect()


def test_enforce_raw_schema_rounding_and_overflow(spark):
    payloads = [dict(FREEZER, temperature_c=5.2345), dict(FREEZER, temperature_c=12345.6),
                dict(FREEZER, machine_id=None), dict(FREEZER, temperature_c="5.2"),
                dict(FREEZER, rpm=1162.7), dict(FREEZER, timestamp="2026-03-??T05:38:41")]
    df = spark.createDataFrame([(None, envelope(p), "log", 0, i, T0) for i, p in enumerate(payloads)], ENVELOPE_SCHEMA)
    rows = ingest.enforce_raw_schema(ingest.normalize_envelopes(ingest.validate_envelopes(df))).orderBy("offset").collect()
    assert rows[0].ok and rows[0].temperature_c == Decimal("5.235")
    assert not rows[1].ok and rows[1].reason == "temperature_c"
    assert not rows[2].ok and rows[2].reason == "machine_id"
    assert rows[3].ok and rows[3].temperature_c == Decimal("5.200")
    assert rows[4].ok and rows[4].rpm == 1163
    assert not rows[5].ok and rows[5].reason == "event_time"


def test_new_rows_first_arrival_and_idempotent(spark):
    schema = "raw_hash string, source_event_id bigint, received_at timestamp"
    candidates = spark.createDataFrame(
        [("h1", -2, T0 + dt.timedelta(seconds=5)), ("h1", -1, T0), ("h2", -3, T0), ("h3", -4, T0)], schema
    )
    target = spark.createDataFrame([("h3", 9, T0)], schema)
    got = {r.raw_hash: r.source_event_id for r in ingest.new_rows(candidates, target).collect()}
    assert got == {"h1": -1, "h2": -3}
    appended = target.unionByName(ingest.new_rows(candidates, target))
    assert ingest.new_rows(candidates, appended).count() == 0
