"""Small tables with results worked out by hand. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from thermospark.operators import audit, legacy, monitoring, weather
from thermospark.sources.tables import schema

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _table(spark, name, rows):
    """Rows of a known table; columns that a row does not name are NULL."""
    columns = schema(name)
    return spark.createDataFrame([tuple(row.get(c) for c in columns.names) for row in rows], columns)


def _journal(spark, payloads):
    """One journal row per payload, a minute apart, with ids from 1."""
    rows = []
    for i, payload in enumerate(payloads, 1):
        text = None if payload is None else json.dumps(payload)
        rows.append({"id": i, "received_at_utc": T0 + dt.timedelta(minutes=i), "broker": f"b{i}", "raw_hash": f"h{i}", "payload_json": text})
    return _table(spark, "capture_journal", rows)


def _rules(spark):
    kinds = [("hvac_cold_room", "storage", True), ("press", "process", False)]
    return _table(spark, "measurement_rules", [{"machine_type": t, "measurement_context": c, "temperature_rule_eligible": e} for t, c, e in kinds])


def _reading(machine, kind, temperature, seconds=0.0):
    return {"machine_id": machine, "machine_type": kind, "temperature_c": temperature, "timestamp": (T0 + dt.timedelta(seconds=seconds)).isoformat() + "Z"}


def test_rules_are_compared_with_missing_temperatures_out_of_range(spark):
    cold = "hvac_cold_room"
    flat = audit.flatten_journal(_journal(spark, [
        _reading("A", cold, 2.0), _reading("A", cold, 8.01), _reading("A", cold, None), _reading("P", "press", 60.0), _reading("X", None, 5.0), None,
    ]))
    found = {r.rule: (r.denominator, r.out_of_range, r.out_of_range_pct) for r in audit.rule_comparison(flat, _rules(spark)).collect()}
    assert found == {"blanket": (5, 3, Decimal("60.00")), "eligible_only": (3, 2, Decimal("66.67"))}


def test_machines_are_summed_up_with_medians_and_missing_keys(spark):
    cold = "hvac_cold_room"
    flat = audit.flatten_journal(_journal(spark, [
        _reading("A", cold, 4.0), _reading("A", cold, 1.0), _reading("A", cold, 7.0), _reading("A", cold, 5.0), _reading("A", cold, None),
        _reading(None, "unknown", None), None,
    ]))
    found = {r.event_machine_id: tuple(r)[1:] for r in audit.machine_summary(flat, _rules(spark)).collect()}
    at = [T0 + dt.timedelta(minutes=i) for i in range(8)]
    assert found == {"A": (cold, "storage", 5, 1.0, 4.5, 7.0, at[1], at[5]), None: ("unknown", None, 1, None, None, None, at[6], at[6])}


def test_gaps_follow_event_time_and_not_arrival(spark):
    flat = audit.flatten_journal(_journal(spark, [
        _reading("A", "press", 1.0, 100), _reading("A", "press", 1.0, 0), _reading("A", "press", 1.0, 30.5), _reading("A", "press", 1.0, 30.5),
        _reading("B", "press", 1.0, 7), {"machine_id": "A"}, _reading(None, "press", 1.0),
    ]))
    gaps = audit.reading_gaps(flat)
    assert {r.id: r.gap_seconds for r in gaps.collect()} == {2: None, 3: 30.5, 4: 0.0, 1: 69.5, 5: None}
    assert {tuple(r) for r in audit.gap_summary(gaps).collect()} == {("A", 4, 30.5, 69.5), ("B", 1, None, None)}


def test_events_are_judged_by_their_product(spark):
    events = spark.createDataFrame(
        [("h1", "s", "L1", 4.8), ("h2", "s", "L1", 9.4), ("h3", "s", "L1", 2.0), ("h4", "s", "L1", 1.9), ("h5", "s", "NONE", 5.0)],
        "raw_hash string, sensor_id string, batch_id string, temperature_c double",
    )
    batches = _table(spark, "batches", [{"batch_id": "L1", "product_code": "P"}])
    products = _table(spark, "products", [{"product_code": "P", "temp_min_c": Decimal(2), "temp_max_c": Decimal(8)}])
    found = {r.raw_hash: r.temperature_status for r in legacy.qualify_by_product(events, batches, products).collect()}
    assert found == {"h1": "OK", "h2": "TOO_HOT", "h3": "OK", "h4": "TOO_COLD"}


def test_the_newest_weather_record_tells_whether_it_is_loaded(spark):
    records = spark.createDataFrame([(1, T0, "a"), (3, T0, "c"), (2, T0, "b"), (9, T0 - dt.timedelta(hours=1), "d")], "response_id long, fetched_at timestamp, payload_hash string")
    for hashes, loaded in ((["a", "c", "c"], True), (["a", "b"], False)):
        known = spark.createDataFrame([(h,) for h in hashes], "payload_hash string")
        assert [tuple(r) for r in weather.weather_load_status(records, known).collect()] == [(3, T0, "c", loaded)]


def test_health_needs_all_targets_up_and_a_known_lag(spark):
    jobs = ("mqtt_kafka_bridge", "kafka_postgres_consumer", "mqtt_raw_listener")
    up = [(T0, monitoring.UP, {"job": j, "instance": j}, 0.0) for j in jobs]
    up += [(T0 + dt.timedelta(seconds=15), monitoring.UP, {"job": j, "instance": j}, 1.0) for j in jobs]
    lags = [(T0, monitoring.LAG, {"partition": "0"}, 500.0), (T0 + dt.timedelta(seconds=15), monitoring.LAG, {"partition": "0"}, 7.0), (T0, monitoring.LAG, {"partition": "1"}, 99.0)]
    down = [(T0 + dt.timedelta(seconds=30), monitoring.UP, {"job": jobs[0], "instance": jobs[0]}, 0.0)]
    cases = [(up + lags, (3, 3, 99.0, True)), (up, (3, 3, None, False)), (up + lags + down, (2, 3, 99.0, False))]
    for samples, expected in cases:
        assert tuple(monitoring.platform_health(_table(spark, "metric_samples", [dict(zip(schema("metric_samples").names, s)) for s in samples])).first()) == expected
