"""Archives give back what they were given; replays and checks report what they should. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from thermospark import queries
from thermospark.functions.asof import latest_before
from thermospark.operators import audit, legacy, weather
from thermospark.session import scratch_dir
from thermospark.sources import archive, files
from thermospark.sources.tables import read_table

NOON = dt.datetime(2026, 3, 2, 12, 0, 0, 1)


def test_archived_messages_come_back_byte_for_byte_and_once(spark):
    payloads = [b'{"a":  1e1,\n"b": 5.0}', b"\xff\xfe\x00", b"", "é\r\n".encode(), b"x" * 200]
    rows = [(i, f"t/é {i}", p, 1, False, "b", NOON + dt.timedelta(minutes=25 * i, microseconds=i)) for i, p in enumerate(payloads)]
    rows.append((9, *rows[0][1:]))  # delivered twice
    messages = spark.createDataFrame(rows, "seq long, topic string, payload binary, qos smallint, retained boolean, broker string, received_at timestamp")
    path = scratch_dir(spark, "archive")
    archive.archive_messages(messages.where("seq < 3"), path)
    for _ in range(2):
        archive.archive_messages(messages, path)
    back = archive.read_archive(spark, path)
    assert sorted(tuple(r) for r in back.select(*messages.columns).collect()) == sorted(tuple(r) for r in messages.collect())
    assert {(r.year, r.hour) for r in back.collect()} == {("2026", "12"), ("2026", "13")}


def test_weather_archive_keeps_payload_texts_and_notices_changes(spark):
    body = '{"current": {"temperature_2m": 5.0, "time": "2026-03-02T12:00"}, "b": 1e1}'
    rows = [(i, "s1", 1.5, 2.5, "u", NOON, 200, body) for i in range(2)]
    responses = spark.createDataFrame(rows, "response_id long, site_id string, latitude double, longitude double, source_url string, fetched_at timestamp, http_status int, body string")
    records, path = weather.weather_records(responses), scratch_dir(spark, "weather")
    files.write_weather_records(records, path)
    names = [c for c in records.columns if c != "_payload"]
    assert sorted(map(tuple, files.read_weather_records(spark, path).select(names).collect())) == sorted(map(tuple, records.select(names).collect()))
    with pytest.raises(FileNotFoundError):
        files.read_weather_records(spark, path, pattern="*.csv")
    changed = scratch_dir(spark, "weather")
    files.write_weather_records(records.withColumn("payload_text", F.replace("payload_text", F.lit("5.0"), F.lit("6.0"))), changed)
    with pytest.raises(Exception, match="archived payload changed"):
        files.read_weather_records(spark, changed).collect()


def test_latest_before_equals_looking_through_all_rows(spark):
    import random

    rng = random.Random(3)
    moment = lambda: NOON + dt.timedelta(days=rng.choice([0, 1, 2, 30]), hours=rng.randrange(6))
    left = [(i, rng.choice(["a", "b", "c", None]), moment()) for i in range(120)] + [(200, "a", None), (0, "a", NOON)]
    right = [(rng.choice(["a", "b", None]), moment(), i) for i in range(40)] + [("a", None, 99)]
    joined = latest_before(spark.createDataFrame(left, "id long, k string, t timestamp"), spark.createDataFrame(right, "k string, seen timestamp, v long"),
                           "k", "t", "seen", F.col("v"), "found")
    expected = []
    for i, key, t in left:
        before = [(seen, v) for k, seen, v in right if key and t and k == key and seen and seen <= t]
        expected.append((i, key, t, max(before)[1] if before else None))
    order = lambda r: tuple(str(x) for x in r)
    assert sorted(((r.id, r.k, r.t, r.found and r.found.v) for r in joined.collect()), key=order) == sorted(expected, key=order)


def test_investigations_are_the_confirmed_excursions(spark, sf001):
    shared = ["machine_id", "excursion_number", "batch_id", "excursion_start", "degree_minutes"]
    confirmed = queries.excursions(spark, sf001).where("is_confirmed").select("machine_id", "excursion_number", "batch_id", "excursion_start").collect()
    found = queries.excursion_investigation(spark, sf001).collect()
    assert sorted(str([r[c] for c in shared[:4]]) for r in found) == sorted(str(list(r)) for r in confirmed)
    readings = defaultdict(list)
    for r in queries.staged(spark, sf001).collect():
        readings[r.machine_id].append(r)
    families = {r.product_code: r.product_family for r in read_table(spark, sf001, "products").collect()}
    lots = {r.batch_id: r.product_code for r in read_table(spark, sf001, "batches").collect()}
    for r in found:
        first = min((x for x in readings[r.machine_id] if x.event_time == r.excursion_start), key=lambda x: x.raw_hash)
        assert (r.site_id, r.start_state) == (first.site_id, first.state)
        assert r.product_code == lots.get(r.batch_id) and r.product_family == families.get(r.product_code)


def test_field_profile_equals_plain_json(spark):
    texts = ['{"a": 1, "n": {"x": null, "y": [1]}, "e": {}}', '{"a": "1", "n": {"x": true, "z": {"w": 2.5}}}', '{"a": null, "n.x": 3}', None, '{"A": -2}']
    rows = [(i, NOON + dt.timedelta(hours=i), t) for i, t in enumerate(texts)]
    got = {r.field: r for r in audit.payload_field_profile(spark.createDataFrame(rows, "id long, received_at_utc timestamp, payload_json string")).collect()}

    def fields(value, path=""):
        for key, inner in value.items():
            yield from fields(inner, f"{path}{key}.") if isinstance(inner, dict) else [(path + key, inner)]

    found = defaultdict(list)
    for i, _, text in rows:
        for field, value in fields(json.loads(text or "{}")):
            found[field].append((i, value))
    names = {bool: "boolean", str: "string", int: "number", float: "number", list: "array"}
    assert set(got) == set(found)
    for field, values in found.items():
        r, there = got[field], [v for _, v in values if v is not None]
        numbers = [v for v in there if type(v) in (int, float)]
        assert (r.rows_present, r.rows_null) == (len(values), len(values) - len(there))
        assert float(r.missing_pct) == 25.0 * (4 - len(there)) and r.json_types == sorted({names[type(v)] for v in there})
        assert (r.min_number, r.max_number) == ((min(numbers), max(numbers)) if numbers else (None, None))
        assert (r.first_received, r.last_received) == (rows[values[0][0]][1], rows[values[-1][0]][1])


def test_profile_counts_all_payload_keys(spark, sf0001):
    journal = read_table(spark, sf0001, "capture_journal").collect()
    profile = queries.dataset_profile(spark, sf0001).first()
    objects = [json.loads(r.payload_json) if r.payload_json else {} for r in journal]
    assert profile.row_count == len(journal) and profile.column_count == 11 + len({k for o in objects for k in o if not isinstance(o[k], dict)} | {
        f"{k}.{inner}" for o in objects for k in o if isinstance(o[k], dict) for inner in o[k]})


@pytest.mark.parametrize("line, fault", [
    ("", None), ('{"temperature_c": " 8 ", "sensor_id": "s", "timestamp": "t", "batch_id": "L"}', None), ("[1]", "four keys"), ('{"batch_id": "L"}', "four keys"),
    ('{"temperature_c": "NaN", "sensor_id": "s", "timestamp": "t", "batch_id": "L"}', "numeric"), ('{"temperature_c": 9, "sensor_id": "s", "timestamp": "t", "batch_id": "l"}', "no limits")])
def test_replay_judges_lines_or_fails(spark, line, fault):
    lines = spark.createDataFrame([(1, '{"temperature_c": 9.4, "sensor_id": "s", "timestamp": "t", "batch_id": "L"}'), (2, line)], "line_no long, line string")
    batches = spark.createDataFrame([("L", "P")], "batch_id string, product_code string")
    products = spark.sql("SELECT 'P' AS product_code, 2.00BD AS temp_min_c, 8.00BD AS temp_max_c")
    judged = legacy.replay_status(lines, batches, products)
    if fault:
        with pytest.raises(Exception, match=fault):
            judged.collect()
    else:
        assert [r.temperature_status for r in judged.orderBy("line_no").collect()] == ["TOO_HOT", "OK"][: 2 if line else 1]
