"""Load times, counts, archives and records that the load jobs leave behind."""

from __future__ import annotations

import json

import pytest

from thermospark import queries
from thermospark.operators import audit
from thermospark.plans import jobs
from thermospark.session import scratch_dir
from thermospark.sources import files
from thermospark.sources.tables import read_table


def test_appended_rows_carry_their_load_time_and_are_counted(spark):
    schema = "raw_hash string, source_event_id long, received_at timestamp, loaded_at timestamp"
    given = spark.sql(
        "SELECT * FROM VALUES ('a', 3L, timestamp'2026-03-02 10:00:00'), ('a', 2L, timestamp'2026-03-02 10:00:00'), "
        "('b', 1L, timestamp'2026-03-02 09:00:00'), ('c', 4L, timestamp'2026-03-02 11:00:00') AS t(raw_hash, source_event_id, received_at)"
    )
    target = spark.createDataFrame([("b", 9, None, None)], schema)
    done = jobs.append_if_absent(spark, given, target, scratch_dir(spark, "append"))
    rows = done.output.orderBy("raw_hash").collect()
    assert [(r.raw_hash, r.source_event_id) for r in rows] == [("a", 2), ("c", 4)] and all(r.loaded_at for r in rows)
    assert done.counts == {"inserted": 2, "duplicates": 2}
    again = jobs.append_if_absent(spark, given, target.unionByName(done.output), scratch_dir(spark, "append"))
    assert again.counts == {"inserted": 0, "duplicates": 4}


def test_weather_is_archived_once_by_site_and_fetch_date(spark, sf0001):
    responses, root = read_table(spark, sf0001, "weather_responses"), scratch_dir(spark, "weather")
    first = jobs.weather_load(spark, responses, root)
    kept = files.read_weather_records(spark, f"{root}/archive")
    total = kept.count()
    assert total == first.counts["inserted"] + first.counts["duplicates"] > 0
    assert kept.where("payload_hash is null or fetched_at is null or payload is null").count() == 0
    assert all("/site_id=" in path and "/fetched_on=2026-" in path for path in kept.inputFiles())
    assert jobs.weather_load(spark, responses, root).counts["inserted"] == 0
    assert files.read_weather_records(spark, f"{root}/archive").count() == total
    with pytest.raises(FileNotFoundError):
        files.read_weather_records(spark, f"{root}/archive", "*.none")


def test_daily_metrics_save_their_counts_with_samples(spark, sf0001):
    done = jobs.distributed_daily_metrics(spark, read_table(spark, sf0001, "raw_events"), scratch_dir(spark, "metrics"))
    record = json.loads(spark.read.text(done.paths["record"]).first().value)
    assert record["input_rows"] == read_table(spark, sf0001, "raw_events").count() and len(record["samples"]) == 5
    assert queries.run_evidence(spark, sf0001).first().asDict() == {k: record[k] for k in ("input_rows", "eligible_rows", "output_rows", "status")}


def test_listed_rooms_without_readings_count_zero(spark):
    readings = spark.createDataFrame([("A", "OK"), ("A", "TOO_HOT"), ("B", "OK")], "room_id string, temperature_status string")
    rooms = spark.createDataFrame([("A",), ("C",)], "room_id string")
    got = audit.room_contingency(readings, rooms).orderBy("room_id").collect()
    assert [(r.room_id, r.compliant, r.out_of_range) for r in got] == [("A", 1, 1), ("C", 0, 0)]
