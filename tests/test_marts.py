"""Daily compliance and excursions against reference SQL and literal cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark
from thermospark import queries
from thermospark.operators import excursions as exc
from thermospark.operators import qualify
from thermospark.operators.excursions import EXCURSIONS_SQL


def test_excursions_match_sql(spark, sf001):
    df = queries.excursions(spark, sf001)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(sf001), EXCURSIONS_SQL, cols), tol=1e-9)


def _fixture_rows():
    # One cold room on one day; made-up readings that exercise every excursion rule.
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [
        ("00:00", "5.0", "A", None), ("00:30", "9.0", "A", None), ("00:50", "11.0", "A", None),
        ("01:20", "8.0", "A", None), ("02:00", "1.0", "A", None), ("07:00", "10.0", "A", None),
        ("12:01", "9.0", "A", None), ("12:31", "9.5", "B", "TEMP_EXCURSION"), ("13:01", None, "A", None),
        ("13:31", "1.5", "B", "DOOR_OPEN"),
    ]
    out = []
    for i, (mmss, temp, batch, alarm) in enumerate(rows):
        m, s = (int(x) for x in mmss.split(":"))
        ts = base + dt.timedelta(minutes=m, seconds=s)
        out.append((f"h{i:02d}", "HVAC_1", "hvac_cold_room", ts, ts + dt.timedelta(seconds=1), "Z", "R1", batch,
                    Decimal(temp) if temp else None, "RUNNING", alarm))
    return out


def _fixture_qualified(spark, sf0001):
    raw = spark.createDataFrame(
        _fixture_rows(),
        "raw_hash string, machine_id string, machine_type string, event_time timestamp, received_at timestamp, "
        "zone string, room_id string, batch_id string, temperature_c decimal(7,3), state string, alarm_code string",
    )
    rules = spark.read.parquet(f"{sf0001}/measurement_rules.parquet")
    return qualify.qualify_readings(qualify.stage_events(raw), rules)


def test_excursion_fixture(spark, sf0001):
    got = {
        (r.excursion_number, r.batch_id): r
        for r in exc.excursions(_fixture_qualified(spark, sf0001)).collect()
    }
    expected = {
        (1, "A"): (2, 0.333333, True, 3.0, 1.833333),
        (2, "A"): (2, 5.0, True, 2.0, 1.5),
        (3, "A"): (1, 0.0, None, 1.0, 0.5),
        (3, "B"): (1, 0.0, True, 1.5, 0.75),
        (4, "B"): (1, 0.0, False, 0.5, 0.25),
    }
    assert set(got) == set(expected)
    for key, (n, minutes, confirmed, dev, dm) in expected.items():
        r = got[key]
        assert r.reading_count == n
        assert abs(r.observed_minutes - minutes) < 1e-6
        assert r.is_confirmed is confirmed
        assert float(r.max_deviation_c) == dev
        assert abs(r.degree_minutes - dm) < 1e-6
