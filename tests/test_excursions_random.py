"""Excursions over made-up readings that cross midnight, skip days and tie on time, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from thermospark.operators import excursions as exc
from thermospark.operators import qualify

RAW = ("raw_hash string, machine_id string, machine_type string, event_time timestamp, received_at timestamp, "
       "zone string, room_id string, batch_id string, temperature_c decimal(7,3), state string, alarm_code string")


def _readings(seed=5):
    rnd = random.Random(seed)
    rows = []
    for m, count in [("HOT", 1500), ("M2", 200), ("M3", 40)]:
        t = dt.datetime(2026, 3, 2, 23, 50)
        for i in range(count):
            t += dt.timedelta(seconds=rnd.choice([0, 10, 30, 200, 300, 301, 900, 3 * 86400]))
            temp = rnd.choice([None, "1.5", "2.000", "5.0", "8.000", "8.5", "12.0"])
            rows.append((f"{m}-{i:05d}", m, "hvac_cold_room", t, t, "Z", "R", rnd.choice(["A", "B", None]),
                         Decimal(temp) if temp else None, "RUNNING", rnd.choice([None, "TEMP_EXCURSION", "DOOR"])))
    return rows


def _python_excursions(rows, max_gap=300, interval=30):
    out = {}
    by_machine = {}
    for r in rows:
        by_machine.setdefault(r[1], []).append(r)
    for machine, items in by_machine.items():
        items.sort(key=lambda r: (r[3], r[0]))
        number, prev = 0, None
        for i, r in enumerate(items):
            temp = r[8]
            is_out = temp is not None and (temp < 2 or temp > 8)
            nxt = items[i + 1][3] if i + 1 < len(items) else None
            minutes = min((nxt - r[3]).total_seconds(), interval) / 60 if nxt else interval / 60
            if is_out:
                if prev is None or not prev[0] or (r[3] - prev[1]).total_seconds() > max_gap:
                    number += 1
                dev = float(2 - temp if temp < 2 else temp - 8)
                key = (machine, r[5], r[6], r[7], number)
                e = out.setdefault(key, {"times": [], "n": 0, "alarm": None, "dev": 0.0, "dm": 0.0})
                e["times"].append(r[3])
                e["n"] += 1
                hit = None if r[10] is None else r[10] == "TEMP_EXCURSION"
                if hit is not None:
                    e["alarm"] = hit if e["alarm"] is None else (e["alarm"] or hit)
                e["dev"] = max(e["dev"], dev)
                e["dm"] += dev * minutes
            prev = (is_out, r[3])
    return {
        k: (min(v["times"]), max(v["times"]), v["n"], True if v["n"] >= 2 else v["alarm"], v["dev"], round(v["dm"], 9))
        for k, v in out.items()
    }


def test_bucketed_excursions_match_python(spark, sf0001):
    rows = _readings()
    raw = spark.createDataFrame(rows, RAW).repartition(7)
    rules = spark.read.parquet(f"{sf0001}/measurement_rules.parquet")
    result = exc.excursions(qualify.qualify_readings(qualify.stage_events(raw), rules))
    got = {
        (r.machine_id, r.zone, r.room_id, r.batch_id, r.excursion_number): (
            r.excursion_start, r.excursion_end, r.reading_count,
            r.is_confirmed if r.is_confirmed is not None else None, float(r.max_deviation_c), round(r.degree_minutes, 9))
        for r in result.collect()
    }
    expected = _python_excursions(rows)
    # Confirmation is three-valued: NULL alarms are ignored, and only a single reading without any alarm
    # code stays NULL.
    for key, value in expected.items():
        start, end, n, confirmed, dev, dm = value
        g = got[key]
        assert g[:4] == (start, end, n, confirmed) and abs(g[4] - dev) < 1e-9 and abs(g[5] - dm) < 1e-6, key
    assert set(got) == set(expected)
    days = {r[3].date() for r in rows}
    assert len(days) > 3
