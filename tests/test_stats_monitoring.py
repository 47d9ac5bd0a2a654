"""Fisher's exact test, histogram quantiles, sliding-window counts and the live views."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from thermospark.operators import monitoring, stats

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


@pytest.mark.parametrize(
    "table, p",
    [([[2, 55], [0, 62]], 0.227318), ([[8, 2], [1, 5]], 0.034965035), ([[500, 9500], [560, 9440]], 0.062530576)],
)
def test_fisher_published_values(spark, table, p):
    (a, b), (c, d) = table
    df = spark.createDataFrame([("x", a, b, c, d)], "k string, a long, b long, c long, d long")
    (row,) = stats.fisher_exact(df, ["k"], "a", "b", "c", "d").collect()
    assert math.isclose(row.p_value, p, rel_tol=1e-6)


def test_fisher_room_pair_details(spark):
    contingency = spark.createDataFrame(
        [("CF-008", 55, 2), ("QF-002", 62, 0), ("ZZ-000", 0, 0)], "room_id string, compliant long, out_of_range long"
    )
    rows = {(r.room_a, r.room_b): r for r in stats.room_fisher_tests(contingency).collect()}
    r = rows[("CF-008", "QF-002")]
    assert math.isclose(r.p_value, 0.227318, rel_tol=1e-6) and r.odds_ratio == math.inf
    assert math.isclose(r.rate_diff_points, 100 * 2 / 57) and round(r.rate_diff_points, 2) == 3.51
    assert r.reject is False
    assert rows[("CF-008", "ZZ-000")].p_value == 1.0
    assert set(rows) == {("CF-008", "QF-002"), ("CF-008", "ZZ-000"), ("QF-002", "ZZ-000")}


OUTCOMES = "ts timestamp, component string, outcome string, reason string, `partition` int, `offset` bigint, duration_s double, run_id bigint"


def test_latency_quantile_interpolates_in_bucket(spark):
    rows = [(T0 + dt.timedelta(seconds=i), "kafka_postgres_consumer", "consumed", None, 0, i, 0.6, None) for i in range(60)]
    (row,) = monitoring.latency_quantile(spark.createDataFrame(rows, OUTCOMES)).collect()
    assert row.samples == 60 and math.isclose(row.p95_seconds, 0.7375)


def test_latency_quantile_brute_force(spark):
    import random

    rnd = random.Random(7)
    durations = [rnd.choice([0.003, 0.02, 0.3, 0.6, 3.0, 12.0]) * rnd.random() for _ in range(500)]
    rows = [(T0 + dt.timedelta(seconds=i % 290), "c", "consumed", None, 0, i, d, None) for i, d in enumerate(durations)]
    (row,) = monitoring.latency_quantile(spark.createDataFrame(rows, OUTCOMES)).collect()
    bounds = list(monitoring.config.LATENCY_BUCKETS)
    counts = [sum(1 for d in durations if (i == 0 or d > bounds[i - 1]) and d <= b) for i, b in enumerate(bounds)]
    counts.append(sum(1 for d in durations if d > bounds[-1]))
    rank, cum = 0.95 * len(durations), 0
    for i, n in enumerate(counts):
        if cum + n >= rank:
            expected = bounds[-1] if i == len(bounds) else (0 if i == 0 else bounds[i - 1]) + (
                bounds[i] - (0 if i == 0 else bounds[i - 1])) * (rank - cum) / n
            break
        cum += n
    assert math.isclose(row.p95_seconds, expected, rel_tol=1e-12)


def test_error_increase_trailing_window(spark):
    rows = [
        (T0 + dt.timedelta(seconds=30), "b", "rejected", "invalid_json", None, None, None, None),
        (T0 + dt.timedelta(seconds=60), "b", "rejected", "invalid_json", None, None, None, None),
        (T0 + dt.timedelta(seconds=200), "b", "rejected", "invalid_json", None, None, None, None),
        (T0 + dt.timedelta(seconds=10), "b", "received", None, None, None, None, None),
    ]
    got = {r.window_end: r.errors for r in monitoring.error_increase(spark.createDataFrame(rows, OUTCOMES)).collect()}
    expected = {}
    for k in range(0, 12):
        t = T0 + dt.timedelta(minutes=k)
        n = sum(1 for s in (30, 60, 200) if t - dt.timedelta(seconds=300) < T0 + dt.timedelta(seconds=s) <= t)
        if n:
            expected[t] = n
    assert got == expected


def test_throughput_zero_fills(spark):
    rows = [
        (T0 + dt.timedelta(seconds=5), "mqtt_kafka_bridge", "received", None, None, None, None, None),
        (T0 + dt.timedelta(seconds=185), "mqtt_kafka_bridge", "received", None, None, None, None, None),
    ]
    out = monitoring.throughput(spark.createDataFrame(rows, OUTCOMES)).where("stage = 'received'").orderBy("window_end")
    rates = [(r.window_end, r.rate_per_s) for r in out.collect()]
    assert rates == [(T0, 0.0), (T0 + dt.timedelta(minutes=1), 1 / 60), (T0 + dt.timedelta(minutes=2), 0.0),
                     (T0 + dt.timedelta(minutes=3), 0.0), (T0 + dt.timedelta(minutes=4), 1 / 60)]


def test_consumer_lag(spark):
    records = spark.createDataFrame([(0, 9), (1, 4), (2, 0)], "`partition` int, `offset` bigint")
    outcomes = spark.createDataFrame(
        [(T0, "kafka_postgres_consumer", "consumed", None, 0, 7, 0.1, None),
         (T0, "kafka_postgres_consumer", "consumed", None, 1, 4, 0.1, None)], OUTCOMES)
    got = {r.partition: r.lag for r in monitoring.consumer_lag(records, outcomes).collect()}
    assert got == {0: 2, 1: 0, 2: 1, None: 2}
