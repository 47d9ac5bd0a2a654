"""Alert episodes against a step-by-step replay in plain Python."""

from __future__ import annotations

import datetime as dt
import random

from thermospark.operators import alerts
from thermospark.operators.monitoring import BRIDGE, CONSUMER, LAG, LAST_EVENT, UP

T0 = dt.datetime(2026, 3, 2, 23, 40, 0)
SAMPLES = "ts timestamp, metric string, labels map<string,string>, value double"
OUTCOMES = "ts timestamp, outcome string"


def _seconds(ts: dt.datetime) -> float:
    return ts.replace(tzinfo=dt.timezone.utc).timestamp()


def _replay(samples, outcomes):
    """Walk the evaluation times one by one and keep each alert's state."""
    rows = [r for r in samples if r[0] is not None and r[3] is not None]
    last = max(_seconds(r[0]) for r in [*samples, *outcomes] if r[0] is not None)
    now = _seconds(T0) - 600
    state, episodes = {}, []
    holds = {"ComponentDown": 60, "PipelineSilent": 60, "ConsumerLagHigh": 120, "KafkaDeliveryErrors": 0, "DeadLettersPresent": 0}
    while now - 15 < last:
        seen = {}
        for ts, metric, labels, value in sorted(rows, key=lambda r: (r[0], r[3])):
            if now - 300 < _seconds(ts) <= now:
                seen[metric, tuple(sorted(labels.items()))] = value
        on = set()
        for (metric, labels), value in seen.items():
            if metric == UP and value == 0 and dict(labels)["job"] in (BRIDGE, CONSUMER):
                on.add(("ComponentDown", labels))
            if metric == LAST_EVENT and now - value > 120 and dict(labels)["component"] == BRIDGE:
                on.add(("PipelineSilent", labels))
            if metric == LAG and value > 100:
                on.add(("ConsumerLagHigh", ()))
        for ts, outcome in outcomes:
            if now - 300 < _seconds(ts) <= now and outcome in ("delivery_error", "dead_letter"):
                on.add(("KafkaDeliveryErrors" if outcome == "delivery_error" else "DeadLettersPresent", ()))
        for key in on | set(state):
            if key in on and key not in state:
                state[key] = [now, None]
            if key in on and state[key][1] is None and now - state[key][0] >= holds[key[0]]:
                state[key][1] = now
            if key not in on:
                episodes.append((key[0], *state.pop(key), now))
        now += 15
    return sorted(map(str, [*episodes, *((key[0], *value, None) for key, value in state.items())]))


def _found(spark, samples, outcomes):
    rows = alerts.evaluate_alerts(spark.createDataFrame(samples, SAMPLES), spark.createDataFrame(outcomes, OUTCOMES)).collect()
    times = [(r.alert, *(None if t is None else _seconds(t) for t in (r.pending_at, r.firing_at, r.ended_at))) for r in rows]
    assert all((r.firing_at is not None) == (r.state == "firing") for r in rows)
    return sorted(map(str, times))


def test_a_component_is_pending_before_it_fires(spark):
    labels = {"job": CONSUMER, "instance": "c:8000"}
    values = [1, 0, 0, 0, 0, 0, 1, 0, 0, 1]  # made-up scrape values every 15 s
    samples = [(T0 + dt.timedelta(seconds=15 * i), UP, labels, float(v)) for i, v in enumerate(values)]
    at = [_seconds(T0) + s for s in (15, 75, 90, 105, 135)]
    assert _found(spark, samples, []) == sorted(map(str, [("ComponentDown", *at[:3]), ("ComponentDown", at[3], None, at[4])]))


def test_all_rules_equal_a_replay_over_samples_with_gaps(spark):
    rnd = random.Random(5)
    series = [(UP, {"job": job}) for job in (BRIDGE, CONSUMER, "other")]
    series += [(LAG, {"partition": str(p)}) for p in range(3)] + [(LAST_EVENT, {"component": c}) for c in (BRIDGE, CONSUMER)]
    samples = []  # made up: values that stay for a while, with missing scrapes, long gaps and repeated times
    for metric, labels in series:
        at, value = rnd.random() * 15, 0.0
        while at < 5400:  # crosses midnight
            ts = T0 + dt.timedelta(seconds=round(at, 3))
            if rnd.random() < 0.2:
                value = {UP: float(rnd.random() < 0.5), LAG: rnd.choice([0.0, 100.0, 101.0, 500.0]), LAST_EVENT: _seconds(ts)}[metric]
            samples += [(ts, metric, labels, value)] * rnd.choice([1, 1, 1, 2])
            at += rnd.choice([15, 15, 15, 15, 30, 15, 15, 420 if rnd.random() < 0.3 else 15])
    samples += [(None, UP, {"job": BRIDGE}, 0.0), (T0, UP, {"job": BRIDGE}, None)]
    kinds = ["dead_letter", "delivery_error", "consumed"]
    outcomes = [(T0 + dt.timedelta(seconds=rnd.choice([rnd.random() * 5400, 15 * rnd.randrange(360)])), rnd.choice(kinds)) for _ in range(24)]
    expected = _replay(samples, outcomes)
    assert len(expected) > 20 and {e.split("'")[1] for e in expected} == {rule.name for rule in alerts.RULES}
    assert _found(spark, samples, outcomes) == expected


def test_no_samples_give_no_alerts(spark):
    assert _found(spark, [], []) == []
