"""Exact grouped quantiles against NumPy on made-up values, including a NULL group and a heavy group."""

from __future__ import annotations

import random

import numpy as np

from thermospark.functions.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(11)
    rows = []
    for key, n in [("big", 2000), ("one", 1), ("two", 2), (None, 7), ("ties", 50)]:
        for _ in range(n):
            v = rnd.choice([1.0, 1.0, 2.5]) if key == "ties" else round(rnd.uniform(-5, 30), 3)
            rows.append((key, v))
    rows.append(("big", None))
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    probs = [0.25, 0.5, 0.75, 0.95]
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", probs, ["q1", "q2", "q3", "q95"]).collect()}
    for key in ["big", "one", "two", None, "ties"]:
        values = np.array([v for k, v in rows if k == key and v is not None])
        expected = [float(np.median(values)) if p == 0.5 else float(np.quantile(values, p)) for p in probs]
        assert [got[key].q1, got[key].q2, got[key].q3, got[key].q95] == expected


def test_exact_quantile_over_everything(spark):
    values = [float(x) for x in range(1, 102)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(7)
    (row,) = exact_quantiles(df, [], "v", [0.95], ["p95"]).collect()
    assert row.p95 == float(np.quantile(np.array(values), 0.95))
