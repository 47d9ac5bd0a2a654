"""Lots in readings and in the batch table, on a few literal rows."""

from __future__ import annotations

from thermospark.operators import scorecards


def _readings(spark):
    rows = [
        (True, "A", "1.0", "s2", "2026-01-05 08:00:00"),
        (True, "A", "5.0", "s1", "2026-01-05 09:00:00"),
        (True, "A", "5.0", "s1", "2026-01-05 10:00:00"),
        (True, "X", "5.0", None, "2026-01-05 08:00:00"),
        (True, "A", None, "s3", "2026-01-05 11:00:00"),
        (False, "Y", "5.0", "s1", "2026-01-05 08:00:00"),
        (None, "A", "9.0", "s1", "2026-01-05 08:00:00"),
        (True, None, "9.0", "s1", "2026-01-05 08:00:00"),
    ]
    text = spark.createDataFrame(rows, "a boolean, b string, c string, d string, e string")
    return text.selectExpr(
        "a temperature_rule_eligible", "b batch_id", "cast(c as decimal(7,3)) temperature_c", "d site_id",
        "cast(e as timestamp) event_time",
    )


def test_lots_are_judged_by_their_own_product(spark):
    batches = spark.createDataFrame(
        [("A", "p", "stored"), ("B", "p", "stored"), ("C", "unknown", "stored")], "batch_id string, product_code string, status string"
    )
    products = spark.sql("select 'p' product_code, cast(2 as decimal(5,2)) temp_min_c, cast(8 as decimal(5,2)) temp_max_c")
    found = {r["batch_id"]: r for r in scorecards.batch_temperature_record(_readings(spark), batches, products).collect()}
    a, b, c = found["A"], found["B"], found["C"]
    assert (a["readings"], a["too_cold"], a["too_hot"], str(a["compliance_pct"]), a["site_ids"]) == (3, 1, 0, "66.67", ["s1", "s2"])
    assert (b["readings"], b["too_cold"], b["compliance_pct"], b["site_ids"]) == (0, 0, None, [])
    assert (c["readings"], c["too_cold"], c["too_hot"], c["compliance_pct"]) == (0, None, None, None)


def test_lots_missing_from_the_batch_table_are_reported(spark):
    batches = spark.createDataFrame([("A",)], "batch_id string")
    found = scorecards.unlisted_lots(_readings(spark), batches).collect()
    assert [(r["batch_id"], r["readings"]) for r in found] == [("X", 1)]
