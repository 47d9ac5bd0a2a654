"""Legacy sensor payloads and their judgement against product limits.

Legacy sensors publish ``sensor_id, batch_id, timestamp, temperature_c`` (all
required) with optional humidity and battery. Their hash covers the payload
re-serialized with sorted keys, ``", "`` and ``": "`` separators and non-ASCII
escaped, as the standard library's json module writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermospark.functions import json as J
from thermospark.functions.pyjson import sorted_ascii_hash

REQUIRED = ("sensor_id", "batch_id", "timestamp", "temperature_c")


def legacy_payloads(messages: DataFrame, marker: str = "/legacy/") -> DataFrame:
    """Deliveries on legacy topics whose payload is a JSON object, with the missing required fields listed."""
    text = J.lenient_text(F.col("payload"))
    rows = J.with_strict_json(messages.where(F.col("topic").contains(marker)).withColumn("_text", text), F.col("_text"), "_p")
    rows = rows.where(F.coalesce(J.is_object(F.col("_p")), F.lit(False)))
    temp = J.field(F.col("_p"), "temperature_c", "double")
    missing = F.array_compact(
        F.array(
            *[F.when(~J.has_value(F.col("_p"), k), F.lit(k)) for k in REQUIRED[:3]],
            F.when(temp.isNull(), F.lit("temperature_c")),
        )
    )
    return rows.withColumn("missing_fields", missing)


def legacy_sensor_events(payloads: DataFrame) -> DataFrame:
    """One event per complete legacy payload; incomplete ones are left to ``legacy_rejects``."""
    p = F.col("_p")
    ok = payloads.where(F.size("missing_fields") == 0)
    return ok.select(
        "seq",
        J.text_field(p, "sensor_id").alias("sensor_id"),
        J.text_field(p, "batch_id").alias("batch_id"),
        J.parse_utc_timestamp(J.text_field(p, "timestamp")).alias("event_time"),
        J.field(p, "temperature_c", "double").cast("decimal(20,6)").cast("decimal(5,2)").alias("temperature_c"),
        J.field(p, "humidity_pct", "decimal(5,2)").alias("humidity_pct"),
        J.field(p, "battery_pct", "decimal(5,2)").alias("battery_pct"),
        sorted_ascii_hash(F.col("_text")).alias("raw_hash"),
    )


def legacy_rejects(payloads: DataFrame) -> DataFrame:
    """Legacy payloads lacking a required field, with the fields missing."""
    return payloads.where(F.size("missing_fields") > 0).select("seq", "topic", "missing_fields")


def _limits(batches: DataFrame, products: DataFrame) -> DataFrame:
    return batches.select("batch_id", "product_code").join(
        products.select("product_code", "temp_min_c", "temp_max_c"), "product_code", "inner"
    )


def _status(temp, lo, hi) -> F.Column:
    return F.when(temp < lo, F.lit("TOO_COLD")).when(temp > hi, F.lit("TOO_HOT")).otherwise(F.lit("OK"))


def qualify_by_product(events: DataFrame, batches: DataFrame, products: DataFrame) -> DataFrame:
    """Events inner-joined to their batch and product; status against the product's limits as stored."""
    joined = events.join(_limits(batches, products), "batch_id", "inner")
    return joined.select(
        "raw_hash", "sensor_id", "batch_id", "product_code", "temperature_c",
        _status(F.col("temperature_c"), F.col("temp_min_c"), F.col("temp_max_c")).alias("temperature_status"),
    )


def replay_status(lines: DataFrame, batches: DataFrame, products: DataFrame) -> DataFrame:
    """Judge a recorded file of readings, line by line, against the limits of each lot's product.

    Blank lines are skipped. Any other fault fails the job: a line that is no
    JSON object with the four keys, a temperature that is no number, or a lot without limits.
    """
    recorded = J.with_strict_json(lines.where(F.col("line").rlike(r"\S")), F.col("line"), "_r")
    whole = J.is_object(F.col("_r"))
    for key in ("timestamp", "batch_id", "sensor_id", "temperature_c"):
        whole = whole & J.has_key(F.col("_r"), key)
    text = J.text_field(F.col("_r"), "temperature_c")
    number = F.when(text.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"), text.try_cast("double"))
    rows = recorded.select(
        "line_no", F.coalesce(whole, F.lit(False)).alias("_whole"), J.text_field(F.col("_r"), "timestamp").alias("timestamp"),
        J.text_field(F.col("_r"), "batch_id").alias("batch_id"), J.text_field(F.col("_r"), "sensor_id").alias("sensor_id"), number.alias("temperature_c"),
    )
    joined = rows.join(_limits(batches, products), "batch_id", "left")
    low, high, at = F.col("temp_min_c").cast("double"), F.col("temp_max_c").cast("double"), F.concat(F.lit(" in line "), "line_no")
    fault = (
        F.when(~F.col("_whole"), F.concat(F.lit("no reading with the four keys"), at))
        .when(F.col("temperature_c").isNull(), F.concat(F.lit("no numeric temperature"), at))
        .when(low.isNull() | high.isNull(), F.concat(F.lit("no limits for batch "), F.coalesce("batch_id", F.lit("NULL")), at))
    )
    status = F.when(fault.isNotNull(), F.raise_error(fault).cast("string")).otherwise(_status(F.col("temperature_c"), low, high))
    return joined.select("line_no", "timestamp", "batch_id", "sensor_id", "temperature_c", status.alias("temperature_status"))
