"""Outdoor weather: hashed raw records and flat snapshots of current conditions.

The record hash covers the response body re-serialized with keys sorted at
every level, no spaces and unescaped UTF-8, so identical bodies fetched at
different times or for different sites share it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermospark.functions import json as J
from thermospark.functions.pyjson import compact_sorted_hash

SOURCE_NAME = "Open-Meteo Forecast API"


def weather_records(responses: DataFrame) -> DataFrame:
    """Successful responses (HTTP 200 with a JSON object body) wrapped as records with a payload hash."""
    parsed = J.with_strict_json(responses.where(F.col("http_status") == 200), F.col("body"), "_payload")
    ok = parsed.where(F.coalesce(J.is_object(F.col("_payload")), F.lit(False)))
    return ok.select(
        "response_id",
        F.lit(SOURCE_NAME).alias("source"),
        "source_url",
        "site_id",
        F.col("latitude").alias("requested_latitude"),
        F.col("longitude").alias("requested_longitude"),
        "fetched_at",
        compact_sorted_hash(F.col("body")).alias("payload_hash"),
        F.col("body").alias("payload_text"),
        "_payload",
    )


def weather_snapshots(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row of current conditions per record; missing or null fields are NULL. ``keep`` names more columns of the records to return."""
    records = J.evaluate_once(records, _current=J.field(F.col("_payload"), "current"))
    current = F.col("_current")
    record_json = F.to_json(
        F.struct(
            F.col("source"),
            F.col("source_url"),
            F.col("site_id"),
            F.struct(F.col("requested_latitude").alias("latitude"), F.col("requested_longitude").alias("longitude"))
            .alias("requested_location"),
            F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("fetched_at"),
            F.col("payload_hash"),
            F.col("_payload").alias("payload"),
        )
    )
    return records.select(
        "response_id",
        "payload_hash",
        F.col("source").alias("source_name"),
        "source_url",
        "site_id",
        F.col("requested_latitude").cast("decimal(9,6)").alias("requested_latitude"),
        F.col("requested_longitude").cast("decimal(9,6)").alias("requested_longitude"),
        "fetched_at",
        J.parse_utc_timestamp(J.text_field(current, "time")).alias("observed_at"),
        J.field(current, "temperature_2m", "decimal(6,3)").alias("temperature_c"),
        J.field(current, "relative_humidity_2m", "decimal(6,3)").alias("relative_humidity_pct"),
        F.round(J.field(current, "weather_code", "decimal(38,6)"), 0).try_cast("int").alias("weather_code"),
        J.field(current, "wind_speed_10m", "decimal(7,3)").alias("wind_speed_kmh"),
        record_json.alias("payload_json"),
        *keep,
    )


def first_snapshot_per_hash(snapshots: DataFrame) -> DataFrame:
    """One snapshot per payload hash: the earliest fetch wins (ties: lowest response id)."""
    from thermospark.operators.ingest import first_per_key

    return first_per_key(snapshots, "payload_hash", F.struct("fetched_at", "response_id"))


def weather_load_status(records: DataFrame, loaded: DataFrame) -> DataFrame:
    """The newest record (latest fetch, ties: highest response id) and whether its hash is loaded."""
    newest = records.agg(
        F.max_by(F.struct("response_id", "fetched_at", "payload_hash"), F.struct("fetched_at", "response_id")).alias("r")
    ).select("r.*")
    hashes = loaded.select("payload_hash").distinct().withColumn("loaded", F.lit(True))
    return newest.join(hashes, "payload_hash", "left").select(
        "response_id", "fetched_at", "payload_hash", F.coalesce(F.col("loaded"), F.lit(False)).alias("loaded")
    )
