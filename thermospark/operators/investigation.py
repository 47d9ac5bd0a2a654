"""The investigation file of each confirmed excursion: what the machine did, which product was at risk, how warm it was outside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermospark.functions.asof import latest_before
from thermospark.operators.excursions import EXCURSION_KEY, excursions


def excursion_investigation(qualified: DataFrame, batches: DataFrame, products: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per confirmed excursion.

    Site and state are those of its first reading, alarm codes those of all its
    readings. The outdoor temperature is the last one known at the site when the
    excursion began. An unknown lot, product or temperature is NULL and drops nothing.
    """
    first = F.struct("event_time", "raw_hash")
    found = excursions(qualified, columns=("site_id", "state"), more={
        "site_id": F.min_by("site_id", first), "start_state": F.min_by("state", first),
        "alarm_codes": F.sort_array(F.collect_set("alarm_code")),
    }).where("is_confirmed")
    known = batches.select("batch_id", "product_code").join(products.select("product_code", "product_family"), "product_code", "left")
    found = found.join(known, "batch_id", "left")
    measured = weather.where(F.col("temperature_c").isNotNull()).select("site_id", "observed_at", "temperature_c", "fetched_at", "payload_hash")
    placed = latest_before(found, measured, "site_id", "excursion_start", "observed_at", F.struct("fetched_at", "payload_hash"), "outside")
    return placed.select(
        *EXCURSION_KEY, "excursion_start", "observed_minutes", "max_deviation_c", "degree_minutes", "site_id", "start_state", "alarm_codes",
        "product_code", "product_family", F.col("outside.temperature_c").alias("outside_c"), F.col("outside.observed_at").alias("outside_observed_at"),
    )
