"""Materialize a set of models: cleaned models as views, analytical models as tables.

Models are named DataFrames. Views are registered in the session (cheap,
recomputed on use); tables are written under ``root`` and re-registered as
views over the written files, so later models and readers use the stored result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from thermospark.operators import excursions as exc
from thermospark.operators import marts, qualify
from thermospark.session import new_run_folder


def materialize(spark: SparkSession, views: Mapping[str, DataFrame], tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Register ``views`` and rebuild ``tables`` in a new run folder under ``root``; returns the table paths.

    Each rebuild is a new folder, so a reader of an earlier build is never cut off.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    run = new_run_folder(root)
    paths = {}
    for name, df in tables.items():
        path = f"{run}/{name}"
        df.write.mode("errorifexists").parquet(path)
        spark.read.parquet(path).createOrReplaceTempView(name)
        paths[name] = path
    return paths


def daily_models(raw: DataFrame, rules: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The daily model graph: staged and qualified readings as views, the four marts as tables."""
    staged = qualify.stage_events(raw)
    qualified = qualify.qualify_readings(staged, rules)
    excursion_rows = exc.excursions(qualified)
    views = {"stg_sensor_events": staged, "int_temperature_status": qualified}
    tables = {
        "reading_facts": qualify.reading_facts(qualified),
        "daily_quality": marts.daily_quality(qualified),
        "excursions": excursion_rows,
        "batch_traceability": marts.batch_traceability(excursion_rows),
    }
    return views, tables
