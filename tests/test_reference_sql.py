"""Each query with reference SQL matches it on the sf0.01 tables (DuckDB over the same Parquet)."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark
from thermospark import queries
from thermospark.operators import audit, checks, dashboards, excursions, ingest, monitoring, qualify, scorecards

REFERENCE_SQL = {
    "stage_events": qualify.STAGE_EVENTS_SQL,
    "qualify_readings": qualify.QUALIFY_READINGS_SQL,
    "reading_facts": qualify.READING_FACTS_SQL,
    "reading_neighbours": excursions.READING_NEIGHBOURS_SQL,
    "number_excursions": excursions.NUMBER_EXCURSIONS_SQL,
    "represented_duration": excursions.REPRESENTED_DURATION_SQL,
    "excursions": excursions.EXCURSIONS_SQL,
    "latest_by_room": dashboards.LATEST_BY_ROOM_SQL,
    "room_range_status": dashboards.ROOM_RANGE_STATUS_SQL,
    "room_mosaic": dashboards.ROOM_MOSAIC_SQL,
    "threshold_series": dashboards.THRESHOLD_SERIES_SQL,
    "out_of_range_readings": dashboards.OUT_OF_RANGE_READINGS_SQL,
    "latest_signals": dashboards.LATEST_SIGNALS_SQL,
    "room_series": dashboards.ROOM_SERIES_SQL,
    "hourly_counts": audit.HOURLY_COUNTS_SQL,
    "stale_runs": audit.STALE_RUNS_SQL,
    "room_contingency": audit.ROOM_CONTINGENCY_SQL,
    "check_not_null": checks.CHECK_NOT_NULL_SQL,
    "check_unique": checks.CHECK_UNIQUE_SQL,
    "check_accepted_values": checks.CHECK_ACCEPTED_VALUES_SQL,
    "check_relationship": checks.CHECK_RELATIONSHIP_SQL,
    "check_expression": checks.CHECK_EXPRESSION_SQL,
    "source_freshness": checks.SOURCE_FRESHNESS_SQL,
    "pipeline_counters": monitoring.PIPELINE_COUNTERS_SQL,
    "consumer_lag": monitoring.CONSUMER_LAG_SQL,
    "capture_run_summary": monitoring.CAPTURE_RUN_SUMMARY_SQL,
    "component_freshness": monitoring.COMPONENT_FRESHNESS_SQL,
    "filter_topics": ingest.FILTER_TOPICS_SQL,
    "assign_source_ids": ingest.ASSIGN_SOURCE_IDS_SQL,
    "batch_temperature_record": scorecards.BATCH_TEMPERATURE_RECORD_SQL,
    "zone_scorecard": scorecards.ZONE_SCORECARD_SQL,
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(sf001), REFERENCE_SQL[name], cols))


@pytest.mark.parametrize("name", ["excursions", "room_contingency", "consumer_lag"])
def test_query_matches_reference_sql_on_odd_tables(spark, data_dir, name):
    root = f"{data_dir}/odd"
    df = getattr(queries, name)(spark, root)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(root), REFERENCE_SQL[name], cols))
