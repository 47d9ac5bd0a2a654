"""File sources and sinks: JSON Lines export and re-read, partitioned Parquet, rule CSV, weather archive.

Every writer takes its destination as an argument; nothing here picks a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermospark.functions.json import with_strict_json
from thermospark.functions.pyjson import compact_sorted_hash
from thermospark.session import path_exists, scratch_dir

# The fixed schema of exported payload lines read by the distributed daily job.
PAYLOAD_JSONL_SCHEMA = (
    "timestamp string, site_id string, machine_id string, machine_type string, zone string, room_id string, "
    "batch_id string, temperature_c double, humidity_pct double, state string, alarm_code string"
)

RULES_CSV_SCHEMA = (
    "machine_type string, measurement_context string, threshold_min_c decimal(7,3), threshold_max_c decimal(7,3), "
    "temperature_rule_eligible boolean, expected_interval_seconds int"
)


def numbered_in_order(df: DataFrame, order: list, out: str = "line_number") -> DataFrame:
    """Add a 1-based position in a global order without a single-task window.

    The frame is range-partitioned, sorted and stored once with each row's
    partition and index there. Positions are computed from the stored rows, so
    they hold however often and in how many tasks the result is read; partitions
    are offset by the sizes of the partitions before them (one small row each).
    """
    path = scratch_dir(df.sparkSession, "ordered-rows")
    placed = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    placed.write.parquet(path)
    rows = df.sparkSession.read.schema(placed.schema).parquet(path)
    sizes = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        rows.join(F.broadcast(offsets), "_pid", "inner")
        .withColumn(out, (F.col("_offset") + index + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )


def payload_lines(raw: DataFrame) -> DataFrame:
    """One JSON line per raw event in event order (event_time, then raw_hash), numbered from 1."""
    lines = raw.select("raw_hash", "event_time", F.col("payload_json").alias("line"))
    return numbered_in_order(lines, [F.col("event_time").asc(), F.col("raw_hash").asc()]).select(
        "line_number", "raw_hash", "line"
    )


def export_payload_jsonl(raw: DataFrame, path: str) -> None:
    """Write raw payloads as JSON Lines files in event order to a new ``path``: one sort, one line per event."""
    ordered = raw.orderBy("event_time", "raw_hash")
    ordered.select(F.coalesce("payload_json", F.lit("")).alias("value")).write.mode("errorifexists").text(path)


def read_payload_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read exported lines with the fixed 11-column schema; blank lines are skipped, and a value that does
    not fit its column (a string for a double) is NULL."""
    return spark.read.schema(PAYLOAD_JSONL_SCHEMA).option("mode", "PERMISSIVE").json(path)


def write_partitioned(df: DataFrame, path: str, by: str = "observation_date") -> None:
    """Write Parquet partitioned by ``by`` to a new ``path`` (a job gives each run its own folder, so a
    run's output replaces the previous one for readers without deleting it).

    Rows are clustered by the partition value with a rebalance, so each task writes few files; adaptive
    execution splits a value that holds many rows (a busy day) over several tasks instead of writing it
    from one, and merges small ones.
    """
    df.hint("rebalance", by).write.mode("errorifexists").partitionBy(by).parquet(path)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """The rule CSV with a header; empty limits are NULL."""
    return spark.read.schema(RULES_CSV_SCHEMA).option("header", True).csv(path)


# One archived weather record; ``payload_text`` is the response exactly as it came.
WEATHER_RECORD_SCHEMA = (
    "response_id bigint, source string, source_url string, site_id string, requested_latitude double, requested_longitude double, "
    "fetched_at string, payload_hash string, payload_text string"
)
_ARCHIVE_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_weather_records(records: DataFrame, path: str) -> None:
    """Archive weather records as JSON lines in one folder per site, day and hour of fetching."""
    names = [field.strip().split(" ")[0] for field in WEATHER_RECORD_SCHEMA.split(",")]
    folders = {"fetched_on": F.to_date("fetched_at"), "fetched_hour": F.date_format("fetched_at", "HH")}
    stamped = records.withColumns(folders).withColumn("fetched_at", F.date_format("fetched_at", _ARCHIVE_TIME))
    archive = stamped.select("site_id", *folders, F.to_json(F.struct(*names)).alias("value"))
    archive.hint("rebalance", "site_id", *folders).write.mode("append").partitionBy("site_id", *folders).text(path)


def read_weather_records(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read archived weather records back, as they were before archiving; fails when no file matches.

    ``payload`` holds the parsed response, ``payload_text`` its original text.
    A payload that no longer gives its recorded hash fails the job.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    lines = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True).text(path)
    if not lines.inputFiles():
        raise FileNotFoundError(f"{path}: no file matches {pattern}")
    records = lines.select(F.from_json("value", WEATHER_RECORD_SCHEMA).alias("r")).select("r.*")
    changed = F.raise_error(F.concat(F.lit("archived payload changed: "), F.coalesce("payload_hash", F.lit("no hash")))).cast("string")
    whole = F.when(compact_sorted_hash(F.col("payload_text")).eqNullSafe(F.col("payload_hash")), F.col("payload_text")).otherwise(changed)
    records = records.withColumn("payload_text", whole).withColumn("fetched_at", F.to_timestamp("fetched_at", _ARCHIVE_TIME))
    return with_strict_json(records, F.col("payload_text"), "_payload").withColumn("payload", F.col("_payload"))
