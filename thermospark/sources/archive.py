"""The archive of broker deliveries: every message byte for byte, as JSON Lines in one folder per hour of receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermospark.session import path_exists

HOUR_FOLDERS = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}
_ARCHIVED = (
    "seq bigint, topic string, payload string, qos smallint, retained boolean, broker string, received_at string, "
    "year string, month string, day string, hour string"
)
_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived deliveries as they arrived, with the folder columns year, month, day and hour."""
    lines = spark.read.schema(_ARCHIVED).option("basePath", path).json(path)
    return lines.withColumn("payload", F.unbase64("payload")).withColumn("received_at", F.to_timestamp("received_at", _TIME))


def archive_messages(messages: DataFrame, path: str) -> None:
    """Add deliveries to the archive; those that it holds already, by ``seq`` and hour, are left out.

    Only the hours of the given deliveries are read to find them. The payload
    is kept as Base64, so invalid UTF-8, white space and key order survive.
    """
    spark = messages.sparkSession
    rows = messages.select("seq", "topic", "payload", "qos", "retained", "broker", "received_at")
    rows = rows.select("*", *(F.date_format("received_at", form).alias(name) for name, form in HOUR_FOLDERS.items()))
    if path_exists(spark, path):
        hours = rows.select(*HOUR_FOLDERS).distinct()
        known = read_archive(spark, path).join(hours, list(HOUR_FOLDERS), "left_semi").select("seq", *HOUR_FOLDERS)
        rows = rows.join(known, ["seq", *HOUR_FOLDERS], "left_anti")
    lines = rows.withColumn("payload", F.translate(F.base64("payload"), "\r\n", "")).withColumn("received_at", F.date_format("received_at", _TIME))
    lines.hint("rebalance", *HOUR_FOLDERS).write.mode("append").partitionBy(*HOUR_FOLDERS).json(path)
