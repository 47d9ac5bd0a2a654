"""Readers for landed broker messages and the envelope log.

Messages land as Parquet files in the broker-delivery shape; the envelope log is
read from Kafka when connection options are given, else from files of the same
column shape. Both work as batch or as streaming sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermospark.sources.tables import read_stream, read_table

ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def read_messages(spark: SparkSession, root: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker deliveries (seq, topic, payload bytes, qos, retain flag, broker, receive time) from landed files."""
    if streaming:
        return read_stream(spark, root, "broker_messages", max_files_per_trigger)
    return read_table(spark, root, "broker_messages")


def read_envelopes(
    spark: SparkSession,
    root: str | None = None,
    kafka_options: dict | None = None,
    topic: str | None = None,
    streaming: bool = True,
) -> DataFrame:
    """The envelope log from the earliest offset, with partition and offset.

    With ``kafka_options`` (bootstrap servers and the like) this reads Kafka;
    otherwise it reads the ``envelope_records`` files under ``root``.
    """
    if kafka_options:
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("subscribe", topic).option("startingOffsets", "earliest")
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        return reader.load().select(*[F.col(c) for c in ENVELOPE_COLUMNS])
    if streaming:
        return read_stream(spark, root, "envelope_records")
    return read_table(spark, root, "envelope_records")
