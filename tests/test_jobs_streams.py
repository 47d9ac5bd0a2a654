"""Batch jobs and streams: idempotent loads, gated publication, restart without duplicates."""

from __future__ import annotations

import os

from thermospark import queries
from thermospark.plans import jobs
from thermospark.session import scratch_dir
from thermospark.sources.tables import read_table


def test_journal_load_twice_inserts_nothing(spark, sf0001):
    journal = read_table(spark, sf0001, "capture_journal")
    target = scratch_dir(spark, "journal-twice")
    first = jobs.journal_load(spark, journal, target)
    assert first.counts["inserted"] > 0
    assert spark.read.parquet(target).groupBy("raw_hash").count().where("count > 1").count() == 0
    second = jobs.journal_load(spark, journal, target)
    assert second.counts["inserted"] == 0
    assert spark.read.parquet(target).count() == first.counts["inserted"]


def test_envelope_load_twice_adds_no_rows_or_dead_letters(spark, sf0001):
    records = read_table(spark, sf0001, "envelope_records")
    target = scratch_dir(spark, "envelopes-twice")
    letters = scratch_dir(spark, "letters-twice")
    first = jobs.envelope_load(spark, records, target, letters)
    assert first.counts["inserted"] > 0 and first.counts["dead_letters"] > 0
    assert spark.read.parquet(target).count() == first.counts["inserted"]
    assert spark.read.parquet(letters).count() == first.counts["dead_letters"]
    second = jobs.envelope_load(spark, records, target, letters)
    assert second.counts["inserted"] == 0 and second.counts["dead_letters"] == 0
    assert second.counts["duplicates"] == first.counts["inserted"] + first.counts["duplicates"]
    assert spark.read.parquet(target).count() == first.counts["inserted"]
    assert spark.read.parquet(letters).count() == first.counts["dead_letters"]


def _split_table(spark, root, name, parts, out):
    """Write ``name`` as ``parts`` files ordered by its arrival column, one micro-batch per file."""

    order = {"broker_messages": "seq", "envelope_records": "offset"}[name]
    df = read_table(spark, root, name)
    folder = f"{out}/{name}.parquet"
    df.repartitionByRange(parts, order).write.parquet(folder)
    return out
