"""Whole exports, restartable streams, pinned inputs and pruned shuffles."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from thermospark import queries
from thermospark.operators import excursions, stats
from thermospark.plans import jobs
from thermospark.session import scratch_dir
from thermospark.sources import files
from thermospark.sources.tables import read_table


def test_every_payload_is_exported_once_on_the_large_table(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "sf0.1"), "raw_events")
    raw = raw.crossJoin(spark.range(10)).withColumn("raw_hash", F.concat("raw_hash", F.lit("-"), "id")).drop("id")
    path, rows = scratch_dir(spark, "export"), raw.count()
    files.export_payload_jsonl(raw, path)
    assert files.read_payload_jsonl(spark, path).select("machine_id", "temperature_c").count() == rows
    numbers = files.payload_lines(raw).agg(F.countDistinct("line_number"), F.min("line_number"), F.max("line_number"), F.countDistinct("raw_hash"))
    assert tuple(numbers.first()) == (rows, 1, rows, rows)


def test_a_build_uses_only_the_rows_it_is_given(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_events").where("machine_id = 'HVAC_CR_0001'")
    result = jobs.daily_build(spark, raw, read_table(spark, sf0001, "measurement_rules"), scratch_dir(spark, "build"))
    assert result.counts["reading_facts"] == raw.count() > 0


def test_a_build_ignores_rows_added_later_and_copies_none(spark, sf0001):
    table, rules = scratch_dir(spark, "growing"), read_table(spark, sf0001, "measurement_rules")
    rows = read_table(spark, sf0001, "raw_events")
    rows.write.parquet(table)
    raw = spark.read.parquet(table)
    before = sorted(raw.inputFiles())
    rows.withColumn("raw_hash", F.concat("raw_hash", F.lit("-later"))).write.mode("append").parquet(table)
    result = jobs.daily_build(spark, raw, rules, scratch_dir(spark, "build"))
    assert result.counts["reading_facts"] == rows.count()
    manifest = spark.read.parquet(f"{result.paths['run']}/input/raw_events")
    assert manifest.columns == ["file"] and sorted(r.file for r in manifest.collect()) == before
    made = spark.createDataFrame([(1,)], "n int")
    assert jobs.pinned(made, scratch_dir(spark, "made")).collect() == made.collect()


def test_excursions_do_not_shuffle_payloads(spark, sf0001):
    needed = queries.qualified(spark, sf0001).select(*excursions.EXCURSION_INPUT)
    assert "payload_json" not in excursions.reading_neighbours(needed).columns


@pytest.mark.parametrize("table", [(6, 4, 94, 99906), (1, 9, 11, 3), (0, 5, 2, 900)])
def test_fisher_tails_match_integer_arithmetic(spark, table):
    from fractions import Fraction
    from math import comb

    a, b, c, d = table
    weights = [comb(a + b, k) * comb(c + d, a + c - k) for k in range(max(0, a - d), min(a + b, a + c) + 1)]
    own = comb(a + b, a) * comb(c + d, c)
    exact = float(Fraction(sum(w for w in weights if w <= own), sum(weights)))
    rows = spark.createDataFrame([(1, *table)], "k int, a long, b long, c long, d long")
    assert stats.fisher_exact(rows, ["k"], "a", "b", "c", "d").first().p_value == pytest.approx(exact, rel=1e-9)
