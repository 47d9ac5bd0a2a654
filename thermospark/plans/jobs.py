"""Batch jobs: each pins its input, writes its outputs under a run folder and returns what it produced.

Intermediate results are written and read back from the shared checkpoint
folder (``spark.checkpoint.dir``) rather than cached, so a lost executor
recomputes at most one stage and lineage stays short.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermospark.operators import checks, excursions as exc, ingest, legacy, marts, qualify, weather
from thermospark.operators import audit, stats
from thermospark.session import concurrently, new_run_folder, path_exists, scratch_dir
from thermospark.sources import files


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new ``path`` and return the written table (cuts lineage, survives executor loss)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_all(frames: dict[str, DataFrame], paths: dict[str, str], workers: int = 4) -> dict[str, DataFrame]:
    """Write independent frames concurrently and return the written tables by name."""
    return concurrently({name: partial(stage, df, paths[name]) for name, df in frames.items()}, workers)


def write_record(spark: SparkSession, record: dict, path: str) -> None:
    """Save a run record as one JSON document."""
    spark.createDataFrame([(json.dumps(record, default=str, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(path)


@dataclass
class JobResult:
    output: DataFrame
    counts: dict = field(default_factory=dict)
    paths: dict = field(default_factory=dict)


# --- daily build -----------------------------------------------------------------------------


def pinned(df: DataFrame, path: str) -> DataFrame:
    """``df`` as it is now, whatever is added to its table later; ``path`` records what it reads.

    A frame read from files by path keeps the list of files it was made with, so
    that list is written to ``path`` and no row is copied. A frame that reads no
    files is stored there whole.
    """
    names = df.inputFiles()
    if not names:
        return stage(df, path)
    df.sparkSession.createDataFrame([(name,) for name in sorted(names)], "file string").write.mode("errorifexists").parquet(path)
    return df


BUILT_TABLES = ("reading_facts", "daily_quality", "excursions", "batch_traceability")


def daily_build(spark: SparkSession, raw: DataFrame, rules: DataFrame, root: str) -> JobResult:
    """Build, test, gate and publish the four marts from one pinned snapshot.

    The snapshot is the list of files that ``raw`` and ``rules`` read (see
    ``pinned``; read both by path). It and the four tables are written to a new
    run folder. The 20 data checks and the gate run on the written tables; only when the gate
    passes is the run appended to ``<root>/publications``, which readers follow
    (``read_published``), so all four tables switch together and a failed run
    leaves the previous publication readable.
    """
    run = new_run_folder(root)
    run_id = run.rsplit("/", 1)[-1]
    raw_s = pinned(raw, f"{run}/input/raw_events")
    rules_s = pinned(rules, f"{run}/input/measurement_rules")
    q = qualify.qualify_readings(qualify.stage_events(raw_s), rules_s)
    built = stage_all(
        {"reading_facts": qualify.reading_facts(q), "daily_quality": marts.daily_quality(q), "excursions": exc.excursions(q)},
        {name: f"{run}/tables/{name}" for name in BUILT_TABLES},
    )
    facts, daily, excursion_rows = built["reading_facts"], built["daily_quality"], built["excursions"]
    stage(marts.batch_traceability(excursion_rows), f"{run}/tables/batch_traceability")

    done = concurrently({
        "tests": partial(stage, checks.run_checks(raw_s, rules_s, facts, daily, excursion_rows), f"{run}/checks"),
        "gate": checks.quality_gate(raw_s, facts, daily, excursion_rows).first,
        **{name: spark.read.parquet(f"{run}/tables/{name}").count for name in BUILT_TABLES},
    })
    gate = done["gate"]
    counts = {name: done[name] for name in BUILT_TABLES}
    failed_tests = done["tests"].where(~F.col("passed")).count()
    passed = bool(gate["passed"])
    if passed:
        spark.createDataFrame([(run_id, run, _now())], "run_id string, path string, published_at timestamp").write.mode(
            "append"
        ).parquet(f"{root}/publications")
    write_record(
        spark,
        {"run_id": run_id, "gate": gate.asDict(), "failed_tests": failed_tests, "published": passed, "counts": counts},
        f"{run}/record",
    )
    output = spark.createDataFrame(
        [(name, counts[name], passed) for name in BUILT_TABLES], "table_name string, row_count bigint, published boolean"
    )
    return JobResult(output, {"failed_tests": failed_tests, **counts}, {"run": run})


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The latest published version of a built table."""
    latest = spark.read.parquet(f"{root}/publications").orderBy(F.desc("published_at")).first()
    if latest is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{latest['path']}/tables/{table}")


# --- distributed daily metrics ---------------------------------------------------------------


def distributed_daily_metrics(spark: SparkSession, raw: DataFrame, root: str) -> JobResult:
    """Export payloads as JSON Lines, read them back with the fixed schema, judge cold-room and
    dispatch readings against 2-8 °C and write site daily quality partitioned by date, with a run record.

    Each run writes into its own folder under ``root``; the latest run's output is the current one.
    """
    root = new_run_folder(root)
    export_path = f"{root}/payload_jsonl"
    files.export_payload_jsonl(raw, export_path)
    payloads = files.read_payload_jsonl(spark, export_path)
    judged = qualify.qualify_fixed_range(payloads)
    site_daily = marts.site_daily_quality(judged)
    out_path = f"{root}/site_daily_quality"
    files.write_partitioned(site_daily, out_path, "observation_date")
    written = spark.read.parquet(out_path)
    record = run_evidence(payloads, judged, written)
    row = record.first().asDict()
    samples = [r.asDict() for r in written.orderBy("observation_date", "room_id").limit(5).collect()]
    write_record(spark, {**row, "samples": samples, "finished_at": _now()}, f"{root}/run_record")
    ordered = written.select(*marts.SITE_DAILY_KEY, *[c for c in written.columns if c not in marts.SITE_DAILY_KEY])
    paths = {"export": export_path, "output": out_path, "record": f"{root}/run_record"}
    return JobResult(ordered.orderBy("observation_date", "room_id"), row, paths)


def run_evidence(payloads: DataFrame, judged: DataFrame, site_daily: DataFrame) -> DataFrame:
    """One row: input, eligible and output counts and a status (success when there is output)."""
    from thermospark.functions.frames import one_row

    row = one_row(
        payloads.agg(F.count(F.lit(1)).alias("input_rows")),
        judged.agg(F.count(F.lit(1)).alias("eligible_rows")),
        site_daily.agg(F.count(F.lit(1)).alias("output_rows")),
    )
    return row.withColumn("status", F.when(F.col("output_rows") > 0, F.lit("success")).otherwise(F.lit("empty")))


# --- loads into the raw table ----------------------------------------------------------------


def append_if_absent(spark: SparkSession, candidates: DataFrame, target: DataFrame, root: str) -> JobResult:
    """Write the candidates whose hash ``target`` lacks, one per hash and stamped with their load time, to ``<root>/rows``.

    The first arrival wins. Counts of inserted and duplicate rows are returned and saved in ``<root>/record``.
    """
    given = stage(candidates, scratch_dir(spark, "append-candidates"))
    new = ingest.new_rows(given, target).withColumn("loaded_at", F.current_timestamp())
    appended = stage(new, f"{root}/rows")
    n = concurrently({"inserted": appended.count, "given": given.count})
    counts = {"inserted": n["inserted"], "duplicates": n["given"] - n["inserted"]}
    write_record(spark, {**counts, "finished_at": _now()}, f"{root}/record")
    return JobResult(appended, counts, {"rows": f"{root}/rows", "record": f"{root}/record"})


def journal_load(spark: SparkSession, journal: DataFrame, target_path: str) -> JobResult:
    """Normalize journal rows, check them against the raw schema and append new hashes to the raw table.

    The lowest journal id wins per hash; hashes already in the target are
    skipped, so loading the same journal twice appends nothing. Returns the
    appended rows; counts report inserted, duplicate, ignored and rejected rows.
    """
    normalized = ingest.normalize_journal(journal)
    checked = stage(ingest.enforce_raw_schema(normalized).drop("_payload"), scratch_dir(spark, "journal-checked"))
    rejected = checked.where(~F.col("ok")).select("raw_hash", "source_event_id", "reason")
    passing = ingest.raw_rows(checked.where(F.col("ok")), F.current_timestamp())
    target = _existing(spark, target_path, passing)
    appended = stage(ingest.new_rows(passing, target, order=("source_event_id",)), scratch_dir(spark, "journal-new"))
    appended.write.mode("append").parquet(target_path)
    n = concurrently({
        "inserted": appended.count,
        "rejected": rejected.count,
        "journal": journal.count,
        "normalized": normalized.count,
        "passing": checked.where(F.col("ok")).count,
    })
    counts = {
        "inserted": n["inserted"],
        "rejected": n["rejected"],
        "ignored": n["journal"] - n["normalized"],
        "duplicates": n["passing"] - n["inserted"],
    }
    return JobResult(appended, counts, {"target": target_path, "rejected": rejected})


def _existing(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, or an empty one before the first load; a table that cannot be read is an error."""
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], like.schema)


def envelope_load(spark: SparkSession, records: DataFrame, target_path: str, dead_letter_path: str) -> JobResult:
    """Batch form of the ingest stream: dead letters for invalid envelopes, new valid rows appended."""
    validated = ingest.validate_envelopes(records)
    letters = ingest.dead_letters(validated)
    known_letters = _existing(spark, dead_letter_path, letters)
    new_letters = letters.join(
        known_letters.select("source_topic", "source_partition", "source_offset"),
        ["source_topic", "source_partition", "source_offset"],
        "left_anti",
    )
    letters_written = stage(new_letters, scratch_dir(spark, "envelope-letters"))
    normalized = ingest.normalize_envelopes(validated, payload_text=False)
    checked = stage(ingest.enforce_raw_schema(normalized).drop("_payload"), scratch_dir(spark, "envelope-checked"))
    passing = checked.where(F.col("ok"))
    target = _existing(spark, target_path, ingest.raw_rows(passing))
    first = ingest.new_rows(passing, target, order=("_log_time", "partition", "offset"))
    appended = stage(ingest.raw_rows(first, F.current_timestamp()), scratch_dir(spark, "envelope-new"))
    n = concurrently({
        "append": partial(appended.write.mode("append").parquet, target_path),
        "letters": partial(letters_written.write.mode("append").parquet, dead_letter_path),
        "inserted": appended.count,
        "dead_letters": letters_written.count,
        "rejected": checked.where(~F.col("ok")).count,
        "passing": passing.count,
    })
    counts = {"inserted": n["inserted"], "dead_letters": n["dead_letters"], "rejected": n["rejected"]}
    counts["duplicates"] = n["passing"] - counts["inserted"]
    return JobResult(appended, counts, {"target": target_path})


# --- weather ---------------------------------------------------------------------------------


def weather_load(spark: SparkSession, responses: DataFrame, root: str) -> JobResult:
    """Hash weather records, archive those not archived yet, then load one flat snapshot per new payload hash."""
    records = stage(weather.weather_records(responses).drop("_payload"), scratch_dir(spark, "weather-records"))
    records = records.withColumn("_payload", F.try_parse_json(F.col("payload_text")))
    unseen, archive = records, f"{root}/archive"
    if path_exists(spark, archive):
        old = files.read_weather_records(spark, archive).select("site_id", "fetched_at", "payload_hash")
        same = [records[name].eqNullSafe(old[name]) for name in old.columns]
        unseen = records.join(old, same, "left_anti")
    if not unseen.isEmpty():
        files.write_weather_records(unseen, archive)
    snapshots = weather.first_snapshot_per_hash(weather.weather_snapshots(records))
    target_path = f"{root}/snapshots"
    target = _existing(spark, target_path, snapshots)
    new = snapshots.join(target.select("payload_hash"), "payload_hash", "left_anti").withColumn(
        "loaded_at", F.current_timestamp()
    )
    appended = stage(new, scratch_dir(spark, "weather-new"))
    appended.write.mode("append").parquet(target_path)
    n = concurrently({"inserted": appended.count, "records": records.count})
    counts = {"inserted": n["inserted"], "duplicates": n["records"] - n["inserted"]}
    out = appended.select(
        "payload_hash", "site_id", "fetched_at", "observed_at", "temperature_c", "relative_humidity_pct",
        "weather_code", "wind_speed_kmh",
    )
    return JobResult(out, counts, {"target": target_path})


# --- legacy sensors --------------------------------------------------------------------------


def legacy_sensor_load(spark: SparkSession, messages: DataFrame, batches: DataFrame, products: DataFrame, root: str) -> JobResult:
    """Write legacy sensor events, report payloads lacking a required field, and judge each event
    against its batch's product limits."""
    root = new_run_folder(root)
    payloads = legacy.legacy_payloads(messages)
    written = stage_all(
        {"sensor_events": legacy.legacy_sensor_events(payloads), "incomplete_payloads": legacy.legacy_rejects(payloads)},
        {"sensor_events": f"{root}/sensor_events", "incomplete_payloads": f"{root}/incomplete_payloads"},
    )
    events = written["sensor_events"]
    n = concurrently({"events": events.count, "incomplete": written["incomplete_payloads"].count})
    judged = legacy.qualify_by_product(events, batches, products)
    return JobResult(judged, n, {"root": root})


# --- audit -----------------------------------------------------------------------------------


def quality_audit(spark: SparkSession, journal: DataFrame, runs: DataFrame, rules: DataFrame, raw: DataFrame, root: str) -> JobResult:
    """Run the journal audit: profile, rule comparison, machine and gap summaries, room contingency with
    exact tests; every part is written under a new run folder of ``root`` and the one-row summary is returned."""
    root = new_run_folder(root)
    flat = stage(audit.flatten_journal(journal), f"{root}/flat_journal")
    parts = {
        "dataset_profile": audit.dataset_profile(journal, flat),
        "rule_comparison": audit.rule_comparison(flat, rules),
        "machine_summary": audit.machine_summary(flat, rules),
        "gap_summary": audit.gap_summary(audit.reading_gaps(flat)),
        "temperature_distribution": audit.temperature_distribution(flat),
        "hourly_counts": audit.hourly_counts(journal),
        "stale_runs": audit.stale_runs(runs),
    }
    contingency = audit.room_contingency(qualify.qualify_readings(qualify.stage_events(raw), rules))
    parts["room_contingency"] = contingency
    parts["fisher_exact"] = stats.room_fisher_tests(contingency)
    parts["audit_summary"] = audit.audit_summary(flat, rules, runs, journal)
    written = stage_all(parts, {name: f"{root}/{name}" for name in parts})
    summary = written.pop("audit_summary")
    parts.pop("audit_summary")
    return JobResult(summary, {}, {name: f"{root}/{name}" for name in parts})
