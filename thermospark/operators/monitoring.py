"""Pipeline monitoring over logged outcomes and scraped gauges.

Rates and error counts are exact counts of logged outcomes over trailing
windows on a regular minute grid. A row at time ts belongs to the windows
(t - width, t] whose end t is a minute boundary in [ts, ts + width), so each row
is expanded to width / step window ends and counted with one aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermospark import config
from thermospark.functions.frames import one_row

BRIDGE = "mqtt_kafka_bridge"
CONSUMER = "kafka_postgres_consumer"
LISTENER = "mqtt_raw_listener"

# (stage name, component, outcome) counted by ``throughput``.
THROUGHPUT_STAGES = (
    ("received", BRIDGE, "received"),
    ("published", BRIDGE, "published"),
    ("consumed", CONSUMER, "consumed"),
    ("inserted", CONSUMER, "inserted"),
)
ERROR_OUTCOMES = ("rejected", "delivery_error", "error", "dead_letter")
# Outcome that shows a component handled a valid message.
VALID_HANDLING = {BRIDGE: "published", CONSUMER: "consumed"}


def minute_ceiling(ts: Column) -> Column:
    """The first minute boundary at or after ts."""
    floor = F.date_trunc("minute", ts)
    return F.when(floor == ts, floor).otherwise(floor + F.expr("INTERVAL 1 MINUTE"))


def window_ends(ts: Column, width_seconds: int, step_seconds: int = 60) -> Column:
    """Array of the minute-grid ends t with ts in (t - width, t]."""
    first = minute_ceiling(ts)
    count = width_seconds // step_seconds
    return F.array(*[first + F.make_interval(secs=F.lit(i * step_seconds)) for i in range(count)])


def pipeline_counters(outcomes: DataFrame) -> DataFrame:
    """Rows per component, outcome and reason (NULL reason is a group); rows logged twice count twice."""
    return outcomes.groupBy("component", "outcome", "reason").agg(F.count(F.lit(1)).alias("events"))


def consumer_lag(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Lag per partition (high - processed - 1, at least 0; a partition never consumed lags by high),
    plus a row with partition NULL holding the maximum."""
    high = records.groupBy("partition").agg((F.max("offset") + 1).alias("_high"))
    processed = (
        outcomes.where((F.col("component") == CONSUMER) & (F.col("outcome") == "consumed"))
        .groupBy("partition")
        .agg(F.max("offset").alias("_done"))
    )
    per = high.join(processed, "partition", "left").select(
        "partition",
        F.when(F.col("_done").isNull(), F.col("_high"))
        .otherwise(F.greatest(F.lit(0).cast("long"), F.col("_high") - F.col("_done") - 1))
        .cast("bigint")
        .alias("lag"),
    )
    overall = per.agg(F.max("lag").alias("lag")).select(F.lit(None).cast("int").alias("partition"), "lag")
    return per.unionByName(overall)


def throughput(outcomes: DataFrame, stages=THROUGHPUT_STAGES, width_seconds: int = 60) -> DataFrame:
    """Messages per second over the trailing minute for each stage, every minute from the minute of the
    first row to the first minute boundary after the last row; minutes without rows give 0."""
    stage = F.lit(None).cast("string")
    for name, component, outcome in reversed(stages):
        stage = F.when((F.col("component") == component) & (F.col("outcome") == outcome), F.lit(name)).otherwise(stage)
    rows = outcomes.select(stage.alias("stage"), "ts").where(F.col("stage").isNotNull())
    counts = rows.select("stage", F.explode(window_ends(F.col("ts"), width_seconds)).alias("window_end")).groupBy(
        "stage", "window_end"
    ).agg(F.count(F.lit(1)).alias("_n"))
    span = rows.agg(F.date_trunc("minute", F.min("ts")).alias("_first"), minute_ceiling(F.max("ts")).alias("_last"))
    grid = span.select(
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MINUTE"))).alias("window_end")
    ).select("window_end", F.explode(F.array(*[F.lit(s[0]) for s in stages])).alias("stage"))
    return grid.join(counts, ["stage", "window_end"], "left").select(
        "window_end", "stage", (F.coalesce(F.col("_n"), F.lit(0)) / F.lit(float(width_seconds))).alias("rate_per_s")
    )


def error_increase(outcomes: DataFrame, width_seconds: int = 300, kinds: Sequence[str] = ERROR_OUTCOMES) -> DataFrame:
    """Errors per outcome and reason over the trailing window, at each minute end with a non-zero count."""
    rows = outcomes.where(F.col("outcome").isin(*kinds))
    return (
        rows.select("outcome", "reason", F.explode(window_ends(F.col("ts"), width_seconds)).alias("window_end"))
        .groupBy("window_end", "outcome", "reason")
        .agg(F.count(F.lit(1)).alias("errors"))
    )


def latency_quantile(
    outcomes: DataFrame, q: float = 0.95, window: str = "5 minutes", bounds: Sequence[float] = config.LATENCY_BUCKETS
) -> DataFrame:
    """Quantile of processing time per tumbling window, interpolated inside cumulative histogram buckets.

    Buckets are upper-inclusive with a final +Inf bucket; the first bucket's
    lower bound is 0, and a quantile in +Inf returns the last finite bound.
    """
    d = F.col("duration_s")
    idx = F.lit(len(bounds))
    for i, bound in reversed(list(enumerate(bounds))):
        idx = F.when(d <= bound, F.lit(i)).otherwise(idx)
    rows = outcomes.where(d.isNotNull()).select(F.window("ts", window).start.alias("window_start"), idx.alias("_b"))
    buckets = rows.groupBy("window_start", "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("window_start").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = buckets.withColumn("_cum", F.sum("_n").over(w)).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy("window_start"))
    )
    rank = F.lit(q) * F.col("_total")
    below = F.col("_cum") - F.col("_n")
    upper_arr = F.array(*[F.lit(float(b)) for b in bounds])
    lower_arr = F.array(F.lit(0.0), *[F.lit(float(b)) for b in bounds[:-1]])
    upper = F.try_element_at(upper_arr, F.col("_b") + 1)
    lower = F.try_element_at(lower_arr, F.col("_b") + 1)
    value = F.when(F.col("_b") == len(bounds), F.lit(float(bounds[-1]))).otherwise(
        lower + (upper - lower) * (rank - below) / F.col("_n")
    )
    picked = cum.where((F.col("_cum") >= rank) & (below < rank))
    return picked.select("window_start", F.col("_total").alias("samples"), value.alias("p95_seconds"))


def component_freshness(
    outcomes: DataFrame, as_of: dt.datetime = config.DEFAULT_AS_OF, valid: dict[str, str] = VALID_HANDLING
) -> DataFrame:
    """Seconds since each component last handled a valid message."""
    cond = F.lit(False)
    for component, outcome in valid.items():
        cond = cond | ((F.col("component") == component) & (F.col("outcome") == outcome))
    last = outcomes.where(cond).groupBy("component").agg(F.max("ts").alias("last_ts"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_ts")) / F.lit(1_000_000.0)
    return last.select("component", "last_ts", age.alias("age_seconds"))


def capture_run_summary(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per capture run: start, end, status and its stored, duplicate and ignored outcome counts."""
    listener = (
        outcomes.where(F.col("component") == LISTENER)
        .groupBy(F.col("run_id"))
        .agg(
            F.count_if(F.col("outcome") == "stored").alias("stored"),
            F.count_if(F.col("outcome") == "duplicate").alias("duplicates"),
            F.count_if(F.col("outcome") == "ignored").alias("ignored"),
        )
    )
    return (
        runs.select(F.col("id").alias("run_id"), "started_at_utc", "ended_at_utc", "status")
        .join(listener, "run_id", "left")
        .select(
            "run_id", "started_at_utc", "ended_at_utc", "status",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("stored", "duplicates", "ignored")],
        )
    )


# --- gauges and alerts -----------------------------------------------------------------------

UP = "up"
LAG = "pipeline_kafka_consumer_lag"
LAST_EVENT = "pipeline_last_event_timestamp_seconds"

# Alert rules on logged outcomes: (name, severity, outcome, window seconds); fire on any increase.
OUTCOME_ALERT_RULES = (
    ("KafkaDeliveryErrors", "critical", "delivery_error", 300),
    ("DeadLettersPresent", "warning", "dead_letter", 300),
)


def series_key(labels: Column) -> Column:
    """A stable text key of a label map (sorted by label name)."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(labels))))


def outcome_alerts(outcomes: DataFrame, rules=OUTCOME_ALERT_RULES) -> DataFrame:
    """Minute ends at which an outcome alert fires (any such outcome within its trailing window)."""
    parts = []
    for name, severity, outcome, width in rules:
        rows = outcomes.where(F.col("outcome") == outcome)
        parts.append(
            rows.select(F.explode(window_ends(F.col("ts"), width)).alias("window_end"))
            .groupBy("window_end")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.lit(name).alias("alert"), F.lit(severity).alias("severity"), "window_end", "events")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def platform_health(samples: DataFrame, required_jobs: Sequence[str] = config.COMPONENTS, max_lag: float = 100) -> DataFrame:
    """Passes when every required target's latest ``up`` is 1 and the largest latest lag is known and below the limit."""
    up = samples.where((F.col("metric") == UP) & F.col("labels")["job"].isin(*required_jobs))
    latest_up = up.groupBy(F.col("labels")["instance"].alias("instance")).agg(
        F.max_by("value", "ts").alias("_v")
    )
    targets = latest_up.agg(
        F.count_if(F.col("_v") == 1).alias("targets_up"),
        F.count(F.lit(1)).alias("targets_required"),
        F.bool_and(F.col("_v") == 1).alias("_all_up"),
    )
    lag = samples.where(F.col("metric") == LAG).groupBy(series_key(F.col("labels")).alias("_s")).agg(
        F.max_by("value", "ts").alias("_v")
    )
    lag_max = lag.agg(F.max("_v").alias("max_lag"))
    row = one_row(targets, lag_max)
    return row.select(
        F.coalesce("targets_up", F.lit(0)).cast("bigint").alias("targets_up"),
        F.coalesce("targets_required", F.lit(0)).cast("bigint").alias("targets_required"),
        "max_lag",
        (F.coalesce(F.col("_all_up"), F.lit(False)) & F.col("max_lag").isNotNull() & (F.col("max_lag") < max_lag))
        .alias("passed"),
    )


# Reference SQL (DuckDB).

PIPELINE_COUNTERS_SQL = """
SELECT component, outcome, reason, count(*)::BIGINT AS events FROM pipeline_outcomes GROUP BY ALL
"""

CONSUMER_LAG_SQL = """
WITH h AS (SELECT "partition", max("offset") + 1 AS high FROM envelope_records GROUP BY 1),
d AS (SELECT "partition", max("offset") AS done FROM pipeline_outcomes
      WHERE component = 'kafka_postgres_consumer' AND outcome = 'consumed' GROUP BY 1),
l AS (SELECT h."partition", (CASE WHEN d.done IS NULL THEN h.high ELSE greatest(0, h.high - d.done - 1) END)::BIGINT
        AS lag FROM h LEFT JOIN d USING ("partition"))
SELECT * FROM l UNION ALL SELECT NULL, max(lag) FROM l
"""

CAPTURE_RUN_SUMMARY_SQL = """
SELECT r.id AS run_id, r.started_at_utc, r.ended_at_utc, r.status,
  count(o.outcome) FILTER (WHERE o.outcome = 'stored')::BIGINT AS stored,
  count(o.outcome) FILTER (WHERE o.outcome = 'duplicate')::BIGINT AS duplicates,
  count(o.outcome) FILTER (WHERE o.outcome = 'ignored')::BIGINT AS ignored
FROM capture_runs r LEFT JOIN pipeline_outcomes o ON o.run_id = r.id AND o.component = 'mqtt_raw_listener'
GROUP BY r.id, r.started_at_utc, r.ended_at_utc, r.status
"""

COMPONENT_FRESHNESS_SQL = """
SELECT component, max(ts) AS last_ts,
  (epoch_us(TIMESTAMPTZ '2026-03-16 00:00:00+00') - epoch_us(max(ts))) / 1000000.0 AS age_seconds
FROM pipeline_outcomes
WHERE (component = 'mqtt_kafka_bridge' AND outcome = 'published')
   OR (component = 'kafka_postgres_consumer' AND outcome = 'consumed')
GROUP BY component
"""
