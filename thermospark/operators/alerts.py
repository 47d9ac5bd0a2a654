"""Alert episodes: every rule judged on one grid of evaluation times.

A gauge keeps its last scraped value until the next sample, and goes silent when
none follows within five minutes. Counted outcomes show for the five minutes
after them. So both kinds of rule become the same thing, the evaluation times at
which a condition holds, and one pass turns those into episodes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermospark.functions.frames import attach_row
from thermospark.operators.monitoring import BRIDGE, CONSUMER, LAG, LAST_EVENT, UP, series_key

STEP_SECONDS = 15
STEPS_SHOWN = 300 // STEP_SECONDS  # evaluations at which a sample or an outcome still counts
WHOLE = "{}"  # the series of a rule that watches all series together


@dataclass(frozen=True)
class GaugeRule:
    """Holds while ``condition`` is true for ``value`` at evaluation time ``now`` (epoch seconds)."""

    name: str
    severity: str
    metric: str
    condition: str
    hold_seconds: int
    labels: dict[str, tuple[str, ...]] = field(default_factory=dict)
    highest: bool = False  # judge the largest value over all series


@dataclass(frozen=True)
class OutcomeRule:
    """Holds while an outcome of this kind lies within the last five minutes."""

    name: str
    severity: str
    outcome: str
    hold_seconds: int = 0


RULES = (
    GaugeRule("ComponentDown", "critical", UP, "value = 0", 60, {"job": (BRIDGE, CONSUMER)}),
    GaugeRule("PipelineSilent", "warning", LAST_EVENT, "now - value > 120", 60, {"component": (BRIDGE,)}),
    GaugeRule("ConsumerLagHigh", "warning", LAG, "value > 100", 120, highest=True),
    OutcomeRule("KafkaDeliveryErrors", "critical", "delivery_error"),
    OutcomeRule("DeadLettersPresent", "warning", "dead_letter"),
)


def _step(ts: Column) -> Column:
    """Number of the first evaluation at or after ``ts``."""
    width = STEP_SECONDS * 1_000_000
    micros = F.unix_micros(ts)
    return ((micros + F.pmod(-micros, F.lit(width))) / width).cast("long")


def _time(step: Column) -> Column:
    return F.timestamp_seconds(step * STEP_SECONDS)


def gauge_values(samples: DataFrame) -> DataFrame:
    """``value`` of every ``series`` at each evaluation ``step`` that still sees a sample of it.

    The next sample is looked up within a day, so a series of years is never
    sorted in one task; where two days overlap, the later sample counts.
    """
    known = samples.where(F.col("ts").isNotNull() & F.col("value").isNotNull())
    latest = F.max_by("value", F.struct("ts", "value")).alias("value")
    scraped = known.groupBy(series_key(F.col("labels")).alias("series"), _step(F.col("ts")).alias("step")).agg(latest)
    day = F.floor(F.col("step") * STEP_SECONDS / 86_400)
    following = F.lead("step").over(Window.partitionBy("series", day).orderBy("step"))
    last = F.least(following - 1, F.col("step") + STEPS_SHOWN - 1)
    shown = scraped.withColumn("last", last).select("series", "value", F.col("step").alias("since"), F.explode(F.sequence("step", "last")).alias("step"))
    return shown.groupBy("series", "step").agg(F.max_by("value", "since").alias("value"))


def _holding(rule: GaugeRule | OutcomeRule, samples: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``series`` and ``step`` of the evaluations at which the rule's condition holds."""
    if isinstance(rule, OutcomeRule):
        seen = outcomes.where((F.col("outcome") == rule.outcome) & F.col("ts").isNotNull()).select(_step(F.col("ts")).alias("s")).distinct()
        steps = F.explode(F.sequence("s", F.col("s") + STEPS_SHOWN - 1))
        return seen.select(F.lit(WHOLE).alias("series"), steps.alias("step"))
    watched = samples.where(F.col("metric") == rule.metric)
    for label, allowed in rule.labels.items():
        watched = watched.where(F.col("labels")[label].isin(*allowed))
    values = gauge_values(watched)
    if rule.highest:
        values = values.groupBy("step").agg(F.max("value").alias("value")).withColumn("series", F.lit(WHOLE))
    return values.withColumn("now", F.col("step") * STEP_SECONDS).where(F.expr(rule.condition)).select("series", "step")


def evaluate_alerts(samples: DataFrame, outcomes: DataFrame, rules: tuple[GaugeRule | OutcomeRule, ...] = RULES) -> DataFrame:
    """One row per alert episode: ``alert``, ``severity``, ``series``, ``pending_at``, ``firing_at``, ``ended_at``, ``state``.

    An episode is pending from the first evaluation at which its condition
    holds, fires once it has held for the rule's time, and ends at the first
    evaluation at which it does not hold, or where its series went silent. An
    episode that lasts to the end of the input has no ``ended_at``. Samples
    without time or value are left out; of samples at the same time the largest
    counts. ``series`` is ``{}`` for rules that watch everything together.
    """
    holding = None
    for rule in rules:
        at = _holding(rule, samples, outcomes).select(
            F.lit(rule.name).alias("alert"), F.lit(rule.severity).alias("severity"),
            F.lit(-(-rule.hold_seconds // STEP_SECONDS)).cast("long").alias("hold"), "series", "step",
        )
        holding = at if holding is None else holding.unionByName(at)
    key = ["alert", "severity", "hold", "series"]
    # A step that holds and follows none is a start; one that follows a holding step without holding is an end.
    marks = F.explode(F.array(F.struct("step", F.lit(True).alias("on")), F.struct((F.col("step") + 1).alias("step"), F.lit(False).alias("on"))))
    edges = holding.select(*key, marks.alias("m")).select(*key, "m.*").groupBy(*key, "step").agg(
        F.bool_or("on").alias("on"), F.bool_or(~F.col("on")).alias("follows")
    ).where("on != follows")
    end = F.lead("step").over(Window.partitionBy(*key).orderBy("step"))
    episodes = edges.withColumn("end", end).where("on")
    times = samples.select("ts").unionByName(outcomes.select("ts"))
    episodes = attach_row(episodes, times.agg(_step(F.max("ts")).alias("final"))).where("step <= final")
    fires = F.col("step") + F.col("hold")
    firing = F.when((fires < F.col("end")) & (fires <= F.col("final")), _time(fires))
    return episodes.select(
        "alert", "severity", "series", _time(F.col("step")).alias("pending_at"), firing.alias("firing_at"),
        F.when(F.col("end") <= F.col("final"), _time(F.col("end"))).alias("ended_at"),
        F.when(firing.isNotNull(), "firing").otherwise("pending").alias("state"),
    )
