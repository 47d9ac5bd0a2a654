"""Ingestion: from broker deliveries and envelope records to typed raw events.

Two paths lead to the raw table. The bridge validates each delivery, hashes it
and wraps it in an envelope; the ingest job validates envelopes, normalizes them
and appends rows whose content hash is new. The capture listener keeps
allowed-topic deliveries in a journal, classified and unique by hash, and the
journal loader normalizes journal rows into the same raw table.

The content hash covers the topic and the original payload bytes, never the
broker or receive time, so a redelivery shares its hash and a single changed
byte makes a new event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermospark import config
from thermospark.functions import json as J
from thermospark.functions.pyjson import envelope_payload_text, object_text

# --- deliveries -----------------------------------------------------------------------------


def filter_topics(messages: DataFrame, prefixes: Sequence[str] = config.ALLOWED_TOPIC_PREFIXES) -> DataFrame:
    """Deliveries whose topic starts with an allowed prefix (byte for byte); repeats stay."""
    return messages.where(topic_allowed(F.col("topic"), prefixes))


def topic_allowed(topic: Column, prefixes: Sequence[str] = config.ALLOWED_TOPIC_PREFIXES) -> Column:
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | topic.startswith(prefix)
    return F.coalesce(cond, F.lit(False))


def content_hash(topic: Column, payload: Column) -> Column:
    """Lower-case hex SHA-256 of the topic's UTF-8 bytes, one zero byte and the payload bytes."""
    return F.sha2(F.concat(F.encode(topic, "UTF-8"), F.unhex(F.lit("00")), payload), 256)


def fingerprint_messages(messages: DataFrame) -> DataFrame:
    return messages.withColumn("raw_hash", content_hash(F.col("topic"), F.col("payload")))


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Adds payload_text (lenient UTF-8), the parsed value, is_object and sorted top-level keys."""
    text = J.lenient_text(F.col("payload"))
    parsed = J.with_strict_json(messages.withColumn("payload_text", text), F.col("payload_text"), "_value")
    return parsed.withColumn("is_object", F.coalesce(J.is_object(F.col("_value")), F.lit(False))).withColumn(
        "keys", J.object_keys(F.col("_value"))
    )


def _terms_matching(haystack: Column, terms: Sequence[str]) -> Column:
    """The terms (in order) whose lower case occurs in ``haystack``; plain code-generated tests, no lambda."""
    return F.array_compact(F.array(*[F.when(haystack.contains(t.lower()), F.lit(t)) for t in terms]))


def _first_matching(haystack: Column, terms: Sequence[str]) -> Column:
    return F.coalesce(*[F.when(haystack.contains(t.lower()), F.lit(t)) for t in terms])


def classify_messages(
    parsed: DataFrame,
    keywords: Sequence[str] = config.MACHINE_KEYWORDS,
    signal_fields: Sequence[str] = config.SIGNAL_FIELDS,
    suppliers: Sequence[str] = config.KNOWN_SUPPLIERS,
) -> DataFrame:
    """Classify parsed deliveries by case-insensitive substring matching over topic and payload text.

    Only the first supplier in profile order counts. A payload is a production
    machine signal when it is a non-empty object with a signal field as a
    top-level key; otherwise a possible signal when any term matched.
    """
    rows = J.evaluate_once(parsed, _haystack=F.lower(F.concat(F.col("topic"), F.lit(" "), F.col("payload_text"))))
    haystack = F.col("_haystack")
    terms = _terms_matching(haystack, [*keywords, *signal_fields])
    supplier = _first_matching(haystack, suppliers)
    matched = F.when(supplier.isNotNull(), F.concat(terms, F.array(supplier))).otherwise(terms)
    non_empty_object = F.col("is_object") & (F.size("keys") > 0)
    is_signal = non_empty_object & F.arrays_overlap(F.col("keys"), F.array(*[F.lit(s) for s in signal_fields]))
    classification = (
        F.when(F.coalesce(is_signal, F.lit(False)), F.lit("production_machine_signal"))
        .when(F.size(matched) > 0, F.lit("possible_production_signal"))
        .otherwise(F.lit("unclassified"))
    )
    mid = F.nullif(J.text_field(F.col("_value"), "machine_id"), F.lit(""))
    aid = F.nullif(J.text_field(F.col("_value"), "asset_id"), F.lit(""))
    return (
        rows.withColumn("_matched", matched)
        .withColumn("supplier", supplier)
        .withColumn("classification", classification)
        .withColumn(
            "matched_keywords",
            F.when(F.col("classification") == "unclassified", F.array().cast("array<string>")).otherwise(
                F.array_sort(F.array_distinct(F.col("_matched")))
            ),
        )
        .withColumn("machine_id", F.when(non_empty_object, F.coalesce(mid, aid)))
        .drop("_matched", "_haystack")
    )


JOURNAL_COLUMNS = (
    "id", "received_at_utc", "broker", "topic", "qos", "retained", "payload_text", "payload_json", "raw_hash",
    "classification", "matched_keywords", "machine_id", "supplier",
)


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the row with the lowest ``order``.

    An aggregate (min_by over a struct of the row) rather than a ranking
    window, so repeats of one key are combined map-side and a key that carries a
    large share of the rows never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    return df.groupBy(*keys).agg(F.min_by(F.struct(*others), order_col).alias("_row")).select(*keys, "_row.*")


def capture_journal_rows(
    messages: DataFrame,
    prefixes: Sequence[str] = config.ALLOWED_TOPIC_PREFIXES,
    known_hashes: DataFrame | None = None,
) -> DataFrame:
    """Journal rows: allowed topics, one per content hash (lowest seq wins), parsed and classified.

    Deduplication happens before parsing, so only winners are decoded and
    classified. Hashes in ``known_hashes`` (a journal already stored) are
    skipped before parsing as well.
    """
    allowed = fingerprint_messages(filter_topics(messages, prefixes)).select(
        "seq", "received_at", "broker", "topic", "qos", "retained", "payload", "raw_hash"
    )
    winners = first_per_key(allowed, "raw_hash", "seq")
    if known_hashes is not None:
        winners = winners.join(known_hashes.select("raw_hash"), "raw_hash", "left_anti")
    classified = classify_messages(parse_payloads(winners))
    non_empty_object = F.col("is_object") & (F.size("keys") > 0)
    return classified.select(
        F.col("seq").alias("id"),
        F.col("received_at").alias("received_at_utc"),
        "broker",
        "topic",
        "qos",
        "retained",
        "payload_text",
        F.when(non_empty_object, object_text(F.col("payload_text"))).alias("payload_json"),
        "raw_hash",
        "classification",
        "matched_keywords",
        "machine_id",
        "supplier",
    )


# --- bridge ---------------------------------------------------------------------------------


def validate_messages(messages: DataFrame, required: Sequence[str] = config.REQUIRED_PAYLOAD_KEYS) -> DataFrame:
    """Adds ``reason`` (invalid_json, missing_required_field or NULL) and ``accepted``.

    Invalid UTF-8 or text that is not exactly one strict JSON value is
    invalid_json; a value that is not an object, or lacks a required key, is
    missing_required_field. Presence counts: a key with a null value passes.
    """
    parsed = J.with_strict_json(messages, F.col("payload").cast("string"), "_value")
    value = F.col("_value")
    has_all = F.lit(True)
    for key in required:
        has_all = has_all & J.has_key(value, key)
    reason = (
        F.when(~J.is_valid_utf8(F.col("payload")) | value.isNull(), F.lit("invalid_json"))
        .when(~J.is_object(value) | ~has_all, F.lit("missing_required_field"))
    )
    return parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def _python_str(value: Column) -> Column:
    """Text of a JSON scalar as Python's ``str`` renders it (null -> None, true -> True)."""
    kind = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), F.lit("None"))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(value, "$", "boolean"), "True").otherwise("False"))
        .otherwise(F.try_variant_get(value, "$", "string"))
    )


def build_envelopes(valid: DataFrame) -> DataFrame:
    """Envelope columns for accepted deliveries: key, hash, version 1, broker, topic, qos, retain, payload."""
    return valid.select(
        "seq",
        F.encode(_python_str(J.field(F.col("_value"), "machine_id")), "UTF-8").alias("key"),
        content_hash(F.col("topic"), F.col("payload")).alias("raw_hash"),
        F.lit(1).alias("schema_version"),
        F.col("broker").alias("broker_alias"),
        F.col("topic").alias("mqtt_topic"),
        F.col("qos").cast("smallint").alias("mqtt_qos"),
        F.col("retained").alias("mqtt_retained"),
        "received_at",
        object_text(F.col("payload").cast("string")).alias("payload_json"),
    )


def envelope_value(envelopes: DataFrame) -> Column:
    """The envelope JSON text written to the log, with the payload object embedded as parsed."""
    head = F.to_json(
        F.struct(
            F.col("schema_version"),
            F.date_format(F.col("received_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("received_at"),
            F.col("broker_alias"),
            F.col("mqtt_topic"),
            F.col("mqtt_qos"),
            F.col("mqtt_retained"),
            F.col("raw_hash"),
        ),
        {"ignoreNullFields": "false"},
    )
    return F.concat(F.regexp_replace(head, "}$", ""), F.lit(', "payload": '), F.col("payload_json"), F.lit("}"))


# --- envelopes ------------------------------------------------------------------------------


def validate_envelopes(
    records: DataFrame,
    envelope_keys: Sequence[str] = config.REQUIRED_ENVELOPE_KEYS,
    payload_keys: Sequence[str] = config.REQUIRED_PAYLOAD_KEYS,
) -> DataFrame:
    """Adds ``valid`` and ``reason``: incomplete_envelope, payload_not_object or missing_business_fields.

    NULL, non-UTF-8 or unparseable values are incomplete envelopes.
    Adds the parsed envelope ``_env``, the payload ``_payload`` and ``value_text``.
    """
    text = F.when(J.is_valid_utf8(F.col("value")), F.col("value").cast("string"))
    has_env = J.is_object(F.col("_env"))
    for key in envelope_keys:
        has_env = has_env & J.has_key(F.col("_env"), key)
    payload = J.field(F.col("_env"), "payload")
    has_fields = F.lit(True)
    for key in payload_keys:
        has_fields = has_fields & J.has_key(F.col("_payload"), key)
    reason = (
        F.when(~F.coalesce(has_env, F.lit(False)), F.lit("incomplete_envelope"))
        .when(~F.coalesce(J.is_object(F.col("_payload")), F.lit(False)), F.lit("payload_not_object"))
        .when(~has_fields, F.lit("missing_business_fields"))
    )
    parsed = J.with_strict_json(records.withColumn("value_text", J.lenient_text(F.col("value"))), text, "_env")
    return (
        J.evaluate_once(parsed, _payload=payload)
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
    )


def dead_letters(validated: DataFrame) -> DataFrame:
    """One dead letter per (topic, partition, offset) of an invalid envelope; reason is ``validation``."""
    invalid = validated.where(~F.col("valid"))
    return invalid.groupBy("topic", "partition", "offset").agg(F.min("value_text").alias("value")).select(
        F.lit("validation").alias("reason"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "value",
    )


def source_event_id(partition: Column, offset: Column) -> Column:
    """-((partition + 1) * 10^12 + offset + 1); a negative partition or offset raises an error."""
    value = -((partition.cast("long") + 1) * F.lit(1_000_000_000_000) + offset.cast("long") + 1)
    bad = (partition < 0) | (offset < 0)
    return F.when(bad, F.raise_error(F.lit("partition and offset must not be negative")).cast("long")).otherwise(
        value
    )


def assign_source_ids(records: DataFrame) -> DataFrame:
    positions = records.select("partition", "offset").distinct()
    return positions.withColumn("source_event_id", source_event_id(F.col("partition"), F.col("offset")))


# Typed payload columns of a raw event: (name, Spark type) for text and numbers.
TEXT_FIELDS = ("supplier", "site_id", "zone", "room_id", "batch_id", "state", "alarm_code")
DECIMAL_FIELDS = (
    ("temperature_c", "decimal(7,3)"),
    ("humidity_pct", "decimal(7,3)"),
    ("pressure_bar", "decimal(9,3)"),
    ("vibration_mm_s", "decimal(9,3)"),
    ("motor_current_a", "decimal(9,3)"),
)
INTEGER_FIELDS = (("rpm", "int"), ("cycle_count", "bigint"))


def _payload_columns(p: Column) -> list[Column]:
    cols = [J.text_field(p, k).alias(k) for k in TEXT_FIELDS]
    cols += [J.field(p, k, "double").alias(k) for k, _ in DECIMAL_FIELDS]
    cols += [J.field(p, k, "decimal(38,6)").alias(k) for k, _ in INTEGER_FIELDS]
    return cols


def normalize_envelopes(
    validated: DataFrame,
    default_broker: str = config.DEFAULT_BROKER_ALIAS,
    default_qos: int = config.DEFAULT_QOS,
    default_retained: bool = config.DEFAULT_RETAINED,
    payload_text: bool = True,
) -> DataFrame:
    """Valid envelopes flattened to raw event columns (numbers as DOUBLE, numeric strings convert).

    Broker, qos and retain defaults apply only when the key is absent. Keeps
    the payload as ``_payload`` so that the schema check can tell absent from invalid.
    With ``payload_text=False`` the Python-formatted ``payload_json`` is left to
    ``with_payload_json``, so that a job formats only the rows it keeps.
    """
    env, p = F.col("_env"), F.col("_payload")

    def defaulted(key: str, type_: str, default) -> Column:
        return F.when(J.has_key(env, key), J.field(env, key, type_)).otherwise(F.lit(default).cast(type_))

    valid = validated.where(F.col("valid"))
    out = valid.select(
        J.text_field(env, "raw_hash").alias("raw_hash"),
        source_event_id(F.col("partition"), F.col("offset")).alias("source_event_id"),
        J.parse_utc_timestamp(J.text_field(p, "timestamp")).alias("event_time"),
        J.parse_utc_timestamp(J.text_field(env, "received_at")).alias("received_at"),
        defaulted("broker_alias", "string", default_broker).alias("broker_alias"),
        J.text_field(env, "mqtt_topic").alias("topic"),
        defaulted("mqtt_qos", "decimal(38,6)", default_qos).alias("qos"),
        defaulted("mqtt_retained", "boolean", default_retained).alias("retained"),
        F.lit("production_machine_signal").alias("classification"),
        J.text_field(p, "machine_id").alias("machine_id"),
        J.text_field(p, "machine_type").alias("machine_type"),
        *_payload_columns(p),
        F.col("value_text").alias("_envelope_text"),
        p.alias("_payload"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("_log_time"),
    )
    return with_payload_json(out) if payload_text else out


def with_payload_json(normalized: DataFrame) -> DataFrame:
    """Adds ``payload_json``: the envelope's payload object as Python's json module writes it."""
    return normalized.withColumn("payload_json", envelope_payload_text(F.col("_envelope_text")))


def normalize_journal(journal: DataFrame) -> DataFrame:
    """Journal rows with a payload object flattened to raw event columns.

    Machine id, supplier and event time fall back to the journal's columns when
    the payload value is absent, null or empty. Rows still lacking machine id or
    machine type are dropped.
    """
    rows = J.with_strict_json(journal.where(F.col("payload_json").isNotNull()), F.col("payload_json"), "_payload")

    def present(key: str) -> Column:
        return F.nullif(J.text_field(F.col("_payload"), key), F.lit(""))

    ts_text = present("timestamp")
    payload_cols = [c for c in _payload_columns(F.col("_payload"))]
    out = rows.select(
        "raw_hash",
        F.col("id").alias("source_event_id"),
        F.when(ts_text.isNotNull(), J.parse_utc_timestamp(ts_text)).otherwise(F.col("received_at_utc")).alias(
            "event_time"
        ),
        F.col("received_at_utc").alias("received_at"),
        F.col("broker").alias("broker_alias"),
        "topic",
        F.col("qos").cast("decimal(38,6)").alias("qos"),
        "retained",
        "classification",
        F.coalesce(present("machine_id"), F.nullif(F.col("machine_id"), F.lit(""))).alias("machine_id"),
        present("machine_type").alias("machine_type"),
        *payload_cols,
        F.nullif(F.col("supplier"), F.lit("")).alias("_journal_supplier"),
        "_payload",
        "payload_json",
    )
    out = out.withColumn("supplier", F.coalesce(F.nullif(F.col("supplier"), F.lit("")), F.col("_journal_supplier")))
    return out.drop("_journal_supplier").where(F.col("machine_id").isNotNull() & F.col("machine_type").isNotNull())


# --- raw table --------------------------------------------------------------------------------

REQUIRED_RAW = (
    "raw_hash", "source_event_id", "event_time", "received_at", "broker_alias", "topic", "qos", "retained",
    "classification", "machine_id", "machine_type", "payload_json",
)


def _no_boolean(payload: Column, key: str) -> Column:
    """False where a number is expected and JSON has true or false, which would convert to 1 or 0."""
    return F.coalesce(F.schema_of_variant(J.field(payload, key)) != "BOOLEAN", F.lit(True))


def enforce_raw_schema(normalized: DataFrame) -> DataFrame:
    """Cast normalized events to the raw table's types and mark each row ``ok`` or rejected with a reason.

    Decimals round half away from zero (5.2345 -> 5.235) and integers round
    before narrowing. A row is rejected when a value that is present fails its
    cast or overflows (12345.6 for DECIMAL(7,3), or true for a number), or when a required column is
    NULL; ``reason`` names the first such column in table order.
    """
    p = F.col("_payload")
    typed: dict[str, Column] = {}
    failed: dict[str, Column] = {}
    for name, type_ in DECIMAL_FIELDS:
        typed[name] = F.when(_no_boolean(p, name), J.field(p, name, type_))
        failed[name] = J.has_value(p, name) & typed[name].isNull()
    for name, type_ in INTEGER_FIELDS:
        typed[name] = F.when(_no_boolean(p, name), F.round(F.col(name), 0).try_cast(type_))
        failed[name] = J.has_value(p, name) & typed[name].isNull()
    typed["qos"] = F.round(F.col("qos"), 0).try_cast("smallint")
    failed["qos"] = F.col("qos").isNotNull() & typed["qos"].isNull()
    for name in REQUIRED_RAW:
        if name == "payload_json" and "payload_json" not in normalized.columns:
            # Formatted later; present exactly when the payload is an object.
            source = F.when(J.is_object(p), F.lit(""))
        else:
            source = typed.get(name, F.col(name))
        failed[name] = failed.get(name, F.lit(False)) | source.isNull()

    order = [c for c in _RAW_ORDER if c in failed]
    reason = F.lit(None).cast("string")
    for name in reversed(order):
        reason = F.when(failed[name], F.lit(name)).otherwise(reason)

    out = normalized
    for name, col in typed.items():
        out = out.withColumn(name, col)
    return out.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


_RAW_ORDER = (
    "raw_hash", "source_event_id", "event_time", "received_at", "loaded_at", "broker_alias", "topic", "qos",
    "retained", "classification", "machine_id", "machine_type", "supplier", "site_id", "zone", "room_id",
    "batch_id", "temperature_c", "humidity_pct", "pressure_bar", "vibration_mm_s", "motor_current_a", "rpm",
    "cycle_count", "state", "alarm_code", "payload_json",
)


def raw_rows(checked: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Rows in the raw table's column order; ``loaded_at`` is stamped by the caller or left NULL."""
    stamp = loaded_at if loaded_at is not None else F.lit(None).cast("timestamp")
    out = checked.withColumn("loaded_at", stamp)
    if "payload_json" not in out.columns:
        out = with_payload_json(out)
    return out.select(*_RAW_ORDER)


def new_rows(
    candidates: DataFrame,
    target: DataFrame,
    key: str = "raw_hash",
    order: Sequence[str] = ("received_at", "source_event_id"),
) -> DataFrame:
    """Candidates whose key is not yet in the target, one per key: the lowest ``order`` wins.

    The target is probed with a semi join on the candidates' keys before the
    anti join, so only the key column of the target is read, and adaptive
    execution broadcasts the candidates' keys whenever they are small (a
    micro-batch), leaving the target unshuffled.
    """
    first = first_per_key(candidates, key, F.struct(*[F.col(c) for c in order]))
    known = target.select(key).join(first.select(key), on=key, how="left_semi")
    return first.join(known, on=key, how="left_anti")


# Reference SQL (DuckDB).

FILTER_TOPICS_SQL = """
SELECT seq, topic, payload, qos, retained, broker, received_at FROM broker_messages
WHERE starts_with(topic, 'pharma/production/') OR starts_with(topic, 'pharma/coldchain/')
"""

ASSIGN_SOURCE_IDS_SQL = """
SELECT DISTINCT "partition", "offset", -(("partition" + 1) * 1000000000000 + "offset" + 1) AS source_event_id
FROM envelope_records
"""
