"""JSON handling on the JVM: lenient decoding, strict parsing and typed field access.

Spark's ``try_parse_json`` ignores text after the first value. Parsing the text
wrapped as a one-element array rejects trailing text, unless that text begins by
closing the array; a text with a closing bracket must therefore parse wrapped in
an object too. So a value counts as JSON only when the whole text is one JSON
value (no NaN, single quotes or leading zeros). Of a repeated key the last value
counts, where the session allows them (``session.configure`` does).

Parse with ``with_strict_json``: it evaluates the parse in a generator, whose
output the optimizer can neither inline into later projections nor copy into
pushed-down filters, so each row is parsed once however many fields are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMERIC_SCHEMA = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def lenient_text(payload: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def is_valid_utf8(payload: Column) -> Column:
    return F.is_valid_utf8(payload.cast("string"))


def _wrapped(text: Column) -> Column:
    """The text parsed as an array's content, or NULL where that is no JSON or closes the array itself."""
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(~text.contains("]") | in_object.isNotNull(), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))


def strict_json(text: Column) -> Column:
    """The text parsed as one JSON value (VARIANT), or NULL when it is not exactly one value."""
    wrapped = _wrapped(text)
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    return F.when(single, F.try_variant_get(wrapped, "$[0]", "variant"))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed exactly once per row (through a one-row generator)."""
    return df.select("*", F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))))


def with_strict_json(df: DataFrame, text: Column, out: str) -> DataFrame:
    """Add ``out``: ``text`` parsed as one strict JSON value (VARIANT), NULL when it is not exactly one value."""
    tmp = f"_{out}_wrapped"
    wrapped = _wrapped(text)
    parsed = evaluate_once(df, **{tmp: wrapped})
    single = F.try_variant_get(F.col(tmp), "$[1]", "variant").isNull()
    return parsed.withColumn(out, F.when(single, F.try_variant_get(F.col(tmp), "$[0]", "variant"))).drop(tmp)


def variant_kind(value: Column) -> Column:
    """Type name of a VARIANT value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID, ..."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    """True for a JSON object, False for any other JSON value, NULL when there is none."""
    return F.when(value.isNotNull(), F.schema_of_variant(value).startswith("OBJECT"))


def object_keys(obj: Column) -> Column:
    """Top-level keys of a parsed object in code-point order; NULL when it is not an object."""
    return F.when(is_object(obj), F.array_sort(F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))))


def has_key(obj: Column, key: str) -> Column:
    """Key presence: a key whose value is JSON null still counts as present."""
    return F.try_variant_get(obj, f"$.{_quote(key)}", "variant").isNotNull()


def has_value(obj: Column, key: str) -> Column:
    """Key present with a non-null value."""
    field = F.try_variant_get(obj, f"$.{_quote(key)}", "variant")
    return field.isNotNull() & ~F.is_variant_null(field)


def field(obj: Column, key: str, type_: str | None = None) -> Column:
    """A field cast to ``type_`` (NULL when absent, null or not convertible), or as VARIANT."""
    path = f"$.{_quote(key)}"
    return F.try_variant_get(obj, path, type_ or "variant")


def text_field(obj: Column, key: str) -> Column:
    """A field rendered as text: strings as they are, other scalars as their JSON text."""
    return field(obj, key, "string")


def number_field(obj: Column, key: str) -> Column:
    """A field as DOUBLE only when it is a JSON number; strings, booleans and nulls give NULL."""
    value = field(obj, key)
    return F.when(F.schema_of_variant(value).rlike(_NUMERIC_SCHEMA), F.try_variant_get(value, "$", "double"))


def is_number(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).rlike(_NUMERIC_SCHEMA), F.lit(False))


def parse_utc_timestamp(text: Column) -> Column:
    """ISO-8601 text (``T`` or space, ``Z`` or offset, naive means UTC) to TIMESTAMP; NULL if unparseable."""
    return text.try_cast("timestamp")


def _quote(key: str) -> str:
    if key.replace("_", "").isalnum():
        return key
    return "['" + key.replace("'", "\\'") + "']"
