"""Python-compatible JSON text, computed in Arrow batches.

Some outputs are defined as the text Python's ``json`` module writes: key order
kept, ``", "`` and ``": "`` separators, floats in their shortest repr (``5.0``,
``1e-07``). Spark's VARIANT sorts keys and rewrites numbers, so these few
columns use a vectorized UDF around the standard library. Callers mask the
result with JVM-side validity checks; the UDFs only format.
"""

from __future__ import annotations

import hashlib
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship these functions by value, so Python workers need only the standard
# library and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _load_object(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@F.pandas_udf(StringType())
def object_text(texts: pd.Series) -> pd.Series:
    """A JSON object's text as ``json.dumps(obj, ensure_ascii=False)``; NULL for anything else."""

    def one(text):
        obj = _load_object(text)
        return None if obj is None else json.dumps(obj, ensure_ascii=False)

    return texts.map(one)


@F.pandas_udf(StringType())
def sorted_ascii_hash(texts: pd.Series) -> pd.Series:
    """SHA-256 of ``json.dumps(obj, sort_keys=True)`` (ASCII-escaped, spaced) of a JSON object."""

    def one(text):
        obj = _load_object(text)
        if obj is None:
            return None
        return hashlib.sha256(json.dumps(obj, sort_keys=True).encode("utf-8")).hexdigest()

    return texts.map(one)


@F.pandas_udf(StringType())
def compact_sorted_hash(texts: pd.Series) -> pd.Series:
    """SHA-256 of the compact, key-sorted, unescaped UTF-8 text of a JSON object."""

    def one(text):
        obj = _load_object(text)
        if obj is None:
            return None
        canonical = json.dumps(obj, ensure_ascii=False, sort_keys=True, separators=(",", ":"))
        return hashlib.sha256(canonical.encode("utf-8")).hexdigest()

    return texts.map(one)


@F.pandas_udf(StringType())
def envelope_payload_text(texts: pd.Series) -> pd.Series:
    """The ``payload`` object of an envelope as ``json.dumps(payload, ensure_ascii=False)``."""

    def one(text):
        env = _load_object(text)
        payload = None if env is None else env.get("payload")
        return json.dumps(payload, ensure_ascii=False) if isinstance(payload, dict) else None

    return texts.map(one)
