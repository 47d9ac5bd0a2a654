"""Every named query runs over the odd tables (nulls, repeated rows and keys) and keeps its columns."""

from __future__ import annotations

import inspect
import os

import pytest

from thermospark import queries

NAMES = sorted(
    name
    for name, fn in vars(queries).items()
    if inspect.isfunction(fn) and fn.__module__ == queries.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
)


@pytest.mark.parametrize("name", NAMES)
def test_query_runs_on_odd_tables(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    df = getattr(queries, name)(spark, root)
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    assert rows is not None
