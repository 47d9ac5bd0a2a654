"""Results do not depend on how the data is partitioned or on adaptive execution."""

from __future__ import annotations

import pytest

from thermospark import queries


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_scale_settings_size_partitions():
    from thermospark.session import scale_settings

    s = scale_settings(20 * (1 << 40))
    assert s["spark.sql.shuffle.partitions"] == str(20 * 4096)
    assert s["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
    assert scale_settings(1)["spark.sql.shuffle.partitions"] == "1"
    assert scale_settings(0)["spark.sql.shuffle.partitions"] == "1"


@pytest.mark.parametrize("name", ["excursions"])
def test_same_result_with_small_scan_splits(spark, sf001, name):
    from thermospark.session import scale_settings

    fn = getattr(queries, name)
    base = _rows(fn(spark, sf001))
    small = scale_settings(5 << 20, partition_bytes=64 << 10)
    saved = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        assert _rows(fn(spark, sf001)) == base
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
