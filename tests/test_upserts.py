"""Incremental feature upkeep equals the full build, whatever the batch split."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from leadtime.plans import features as f
from leadtime.plans import upserts
from leadtime.sources.schemas import ORDER_TABLES
from leadtime.sources.tables import read_raw
from tests.compare import assert_same_rows


def _split(spark, source_dir: str, out: str, parts: int) -> list[str]:
    """Each raw order table split by a hash of whole rows, so lines and
    payments of an order often arrive in a later batch than its purchase."""
    dirs = [f"{out}/batch-{i}" for i in range(parts)]
    for name in ORDER_TABLES:
        raw = read_raw(spark, source_dir, name)
        part = F.pmod(F.xxhash64(*raw.columns), F.lit(parts))
        for i, d in enumerate(dirs):
            raw.filter(part == i).write.mode("overwrite").parquet(f"{d}/{name}.parquet")
    return dirs


def test_batches_with_a_restart_equal_the_full_build(spark, sf_dir, duck):
    base = tempfile.mkdtemp(prefix="upsert-")
    dirs = _split(spark, sf_dir, f"{base}/batches", 3)
    table = f"{base}/table"
    first = upserts.upsert_batches(spark, dirs[:2], sf_dir, table, buckets=8)
    assert first.count() == first.select("order_id").distinct().count()
    assert upserts.last_committed(spark, table) == 1
    final = upserts.upsert_batches(spark, dirs, sf_dir, table, buckets=8)
    assert upserts.last_committed(spark, table) == 2
    assert final.count() == final.select("order_id").distinct().count()
    assert_same_rows(final, duck, f.DELIVERY_FEATURE_BUILD_SQL)


def test_replaying_a_committed_batch_changes_nothing(spark, sf_dir, duck):
    base = tempfile.mkdtemp(prefix="upsert-")
    dirs = _split(spark, sf_dir, f"{base}/batches", 2)
    table = f"{base}/table"
    upserts.upsert_batches(spark, dirs, sf_dir, table, buckets=4)
    upserts.apply_batch(spark, dirs[1], 1, sf_dir, table, buckets=4)
    assert_same_rows(upserts.read_features(spark, table), duck, f.DELIVERY_FEATURE_BUILD_SQL)


def test_a_batch_writes_one_file_a_bucket(spark, sf_dir):
    base = tempfile.mkdtemp(prefix="upsert-")
    for name in ORDER_TABLES:
        read_raw(spark, sf_dir, name).repartition(6).write.parquet(f"{base}/batch/{name}.parquet")
    table = f"{base}/table"
    upserts.upsert_batches(spark, [f"{base}/batch"], sf_dir, table, buckets=4)
    for written in [f"{table}/features", *(f"{table}/raw/{name}" for name in ORDER_TABLES)]:
        assert len(spark.read.parquet(written).inputFiles()) == 4
