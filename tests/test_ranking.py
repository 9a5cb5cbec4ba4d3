"""Global positions, against a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadtime.functions.ranking import numbered


def test_positions_follow_one_global_order(spark):
    rows = spark.range(5000, numPartitions=7).select("id", (F.col("id") * 7919 % 13).alias("key"))
    found = {(r.key, r.id): r.position for r in numbered(rows, F.desc("key"), "id").collect()}
    expected = sorted(found, key=lambda r: (-r[0], r[1]))
    assert [found[r] for r in expected] == list(range(1, 5001))


def test_no_rows_and_equal_rows(spark):
    rows = spark.createDataFrame([(None,), (None,), (1,)], "key int")
    assert sorted(r.position for r in numbered(rows, "key").collect()) == [1, 2, 3]
    assert numbered(rows.limit(0), "key").count() == 0
