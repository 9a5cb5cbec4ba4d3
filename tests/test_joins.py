"""The size check of lookups."""

from __future__ import annotations

from leadtime.functions.joins import fits_broadcast


def test_size_check_sends_one_number_a_partition(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/buyers.parquet").select("customer_id").repartition(5)
    rows = table.count()
    assert fits_broadcast(table, rows) and not fits_broadcast(table, rows - 1)
    # DataFrame.count runs this aggregate.
    plan = table.groupBy().count()._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "Limit" not in plan
