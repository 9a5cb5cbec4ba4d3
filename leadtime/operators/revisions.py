"""Orders brought up to date from the feed of their later revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVISED = ("order_status", "order_delivered_customer_date", "order_estimated_delivery_date")


def apply_revisions(purchases: DataFrame, revisions: DataFrame) -> DataFrame:
    """``purchases`` in the state of their latest revision, with ``revision_count``.

    A revision states the whole later state, so its nulls replace earlier
    values too. ``revisions`` has one row per revision; the highest id wins,
    whatever order they arrived in.
    """
    latest = revisions.groupBy("order_id").agg(
        F.max_by(F.struct(*REVISED), "revision_id").alias("_latest"),
        F.count("revision_id").alias("_revisions"),
    )
    joined = purchases.join(latest, "order_id", "left").withColumn(
        "revision_count", F.coalesce("_revisions", F.lit(0).cast("long"))
    )
    revised = {c: F.when(F.col("revision_count") > 0, F.col(f"_latest.{c}")).otherwise(F.col(c)) for c in REVISED}
    return joined.withColumns(revised).select(*purchases.columns, "revision_count")


def unknown_revisions(revisions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Raw revision rows whose order is not among ``purchases``, with a reason."""
    unknown = revisions.join(purchases.select("order_id"), "order_id", "left_anti")
    return unknown.withColumn("reason", F.lit("no such purchase"))
