"""Positions and running totals in one global order, found by all tasks together.

A global order is built by range partitioning and sorting once. What concerns
rows of other ranges, such as how many come before, is then worked out from one
small row for each range, so no task ever holds more than its own range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtime.session import run_folder
from leadtime.sources.sinks import write_and_reload

# monotonically_increasing_id puts the partition above so many bits that number its rows.
ROW_BITS = 33


def ranged(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` written in the given order, with ``range`` and ``place``.

    All rows of a range come before those of the next one, and ``place`` numbers the
    rows within a range from 1. Name enough columns in ``order`` to tell rows apart: rows
    equal in all of them share a range, in no fixed order.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id())
    ordered = write_and_reload(spark, ordered, run_folder(spark, "ranged"))
    place = F.col("_at").bitwiseAND((1 << ROW_BITS) - 1) + 1
    return ordered.withColumns({"range": F.shiftright("_at", ROW_BITS), "place": place}).drop("_at")


def numbered(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """``df`` with ``name``: 1, 2, 3, ... in the given order over all partitions."""
    rows = ranged(df, *order)
    counts = rows.groupBy("range").agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select("range", (F.sum("_rows").over(Window.orderBy("range")) - F.col("_rows")).alias("_before"))
    joined = rows.join(F.broadcast(starts), "range")
    return joined.withColumn(name, F.col("_before") + F.col("place")).drop("range", "place", "_before")


def running_totals(df: DataFrame, group: list[str], order: str, values: list[str]) -> DataFrame:
    """``df`` with each of ``values`` summed up within its group, over all rows up to the own one.

    A group may hold any share of the rows: its ranges are summed side by side. The
    columns of ``group`` must not be null.
    """
    rows = ranged(df, *group, order)
    # A range meets few groups or one large one, so this has about as many rows as there are ranges and groups.
    sums = rows.groupBy("range", *group).agg(*(F.sum(c).alias(f"_{c}") for c in values))
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("range", *group, *(F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in values))
    within = Window.partitionBy("range", *group).orderBy("place")
    summed = rows.withColumns({c: F.sum(c).over(within) for c in values}).join(before, ["range", *group])
    return summed.withColumns({c: F.col(c) + F.col(f"_{c}") for c in values}).select(*df.columns)
