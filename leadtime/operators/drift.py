"""How far the distribution of each numeric column moved from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtime.functions.columns import month_end
from leadtime.functions.joins import broadcast_if_small
from leadtime.functions.ranking import running_totals
from leadtime.operators.profiling import numeric_columns


def feature_drift(features: DataFrame) -> DataFrame:
    """The Kolmogorov-Smirnov distance of every column and month from the latest earlier month with values.

    Equal values are counted together first. Each month's counts then enter two comparisons, as the later and
    as the earlier one, and running totals over all ranges of values give both distribution functions.
    """
    entries = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in numeric_columns(features)))
    dated = features.filter(F.col("order_purchase_timestamp").isNotNull()).select(month_end("order_purchase_timestamp").alias("month_end"), F.inline(entries))
    counts = dated.filter(F.col("value").isNotNull()).groupBy("column_name", "month_end", "value").agg(F.count(F.lit(1)).alias("n"))
    months = counts.groupBy("column_name", "month_end").agg(F.sum("n").alias("value_count"))
    by_column = Window.partitionBy("column_name").orderBy("month_end")
    pairs = months.select(
        "*", F.lag("month_end").over(by_column).alias("previous_month_end"), F.lag("value_count").over(by_column).alias("previous_count")
    ).filter(F.col("previous_month_end").isNotNull())
    following = months.select("column_name", "month_end", F.lead("month_end").over(by_column).alias("_next"))
    small = broadcast_if_small(following)
    sides = counts.join(small, ["column_name", "month_end"]).select(
        "column_name",
        "value",
        F.inline(F.array(
            F.struct(F.col("month_end"), F.col("n").alias("later"), F.lit(0).cast("bigint").alias("earlier")),
            F.struct(F.col("_next").alias("month_end"), F.lit(0).cast("bigint").alias("later"), F.col("n").alias("earlier")),
        )),
    )
    merged = sides.filter(F.col("month_end").isNotNull()).groupBy("column_name", "month_end", "value").agg(
        F.sum("later").alias("later"), F.sum("earlier").alias("earlier")
    )
    upto = running_totals(merged, ["column_name", "month_end"], "value", ["later", "earlier"])
    apart = F.abs(F.col("later") / F.col("value_count") - F.col("earlier") / F.col("previous_count"))
    compared = upto.join(broadcast_if_small(pairs), ["column_name", "month_end"])
    return compared.groupBy("column_name", "month_end", "previous_month_end", "value_count", "previous_count").agg(F.max(apart).alias("distance"))
