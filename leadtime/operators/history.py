"""What was known of a seller's deliveries when an order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtime.functions.columns import seconds_between

SUMS = ("deliveries", "seconds", "late")


def seller_history(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order and seller: count, mean hours and late share of the seller's earlier deliveries.

    A delivery becomes known once it is both purchased and delivered, and counts for
    orders placed strictly later. Orders and known deliveries are dealt by seller and
    day. Days are summed up from their totals, and only the rows of one day are put in
    order, so a seller with a large share of all orders is split over as many tasks as
    it has days.
    """
    pairs = lines.select("order_id", "seller_id").distinct().join(
        purchases.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"), "order_id"
    )
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    late = F.to_date(delivered) > F.to_date("order_estimated_delivery_date")
    asked = pairs.select("order_id", "seller_id", bought.alias("at"), *(F.lit(0).cast("bigint").alias(c) for c in SUMS))
    known = pairs.filter(delivered.isNotNull()).select(
        F.lit(None).cast("string").alias("order_id"),
        "seller_id",
        F.greatest(bought, delivered).alias("at"),
        F.lit(1).cast("bigint").alias("deliveries"),
        seconds_between(delivered, bought).alias("seconds"),
        F.coalesce(late, F.lit(False)).cast("bigint").alias("late"),
    )
    day = F.to_date("at")
    moments = asked.unionByName(known).withColumn("day", day)
    moments = moments.withColumn("second", seconds_between("at", F.col("day").cast("timestamp_ntz")))
    # Orders add nothing to a day's totals, but their days are among them.
    per_day = moments.groupBy("seller_id", "day").agg(*(F.sum(c).alias(f"day_{c}") for c in SUMS))
    upto = Window.partitionBy("seller_id").orderBy("day")
    before = per_day.select("seller_id", "day", *((F.sum(f"day_{c}").over(upto) - F.col(f"day_{c}")).alias(f"before_{c}") for c in SUMS))
    same_day = Window.partitionBy("seller_id", "day").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    summed = moments.withColumns({c: F.coalesce(F.sum(c).over(same_day), F.lit(0)) for c in SUMS}).filter(F.col("order_id").isNotNull())
    total = {c: F.col(c) + F.col(f"before_{c}") for c in SUMS}
    n = total["deliveries"]
    return summed.join(before, ["seller_id", "day"]).select(
        "order_id",
        "seller_id",
        n.alias("prior_deliveries"),
        F.when(n > 0, total["seconds"] / (F.lit(3600.0) * n)).alias("prior_mean_hours"),
        F.when(n > 0, total["late"] / n).alias("prior_late_share"),
    )
