"""How long orders stay undelivered, counting those still under way.

Delivery labels exist for delivered orders only, so plain means are too short
while slow orders are still on their way. The Kaplan-Meier estimate lets an open
order count for as long as it has been watched, and then leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtime.functions.columns import seconds_between
from leadtime.functions.joins import lookup
from leadtime.operators.labels import is_under_way

DAY_SECONDS = 86_400


def delivery_survival(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per customer state and day with a delivery: the orders at risk, those delivered, and the share still undelivered.

    Orders are reduced to counts per state and day before anything is summed up,
    so the windows see a few hundred rows a state, however many orders it has.
    """
    latest = F.max(F.greatest("order_purchase_timestamp", "order_delivered_customer_date"))
    now = F.lit(purchases.agg(latest.cast("string")).first()[0]).cast("timestamp_ntz")
    watched = purchases.filter(F.col("order_delivered_customer_date").isNotNull() | is_under_way())
    until = F.coalesce("order_delivered_customer_date", now)
    located = lookup(watched, buyers.select("customer_id", "customer_state"), "customer_id")
    days = F.floor(seconds_between(until, "order_purchase_timestamp") / DAY_SECONDS).cast("bigint")
    counts = located.groupBy("customer_state", days.alias("days")).agg(
        F.count("order_delivered_customer_date").alias("delivered_count"), F.count(F.lit(1)).alias("_leaving")
    )
    state = Window.partitionBy("customer_state")
    at_risk = counts.withColumn("at_risk", F.sum("_leaving").over(state.orderBy(F.desc("days"))))
    passed = F.product(1 - F.col("delivered_count") / F.col("at_risk")).over(state.orderBy("days"))
    # Days without a delivery multiply by 1.
    shares = at_risk.withColumn("undelivered_share", passed).filter("delivered_count > 0")
    return shares.select("customer_state", "days", "at_risk", "delivered_count", "undelivered_share")
