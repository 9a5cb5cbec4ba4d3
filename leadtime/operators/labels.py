"""Delivery-duration labels: the model's target and the shop's own estimate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.functions.columns import hours_between


# An undelivered order with one of these states is no longer on its way.
NOT_UNDER_WAY = ("delivered", "canceled", "unavailable")


def is_under_way() -> Column:
    """Whether a cleaned purchase is still to be delivered."""
    closed = F.coalesce(F.col("order_status").isin(*NOT_UNDER_WAY), F.lit(False))
    return F.col("order_delivered_customer_date").isNull() & ~closed


def delivery_labels(purchases: DataFrame, *keep: str) -> DataFrame:
    """Hours from purchase to actual and to estimated delivery, per order.

    Durations are signed: a delivery stamped before its purchase (a clock
    error in the source) gives a negative value and is kept. An undelivered
    order has a null actual duration. No order is filtered by status.
    Columns named in ``keep`` are carried along after the labels.
    """
    return purchases.select(
        "order_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        hours_between("order_delivered_customer_date", "order_purchase_timestamp").alias(
            "label_actual_delivery_duration"
        ),
        hours_between("order_estimated_delivery_date", "order_purchase_timestamp").alias(
            "label_estimated_delivery_duration"
        ),
        *keep,
    )


def negative_duration_orders(labels: DataFrame) -> DataFrame:
    """Orders whose delivery is stamped before their purchase."""
    return labels.filter(F.col("label_actual_delivery_duration") < 0).select(
        "order_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "label_actual_delivery_duration",
    )
