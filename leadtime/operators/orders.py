"""Order-grain model inputs built from payments, order lines and purchases.

All item-grain inputs are computed by one ``groupBy("order_id")`` over the
lines, looked up in products and merchants first. Distinct counts use
``size(collect_set(struct(value)))``: a missing value counts as one value,
each set holds at most one order's lines, and the aggregate is partial, so
map-side combining shrinks the data before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.functions.columns import distinct_count
from leadtime.functions.joins import lookup


def payment_value(payments: DataFrame) -> DataFrame:
    """Each payment's value as the payment input, unsummed (payment grain)."""
    return payments.select(
        "order_id",
        "payment_sequential",
        F.col("payment_value").cast("double").alias("feat_total_payment_value"),
    )


def order_payment_total(payments: DataFrame) -> DataFrame:
    """Exact decimal total and number of payments per order.

    The sum runs in decimal and is converted to double only at the end, so
    cents never drift. Payments of orders missing from purchases are kept.
    """
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("double").alias("feat_total_payment_value"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``lines`` with the product category of each line (null when unknown)."""
    return lookup(lines, products.select("product_id", "product_category_name"), "product_id")


def _with_seller_place(lines: DataFrame, merchants: DataFrame) -> DataFrame:
    return lookup(lines, merchants.select("seller_id", "seller_city", "seller_state"), "seller_id")


def items_per_order(lines: DataFrame) -> DataFrame:
    """Distinct item numbers per order; a reused item number counts once."""
    return lines.groupBy("order_id").agg(
        distinct_count("order_item_id").alias("feat_num_items_per_order")
    )


def categories_per_order(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct product categories per order, a missing category being one value."""
    return (
        with_category(lines.select("order_id", "product_id"), products)
        .groupBy("order_id")
        .agg(distinct_count("product_category_name").alias("feat_num_cat_per_order"))
    )


def sellers_per_order(lines: DataFrame) -> DataFrame:
    """Distinct seller ids per order, known to merchants or not."""
    return lines.groupBy("order_id").agg(
        distinct_count("seller_id").alias("feat_num_sellers_per_order")
    )


def seller_cities_per_order(lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Distinct seller city names per order, state ignored, unknown as one value."""
    return (
        _with_seller_place(lines.select("order_id", "seller_id"), merchants)
        .groupBy("order_id")
        .agg(distinct_count("seller_city").alias("feat_num_seller_cities_per_order"))
    )


def enrich_lines(lines: DataFrame, products: DataFrame, merchants: DataFrame) -> DataFrame:
    """Lines with product category and seller city and state looked up."""
    return _with_seller_place(with_category(lines, products), merchants)


def line_aggregates(enriched_lines: DataFrame, *extra) -> DataFrame:
    """All item-grain inputs of each order in one aggregate.

    ``line_count`` counts rows (not distinct item numbers); it sizes the
    fan-out of the payment-grain table. ``extra`` adds further aggregate
    columns computed over the same groups.
    """
    return enriched_lines.groupBy("order_id").agg(
        distinct_count("order_item_id").alias("feat_num_items_per_order"),
        distinct_count("product_category_name").alias("feat_num_cat_per_order"),
        distinct_count("seller_id").alias("feat_num_sellers_per_order"),
        distinct_count("seller_city").alias("feat_num_seller_cities_per_order"),
        F.count(F.lit(1)).alias("line_count"),
        *extra,
    )


def customer_location(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Customer id, city and state of each order, text exactly as stored."""
    located = lookup(
        purchases.select("order_id", "customer_id"),
        buyers.select("customer_id", "customer_city", "customer_state"),
        "customer_id",
    )
    return located.select(
        "order_id",
        "customer_id",
        F.col("customer_city").alias("feat_customer_city"),
        F.col("customer_state").alias("feat_customer_state"),
    )
