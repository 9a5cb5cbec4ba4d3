"""The order-grain feature table, its payment-grain form and the training table.

Plan shape of :func:`feature_table`:

* cleaned purchases, lines and payments are each hash partitioned by
  ``order_id`` once, when their repeated rows are removed (purchases are
  used twice, but both uses share that one exchange);
* lines take the purchase day of their order by a left join on that key,
  which adds no exchange, then look up product category and seller place
  (broadcast while those tables are small, else a shuffle join whose hot
  keys adaptive execution splits) and the holiday count tables;
* one aggregate per order computes all item-grain inputs and the per-line
  holiday matches together, again without an exchange;
* payment totals, line aggregates and purchase columns are joined on
  ``order_id`` without an exchange, and the buyer lookup and customer
  holiday counts come last.

Each raw table is read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.functions.columns import hours_between
from leadtime.functions.joins import DEFAULT_BROADCAST_ROWS, lookup
from leadtime.operators.holidays import WindowCounts
from leadtime.operators.orders import (
    enrich_lines,
    line_aggregates,
    order_payment_total,
    payment_value,
)

FEATURE_COLUMNS = [
    "order_id",
    "feat_total_payment_value",
    "feat_num_items_per_order",
    "feat_num_cat_per_order",
    "customer_id",
    "feat_customer_city",
    "feat_customer_state",
    "feat_num_sellers_per_order",
    "feat_num_seller_cities_per_order",
    "feat_customer_holiday_impact",
    "feat_seller_holiday_impact",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "order_purchase_timestamp",
    "label_actual_delivery_duration",
    "label_estimated_delivery_duration",
]

# Columns the training table drops: ids and dates the model does not use.
NOT_TRAINED_ON = ["customer_id", "order_delivered_customer_date", "order_estimated_delivery_date"]

# The model's seven inputs, in the order the forest receives them.
MODEL_INPUTS = [
    "feat_total_payment_value",
    "feat_num_items_per_order",
    "feat_num_cat_per_order",
    "feat_num_sellers_per_order",
    "feat_num_seller_cities_per_order",
    "feat_customer_holiday_impact",
    "feat_seller_holiday_impact",
]
TARGET = "label_actual_delivery_duration"


def _purchase_side(purchases: DataFrame) -> DataFrame:
    """Purchase day, timestamps and both labels per cleaned purchase."""
    return purchases.select(
        "order_id",
        F.lit(True).alias("is_purchase"),
        "customer_id",
        F.to_date("order_purchase_timestamp").alias("purchase_day"),
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "order_purchase_timestamp",
        hours_between("order_delivered_customer_date", "order_purchase_timestamp").alias(
            "label_actual_delivery_duration"
        ),
        hours_between("order_estimated_delivery_date", "order_purchase_timestamp").alias(
            "label_estimated_delivery_duration"
        ),
    )


def _line_side(
    purchases: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    merchants: DataFrame,
    counts: WindowCounts,
) -> DataFrame:
    """Item-grain inputs and per-line seller holiday matches, per order.

    Lines take the purchase day of their order through a left join on
    ``order_id``; both sides are already partitioned by that key, and the
    aggregate that follows uses the same partitioning.
    """
    days = purchases.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_day"))
    dated = lines.join(days, "order_id", "left")
    enriched = enrich_lines(dated, products, merchants)
    with_hits = counts.place_hits(enriched, "purchase_day", "seller_city", "seller_state", "line_hits")
    return line_aggregates(with_hits, F.sum("line_hits").alias("seller_line_hits"))


def _with_order_columns(
    keyed: DataFrame,
    purchases: DataFrame,
    lines: DataFrame,
    buyers: DataFrame,
    merchants: DataFrame,
    products: DataFrame,
    windows: DataFrame,
    max_rows: int,
) -> DataFrame:
    """``keyed`` (``order_id`` plus payment columns) with every other input.

    The buyer lookup comes last: when buyers are too many to broadcast, only
    the finished feature rows are shuffled by ``customer_id``.
    """
    counts = WindowCounts.from_windows(windows, max_rows)
    joined = keyed.join(
        _line_side(purchases, lines, products, merchants, counts), "order_id", "left"
    ).join(_purchase_side(purchases), "order_id", "left")
    located = lookup(
        joined,
        buyers.select("customer_id", "customer_city", "customer_state"),
        "customer_id",
        max_rows=max_rows,
    )
    with_customer = counts.place_hits(
        located, "purchase_day", "customer_city", "customer_state", "customer_hits"
    )
    with_national = counts.national_hits(with_customer, "purchase_day", "national_windows")
    # An order without lines still matches national windows once.
    seller_impact = F.coalesce(F.col("seller_line_hits"), F.col("national_windows"))
    return with_national.select(
        *keyed.columns,
        "feat_num_items_per_order",
        "feat_num_cat_per_order",
        "customer_id",
        F.col("customer_city").alias("feat_customer_city"),
        F.col("customer_state").alias("feat_customer_state"),
        "feat_num_sellers_per_order",
        "feat_num_seller_cities_per_order",
        F.when(F.col("is_purchase"), F.col("customer_hits"))
        .cast("bigint")
        .alias("feat_customer_holiday_impact"),
        F.when(F.col("is_purchase"), seller_impact).cast("bigint").alias("feat_seller_holiday_impact"),
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "order_purchase_timestamp",
        "label_actual_delivery_duration",
        "label_estimated_delivery_duration",
        "line_count",
    )


def feature_table(
    purchases: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    buyers: DataFrame,
    merchants: DataFrame,
    products: DataFrame,
    windows: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One row per order with a payment: every model input and both labels.

    Orders without payment are absent; payment orders missing from purchases
    are kept with null purchase-side columns. Each order appears once (the
    item-grain fan-out of a naive join is not reproduced).
    """
    totals = order_payment_total(payments).select("order_id", "feat_total_payment_value")
    return _with_order_columns(
        totals, purchases, lines, buyers, merchants, products, windows, max_rows
    ).select(*FEATURE_COLUMNS)


def feature_table_payment_grain(
    purchases: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    buyers: DataFrame,
    merchants: DataFrame,
    products: DataFrame,
    windows: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One row per payment, with ``row_weight`` standing for the fan-out.

    Joining item-grain inputs on ``order_id`` multiplies an order with ``p``
    payments and ``n`` lines into ``p * max(n, 1) ** 4`` rows. Here each
    payment appears once and ``row_weight = max(n, 1) ** 4`` carries that
    multiplicity, so weighted statistics match without repeating rows.
    """
    cols = _with_order_columns(
        payment_value(payments), purchases, lines, buyers, merchants, products, windows, max_rows
    )
    n = F.greatest(F.coalesce(F.col("line_count"), F.lit(0)), F.lit(1)).cast("bigint")
    return cols.select(
        "order_id",
        "payment_sequential",
        *FEATURE_COLUMNS[1:],
        (n * n * n * n).alias("row_weight"),
    )


def training_table(features: DataFrame) -> DataFrame:
    """Feature rows without unused ids and dates, complete rows only.

    ``order_id`` is kept so predictions can be joined back. A null in any of
    the twelve remaining columns drops the row, city and state included.
    """
    kept = features.drop(*NOT_TRAINED_ON)
    return kept.dropna(how="any", subset=[c for c in kept.columns if c != "order_id"])


def validation_flag(order_id, seed: int = 42, validation_percent: int = 20):
    """True for orders on the validation side of the seeded hash split.

    The first eight hex digits of ``md5('<seed>:' || order_id)`` are read as
    an unsigned integer; the order validates when it is below
    ``validation_percent`` modulo 100. It depends only on the id, so every
    run and partitioning assigns the same side.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), order_id))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (h % 100) < validation_percent


def with_side(training: DataFrame, seed: int = 42, validation_percent: int = 20) -> DataFrame:
    """``training`` with ``is_validation``, true for the hold-out orders.

    The side is a function of ``order_id`` alone, so it is a narrow column:
    fitting, scoring and evaluation filter on it without joining the table
    to its own split.
    """
    return training.withColumn(
        "is_validation", validation_flag(F.col("order_id"), seed, validation_percent)
    )


def train_validation_split(
    training: DataFrame, seed: int = 42, validation_percent: int = 20
) -> DataFrame:
    """Side of each training order: ``is_validation`` true for the hold-out."""
    return with_side(training, seed, validation_percent).select("order_id", "is_validation")
