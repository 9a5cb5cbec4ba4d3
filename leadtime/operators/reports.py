"""Report tables: order volumes, state summaries and delivery-time series.

Every report is an aggregate with map-side combining, so a state holding a
large share of all orders is reduced inside each task before the shuffle.
Counts that must sit beside each order are computed by ``groupBy`` and
joined back through a broadcast of the (small, size-checked) result rather
than by a window over the state, which would move every order of the
largest state into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.functions.columns import mean_hours, month_end, seconds_between
from leadtime.functions.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, lookup
from leadtime.operators.holidays import WindowCounts
from leadtime.operators.labels import delivery_labels
from leadtime.operators.orders import with_category


def month_spine(df: DataFrame, ts: str) -> DataFrame:
    """One ``month_end`` per calendar month from the first to the last of ``ts``.

    The sequence runs over first days of months and is then moved to the
    last day; a sequence started on 28 February would skip month ends.
    """
    bounds = df.agg(
        F.min(F.trunc(F.to_date(ts), "month")).alias("lo"),
        F.max(F.trunc(F.to_date(ts), "month")).alias("hi"),
    )
    months = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("first_day")
    )
    return months.select(F.last_day("first_day").alias("month_end"))


def on_month_spine(df: DataFrame, ts: str, *aggs, fill_zero: tuple[str, ...] = ()) -> DataFrame:
    """Monthly aggregates of ``df`` by ``ts`` with empty months filled.

    Columns named in ``fill_zero`` (counts) become 0 in empty months; the
    others (means) stay null.
    """
    monthly = df.groupBy(month_end(ts).alias("month_end")).agg(*aggs)
    # One row per month in the data's time range: small by construction.
    filled = month_spine(df, ts).join(F.broadcast(monthly), "month_end", "left")
    names = [c for c in monthly.columns if c != "month_end"]
    return filled.select(
        "month_end",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in fill_zero else F.col(c)
            for c in names
        ],
    )


def monthly_order_volume(purchases: DataFrame) -> DataFrame:
    """Orders per purchase month; months without orders give 0."""
    return on_month_spine(
        purchases,
        "order_purchase_timestamp",
        F.count(F.lit(1)).alias("order_count"),
        fill_zero=("order_count",),
    )


def _with_buyer(purchases: DataFrame, buyers: DataFrame, how: str) -> DataFrame:
    return lookup(
        purchases,
        buyers.select("customer_id", "customer_unique_id", "customer_city", "customer_state"),
        "customer_id",
        how=how,
    )


def orders_by_state(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders per customer state, largest first; unknown customers drop out."""
    counts = (
        _with_buyer(purchases.select("order_id", "customer_id"), buyers, "inner")
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    return counts.orderBy(F.desc("order_count"), F.asc_nulls_last("customer_state"))


def orders_by_state_enriched(by_state: DataFrame, states: DataFrame) -> DataFrame:
    """State order counts with the state's reference attributes."""
    ref = broadcast_if_small(
        states.select(
            F.col("code").alias("customer_state"),
            "state_name",
            "capital",
            "largest_city",
            "area_km2",
            "population",
            "density",
            "gdp_millions",
            "hdi",
        )
    )
    return by_state.join(ref, "customer_state", "inner").orderBy(
        F.desc("order_count"), F.asc_nulls_last("customer_state")
    )


def orders_with_state_count(
    purchases: DataFrame, buyers: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Each order with the number of orders from its customer's state.

    The per-state counts are one small aggregate (partial counts per task,
    then one row per state); it is persisted so that its size check and the
    join share one computation. Broadcasting it keeps a state that holds a
    large share of all orders from landing in a single join task.
    """
    located = _with_buyer(purchases.select("order_id", "customer_id"), buyers, "inner").select(
        "order_id", "customer_state"
    )
    per_state = (
        located.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("state_order_count"))
        .withColumnRenamed("customer_state", "count_state")
        .persist()
    )
    counts = broadcast_if_small(per_state, max_rows)
    joined = located.join(counts, located["customer_state"].eqNullSafe(counts["count_state"]))
    return joined.select("order_id", "customer_state", "state_order_count")


def headline_figures(
    raw_purchases: DataFrame, purchases: DataFrame, payments: DataFrame
) -> DataFrame:
    """Order rows (raw, repeats included), distinct orders and total paid."""
    parts = [
        raw_purchases.agg(F.count("order_id").cast("bigint").alias("order_rows")),
        purchases.agg(F.count(F.lit(1)).cast("bigint").alias("distinct_orders")),
        payments.agg(
            F.bround(F.sum("payment_value"), 2).cast("decimal(38,2)").alias("total_payment_value")
        ),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(
        F.max("order_rows").alias("order_rows"),
        F.max("distinct_orders").alias("distinct_orders"),
        F.max("total_payment_value").alias("total_payment_value"),
    )


def _labels_by_state(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    return _with_buyer(delivery_labels(purchases, "customer_id"), buyers, "left")


def _mean_actual_hours() -> Column:
    return mean_hours(seconds_between("order_delivered_customer_date", "order_purchase_timestamp"))


def _mean_estimated_hours() -> Column:
    return mean_hours(seconds_between("order_estimated_delivery_date", "order_purchase_timestamp"))


def late_delivery_rate_by_state(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Share of delivered orders arriving after the estimated day, per state."""
    delivered = _labels_by_state(purchases, buyers).filter(
        F.col("order_delivered_customer_date").isNotNull()
    )
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return (
        delivered.groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_count"),
            F.count(F.when(late, 1)).alias("late_count"),
            _mean_actual_hours().alias("mean_actual_hours"),
            _mean_estimated_hours().alias("mean_estimated_hours"),
        )
        .select(
            "customer_state",
            "delivered_count",
            "late_count",
            (F.col("late_count") / F.col("delivered_count")).alias("late_share"),
            "mean_actual_hours",
            "mean_estimated_hours",
        )
    )


def monthly_actual_vs_estimated(purchases: DataFrame) -> DataFrame:
    """Monthly order and delivery counts with mean actual and estimated hours.

    Means are taken over whole seconds (see :func:`mean_hours`), so they do
    not depend on how rows are spread over tasks.
    """
    return on_month_spine(
        delivery_labels(purchases),
        "order_purchase_timestamp",
        F.count(F.lit(1)).alias("order_count"),
        F.count("label_actual_delivery_duration").alias("delivered_count"),
        _mean_actual_hours().alias("mean_actual_hours"),
        _mean_estimated_hours().alias("mean_estimated_hours"),
        fill_zero=("order_count", "delivered_count"),
    )


def approx_distinct_buyers_by_state(
    purchases: DataFrame, buyers: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Exact orders and approximate distinct buyers per state (HyperLogLog++).

    The sketch is merged map-side, so memory per task stays fixed however
    many buyers a state has.
    """
    located = _with_buyer(purchases.select("order_id", "customer_id"), buyers, "inner")
    return located.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.approx_count_distinct("customer_unique_id", rsd=relative_error).alias(
            "approx_unique_buyers"
        ),
    )


def approx_delivery_quantiles_by_state(
    purchases: DataFrame, buyers: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery hours per state.

    ``percentile_approx`` keeps a mergeable summary per group whose rank
    error is at most ``1 / accuracy`` of the group size.
    """
    delivered = _labels_by_state(purchases, buyers).filter(
        F.col("label_actual_delivery_duration").isNotNull()
    )
    q = F.percentile_approx("label_actual_delivery_duration", [0.5, 0.9, 0.99], accuracy)
    return (
        delivered.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("delivered_count"), q.alias("q"))
        .select(
            "customer_state",
            "delivered_count",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def state_holiday_delivery(
    purchases: DataFrame, buyers: DataFrame, windows: DataFrame
) -> DataFrame:
    """Orders, deliveries and mean delivery hours by state and holiday count.

    Labels, customer place and holiday count are all per-order projections
    and broadcast lookups of one pass over the purchases; the only shuffle
    is the final aggregate.
    """
    labelled = delivery_labels(
        purchases, "customer_id", F.to_date("order_purchase_timestamp").alias("purchase_day")
    )
    located = _with_buyer(labelled, buyers, "left")
    counts = WindowCounts.from_windows(windows)
    per_order = counts.place_hits(
        located, "purchase_day", "customer_city", "customer_state", "customer_holiday_impact"
    )
    return per_order.groupBy(
        "customer_state", F.col("customer_holiday_impact").cast("bigint").alias("customer_holiday_impact")
    ).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count("label_actual_delivery_duration").alias("delivered_count"),
        _mean_actual_hours().alias("mean_actual_hours"),
    )


def monthly_delivery_comparison(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Monthly means of predicted, actual and estimated hours by purchase month.

    ``predictions`` (one row per scored order) takes the purchase time and the
    estimated duration from ``training`` by ``order_id``; each order weighs
    once.
    """
    scored = predictions.select("order_id", "predictions", "label_actual_delivery_duration").join(
        training.select(
            "order_id", "order_purchase_timestamp", "label_estimated_delivery_duration"
        ),
        "order_id",
    )
    return on_month_spine(
        scored,
        "order_purchase_timestamp",
        F.count(F.lit(1)).alias("order_count"),
        F.avg("predictions").alias("mean_predicted_hours"),
        F.avg("label_actual_delivery_duration").alias("mean_actual_hours"),
        F.avg("label_estimated_delivery_duration").alias("mean_estimated_hours"),
        fill_zero=("order_count",),
    )


def _delivery_summary(pairs: DataFrame, purchases: DataFrame, key: str) -> DataFrame:
    """Per ``key``: lines, orders, delivered orders, mean hours and late share.

    ``pairs`` holds one row per (``key``, ``order_id``) with its line count,
    so an order weighs once per key. Orders missing from ``purchases`` are
    left out. Totals are combined map-side before the only shuffle on
    ``key``, so a key holding a large share of all lines reaches the final
    aggregate as one partial row per task. ``late_share`` is the share of
    orders with both durations whose actual hours exceed the estimated hours.
    Means are taken over whole seconds, so they do not depend on how rows
    are spread over tasks.
    """
    durations = purchases.select(
        "order_id",
        seconds_between("order_delivered_customer_date", "order_purchase_timestamp").alias(
            "actual"
        ),
        seconds_between("order_estimated_delivery_date", "order_purchase_timestamp").alias(
            "estimated"
        ),
    )
    joined = pairs.join(durations, "order_id")
    both = F.col("actual").isNotNull() & F.col("estimated").isNotNull()
    judged = F.count(F.when(both, F.lit(1)))
    late = F.count(F.when(both & (F.col("actual") > F.col("estimated")), F.lit(1)))
    return joined.groupBy(key).agg(
        F.sum("lines").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.count("actual").cast("bigint").alias("delivered_orders"),
        mean_hours("actual").alias("mean_actual_hours"),
        mean_hours("estimated").alias("mean_estimated_hours"),
        F.when(judged > 0, late / judged).alias("late_share"),
    )


def seller_delivery_performance(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller: lines, orders, delivered orders, mean hours and late share.

    Lines collapse to (seller, order) pairs inside their ``order_id``
    partitioning and join the purchase durations on the same partitioning;
    see :func:`_delivery_summary` for the columns.
    """
    pairs = lines.groupBy("seller_id", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    return _delivery_summary(pairs, purchases, "seller_id")


def category_delivery_hours(
    purchases: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Per product category: lines, orders, delivered orders, mean hours and late share.

    Lines of products without a category, or of unknown products, form the
    null category. Columns as in :func:`_delivery_summary`.
    """
    categorised = with_category(lines.select("order_id", "product_id"), products)
    pairs = categorised.groupBy("product_category_name", "order_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return _delivery_summary(pairs, purchases, "product_category_name")


def holiday_hits_by_scope(hits: DataFrame) -> DataFrame:
    """Holiday matches per purchase month, role and holiday scope.

    ``hits`` is the stacked customer and seller hit table. ``hit_count``
    counts matches (a seller order line inside two windows counts twice);
    ``orders_hit`` counts the distinct orders among them. Both are combined
    map-side, and the distinct count is keyed by the order as well, so no
    month or scope gathers its orders in one task.
    """
    return hits.groupBy(
        month_end("purchase_day").alias("month_end"), "role", "holiday_type"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("hit_count"),
        F.countDistinct("order_id").cast("bigint").alias("orders_hit"),
    )
