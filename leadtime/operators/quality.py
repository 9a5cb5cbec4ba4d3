"""Data-quality checks on the raw and cleaned order tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.functions.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def orders_without_payment(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Cleaned purchases with no payment row; they vanish from the features.

    Both sides are partitioned by ``order_id`` when cleaned, so the anti join
    adds no exchange.
    """
    return purchases.join(payments.select("order_id"), "order_id", "left_anti").select(
        "order_id", "order_status", "order_purchase_timestamp"
    )


def reference_check(
    name: str,
    referring: DataFrame,
    ref: str,
    keys: DataFrame,
    key: str,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One row counting rows of ``referring`` whose ``ref`` has no ``key``.

    Rows are first counted per referenced value with map-side combining, so a
    value held by a large share of the rows (one seller has a tenth of all
    lines) shrinks to one row per task before anything is shuffled. Only the
    distinct values are then looked up among the keys.
    """
    per_value = referring.groupBy(F.col(ref).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    known = keys.select(F.col(key).alias("ref")).distinct().withColumn("known", F.lit(True))
    matched = per_value.join(broadcast_if_small(known, max_rows, bound=keys), "ref", "left")
    return matched.agg(
        F.lit(name).alias("reference"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("null_rows"),
        F.coalesce(
            F.sum(F.when(F.col("ref").isNotNull() & F.col("known").isNull(), F.col("n"))),
            F.lit(0),
        )
        .cast("bigint")
        .alias("orphan_rows"),
    )


def orphan_references(
    purchases: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    buyers: DataFrame,
    products: DataFrame,
    merchants: DataFrame,
) -> DataFrame:
    """Rows pointing at a record that does not exist, per reference."""
    checks = [
        reference_check("order_lines.order_id", lines, "order_id", purchases, "order_id"),
        reference_check("payments.order_id", payments, "order_id", purchases, "order_id"),
        reference_check("purchases.customer_id", purchases, "customer_id", buyers, "customer_id"),
        reference_check("order_lines.product_id", lines, "product_id", products, "product_id"),
        reference_check("order_lines.seller_id", lines, "seller_id", merchants, "seller_id"),
    ]
    return reduce(DataFrame.unionByName, checks)


def repeated_rows(name: str, raw: DataFrame) -> DataFrame:
    """Row count, distinct rows and repeats of one table, nulls equal.

    Grouping by every column combines copies map-side, so a row repeated
    many times costs one row per task in the shuffle.
    """
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))


def duplicate_rows_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows in each raw table."""
    return reduce(DataFrame.unionByName, [repeated_rows(n, t) for n, t in raw_tables.items()])


def table_preview(purchases: DataFrame, rows: int = 20) -> DataFrame:
    """The ``rows`` cleaned purchases with the smallest ids, repeatably.

    Ids compare as byte strings. Spark keeps only the top rows of each task
    and merges them, so no partition is sorted in full.
    """
    return purchases.orderBy("order_id").limit(rows)
