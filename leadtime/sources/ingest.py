"""Cleaning of the raw exports into typed tables.

Each ``clean_*`` function takes a raw table (text timestamps, as exported)
and returns the typed table the feature jobs use. Where a row cannot be used
it is not silently dropped: the matching ``quarantine_*`` function returns
those rows unchanged, with the reason, so they can be written beside the
typed table and inspected.

Repeated rows are removed with one shuffle. For order lines and payments the
shuffle is keyed by ``order_id``; every order-grain feature that follows
groups by that key, so Spark reuses the partitioning instead of shuffling
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.functions.parsing import (
    blank_to_null,
    decimal_number,
    separated_integer,
    strict_timestamp,
    us_date,
)

PURCHASE_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _trimmed_lower(c: str):
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def parse_purchases(raw: DataFrame) -> DataFrame:
    """Purchases with status trimmed and lower-cased and timestamps parsed."""
    return raw.select(
        "order_id",
        "customer_id",
        _trimmed_lower("order_status").alias("order_status"),
        *[strict_timestamp(c).alias(c) for c in PURCHASE_TIMES],
    )


def clean_purchases(raw: DataFrame) -> DataFrame:
    """One typed row per order whose purchase time parses.

    The order status is trimmed and lower-cased (``DELIVERED `` becomes
    ``delivered``); ids are kept exactly. The other timestamps become null
    where they do not parse. Rows sharing an ``order_id`` are whole-row
    copies, so removing repeated rows leaves one per id. Repeats are removed
    after hashing rows to partitions by ``order_id``: the result keeps that
    partitioning, and the key-only aggregate needs no sort.
    """
    parsed = parse_purchases(raw).filter(F.col("order_purchase_timestamp").isNotNull())
    return parsed.repartition("order_id").distinct()


def quarantine_purchases(raw: DataFrame) -> DataFrame:
    """Raw purchase rows whose purchase time does not parse, with a reason."""
    bad = strict_timestamp("order_purchase_timestamp").isNull()
    return raw.filter(bad).withColumn("reason", F.lit("unparseable order_purchase_timestamp"))


def clean_revisions(raw: DataFrame) -> DataFrame:
    """Later states of orders, one row per revision, cleaned like purchases."""
    typed = raw.select(
        "order_id",
        "revision_id",
        _trimmed_lower("order_status").alias("order_status"),
        *[strict_timestamp(c).alias(c) for c in PURCHASE_TIMES[-2:]],
    )
    return typed.repartition("order_id").distinct()


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Distinct typed order lines, hash partitioned by ``order_id``.

    Rows equal in all seven columns collapse to one; lines that reuse an item
    number but differ elsewhere all stay. Only the shipping limit is parsed.
    """
    typed = raw.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        strict_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        "price",
        "freight_value",
    )
    return typed.repartition("order_id").distinct()


def clean_payments(raw: DataFrame) -> DataFrame:
    """One payment per (order_id, payment_sequential), partitioned by order.

    Rows sharing that pair are whole-row copies, so removing repeated rows
    leaves one per pair. Payments of unknown orders are kept.
    """
    return raw.repartition("order_id").distinct()


def clean_buyers(raw: DataFrame) -> DataFrame:
    """Buyer records with text unchanged: matching later compares exact text."""
    return raw.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )


def clean_merchants(raw: DataFrame) -> DataFrame:
    """Seller records with text unchanged, state suffixes in city included."""
    return raw.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def clean_products(raw: DataFrame) -> DataFrame:
    """Product id and category; a missing category stays null."""
    return raw.select("product_id", "product_category_name")


def _typed_holidays(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("holiday_type"),
        F.col("state").alias("holiday_state"),
        F.col("city_lower").alias("holiday_city_lower"),
        us_date("holiday_date").alias("holiday_date"),
        F.col("english_name"),
        F.col("local_name"),
    )


def clean_holidays(raw: DataFrame) -> DataFrame:
    """The calendar with real dates, columns prefixed ``holiday_``.

    The prefix keeps calendar columns from clashing with order columns of the
    same name (Spark resolves names case-insensitively). Repeated calendar
    rows are kept: each counts as its own holiday.
    """
    return _typed_holidays(raw).filter(F.col("holiday_date").isNotNull())


def quarantine_holidays(raw: DataFrame) -> DataFrame:
    """Raw calendar rows with a malformed or impossible date, with a reason."""
    return raw.filter(us_date("holiday_date").isNull()).withColumn(
        "reason", F.lit("unparseable holiday_date")
    )


def clean_states(raw: DataFrame) -> DataFrame:
    """State reference rows with separator-formatted numbers parsed."""
    return raw.select(
        "code",
        "state_name",
        "capital",
        "largest_city",
        separated_integer("area_km2").alias("area_km2"),
        separated_integer("population").alias("population"),
        decimal_number("density").alias("density"),
        separated_integer("gdp_millions").alias("gdp_millions"),
        decimal_number("hdi").alias("hdi"),
    )


def clean_city_population(raw: DataFrame) -> DataFrame:
    """City reference rows: blank state codes become null, counts parsed."""
    return raw.select(
        blank_to_null("state_abbrev").alias("state_abbrev"),
        "state",
        "city_lower",
        "city",
        separated_integer("city_population").alias("city_population"),
    )


def clean_geolocation(raw: DataFrame) -> DataFrame:
    """Location records as exported; repeats are kept."""
    return raw


# SQL twins of the cleaning steps above, in DuckDB's dialect, over the raw
# tables registered as views under their own names. Query tests compose them
# as common table expressions.

TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)

CLEAN_PURCHASES_SQL = f"""
clean_purchases AS (
  SELECT DISTINCT order_id, customer_id,
    lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) AS order_status,
    {TIMESTAMP_SQL.format(c='order_purchase_timestamp')} AS order_purchase_timestamp,
    {TIMESTAMP_SQL.format(c='order_approved_at')} AS order_approved_at,
    {TIMESTAMP_SQL.format(c='order_delivered_carrier_date')} AS order_delivered_carrier_date,
    {TIMESTAMP_SQL.format(c='order_delivered_customer_date')} AS order_delivered_customer_date,
    {TIMESTAMP_SQL.format(c='order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM purchases
  WHERE {TIMESTAMP_SQL.format(c='order_purchase_timestamp')} IS NOT NULL
)"""

CLEAN_ORDER_LINES_SQL = f"""
clean_lines AS (
  SELECT DISTINCT order_id, order_item_id, product_id, seller_id,
    {TIMESTAMP_SQL.format(c='shipping_limit_date')} AS shipping_limit_date,
    price, freight_value
  FROM order_lines
)"""

CLEAN_PAYMENTS_SQL = """
clean_payments AS (
  SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
  FROM payments
)"""

CLEAN_HOLIDAYS_SQL = """
clean_holidays AS (
  SELECT * FROM (
    SELECT holiday_type, state AS holiday_state, city_lower AS holiday_city_lower,
      CASE WHEN regexp_full_match(holiday_date, '\\d{1,2}/\\d{1,2}/\\d{4}')
        THEN CAST(try_strptime(holiday_date, '%m/%d/%Y') AS DATE) END AS holiday_date,
      english_name, local_name
    FROM holidays
  ) WHERE holiday_date IS NOT NULL
)"""

SEPARATED_INTEGER_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{1,3}}(,\\d{{3}})*') "
    "THEN CAST(replace({c}, ',', '') AS BIGINT) END"
)
DECIMAL_SQL = "CASE WHEN regexp_full_match({c}, '-?\\d+(\\.\\d+)?') THEN CAST({c} AS DOUBLE) END"

CLEAN_STATES_SQL = f"""
clean_states AS (
  SELECT code, state_name, capital, largest_city,
    {SEPARATED_INTEGER_SQL.format(c='area_km2')} AS area_km2,
    {SEPARATED_INTEGER_SQL.format(c='population')} AS population,
    {DECIMAL_SQL.format(c='density')} AS density,
    {SEPARATED_INTEGER_SQL.format(c='gdp_millions')} AS gdp_millions,
    {DECIMAL_SQL.format(c='hdi')} AS hdi
  FROM states
)"""

CLEAN_CITY_POPULATION_SQL = f"""
clean_city_population AS (
  SELECT CASE WHEN regexp_full_match(state_abbrev, '\\s*') THEN NULL ELSE state_abbrev END
      AS state_abbrev,
    state, city_lower, city,
    {SEPARATED_INTEGER_SQL.format(c='city_population')} AS city_population
  FROM city_population
)"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining the given common table expressions."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
