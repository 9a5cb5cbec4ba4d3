"""Matching of purchases to holiday windows by scope and place.

A holiday window is the holiday date plus or minus ``half_width`` days, both
ends included. A purchase day matches a window when it lies inside it and
the window applies to the place: every place for ``National`` rows, the same
state text for ``State`` rows and the same city text for ``City`` rows,
whatever the state. Text is compared exactly and a null place never matches.

Two plan shapes replace the range join:

* **Hits** (one row per match) expand every window into its days, broadcast
  that small calendar and join on the purchase day with the scope condition:
  a broadcast hash join instead of a nested-loop range join.
* **Impact** (matches per order) never materialises hits. The day calendar is
  reduced to three count tables keyed by (day), (day, state) and (day, city),
  and each order or line adds up three broadcast lookups. The probe side is
  neither shuffled nor grouped, so a state holding a large share of all
  orders cannot create a hot partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.functions.joins import (
    DEFAULT_BROADCAST_ROWS,
    broadcast_if_small,
    fits_broadcast,
    lookup,
)

# Half-width of a holiday window in days: the window covers the holiday and
# the three days either side.
HALF_WIDTH_DAYS = 3

NATIONAL, STATE, CITY = "National", "State", "City"


def holiday_windows(calendar: DataFrame, half_width: int = HALF_WIDTH_DAYS) -> DataFrame:
    """Each calendar row with the first and last day of its window."""
    return calendar.select(
        "holiday_type",
        "holiday_state",
        "holiday_city_lower",
        "holiday_date",
        F.date_sub("holiday_date", half_width).alias("holiday_week_start"),
        F.date_add("holiday_date", half_width).alias("holiday_week_end"),
    )


def window_days(windows: DataFrame) -> DataFrame:
    """One row per window and day it covers; repeated windows stay repeated."""
    return windows.withColumn(
        "day", F.explode(F.sequence("holiday_week_start", "holiday_week_end"))
    )


def applies_to_place(city: Column, state: Column) -> Column:
    """True when a window row applies to the given city and state."""
    return (
        (F.col("holiday_type") == NATIONAL)
        | ((F.col("holiday_type") == STATE) & (F.col("holiday_state") == state))
        | ((F.col("holiday_type") == CITY) & (F.col("holiday_city_lower") == city))
    )


def _calendar_side(windows: DataFrame, max_rows: int) -> DataFrame:
    days = window_days(windows)
    return F.broadcast(days) if fits_broadcast(days, max_rows) else days


def customer_regions(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Purchase day with the buyer's city and state, per order."""
    probe = purchases.select(
        "order_id", F.to_date("order_purchase_timestamp").alias("purchase_day"), "customer_id"
    )
    located = lookup(
        probe, buyers.select("customer_id", "customer_city", "customer_state"), "customer_id"
    )
    return located.select(
        "order_id",
        "purchase_day",
        "customer_id",
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    )


def seller_regions(purchases: DataFrame, lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Purchase day with the seller's city and state, per line of each order.

    A purchase without lines keeps one row with null line columns, so it can
    still match national windows. Lines of unknown orders are absent.
    """
    days = purchases.select(
        "order_id", F.to_date("order_purchase_timestamp").alias("purchase_day")
    )
    with_lines = days.join(
        lines.select("order_id", "order_item_id", "seller_id"), "order_id", "left"
    )
    located = lookup(
        with_lines, merchants.select("seller_id", "seller_city", "seller_state"), "seller_id"
    )
    return located.select(
        "order_id",
        "order_item_id",
        "seller_id",
        "purchase_day",
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
    )


def holiday_hits(
    regions: DataFrame, windows: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Every pairing of a region row with a window that applies to it.

    ``regions`` needs ``purchase_day``, ``city`` and ``state``; all its columns
    are kept, followed by the window's type and bounds and ``is_holiday`` = 1.
    """
    days = _calendar_side(windows, max_rows).select(
        "day",
        "holiday_type",
        "holiday_state",
        "holiday_city_lower",
        "holiday_week_start",
        "holiday_week_end",
    )
    cond = (regions["purchase_day"] == days["day"]) & applies_to_place(
        regions["city"], regions["state"]
    )
    return regions.join(days, cond, "inner").select(
        *[regions[c] for c in regions.columns],
        "holiday_type",
        "holiday_week_start",
        "holiday_week_end",
        F.lit(1).alias("is_holiday"),
    )


@dataclass(frozen=True)
class WindowCounts:
    """Number of windows covering each day, per scope and place."""

    national: DataFrame  # day, n_national
    by_state: DataFrame  # day, holiday_state, n_state
    by_city: DataFrame  # day, holiday_city_lower, n_city

    @classmethod
    def from_windows(
        cls, windows: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
    ) -> "WindowCounts":
        days = window_days(windows)
        national = (
            days.filter(F.col("holiday_type") == NATIONAL)
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_national"))
        )
        by_state = (
            days.filter(F.col("holiday_type") == STATE)
            .groupBy("day", "holiday_state")
            .agg(F.count(F.lit(1)).alias("n_state"))
        )
        by_city = (
            days.filter(F.col("holiday_type") == CITY)
            .groupBy("day", "holiday_city_lower")
            .agg(F.count(F.lit(1)).alias("n_city"))
        )
        if fits_broadcast(days, max_rows):
            # Each count table has at most one row per expanded calendar day.
            national, by_state, by_city = (F.broadcast(t) for t in (national, by_state, by_city))
        return cls(national, by_state, by_city)

    def national_hits(self, df: DataFrame, day: str, out: str) -> DataFrame:
        """``df`` with ``out``: national windows covering ``day`` (0 if none)."""
        n = self.national.select(F.col("day").alias(f"{out}_nd"), F.col("n_national").alias(f"{out}_n"))
        joined = df.join(n, F.col(day) == F.col(f"{out}_nd"), "left")
        return joined.select(*df.columns, F.coalesce(F.col(f"{out}_n"), F.lit(0)).alias(out))

    def place_hits(self, df: DataFrame, day: str, city: str, state: str, out: str) -> DataFrame:
        """``df`` with ``out``: windows covering ``day`` that apply to the place.

        Lookup columns get names derived from ``out``, so the same count
        tables can be joined several times into one plan.
        """
        n = self.national.select(
            F.col("day").alias(f"{out}_nd"), F.col("n_national").alias(f"{out}_n")
        )
        s = self.by_state.select(
            F.col("day").alias(f"{out}_sd"),
            F.col("holiday_state").alias(f"{out}_sk"),
            F.col("n_state").alias(f"{out}_s"),
        )
        c = self.by_city.select(
            F.col("day").alias(f"{out}_cd"),
            F.col("holiday_city_lower").alias(f"{out}_ck"),
            F.col("n_city").alias(f"{out}_c"),
        )
        joined = (
            df.join(n, F.col(day) == F.col(f"{out}_nd"), "left")
            .join(s, (F.col(day) == F.col(f"{out}_sd")) & (F.col(state) == F.col(f"{out}_sk")), "left")
            .join(c, (F.col(day) == F.col(f"{out}_cd")) & (F.col(city) == F.col(f"{out}_ck")), "left")
        )
        total = (
            F.coalesce(F.col(f"{out}_n"), F.lit(0))
            + F.coalesce(F.col(f"{out}_s"), F.lit(0))
            + F.coalesce(F.col(f"{out}_c"), F.lit(0))
        )
        return joined.select(*df.columns, total.alias(out))


def customer_holiday_impact(regions: DataFrame, counts: WindowCounts) -> DataFrame:
    """Windows applying to each order's customer place; 0 when none."""
    hits = counts.place_hits(regions, "purchase_day", "city", "state", "feat_customer_holiday_impact")
    return hits.select("order_id", "feat_customer_holiday_impact")


def seller_holiday_impact(seller_regions_df: DataFrame, counts: WindowCounts) -> DataFrame:
    """Item-level window matches per order, summed over the order's lines.

    Every line counts separately (three lines of one seller inside two
    national windows give 6); an order without lines matches national windows
    once through its single null row.
    """
    per_line = counts.place_hits(seller_regions_df, "purchase_day", "city", "state", "hits")
    return per_line.groupBy("order_id").agg(
        F.sum("hits").cast("bigint").alias("feat_seller_holiday_impact")
    )


def all_holiday_hits(customer_hits: DataFrame, seller_hits: DataFrame) -> DataFrame:
    """Customer and seller hits stacked, tagged by role; repeats kept."""
    cols = [
        "order_id",
        "order_item_id",
        "purchase_day",
        "city",
        "state",
        "holiday_type",
        "holiday_week_start",
        "holiday_week_end",
    ]
    customer = customer_hits.select(
        F.lit("customer").alias("role"),
        *[F.lit(None).cast("bigint").alias(c) if c == "order_item_id" else F.col(c) for c in cols],
    )
    seller = seller_hits.select(F.lit("seller").alias("role"), *cols)
    return customer.unionByName(seller)


def unmatched_holiday_places(
    calendar: DataFrame,
    buyers: DataFrame,
    merchants: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """State and city holidays whose place occurs among no customer or seller.

    The buyer and merchant tables are scanned once each with a semi join
    against the calendar's places (broadcast while the calendar has at most
    ``max_rows`` rows), so only the places that do occur reach the distinct
    step.
    """
    scoped = calendar.filter(F.col("holiday_type").isin(STATE, CITY)).select(
        "holiday_type",
        "holiday_state",
        "holiday_city_lower",
        F.when(F.col("holiday_type") == STATE, F.col("holiday_state"))
        .otherwise(F.col("holiday_city_lower"))
        .alias("place"),
    )

    def seen(kind: str, buyer_col: str, seller_col: str) -> DataFrame:
        wanted = broadcast_if_small(
            scoped.filter(F.col("holiday_type") == kind).select("place").distinct(),
            max_rows,
            bound=calendar,
        )
        observed = buyers.select(F.col(buyer_col).alias("place")).unionByName(
            merchants.select(F.col(seller_col).alias("place"))
        )
        return observed.join(wanted, "place", "left_semi").distinct().withColumn(
            "holiday_type", F.lit(kind)
        )

    places_seen = seen(STATE, "customer_state", "seller_state").unionByName(
        seen(CITY, "customer_city", "seller_city")
    )
    unmatched = scoped.join(places_seen, ["holiday_type", "place"], "left_anti")
    return unmatched.groupBy("holiday_type", "holiday_state", "holiday_city_lower").agg(
        F.count(F.lit(1)).alias("holiday_count")
    )


def distinct_locations(geolocation: DataFrame) -> DataFrame:
    """Distinct (state, city) pairs of the location records, exact text."""
    return geolocation.select("geolocation_state", "geolocation_city").distinct()
