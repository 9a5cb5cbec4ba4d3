"""How far the goods of an order travel, from the location records of zip prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtime.functions.joins import lookup
from leadtime.functions.ranking import ranged

EARTH_RADIUS_KM = 6371.0


def prefix_locations(geolocation: DataFrame) -> DataFrame:
    """``prefix``, ``lat`` and ``lng``: the medians over each prefix's distinct points.

    Points lacking a coordinate are left out. Medians keep rare points far
    outside the country from moving a prefix.
    """
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )
    return points.dropna().distinct().groupBy("prefix").agg(
        F.median("lat").alias("lat"), F.median("lng").alias("lng")
    )


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Haversine distance between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def customer_seller_distance(
    purchases: DataFrame, lines: DataFrame, buyers: DataFrame, merchants: DataFrame, locations: DataFrame
) -> DataFrame:
    """Per order, its located lines and their mean and largest distance to the customer.

    ``locations`` comes from :func:`prefix_locations`. Places are looked up per
    buyer and per merchant first, so that order rows join on ids alone.
    """
    place = lambda side: locations.select("prefix", *(F.col(c).alias(f"{side}_{c}") for c in ("lat", "lng")))
    customers = buyers.select("customer_id", F.col("customer_zip_code_prefix").alias("prefix"))
    customers = lookup(customers, place("customer"), "prefix", "inner").drop("prefix")
    sellers = merchants.select("seller_id", F.col("seller_zip_code_prefix").alias("prefix"))
    sellers = lookup(sellers, place("seller"), "prefix", "inner").drop("prefix")
    orders = lookup(purchases.select("order_id", "customer_id"), customers, "customer_id")
    sent = orders.join(lookup(lines.select("order_id", "seller_id"), sellers, "seller_id", "inner"), "order_id", "left")
    km = great_circle_km(*(F.col(f"{side}_{c}") for side in ("customer", "seller") for c in ("lat", "lng")))
    return sent.withColumn("km", km).groupBy("order_id").agg(
        F.count("km").alias("located_lines"),
        F.avg("km").alias("mean_distance_km"),
        F.max("km").alias("max_distance_km"),
    )


def nearest_known(asked: DataFrame, known: DataFrame) -> DataFrame:
    """``prefix`` of every row of ``asked`` with ``source_prefix``: the nearest in number of ``known``, the lower of two.

    Both have one row for each ``prefix``. They are put in one order, where the nearest known ones are the last
    known below and the first above, in the own range or in the ends of others.
    """
    both = asked.withColumn("asked", F.lit(True)).join(known.withColumn("known", F.col("prefix")), "prefix", "full")
    rows = ranged(both, "prefix")
    upto = Window.partitionBy("range").orderBy("prefix")
    onwards = upto.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    by_range = Window.orderBy("range")
    ends = rows.groupBy("range").agg(F.min("known").alias("first"), F.max("known").alias("last")).select(
        "range",
        F.max("last").over(by_range.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min("first").over(by_range.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
    )
    near = rows.withColumns({"below": F.max("known").over(upto), "above": F.min("known").over(onwards)}).filter("asked")
    near = near.join(F.broadcast(ends), "range")
    below, above = F.coalesce("below", "before"), F.coalesce("above", "after")
    nearer = F.when(below.isNull() | (above - F.col("prefix") < F.col("prefix") - below), above).otherwise(below)
    return near.select("prefix", nearer.alias("source_prefix"))


def zip_prefix_places(buyers: DataFrame, merchants: DataFrame, geolocation: DataFrame, locations: DataFrame) -> DataFrame:
    """Location, state and city of every customer and seller prefix, from the nearest prefix with location records.

    ``locations`` comes from :func:`prefix_locations`. A prefix takes the state and city that most of its distinct
    records name; ties go to the lower state, then city.
    """
    prefix = F.col("geolocation_zip_code_prefix").alias("source_prefix")
    asked = buyers.select(F.col("customer_zip_code_prefix").alias("prefix")).union(merchants.select("seller_zip_code_prefix"))
    known = geolocation.select(prefix.alias("prefix")).dropna().distinct()
    named = geolocation.distinct().groupBy(prefix, "geolocation_state", "geolocation_city").agg(F.count(F.lit(1)).alias("records"))
    most = F.min(F.struct(-F.col("records"), F.col("geolocation_state").alias("state"), F.col("geolocation_city").alias("city")))
    places = named.groupBy("source_prefix").agg(most.alias("_most")).join(
        locations.withColumnRenamed("prefix", "source_prefix"), "source_prefix", "left"
    )
    found = nearest_known(asked.dropna().distinct(), known).join(places, "source_prefix", "left")
    return found.select(
        F.col("prefix").alias("zip_prefix"),
        "source_prefix",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        "_most.state",
        "_most.city",
    )
