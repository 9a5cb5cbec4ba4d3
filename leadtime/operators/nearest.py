"""Nearest places of a kind, and how much nearer than the actual seller another one was.

Distances are searched from large cells to small ones. Each asked place drops a cell as soon
as some other cell is certain to hold a nearer point, so it never meets all points of its kind,
however far away they are.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtime.functions.joins import fits_broadcast, lookup
from leadtime.operators.distances import great_circle_km
from leadtime.session import run_folder
from leadtime.sources.sinks import write_and_reload

# Each step halves the cells' sides as often as stated: about 800, 200 and 50 km.
CELL_BITS = (3, 5, 7)
AXES = ("x", "y", "z")
# Squared straight-line distances on the unit sphere are right to far less than this, about six metres.
SLACK = 1e-12


def _on_sphere(lat: str, lng: str) -> dict[str, Column]:
    """The place as a point in space, where cells have neither poles nor a date line."""
    lat, lng = F.radians(lat), F.radians(lng)
    return {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}


def _cell(bits: int) -> Column:
    """The number of the cell that holds ``x``, ``y`` and ``z``, with sides of 2 ** -bits."""
    return reduce(lambda found, c: found * 4096 + F.floor((F.col(c) + 1) * 2**bits), AXES, F.lit(0).cast("long"))


def nearest_km(asked: DataFrame, points: DataFrame, key: list[str], kind: str) -> DataFrame:
    """``key`` of every row of ``asked`` with ``nearest_km``, the distance to the nearest of ``points`` of its ``kind``.

    Both tables have ``lat``, ``lng`` and ``kind``, without nulls. ``key`` includes ``kind`` and tells the
    asked rows apart. Rows without any point of their kind are left out. ``points`` is read once for each
    size of cells, so pass a written table.
    """
    sent = F.broadcast if fits_broadcast(points) else lambda df: df
    points = points.withColumns(_on_sphere("lat", "lng"))
    found = asked.select(*key, "lat", "lng").withColumns(_on_sphere("lat", "lng")).withColumn("_cell", F.lit(0).cast("long"))
    columns, above = found.columns[:-1], F.lit(0).cast("long")
    for bits in CELL_BITS:
        ends = [end(c).alias(f"{name}_{c}") for c in AXES for name, end in (("least", F.min), ("most", F.max))]
        cells = points.groupBy(kind, above.alias("_cell"), _cell(bits).alias("_inner")).agg(*ends)
        below, beyond = ({c: F.col(f"least_{c}") - F.col(c) for c in AXES}, {c: F.col(c) - F.col(f"most_{c}") for c in AXES})
        at_least = reduce(add, (F.pow(F.greatest(below[c], beyond[c], F.lit(0.0)), 2) for c in AXES))
        at_most = reduce(add, (F.pow(F.greatest(F.abs(below[c]), F.abs(beyond[c])), 2) for c in AXES))
        met = found.join(sent(cells), [kind, "_cell"]).withColumns({"_at_least": at_least, "_at_most": at_most})
        met = met.withColumn("_sure", F.min("_at_most").over(Window.partitionBy(*key)))
        found = met.filter(F.col("_at_least") <= F.col("_sure") + SLACK).select(*columns, F.col("_inner").alias("_cell"))
        above = _cell(bits)
    ends = points.select(kind, above.alias("_cell"), F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"))
    km = great_circle_km(*(F.col(c) for c in ("lat", "lng", "to_lat", "to_lng")))
    return found.join(sent(ends), [kind, "_cell"]).groupBy(*key).agg(F.min(km).alias("nearest_km"))


def nearest_seller_gap(
    purchases: DataFrame, lines: DataFrame, buyers: DataFrame, merchants: DataFrame, products: DataFrame, locations: DataFrame
) -> DataFrame:
    """Per customer zip prefix and product category, how far goods came and how near a seller of the category was.

    ``locations`` comes from :func:`leadtime.operators.distances.prefix_locations`. Lines count if their product has
    a category and both places are located. A seller offers a category if any line, of whatever order, says so.
    """
    spark, kind, customer = lines.sparkSession, "product_category_name", "customer_zip_code_prefix"
    place = lambda prefix, side: locations.select(F.col("prefix").alias(prefix), F.col("lat").alias(f"{side}lat"), F.col("lng").alias(f"{side}lng"))
    sellers = lookup(merchants.select("seller_id", "seller_zip_code_prefix"), place("seller_zip_code_prefix", "seller_"), "seller_zip_code_prefix", "inner")
    customers = lookup(buyers.select("customer_id", customer), place(customer, ""), customer, "inner")
    categorised = lookup(lines.select("order_id", "product_id", "seller_id"), products.select("product_id", kind).dropna(), "product_id", "inner")
    sold = lookup(categorised, sellers, "seller_id", "inner")
    offers = sold.select(kind, F.col("seller_lat").alias("lat"), F.col("seller_lng").alias("lng")).distinct()
    offers = write_and_reload(spark, offers, run_folder(spark, "category_sellers"))
    bought = lookup(purchases.select("order_id", "customer_id"), customers, "customer_id", "inner")
    km = great_circle_km(*(F.col(c) for c in ("lat", "lng", "seller_lat", "seller_lng")))
    trips = sold.join(bought, "order_id").groupBy(customer, kind, "lat", "lng").agg(F.count(F.lit(1)).alias("line_count"), F.avg(km).alias("mean_distance_km"))
    trips = write_and_reload(spark, trips, run_folder(spark, "category_trips"))
    near = nearest_km(trips, offers, [customer, kind], kind).withColumnRenamed("nearest_km", "nearest_distance_km")
    return trips.drop("lat", "lng").join(near, [customer, kind])
