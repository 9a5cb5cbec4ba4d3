"""Access to the cleaned tables of one export folder.

:class:`DeliveryData` reads each raw table with its declared schema and
cleans it the first time it is asked for. It holds lazy DataFrames only;
nothing is collected or cached unless a job asks for it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leadtime.operators.holidays import holiday_windows, window_days
from leadtime.sources import ingest
from leadtime.sources.tables import read_raw


class DeliveryData:
    """Raw and cleaned tables of the marketplace export in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name, self.fmt)

    @cached_property
    def purchases(self) -> DataFrame:
        return ingest.clean_purchases(self.raw("purchases"))

    @cached_property
    def revisions(self) -> DataFrame:
        return ingest.clean_revisions(self.raw("purchase_revisions"))

    @cached_property
    def order_lines(self) -> DataFrame:
        return ingest.clean_order_lines(self.raw("order_lines"))

    @cached_property
    def payments(self) -> DataFrame:
        return ingest.clean_payments(self.raw("payments"))

    @cached_property
    def buyers(self) -> DataFrame:
        return ingest.clean_buyers(self.raw("buyers"))

    @cached_property
    def merchants(self) -> DataFrame:
        return ingest.clean_merchants(self.raw("merchants"))

    @cached_property
    def products(self) -> DataFrame:
        return ingest.clean_products(self.raw("products"))

    @cached_property
    def geolocation(self) -> DataFrame:
        return ingest.clean_geolocation(self.raw("geolocation"))

    @cached_property
    def holidays(self) -> DataFrame:
        return ingest.clean_holidays(self.raw("holidays"))

    @cached_property
    def states(self) -> DataFrame:
        return ingest.clean_states(self.raw("states"))

    @cached_property
    def city_population(self) -> DataFrame:
        return ingest.clean_city_population(self.raw("city_population"))

    @cached_property
    def windows(self) -> DataFrame:
        return holiday_windows(self.holidays)

    def register_views(self) -> list[str]:
        """Name the cleaned tables and holiday windows as session views.

        After this call, ``spark.sql`` can query ``purchases``, ``order_lines``,
        ``payments``, ``buyers``, ``merchants``, ``products``, ``geolocation``,
        ``holidays``, ``states``, ``city_population``, ``holiday_windows`` and
        ``holiday_days`` (one row per window and day it covers, for matching
        purchase days with an equi-join instead of a range join) by name. The
        views are lazy plans over the exports, so SQL written against them
        gets the same pruning and pushdown as the DataFrame jobs. Returns the
        view names.
        """
        names = [*VIEW_TABLES, "holiday_windows", "holiday_days"]
        for name in VIEW_TABLES:
            getattr(self, name).createOrReplaceTempView(name)
        self.windows.createOrReplaceTempView("holiday_windows")
        window_days(self.windows).createOrReplaceTempView("holiday_days")
        return names


# Cleaned tables published as views by DeliveryData.register_views.
VIEW_TABLES = (
    "purchases",
    "order_lines",
    "payments",
    "buyers",
    "merchants",
    "products",
    "geolocation",
    "holidays",
    "states",
    "city_population",
)
