"""City holidays that miss their place because of its spelling.

Two texts are at most one edit apart exactly when they share one of the keys
built here, so the comparison of all pairs becomes an equi-join.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(text: str) -> str:
    """``text`` without accents, case and surrounding white space."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn").lower().strip()


def edit_keys(text: str, swaps: bool) -> list[str]:
    """Keys that two texts share if and only if they are equal or one edit apart, ``swaps`` being set for one of them.

    Each key starts with its kind: a text itself or what an edit on the one side makes of it (=),
    a text lacking a character (-), and a text with one character masked at a given place.
    """
    cut = [text[:i] + text[i + 1 :] for i in range(len(text))]
    keys = [f"{i}:{text[:i]}\0{text[i + 1 :]}" for i in range(len(text))] + ["=" + text]
    if not swaps:
        return list(dict.fromkeys(keys + ["-" + c for c in cut]))
    swapped = [text[:i] + text[i + 1] + text[i] + text[i + 2 :] for i in range(len(text) - 1)]
    return list(dict.fromkeys([*keys, "-" + text, *("=" + x for x in cut + swapped)]))


def _keyed(cities: DataFrame, column: str, swaps: bool) -> DataFrame:
    @F.pandas_udf("folded string, keys array<string>")
    def keys(texts: pd.Series) -> pd.DataFrame:
        folded = [fold(t) for t in texts]
        return pd.DataFrame({"folded": folded, "keys": [edit_keys(t, swaps) for t in folded]})

    found = cities.withColumn("_found", keys(column))
    return found.select(*cities.columns, F.col("_found.folded").alias(f"{column}_folded"), F.explode("_found.keys").alias("key"))


def misspelled_holiday_cities(calendar: DataFrame, buyers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Holiday cities and the stored city texts that equal them but for accents, case and at most one edit.

    Customers and sellers are counted per stored text first, so the comparison works on
    distinct texts only.
    """
    holiday = calendar.filter(F.col("holiday_type") == "City").select("holiday_city_lower").dropna().distinct()
    none = F.lit(0).cast("bigint")
    stored = (
        buyers.groupBy(F.col("customer_city").alias("stored_city")).agg(F.count(F.lit(1)).alias("customers")).withColumn("sellers", none)
        .unionByName(merchants.groupBy(F.col("seller_city").alias("stored_city")).agg(F.count(F.lit(1)).alias("sellers")).withColumn("customers", none))
        .filter(F.col("stored_city").isNotNull())
        .groupBy("stored_city").agg(F.sum("customers").alias("customer_count"), F.sum("sellers").alias("seller_count"))
    )
    near = _keyed(holiday, "holiday_city_lower", True).join(_keyed(stored, "stored_city", False), "key")
    edits = F.when(F.col("holiday_city_lower_folded") == F.col("stored_city_folded"), 0).otherwise(1)
    near = near.filter(F.col("holiday_city_lower") != F.col("stored_city"))
    return near.select("holiday_city_lower", "stored_city", edits.alias("edits"), "customer_count", "seller_count").distinct()
