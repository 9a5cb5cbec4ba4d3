"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = (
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
    "purchase_revisions",
)


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every raw table of ``source_dir`` as a view of its name."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df: DataFrame, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall())


# DuckDB type names of the Spark types the queries return.
DUCK_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
    "array<string>": "VARCHAR[]",
}


def spark_as_duck(simple: str) -> str:
    if simple.startswith("decimal"):
        return simple.upper().replace(" ", "")
    return DUCK_TYPES.get(simple, simple)


def assert_same_rows(df: DataFrame, con, sql: str, digits: int = 6) -> None:
    """Spark rows equal the SQL rows as multisets, with the same columns and types."""
    got, want = rows_of(df, digits), sql_rows(con, sql, digits)
    rel = con.sql(sql)
    assert rel.columns == df.columns, (df.columns, rel.columns)
    spark_types = [spark_as_duck(f.dataType.simpleString()) for f in df.schema.fields]
    duck_types = [str(t).replace(" ", "") for t in rel.types]
    assert spark_types == duck_types, list(zip(df.columns, spark_types, duck_types))
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
