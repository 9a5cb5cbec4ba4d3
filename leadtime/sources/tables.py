"""Readers for the raw exports, always with a declared schema.

Parquet exports are read with the declared schema, so Spark prunes columns
and pushes filters into the scan. CSV exports are read by header name: every
column arrives as text and is then cast by name, because a real export may
carry extra columns or a different column order than the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.sources.schemas import RAW


# CSV exports whose header names contain quoted line breaks; read by position.
POSITIONAL_CSV_TABLES = ("states",)


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(
    spark: SparkSession,
    source_dir: str,
    name: str,
    fmt: str = "parquet",
    multiline: bool = False,
) -> DataFrame:
    """One raw table under ``source_dir`` with its declared schema.

    CSV tables are read by header name, except those whose header spans
    several lines (:data:`POSITIONAL_CSV_TABLES`), which are read by position.
    """
    schema = RAW[name]
    path = table_path(source_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv" and name in POSITIONAL_CSV_TABLES:
        return read_csv_positional(spark, path, name)
    if fmt == "csv":
        return read_csv_by_header(spark, path, name, multiline=multiline)
    raise ValueError(f"unsupported format {fmt!r}")


def read_csv_by_header(
    spark: SparkSession, path: str, name: str, multiline: bool = False
) -> DataFrame:
    """A headered CSV read as text, then selected and cast by column name.

    No types are inferred. Values that do not fit the declared type become
    null rather than failing the job. ``multiline`` admits quoted fields with
    line breaks; such files cannot be split, so each is read by one task.
    """
    text = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    return text.select(
        [F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in RAW[name].fields]
    )


def read_csv_positional(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A CSV whose header names contain quoted line breaks, read by position.

    Read as multi-line CSV, the header is one record however many physical
    lines it spans; it is skipped and the declared names are applied by
    position. Multi-line files cannot be split, so each is read by one task:
    this suits the small reference tables it is meant for.
    """
    return (
        spark.read.schema(RAW[name])
        .option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
