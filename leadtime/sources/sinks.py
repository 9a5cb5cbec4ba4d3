"""Writers for typed tables, quarantines, feature tables and predictions.

Outputs are written whole with ``mode("overwrite")``: a rerun after a stop
replaces any partial output instead of appending duplicates. Spark's file
committer only publishes a table once every task has succeeded, so a lost
executor costs a task retry, never a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` to ``path``, replacing what a previous run left there."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table.

    Reading the written table back cuts the lineage: later steps start from
    the files instead of recomputing the whole plan, and a lost executor
    never forces a recomputation from the raw exports.
    """
    write_table(df, path)
    return spark.read.parquet(path)


# Quotes are doubled, so backslashes stay; only an unquoted empty field is null.
LOSSLESS_CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Stands for a null while parsing. Spark's default is the empty string, which would make both null.
NULL_WHEN_READ = "\0"
# Text may hold line breaks, so a file is read by one task; this bounds its size.
CSV_ROWS_PER_FILE = 1_000_000


def export_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headered CSV, replacing earlier files, and return what the files hold.

    Nulls, empty strings, white space, quotes and line breaks in text and all
    digits of doubles survive. Timestamps are kept to the second.
    """
    writer = df.write.mode("overwrite").options(**LOSSLESS_CSV)
    writer.option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path)
    return spark.read.schema(df.schema).options(**LOSSLESS_CSV, multiLine=True, nullValue=NULL_WHEN_READ).csv(path)
