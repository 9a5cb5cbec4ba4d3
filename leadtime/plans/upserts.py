"""Incremental upkeep of the feature table as raw order rows arrive in batches.

A batch is a folder holding new rows of the raw order tables (purchases,
order_lines, payments; any of them may be missing). The calendar, buyers,
merchants and products are read whole from a reference folder. For each
batch, in order:

1. its raw rows are appended to a history of raw rows, partitioned by a hash
   bucket of ``order_id`` and by batch id (written with overwrite of exactly
   those partitions, so replaying a batch replaces rather than repeats it);
2. the orders it touches are rebuilt from their whole history, reading only
   the buckets they fall in;
3. in those buckets, untouched orders are kept and touched ones replaced:
   the merged buckets are staged, then swapped into the feature table with
   dynamic partition overwrite, so each ``order_id`` appears once at every
   commit;
4. the batch id is recorded in a commit log.

A restart resumes after the last committed batch; a batch that stopped
half-way is simply done again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.operators import dataset
from leadtime.operators.holidays import holiday_windows
from leadtime.sources import ingest
from leadtime.sources.schemas import ORDER_TABLES, RAW
from leadtime.sources.tables import read_raw

DEFAULT_BUCKETS = 64


def order_bucket(order_id, buckets: int):
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("int")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def last_committed(spark: SparkSession, table_dir: str) -> int:
    """The highest committed batch id, or -1 when none is committed."""
    commits = _read_or_none(spark, f"{table_dir}/commits")
    if commits is None:
        return -1
    top = commits.agg(F.max("batch_id")).head()[0]
    return -1 if top is None else int(top)


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], RAW[name])


def _batch_table(spark: SparkSession, batch_dir: str, name: str) -> DataFrame:
    try:
        return read_raw(spark, batch_dir, name)
    except AnalysisException:
        return _empty(spark, name)


def apply_batch(
    spark: SparkSession,
    batch_dir: str,
    batch_id: int,
    reference_dir: str,
    table_dir: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Fold one batch of raw order rows into the feature table."""
    overwrite_parts = {"partitionOverwriteMode": "dynamic"}
    batch = {name: _batch_table(spark, batch_dir, name) for name in ORDER_TABLES}
    for name, rows in batch.items():
        (
            rows.withColumn("bucket", order_bucket(F.col("order_id"), buckets))
            .withColumn("batch_id", F.lit(batch_id))
            # Gathered by bucket first: every task would otherwise write a file for each bucket.
            .repartition(buckets, "bucket")
            .write.mode("overwrite")
            .options(**overwrite_parts)
            .partitionBy("bucket", "batch_id")
            .parquet(f"{table_dir}/raw/{name}")
        )

    touched = (
        batch["purchases"].select("order_id")
        .unionByName(batch["order_lines"].select("order_id"))
        .unionByName(batch["payments"].select("order_id"))
        .filter(F.col("order_id").isNotNull())
        .distinct()
    )
    # At most ``buckets`` small integers.
    touched_buckets = [
        r[0] for r in touched.select(order_bucket(F.col("order_id"), buckets)).distinct().collect()
    ]
    if not touched_buckets:
        _commit(spark, table_dir, batch_id)
        return

    def history(name: str) -> DataFrame:
        rows = _read_or_none(spark, f"{table_dir}/raw/{name}")
        if rows is None:
            return _empty(spark, name)
        kept = rows.filter(F.col("bucket").isin(touched_buckets) & (F.col("batch_id") <= batch_id))
        return kept.select(*RAW[name].fieldNames()).join(touched, "order_id", "left_semi")

    reference = {
        name: read_raw(spark, reference_dir, name)
        for name in ("buyers", "merchants", "products", "holidays")
    }
    fresh = dataset.feature_table(
        ingest.clean_purchases(history("purchases")),
        ingest.clean_order_lines(history("order_lines")),
        ingest.clean_payments(history("payments")),
        ingest.clean_buyers(reference["buyers"]),
        ingest.clean_merchants(reference["merchants"]),
        ingest.clean_products(reference["products"]),
        holiday_windows(ingest.clean_holidays(reference["holidays"])),
    ).withColumn("bucket", order_bucket(F.col("order_id"), buckets))

    current = _read_or_none(spark, f"{table_dir}/features")
    merged = fresh
    if current is not None:
        kept = current.filter(F.col("bucket").isin(touched_buckets)).join(
            touched, "order_id", "left_anti"
        )
        merged = kept.unionByName(fresh)
    staging = f"{table_dir}/staging/batch_id={batch_id}"
    merged.write.mode("overwrite").parquet(staging)
    (
        spark.read.parquet(staging)
        .repartition(buckets, "bucket")
        .write.mode("overwrite")
        .options(**overwrite_parts)
        .partitionBy("bucket")
        .parquet(f"{table_dir}/features")
    )
    _commit(spark, table_dir, batch_id)


def _commit(spark: SparkSession, table_dir: str, batch_id: int) -> None:
    marker = spark.createDataFrame([(batch_id,)], "batch_id bigint").withColumn(
        "committed_at", F.current_timestamp()
    )
    marker.write.mode("overwrite").parquet(f"{table_dir}/commits/batch={batch_id}")


def upsert_batches(
    spark: SparkSession,
    batch_dirs: list[str],
    reference_dir: str,
    table_dir: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Apply every batch after the last committed one; return the feature table."""
    start = last_committed(spark, table_dir) + 1
    for batch_id in range(start, len(batch_dirs)):
        apply_batch(spark, batch_dirs[batch_id], batch_id, reference_dir, table_dir, buckets)
    return read_features(spark, table_dir)


def read_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current feature table, in the order-grain feature columns."""
    return spark.read.parquet(f"{table_dir}/features").select(*dataset.FEATURE_COLUMNS)
