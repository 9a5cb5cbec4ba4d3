"""Structured Streaming jobs over raw export files as they arrive.

Each job reads new Parquet files of one raw table from a folder (files whose
names start with the table name, or part files in folders named so), keeps its
progress and its state in a checkpoint folder, and writes to sinks that tolerate
restarts:

* the typed purchases and the quarantine use the file sink, whose commit log
  makes every micro-batch appear exactly once;
* running aggregates go through ``foreachBatch``, writing each batch under
  its batch id with overwrite, so a batch replayed after a failure replaces
  its own output instead of adding to it.

Repeats are removed with stateful de-duplication on the key and no
watermark: a copy arriving however late still meets its first occurrence,
and no row is ever dropped for being late. The state then holds every key
seen; on a cluster run it in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so it spills to disk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadtime.functions.columns import distinct_count, month_end
from leadtime.functions.joins import lookup
from leadtime.operators.holidays import WindowCounts, holiday_windows
from leadtime.session import run_folder
from leadtime.sources import ingest
from leadtime.sources.ingest import with_ctes
from leadtime.sources.schemas import RAW
from leadtime.sources.tables import read_raw


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job reads, writes and keeps its progress."""

    source: str
    output: str
    checkpoint: str


def raw_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet files of one table in ``folder``, with the declared schema.

    ``<name>*.parquet`` may be a file or, as Spark writes tables, a folder of part files.
    """
    reader = spark.readStream.schema(RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _start(writer, checkpoint: str, until_done: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_done else writer
    return writer


def purchase_ingest_stream(
    spark: SparkSession,
    folders: StreamFolders,
    max_files_per_trigger: int | None = None,
    until_done: bool = True,
) -> list[StreamingQuery]:
    """Typed, de-duplicated purchases and the quarantine, continuously.

    Two queries share the source: one appends cleaned purchases that parse,
    keeping the first row of each ``order_id`` across all batches; the other
    appends raw rows whose purchase time does not parse, with the reason.
    """
    raw = raw_stream(spark, folders.source, "purchases", max_files_per_trigger)
    parsed = ingest.parse_purchases(raw).filter(F.col("order_purchase_timestamp").isNotNull())
    typed = parsed.dropDuplicates(["order_id"])
    quarantine = ingest.quarantine_purchases(raw)
    queries = [
        _start(
            typed.writeStream.format("parquet").option("path", f"{folders.output}/purchases"),
            f"{folders.checkpoint}/purchases",
            until_done,
        ).start(),
        _start(
            quarantine.writeStream.format("parquet").option(
                "path", f"{folders.output}/quarantine"
            ),
            f"{folders.checkpoint}/quarantine",
            until_done,
        ).start(),
    ]
    if until_done:
        for q in queries:
            _finish(q)
    return queries


def _overwrite_batch(path: str):
    """A ``foreachBatch`` writer that stores each batch under its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_per_key(changes: DataFrame, key: str) -> DataFrame:
    """The newest row of every key in a change log partitioned by ``batch_id``."""
    cols = [c for c in changes.columns if c not in (key, "batch_id")]
    newest = changes.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("row")
    )
    return newest.select(key, *[F.col(f"row.{c}").alias(c) for c in cols])


def order_item_features_stream(
    spark: SparkSession,
    folders: StreamFolders,
    max_files_per_trigger: int | None = None,
    until_done: bool = True,
) -> StreamingQuery:
    """Distinct item numbers and sellers per order, kept current.

    The aggregate keeps the set of item numbers and sellers of each order in
    its state (bounded by the order's lines); each batch emits the orders it
    changed, which land in a change log keyed by batch id. Repeated lines do
    not change a distinct count, so they need no separate de-duplication.
    """
    lines = raw_stream(spark, folders.source, "order_lines", max_files_per_trigger)
    counts = lines.groupBy("order_id").agg(
        distinct_count("order_item_id").alias("feat_num_items_per_order"),
        distinct_count("seller_id").alias("feat_num_sellers_per_order"),
    )
    query = _start(
        counts.writeStream.outputMode("update").foreachBatch(
            _overwrite_batch(f"{folders.output}/changes")
        ),
        folders.checkpoint,
        until_done,
    ).start()
    if until_done:
        _finish(query)
    return query


def monthly_order_volume_stream(
    spark: SparkSession,
    folders: StreamFolders,
    max_files_per_trigger: int | None = None,
    until_done: bool = True,
) -> StreamingQuery:
    """Distinct orders per purchase month, late and repeated rows included.

    Orders are de-duplicated across batches, then counted per month; the
    complete result (one row per month) is written for every batch.
    """
    raw = raw_stream(spark, folders.source, "purchases", max_files_per_trigger)
    parsed = ingest.parse_purchases(raw).filter(F.col("order_purchase_timestamp").isNotNull())
    counts = (
        parsed.dropDuplicates(["order_id"])
        .groupBy(month_end("order_purchase_timestamp").alias("month_end"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    query = _start(
        counts.writeStream.outputMode("complete").foreachBatch(
            _overwrite_batch(f"{folders.output}/snapshots")
        ),
        folders.checkpoint,
        until_done,
    ).start()
    if until_done:
        _finish(query)
    return query


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The rows of the newest complete snapshot in a ``batch_id`` log."""
    newest = snapshots.agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(F.broadcast(newest), "batch_id", "left_semi").drop("batch_id")


def customer_holiday_impact_stream(
    spark: SparkSession,
    folders: StreamFolders,
    reference_dir: str,
    max_files_per_trigger: int | None = None,
    until_done: bool = True,
) -> StreamingQuery:
    """Customer holiday impact per order as purchases arrive.

    Purchases are de-duplicated across batches and joined, without state, to
    the fixed buyer table and the holiday count tables read from
    ``reference_dir``. Both static sides go through the size-checked
    broadcast, so a micro-batch never re-shuffles a small buyer table; a
    buyer table past the limit is joined by a shuffle of each batch.
    """
    raw = raw_stream(spark, folders.source, "purchases", max_files_per_trigger)
    parsed = ingest.parse_purchases(raw).filter(F.col("order_purchase_timestamp").isNotNull())
    orders = parsed.dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("purchase_day")
    )
    buyers = read_raw(spark, reference_dir, "buyers").select(
        "customer_id", "customer_city", "customer_state"
    )
    counts = WindowCounts.from_windows(
        holiday_windows(ingest.clean_holidays(read_raw(spark, reference_dir, "holidays")))
    )
    located = lookup(orders, buyers, "customer_id")
    impact = counts.place_hits(
        located, "purchase_day", "customer_city", "customer_state", "feat_customer_holiday_impact"
    ).select("order_id", F.col("feat_customer_holiday_impact").cast("bigint"))
    query = _start(
        impact.writeStream.format("parquet").option("path", f"{folders.output}/impact"),
        folders.checkpoint,
        until_done,
    ).start()
    if until_done:
        _finish(query)
    return query


# Queries over a folder of raw exports: each runs its stream over the files
# present until none is left, then returns the sink's contents.


def _folders(spark: SparkSession, source_dir: str, job: str) -> StreamFolders:
    base = run_folder(spark, job)
    return StreamFolders(source_dir, f"{base}/out", f"{base}/checkpoint")


def stream_purchase_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = _folders(spark, source_dir, "stream_purchases")
    purchase_ingest_stream(spark, folders)
    return spark.read.parquet(f"{folders.output}/purchases")


def stream_order_item_features(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = _folders(spark, source_dir, "stream_item_features")
    order_item_features_stream(spark, folders)
    return latest_per_key(spark.read.parquet(f"{folders.output}/changes"), "order_id")


def stream_monthly_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = _folders(spark, source_dir, "stream_monthly_volume")
    monthly_order_volume_stream(spark, folders)
    return latest_snapshot(spark.read.parquet(f"{folders.output}/snapshots"))


def stream_customer_holiday_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    folders = _folders(spark, source_dir, "stream_holiday_impact")
    customer_holiday_impact_stream(spark, folders, source_dir)
    return spark.read.parquet(f"{folders.output}/impact")


# DuckDB SQL stating the final result of the streams that differ from their
# batch counterparts.

STREAM_ORDER_ITEM_FEATURES_SQL = """
SELECT order_id, CAST(count(DISTINCT order_item_id) AS BIGINT) AS feat_num_items_per_order,
  CAST(count(DISTINCT seller_id) AS BIGINT) AS feat_num_sellers_per_order
FROM order_lines GROUP BY order_id"""

STREAM_MONTHLY_ORDER_VOLUME_SQL = with_ctes(ingest.CLEAN_PURCHASES_SQL) + """
SELECT CAST(last_day(order_purchase_timestamp) AS DATE) AS month_end,
  CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM clean_purchases GROUP BY 1"""
