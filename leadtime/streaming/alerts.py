"""Alerts for overdue orders, raised while purchases arrive.

The clock is the latest purchase time received so far. Every order is filed under the month in which its alert
falls due, so a batch reads only the months that the clock has met since the batch before.
Each batch writes its orders, clock and alerts under its own id: a batch replayed after a stop replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadtime.operators.labels import is_under_way
from leadtime.sources import ingest
from leadtime.sources.ingest import with_ctes
from leadtime.streaming.jobs import StreamFolders, _finish, _folders, _start, raw_stream

FILED = "order_id string, customer_id string, bought timestamp_ntz, alert_time timestamp_ntz, undelivered boolean, batch_id bigint, due_month date"
CLOCK = "clock timestamp_ntz, batch_id bigint"
ALERTS = "order_id string, customer_id string, alert_time timestamp_ntz, batch_id bigint"


def due_orders(purchases: DataFrame) -> DataFrame:
    """When each purchase's alert falls due, and whether it is undelivered then."""
    alert_time = F.date_add(F.to_date("order_estimated_delivery_date"), 1).cast("timestamp_ntz")
    delivered = F.col("order_delivered_customer_date")
    return purchases.select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("bought"), alert_time.alias("alert_time"),
        F.coalesce(delivered >= alert_time, is_under_way()).alias("undelivered"), F.trunc(F.to_date(alert_time), "month").alias("due_month"),
    )


def overdue_alert_stream(
    spark: SparkSession, folders: StreamFolders, max_files_per_trigger: int | None = None, until_done: bool = True
) -> StreamingQuery:
    """Append one alert for every order still undelivered when its promised day ends, as the clock passes it.

    An order that arrives after its day has passed is alerted at once. Repeats are removed across all batches.
    """
    raw = raw_stream(spark, folders.source, "purchases", max_files_per_trigger)
    parsed = ingest.parse_purchases(raw).filter(F.col("order_purchase_timestamp").isNotNull())
    filed, clocks, alerts = (f"{folders.output}/{name}" for name in ("filed", "clocks", "alerts"))

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Gathered by month first: every task would otherwise write a file for each of its months.
        by_month = batch.repartition("due_month")
        by_month.write.mode("overwrite").partitionBy("due_month").parquet(f"{filed}/batch_id={batch_id}")
        orders = session.read.schema(FILED).parquet(filed)
        latest = lambda rows, column: rows.agg(F.max(column).cast("string")).first()[0]
        # One row a batch.
        earlier = latest(session.read.schema(CLOCK).parquet(clocks).filter(F.col("batch_id") < batch_id), "clock") if batch_id else None
        now = max(filter(None, [earlier, latest(orders.filter(F.col("batch_id") == batch_id), "bought")]), default=None)
        clock = session.range(1).select(F.lit(now).cast("timestamp_ntz").alias("clock"))
        clock.write.mode("overwrite").parquet(f"{clocks}/batch_id={batch_id}")
        at = lambda text: F.lit(text).cast("timestamp_ntz")
        passed = (F.col("due_month") >= F.trunc(F.to_date(at(earlier)), "month")) & (F.col("alert_time") > at(earlier))
        due = (F.col("due_month") <= F.to_date(at(now))) & (F.col("alert_time") <= at(now))
        new = F.coalesce(passed, F.lit(False)) | (F.col("batch_id") == batch_id)
        raised = orders.filter(due & new & F.col("undelivered")).select("order_id", "customer_id", "alert_time")
        raised.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")

    writer = due_orders(parsed.dropDuplicates(["order_id"])).writeStream.foreachBatch(raise_alerts)
    query = _start(writer, folders.checkpoint, until_done).start()
    if until_done:
        _finish(query)
    return query


def read_alerts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERTS).parquet(f"{folders.output}/alerts").drop("batch_id")


def overdue_order_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alert job over all purchases present, until none is left."""
    folders = _folders(spark, source_dir, "overdue_alerts")
    overdue_alert_stream(spark, folders)
    return read_alerts(spark, folders)


# DuckDB SQL stating which alerts are raised in the end.
OVERDUE_ORDER_ALERTS_SQL = with_ctes(ingest.CLEAN_PURCHASES_SQL) + """, due AS (
  SELECT *, CAST(CAST(order_estimated_delivery_date AS DATE) + 1 AS TIMESTAMP) AS alert_time FROM clean_purchases
)
SELECT order_id, customer_id, alert_time FROM due
WHERE alert_time <= (SELECT max(order_purchase_timestamp) FROM clean_purchases)
  AND CASE WHEN order_delivered_customer_date IS NULL THEN order_status NOT IN ('delivered', 'canceled', 'unavailable')
    ELSE order_delivered_customer_date >= alert_time END"""
