"""Monthly summaries of numeric columns that are stored once and merged for longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.operators.profiling import QUANTILES, numeric_columns

# Sketch sizes: quantile ranks are within about 0.5%, distinct counts within about 1%.
QUANTILE_SIZE = 600
DISTINCT_BITS = 14
UNDATED = "undated"
STORED = "column_name string, n bigint, quantiles binary, distinct binary, month string"


def store_summaries(features: DataFrame, path: str) -> None:
    """Store a summary of each numeric column for every month in ``features``; summaries of other months stay.

    ``features`` must hold all orders of the months that it touches.
    """
    entries = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in numeric_columns(features)))
    month = F.coalesce(F.date_format("order_purchase_timestamp", "yyyy-MM"), F.lit(UNDATED))
    values = features.select(month.alias("month"), F.inline(entries))
    summaries = values.groupBy("column_name", "month").agg(
        F.count("value").alias("n"),
        F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("quantiles"),
        F.hll_sketch_agg((F.col("value") + 0.0).cast("string"), DISTINCT_BITS).alias("distinct"),
    )
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path)


def profile_history(summaries: DataFrame) -> DataFrame:
    """Count, quantiles and distinct count of each column for every month and year and over all, from stored summaries alone."""
    dated = F.array(F.col("month"), F.substring("month", 1, 4), F.lit("all"))
    periods = F.when(F.col("month") == UNDATED, F.array(F.lit("all"))).otherwise(dated)
    merged = summaries.withColumn("period", F.explode(periods)).groupBy("column_name", "period").agg(
        F.sum("n").alias("n"),
        F.kll_merge_agg_double("quantiles").alias("quantiles"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("approx_distinct"),
    )
    quantile = lambda q: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("quantiles", F.lit(float(q)))).alias(f"q{round(q * 100):02d}")
    return merged.select("column_name", "period", "n", *map(quantile, QUANTILES), "approx_distinct")
