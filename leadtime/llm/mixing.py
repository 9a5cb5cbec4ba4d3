"""Mixing sources to target weights.

Every document gets a hash-random key. Within each source, documents are
ranged by that key and running totals of their words are formed in two steps:
totals of equal key ranges, then the totals inside each range. No source, hot
or not, passes through one task. The source's budget cuts this running total at
an exact word; budgets above the source's size repeat it in whole epochs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtime.functions.joins import broadcast_if_small
from leadtime.session import run_folder

# Equal ranges of the hash key in each source; one range is sorted by one task.
KEY_RANGES = 1024
WHITE_SPACE = "\t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    spaced = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    words = F.filter(F.split(spaced, " "), lambda w: w != "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``sources`` with ``weight``: the given weights in turn, by source name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))


def share_budget(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with each one's ``target`` in words.

    The targets sum to ``share`` of all words, in proportion to the weights,
    but none exceeds ``max_epochs`` times its source; what a full source leaves
    over is shared among the others by weight. Sources fill up in the order of
    limit per weight, so running sums find all full ones at once. The table
    has one row for each entry of a hand-written list of weights.
    """
    everything = Window.partitionBy()
    upto = Window.orderBy("_level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    levelled = sources.withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs))).withColumn(
        "_level", F.when(F.col("weight") > 0, F.col("_limit") / F.col("weight")).otherwise(F.lit(float("inf")))
    )
    summed = (
        levelled.withColumn("_budget", budget)
        .withColumn("_limits", F.sum("_limit").over(upto))
        .withColumn("_open", F.sum("weight").over(everything) - F.sum("weight").over(upto))
        .withColumn("_full", (F.col("weight") > 0) & (F.col("_limits") + F.col("_level") * F.col("_open") <= F.col("_budget")))
    )
    left = F.col("_budget") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_limit"))).over(everything), F.lit(0.0))
    open_weight = F.coalesce(F.sum(F.when(~F.col("_full"), F.col("weight"))).over(everything), F.lit(0.0))
    target = F.when(F.col("_full"), F.col("_limit")).when(
        open_weight > 0, F.least(F.col("_limit"), left * F.col("weight") / open_weight)
    )
    return summed.withColumn("target", F.coalesce(target, F.lit(0.0))).select(*sources.columns, "target")


def mix_sources(
    documents: DataFrame, weights: list[float], share: float = 1.0, max_epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of the
    source), ``taken`` (words, repeats counted), ``key`` and ``before`` (words
    of the source with smaller keys). A source's ``taken`` add up to its target,
    rounded down: each document is taken once an epoch, and the last epoch ends
    at the exact word. Null and empty texts have size 0 and give nothing;
    a null source is a source. Equal rows share a key and follow each other.
    The text is read once; all else works on a written table of sizes.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "mix")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "size")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = share_budget(cycling_weights(totals, weights), share, max_epochs)
    targets.withColumn("_source", F.row_number().over(Window.orderBy("source"))).write.parquet(f"{folder}/targets")
    targets = broadcast_if_small(spark.read.parquet(f"{folder}/targets").withColumnRenamed("source", "_name"))

    width = 2**64 // KEY_RANGES
    placed = sized.join(targets, sized["source"].eqNullSafe(targets["_name"])).withColumn(
        "_range", F.floor(F.col("key") / F.lit(float(width))).cast("int")
    )
    ranges = placed.groupBy("_source", "_range").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_source", "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_source", "_range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.withColumn("_upto", F.sum("size").over(inside)).join(ranges, ["_source", "_range"])
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    before = F.col("_start") + F.col("_upto") - F.col("size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return running.withColumn("before", before).select(
        "doc_id", "source", "size", "source_size", "target",
        (epochs * F.col("size") + last).cast("long").alias("taken"), "key", "before",
    )


def mixed_documents(
    documents: DataFrame, weights: list[float], share: float = 1.0, max_epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """The rows of ``documents`` as the mix takes them, whole texts only.

    Rows repeat once for each epoch. In the last epoch, a document is in if at
    least half of its words lie within the budget, so each source ends within
    half a document of its target. That makes the last epoch a range of keys:
    texts are chosen where they are read, without a shuffle. Empty texts and
    sources without a budget are left out.
    """
    mix = mix_sources(documents, weights, share, max_epochs, seed)
    rest = F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")
    inside = (F.col("size") > 0) & (F.col("before") + F.col("size") / 2 <= rest)
    cuts = mix.filter("source_size > 0").groupBy(F.col("source").alias("_name")).agg(
        F.max(F.when(inside, F.col("key"))).alias("_last"),
        F.floor(F.first("target") / F.first("source_size")).cast("int").alias("_epochs"),
    )
    folder = run_folder(documents.sparkSession, "mix-cuts")
    cuts.write.parquet(folder)
    cuts = broadcast_if_small(documents.sparkSession.read.parquet(folder))
    size = word_count(F.col("text"))
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), size)
    copies = F.col("_epochs") + F.coalesce((key <= F.col("_last")).cast("int"), F.lit(0))
    chosen = documents.join(cuts, documents["source"].eqNullSafe(cuts["_name"])).withColumn(
        "_copies", F.when(size > 0, copies).otherwise(0)
    )
    repeated = chosen.filter("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.drop("_name", "_last", "_epochs", "_copies", "_copy")
