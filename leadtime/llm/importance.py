"""Importance resampling: draw the documents that look most like a target text.

Runs of words fall into hashed buckets. A bucket's gain is the log of how much
likelier target text is to use it than the documents, and a document's weight is
the sum of its gains. Weights plus Gumbel noise are scores whose largest are a
draw without replacement in proportion to the documents' likelihood ratios.

The cutoff of the draw is bracketed by a quantile sketch. Exact counts outside
the bracket show whether it holds the cutoff, else it is widened, and only scores
inside are sorted to find it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.functions.ranking import numbered
from leadtime.session import run_folder

BUCKETS = 10_000
GAIN_UNITS = 1000  # gains and noise are whole thousandths, so sums do not depend on their order
SLICE_BYTES = 1 << 20
KEPT_RUNS = 1 << 18  # runs of words whose values a task remembers
SKETCH_ERROR = 1e-3

# Lower-case letters, digits and all bytes beyond ASCII form words; capitals are folded.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


class _BucketValues(dict):
    """The value of every run of words by its bucket, remembering frequent ones."""

    def __init__(self, values: list[int]):
        self.values_by_bucket = values

    def __missing__(self, run: bytes) -> int:
        if len(self) >= KEPT_RUNS:
            self.clear()
        value = self[run] = self.values_by_bucket[zlib.crc32(run) % len(self.values_by_bucket)]
        return value


def word_runs(text: bytes | None, longest: int = 1, most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The runs of 1 to ``longest`` words, as (number of new words, runs) for each slice of a text."""
    folded, at, before = (text or b"").translate(_FOLDED), 0, []
    while at < len(folded):
        end = folded.find(b" ", at + most)
        end = len(folded) if end < 0 else end
        new = folded[at:end].split()
        runs, words = list(new), before + new
        for n in range(2, longest + 1):  # a run belongs to the slice that holds its last word
            own = words[max(len(before) - n + 1, 0) :]
            runs.extend(map(b" ".join, zip(*(own[k:] for k in range(n)))))
        yield len(new), runs
        before, at = words[len(words) - longest + 1 :] if longest > 1 else [], end


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How many runs of words of all ``text`` values fall into each bucket; one row a bucket reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket_of, totals = _BucketValues(list(range(buckets))), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, runs in word_runs(text, longest):
                    found = np.fromiter(map(bucket_of.__getitem__, runs), np.int64, len(runs))
                    totals += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": used, "n": totals[used]})

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
    found = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(buckets, np.int64)
    totals[found["bucket"]] = found["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """For every bucket, the log ratio of its add-one smoothed shares in both texts, in thousandths, rounded down."""
    all_corpus, all_target = (float(n.sum() + len(n)) for n in (corpus, target))
    return [
        math.floor(GAIN_UNITS * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ]


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Repeatable Gumbel noise of each id, in thousandths, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-GAIN_UNITS * F.log(-F.log(uniform))).cast("long")


def cutoff_score(scores: DataFrame, rows: int, wanted: int, spread: float = SKETCH_ERROR) -> int:
    """The ``wanted``-th highest ``score`` of ``scores``, which has ``rows`` rows."""
    while True:
        at = 1 - wanted / rows
        low, high = scores.approxQuantile("score", [max(at - spread, 0.0), min(at + spread, 1.0)], SKETCH_ERROR)
        if spread >= 1:
            low, high = -math.inf, math.inf
        inside = F.col("score").between(F.lit(low), F.lit(high))
        found = scores.agg(F.count_if(F.col("score") > F.lit(high)).alias("above"), F.count_if(inside).alias("inside")).first()
        if found["above"] < wanted <= found["above"] + found["inside"]:
            break
        spread *= 8
    bracket = numbered(scores.filter(inside).select("score"), F.desc("score"))
    return bracket.filter(F.col("position") == wanted - found["above"]).first()["score"]


def resample(
    documents: DataFrame, target: DataFrame, percent: int, min_words: int, seed: int, buckets: int = BUCKETS, longest: int = 1
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``documents``.

    ``rank`` runs from 1, highest score first and ties by ``doc_id`` (null last),
    over the drawn rows: ``percent`` of those with at least ``min_words`` words,
    rounded down. It is null for all others. A null or empty text has no
    features and weight 0. Repeated rows count and are drawn one by one. ``target``
    needs a ``text`` column; without any text in it, all gains come from smoothing.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "importance")
    gains = bucket_gains(bucket_counts(documents, buckets, longest), bucket_counts(target, buckets, longest))
    sent = spark.sparkContext.broadcast(gains)

    @F.pandas_udf("words long, features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        gain_of, rows = _BucketValues(sent.value), []
        for text in texts:
            slices = [(n, len(runs), sum(map(gain_of.__getitem__, runs))) for n, runs in word_runs(text, longest)]
            rows.append([sum(x) for x in zip(*slices)] or [0, 0, 0])
        return pd.DataFrame(rows, columns=["words", "features", "weight"])

    weighed = documents.select("doc_id", weigh(F.col("text").cast("binary")).alias("_found"))
    weighed.select(
        "doc_id",
        F.col("_found.features").alias("n_features"),
        F.col("_found.weight").alias("weight"),
        (F.col("_found.weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("_found.words") >= min_words).alias("eligible"),
    ).write.parquet(folder)
    scores = spark.read.parquet(folder)
    eligible = scores.filter("eligible")
    rows = eligible.count()
    wanted = percent * rows // 100
    unranked = F.lit(None).cast("long").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scores.select(*columns, unranked)
    likely = F.col("eligible") & (F.col("score") >= cutoff_score(eligible, rows, wanted))
    # Ties with the cutoff are numbered too, and those beyond the wanted number stay undrawn.
    drawn = numbered(scores.filter(likely).select(columns), F.desc("score"), F.asc_nulls_last("doc_id"), name="rank")
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    return drawn.select(*columns, rank).unionByName(scores.filter(~likely).select(*columns, unranked))
