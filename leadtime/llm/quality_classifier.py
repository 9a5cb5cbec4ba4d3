"""Quality classifier: logistic regression on hashed word n-grams.

Follow-the-regularised-leader updates train it: each feature keeps its own
learning rate, and weights without evidence stay at zero. Shards of a bounded
sample train apart and their weights are averaged. A document's score is a
sparse dot product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.llm.hashing import ngram_hashes, text_slices, word_hashes
from leadtime.llm.sampling import bounded_sample

BUCKETS = 1 << 18
TRAINING_DOCUMENTS = 4000
SHARDS = 4
REPEAT = 1
EPOCHS = 3
RATE, RATE_OFFSET = 0.5, 1.0
L1, L2 = 0.001, 0.01
SCALE = 10.0


def features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of every text, whose they are, and their value.

    The values of a text sum to ``SCALE`` whatever its length. Bucket 0 is the
    intercept, so an empty text has that alone. A word equal to one of the two
    before it is a repeat, whatever the word; all repeats share a bucket.
    """
    words, offsets = word_hashes(texts, symbols_apart=True)
    pairs, pair_offsets = ngram_hashes(words, offsets, 2)
    owner = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(o)) for o in (offsets, pair_offsets)])
    buckets = (np.concatenate([words, pairs]) % np.uint64(BUCKETS - 2)).astype(np.int64) + 2
    for back in (1, 2):
        same = (words[back:] == words[:-back]) & (owner[back : len(words)] == owner[: max(0, len(words) - back)])
        buckets[back : len(words)][same] = REPEAT
    return buckets, owner, SCALE / np.maximum(np.bincount(owner, minlength=len(texts)), 1)[owner]


def fit_leader(texts: list[bytes | None], labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Weights after ``epochs`` passes over the texts in the given order."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    rows = []
    for text in texts:
        buckets, _, values = features([text])
        at, back = np.unique(np.append(buckets, 0), return_inverse=True)
        rows.append((at, np.bincount(back, weights=np.append(values, 1.0))))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((RATE_OFFSET + np.sqrt(n[at])) / RATE + L2)

    for _ in range(epochs):
        for (at, x), y in zip(rows, labels):
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / RATE * w
            n[at] += gradient**2
    return weights(slice(None))


def learn_quality(documents: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights from ``documents`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    About ``per_class`` documents of each class are used (all, if it has fewer),
    so that both weigh alike and 0.5 separates them. Rows with a null label
    or id are left out. Without labels all weights are 0.
    """
    chosen = bounded_sample(labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)"), "quality", "doc_id", per_class)
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id")
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).cast("int"))

    def fit(shard: pd.DataFrame) -> pd.DataFrame:
        order = np.random.default_rng(0).permutation(len(shard))
        shard = shard.sort_values(["doc_id", "quality"]).iloc[order]
        weights = fit_leader(shard["text"].tolist(), shard["quality"].to_numpy(float))
        used = np.flatnonzero(weights)
        return pd.DataFrame({"shard": shard["shard"].iloc[0], "bucket": used, "weight": weights[used]})

    fitted = rows.groupBy("shard").applyInPandas(fit, "shard int, bucket int, weight double").toPandas()
    weights = np.zeros(BUCKETS)
    fitted = fitted.sort_values(["shard", "bucket"])
    np.add.at(weights, fitted["bucket"].to_numpy(int), fitted["weight"].to_numpy() / max(1, fitted["shard"].nunique()))
    return weights


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on); such columns are replaced.

    Null and empty texts get the score of the intercept.
    """
    sent = documents.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts, out = texts.tolist(), [np.empty(0)]
        for part in text_slices(texts):
            buckets, owner, values = features(texts[part])
            total = np.bincount(owner, weights=sent.value[buckets] * values, minlength=part.stop - part.start)
            out.append(1 / (1 + np.exp(-np.clip(total + sent.value[0], -30, 30))))
        return pd.Series(np.concatenate(out))

    scored = documents.withColumn("score", score(F.col("text").cast("binary")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
