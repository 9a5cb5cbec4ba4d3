"""Quality rules: plain text measures and a likelihood-ratio test against trusted text.

Trusted documents and the whole corpus each give a multinomial over hashed
word n-grams. A document's ratio is the mean, over its n-grams, of the log of
how much likelier trusted text is to use them. Documents below a fixed ratio
are rejected, so a rerun gives every document the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.functions.joins import broadcast_if_small
from leadtime.llm.hashing import ngram_hashes, text_slices, word_hashes

BUCKETS = 1 << 16
SMOOTHING = 2.0
MIN_RATIO = -0.15
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _buckets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of every text's single words and word pairs, and whose they are."""
    words, offsets = word_hashes(texts, symbols_apart=True)
    pairs, pair_offsets = ngram_hashes(words, offsets, 2)
    owner = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(o)) for o in (offsets, pair_offsets)])
    return (np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64), owner


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as good (``quality`` 1)."""
    return labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()


def learn_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """For every n-gram bucket, log P(trusted) - log P(corpus).

    The corpus counts cover all rows of ``documents``, the trusted counts all
    whose ``doc_id`` is in ``trusted``, a table of distinct ids. Each task sends one count per bucket, so
    what is shuffled does not depend on how often a word occurs.
    """
    marks = broadcast_if_small(trusted.select("doc_id", F.lit(True).alias("trusted")))
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(marks, "doc_id", "left")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            texts, trusted = batch["text"].tolist(), batch["trusted"].eq(True).to_numpy(bool)
            for part in text_slices(texts):
                found, owner = _buckets(texts[part])
                corpus += np.bincount(found, minlength=BUCKETS)
                target += np.bincount(found[trusted[part][owner]], minlength=BUCKETS)
        used = np.flatnonzero(corpus)
        yield pd.DataFrame({"bucket": used, "corpus": corpus[used], "target": target[used]})

    counted = texts.select("text", "trusted").mapInPandas(count, "bucket long, corpus long, target long")
    totals = counted.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas()
    corpus, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    corpus[totals["bucket"]], target[totals["bucket"]] = totals["corpus"], totals["target"]
    if not target.any():
        return np.zeros(BUCKETS)
    # The corpus share acts as the prior of the trusted share: unseen n-grams count for nothing.
    share = (corpus + 1) / (corpus + 1).sum()
    prior = SMOOTHING * BUCKETS
    return np.log((target + prior * share) / (target.sum() + prior)) - np.log(share)


def _measure(texts: list[bytes | None]) -> pd.DataFrame:
    words, offsets = word_hashes(texts)
    windows, window_offsets = ngram_hashes(words, offsets, 3)
    owner = np.repeat(np.arange(len(texts)), np.diff(window_offsets))
    order = np.lexsort((windows, owner))
    same = (windows[order][1:] == windows[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    first_word = np.flatnonzero(twice) - window_offsets[owner[twice]] + offsets[owner[twice]]
    repeated = np.zeros(len(words) + 1, np.int64)
    for k in range(3):
        repeated[first_word + k + 1] = 1
    repeated = np.cumsum(repeated)
    rows = []
    for text in texts:
        text = text or b""
        lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
        chars = len(text.decode("utf-8", "replace")) - sum(text.count(bytes([c])) for c in WHITE_SPACE)
        rows.append((chars, sum(text.count(bytes([c])) for c in SYMBOLS), len(lines) - len(set(lines))))
    out = pd.DataFrame(rows, columns=["word_chars", "n_symbols", "n_dup_lines"], dtype=np.int64)
    out.insert(0, "n_words", np.diff(offsets))
    return out.assign(n_repeat_words=repeated[offsets[1:]] - repeated[offsets[:-1]])


def _measures(documents: DataFrame, ratios: np.ndarray) -> Column:
    """A struct of the measures and the mean ratio of each row's text."""
    sent = documents.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf(f"{MEASURES}, ratio double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        texts, out = texts.tolist(), []
        for part in text_slices(texts):
            found, owner = _buckets(own := texts[part])
            n = np.bincount(owner, minlength=len(own))
            total = np.bincount(owner, weights=sent.value[found], minlength=len(own))
            out.append(_measure(own).assign(ratio=total / np.maximum(n, 1)))
        return pd.concat(out, ignore_index=True) if out else _measure([]).assign(ratio=0.0)

    return measure(F.col("text").cast("binary"))


def _fails_plain_rules(measures: str) -> Column:
    words, repeated = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def apply_quality_rules(documents: DataFrame, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``documents`` with their measures, ``ratio``, ``base_failed`` and ``kept``.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more in the text. A document fails the plain rules with under 50
    words or if over half of them repeat. A null or empty text has no words
    and fails. Columns of the same names are replaced.
    """
    names = [x.split()[0] for x in MEASURES.split(", ")] + ["ratio"]
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in (*names, "base_failed", "kept")]
    measured = documents.select(*kept, _measures(documents, ratios).alias("_measures"))
    failed = _fails_plain_rules("_measures")
    passed = ~failed & (F.col("_measures.ratio") >= min_ratio)
    return measured.select(*kept, *(F.col(f"_measures.{n}") for n in names), failed.alias("base_failed"), passed.alias("kept"))


def of_good_quality(documents: DataFrame, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """The rows of ``documents`` that pass the rules, all columns unchanged."""
    measured = documents.withColumn("_measures", _measures(documents, ratios))
    passed = ~_fails_plain_rules("_measures") & (F.col("_measures.ratio") >= min_ratio)
    return measured.filter(passed).drop("_measures")
