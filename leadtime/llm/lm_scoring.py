"""Language-model scoring of whole documents.

Word counts of all training documents give a unigram baseline. A gated recurrent
model, fitted on all of them, predicts the frequent words and when a rarer one
comes; which one it is then follows from the counts. The training texts are dealt
into rounds, so each one is learned from once. In a round, tasks fit the model side
by side, each on its own texts, and their weights are then averaged. The model's
vocabulary grows with the square root of the training words.

The counts of frequent words are known to every task. Rarer words go to where
their counts are, packed and only once for each text slice that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.llm.hashing import text_slices, word_hashes
from leadtime.llm.recurrent import CLASSES, END, RATE, STREAMS, RecurrentModel, train
from leadtime.session import run_folder

MODEL_WORDS = 2000  # the least vocabulary of the model
KNOWN_WORDS = 1 << 17
# A task reads several words for each weight, so what it sends stays small beside its texts.
WORDS_PER_WEIGHT = 4
WEIGHTS_PER_STREAM = 760
PIECE = 1 << 14
ROUNDS = 4  # the texts between two averages of the weights are one part in so many
PART_WORDS = 2_000_000
RARE = 1  # the model's id of all words outside its vocabulary


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, weights=n, minlength=len(found)).astype(np.int64)


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n``, over all texts; each task adds up its own words first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, found = batch["text"].tolist(), []
            for part in text_slices(texts):
                found.append(np.unique(word_hashes(texts[part], lower=True)[0].view(np.int64), return_counts=True))
            if found:
                words, n = _summed(*(np.concatenate(x) for x in zip(*found)))
                yield pd.DataFrame({"word": words, "n": n})

    texts = documents.select(F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon:
    """Hashes of the most frequent words, with their counts and model ids.

    They are ordered by their lowest bits, of which there are several times more values than
    words, so a word is found in a step or two.
    """

    def __init__(self, frequent: pd.DataFrame, model_words: int):
        ids = np.where(np.arange(len(frequent)) < model_words, np.arange(len(frequent)) + 2, RARE)
        words = frequent["word"].to_numpy(np.int64)
        self.mask = (1 << (8 * len(words)).bit_length()) - 1
        order = np.argsort(words & self.mask, kind="stable")
        self.first = np.searchsorted((words & self.mask)[order], np.arange(self.mask + 1)).astype(np.int32)
        self.steps = int(np.bincount(words & self.mask).max(initial=1))
        # The search may run past the last word, where nothing is listed.
        pad = lambda values, end: np.concatenate([values[order], np.full(self.steps, end)])
        self.words, self.ids = pad(words, 0), pad(ids, RARE)
        self.counts = pad(frequent["n"].to_numpy(np.int64), -1)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The model id and count of each word; the count is -1 for words not listed."""
        at = self.first[words & self.mask]
        left = np.flatnonzero(self.words[at] != words)
        for _ in range(self.steps - 1):
            at[left] += 1
            left = left[self.words[at[left]] != words[left]]
        at[left] = len(self.words) - 1
        return self.ids[at], self.counts[at]


def _with_ends(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts' ids with ``END`` after each text, and the new offsets."""
    return np.insert(ids, offsets[1:], END), offsets + np.arange(len(offsets))


def _fit(documents: DataFrame, tokens: int, lexicon: Lexicon, counts: np.ndarray) -> RecurrentModel:
    """Train on all ``documents``, which have ``tokens`` words and ends."""
    spark, model = documents.sparkSession, RecurrentModel.start(counts, classes=max(CLASSES, isqrt(len(counts))))
    names, shapes = list(model.weights), [w.shape for w in model.weights.values()]
    ends = np.cumsum([w.size for w in model.weights.values()])
    # An update touches every weight, so it covers more words when there are more weights.
    streams = max(STREAMS, int(ends[-1]) // WEIGHTS_PER_STREAM)
    dealt = F.pmod(F.xxhash64(F.lit(ROUNDS), "text"), F.lit(ROUNDS)).alias("round")
    texts = documents.select(F.col("text").cast("binary").alias("text"), dealt)
    tasks = max(1, tokens // (WORDS_PER_WEIGHT * int(ends[-1])))
    few = min(tasks, spark.sparkContext.defaultParallelism)
    if texts.rdd.getNumPartitions() < few:  # sorted, so that reruns agree
        texts = texts.repartition(few).sortWithinPartitions(F.xxhash64("text"))
    else:
        texts = texts.coalesce(tasks)
    known = spark.sparkContext.broadcast(lexicon)

    def average(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("task")
        values = np.average([np.frombuffer(x, np.float32) for x in rows["weights"]], axis=0, weights=rows["words"])
        return pd.DataFrame({"piece": rows["piece"].iloc[:1], "weights": [values.astype(np.float32).tobytes()]})

    for number in range(ROUNDS):
        sent, rate = spark.sparkContext.broadcast(model), RATE * (1 - number / (2 * ROUNDS))

        def fit(batches: Iterator[pd.DataFrame], sent=sent, rate=rate) -> Iterator[pd.DataFrame]:
            def parts() -> Iterator[np.ndarray]:
                for batch in batches:
                    own = batch["text"].tolist()
                    for part in text_slices(own):
                        words, offsets = word_hashes(own[part], lower=True)
                        yield _with_ends(known.value.look_up(words.view(np.int64))[0], offsets)[0]

            fitted = RecurrentModel({k: w.copy() for k, w in sent.value.weights.items()}, sent.value.bounds)
            if words := train(fitted, parts(), rate, streams):
                flat = np.concatenate([w.ravel() for w in fitted.weights.values()])
                pieces = [flat[at : at + PIECE].tobytes() for at in range(0, len(flat), PIECE)]
                yield pd.DataFrame({"piece": range(len(pieces)), "task": TaskContext.get().partitionId(), "words": words, "weights": pieces})

        fitted = texts.filter(F.col("round") == number).select("text").mapInPandas(fit, "piece int, task int, words long, weights binary")
        pieces = fitted.groupBy("piece").applyInPandas(average, "piece int, weights binary").toPandas()
        if not len(pieces):  # no text fell into this round
            continue
        flat = np.frombuffer(b"".join(pieces.sort_values("piece")["weights"]), np.float32)
        model = RecurrentModel({k: w.reshape(s) for k, w, s in zip(names, np.split(flat, ends[:-1]), shapes)}, model.bounds)
    return model


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 likelihoods of every row of ``documents``, learned from ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (the add-one unigram model) and
    ``score`` (the recurrent model). A null or empty text is just an end.
    Without training texts every token is new and the base score is 0.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "lm")
    count_words(training).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    texts = training.count()
    totals = counts.agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    all_tokens, distinct = totals["n"] + texts, totals["distinct"] + (texts > 0)
    model_words = max(MODEL_WORDS, isqrt(totals["n"]))
    frequent = counts.orderBy(F.desc("n"), "word").limit(max(KNOWN_WORDS, model_words)).toPandas()
    lexicon = Lexicon(frequent, model_words)
    modelled = frequent["n"].to_numpy(np.int64)[:model_words]
    rare = totals["n"] - modelled.sum()
    model = _fit(training, all_tokens, lexicon, np.concatenate([[texts, rare], modelled]))
    # A rarer word's share of all rarer words, add-one smoothed with room for one new word.
    rare_total = np.log10(float(rare + totals["distinct"] - len(modelled) + 1))
    parts = max(16, -(-int(totals["n"]) // (8 * PART_WORDS)))
    sent = spark.sparkContext.broadcast((lexicon, model))
    columns = "row long, doc_id string, words long, known long, logs double, rare double, rare_logs double, model double, open binary"

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon, model = sent.value
        for batch in batches:
            texts, rows, read = batch["text"].tolist(), [], []
            for part in text_slices(texts):
                words, offsets = word_hashes(texts[part], lower=True)
                ids, n = lexicon.look_up(words.view(np.int64))
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                logs = np.where(n >= 0, np.log10(np.maximum(n, 0) + 1.0), 0)
                add = lambda values: np.bincount(owner, weights=values, minlength=len(offsets) - 1)
                open_words, ends = words[n < 0].view(np.int64), np.searchsorted(owner[n < 0], np.arange(len(offsets)))
                read.append(_with_ends(ids.astype(np.int32), offsets)[0])
                rows.append(pd.DataFrame({
                    "words": np.diff(offsets), "known": add(n > 0).astype(np.int64), "logs": add(logs),
                    "rare": add(ids == RARE), "rare_logs": add(np.where(ids == RARE, logs, 0)),
                    "open": [open_words[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])],
                }))
            if rows:  # long and short texts are best read side by side, so the model takes the whole batch
                found = pd.concat(rows, ignore_index=True)
                offsets = np.concatenate([[0], np.cumsum(found["words"] + 1)])
                logs = model.log_likelihoods(np.concatenate(read), offsets) / np.log(10)
                found = found.assign(row=batch["row"].to_numpy(), doc_id=batch["doc_id"].to_numpy(), model=logs)
                yield found[[c.split()[0] for c in columns.split(", ")]]

    # Ids pass through pandas as text: a null would turn whole numbers into floats.
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), F.col("text").cast("binary").alias("text"))
    rows.mapInPandas(score, columns).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    extra = _open_words(scores, counts, parts).withColumnRenamed("row", "_row")
    joined = scores.join(extra, scores["row"] == extra["_row"], "left").fillna(0, ["more_known", "more_logs"])
    tokens, end_log = F.col("words") + 1, float(np.log10(texts + 1))
    return joined.select(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType),
        tokens.alias("n_tokens"),
        (F.col("known") + F.col("more_known") + int(texts > 0)).cast("long").alias("n_known"),
        F.lit(int(all_tokens)).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("more_logs") + end_log - tokens * float(np.log10(all_tokens + distinct + 1))).alias("base_score"),
        (F.col("model") + F.col("rare_logs") + F.col("more_logs") - F.col("rare") * float(rare_total)).alias("score"),
    )


def _open_words(scores: DataFrame, counts: DataFrame, parts: int) -> DataFrame:
    """For each row, how many of its open words were seen in training, and the sum of log10(count + 1)."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = np.frombuffer(b"".join(batch["open"]), np.int64)
            rows = np.repeat(batch["row"].to_numpy(np.int64), [len(x) // 8 for x in batch["open"]])
            part = words % parts
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            cut = [order[a:b] for a, b in zip(ends[:-1], ends[1:])]
            yield pd.DataFrame({"part": np.arange(parts), "words": [words[c].tobytes() for c in cut], "rows": [rows[c].tobytes() for c in cut]})

    def add(entries: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("word")
        known, n = counts["word"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
        words, rows = (np.frombuffer(b"".join(entries[c]), np.int64) for c in ("words", "rows"))
        if not len(known) or not len(words):
            return pd.DataFrame({"row": [], "more_known": [], "more_logs": []})
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        found = np.where(known[at] == words, n[at], 0)
        rows, back = np.unique(rows, return_inverse=True)
        return pd.DataFrame({"row": rows, "more_known": np.bincount(back, found > 0).astype(np.int64), "more_logs": np.bincount(back, np.log10(found + 1.0))})

    entries = scores.select("row", "open").mapInPandas(deal, "part long, words binary, rows binary")
    listed = counts.withColumn("part", F.pmod("word", F.lit(parts)).cast("long"))
    found = entries.groupBy("part").cogroup(listed.groupBy("part")).applyInPandas(add, "row long, more_known long, more_logs double")
    return found.groupBy("row").agg(F.sum("more_known").alias("more_known"), F.sum("more_logs").alias("more_logs"))
