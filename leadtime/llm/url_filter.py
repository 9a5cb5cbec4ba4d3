"""URL filtering by rules, and by character language models where no rule fits.

URLs that the rules allow or block train one variable-order Markov model each.
A URL without a rule is judged by the difference of the two log-likelihoods a
character. The cut between allowing and blocking is the one that best separates
ruled URLs that the models have not seen.

Counts, contexts and their likelihoods stay in Spark tables. What a character adds
to a score depends on itself and the five before it only, so it is worked out once
for each such run of characters, and URLs ask for it in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.llm.sampling import share_of
from leadtime.session import run_folder
from leadtime.sources.sinks import write_and_reload

ORDERS = 6  # contexts of 0 to 5 characters
SMOOTHING = 1.0
CALIBRATION_SHARE = 0.2
SCORE_STEPS = 1000
BATCH_BITS = 12  # a batch has up to 4,096 different URLs
SIDES = ("allow", "block")
ADDED = ("host", "path", "rule", "score", "verdict")

Rule = tuple[str, str, str]


def with_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    url = F.coalesce("url", F.lit(""))
    found = lambda group: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    host = F.translate(found(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": found(2)})


def match_rule(rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null.

    A rule (verdict, host, path) fits its host and all subdomains of it if the
    path starts with the rule's. Rules are a hand-written list, so they become
    one expression; of equally long ones the first wins.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, host, path in sorted(reversed(rules), key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        value = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def _runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every character of every text with the five before it, as one number; and the text it is in.

    The character is the lowest byte. Zeros stand before the start of a text.
    """
    gap = b"\0" * (ORDERS - 1)
    buf = np.frombuffer(b"".join(gap + t for t in texts), np.uint8).astype(np.int64)
    lengths = np.array([len(t) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    at = np.arange(len(owner)) + (owner + 1) * len(gap)
    return reduce(np.bitwise_or, (buf[at - back] << (8 * back) for back in range(ORDERS)), np.zeros(len(at), np.int64)), owner


def _texts(urls: pd.DataFrame) -> list[bytes]:
    return [(host + path).encode() for host, path in zip(urls["host"], urls["path"])]


def _ending(run: Column | str, characters: int) -> Column:
    """The last ``characters`` of a run."""
    return F.col(run).bitwiseAND((1 << 8 * characters) - 1)


def count_runs(urls: DataFrame) -> DataFrame:
    """``run`` with how often it occurs in the URLs that rules ``allow`` and ``block``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, owner = _runs(_texts(batch))
            found, at = np.unique(runs, return_inverse=True)
            n, blocked = batch["pages"].to_numpy()[owner], (batch["known"] == "block").to_numpy()[owner]
            add = lambda values: np.bincount(at, values, len(found)).astype(np.int64)
            yield pd.DataFrame({"run": found, "allow": add(n * ~blocked), "block": add(n * blocked)})

    counted = urls.select("host", "path", "known", "pages").mapInPandas(count, "run long, allow long, block long")
    return counted.groupBy("run").agg(*(F.sum(c).alias(c) for c in SIDES))


def weigh_runs(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """``run`` with ``weight``: the log-likelihood of its last character if allowed less that if blocked.

    ``runs`` are distinct. From no context to five characters, each order smooths its own counts with
    what the order below expects. A run has at most 256 longer ones, so no join meets a hot key.
    Each order is written, which keeps the plans small.
    """
    spark, folder = runs.sparkSession, run_folder(runs.sparkSession, "url_weights")
    total = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SIDES)).first()
    # Weigh both verdicts alike, or characters new to both would count against the more frequent one.
    scale = {c: sum(total) / 2 / max(total[c], 1) for c in SIDES}
    below = None
    for size in range(1, ORDERS + 1):
        own = counts.groupBy(_ending("run", size).alias("run")).agg(*((F.sum(c) * scale[c]).alias(f"n_{c}") for c in SIDES))
        context = own.groupBy(F.shiftright("run", 8).alias("context")).agg(*(F.sum(f"n_{c}").alias(f"all_{c}") for c in SIDES))
        asked = runs.select(_ending("run", size).alias("run")).distinct()
        asked = asked.withColumns({"context": F.shiftright("run", 8), "ending": _ending("run", size - 1)})
        if below is None:
            asked = asked.withColumns({c: F.lit(1 / 256) for c in ("below", *(f"below_{c}" for c in SIDES))})
        else:
            asked = asked.join(below, "ending")
        found = asked.join(own, "run", "left").join(context, "context", "left").fillna(0.0)
        smooth = lambda n, n_all, expected: (n + SMOOTHING * expected) / (n_all + SMOOTHING)
        both = smooth(F.col("n_allow") + F.col("n_block"), F.col("all_allow") + F.col("all_block"), F.col("below"))
        # Where one verdict has no such context, both models expect what all URLs show.
        chance = {c: smooth(F.col(f"n_{c}"), F.col(f"all_{c}"), F.col(f"below_{c}") * F.col("both") / F.col("below")) for c in SIDES}
        found = found.withColumn("both", both).select("run", "both", *(chance[c].alias(c) for c in SIDES))
        found = write_and_reload(spark, found, f"{folder}/{size}")
        below = found.select(F.col("run").alias("ending"), F.col("both").alias("below"), *(F.col(c).alias(f"below_{c}") for c in SIDES))
    return found.select("run", (F.log("allow") - F.log("block")).alias("weight"))


def score_urls(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """``urls`` with ``score``, the mean weight of their characters; 0 for an empty URL.

    A batch asks for each of its runs once, so that a run found in all URLs is sent once a batch.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for batch, own in rows.groupby("batch"):
                yield pd.DataFrame({"run": np.unique(_runs(_texts(own))[0])}).assign(batch=batch)

    def add(own: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
        runs, owner = _runs(_texts(own))
        weights = weights.drop_duplicates("run").sort_values("run")
        found = weights["weight"].to_numpy()[np.searchsorted(weights["run"].to_numpy(), runs)] if len(runs) else np.zeros(0)
        sums, lengths = np.bincount(owner, found, len(own)), np.bincount(owner, minlength=len(own))
        return own.assign(score=sums / np.maximum(lengths, 1))

    spark = urls.sparkSession
    asked = urls.select("batch", "host", "path").mapInPandas(ask, "run long, batch long")
    asked = write_and_reload(spark, asked, run_folder(spark, "url_runs"))
    weights = asked.join(weigh_runs(asked.select("run").distinct(), counts), "run")
    return urls.groupBy("batch").cogroup(weights.groupBy("batch")).applyInPandas(add, f"{_schema(urls)}, score double")


def _schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def _best_cut(steps: pd.DataFrame) -> float:
    """The middle of the cuts with the least mean error of both verdicts; 0 if one is missing."""
    if steps["blocked"].nunique() < 2:
        return 0.0
    table = steps.pivot_table(index="step", columns="blocked", values="count", aggfunc="sum", fill_value=0).sort_index()
    table = table / table.sum()
    edges = np.concatenate([[table.index[0] - 1], table.index.to_numpy()])
    wrong = np.concatenate([[0], table[0].cumsum()]) + 1 - np.concatenate([[0], table[1].cumsum()])
    best = int(np.argmin(wrong.round(12)))
    above = edges[best + 1] if best + 1 < len(edges) else edges[best] + 1
    return float(edges[best] + above) / 2


def filter_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    The rule's verdict stands where one fits; else URLs that score at least the
    cut are allowed. Null and malformed URLs have empty parts and a score of 0.
    If the rules decide no URL, all others are allowed. Columns of the same
    names are replaced.
    """
    spark = pages.sparkSession
    ruled = with_parts(pages).withColumn("_rule", match_rule(rules))
    # Equal URLs are judged once, and count as often as they occur.
    urls = ruled.groupBy("host", "path", F.col("_rule.verdict").alias("known")).agg(F.count(F.lit(1)).alias("pages"))
    held = share_of("host", "path", seed=2) < CALIBRATION_SHARE
    urls = urls.withColumns({"held": held, "batch": F.shiftright(F.monotonically_increasing_id(), BATCH_BITS)})
    urls = write_and_reload(spark, urls, run_folder(spark, "urls"))
    counts = count_runs(urls.filter("known IS NOT NULL AND NOT held"))
    counts = write_and_reload(spark, counts, run_folder(spark, "url_counts"))
    scores = write_and_reload(spark, score_urls(urls, counts), run_folder(spark, "url_scores"))
    blocked, step = (F.col("known") == "block").cast("int").alias("blocked"), F.round(F.col("score") * SCORE_STEPS).cast("long").alias("step")
    steps = scores.filter("held AND known IS NOT NULL").groupBy(blocked, step).agg(F.sum("pages").alias("count"))
    cut = _best_cut(steps.toPandas()) / SCORE_STEPS
    judged = F.when(F.col("score") >= cut, "allow").otherwise("block")
    scored = ruled.drop("score").join(scores.select("host", "path", "score"), ["host", "path"])
    scored = scored.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", judged)})
    kept = [c for c in pages.columns if c.lower() not in ADDED]
    return scored.select(*(F.col(f"`{c}`") for c in kept), *ADDED)
