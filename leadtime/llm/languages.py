"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent one- to three-letter grams in order. A
document goes to the language whose profile lies nearest by out-of-place
distance: for each gram of the document, how many places apart its ranks are,
or the profile's length if the language lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtime.llm.sampling import bounded_sample

PROFILE_GRAMS = 300
TRAINING_DOCUMENTS = 4000
UNDETERMINED = "und"
# Text in no known language shares few grams with any profile and scores below this.
MIN_SCORE = 0.2
# Characters counted at a time, so that a very long text needs little memory.
BLOCK_CHARS = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _distinct(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if weights is not None:
        order = np.argsort(values, kind="stable")
        values, weights = values[order], weights[order]
    else:
        values = np.sort(values)
    at = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)
    counts = np.diff(np.append(at, len(values))) if weights is None else np.add.reduceat(weights, at) if len(at) else weights
    return values[at], counts


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of one to three letters in a text, and their counts.

    Letters are lower-cased; every run of other characters is one gap, which
    marks the start and end of words. A gram is packed into 21 bits a letter. A gap
    packs to 0, so the first letters of a word count once more as the gram without it.
    """
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for at in range(0, len(text or ""), BLOCK_CHARS):
        codes = np.frombuffer(text[at : at + BLOCK_CHARS].lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        codes = np.where(_letters()[codes], codes, 0)
        codes = np.concatenate([[0], codes, [0]])
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        if len(codes) < 2:
            continue
        two = (codes[:-1] << 21) | codes[1:]
        found, n = _distinct(np.concatenate([codes[codes > 0], two, (two[:-1] << 21) | codes[2:]]))
        grams, counts = (found, n) if not len(grams) else _distinct(np.concatenate([grams, found]), np.concatenate([counts, n]))
    return grams, counts


def top_grams(text: str | None, size: int) -> np.ndarray:
    """The ``size`` most frequent grams, most frequent first, ties by code point."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks of known grams by language; ``size`` stands for a missing one."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus its share of the largest possible distance."""
        own = top_grams(text, self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[at] == own
        ranks = np.where(known[:, None], self.ranks[at], self.size)
        places = np.arange(len(own))[:, None]
        apart = np.where(ranks == self.size, self.size, np.abs(ranks - places)).sum(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], 1.0 - float(apart[best]) / (self.size * len(own))


def learn_profiles(
    documents: DataFrame, size: int = PROFILE_GRAMS, per_language: int = TRAINING_DOCUMENTS
) -> LanguageProfiles:
    """Profiles from rows with ``text`` and a non-null ``lang``.

    About ``per_language`` documents of each language are read (all, if it has
    fewer); ties in frequency go to the smaller code points. Only the
    profiles, ``size`` grams a language, come to the driver.
    """
    rows = bounded_sample(documents.select("doc_id", "text", "lang"), "lang", "doc_id", per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [gram_counts(t) for t in texts]
                grams, counts = _distinct(*(np.concatenate(x) for x in zip(*found)))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    counted = rows.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    totals = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).filter(F.col("place") <= size).toPandas()
    languages = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), size, np.int64)
    column = {lang: i for i, lang in enumerate(languages)}
    ranks[np.searchsorted(grams, top["gram"]), top["lang"].map(column).to_numpy(int)] = top["place"] - 1
    return LanguageProfiles(languages, grams, ranks, size)


def _language(documents: DataFrame, profiles: LanguageProfiles) -> Column:
    """A struct of ``lang_pred`` and ``score`` for the text of each row."""
    sent = documents.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [sent.value.identify(t) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return identify("text")


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``; columns of those names are replaced.

    Null texts and texts without a letter get ``und`` and a score of 0. Equal
    distances go to the language that sorts first.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    named = documents.select(*kept, _language(documents, profiles).alias("_language"))
    return named.select(*kept, "_language.lang_pred", "_language.score")


def in_a_known_language(documents: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``documents`` whose text has letters and fits one of the profiles, all columns unchanged."""
    found = documents.withColumn("_language", _language(documents, profiles))
    fits = (F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= min_score)
    return found.filter(fits).drop("_language")
