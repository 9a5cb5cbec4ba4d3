"""Quality ratios and language distances against versions written out word by word, on texts made up here."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from leadtime.llm import languages, quality_rules

COLUMNS = "doc_id long, text string, lang string"


def test_quality_ratio_is_the_mean_over_words_and_pairs(spark):
    rng = np.random.default_rng(3)
    shares = {True: [0.4, 0.3, 0.1, 0.1, 0.1], False: [0.1, 0.1, 0.2, 0.2, 0.4]}
    texts = [" ".join(rng.choice(["ab", "cd", "ef", "gh", "ij"], rng.integers(1, 90), p=shares[i % 3 == 0])) for i in range(60)]
    documents = spark.createDataFrame([(i, t, None) for i, t in enumerate([*texts, None, ""])], COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(3, 1), (None, 1)], "doc_id long, quality int")

    def grams(text: str) -> list[tuple]:
        words = text.split()
        return [*((w,) for w in words), *zip(words, words[1:])]

    corpus = Counter(g for t in texts for g in grams(t))
    target = Counter(g for t in texts[::3] for g in grams(t))
    prior = quality_rules.SMOOTHING * quality_rules.BUCKETS

    def ratio(gram: tuple) -> float:
        share = (corpus[gram] + 1) / (corpus.total() + quality_rules.BUCKETS)
        return math.log((target[gram] + prior * share) / (target.total() + prior) / share)

    ratios = quality_rules.learn_ratios(documents, quality_rules.trusted_ids(labels))
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents, ratios, min_ratio=0.0).collect()}
    for i, text in enumerate(texts):
        expected = np.mean([ratio(g) for g in grams(text)])
        assert found[i].ratio == pytest.approx(expected, abs=1e-9)
        assert found[i].kept == (not found[i].base_failed and expected >= 0)
    assert found[60].ratio == found[61].ratio == 0 and not found[60].kept


def ranked_grams(texts: list[str], size: int) -> list[tuple]:
    """The most frequent runs of one to three letters, where all that is no letter is one gap.

    A run that starts with a gap counts as the one without it.
    """
    counts = Counter()
    for text in texts:
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        codes = [0, *(c for w in words for c in (*map(ord, w), 0))]
        counts.update((c,) for c in codes if c)
        for gram in [*zip(codes, codes[1:]), *zip(codes, codes[1:], codes[2:])]:
            counts[gram if gram[0] else gram[1:]] += 1
    number = lambda gram: sum(c << 21 * i for i, c in enumerate(reversed(gram)))
    return sorted(counts, key=lambda g: (-counts[g], number(g)))[:size]


def test_nearest_language_by_out_of_place_distance(spark):
    rng = np.random.default_rng(8)
    letters = {"xa": "aaabcdé", "xb": "abbbcdß", "xc": "abcccdd"}
    write = lambda lang, n: " ".join("".join(rng.choice(list(letters[lang]), rng.integers(1, 6))) for _ in range(n)) + " 12, Ok!"
    rows = [(i, write(lang, 40), lang) for i, lang in enumerate(list(letters) * 8)]
    asked = [write(lang, n) for lang in letters for n in (1, 5, 60)] + ["zz", "a"]
    size = 50
    profiles = languages.learn_profiles(spark.createDataFrame(rows, COLUMNS), size=size)
    own = {lang: ranked_grams([t for _, t, known in rows if known == lang], size) for lang in letters}
    found = languages.identify_languages(spark.createDataFrame([(i, t, None) for i, t in enumerate(asked)], COLUMNS), profiles)
    for row in found.collect():
        grams = ranked_grams([asked[row.doc_id]], size)
        apart = {
            lang: sum(abs(profile.index(g) - place) if g in profile else size for place, g in enumerate(grams))
            for lang, profile in own.items()
        }
        nearest = min(sorted(apart), key=apart.get)
        assert (row.lang_pred, row.score) == (nearest, pytest.approx(1 - apart[nearest] / (size * len(grams))))
