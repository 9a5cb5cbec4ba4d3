"""Token counts, exact clustering and importance resampling against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadtime.llm import centroids, importance, token_counts

# Made-up texts: contractions, special strings, combining marks, long words and long white space.
ODD_TEXTS = [
    None, "", " \n\t", "It's 12345 o'clock; we'll SEÉ <|endoftext|> x<|startoftext|>y", "é" * 90, "水火木" * 70,
    "a" * 500, " " * 500, "7" * 300, "1́ 2̈ ́x" * 40, "Σ ΑΣ\r\n" * 50, "don't" * 80,
]


@pytest.fixture(scope="module")
def definition():
    return token_counts.read_tokenizer()


def test_lengths_do_not_depend_on_parts_and_batches(definition):
    texts = [t or "" for t in ODD_TEXTS]
    plain = [len(Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counts.token_lengths(texts, definition).tolist() == plain
    for part, batch in ((1, 1), (7, 50), (64, 1000)):
        assert token_counts.token_lengths(texts, definition, part, batch).tolist() == plain
        assert all("".join(token_counts.safe_parts(t, part)) == t for t in texts)


def test_token_counts_of_odd_rows(spark, definition):
    rows = [*((i, t, "old") for i, t in enumerate(ODD_TEXTS)), (None, "two words", None), (1, "", "old")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = token_counts.count_tokens(documents, definition, limit=2).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in found) == sorted((i is None, i or 0) for i, _, _ in rows)
    for r in found:
        assert r.n_bytes == len((r.text or "").encode()) and r.over_limit == (r.n_tokens > 2)
    assert [r.n_tokens for r in found if r.doc_id is None] == [2]
    assert token_counts.count_tokens(documents.limit(0), definition, limit=2).count() == 0


def plain_clusters(vectors: dict[int, list[float]], k: int, rounds: int, seed: int):
    """K-means in whole numbers, one vector at a time."""
    points = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    starts = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centres = [points[i] for i in starts]
    far = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    nearest = lambda p: min(range(len(centres)), key=lambda c: (far(p, centres[c]), c))
    for _ in range(rounds):
        own = {i: nearest(p) for i, p in points.items()}
        for c in set(own.values()):
            members = [points[i] for i in points if own[i] == c]
            centres[c] = [sum(x) // len(members) for x in zip(*members)]
    own = {i: nearest(p) for i, p in points.items()}
    return {i: (own[i], far(p, centres[own[i]])) for i, p in points.items()}, centres


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(3)
    vectors = {i: (rng.standard_normal(6) + 4 * (i % 5)).round(2).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 330)} | {400: [1e5, -1e5, 0.0, 0.0, 0.0, 0.0]}
    odd = [(900, None), (901, [1.0]), (902, [None] * 6), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1e300] * 6)]
    rows = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, cluster string")
    found = centroids.cluster_vectors(rows, k=8, rounds=3, seed=2, dimensions=6).collect()
    expected, centres = plain_clusters(vectors, k=8, rounds=3, seed=2)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    for r in found:
        assert r.inertia == sum(d for _, d in expected.values())
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()
    assert centroids.cluster_vectors(rows.filter("vec_id > 900"), k=8, rounds=3, seed=2, dimensions=6).count() == 0


def test_few_full_vectors_are_compared_where_clusters_lie_apart():
    rng = np.random.default_rng(4)
    centres = rng.integers(-2000, 2000, (10, 8))
    vectors = centres[np.arange(3000) % 10] + rng.integers(-50, 50, (3000, 8))
    edges = np.quantile(vectors, np.arange(1, 64) / 64, axis=0).T.astype(np.int64)
    bounds = centroids.CellBounds.build(centres, edges, -4000, 4000)
    nearest, compared = bounds.nearest(centroids.cells_of(vectors, edges), vectors)
    assert (nearest == np.arange(3000) % 10).all() and compared < 300


def plain_draw(documents, targets, percent, min_words, seed, buckets, longest):
    """Weights, scores and ranks worked out text by text with regular expressions."""

    def features(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in (documents.values(), targets))
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    rows, able = {}, []
    for i, text in documents.items():
        words, own = features(text)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        rows[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        able += [i] * (words >= min_words)
    drawn = sorted(able, key=lambda i: (-rows[i][2], i))[: percent * len(able) // 100]
    for rank, i in enumerate(drawn, 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_version(spark, longest, monkeypatch):
    monkeypatch.setattr(importance, "SKETCH_ERROR", 0.05)
    rng = np.random.default_rng(5)
    words = ["Alpha", "beta", "gAmma", "delta9", "été", "ÉTÉ", "x-y", "水", "under_score", "1,2"]
    documents = {i: " ".join(rng.choice(words, rng.integers(0, 30), p=rng.dirichlet(np.ones(10)))) for i in range(400)}
    documents |= {500: None, 501: "", 502: "--- !!", 503: "Alpha beta " * 40}
    targets = ["beta beta été", None, "x y delta9"]
    rows = spark.createDataFrame([(i, t, 1) for i, t in documents.items()], "doc_id long, text string, rank int")
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    found = importance.resample(rows, target, percent=30, min_words=10, seed=7, buckets=50, longest=longest).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain_draw(documents, targets, 30, 10, 7, 50, longest)


def test_draws_from_odd_tables(spark):
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    found = importance.resample(rows, rows.select("text").limit(0), percent=100, min_words=1, seed=1).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3] and len(found) == 4
    assert importance.resample(rows.limit(0), rows, percent=50, min_words=1, seed=1).count() == 0


def test_runs_do_not_depend_on_slices():
    text = "one Two three-four 5 été six".encode() * 20
    whole = Counter(r for _, runs in importance.word_runs(text, 3) for r in runs)
    assert Counter(r for _, runs in importance.word_runs(text, 3, most=3) for r in runs) == whole


def test_cutoff_outside_the_first_bracket(spark):
    # All scores but a few are equal, and the first bracket is far too narrow.
    scores = spark.createDataFrame([(5,)] * 300 + [(9,), (8,), (1,)], "score long")
    for wanted, score in ((1, 9), (2, 8), (3, 5), (302, 5), (303, 1)):
        assert importance.cutoff_score(scores, 303, wanted, spread=1e-6) == score
