"""Text operators against brute force, on small rows that the tests make up."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from leadtime.llm import (
    byte_bpe,
    hashing,
    languages,
    lm_scoring,
    mixing,
    quality_classifier,
    quality_rules,
    recurrent,
    shingle_join,
)

COLUMNS = "doc_id long, text string, lang string, source string, score string"


def make(spark, rows):
    """Documents with an extra column whose name clashes with a result's."""
    return spark.createDataFrame([(i, t, lang, source, "x") for i, t, lang, source in rows], COLUMNS)


def made_up_words(seed: int, n: int, letters: str = "abcdefgh") -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list(letters), rng.integers(2, 7))) for _ in range(n)]


ODD_TEXTS = [None, "", " \n\t", "42 !!", "word", "é" * 3000, "a b c d e", "A B C D E", "x\x85y\xa0z"]


def test_word_hashes_follow_ascii_white_space(monkeypatch):
    texts = [None if t is None else t.encode() for t in ODD_TEXTS] + [" ".join(made_up_words(1, 900)).encode()]
    words, offsets = hashing.word_hashes(texts, lower=True)
    expected = [(t or b"").lower().split() for t in texts]
    assert np.diff(offsets).tolist() == [len(w) for w in expected]
    by_word = dict(zip([w for ws in expected for w in ws], words.tolist()))
    assert len(set(by_word.values())) == len(by_word)
    monkeypatch.setattr(hashing, "BLOCK", 64)
    assert (hashing.word_hashes(texts, lower=True)[0] == words).all()


def test_languages(spark):
    rows = [(i, " ".join(made_up_words(i, 80, "abcde" if i % 2 else "vwxyz")), "aa" if i % 2 else "vv", "s") for i in range(20)]
    profiles = languages.learn_profiles(make(spark, rows))
    odd = make(spark, [*rows, (90, None, None, None), (91, "12 !!", "aa", "s"), (92, "水火" * 50, "aa", "s")])
    found = {r.doc_id: r for r in languages.identify_languages(odd, profiles).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows)
    assert found[90].lang_pred == found[91].lang_pred == "und" and found[90].score == 0
    kept = languages.in_a_known_language(odd, profiles)
    assert {r.doc_id for r in kept.collect()} == set(range(20))


def test_all_good_documents_are_trusted(spark):
    labels = spark.range(120_000).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS quality")
    assert quality_rules.trusted_ids(labels).count() == 60_000


def test_quality_measures(spark):
    text = "a b c a b c # x\n\nline one\nline one\n$$"
    good = [(i, " ".join(made_up_words(i, 60)), "aa", "s") for i in range(10)]
    documents = make(spark, [*good, (50, text, None, None), (51, None, None, None), (52, "go " * 100, None, None)])
    trusted = quality_rules.trusted_ids(spark.createDataFrame([(i, 1) for i in range(10)], "doc_id long, quality int"))
    judged = quality_rules.apply_quality_rules(documents, quality_rules.learn_ratios(documents, trusted))
    found = {r.doc_id: r for r in judged.collect()}
    row = found[50]
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (13, 24, 3, 1, 6)
    assert found[51].n_words == 0 and found[51].base_failed and not found[51].kept
    assert found[52].n_repeat_words == 100 and found[52].base_failed
    assert all(found[i].kept for i in range(10))


def similar_groups(rows):
    """Set sizes, components and link counts by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root, links = {i: i for i in sets}, defaultdict(int)
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(s), root[i], links[i]) for i, s in sets.items()}


def test_shingle_join_equals_all_pairs(spark, monkeypatch):
    rng, texts = np.random.default_rng(3), list(ODD_TEXTS)
    for base in range(8):
        words = made_up_words(base, int(rng.integers(8, 200)))
        for _ in range(9):
            copy = list(words)
            for at in rng.integers(0, len(copy), rng.integers(0, 4)):
                copy[at] = "changed" + str(rng.integers(99))
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 4)  # clusters then span several blocks
    found = shingle_join.join_similar(make(spark, [(i, t, None, None) for i, t in rows]))
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found.collect()} == similar_groups(rows)


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "aa", ["big", "big", "mid", None][i % 4]) for i in range(200)]
    documents = make(spark, [*rows, (900, None, "aa", "void"), (901, "", "aa", None)])
    mix = mixing.mix_sources(documents, weights=[3, 1, 2], share=1.5, max_epochs=2).toPandas()
    by_source = mix.groupby("source", dropna=False).agg({"size": "sum", "taken": "sum", "target": "first"})
    assert (by_source["taken"] == np.floor(by_source["target"])).all()
    assert (mix["taken"] <= 2 * mix["size"]).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * by_source["size"].sum())
    again = mixing.mix_sources(documents, weights=[3, 1, 2], share=1.5, max_epochs=2).toPandas()
    assert sorted(mix["taken"] + 1000 * mix["doc_id"]) == sorted(again["taken"] + 1000 * again["doc_id"])
    whole = mixing.mixed_documents(documents, weights=[3, 1, 2], share=1.5, max_epochs=2).toPandas()
    counted = whole["text"].str.split().str.len().groupby(whole["source"].fillna("-")).sum()
    for source, row in by_source.drop("void").iterrows():
        assert abs(counted[source if isinstance(source, str) else "-"] - row["target"]) <= 7


def test_bpe_equals_the_whole_text_encoding(spark):
    texts = [*ODD_TEXTS, "it's  'say\n\n  12,5 €" * 40, "a" * 900, " " * 500 + "b", " ".join(made_up_words(2, 300))]
    texts.append(texts[-1])
    ranks = byte_bpe.read_ranks()
    rows = make(spark, [(i % 12, t, None, None) for i, t in enumerate(texts)])
    coded = byte_bpe.decode_texts(byte_bpe.encode_texts(rows, ranks, chunk=128, overlap=32), ranks).collect()
    encode = byte_bpe._encoding(ranks).encode_ordinary
    expected = Counter((i % 12, tuple(encode(t or "")), (t or "").encode()) for i, t in enumerate(texts))
    assert Counter((r.doc_id, tuple(np.frombuffer(r.token_ids, "<u4").tolist()), bytes(r.decoded)) for r in coded) == expected


def test_bpe_chunks_do_not_cut_white_space_runs():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encode = byte_bpe._encoding(ranks).encode_ordinary
    rng = np.random.default_rng(5)
    for _ in range(300):
        text = "".join(rng.choice(["\n\n", "  ", "\n", "word", " a", "'re", "12", "?!"], 200))
        chunks = []
        for at in range(0, len(text) - 16, 60 - 16):
            starts = byte_bpe.boundaries(part := text[at : at + 60], 0, 60)
            chunks.append((part, [x for x in starts if x < 16], [x for x in starts if x >= len(part) - 16]))
        assert [i for piece in byte_bpe.stitch(chunks, 16) for i in encode(piece)] == encode(text)


CLASHING = ["Score", "lang_pred", "n_words", "ratio", "kept", "size", "key", "taken", "component_id", "token_ids", "dotted.name"]


def test_filters_and_mixes_leave_odd_rows_and_columns_unchanged(spark):
    """Null and 60-bit ids, repeated rows, and extra columns named like the operators' own."""
    first = 2**60 + 1
    good = [(first + i, " ".join(made_up_words(i, 80)), "aa", "s") for i in range(12)]
    rows = [*good, good[0], (None, " ".join(made_up_words(50, 80)), "aa", None), (first + 20, good[3][1], "aa", "s"), (None, None, None, None)]
    columns = "doc_id long, text string, lang string, source string"
    documents = spark.createDataFrame([(*r, *CLASHING) for r in rows], f"{columns}, {', '.join(f'`{c}` string' for c in CLASHING)}")
    expected = Counter((*r, *CLASHING) for r in rows if r[1])
    counted = lambda df: Counter(map(tuple, df.collect()))
    trusted = documents.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    found = [
        languages.in_a_known_language(documents, languages.learn_profiles(documents)),
        quality_rules.of_good_quality(documents, quality_rules.learn_ratios(documents, trusted)),
        mixing.mixed_documents(documents, weights=[1], share=1.0),
    ]
    for result in found:
        assert result.columns == documents.columns and counted(result) == expected
    joined = shingle_join.join_similar(documents)
    assert Counter(r.doc_id for r in joined.collect()) == Counter(r[0] for r in rows)
    single = shingle_join.one_of_each_group(documents, joined)
    assert single.columns == documents.columns
    assert counted(single) == Counter((*r, *CLASHING) for r in [*good, *(r for r in rows if r[0] is None)])
    ranks = byte_bpe.read_ranks()
    for result in (byte_bpe.encode_texts(documents, ranks, chunk=100, overlap=32), lm_scoring.score_documents(documents, documents)):
        assert Counter(r.doc_id for r in result.collect()) == Counter(r[0] for r in rows)


def test_classifier_separates_held_out_texts(spark):
    text = lambda i: " ".join(made_up_words(i, 60)) if i % 2 else "%% ".join(made_up_words(i, 60))
    documents = make(spark, [*((i, text(i), None, None) for i in range(200)), (500, None, None, None)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(documents, quality_classifier.learn_quality(documents, labels)).collect()
    assert all(r.predicted == r.doc_id % 2 for r in scored if 120 <= r.doc_id < 200)
    assert all(0 <= r.score <= 1 for r in scored)


def test_recurrent_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = recurrent.RecurrentModel.start(np.arange(10, 0, -1), 4, 3)
    model.weights = {k: (v + 0.3 * rng.standard_normal(v.shape)) for k, v in model.weights.items()}
    ids = rng.integers(0, 10, (3, 7))

    def loss(gradient=None):
        state, steps, states = np.zeros((4, 3)), [], []
        for t in range(6):
            state, kept = model.step(ids[:, t], state * (ids[:, t] != recurrent.END))
            steps.append(kept)
            states.append(state)
        found, back = model.outputs(np.concatenate(states, axis=1), ids[:, 1:].T.ravel(), gradient)
        if gradient is not None:
            recurrent._backward(model, steps, back.reshape(-1, 6, 3), gradient)
        return -found.sum()

    gradient = {k: np.zeros_like(v) for k, v in model.weights.items()}
    loss(gradient)
    for name, value in model.weights.items():
        at = tuple(rng.integers(0, n) for n in value.shape)
        value[at] += 1e-5
        above = loss()
        value[at] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(gradient[name][at], abs=1e-5)
        value[at] += 1e-5


def test_language_model_scores(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "KNOWN_WORDS", 5)  # most words then take the way of the rare ones
    texts = [*ODD_TEXTS, *(" ".join(made_up_words(i % 5, 30)) for i in range(40))]
    documents = make(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for t in texts[:30] for w in tokens(t))
    n, distinct = sum(counts.values()), len(counts)
    for row in lm_scoring.score_documents(documents, documents.filter("doc_id < 30")).collect():
        own = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + distinct + 1)) for w in own))
        assert row.score < 0


def test_language_model_learns_from_the_end_of_long_texts(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "MODEL_WORDS", 1)  # the vocabulary has to grow to hold all three words
    documents = make(spark, [(1, "a " * 600_000 + "b c " * 50_000, None, None), (2, "b c " * 50, None, None)])
    row = lm_scoring.score_documents(documents, documents.filter("doc_id = 1")).filter("doc_id = 2").first()
    assert row.score > row.base_score / 4


def test_empty_tables(spark):
    none = make(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    profiles = languages.learn_profiles(none)
    assert languages.identify_languages(make(spark, [(1, "abc", None, None)]), profiles).first().lang_pred == "und"
    ratios = quality_rules.learn_ratios(none, quality_rules.trusted_ids(labels))
    ranks = byte_bpe.read_ranks()
    results = [
        languages.identify_languages(none, profiles),
        quality_rules.apply_quality_rules(none, ratios),
        shingle_join.join_similar(none),
        mixing.mix_sources(none, [1]),
        byte_bpe.encode_texts(none, ranks),
        quality_classifier.score_quality(none, quality_classifier.learn_quality(none, labels)),
        lm_scoring.score_documents(none, none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
