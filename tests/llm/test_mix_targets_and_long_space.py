"""Targets of a source mix against a plain calculation, and the encoding of very long white space."""

from __future__ import annotations

import numpy as np
import pytest

from leadtime.llm import byte_bpe, mixing


def plain_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Share out the words by weight; sources above their limit stop there, and the rest is shared again."""
    weights = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, left, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100], [10, 500, 90, 700], [5, 5, 5, 5, 2000], [300, 1, 1]])
def test_targets(spark, sizes):
    rows = [(n * 100 + i, "w " * 10, f"s{n}") for n, size in enumerate(sizes) for i in range(size // 10)]
    rows += [(90_000 + n, "w " * (size % 10), f"s{n}") for n, size in enumerate(sizes)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.source: r for r in mixing.mix_sources(documents, [3, 1, 2], share=1.5, max_epochs=2).collect()}
    assert [found[f"s{n}"].source_size for n in range(len(sizes))] == sizes
    assert np.allclose([found[f"s{n}"].target for n in range(len(sizes))], plain_targets(sizes, [3, 1, 2], 1.5, 2))


def test_white_space_too_long_for_the_tokenizer(spark, monkeypatch):
    ranks = byte_bpe.read_ranks()
    encoding = byte_bpe._encoding(ranks)
    texts = [" " * 40, "a" + " " * 40 + "b", "x\n" + "\t" * 40 + "\n7", "é " + " \n" * 30 + " été" + " " * 35 + "."]
    plain = [encoding.encode_ordinary(t) for t in texts]
    monkeypatch.setattr(byte_bpe, "LONG_SPACE_CHARS", 30)
    monkeypatch.setattr(byte_bpe, "_LONG_SPACE", byte_bpe.regex.compile(r"\s{30,}"))
    assert [[i for ids in byte_bpe._token_ids(encoding, t) for i in ids] for t in texts] == plain
    monkeypatch.undo()
    text = "a" + " " * 1_000_001 + "b"
    row = byte_bpe.encode_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks, decode=True).first()
    assert bytes(row.decoded).decode() == text
