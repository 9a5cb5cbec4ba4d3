"""Token counts of whole texts, by batch encoding that returns lengths only.

Texts are gathered into batches of about equal size, however long the single
texts are: a long one is split where no token can span the cut. As no token spans
white space either, each different word of a batch is encoded once, and a
text's length is the sum over its words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
PART_CHARS = 1 << 16
BATCH_CHARS = 1 << 20
# A process remembers the lengths of so many words of up to so many characters.
KNOWN_WORDS = 1 << 20
KNOWN_CHARS = 64
# The tokenizer drops white space and takes every digit by itself, so no token,
# contraction or special string goes on after one of these characters, and no later
# character changes how they are normalised.
_SAFE_CUT = re.compile(r"[ \t\n\r0-9]")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON: of ``path``, or of the lower-casing word tokenizer in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[Tokenizer, dict[str, int]]:
    """The tokenizer, and the lengths of words that this process has encoded."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def safe_parts(text: str, most: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``most`` characters, each ending after white space or a digit.

    Where neither comes for a while, the part goes on until one does.
    """
    at = 0
    while len(text) - at > most:
        cut = _SAFE_CUT.search(text, at + most)
        if not cut:
            break
        yield text[at : cut.end()]
        at = cut.end()
    yield text[at:]


def token_lengths(texts: list[str], definition: str, part: int = PART_CHARS, batch: int = BATCH_CHARS) -> np.ndarray:
    """The number of tokens of every text."""
    (tokenizer, known), totals = _tokenizer(definition), np.zeros(len(texts), np.int64)
    held: list[tuple[int, list[str]]] = []
    size = 0

    def count() -> None:
        new = list({word for _, words in held for word in words} - known.keys())
        known.update(zip(new, (len(e.ids) for e in tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        for i, words in held:
            totals[i] += sum(map(known.__getitem__, words))
        held.clear()
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in new:
            if len(word) > KNOWN_CHARS:
                known.pop(word, None)

    for i, text in enumerate(texts):
        for piece in safe_parts(text, part):
            held.append((i, piece.replace("\n", " ").replace("\t", " ").split(" ")))
            size += len(piece)
            if size >= batch:
                count()
                size = 0
    count()
    return totals


def count_tokens(documents: DataFrame, definition: str, limit: int) -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null text is empty: no bytes and no tokens. Strings of special tokens inside
    a text count as the tokenizer reads them by default, as one token each. No text
    leaves the task that reads it, and only numbers come back from Python. Columns
    of ``documents`` named like a result are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def lengths(texts: pd.Series) -> pd.Series:
        return pd.Series(token_lengths(texts.tolist(), sent.value))

    text = F.coalesce("text", F.lit(""))
    counted = documents.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": lengths(text)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
