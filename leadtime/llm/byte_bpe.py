"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into overlapping chunks that tasks pre-tokenise in
parallel. A chunk starts at an arbitrary character, so its first pre-tokens may
be wrong; but once both chunks of an overlap have a boundary at the same place,
they agree from there on, since a pre-token depends only on what follows its
start. The chunks are cut at that place, and the pieces are encoded. Token ids
are packed as little-endian unsigned 32-bit integers, the form in which training
shards store them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
LONG_SPACE_CHARS = 500_000
_LONG_SPACE = regex.compile(rf"\s{{{LONG_SPACE_CHARS},}}")


def read_ranks(path: str | None = None) -> bytes:
    """The rank file: ``path``, or the multilingual one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte-bpe", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


@lru_cache(maxsize=1)
def _pattern() -> regex.Pattern:
    return regex.compile(PATTERN)


def boundaries(chunk: str, first: int, last: int) -> list[int]:
    """Offsets in [first, last) at which pre-tokens of ``chunk`` start."""
    found = []
    for match in _pattern().finditer(chunk):
        if match.start() >= last:
            break
        if match.start() >= first:
            found.append(match.start())
    return found


def stitch(chunks: list[tuple[str, list[int], list[int]]], overlap: int) -> Iterator[str]:
    """Cut overlapping chunks into pieces that begin and end at true pre-token boundaries.

    Each chunk comes with the boundaries in its first and last ``overlap``
    characters. The character before a cut is not white space, since how a run of
    white space splits depends on what follows it. Where an overlap has no such
    common boundary, as inside a very long word, both chunks are joined and
    pre-tokenised again.
    """
    held, tail = "", []
    for at, (text, head, own_tail) in enumerate(chunks):
        if at == 0:
            held, tail = text, own_tail
            continue
        seam = len(held) - overlap
        common = sorted(x for x in {x - seam for x in tail if x >= seam} & set(head) if not held[seam + x - 1].isspace())
        if common:
            yield held[: seam + common[0]]
            held, tail = text[common[0] :], [x - common[0] for x in own_tail]
        else:
            held += text[overlap:]
            tail = boundaries(held, len(held) - overlap, len(held))
    yield held


def _token_ids(encoding: tiktoken.Encoding, text: str) -> Iterator[list[int]]:
    """The token ids of ``text``, part by part.

    The tokenizer's own pattern search fails on about a million white-space characters in a row. Such a run
    is one pre-token by the pattern, less its last character if a word follows, and is encoded as that.
    """
    at = 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= LONG_SPACE_CHARS else ():
        end = run.end() - (run.end() < len(text))
        yield encoding.encode_ordinary(text[at : run.start()])
        yield encoding._encode_single_piece(text[run.start() : end])
        at = end
    yield encoding.encode_ordinary(text[at:])


def _pack(encoding: tiktoken.Encoding, pieces: Iterator[str]) -> bytes:
    return b"".join(np.array(ids, "<u4").tobytes() for p in pieces for ids in _token_ids(encoding, p))


def _decode(encoding: tiktoken.Encoding, ids: bytes) -> bytes:
    return encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def encode_texts(
    documents: DataFrame, ranks: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS, decode: bool = False
) -> DataFrame:
    """``doc_id`` and ``token_ids`` (packed) of every row; null texts are empty.

    With ``decode``, ``decoded`` has the bytes that the ids stand for, from the
    same pass.

    Texts of up to ``chunk`` characters are encoded where they are read. Only
    longer ones are shuffled, in chunks. Rows stay apart even if ids repeat or
    are null: a long row is known by its id and a digest of its text, and equal
    long rows by their number.
    """
    sent = documents.sparkSession.sparkContext.broadcast(ranks)
    # Ids pass through pandas as text: a null would turn whole numbers into floats.
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType

    def coded(pieces: Iterator[str]) -> tuple[bytes, bytes | None]:
        ids = _pack(_encoding(sent.value), pieces)
        return ids, _decode(_encoding(sent.value), ids) if decode else None

    @F.pandas_udf("token_ids binary, decoded binary")
    def encode(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([coded(iter([t])) for t in texts], columns=["token_ids", "decoded"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                for no, at in enumerate(range(0, max(1, len(row.text) - overlap), chunk - overlap)):
                    yield pd.DataFrame(
                        {"doc_id": [row.doc_id], "copies": [row.copies], "digest": [row.digest], "no": [no], "text": [row.text[at : at + chunk]]}
                    )

    def pretokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts = [boundaries(t, 0, len(t)) for t in batch["text"]]
            yield batch.assign(
                head=[[x for x in s if x < overlap] for s in starts],
                tail=[[x for x in s if x >= len(t) - overlap] for s, t in zip(starts, batch["text"])],
            )

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("no")
        chunks = list(zip(group["text"], map(list, group["head"]), map(list, group["tail"])))
        ids, decoded = coded(stitch(chunks, overlap))
        return group.head(1)[["doc_id", "copies"]].assign(token_ids=ids, decoded=decoded)

    short = texts.filter(F.length("text") <= chunk).select("doc_id", encode("text").alias("coded"))
    long = texts.filter(F.length("text") > chunk).withColumn("digest", F.sha2("text", 256))
    long = long.groupBy("doc_id", "digest").agg(F.count("*").alias("copies"), F.first("text").alias("text"))
    columns = "doc_id string, copies long, digest string, no long, text string"
    chunks = long.select(F.col("doc_id").cast("string"), "copies", "digest", "text").mapInPandas(cut, columns).repartition("doc_id", "digest", "no")
    pieces = chunks.mapInPandas(pretokenise, f"{columns}, head array<long>, tail array<long>")
    joined = pieces.groupBy("doc_id", "digest").applyInPandas(join, "doc_id string, copies long, token_ids binary, decoded binary")
    repeated = joined.withColumns({"doc_id": F.col("doc_id").cast(id_type), "_copy": F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))})
    columns = ["doc_id", "token_ids", *["decoded"] * decode]
    return short.select("doc_id", "coded.*").select(columns).unionByName(repeated.select(columns))


def decode_texts(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of its ``token_ids``, one after another."""
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else _decode(_encoding(sent.value), x))

    return encoded.withColumn("decoded", decode("token_ids"))
