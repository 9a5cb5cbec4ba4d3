"""Word hashing over whole batches of UTF-8 text, vectorised in numpy.

Words are runs of bytes between the ASCII white-space characters
(``[^\\x20\\x09-\\x0D]+``). Each word becomes a 64-bit hash, so n-grams,
counts and sets are plain integer arrays. Two different words share a hash
with a probability of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Bytes hashed at a time; longer texts are cut between two words.
BLOCK = 1 << 20
# Text handled at a time by callers that hold several arrays per word.
TEXT_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, np.uint8)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 1
_WORD = 1 - _SPACE
# Letters, digits and all non-ASCII bytes form words; other characters form symbol runs.
_WORD_OR_SYMBOL = np.array(
    [0 if _SPACE[b] else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8
)
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, BLOCK + 1024)
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers, _inverse_powers = np.cumprod(up), np.cumprod(down)
    return _powers, _inverse_powers


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * _STEP
    h ^= h >> np.uint64(29)
    h *= _STEP
    h ^= h >> np.uint64(32)
    return h


def _hash_block(buf: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words in a byte array."""
    kind = kinds[buf]
    edge = np.empty(len(buf) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    cuts = np.flatnonzero(edge)
    inside = kind[cuts[:-1]] != 0
    starts, ends = cuts[:-1][inside], cuts[1:][inside]
    up, down = _power_tables(len(buf) + 1)
    sums = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[buf] * up[: len(buf)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def _long_text(text: bytes, kinds: np.ndarray) -> np.ndarray:
    """Word hashes of a text longer than a block, cut between words."""
    buf, at, parts = np.frombuffer(text, np.uint8), 0, []
    while at < len(buf):
        end = min(at + BLOCK, len(buf))
        while end < len(buf):
            gaps = np.flatnonzero(_SPACE[buf[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            end = min(end + BLOCK, len(buf))  # a single word fills the block
        parts.append(_hash_block(buf[at:end], kinds)[1])
        at = end
    return np.concatenate(parts)


def text_slices(texts: list[bytes | None], most: int = TEXT_BYTES) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``most`` bytes, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= most:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def word_hashes(
    texts: Sequence[bytes | None], lower: bool = False, symbols_apart: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the offsets at which each text begins.

    The words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``; null
    texts have none. ``lower`` folds A-Z only. ``symbols_apart`` splits each
    word where letters or digits meet other ASCII characters.
    """
    kinds = _WORD_OR_SYMBOL if symbols_apart else _WORD
    counts = np.zeros(len(texts) + 1, np.int64)
    parts: list[np.ndarray] = []
    held: list[bytes] = []
    first = size = 0

    def flush(upto: int) -> None:
        nonlocal held, size
        if held:
            starts, hashes = _hash_block(np.frombuffer(b"\n".join(held), np.uint8), kinds)
            begins = np.cumsum([0, *(len(t) + 1 for t in held)])
            counts[first + 1 : upto + 1] = np.diff(np.searchsorted(starts, begins))
            parts.append(hashes)
        held, size = [], 0

    for i, text in enumerate(texts):
        text = (text or b"").lower() if lower else (text or b"")
        if len(text) > BLOCK:
            flush(i)
            parts.append(_long_text(text, kinds))
            counts[i + 1] = len(parts[-1])
            first = i + 1
            continue
        held.append(text)
        size += len(text) + 1
        if size > BLOCK // 2:
            flush(i + 1)
            first = i + 1
    flush(len(texts))
    return (np.concatenate(parts) if parts else np.empty(0, np.uint64)), np.cumsum(counts)


def ngram_hashes(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word windows of every text, with the texts' offsets."""
    lengths = np.diff(offsets)
    sizes = np.maximum(lengths - (n - 1), 0)
    out = np.concatenate([[0], np.cumsum(sizes)])
    if len(words) < n:
        return np.empty(0, np.uint64), out
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total += words[k : len(words) - n + 1 + k] * np.uint64(2 * k + 1)
        total = mix(total) if k < n - 1 else total
    if n > 1:  # windows that run into the next text
        keep = np.ones(len(words), bool)
        for k in range(1, n):
            last = offsets[1:] - k
            keep[last[(lengths >= k)]] = False
        total = total[keep[: len(total)]]
    return mix(total), out
