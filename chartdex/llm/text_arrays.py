"""Word and shingle hashes of many texts at once, as numpy arrays.

Words are runs of bytes outside space and the control characters 9 to 13,
with A-Z in lower case. A word's hash is a polynomial of its bytes taken from
running sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are hashed together up to this many bytes, which bounds memory; one longer text is taken alone.
CHUNK_BYTES = 1 << 18
#: Which bytes belong to words: all but spaces and line breaks.
WORD_BYTES = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    held = _POWERS.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, CHUNK_BYTES + 1), base, U64)
        held[0] = 1
        held = np.cumprod(held, dtype=U64)
        if n <= 4 * CHUNK_BYTES:
            _POWERS[base] = held
    return held[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values over the whole word."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def byte_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) for runs of texts; nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (one more entry at the end)."""
    n = len(data)
    if not n:
        return np.zeros(0, U64), np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    lower = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    sums = np.zeros(n + 1, U64)
    np.cumsum((lower.astype(U64) + U64(1)) * _powers(BASE, n), out=sums[1:])
    values = (sums[ends] - sums[starts]) * _powers(INVERSE, n + 1)[starts]
    return mix(values + (ends - starts).astype(U64)), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words; a shorter text is one run, an empty one none."""
    for _, data, offsets in byte_chunks(texts):
        hashes, first = word_hashes(data, offsets)
        turns = [U64(2 * k + 1) * U64(0xD6E8FEB86659FD93) for k in range(size)]
        runs = np.zeros(max(0, len(hashes) - size + 1), U64)
        for k in range(size):
            runs += (hashes[k:k + len(runs)] ^ turns[k]) * turns[k]
        runs = mix(runs)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            elif b > a:
                part = np.array([(hashes[a + k] ^ turns[k]) * turns[k] for k in range(b - a)], U64)
                yield mix(np.array([part.sum(dtype=U64) + U64(b - a)], U64))
            else:
                yield np.zeros(0, U64)
