"""Document texts as numpy arrays inside Arrow tasks.

A word is a run of bytes other than the six ASCII white-space characters;
because UTF-8 never uses those bytes inside a character, words can be found on
the encoded text. Everything here is vectorized over many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_rng = np.random.default_rng(20240506)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[np.arange(65, 91)] = _BYTE_VALUE[np.arange(97, 123)]  # A-Z hash as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and the n + 1 offsets between them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole documents of about ``limit`` bytes; a longer document stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word and its 64-bit hash, A-Z taken as a-z.

    Long texts are hashed in pieces cut between words, so that the working
    memory stays a small multiple of the piece and not of the text.
    """
    starts, hashes, at = [], [], 0
    while at < len(text):
        end = min(at + BLOCK_BYTES, len(text))
        while end < len(text) and not _SEPARATOR[text[end]]:
            end += 1
        piece = text[at:end]
        gap = _SEPARATOR[piece]
        first = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
        if len(first):
            value = np.where(gap, np.uint64(0), _BYTE_VALUE[piece])[first[0]:]
            inside = np.arange(len(value)) - np.repeat(first - first[0], np.diff(np.append(first, len(piece))))
            value *= _powers(int(inside.max()) + 1)[inside]
            starts.append(first + at)
            hashes.append(mixed(np.add.reduceat(value, first - first[0])))
        at = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` words; of the whole sequence when it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * _BASE + words[i:i + len(out)]
    return mixed(out + np.uint64(size))
