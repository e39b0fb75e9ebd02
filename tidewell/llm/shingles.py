"""Word shingles of whole texts as 64-bit hashes, computed on Arrow string buffers.

Words are runs of bytes other than ASCII white space (0x20, 0x09-0x0D); A-Z counts as a-z.
A text is hashed in blocks cut at white space, so memory follows the block, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_U = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of byte blocks; keeps the power tables it needs."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def _tables(self, n: int) -> None:
        if len(self._up) < n:
            n = max(n, BLOCK)
            self._up = _powers(_BASE, n)
            self._down = _powers(pow(_BASE, -1, 2**64), n)

    def block(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of ``data`` and their start positions; no word crosses a break."""
        if not len(data):
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        self._tables(len(data))
        inside = ~_SPACE[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        breaks = breaks[(breaks > 0) & (breaks < len(data))]
        first[breaks] = inside[breaks]
        last[breaks - 1] = inside[breaks - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * self._up[: len(data)], out=sums[1:])
        return mix((sums[end] - sums[start]) * self._down[start]), start

    def long_text(self, data: np.ndarray) -> np.ndarray:
        """Word hashes of one text, taken in blocks that end at white space."""
        parts, at = [], 0
        while at < len(data):
            end = min(len(data), at + BLOCK)
            while end < len(data):
                spaces = np.flatnonzero(_SPACE[data[at:end]])
                if len(spaces):
                    end = at + int(spaces[-1]) + 1
                    break
                end = min(len(data), end + BLOCK)  # one word longer than a block
            parts.append(self.block(data[at:end], np.empty(0, np.int64))[0])
            at = end
        return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def words_of(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, word hashes) for each text of a string array; a null has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK, "right")) - 1)
        block = data[ends[row] : ends[upto]]
        if upto == row + 1:
            yield row, hasher.long_text(block)
        else:
            cuts = ends[row : upto + 1] - ends[row]
            hashes, start = hasher.block(block, cuts)
            at = np.searchsorted(start, cuts)
            for i in range(upto - row):
                yield row + i, hashes[at[i] : at[i + 1]]
        row = upto


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word windows; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        total = mix(total * _U(_BASE) + words[i : i + n])
    return np.unique(total)
