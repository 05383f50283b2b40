"""Words, lines and their 64-bit hashes for whole batches of texts, vectorised over UTF-8 bytes.

A word is a maximal run of characters other than the space and the ASCII
control characters 9 to 13. Texts are taken in blocks of a few megabytes, so
memory stays bounded for any batch; a text is never cut. Hashes depend only on
the bytes, never on the process, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS: dict[int, np.ndarray] = {}

_codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LINE_CODES = _codes.copy()
LINE_CODES[10] = 0
WORD_CODES = np.where(IS_SPACE, np.uint64(0), _codes)
LOWER_WORD_CODES = WORD_CODES.copy()
LOWER_WORD_CODES[65:91] = WORD_CODES[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    have = _POWERS.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= BLOCK_BYTES + 1:
            _POWERS[int(base)] = have
    return have


def hash_runs(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """One hash per run of bytes from a start to the next; bytes whose code is 0 at a run's end don't count."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + BLOCK_BYTES, side="right")) - 1)
        end = int(starts[j]) if j < len(starts) else len(data)
        first = int(starts[i])
        at = starts[i:j] - first
        values = codes[data[first:end]]
        values *= _powers(_BASE, end - first)[: end - first]
        out[i:j] = np.add.reduceat(values, at) * _powers(_INVERSE, end - first)[at]
        i = j
    return mix(out)


class TextBlock:
    """Some consecutive texts of a batch: their bytes and where each text begins."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds
        self.n = len(bounds) - 1
        space = IS_SPACE[data]
        begins = ~space
        begins[1:] &= space[:-1]
        edges = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[edges] = ~space[edges]
        self.word_starts = np.flatnonzero(begins)
        #: Words of text i are those from word_bounds[i] to word_bounds[i + 1].
        self.word_bounds = np.searchsorted(self.word_starts, bounds)

    def n_words(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    def word_texts(self) -> np.ndarray:
        """For each word, the position of its text in the block."""
        return np.repeat(np.arange(self.n), self.n_words())

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        """One hash per word; `lower` makes A-Z equal to a-z."""
        return hash_runs(self.data, self.word_starts, LOWER_WORD_CODES if lower else WORD_CODES)

    def count(self, table: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes the 256-entry table marks."""
        return np.diff(np.searchsorted(np.flatnonzero(table[self.data]), self.bounds))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, TextBlock]]:
    """(from, to, block) for runs of whole texts of about `block_bytes`; a null counts as an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + block_bytes, side="right")) - 1)
        j = min(j, len(texts))
        yield i, j, TextBlock(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n consecutive words from each word on; the last n - 1 positions hold no full window."""
    if len(hashes) < n:
        return hashes[:0]
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = out * _BASE + hashes[k : len(hashes) - n + 1 + k]
    return mix(out)
