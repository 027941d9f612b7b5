"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy over Arrow batches.

A word is a maximal run of characters other than the six ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return). Letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\x0b\x0c\r"
WIDTH = 5
#: Bytes of text hashed at a time; it bounds the working arrays, not what is read.
BLOCK_BYTES = 1 << 21

_random = np.random.default_rng(20240607)
#: A random number for each byte, 0 for those that separate words.
CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
CODES[65:91] = CODES[97:123]
CODES[list(BLANKS)] = 0
#: Codes with every ASCII character but the letters as a separator, for words without punctuation.
LETTERS = CODES.copy()
LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 0
_BASE = 0x9E3779B97F4A7C15
_PLACES = _random.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES), _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct integers, ascending, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))
    return values[first], np.diff(np.append(first, len(values)))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins and ends in them. Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def words_at(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray = CODES) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of one block of texts start in its bytes, and their hashes."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    coded = codes[data]
    begins = coded != 0
    begins[1:] &= coded[:-1] == 0
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[edges] = coded[edges] != 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    up, down = (_UP, _DOWN) if len(data) <= BLOCK_BYTES else (_powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data)))
    return starts, mix(np.add.reduceat(coded * up[: len(data)], starts) * down[starts])


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``BLOCK_BYTES``: the first one's index, their bytes, and their bounds in them."""
    data, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, side="right")) - 1)
        at = bounds[first]
        yield first, data[at : bounds[last]], bounds[first : last + 1] - at
        first = last


def word_hashes(texts: pa.Array, codes: np.ndarray = CODES) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; bytes whose code is 0 separate words."""
    for _, data, bounds in text_blocks(texts):
        starts, hashes = words_at(data, bounds, codes)
        words = np.searchsorted(starts, bounds)
        for i in range(len(bounds) - 1):
            yield hashes[words[i] : words[i + 1]]


def shingle_set(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The distinct ``width``-word shingles of a text as ascending 64-bit integers.

    A text of fewer words is one shingle, its whole sequence; a text without words has none.
    """
    if not len(words):
        return np.zeros(0, np.int64)
    n = min(width, len(words))
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total += words[i : len(words) - n + 1 + i] * _PLACES[i]
    return distinct(mix(total).view(np.int64))[0]
