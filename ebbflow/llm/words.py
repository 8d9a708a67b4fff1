"""Words of whole Arrow batches as numpy arrays of 64-bit hashes.

The helpers work on the UTF-8 bytes that Arrow already holds, so no Python
string is made for a word. Batches are cut into slices of whole texts of about
``SLICE_BYTES``, which keeps the memory of a task small whatever the batch
holds; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20210107)
#: One random odd number for each byte value, and the base of the rolling hash with its inverse modulo 2**64.
BYTE_VALUES = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

#: Bytes after lower-casing A-Z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words between ASCII white space, and of words of letters and digits (any byte past ASCII counts as one).
BETWEEN_SPACES = np.ones(256, dtype=bool)
BETWEEN_SPACES[[32, *range(9, 14)]] = False
LETTERS_DIGITS = np.zeros(256, dtype=bool)
LETTERS_DIGITS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_powers = {BASE: np.ones(1, dtype=np.uint64), INVERSE: np.ones(1, dtype=np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    known = _powers.get(base, np.ones(1, dtype=np.uint64))
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 2**64))])
    if n <= 4 * SLICE_BYTES:  # those for a giant text are not kept
        _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, row after the last, bytes, offsets)`` of slices of whole texts; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, to, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to


def find_words(data: np.ndarray, offsets: np.ndarray, of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (one more entry at the end)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = of_word[data]
    # Texts stand back to back: a word that runs on over a border is cut there.
    edge = inside[1:] != inside[:-1]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    joined = np.unique(borders[inside[borders] & inside[borders + 1]])
    places = np.flatnonzero(edge)
    if len(joined):
        places = np.sort(np.concatenate([places, joined, joined]), kind="stable")
    starts, ends = places[::2], places[1::2]
    return starts, ends, np.searchsorted(starts, offsets, side="left")


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word after lower-casing A-Z."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[LOWER][data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's begin.

    A text with fewer words, but at least one, has its whole sequence as its
    only shingle.
    """
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(bounds[:-1] - first[:-1], n) + np.arange(first[-1])
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    h = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        h = h * np.uint64(BASE) + padded[at + k]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        value = int(counts[text])
        for word in words[bounds[text] : bounds[text + 1]]:
            value = (value * BASE + int(word)) % 2**64
        h[first[text]] = value
    return mix(h), first
