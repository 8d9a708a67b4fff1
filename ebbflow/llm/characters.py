"""Character n-grams of whole Arrow batches as exact 64-bit keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from ebbflow.llm.words import mix, text_slices

#: Most characters of an n-gram: each has 16 bits of its key.
WIDEST = 4


@cache
def _letters() -> np.ndarray:
    """The lower-case form of every letter below 2**16, and a space for all else."""
    lower = [(chr(c).lower() if chr(c).isalpha() else " ") for c in range(2**16)]
    return np.array([ord(c) if len(c) == 1 else ord(c[0]) for c in lower], dtype=np.uint64)


def letter_slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Letters in lower case, one space for each gap, and where each text begins among them.

    Every text opens with a space, so one without letters has length 1. Letters
    past the first 2**16 characters share the codes of earlier ones.
    """
    for _, _, data, offsets in text_slices(column):
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
        heads = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        codes = _letters()[points & 0xFFFF]
        for k in np.flatnonzero(points > 0xFFFF):
            codes[k] = (points[k] & 0xFFFF) | 0x8000 if chr(points[k]).isalpha() else 32
        codes = np.insert(codes, heads[:-1], 32)
        heads = heads + np.arange(len(heads))
        keep = codes != 32
        keep[1:] |= codes[:-1] != 32
        keep[heads[:-1]] = True
        yield codes[keep], np.append(0, np.cumsum(keep))[heads]


def ngrams(codes: np.ndarray, bounds: np.ndarray, size: int = WIDEST) -> np.ndarray:
    """The n-gram that ends at each character; those before a text count as spaces."""
    before = np.arange(len(codes)) - np.repeat(bounds[:-1], np.diff(bounds))
    keys = codes.copy()
    for k in range(1, size):
        earlier = np.concatenate([np.full(k, 32, dtype=np.uint64), codes[:-k]])[: len(codes)]
        earlier[before < k] = 32
        keys |= earlier << np.uint64(16 * k)
    return keys


class SortedHashes:
    """A sorted array of mixed keys. The leading bits of a key say where to begin, so most lookups end after one step."""

    def __init__(self, keys: np.ndarray):
        mixed = mix(keys)
        self.order = np.argsort(mixed)  # places of the given keys in the array
        self.keys = np.append(mixed[self.order], np.uint64(2**64 - 1))
        bits = max(1, int(np.ceil(np.log2(len(keys) + 1))) + 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.keys[:-1], np.arange(2**bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, or -1."""
        wanted = mix(keys)
        place = self.first[wanted >> self.shift]
        found = self.keys[place]
        behind = np.flatnonzero(found < wanted)
        while len(behind):
            place[behind] += 1
            found[behind] = self.keys[place[behind]]
            behind = behind[found[behind] < wanted[behind]]
        return np.where((found == wanted) & (place < len(self.keys) - 1), place, -1)
