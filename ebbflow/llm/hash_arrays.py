"""Counts by 64-bit key, summed by Spark and kept as sorted arrays that workers map into memory.

Counts travel as packed blocks: a task adds up its own keys, cuts the sorted
result into shards by the key's leading bits and sends one row for each shard.
Each shard ends as a few array files in the shared folder, so a table of any
size needs only the pages that a lookup touches.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pandas as pd
from pyarrow import fs

BLOCKS = "shard long, size long, keys binary, sums binary"
#: Keys of several blocks that are held before they are added up.
GATHERED = 500_000


def add_up(keys: np.ndarray, sums: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and their summed rows of ``sums`` (without it, how often each occurs)."""
    if sums is None:
        keys, counts = np.unique(keys, return_counts=True)
        return keys, counts[:, None].astype(np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[heads], np.add.reduceat(sums[order], heads, axis=0) if len(keys) else sums


def _packed(values: np.ndarray) -> bytes:
    """Counts in as few bytes as the largest needs: that width, then bytes of equal weight side by side, which compress well."""
    width = next(w for w in (1, 2, 4, 8) if w == 8 or int(values.max()) < 256**w)
    narrow = np.ascontiguousarray(values.astype(f"<u{width}"))
    return bytes([width]) + np.ascontiguousarray(narrow.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8, offset=1).reshape(-1, size)
    return np.ascontiguousarray(planes.T).view(f"<u{packed[0]}")


def blocks(keys: np.ndarray, sums: np.ndarray, cuts: np.ndarray) -> pd.DataFrame:
    """Rows of ``BLOCKS`` for sorted ``keys``; shard k holds those from ``cuts[k]`` to below ``cuts[k + 1]``."""
    at = np.append(np.searchsorted(keys, cuts), len(keys))
    rows = [(k, at[k + 1] - at[k], _packed(np.diff(keys[at[k] : at[k + 1]], prepend=np.uint64(0))), _packed(sums[at[k] : at[k + 1]])) for k in np.flatnonzero(np.diff(at))]
    return pd.DataFrame(rows, columns=["shard", "size", "keys", "sums"])


def unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all blocks, with their sums. Blocks are added up as they gather, so repeated keys take no room."""
    keys, sums, held, distinct = [], [], 0, 0
    for size, packed, values in zip(rows["size"], rows["keys"], rows["sums"]):
        keys.append(np.cumsum(_unpacked(packed, size).ravel(), dtype=np.uint64))
        sums.append(_unpacked(values, size).astype(np.int64))
        held += size
        if held > max(GATHERED, 2 * distinct):
            merged = add_up(np.concatenate(keys), np.concatenate(sums))
            keys, sums, held, distinct = [merged[0]], [merged[1]], len(merged[0]), len(merged[0])
    return add_up(np.concatenate(keys), np.concatenate(sums))


def leading_bits(shards: int) -> np.ndarray:
    """Cuts of the whole key range into ``shards`` equal parts, a power of two."""
    return np.arange(shards, dtype=np.uint64) << np.uint64(64 - (shards.bit_length() - 1)) if shards > 1 else np.zeros(1, dtype=np.uint64)


def shards_for(size: float, each: float) -> int:
    return 1 << max(0, int(np.ceil(np.log2(max(size / each, 1)))))


class Gatherer:
    """Adds up keys as they come and gives blocks whenever enough have gathered."""

    def __init__(self, cuts: np.ndarray, most: int = 2_000_000):
        self.cuts, self.most, self.held, self.size = cuts, most, [], 0

    def add(self, keys: np.ndarray) -> Iterator[pd.DataFrame]:
        self.held.append(keys)
        self.size += len(keys)
        if self.size >= self.most:
            yield from self.rest()

    def rest(self) -> Iterator[pd.DataFrame]:
        if self.size:
            keys, self.held, self.size = np.concatenate(self.held), [], 0
            yield blocks(*add_up(keys), self.cuts)


def _local(folder: str) -> str | None:
    url = urlparse(folder)
    return url.path if url.scheme in ("", "file") else None


def store_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array whole or not at all, so that a task may run twice."""
    part = f"{name}.{uuid.uuid4().hex}"
    if path := _local(folder):
        os.makedirs(path, exist_ok=True)
        values.tofile(f"{path}/{part}")
        os.replace(f"{path}/{part}", f"{path}/{name}")
        return
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/{part}") as out:
        out.write(np.ascontiguousarray(values))
    store.move(f"{path}/{part}", f"{path}/{name}")


def mapped_array(folder: str, name: str, dtype) -> np.ndarray:
    """An array of the shared folder, mapped into memory; from a store that is no file system, by way of an unnamed local copy."""
    if path := _local(folder):
        size = os.path.getsize(f"{path}/{name}")
        return np.memmap(f"{path}/{name}", dtype=dtype, mode="r") if size else np.zeros(0, dtype=dtype)
    store, path = fs.FileSystem.from_uri(folder)
    with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{path}/{name}") as stored:
        shutil.copyfileobj(stored, copy)
        return np.memmap(copy, dtype=dtype, mode="r") if copy.tell() else np.zeros(0, dtype=dtype)
