"""Exact Jaccard join of documents on word n-grams, and the groups that its links make.

1. Each text becomes a set of hashed shingles. Texts with the same set are one
   from here on.
2. Two linked sets agree on most of their shingles, so also on some of the first
   few in any fixed order. Only those travel. A document too few of whose first
   shingles occur anywhere else has no partner and is done.
3. Documents that share first shingles, at sizes that allow a link, are gathered.
   A gathering is laid out as tiles: rows and columns are bands of documents of
   similar size, and only tiles near the diagonal can hold links.
4. Within a tile, every document has a bitmap of its hashed shingles. Bits that
   differ bound the overlap of a pair from above. Pairs that pass are settled by
   the exact intersection of their sorted arrays, the likeliest first; pairs that
   are already linked through others need no look.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.components import connected_components
from ebbflow.llm.shared import documents_of, settle
from ebbflow.llm.words import BETWEEN_SPACES, find_words, hash_shingles, hash_words, text_slices

#: Documents and shingles of a band that stay in one block, and so in one task with another block.
BLOCK_DOCUMENTS = 4000
BLOCK_SHINGLES = 4_000_000
#: Bits of a bitmap for each shingle of the smallest set that it serves, at least.
BITS_EACH = 2


def required_overlap(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Fewest shingles that a set of ``n`` shares with any partner."""
    return -(-percent * n // 100)


def extra(n: Column | int, percent: int) -> Column | int:
    """First shingles that travel beyond those which hold at least one common to a linked pair."""
    return (100 - percent) * n // 200 if isinstance(n, int) else F.floor((100 - percent) * n / 200)


def _sets(column: pa.Array, words_each: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """``(first row, sorted distinct shingles of each text)`` for slices of a column."""
    for row, _, data, offsets in text_slices(column):
        starts, ends, bounds = find_words(data, offsets, BETWEEN_SPACES)
        shingles, first = hash_shingles(hash_words(data, starts, ends), bounds, words_each)
        yield row, [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]


def _first_shingles(words_each: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in _sets(batch.column(1), words_each):
                sizes = [len(s) for s in sets]
                prints = [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets]
                first = [s[: n - required_overlap(n, percent) + 1 + extra(n, percent)].view(np.int64) for s, n in zip(sets, sizes)]
                bounds = pa.array(np.cumsum([0, *(len(s) for s in first)]), pa.int32())
                lists = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(first)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[row : row + len(sets)], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), lists], ["id", "n_shingles", "print", "first"])

    return run


def _with_shingles(words_each: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in _sets(batch.column(0), words_each):
                part = batch.slice(row, len(sets))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array([s.tobytes() for s in sets], pa.binary())], [*batch.schema.names[1:], "shingles"])

    return run


def bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One row of 64-bit words for each set: every shingle flips the bit that its hash names. ``bits`` is a power of two, 64 at least."""
    place = np.concatenate(sets) & np.uint64(bits - 1)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    out = np.zeros((len(sets), bits // 64), dtype=np.uint64)
    np.bitwise_xor.at(out, (row, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
    return out


def _overlaps(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many values of the sorted array ``own`` each other array shares."""
    sizes = np.array([len(x) for x in others])
    every = np.concatenate(others)
    hit = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
    return np.add.reduceat(hit, np.cumsum(sizes) - sizes, dtype=np.int64)


def tile_links(ids: list[int], sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links of a spanning forest over all pairs of a tile whose similarity reaches the threshold.

    ``sets`` come by rising size. ``sides`` is 0 or 1: if both occur, only pairs across are compared.
    """
    sizes = np.array([len(s) for s in sets])
    across = bool(sides.any() and not sides.all())
    group = np.arange(len(sets))
    links = []
    # Bitmaps are as wide as their smallest set needs; a set serves at most two widths.
    width = 1 << np.ceil(np.log2(np.maximum(sizes * BITS_EACH, 64))).astype(np.int64)
    for bits in np.unique(width):
        rows = np.flatnonzero(width == bits)
        base = int(np.searchsorted(sizes, required_overlap(sizes[rows[0]], percent)))
        maps = bitmaps(sets[base : rows[-1] + 1], int(bits))
        for i in rows.tolist():
            low = int(np.searchsorted(sizes, required_overlap(sizes[i], percent)))
            apart = group[low:i] != group[i]
            if across:
                apart &= sides[low:i] != sides[i]
            left = np.flatnonzero(apart) + low
            if not len(left):
                continue
            differing = np.bitwise_count(maps[left - base] ^ maps[i - base]).sum(axis=1, dtype=np.int64)
            both = sizes[left] + sizes[i]
            left, differing = left[(100 + percent) * (both - differing) >= 2 * percent * both], differing[(100 + percent) * (both - differing) >= 2 * percent * both]
            left = left[np.argsort(differing, kind="stable")]
            step = 1  # one link often settles all others
            while len(left := left[group[left] != group[i]]):
                now, left = left[:step], left[step:]
                shared = _overlaps(sets[i], [sets[j] for j in now])
                for j in now[100 * shared >= percent * (sizes[i] + sizes[now] - shared)].tolist():
                    if group[i] != group[j]:
                        group[group == group[j]] = group[i]
                        links.append((ids[i], ids[j]))
                step = min(4 * step, 512)
    return links


def _compare(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, tile in groupby(rows, key=lambda row: (row.group, row.low, row.high)):
            tile = list(tile)
            sides = np.array([row.block != row.low for row in tile], dtype=np.int8)
            if len(tile) > 1 and (tile[0].low == tile[0].high or (sides.any() and not sides.all())):
                links = tile_links([row.id for row in tile], sides, [np.frombuffer(row.shingles, dtype=np.uint64) for row in tile], percent)
                if links:
                    yield pd.DataFrame(links, columns=["a", "b"])

    return run


def _band(percent: int) -> Column:
    """Linked sets are in the same band of sizes or in neighbouring ones."""
    return F.floor(F.log(F.col("n_shingles").cast("double")) / float(np.log(100 / percent)) * (1 - 1e-9)).cast("int")


def _gathered(kinds: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``group`` of the sets that may have partners: those in one group share first shingles at sizes that allow a link."""
    entries = kinds.select("id", "n_shingles", F.explode("first").alias("shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1").select("shingle")
    # A partner holds this many of a document's first shingles, whatever its own size.
    least = extra(F.ceil(percent * F.col("n_shingles") / 100), percent) + 1
    common = settle(entries.join(shared, "shingle"))
    possible = common.groupBy("id", "n_shingles").agg(F.count("*").alias("common")).where(F.col("common") >= least).select("id")
    banded = common.join(possible, "id").withColumn("band", _band(percent))
    places = banded.select("id", "shingle", F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"))
    leads = places.groupBy("shingle", "band").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b != last").drop("last")
    return connected_components(places.join(leads, ["shingle", "band"]).select(F.col("id").alias("a"), "b")).withColumnRenamed("component", "group")


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """``members`` once for each tile they belong to. A group that fits one block is a single tile."""
    crowd = lambda: F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    small = members.groupBy("group").agg((crowd() == 1).alias("small"))
    banded = members.join(small, "group").withColumn("band", F.when(F.col("small"), 0).otherwise(_band(percent))).drop("small")
    blocks = banded.groupBy("group", "band").agg(crowd().alias("blocks"))
    near = blocks.select("group", F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1)).alias("band"), F.struct(F.col("band").alias("band"), F.col("blocks").alias("blocks")).alias("other"))
    own = banded.join(blocks, ["group", "band"]).withColumn("block", F.struct("band", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("part"))).drop("blocks")
    placed = own.join(near, ["group", "band"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("other.blocks") - 1)))
    tile = placed.withColumn("facing", F.struct(F.col("other.band").alias("band"), "part"))
    name = lambda block: F.concat_ws(":", block["band"], block["part"])
    return tile.select("id", "group", "n_shingles", name(F.col("block")).alias("block"), name(F.least("block", "facing")).alias("low"), name(F.greatest("block", "facing")).alias("high"))


def jaccard_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two texts are linked if their sets of ``words_each``-word shingles (A-Z in
    lower case, words between ASCII white space) share at least ``percent``
    hundredths of their union; no such pair is missed. ``component_id`` is the
    smallest ``doc_id`` reachable over links. A text with fewer words is one
    shingle; a text without words, or null, is linked with nothing. Rows that
    repeat a ``doc_id`` count as one document; a null ``doc_id`` gives a null
    component. Other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sets = settle(source.mapInArrow(_first_shingles(words_each, percent), "id long, n_shingles long, print binary, first array<long>"))
    distinct = settle(sets.where("id is not null and n_shingles > 0").groupBy("print").agg(F.min(F.struct("id", "n_shingles", "first")).alias("kind")))
    kinds = distinct.select("kind.*")

    members = settle(_gathered(kinds, percent).join(kinds.select("id", "n_shingles"), "id"))
    full = source.join(members.select("id"), "id").select("text", "id").mapInArrow(_with_shingles(words_each), "id long, shingles binary")
    tiles = _tiles(members, percent).join(full, "id")
    links = tiles.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "n_shingles", "id").mapInPandas(_compare(percent), "a long, b long")

    found = connected_components(links)
    first = distinct.select("print", F.col("kind.id").alias("id")).join(found, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return sets.join(first, "print", "left").select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return jaccard_groups(documents_of(spark, data_dir))
