"""Near duplicates by MinHash, with sequential Bayesian verification.

1. Each text becomes a set of hashed word shingles and a MinHash signature.
   Texts with the same set are one from here on, however many copies there are.
2. Bands of the signature bring candidates together. The number of bands follows
   from the chosen chance to miss a pair at the threshold.
3. Candidates that hang together are compared in one task. A pair's signatures
   are read a batch at a time; once the posterior chance that the pair reaches
   the threshold falls below the chosen miss probability, it is dropped.
4. The survivors' full sets decide. A pair is not checked if both are already
   linked through others, so a group of near copies costs about one check each.

A large group is cut into blocks, and each pair of blocks is a task of its own.
Only the links of a spanning forest leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ebbflow.llm.components import connected_components
from ebbflow.llm.shared import documents_of, settle
from ebbflow.llm.words import BETWEEN_SPACES, find_words, hash_shingles, hash_words, text_slices

BAND_ROWS = 5
BATCH = 20
#: Documents and shingles that a task compares at once.
BLOCK_DOCUMENTS = 4000
BLOCK_SHINGLES = 4_000_000


def band_count(percent: int, miss: float) -> int:
    """Bands so that a pair at the threshold shares none with a chance of at most ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def least_matches(n: int, percent: int, miss: float) -> int:
    """Fewest equal values among ``n`` that leave a posterior chance of ``miss`` or more to reach the threshold.

    With a uniform prior, the posterior of the similarity after m matches is
    Beta(m + 1, n - m + 1); its upper tail is a binomial sum.
    """
    t, tail = percent / 100, 0.0
    for m in range(n + 1):
        tail += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        if tail >= miss:
            return m
    return n


def signatures(shingles: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values of each text that has shingles."""
    factors, shifts = np.random.default_rng(11).integers(0, 2**32, (2, size), dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    heads = first[:-1][np.diff(first) > 0]
    out = np.empty((len(heads), size), dtype=np.uint32)
    for k in range(size if len(heads) else 0):
        out[:, k] = np.minimum.reduceat(values * (factors[k] | np.uint32(1)) + shifts[k], heads)
    return out


def _shingled(column: pa.Array, words_each: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, _, data, offsets in text_slices(column):
        starts, ends, bounds = find_words(data, offsets, BETWEEN_SPACES)
        yield row, *hash_shingles(hash_words(data, starts, ends), bounds, words_each)


def _sets(words_each: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles, first in _shingled(batch.column(1), words_each):
                counts, prints = np.zeros(len(first) - 1, dtype=np.int64), []
                for k in range(len(counts)):
                    distinct = np.unique(shingles[first[k] : first[k + 1]])
                    counts[k] = len(distinct)
                    prints.append(xxhash.xxh3_128_digest(distinct) if len(distinct) else None)
                signed = iter(signatures(shingles, first, size))
                signed = [next(signed).tobytes() if n else None for n in counts]
                yield pa.RecordBatch.from_arrays([batch.column(0)[row : row + len(counts)], pa.array(counts), pa.array(prints, pa.binary()), pa.array(signed, pa.binary())], ["id", "n_shingles", "print", "signature"])

    return run


def _bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    keys = np.zeros((len(signature), signature.shape[1] // BAND_ROWS), dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, k::BAND_ROWS] + np.uint64(1)
        keys ^= keys >> np.uint64(29)
    return keys + np.arange(keys.shape[1], dtype=np.uint64)


@F.pandas_udf(ArrayType(LongType()))
def _band_keys(signature: pd.Series) -> pd.Series:
    if not len(signature):
        return pd.Series([], dtype=object)
    return pd.Series(list(_bands(np.frombuffer(b"".join(signature), dtype=np.uint32).reshape(len(signature), -1)).view(np.int64)))


def _overlaps(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many values of the sorted set ``own`` each other set shares."""
    sizes = np.array([len(x) for x in others])
    every = np.concatenate(others)
    hit = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
    return np.add.reduceat(hit, np.cumsum(sizes) - sizes, dtype=np.int64)


def linked_pairs(ids: list[int], sides: np.ndarray, signature: np.ndarray, sets: list[np.ndarray], percent: int, miss: float) -> list[tuple[int, int]]:
    """Links of a spanning forest over all pairs whose similarity reaches the threshold.

    ``sides`` is 0 or 1: pairs within a side are only compared if all are on one.
    """
    parent = list(range(len(ids)))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    bands = _bands(signature)
    across = bool(sides.any() and not sides.all())
    limits = [(n, least_matches(n, percent, miss)) for n in range(BATCH, signature.shape[1] + 1, BATCH)]
    sizes = np.array([len(x) for x in sets])
    links = []
    for i in range(1, len(ids)):
        left = np.flatnonzero((bands[:i] == bands[i]).any(axis=1) & ((sides[:i] != sides[i]) if across else True))
        # Sizes alone bound the similarity; then the signatures, a batch at a time.
        left = left[100 * np.minimum(sizes[left], sizes[i]) >= percent * np.maximum(sizes[left], sizes[i])]
        matches = np.zeros(len(left), dtype=np.int64)
        for n, least in limits:
            if not len(left):
                break
            matches += (signature[left, n - BATCH : n] == signature[i, n - BATCH : n]).sum(axis=1)
            left, matches = left[matches >= least], matches[matches >= least]
        left = left[np.argsort(-matches, kind="stable")]
        step = 1  # the likeliest partner first, as one link often settles all others
        while len(left := np.array([j for j in left.tolist() if root(j) != root(i)], dtype=np.int64)):
            now, left = left[:step], left[step:]
            shared = _overlaps(sets[i], [sets[j] for j in now])
            for j in now[100 * shared >= percent * (sizes[i] + sizes[now] - shared)].tolist():
                if root(i) != root(j):
                    parent[root(i)] = root(j)
                    links.append((ids[i], ids[j]))
            step = min(4 * step, 512)
    return links


def _compare(percent: int, miss: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, group in groupby(rows, key=lambda row: (row.group, row.low, row.high)):
            group = list(group)
            if len(group) > 1:
                signature = np.frombuffer(b"".join(row.signature for row in group), dtype=np.uint32).reshape(len(group), -1)
                sides = np.array([row.block != row.low for row in group], dtype=np.int8)
                links = linked_pairs([row.id for row in group], sides, signature, [np.frombuffer(row.shingles, dtype=np.uint64) for row in group], percent, miss)
                if links:
                    yield pd.DataFrame(links, columns=["a", "b"])

    return run


def _with_shingles(words_each: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(shingles[first[k] : first[k + 1]]).tobytes() for _, shingles, first in _shingled(batch.column(0), words_each) for k in range(len(first) - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.binary())], ["id", "group", "signature", "shingles"])

    return run


def near_duplicate_groups(docs: DataFrame, words_each: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two texts are linked if their sets of ``words_each``-word shingles (A-Z in
    lower case, words between ASCII white space) share at least ``percent``
    hundredths of their union. ``component_id`` is the smallest ``doc_id``
    reachable over links. A text with fewer words is one shingle. A text
    without words, or null, is linked with nothing. Rows that repeat a
    ``doc_id`` count as one document; a null ``doc_id`` gives a null component.
    """
    size = band_count(percent, miss) * BAND_ROWS
    size += -size % BATCH
    source = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sets = settle(source.mapInArrow(_sets(words_each, size), "id long, n_shingles long, print binary, signature binary"))
    distinct = settle(sets.where("id is not null and n_shingles > 0").groupBy("print").agg(F.min(F.struct("id", "signature", "n_shingles")).alias("first")))
    kinds = distinct.select("first.*")

    banded = kinds.select("id", F.explode(_band_keys("signature")).alias("band"))
    leads = banded.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("times")).where("times > 1").drop("times")
    candidates = connected_components(banded.join(leads, "band").select(F.col("id").alias("a"), "b"))

    members = candidates.withColumnRenamed("component", "group").join(kinds, "id")
    blocks = members.groupBy("group").agg(F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    full = members.drop("n_shingles").join(source, "id").select("text", "id", "group", "signature").mapInArrow(_with_shingles(words_each), "id long, group long, signature binary, shingles binary")
    placed = full.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    links = pairs.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "id").mapInPandas(_compare(percent, miss), "a long, b long")

    found = connected_components(links)
    first = distinct.select("print", F.col("first.id").alias("id")).join(found, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return sets.join(first, "print", "left").select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of smallest ``doc_id`` of each group; rows without a ``doc_id`` stay."""
    groups = near_duplicate_groups(docs, words_each, percent)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document at 85 hundredths of common three-word shingles, and whether it is the one to keep."""
    groups = near_duplicate_groups(documents_of(spark, data_dir), words_each=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
