"""Search of documents for the items of a benchmark.

A test item of forty words hides in a document of thousands, where the MinHash
signatures of the two hardly ever agree. So items are partitioned by size, and
for each size class a document is read in windows of about four times the
items' length: any item lies whole in one of them, and its similarity to the
window is high enough for a chosen number of hash functions to find it. What
shares a MinHash value with a window is then checked by its exact shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.shared import documents_of, schema_with
from ebbflow.llm.words import BETWEEN_SPACES, find_words, hash_shingles, hash_words, text_slices

#: Most bytes of items that are searched for in one pass over the documents.
PASS_BYTES = 16_000_000
LEAKS = "array<struct<item_id: long, containment: double>>"


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed words of slices of texts, and where each text's begin."""
    for _, _, data, offsets in text_slices(column):
        starts, ends, bounds = find_words(data, offsets, BETWEEN_SPACES)
        yield hash_words(data, starts, ends), bounds


class ItemIndex:
    """MinHash values of items by size class, with their shingles.

    An item of fewer words than a shingle has is one phrase, found by its hash.
    """

    def __init__(self, ids: list[int], texts: list[str], words_each: int, least: float, miss: float):
        self.ids, self.words_each, self.least = ids, words_each, least
        self.items: list[np.ndarray] = []
        phrases: dict[int, list[tuple[int, int]]] = {}
        for words, bounds in _words(pa.array(texts, pa.string())):
            shingles, first = hash_shingles(words, bounds, words_each)
            counts = np.diff(bounds)
            for count in range(1, words_each):
                hashes, start = hash_shingles(words, bounds, count)
                own = np.flatnonzero(counts == count)
                phrases.setdefault(count, []).extend(zip(hashes[start[own]].tolist(), (len(self.items) + own).tolist()))
            self.items += [np.unique(shingles[a : b if count >= words_each else a]) for count, a, b in zip(counts, first[:-1], first[1:])]
        #: Sorted hashes and items of the phrases of each length.
        self.phrases = {count: (np.array([h for h, _ in sorted(found)], dtype=np.uint64), [item for _, item in sorted(found)]) for count, found in phrases.items() if found}
        # An item of 2**c shingles or more, found to the least degree, in a window of 2**(c + 2).
        similarity = least / (4 + 1 - least)
        hashes = math.ceil(math.log(miss) / math.log1p(-similarity))
        self.factors = np.random.default_rng(3).integers(0, 2**31, hashes).astype(np.uint32) * np.uint32(2) + np.uint32(1)
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        sizes = np.array([len(item) for item in self.items])
        for c in sorted({int(n).bit_length() - 1 for n in sizes if n}):
            own = np.flatnonzero((sizes >> c) == 1)
            values = np.array([[self._values(self.items[k], f).min() for k in own] for f in self.factors])
            order = np.argsort(values, axis=1, kind="stable")
            self.classes[c] = [(row[o], own[o]) for row, o in zip(values, order)]

    @staticmethod
    def _values(shingles: np.ndarray, factor: np.uint32) -> np.ndarray:
        return (shingles >> np.uint64(32)).astype(np.uint32) * factor

    def candidates(self, shingles: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """Text and item of every window that shares a MinHash value with an item of its class."""
        found: set[tuple[int, int]] = set()
        if not self.classes or not len(shingles):
            return found
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        counts = np.diff(first)
        finest = 2 ** (min(self.classes) + 1)
        blocks = -(-counts // finest)
        text = np.repeat(np.arange(len(counts)), blocks)
        number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = first[text] + number * finest
        for k, factor in enumerate(self.factors):
            least, texts, numbers, width = np.minimum.reduceat(low * factor, starts), text, number, finest
            for c, tables in self.classes.items():
                while width < 2 ** (c + 1):  # join blocks two by two
                    heads = np.flatnonzero(numbers % 2 == 0)
                    least, texts, numbers, width = np.minimum.reduceat(least, heads), texts[heads], numbers[heads] // 2, 2 * width
                window = least.copy()
                same = texts[1:] == texts[:-1]
                window[:-1][same] = np.minimum(least[:-1], least[1:])[same]
                values, items = tables[k]
                at = np.searchsorted(values, window)
                hit = np.flatnonzero(values[np.minimum(at, len(values) - 1)] == window)
                for w in hit.tolist():
                    for j in range(at[w], np.searchsorted(values, window[w], side="right")):
                        found.add((int(texts[w]), int(items[j])))
        return found

    def phrases_in(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """Text and item of every phrase whose words stand in a text one after another."""
        for count, (hashes, items) in self.phrases.items():
            found, first = hash_shingles(words, bounds, count)
            places = np.flatnonzero(hashes[np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)] == found)
            texts = np.searchsorted(first, places, side="right") - 1
            for text, value in set(zip(texts.tolist(), found[places].tolist())):
                a, b = np.searchsorted(hashes, np.uint64(value)), np.searchsorted(hashes, np.uint64(value), side="right")
                yield from ((text, item) for item in items[a:b])

    def leaks(self, column: pa.Array) -> Iterator[list[dict]]:
        """For each text, the items it contains to the least degree or more."""
        for words, bounds in _words(column):
            shingles, first = hash_shingles(words, bounds, self.words_each)
            by_text: dict[int, list[dict]] = {}
            for text, item in sorted(self.phrases_in(words, bounds)):
                by_text.setdefault(text, []).append({"item_id": self.ids[item], "containment": 1.0})
            sets: dict[int, np.ndarray] = {}
            for text, item in sorted(self.candidates(shingles, first)):
                if text not in sets:
                    sets = {text: np.unique(shingles[first[text] : first[text + 1]])}
                own, wanted = sets[text], self.items[item]
                share = float((own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted).mean())
                if share >= self.least:
                    by_text.setdefault(text, []).append({"item_id": self.ids[item], "containment": share})
            yield from (by_text.get(k, []) for k in range(len(first) - 1))


def find_items(docs: DataFrame, benchmark: DataFrame, words_each: int = 5, least: float = 0.8, miss: float = 1e-6) -> DataFrame:
    """``docs`` with ``leaks``: each benchmark item whose shingles of ``words_each`` words stand in the text to a share of ``least`` or more.

    ``benchmark`` has ``item_id`` and ``text``. An item counts if its shingles stand
    near each other. An item with fewer words counts wherever they stand one after
    another, so leave out items that any text may hold. Null and empty texts match nothing. A large benchmark takes several
    passes over the documents, a bounded block of items each. A column named
    ``leaks`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    passes = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PASS_BYTES))
    docs = docs.drop("leaks")
    names = docs.columns
    found = docs.withColumn("leaks", F.array().cast(LEAKS))
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(passes)) == k).collect()
        sent = docs.sparkSession.sparkContext.broadcast(ItemIndex([row.item_id for row in rows], [row.text for row in rows], words_each, least, miss))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                new = [a + b for a, b in zip(batch.column(len(names)).to_pylist(), sent.value.leaks(batch.column(names.index("text"))))]
                kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(new, kind)], [*names, "leaks"])

        found = found.mapInArrow(search, schema_with(docs, {"leaks": LEAKS}))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    columns = docs.columns
    return find_items(docs, benchmark).where(F.size("leaks") == 0).select(*columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains, with the share of the item's shingles found."""
    docs = documents_of(spark, data_dir).select("doc_id", "text")
    return find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
