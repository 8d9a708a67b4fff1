"""Word model with interpolated modified Kneser-Ney smoothing, for perplexity.

Spark counts the words and word pairs of the training texts and adds them up in
shards. Each shard is stored as sorted arrays of 64-bit keys, which the scoring
tasks map into memory: a lookup is a binary search, and no task loads the model
whole. The model grows with the corpus and is never pruned.

Words stand between ASCII white space, with A-Z in lower case. A text ends with
an end mark, which is counted as a token and also stands before the first word.
Pairs are the longest n-grams: in a corpus whose vocabulary keeps growing, nearly
all longer ones occur once, and their counts would outweigh the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.hash_arrays import BLOCKS, Gatherer, add_up, blocks, leading_bits, mapped_array, shards_for, store_array, unpack
from ebbflow.llm.shared import documents_of, schema_with, settle, shared_folder
from ebbflow.llm.words import BETWEEN_SPACES, find_words, hash_words, mix, text_slices

END = np.uint64(0x2545F4914F6CDD1D)
#: Bytes of text for each shard of words, and word pairs for each shard of pairs.
WORD_SHARD_BYTES = 32e6
PAIR_SHARD = 5e5

#: Columns of a word's row: its count; how many distinct words follow it once, twice, or more often; how many stand before it.
COUNT, ONCE, TWICE, OFTEN, BEFORE = range(5)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, each text closed by ``END``, and where each text begins."""
    starts, ends, bounds = find_words(data, offsets, BETWEEN_SPACES)
    out = np.full(len(starts) + len(offsets) - 1, END, dtype=np.uint64)
    texts = np.arange(len(offsets) - 1)
    out[np.arange(len(starts)) + np.repeat(texts, np.diff(bounds))] = hash_words(data, starts, ends)
    return out, bounds + np.arange(len(offsets))


def _token_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, last, data, offsets in text_slices(column):
        yield first, last, *tokens(data, offsets)


def _unmix(h: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    for factor in (0xC4CEB9FE1A85EC53, 0xFF51AFD7ED558CCD):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(pow(factor, -1, 2**64))
    return h ^ (h >> np.uint64(33))


def _pairs(ids: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """Key of each token with the one before it; both ids have 32 bits."""
    before = np.empty_like(ids)
    before[1:] = ids[:-1]
    before[bounds[:-1]] = end
    return mix((before.astype(np.uint64) << np.uint64(32)) | ids.astype(np.uint64))


def discounts(counts_of_counts: list[int]) -> np.ndarray:
    """Kneser-Ney discounts for counts of 0, 1, 2 and more, from how many n-grams occur once to four times.

    A tiny corpus can lack some of these; its discounts stay between 0 and the count.
    """
    n1, n2, n3, n4 = (max(1, n) for n in counts_of_counts)
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(d if 0 < d < k else k / 2 for k, d in enumerate(found, 1))])


@dataclass
class NgramModel:
    """Where a model's arrays lie, and its few totals."""

    folder: str
    word_shards: int = 1
    pair_shards: int = 1
    starts: list[int] = field(default_factory=lambda: [0, 0])
    tokens: int = 0
    end: int = 0
    pair_discounts: np.ndarray = field(default_factory=lambda: discounts([0] * 4))
    word_discounts: np.ndarray = field(default_factory=lambda: discounts([0] * 4))
    pair_types: int = 0
    lower_rest: float = 1.0

    @property
    def vocabulary(self) -> int:
        return self.starts[-1]

    def __post_init__(self):
        self._arrays = {}

    def __getstate__(self):
        return self.__dict__ | {"_arrays": {}}

    def _array(self, name: str, dtype) -> np.ndarray:
        if name not in self._arrays:
            try:
                self._arrays[name] = mapped_array(self.folder, name, dtype)
            except FileNotFoundError:  # no key fell into this shard
                self._arrays[name] = np.zeros(0, dtype=dtype)
        return self._arrays[name]

    def _find(self, kind: str, shards: int, keys: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """Shard, its part of the sorted ``keys``, their places in the shard and which of them it holds."""
        at = np.append(np.searchsorted(keys, leading_bits(shards)), len(keys))
        for shard in np.flatnonzero(np.diff(at)):
            stored, wanted = self._array(f"{kind}-{shard}", np.uint64), keys[at[shard] : at[shard + 1]]
            if len(stored):
                place = np.minimum(np.searchsorted(stored, wanted), len(stored) - 1)
                yield int(shard), slice(at[shard], at[shard + 1]), place, stored[place] == wanted

    def word_ids(self, words: np.ndarray) -> np.ndarray:
        """Number of each hashed word in the sorted vocabulary; unknown ones have the number after the last."""
        distinct, back = np.unique(words, return_inverse=True)
        ids = np.full(len(distinct), self.vocabulary, dtype=np.int64)
        for shard, part, place, known in self._find("words", self.word_shards, distinct):
            ids[part] = np.where(known, self.starts[shard] + place, self.vocabulary)
        return ids[back]

    def word_rows(self, ids: np.ndarray) -> np.ndarray:
        """The counts of each word, zeros for unknown ones."""
        distinct, back = np.unique(ids, return_inverse=True)
        rows = np.zeros((len(distinct), 5), dtype=np.int64)
        at = np.searchsorted(distinct, self.starts)
        for shard in np.flatnonzero(np.diff(at)):
            part, place = slice(at[shard], at[shard + 1]), distinct[at[shard] : at[shard + 1]] - self.starts[shard]
            rows[part, COUNT] = self._array(f"count-{shard}", np.int64)[place]
            rows[part, ONCE:] = self._array(f"rows-{shard}", np.uint32).reshape(-1, 4)[place]
        return rows[back]

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(keys, return_inverse=True)
        counts = np.zeros(len(distinct), dtype=np.int64)
        for shard, part, place, known in self._find("pairs", self.pair_shards, distinct):
            found = self._array(f"counts-{shard}", np.uint32)[place].astype(np.int64)
            if len(high := self._array(f"high-counts-{shard}", np.uint32)):
                found += high[place].astype(np.int64) << 32
            counts[part] = np.where(known, found, 0)
        return counts[back]

    def log10_probabilities(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each token's probability after the token before it, and the token's training count."""
        ids = self.word_ids(words)
        rows = self.word_rows(ids)
        followed = np.empty_like(rows)
        followed[1:] = rows[:-1]
        followed[bounds[:-1]] = self.word_rows(np.array([self.end]))
        before = rows[:, BEFORE]
        lower = (before - self.word_discounts[np.minimum(before, 3)]) / max(1, self.pair_types) + self.lower_rest / (self.vocabulary + 1)
        count = self.pair_counts(_pairs(ids, bounds, self.end))
        total = followed[:, COUNT]
        rest = followed[:, ONCE : OFTEN + 1] @ self.pair_discounts[1:]
        with np.errstate(divide="ignore", invalid="ignore"):
            p = np.where(total > 0, (count - self.pair_discounts[np.minimum(count, 3)] + rest * lower) / total, lower)
        return np.log10(p), rows[:, COUNT]


def store_pair_counts(folder: str, shard: int, counts: np.ndarray) -> None:
    """Counts as 32-bit numbers; a shard with larger ones keeps their upper halves in a second array."""
    store_array(folder, f"counts-{shard}", (counts & (2**32 - 1)).astype(np.uint32))
    if len(counts) and counts.max() >= 2**32:
        store_array(folder, f"high-counts-{shard}", (counts >> 32).astype(np.uint32))


def _summed(packed: DataFrame, finish, schema: str = BLOCKS) -> DataFrame:
    """One call of ``finish(shard, keys, sums)`` for each shard, with what all blocks of it add up to."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return finish(int(rows["shard"].iloc[0]), *unpack(rows))

    return packed.groupBy("shard").applyInPandas(merge, schema)


def _counted(texts: DataFrame, keys_of, cuts: np.ndarray) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gatherer = Gatherer(cuts)
        for batch in batches:
            for _, _, words, bounds in _token_slices(batch.column(0)):
                for found in gatherer.add(keys_of(words, bounds)):
                    yield pa.RecordBatch.from_pandas(found, preserve_index=False)
        for found in gatherer.rest():
            yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    return texts.mapInArrow(count, BLOCKS)


def train(texts: DataFrame) -> NgramModel:
    """Fit the model to all texts in column ``text``; a null text counts as empty. Texts may repeat."""
    spark = texts.sparkSession
    texts = texts.select("text")
    model = NgramModel(shared_folder(spark))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model.word_shards = shards_for(size, WORD_SHARD_BYTES)
    folder = model.folder

    def keep_words(shard: int, keys: np.ndarray, sums: np.ndarray) -> pd.DataFrame:
        store_array(folder, f"words-{shard}", keys)
        store_array(folder, f"count-{shard}", sums[:, 0])
        return pd.DataFrame({"shard": [shard], "words": [len(keys)], "tokens": [int(sums.sum())]})

    words = _counted(texts, lambda words, bounds: words, leading_bits(model.word_shards))
    sizes = np.zeros(model.word_shards, dtype=np.int64)
    for row in _summed(words, keep_words, "shard long, words long, tokens long").collect():
        sizes[row.shard] = row.words
        model.tokens += row.tokens
    model.starts = [0, *np.cumsum(sizes).tolist()]
    if model.vocabulary >= 2**32 - 1:
        raise ValueError("a vocabulary of 2**32 words or more is not supported")
    model.end = int(model.word_ids(np.array([END]))[0])
    model.pair_shards = shards_for(model.tokens, PAIR_SHARD)
    word_cuts = np.array(model.starts[:-1], dtype=np.uint64)

    def keep_pairs(shard: int, keys: np.ndarray, sums: np.ndarray) -> pd.DataFrame:
        counts = sums[:, 0]
        store_array(folder, f"pairs-{shard}", keys)
        store_pair_counts(folder, shard, counts)
        both = _unmix(keys)
        rows = np.zeros((2 * len(keys), 4), dtype=np.int64)
        rows[np.arange(len(keys)), np.minimum(counts, 3) - 1] = 1
        rows[len(keys) :, 3] = 1
        found = blocks(*add_up(np.concatenate([both >> np.uint64(32), both & np.uint64(2**32 - 1)]), rows), word_cuts)
        often = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]  # how many pairs occur once to four times
        return pd.concat([found, pd.DataFrame({"shard": [-1], "size": [len(keys)], "keys": [b""], "sums": [often.astype(np.int64).tobytes()]})])

    pairs = _counted(texts, lambda words, bounds: _pairs(model.word_ids(words), bounds, model.end), leading_bits(model.pair_shards))
    linked = settle(_summed(pairs, keep_pairs))
    totals = linked.where("shard < 0").select("size", "sums").collect()
    model.pair_types = sum(row["size"] for row in totals)
    model.pair_discounts = discounts(np.sum([np.frombuffer(row["sums"], dtype=np.int64) for row in totals], axis=0).tolist() if totals else [0] * 4)

    def keep_rows(shard: int, keys: np.ndarray, sums: np.ndarray) -> pd.DataFrame:
        counts = mapped_array(folder, f"count-{shard}", np.int64)
        rows = np.zeros((len(counts), 4), dtype=np.uint32)
        rows[keys.astype(np.int64) - int(word_cuts[shard])] = sums
        store_array(folder, f"rows-{shard}", rows)
        often = np.bincount(np.minimum(sums[:, 3], 5), minlength=6)
        return pd.DataFrame({"often": [[*often[1:5].tolist(), int((sums[:, 3] >= 3).sum())]]})

    often = _summed(linked.where("shard >= 0"), keep_rows, "often array<long>").collect()
    n1, n2, n3, n4, more = np.sum([row.often for row in often], axis=0).tolist() if often else [0] * 5
    model.word_discounts = discounts([n1, n2, n3, n4])
    if model.pair_types:
        model.lower_rest = float(model.word_discounts[1:] @ [n1, n2, more]) / model.pair_types
    return model


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known`` (tokens seen in training), ``unigram_log10`` (add-half smoothed) and ``log10`` of each text's probability.

    A null text counts as empty: one end mark. Columns of the same names are replaced.
    """
    added = {"n_tokens": "long", "n_known": "long", "unigram_log10": "double", "log10": "double"}
    docs = docs.drop(*added)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, words, bounds in _token_slices(batch.column(names.index("text"))):
                log10, counts = model.log10_probabilities(words, bounds)
                unigram = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
                found.append([np.diff(bounds), *(np.add.reduceat(x, bounds[:-1]) for x in ((counts > 0).astype(np.int64), unigram, log10))])
            columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0)] * 4
            arrays = [pa.array(x).cast(pa.int64() if kind == "long" else pa.float64()) for x, kind in zip(columns, added.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*names, *added])

    return docs.mapInArrow(run, schema_with(docs, added))


def perplexity(scored: DataFrame) -> DataFrame:
    """``scored`` with the perplexity per token of each text."""
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("log10") / F.col("n_tokens")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of four fifths of them, next to a plain unigram score.

    ``held_out`` marks the documents that the model did not see.
    """
    docs = documents_of(spark, data_dir).select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 5 == 1).alias("held_out"))
    model = train(docs.where(~F.coalesce("held_out", F.lit(False))))
    return score(docs, model).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), F.col("unigram_log10").alias("base_score"), F.col("log10").alias("score"))
