"""Language identification by one character model for each language.

Each language gets an interpolated Kneser-Ney model of letters given the three
before them. A text has the language whose model needs the fewest bits for each
of its characters. How the lead over the other languages turns into a
probability, and above how many bits a text is in none of them, is calibrated
on the training documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.characters import WIDEST, SortedHashes, letter_slices, ngrams
from ebbflow.llm.hash_arrays import add_up
from ebbflow.llm.shared import documents_of, schema_with

UNKNOWN = "und"


def _share_of(keys: np.ndarray, known: np.ndarray, values: np.ndarray, other: float) -> np.ndarray:
    """Values of ``keys`` in the sorted array ``known``, and ``other`` for those it lacks."""
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], other)


class KneserNey:
    """Letter probabilities of one language, from sorted n-grams of ``WIDEST`` characters and their counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels = []
        for size in range(WIDEST, 0, -1):
            context, at, types = np.unique(keys >> np.uint64(16), return_inverse=True, return_counts=True)
            total = np.bincount(at, weights=counts)
            once, twice = max(1, int((counts == 1).sum())), max(1, int((counts == 2).sum()))
            discount = once / (once + 2 * twice)
            self.levels.insert(0, (keys, (counts - discount) / total[at], context, discount * types / total))
            # A shorter n-gram counts once for each different letter before it.
            keys, counts = np.unique(keys & np.uint64(2 ** (16 * (size - 1)) - 1), return_counts=True)

    def probability(self, keys: np.ndarray) -> np.ndarray:
        """Probability of the last letter of each n-gram after the others."""
        p = np.full(len(keys), 1 / (len(self.levels[0][0]) + 1))
        for size, (known, seen, context, rest) in enumerate(self.levels, 1):
            part = keys & np.uint64(2 ** (16 * size) - 1)
            p = _share_of(part, known, seen, 0.0) + _share_of(part >> np.uint64(16), context, rest, 1.0) * p
        return p


class LanguageModels:
    """All languages side by side: one lookup gives the bits that each needs for a letter."""

    def __init__(self, counted: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.names = sorted(counted)
        self.models = [KneserNey(*counted[name]) for name in self.names]
        self.sharpness, self.most_bits = 1.0, np.full(len(self.names), np.inf)
        if self.names:
            keys = np.unique(np.concatenate([keys for keys, _ in counted.values()]))
            self.table = SortedHashes(keys)
            self.bits = self._bits(keys)[self.table.order]

    def _bits(self, keys: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(model.probability(keys)) for model in self.models], axis=1).astype(np.float32)

    def bits_each(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits for each character of each text, by language."""
        keys = ngrams(codes, bounds)
        place = self.table.find(keys)
        bits = self.bits[place]
        if len(new := np.flatnonzero(place < 0)):
            distinct, back = np.unique(keys[new], return_inverse=True)
            bits[new] = self._bits(distinct)[back]
        return np.add.reduceat(bits, bounds[:-1], axis=0, dtype=np.float64) / np.diff(bounds)[:, None]

    def likelihoods(self, bits: np.ndarray) -> np.ndarray:
        lead = np.exp2(-self.sharpness * (bits - bits.min(axis=1, keepdims=True)))
        return lead / lead.sum(axis=1, keepdims=True)

    def calibrate(self, bits: np.ndarray, names: list[str]) -> None:
        """Choose the sharpness that makes the labelled texts likeliest, and each language's ceiling of bits."""
        own = np.array([self.names.index(name) for name in names])
        rows = np.arange(len(own))

        def loss(sharpness: float) -> float:
            self.sharpness = sharpness
            return -np.log(np.maximum(self.likelihoods(bits)[rows, own], 1e-9)).sum()

        self.sharpness = min((2.0**k for k in range(-1, 7)), key=loss)
        for k in range(len(self.names)):
            if len(mine := bits[own == k, k]):
                self.most_bits[k] = 1.25 * np.quantile(mine, 0.99)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed n-gram counts of texts, by language."""
    for batch in batches:
        languages = batch.column(1).to_numpy(zero_copy_only=False)
        row, found = 0, {}
        for codes, bounds in letter_slices(batch.column(0)):
            keys = ngrams(codes, bounds)
            own = np.repeat(languages[row : row + len(bounds) - 1].astype(str), np.diff(bounds))
            row += len(bounds) - 1
            for name in np.unique(own):
                found.setdefault(str(name), []).append(add_up(keys[own == name]))
        for name, parts in found.items():
            keys, counts = add_up(*(np.concatenate(x) for x in zip(*parts)))
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([keys.tobytes()]), pa.array([counts.tobytes()])], ["lang", "keys", "counts"])


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    keys, counts = add_up(np.concatenate([np.frombuffer(x, dtype=np.uint64) for x in rows["keys"]]), np.concatenate([np.frombuffer(x, dtype=np.int64) for x in rows["counts"]])[:, None])
    return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "keys": [keys.tobytes()], "counts": [counts.tobytes()]})


def train(labelled: DataFrame, sample: int = 2000) -> LanguageModels:
    """Models of every language in column ``lang`` of ``labelled``, from about ``sample`` distinct texts of each.

    The sample bounds what the driver holds and sends to the workers. It is
    drawn by a hash of the text, and copies count once, so a language with few
    distinct texts keeps them all. Rows without a text or language are left out.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    distinct = labelled.select("lang", F.xxhash64("text").alias("text")).distinct()
    shares = {row["lang"]: min(1.0, sample / row["count"]) for row in distinct.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModels({})
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003).dropDuplicates()
    blocks = "lang string, keys binary, counts binary"
    counted = drawn.mapInArrow(_count, blocks).groupBy("lang").applyInPandas(_merge, blocks).collect()
    models = LanguageModels({row["lang"]: (np.frombuffer(row["keys"], dtype=np.uint64), np.frombuffer(row["counts"], dtype=np.int64)) for row in counted})
    if models.names:
        judged = identify(drawn, models, with_bits=True).where("language_bits is not null").select("lang", "language_bits").toPandas()
        if len(judged := judged[judged["lang"].isin(models.names)]):
            models.calibrate(np.array(judged["language_bits"].tolist()), judged["lang"].tolist())
    return models


def identify(docs: DataFrame, models: LanguageModels, with_bits: bool = False) -> DataFrame:
    """``docs`` with ``language``, its ``language_score`` (0 to 1) and ``language_accepted``.

    ``language`` is the likeliest one, or ``und`` with score 0 if the text is
    null or has no letter. ``language_accepted`` is false for those and for texts
    that need more bits than the language's training texts ever did. Columns of
    the same names are replaced.
    """
    added = {"language": "string", "language_score": "double", "language_accepted": "boolean"} | ({"language_bits": "array<double>"} if with_bits else {})
    docs = docs.drop(*added)
    names = docs.columns
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = sent.value
        for batch in batches:
            found, scores, accepted, all_bits = [], [], [], []
            for codes, bounds in letter_slices(batch.column(names.index("text"))) if models.names else ():
                bits = models.bits_each(codes, bounds)
                best = bits.argmin(axis=1)
                rows = np.arange(len(best))
                letters = np.diff(bounds) > 1
                found += [models.names[k] if some else UNKNOWN for k, some in zip(best, letters)]
                scores.append(np.where(letters, models.likelihoods(bits)[rows, best], 0.0))
                accepted.append(letters & (bits[rows, best] <= models.most_bits[best]))
                all_bits += [x if some else None for x, some in zip(bits.tolist(), letters)] if with_bits else []
            if not models.names:
                found, scores, accepted, all_bits = [UNKNOWN] * len(batch), [np.zeros(len(batch))], [np.zeros(len(batch), dtype=bool)], [None] * len(batch)
            columns = [pa.array(found, pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64()), pa.array(np.concatenate(accepted or [[]]), pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns, *([pa.array(all_bits, pa.list_(pa.float64()))] if with_bits else [])], [*names, *added])

    return docs.mapInArrow(run, schema_with(docs, added))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from models of the labelled three quarters; ``held_out`` marks the rest."""
    docs = documents_of(spark, data_dir).select("doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"))
    models = train(docs.where("not held_out"))
    return identify(docs.drop("lang"), models).select("doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("language_score").alias("score"), F.col("language_accepted").alias("accepted"))
