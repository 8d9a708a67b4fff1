"""Toxicity scores from character n-grams.

Each n-gram's presence in a text is scaled by its naive Bayes log-count ratio,
the log of how much more often it stands in toxic than in other training texts;
a logistic regression on the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.characters import SortedHashes, letter_slices, ngrams
from ebbflow.llm.hash_arrays import add_up
from ebbflow.llm.shared import documents_of, schema_with, settle

#: Texts that must hold an n-gram before it becomes a feature.
LEAST_TEXTS = 5


def _present(codes: np.ndarray, bounds: np.ndarray, table: SortedHashes) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature of every feature present in a text, each once."""
    place = table.find(ngrams(codes, bounds))
    hit = np.flatnonzero(place >= 0)
    text = np.searchsorted(bounds, hit, side="right") - 1
    both = np.unique((text << 32) | place[hit])
    return both >> 32, both & (2**32 - 1)


class ToxicityModel:
    """Feature table, weights (regression weight times log-count ratio) and intercept."""

    def __init__(self, keys: np.ndarray, ratios: np.ndarray):
        self.table = SortedHashes(keys)
        self.ratios = ratios[self.table.order]
        self.weights, self.intercept = np.zeros(len(keys)), 0.0

    def scores(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        text, feature = _present(codes, bounds, self.table)
        margin = self.intercept + np.bincount(text, weights=self.weights[feature], minlength=len(bounds) - 1)
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold each n-gram, packed."""
    for batch in batches:
        toxic, row, parts = batch.column(1).to_numpy(zero_copy_only=False), 0, []
        for codes, bounds in letter_slices(batch.column(0)):
            keys = ngrams(codes, bounds)
            for a, b in zip(bounds[:-1], bounds[1:]):
                own = np.unique(keys[a:b])
                parts.append((own, np.full(len(own), toxic[row])))
                row += 1
        if parts:
            keys, labels = (np.concatenate(x) for x in zip(*parts))
            keys, counts = add_up(keys, np.stack([1 - labels, labels], axis=1).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts[:, 0]), pa.array(counts[:, 1])], ["key", "clean", "toxic"])


def train(labelled: DataFrame, sample: int = 10_000, features: int = 10_000) -> ToxicityModel:
    """Fit the classifier to ``text`` and ``toxic`` (0 or 1) of about ``sample`` rows, drawn by a hash of the text.

    Uses the ``features`` n-grams whose log-count ratios stand out most from
    chance. Rows without a label are left out; a null text counts as empty. With
    only one class, every text gets that class's share.
    """
    labelled = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("long")).where("toxic in (0, 1)")
    rows = labelled.count()
    drawn = settle(labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < int(1_000_003 * min(1.0, sample / max(1, rows)))))
    texts, toxic = drawn.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = drawn.mapInArrow(_text_counts, "key long, clean long, toxic long").groupBy("key").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS)
    # The ratio, and how many standard errors it lies from zero.
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (texts - toxic + 2))
    chosen = counts.withColumn("ratio", ratio).orderBy(F.desc(F.abs("ratio") / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))), "key").limit(features).select("key", "ratio").toPandas()
    model = ToxicityModel(chosen["key"].to_numpy(dtype=np.int64).view(np.uint64), chosen["ratio"].to_numpy(dtype=float))
    if not 0 < toxic < texts or not len(chosen):
        model.intercept = float(np.log((toxic + 0.5) / (texts - toxic + 0.5)))
        return model

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for codes, bounds in letter_slices(batch.column(0)):
                text, feature = _present(codes, bounds, model.table)
                found += [x.tolist() for x in np.split(feature, np.searchsorted(text, np.arange(1, len(bounds) - 1)))]
            yield pa.RecordBatch.from_arrays([batch.column(1).cast(pa.float64()), pa.array(found, pa.list_(pa.int32()))], ["label", "present"])

    size, ratios = len(chosen), model.ratios
    vector = F.udf(lambda present: Vectors.sparse(size, present, ratios[present]), VectorUDT())
    matrix = settle(drawn.mapInArrow(find, "label double, present array<int>")).select("label", vector("present").alias("features"))
    fitted = LogisticRegression(regParam=1e-3, standardization=False, maxIter=30).fit(matrix)
    model.weights, model.intercept = fitted.coefficients.toArray() * ratios, float(fitted.intercept)
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; a null text scores as an empty one. A column of that name is replaced."""
    docs = docs.drop("toxicity")
    names = docs.columns
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.scores(*texts) for texts in letter_slices(batch.column(names.index("text")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores or [[]]), pa.float64())], [*names, "toxicity"])

    return docs.mapInArrow(run, schema_with(docs, {"toxicity": "double"}))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = documents_of(spark, data_dir).select("doc_id", "text")
    model = train(labelled_documents(docs.where(~held_out), spark.read.parquet(f"{data_dir}/labels.parquet")))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
