"""Spelling variants: words that one inserted, deleted or replaced character turns into each other.

A word's letters form a multiset, written as a binary vector with one dimension
for each letter and occurrence (a first a, a second a). Replacing a character
changes two dimensions, inserting or deleting one changes a single one. The
dimensions are dealt into parts, and every choice of parts to leave out gives a
signature of the others: words within that distance agree in at least one.

A signature also holds the stretches of the word before and after the edit. A
word is cut into segments, the edit falls into one of them, and all others stay
where they are. So signatures stay selective however many words are built from
the same few letters. Words with an equal signature are joined and then checked
exactly, so no variant is missed and none is wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.shared import settle
from ebbflow.llm.words import mix

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters of Latin alphabets, as a regular expression's class.
LETTERS = "[A-Za-zÀ-ÿ]"
#: Segments of a word, and parts of its letters' dimensions.
SEGMENTS = 3
PARTS = 3
#: What a signature stands for: words of one length, the shorter word of a pair, or its longer one.
SAME, SHORTER, LONGER = 0, 1, 2


def word_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """``docs`` with one row for each run of at least ``min_length`` letters in ``text``, as ``word`` with A-Z in lower case.

    Repeats give as many rows. A null text has no runs. A column ``word`` is replaced.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    kept = [c for c in docs.columns if c not in ("text", "word")]
    return docs.select(*kept, F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, UPPER.lower()))


def count_words(tokens: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word`` and its count ``n`` for every word of ``tokens`` that is long and frequent enough; null is no word."""
    return tokens.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _stretches(points: np.ndarray, at: np.ndarray, size: np.ndarray, shorter: np.ndarray, segment: int) -> np.ndarray:
    """A hash of each character's place, or 0 within the segment left out.

    ``shorter`` is the length of the shorter word of a pair. Places before the
    segment count from the start of the word, places after it from its end.
    """
    from_end = size - at
    before = at < shorter * segment // SEGMENTS
    after = from_end <= shorter - shorter * (segment + 1) // SEGMENTS
    places = np.where(before, at, np.where(after, -from_end, 0)).astype(np.uint64)
    return np.where(before | after, mix(points * np.uint64(0x9E3779B97F4A7C15) + places), np.uint64(0))


def signatures(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """``(role, one signature for each word)`` for every signature that words are compared by; no word may be empty."""
    sizes = np.array([len(w) for w in words])
    first = np.cumsum(sizes) - sizes
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    word, size = np.repeat(np.arange(len(words)), sizes), np.repeat(sizes, sizes)
    at = np.arange(len(points)) - np.repeat(first, sizes)
    # How often a letter has stood in its word before.
    order = np.lexsort((points, word))
    new = np.append(True, (points[order][1:] != points[order][:-1]) | (word[order][1:] != word[order][:-1]))
    heads = np.flatnonzero(new)
    times = np.empty(len(points), dtype=np.uint64)
    times[order] = np.arange(len(points)) - np.repeat(heads, np.diff(np.append(heads, len(points))))
    dimension = mix(points * np.uint64(1 << 32) + times + np.uint64(1))
    part = mix(dimension + np.uint64(1)) % np.uint64(PARTS)
    sums = [np.add.reduceat(np.where(part == p, dimension, np.uint64(0)), first) for p in range(PARTS)]
    for role, distance in ((SAME, 2), (SHORTER, 1), (LONGER, 1)):
        shorter = size - (role == LONGER)
        for segment in range(SEGMENTS):
            stretches = np.add.reduceat(_stretches(points, at, size, shorter, segment), first)
            lengths = (sizes - (role == LONGER)).astype(np.uint64)
            for left_out in combinations(range(PARTS), distance):
                letters = sum((sums[p] for p in range(PARTS) if p not in left_out), np.zeros(len(words), dtype=np.uint64))
                kind = (distance * SEGMENTS + segment) * PARTS**2 + sum(p * PARTS**k for k, p in enumerate(left_out))
                yield role, mix(stretches + mix(letters + mix(lengths * np.uint64(1000) + np.uint64(kind))))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 2000):
            part = batch.slice(start, 2000)
            for role, values in signatures(part.column(0).to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), role), pa.int32()), pa.array(values.view(np.int64)), *part.columns], ["role", "signature", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words of ``words(word, n)``, in both directions: ``word``, ``n``, ``near`` and ``near_n``."""
    signed = words.where("word != ''").mapInArrow(_signed, "role int, signature long, word string, n long")
    a = signed.where(F.col("role") != LONGER)
    b = signed.where(F.col("role") != SHORTER).select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("role").alias("near_role"))
    # Of two words of one length, the smaller comes first; a shorter word always comes before the longer one.
    ordered = ((F.col("role") == SAME) & (F.col("near_role") == SAME) & (F.col("word") < F.col("near"))) | ((F.col("role") == SHORTER) & (F.col("near_role") == LONGER))
    pairs = a.join(b, "signature").where(ordered & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n").distinct()
    turned = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(turned).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it over ``forms(word, form)``.

    Every round doubles the steps taken. Forms grow more frequent with each
    step, so they never lead back and few rounds are needed.
    """
    reached = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = settle(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if stepped.where("moved").isEmpty():
            return stepped.drop("moved")
        reached = stepped.drop("moved")


def spelling_variants(tokens: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of ``tokens(word)``, with the more usual form that it seems to be a slip of.

    ``tokens`` holds one row for each occurrence; other columns are ignored.
    Words of fewer than ``min_length`` characters or ``min_count`` occurrences
    are left out. A word's ``form`` is its most frequent near word (of equals
    the smallest), if that occurs at least ``ratio`` times as often, else null;
    ``ratio`` must exceed 1. ``root`` follows forms to the last one and is the
    word itself where it has none. ``n`` and ``form_n`` count occurrences,
    ``n_near`` the near words. An empty table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1")
    words = settle(count_words(tokens, min_length, min_count))
    best: Column = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near")))
    found = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= ratio * F.col("n")
    found = settle(found.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    joined = words.join(found, "word", "left").join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
