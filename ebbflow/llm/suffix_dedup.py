"""Removal of long passages that occur more than once in a corpus.

A passage of ``min_bytes`` bytes is found by its suffix order, not by hashing
it whole, in three steps that each spread over the cluster:

1. Every start of such a passage belongs to the smallest hashed 32-byte gram in
   it. Neighbouring starts with the same gram form a *piece*. Equal passages
   have equal grams, so only pieces whose gram occurs again, in another piece
   or further on in the same one, can hold repeats.
   Equal pieces are counted before anything else moves, which turns a group of
   thousands of copies into one row.
2. The text of each distinct piece goes to the task of its gram. There a suffix
   array brings equal passages together, and a passage is a later copy if a
   smaller position stands before or after it in suffix order among suffixes
   that share ``min_bytes`` bytes: its longest previous factor is that long.
3. The spans found return to their documents.

A gram whose distinct pieces hold more than ``GROUP_BYTES`` would be too much for
one task. Its passages are spread by their own 128-bit fingerprints instead,
one row each, with the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.shared import document_key, documents_of, settle
from ebbflow.llm.words import BASE, BYTE_VALUES, INVERSE, mix, powers, text_slices

GRAM_BYTES = 32
#: Most bytes of one gram's pieces that a task sorts together, and bytes of text it gathers before it sorts.
GROUP_BYTES = 2_500_000
SORTED_BYTES = 2_000_000

PIECES = "gram long, piece long, row_id long, row_part long, start long, n long, inner boolean"
SPANS = "row_id long, row_part long, start long, end long"


def _window_minima(h: np.ndarray, width: int) -> np.ndarray:
    n = len(h) - width + 1
    blocks = np.concatenate([h, np.full(-len(h) % width, 2**64 - 1, dtype=np.uint64)]).reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[:n], from_start[width - 1 : width - 1 + n])


def cut_pieces(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Gram, text index, first start and number of starts of every piece of the texts in ``data``, and whether its gram stands in it twice."""
    if len(data) < min_bytes:
        return (np.zeros(0, dtype=np.uint64), *(np.zeros(0, dtype=np.int64) for _ in range(3)), np.zeros(0, dtype=bool))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    grams = mix((sums[GRAM_BYTES:] - sums[:-GRAM_BYTES]) * powers(INVERSE, len(data) - GRAM_BYTES + 1))
    width = min_bytes - GRAM_BYTES + 1
    least = _window_minima(grams, width)
    new = np.ones(len(least), dtype=bool)
    new[1:] = least[1:] != least[:-1]
    new[offsets[:-1][offsets[:-1] < len(least)]] = True
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(least))
    text = np.searchsorted(offsets, start, side="right") - 1
    end = np.minimum(end, offsets[text + 1] - min_bytes + 1)  # a passage ends within its text
    keep = end > start
    start, end, text = start[keep], end[keep], text[keep]
    inner = [np.count_nonzero(grams[a : b + width - 1] == gram) > 1 for a, b, gram in zip(start.tolist(), end.tolist(), least[start])]
    return least[start], text, start, end - start, np.array(inner, dtype=bool)


def _pieces(min_bytes: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2))
            for first, _, data, offsets in text_slices(batch.column(0)):
                gram, text, start, n, inner = cut_pieces(data, offsets, min_bytes)
                view = memoryview(data)
                piece = np.array([xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(start.tolist(), (start + n + min_bytes - 1).tolist())], dtype=np.uint64)
                columns = [gram.view(np.int64), piece.view(np.int64), ids[first + text], parts[first + text], start - offsets[text], n]
                yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in columns), pa.array(inner)], ["gram", "piece", "row_id", "row_part", "start", "n", "inner"])

    return cut


def suffix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Rank of every position by its next ``length`` bytes; equal ranks mean equal bytes.

    Prefix doubling from eight bytes on. Positions that nothing else equals any
    more keep their rank and are not sorted again. ``text`` counts as followed
    by zero bytes.
    """
    size = len(text)
    padded = np.concatenate([text, np.zeros(length + 8, dtype=np.uint8)])
    key = np.zeros(size, dtype=np.uint64)
    known = min(8, length)
    for k in range(known):
        key = (key << np.uint64(8)) | padded[k : k + size]
    order = np.argsort(key)
    rank = np.zeros(size + length, dtype=np.int64)  # positions past the end share the lowest rank
    slots = np.arange(size)
    values = key[order]
    while True:
        head = np.ones(len(slots), dtype=bool)
        head[1:] = values[1:] != values[:-1]
        rank[order] = slots[np.maximum.accumulate(np.where(head, np.arange(len(slots)), 0))] + 1
        if known == length:
            return rank[:size]
        single = head & np.append(head[1:], True)
        slots, order = slots[~single], order[~single]
        step = min(known, length - known)  # the last step overlaps what is known
        values = (rank[order] << 32) | rank[order + step]
        again = np.argsort(values)
        order, values = order[again], values[again]
        known += step


def repeated_starts(text: np.ndarray, first: np.ndarray, n: np.ndarray, min_bytes: int, keep_first: bool) -> np.ndarray:
    """Flags for the ``n`` starts of each piece, end to end: does the passage there occur elsewhere (before it)?

    Pieces are in order of their positions in the corpus and begin at ``first``
    in ``text``. In suffix order, passages that share ``min_bytes`` bytes are
    neighbours; one has a smaller position beside it unless it is the smallest.
    """
    rank = suffix_ranks(text, min_bytes)
    at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
    order = np.argsort((rank[at] << 32) | np.arange(len(at)))
    ranks = rank[at[order]]
    same = ranks[1:] == ranks[:-1]
    flags = np.zeros(len(at), dtype=bool)
    flags[order[1:]] = same
    if not keep_first:
        flags[order[:-1]] |= same
    return flags


def _runs(flags: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, first and past-the-last start of each run of flags within a piece."""
    ends = np.cumsum(n)
    wide = np.zeros(len(flags) + len(n) + 1, dtype=np.int8)  # one gap before each piece
    wide[np.arange(len(flags)) + np.repeat(np.arange(len(n)), n) + 1] = flags
    step = np.diff(wide)
    a, b = np.flatnonzero(step == 1), np.flatnonzero(step == -1) if not wide[-1] else np.append(np.flatnonzero(step == -1), len(step))
    piece = np.searchsorted(ends + np.arange(len(n)), a, side="right")
    base = (ends - n + np.arange(len(n)))[piece]
    return piece, a - base, b - base


def _sorted_spans(min_bytes: int, keep_first: bool):
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["row_id", "row_part", "start"], kind="stable", ignore_index=True)
        sizes = rows["passage"].str.len().to_numpy()
        n = sizes - min_bytes + 1
        flags = repeated_starts(np.frombuffer(b"".join(rows["passage"]), dtype=np.uint8), np.cumsum(sizes) - sizes, n, min_bytes, keep_first)
        piece, a, b = _runs(flags, n)
        found = rows.loc[piece, ["row_id", "row_part", "start"]].reset_index(drop=True)
        return found.assign(start=found["start"] + a, end=found["start"] + b)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            while len(batch):
                # Sort what is held as soon as it is large and its last gram is complete.
                if size >= SORTED_BYTES:
                    last = held[-1]["gram"].iloc[-1]
                    rest = int((batch["gram"] == last).sum())  # rows arrive in order of gram
                    if rest < len(batch):
                        yield solve(pd.concat([*held, batch[:rest]]))
                        held, size, batch = [], 0, batch[rest:]
                        continue
                    held.append(batch)
                    break
                upto = int(np.searchsorted(np.cumsum(batch["passage"].str.len().to_numpy()), SORTED_BYTES - size)) + 1
                held.append(batch[:upto])
                size += int(held[-1]["passage"].str.len().sum())
                batch = batch[upto:]
        if held:
            yield solve(pd.concat(held))

    return run


def _cut_text(batches: Iterator[pd.DataFrame], min_bytes: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            data = row.text.encode()
            yield pd.DataFrame([(p["gram"], p["crowded"], row.row_id, row.row_part, p["start"], data[p["start"] : p["start"] + p["n"] + min_bytes - 1]) for p in row.pieces], columns=["gram", "crowded", "row_id", "row_part", "start", "passage"])


def _fingerprints(min_bytes: int):
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                view = memoryview(row.passage)
                n = len(view) - min_bytes + 1
                for a in range(0, n, 50_000):
                    starts = range(a, min(n, a + 50_000))
                    yield pd.DataFrame({"print": [xxhash.xxh3_128_digest(view[k : k + min_bytes]) for k in starts], "row_id": row.row_id, "row_part": row.row_part, "start": row.start + np.array(starts)})

    return each


def repeated_spans(docs: DataFrame, min_bytes: int = 400, keep_first: bool = True) -> DataFrame:
    """Byte spans of ``docs`` made of passages of ``min_bytes`` bytes that also occur elsewhere.

    Returns ``row_id``, ``row_part`` (see ``document_key``) and ``spans``, an
    array of ``start`` and ``end`` in UTF-8 bytes, unmerged, for documents that
    have any. With ``keep_first`` the earliest occurrence, by ``doc_id`` and
    place, has no span; without it every occurrence has. Overlapping
    occurrences count, texts are judged as given, and no passage crosses
    documents. Null and shorter texts have none.
    """
    if min_bytes < 2 * GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * GRAM_BYTES}")
    keyed = docs.select("text", *document_key()).where(F.octet_length("text") >= min_bytes)
    pieces = settle(keyed.mapInArrow(_pieces(min_bytes), PIECES))
    grams = pieces.groupBy("gram").agg(F.count("*").alias("times"), ((F.min("piece") != F.max("piece")) | F.bool_or("inner")).alias("mixed")).where("times > 1 or mixed")
    found = settle(pieces.join(grams.select("gram", "mixed"), "gram"))

    place = F.struct("row_id", "row_part", "start", "n")
    kinds = settle(found.groupBy("gram", "piece").agg(F.min(place).alias("first"), F.count("*").alias("copies"), F.first("mixed").alias("mixed")))
    copied = found.join(kinds.where("copies > 1").select("gram", "piece", "first"), ["gram", "piece"])
    if keep_first:
        copied = copied.where(F.struct("row_id", "row_part", "start", "n") != F.col("first"))
    whole = copied.select("row_id", "row_part", "start", (F.col("start") + F.col("n")).alias("end"))

    mixed = kinds.where("mixed")
    crowds = mixed.groupBy("gram").agg((F.sum(F.col("first.n") + min_bytes) > GROUP_BYTES).alias("crowded"))
    wanted = mixed.join(crowds, "gram").groupBy("first.row_id", "first.row_part").agg(F.collect_list(F.struct("gram", "crowded", "first.start", "first.n")).alias("pieces"))
    passages = settle(
        keyed.dropDuplicates(["row_id", "row_part"]).join(wanted, ["row_id", "row_part"]).mapInPandas(lambda batches: _cut_text(batches, min_bytes), "gram long, crowded boolean, row_id long, row_part long, start long, passage binary")
    )
    parts = max(1, int((passages.agg(F.sum(F.octet_length("passage"))).first()[0] or 0) / (4 * SORTED_BYTES)))
    ordered = passages.where("not crowded").drop("crowded").repartition(parts, "gram").sortWithinPartitions("gram")
    shared = ordered.mapInPandas(_sorted_spans(min_bytes, keep_first), SPANS)

    prints = passages.where("crowded").mapInPandas(_fingerprints(min_bytes), "print binary, row_id long, row_part long, start long")
    spot = F.struct("row_id", "row_part", "start")
    again = prints.groupBy("print").agg(F.min(spot).alias("first"), F.count("*").alias("times")).where("times > 1")
    spread = prints.join(again, "print")
    if keep_first:
        spread = spread.where(spot != F.col("first"))
    spread = spread.select("row_id", "row_part", "start", (F.col("start") + 1).alias("end"))

    starts = whole.unionByName(shared).unionByName(spread)
    return starts.groupBy("row_id", "row_part").agg(F.collect_list(F.struct("start", (F.col("end") + (min_bytes - 1)).alias("end"))).alias("spans"))


def merge_spans(spans) -> list[tuple[int, int]]:
    """Sorted spans without overlaps or touching neighbours."""
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def _without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]])


def _whole_characters(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Shrink spans so that no character loses only some of its bytes."""
    inside = lambda k: k < len(data) and data[k] & 0xC0 == 0x80
    shrunk = []
    for start, end in spans:
        while inside(start):
            start += 1
        while inside(end):
            end -= 1
        if end > start:
            shrunk.append((start, end))
    return shrunk


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), *document_key()).join(spans, ["row_id", "row_part"], "left")


def remove_repeats(docs: DataFrame, min_bytes: int = 400, keep_first: bool = True) -> DataFrame:
    """``docs`` with the spans of ``repeated_spans`` cut from ``text``.

    All columns and rows stay. A character at the edge of a span stays whole. A
    text that was nothing but repeats becomes empty; a null text stays null.
    """

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        def one(t, s):
            if t is None or s is None:
                return t
            data = t.encode()
            return _without(data, _whole_characters(data, merge_spans(s))).decode()

        return pd.Series([one(t, s) for t, s in zip(text, spans)], dtype=object)

    joined = _with_spans(docs, repeated_spans(docs, min_bytes, keep_first))
    changed = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(cut("doc.text", "spans"))
    return joined.withColumn("new_text", changed).select(*(F.col("new_text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses if every passage of 400 bytes that occurs twice goes, first occurrence included.

    ``n_removed`` bytes in ``n_spans`` runs; ``kept_sha256`` is the digest of the remaining bytes.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in batch.itertuples(index=False):
                data = (text or "").encode()
                cut = merge_spans(spans) if spans is not None else []
                rows.append((doc_id, len(data), sum(b - a for a, b in cut), len(cut), hashlib.sha256(_without(data, cut)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = documents_of(spark, data_dir).select("doc_id", "text")
    joined = _with_spans(docs, repeated_spans(docs, keep_first=False))
    return joined.select("doc.doc_id", "doc.text", "spans").mapInPandas(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
