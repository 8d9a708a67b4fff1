"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

A text is cut into marked words: a word with the spaces before it, each shown as
the mark of the vocabulary. No piece reaches over the end of a marked word, so
each distinct one is encoded once. The distinct words of a slice are sorted,
which puts them in the order of a depth-first walk through their trie, and
each word goes on from the forward scores of the prefix it shares with the one
before.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.shared import documents_of, schema_with
from ebbflow.llm.words import BASE, BYTE_VALUES, INVERSE, mix, powers, text_slices

MARK = "▁"
#: Stands for a mark that the text itself holds, which must not turn into a space; no valid text has this character.
OWN_MARK = "\ud800"
#: What a byte costs more than the worst piece, so that bytes only stand in for characters without a piece.
BYTE_PENALTY = 10.0
#: Encoded words that a worker remembers between slices, with their ids packed into bytes.
REMEMBERED = 400_000


class Vocabulary:
    """Pieces of a SentencePiece model with their scores; small enough to travel with a task."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(k)[3:5], 16): k for k in ids if model.is_byte(k)}
        if len(self.bytes) != 256:
            raise ValueError("the model needs a piece for each byte")
        plain = [k for k in ids if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        # Pieces that reach over a word's end would make words depend on each other.
        self.scores = {piece: (model.get_score(k), k) for k in plain if MARK not in (piece := model.id_to_piece(k)).lstrip(MARK) and "\n" not in piece}
        self.lowest = min(score for score, _ in self.scores.values()) - BYTE_PENALTY
        lengths: dict[str, set[int]] = {}
        for piece in self.scores:
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        #: Lengths of the pieces that end with two characters, or are one.
        self.lengths = {end: sorted(found) for end, found in lengths.items()}
        texts = [b""] * len(ids)
        for k in plain:
            texts[k] = model.id_to_piece(k).replace(MARK, " ").encode()
        for value, k in self.bytes.items():
            texts[k] = bytes([value])
        self.sizes = np.array([len(x) for x in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.known: dict[bytes, bytes] = {}

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def encode_sorted(self, words: list[str]) -> list[list[int]]:
        """Piece ids of the best-scoring split of each of the sorted words."""
        scores, lengths, lowest = self.scores, self.lengths, self.lowest
        best, back, before, out = [0.0], [None], "", []
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del best[shared + 1 :], back[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                if found := scores.get(word[end - 1]):
                    top, via = best[end - 1] + found[0], (1, found[1])
                else:
                    top, via = best[end - 1] + lowest, (1, -1)
                for size in lengths.get(word[end - 2 : end], ()) if end > 1 else ():
                    if size > end:
                        break
                    if (found := scores.get(word[end - size : end])) and (score := best[end - size] + found[0]) > top:
                        top, via = score, (size, found[1])
                best.append(top)
                back.append(via)
            ids, end = [], len(word)
            while end:
                size, piece = back[end]
                ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(self._raw(word[end - 1]))]
                end -= size
            out.append(ids[::-1])
            before = word
        return out

    @staticmethod
    def _raw(character: str) -> bytes:
        """UTF-8 of a character without a piece."""
        return (MARK if character == OWN_MARK else character).encode()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Packed piece ids of each word."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        shown = {w.decode().translate({ord(MARK): OWN_MARK, 32: MARK}): w for w in words if w not in self.known}
        ordered = sorted(shown)
        self.known.update((shown[w], np.array(ids, dtype=np.int32).tobytes()) for w, ids in zip(ordered, self.encode_sorted(ordered)))
        return [self.known[w] for w in words]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end, and where each text's begin. Each text that is not empty gets a space in front."""
        some = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][some], 32)
        offsets = offsets + np.append(0, np.cumsum(some))
        if not len(data):
            return np.zeros(0, dtype=np.int32), offsets
        gap, line = data == 32, data == 10
        new = line.copy()
        new[1:] |= line[:-1] | (gap[1:] & ~gap[:-1])
        new[offsets[:-1][some]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(data))
        sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data))))
        hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
        _, one, word = np.unique(hashes, return_index=True, return_inverse=True)
        raw = data.tobytes()
        ids = self.encode_words([raw[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())])
        sizes = np.array([len(x) // 4 for x in ids])
        flat = np.frombuffer(b"".join(ids), dtype=np.int32)
        each = sizes[word]
        last = np.cumsum(each)
        at = np.repeat((np.cumsum(sizes) - sizes)[word] - last + each, each) + np.arange(last[-1])
        return flat[at], np.append(0, last)[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts end to end, and where each begins; the space in front goes."""
        sizes, starts = self.sizes[ids], self.starts[ids]
        heads = bounds[:-1][np.diff(bounds) > 0]
        heads = heads[self.data[starts[heads]] == 32]
        sizes[heads] -= 1
        starts[heads] += 1
        last = np.append(0, np.cumsum(sizes))
        return self.data[np.repeat(starts - last[:-1], sizes) + np.arange(last[-1])], last[bounds]


def _restored(data: np.ndarray, offsets: np.ndarray, again: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which of several texts, given end to end, came back the same."""
    same = np.diff(offsets) == np.diff(bounds)
    if same.all():  # else bytes no longer face each other
        wrong = np.append(0, np.cumsum(data != again))
        return wrong[offsets[1:]] == wrong[offsets[:-1]]
    return np.array([np.array_equal(data[a:b], again[c:d]) for a, b, c, d in zip(offsets[:-1], offsets[1:], bounds[:-1], bounds[1:])])


def encode(docs: DataFrame, vocabulary: Vocabulary, check: bool = False) -> DataFrame:
    """``docs`` with ``pieces``, the ids of the best-scoring split of ``text``; null for a null text, empty for an empty one.

    Of equally good splits, the one with the shortest last piece is taken. With
    ``check``, the ids are decoded at once and ``restored`` tells whether they
    give exactly the text (true for null). Columns of these names are replaced.
    """
    added = {"pieces": "array<int>"} | ({"restored": "boolean"} if check else {})
    docs = docs.drop(*added)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index("text"))
            for first, to, data, offsets in text_slices(texts):
                ids, bounds = vocabulary.encode(data, offsets)
                part = batch.slice(first, to - first)
                missing = part.column(names.index("text")).is_null()
                columns = [*part.columns, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids), mask=missing)]
                if check:
                    columns.append(pa.array(_restored(data, offsets, *vocabulary.decode(ids, bounds))))
                yield pa.RecordBatch.from_arrays(columns, [*names, *added])

    return docs.mapInArrow(run, schema_with(docs, added))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``pieces`` stand for; null for null."""
    encoded = encoded.drop("decoded")
    names = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column(names.index("pieces"))
            data, bounds = vocabulary.decode(pieces.flatten().to_numpy(), np.append(0, np.cumsum(pieces.value_lengths().fill_null(0).to_numpy())))
            texts = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
            missing = pieces.is_null()
            texts = pa.compute.if_else(missing, None, texts) if pieces.null_count else texts
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.string())], [*names, "decoded"])

    return encoded.mapInArrow(run, schema_with(encoded, {"decoded": "string"}))


def default_model() -> str:
    """The model in the folder of public vocabularies that the environment names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give a model file, or name the folder that holds piece_bpe_32k.model in TOKENIZER_DIR")
    return os.path.join(folder, "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to exactly its text."""
    vocabulary = Vocabulary(model_file or default_model())
    encoded = encode(documents_of(spark, data_dir).select("doc_id", "text"), vocabulary, check=True)
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")
