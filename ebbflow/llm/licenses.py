"""License notices found by matching templates word by word.

A template is the wording of a notice with marked regions: ``[[...]]`` may be
left out, and ``<<n>>`` stands for up to n words of any kind. It is compiled into
an automaton over words. A text has the license if its words, in order and with
nothing between them, take the automaton from start to end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.shared import documents_of, schema_with
from ebbflow.llm.words import LETTERS_DIGITS, find_words, hash_words, text_slices

#: Names of licenses that count wherever their words stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Wordings of notices: one file for each SPDX identifier, with a line of dashes between them.
NOTICES = files("ebbflow.llm") / "notices"


def read_templates() -> list[tuple[str, str]]:
    """Pairs of SPDX identifier and template: short statements, standard headers and the operative text of whole licenses."""
    return [(file.name.removesuffix(".txt"), template) for file in sorted(NOTICES.iterdir(), key=lambda file: file.name) for template in file.read_text(encoding="utf-8").split("\n---\n")]


def word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    starts, ends, _ = find_words(data, np.array([0, len(data)]), LETTERS_DIGITS)
    return hash_words(data, starts, ends)


def without_typesetting(data: np.ndarray) -> np.ndarray:
    """``data`` with blanks in place of the spaces, dashes and curly quotes from U+2000 to U+201F, which would count as letters."""
    at = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80) & (data[2:] < 0xA0))
    if len(at):
        data = data.copy()
        data[at[:, None] + np.arange(3)] = 32
    return data


class Automaton:
    """States in a row; each has steps over one word, over any word, or over none."""

    def __init__(self, template: str):
        self.words: list[dict[int, int]] = [{}]
        self.free: list[list[int]] = [[]]
        self.any: set[int] = set()
        opened, required = [], []
        for part in re.findall(r"\[\[|\]\]|<<\d+>>|[^\s\[\]<>]+", template):
            state = len(self.words) - 1
            if part == "[[":
                opened.append(state)
            elif part == "]]":
                self.free[opened.pop()].append(state)
            elif part.startswith("<<"):
                for _ in range(int(part[2:-2])):
                    self.any.add(len(self.words) - 1)
                    self._state()
                for k in range(state, len(self.words) - 1):
                    self.free[k].append(len(self.words) - 1)
            else:
                for word in word_hashes(part).tolist():
                    self.words[-1][word] = len(self.words)
                    self._state()
                if not opened:
                    required.append(part)
        #: A mandatory word that few texts hold, and the words a match can begin with.
        self.key = word_hashes(max(required, key=len))[0]
        self.first = np.array(sorted({word for state in self._closed({0}) for word in self.words[state]}), dtype=np.uint64)

    def _state(self) -> None:
        self.words.append({})
        self.free.append([])

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            new = [k for k in self.free[todo.pop()] if k not in states]
            states.update(new)
            todo += new
        return states

    def accepts(self, words: np.ndarray) -> bool:
        """Do the first of ``words`` make a whole notice?"""
        states = self._closed({0})
        for word in words.tolist():
            if len(self.words) - 1 in states:
                return True
            states = self._closed({self.words[k][word] for k in states if word in self.words[k]} | {k + 1 for k in states if k in self.any})
            if not states:
                return False
        return len(self.words) - 1 in states


class LicenseScanner:
    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        self.automata = [(name, Automaton(template)) for name, template in templates]
        self.phrases = [(name, word_hashes(phrase)) for phrase, name in phrases.items()]

    @staticmethod
    def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, bounds = find_words(data, offsets, LETTERS_DIGITS)
        return hash_words(data, starts, ends), bounds

    def _notices(self, words: np.ndarray, bounds: np.ndarray) -> dict[int, set[str]]:
        notices: dict[int, set[str]] = {}
        for name, automaton in self.automata:
            for text in np.unique(np.searchsorted(bounds, np.flatnonzero(words == automaton.key), side="right") - 1).tolist():
                own = words[bounds[text] : bounds[text + 1]]
                if any(automaton.accepts(own[k:][: 4 * len(automaton.words)]) for k in np.flatnonzero(np.isin(own, automaton.first)).tolist()):
                    notices.setdefault(text, set()).add(name)
        return notices

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Words, phrase places, first and last of them, phrase labels and notices of each text."""
        words, bounds = self._words(data, offsets)
        text_of = lambda at: np.searchsorted(bounds, at, side="right") - 1
        named: dict[int, list[tuple[int, str]]] = {}
        for name, phrase in self.phrases:
            at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
            for k in range(1, len(phrase)):
                at = at[words[at + k] == phrase[k]]
            for place, text, last in zip(at.tolist(), text_of(at).tolist(), text_of(at + len(phrase) - 1).tolist()):
                if text == last:
                    named.setdefault(text, []).append((place - int(bounds[text]), name))
        notices = self._notices(words, bounds) if (plain := without_typesetting(data)) is data else self._notices(*self._words(plain, offsets))
        for text, (a, b) in enumerate(pairwise(bounds.tolist())):
            places = [place for place, _ in named.get(text, [])]
            yield b - a, len(places), min(places, default=None), max(places, default=None), sorted({name for _, name in named.get(text, [])}), sorted(notices.get(text, ()))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``docs`` with the column ``found`` on license names and notices in ``text``; one of that name is replaced.

    ``found`` has ``n_words``, ``n_places`` (how often a phrase of ``phrases`` stands in
    the text), the word numbers ``first_place`` and ``last_place``, the ``names`` of
    those phrases and the ``notices`` matched whole, by default those of
    ``read_templates()``. Words are runs of ASCII letters and digits and of all other
    characters past ASCII, in lower case; notices match whatever their dashes and
    quotes. A null text counts as empty.
    """
    kind = "struct<n_words: long, n_places: long, first_place: long, last_place: long, names: array<string>, notices: array<string>>"
    docs = docs.drop("found")
    names = docs.columns
    scanner = LicenseScanner(read_templates() if templates is None else templates, phrases)
    fields = [*((name, pa.int64()) for name in ("n_words", "n_places", "first_place", "last_place")), ("names", pa.list_(pa.string())), ("notices", pa.list_(pa.string()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for _, _, data, offsets in text_slices(batch.column(names.index("text"))) for row in scanner.scan(data, offsets)]
            columns = [pa.array(list(column), kind) for column, (_, kind) in zip(zip(*rows), fields)] or [pa.array([], kind) for _, kind in fields]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(columns, [name for name, _ in fields])], [*names, "found"])

    return docs.mapInArrow(run, schema_with(docs, {"found": kind}))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices of every document; ``score`` is 1 for a whole notice, 0.5 for a name alone and 0 for neither."""
    found = scan_licenses(documents_of(spark, data_dir).select("doc_id", "text")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_places").alias("n_base"),
        F.col("first_place").alias("first_word"),
        F.col("last_place").alias("last_word"),
        F.array_join("names", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("names", "notices")), ",").alias("labels"),
        F.when(F.size("notices") > 0, 1.0).when(F.size("names") > 0, 0.5).otherwise(0.0).alias("score"),
    )
