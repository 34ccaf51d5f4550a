"""Benchmark decontamination: passages of test questions and answers in documents.

All runs of ten words of the test items go into one Aho-Corasick automaton over word numbers. A text is
gone through once. Most of it never reaches the automaton: a run can only stand where each two
neighbouring words are neighbours in some item, too, and that is looked up for all words at once.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm.hashing import Words, hash_words, mix, text_slices
from areastats.llm.license_scan import NOT_ALPHANUMERIC
from areastats.llm.scratch import new_folder, read_object, write_file

WINDOW_WORDS = 10
# Item texts of about so many bytes share an automaton; it takes some 50 times that in memory.
PART_BYTES = 1 << 21
RESULT = ("struct<n_words: long, n_hit: long, items: array<string>, "
          "passages: array<struct<first_word: long, n_words: long, start: long, end: long>>>")
_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("passages", pa.list_(pa.struct([(n, pa.int64()) for n in ("first_word", "n_words", "start", "end")])))])


@dataclass
class ItemRuns:
    """Word runs of some items: the automaton, and what it takes to pass over texts without any of them."""

    automaton: ahocorasick.Automaton
    words: np.ndarray
    pairs: np.ndarray
    single: np.ndarray
    shortest: int
    lengths: list[int]
    items: list[list[str]]

    @classmethod
    def build(cls, texts: list[tuple[str | None, np.ndarray]], window: int) -> ItemRuns:
        """From (item, word hashes). An item shorter than the window is one run."""
        words = np.unique(np.concatenate([np.zeros(0, np.uint64), *[hashes for _, hashes in texts]]))
        owners: dict[tuple, set] = defaultdict(set)
        for item, hashes in texts:
            numbers = np.searchsorted(words, hashes).tolist()
            for i in range(max(1, len(numbers) - window + 1) if numbers else 0):
                owners[tuple(numbers[i : i + window])].add(item)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for k, run in enumerate(owners):
            automaton.add_word(run, k)
        automaton.make_automaton()
        lengths = [len(run) for run in owners]
        return cls(automaton, words, np.unique(np.concatenate([np.zeros(0, np.uint64), *[_pairs(h) for _, h in texts]])),
                   words[[run[0] for run in owners if len(run) == 1]], max(2, min((n for n in lengths if n > 1), default=2)),
                   lengths, [sorted(i for i in own if i is not None) for own in owners.values()])

    def find(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Every place of a run in texts: (first word, word after the last, run)."""
        if not len(words.hashes) or not self.lengths:
            return
        goes_on = np.zeros(len(words.hashes) + 1, bool)
        goes_on[1:-1] = _among(self.pairs, _pairs(words.hashes))
        goes_on[words.bounds] = False
        edges = np.flatnonzero(~goes_on)
        long = np.diff(edges) >= self.shortest
        chains = list(zip(edges[:-1][long].tolist(), edges[1:][long].tolist(), strict=True))
        chains += [(at, at + 1) for at in np.flatnonzero(_among(self.single, words.hashes)).tolist()]
        for start, end in chains:
            numbers = np.searchsorted(self.words, words.hashes[start:end]).tolist()
            for last, run in self.automaton.iter(tuple(numbers)):
                yield start + last + 1 - self.lengths[run], start + last + 1, run


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text", window: int = WINDOW_WORDS, column: str = "contamination") -> DataFrame:
    """Mark the passages of documents that also stand in `benchmark`: runs of `window` words, or a whole shorter item.

    Words are runs of ASCII letters and digits and of anything beyond ASCII; the case of A-Z doesn't
    matter. Adds the struct `column`, which replaces a column of that name: `n_words`, `n_hit` (words
    inside such runs), `items` (their items' ids as text, distinct and sorted) and `passages`, runs that
    touch as one, each with its first word, its number of words, and its start and end in the text as it
    is, in characters.

    A null or empty text has no words, nor has such an item a run. Items that share an id are one; one
    without an id marks passages but isn't listed. Every row is marked for itself, repeated ones too.
    Items are built into automata of a bounded size; if they need several, texts are gone through once for each."""
    folder = new_folder(docs.sparkSession, "item-runs")
    items = benchmark.select(F.col(item_column).cast("string"), F.col(item_text_column).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    built = items.repartition(1 + size // PART_BYTES).mapInArrow(_builder(folder, window), "path string").collect()
    return docs.withColumn(column, _marker([r.path for r in built])(F.col(text_column).cast("string")))


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:])


def _among(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are among the sorted keys."""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def _builder(folder: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = []
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, _, data, bounds in text_slices(batch.column(1)):
                words = hash_words(data, bounds, NOT_ALPHANUMERIC)
                cut = words.bounds.tolist()
                texts += [(ids[first + i], words.hashes[a:b]) for i, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True))]
        if texts:
            path = write_file(folder, pickle.dumps(ItemRuns.build(texts, window)))
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])
    return run


def _marker(paths: list[str]):
    @F.arrow_udf(RESULT)
    def mark(texts: pa.Array) -> pa.Array:
        counts, places, items = [], defaultdict(list), defaultdict(set)
        for path in paths or [None]:
            runs, counts = read_object(path) if path else None, []
            for first, _, data, bounds in text_slices(texts):
                words = hash_words(data, bounds, NOT_ALPHANUMERIC)
                counts += np.diff(words.bounds).tolist()
                for start, end, run in runs.find(words) if runs else ():
                    i = int(np.searchsorted(words.bounds, start, "right")) - 1
                    before, byte = int(words.bounds[i]), int(bounds[i])
                    places[first + i].append((start - before, end - before, int(words.starts[start]) - byte, int(words.ends[end - 1]) - byte))
                    items[first + i].update(runs.items[run])
        clean = {"n_hit": 0, "items": [], "passages": []}
        return pa.array([{"n_words": n, **(_passages(texts[i].as_py(), places[i], items[i]) if i in places else clean)}
                         for i, n in enumerate(counts)], _ARROW)

    return mark


def _passages(text: str, places: list[tuple[int, int, int, int]], items: set[str]) -> dict:
    """Join places that overlap or touch, and turn their bytes into characters."""
    joined: list[list[int]] = []
    for first, end, start, stop in sorted(places):
        if joined and first <= joined[-1][1]:
            if end > joined[-1][1]:
                joined[-1][1], joined[-1][3] = end, stop
        else:
            joined.append([first, end, start, stop])
    letters = np.concatenate(([0], np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)))
    return {"n_hit": sum(end - first for first, end, *_ in joined), "items": sorted(items), "passages": [
        {"first_word": first, "n_words": end - first, "start": int(letters[start]), "end": int(letters[stop])}
        for first, end, start, stop in joined]}
