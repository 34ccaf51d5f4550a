"""License scan: notices in documents, by phrase and by an exact set-similarity join with templates.

A block of text matches a template if it holds enough of the template's distinct words. Such a block
must hold one of the few words that a match can't do without; taking the corpus's rarest words for
these (prefix filter), a handful of places per document are left to look at. There, the block must be
long enough (length filter) and enough words must still lie ahead of the first (positional filter)
before its words are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm.hashing import hash_words, text_slices

# Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Notices by which authors state a license, in the words that its publishers recommend: label, text, and
# words that must stand in a match. Short notices need the license's own name, as the rest of them fits any license.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
               "with the License. You may obtain a copy of the License at", "apache"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "commons attribution"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
     "gnu general"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies.", "fee"),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation the rights "
            "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software", ""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla"),
]
CONTAINMENT = 0.8
# A block spans so many times the words of its template.
BLOCK_SPAN = 1.5
SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")

# Words are runs of ASCII digits, ASCII letters and anything beyond ASCII.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Template:
    """Distinct word hashes of a notice, rarest first, how many of them a block must hold, and which ones in any case."""

    label: str
    words: np.ndarray
    needed: int
    span: int
    named: np.ndarray

    @property
    def prefix(self) -> np.ndarray:
        return self.words[: len(self.words) - self.needed + 1]


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str, str]] = NOTICES,
                  threshold: float = CONTAINMENT) -> DataFrame:
    """Find license phrases and blocks that hold at least `threshold` of a notice's distinct words.

    `notices` are templates: a label, a text, and words of it that a block must hold in any case.

    Returns a row per document: `doc_id`, `n_words`, `n_base` (places of phrases), `first_word` and
    `last_word` (smallest and largest start of one, or null), `base_labels` (of phrases), `labels`
    (of phrases and notices), both distinct, sorted and comma-joined, and `score` (largest
    containment of a matching block, 1 for a phrase, else 0).

    Word order counts in phrases only. A null or empty text has no words and no labels. Repeated rows
    are scanned each time; a null id stays null. Other columns play no part."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    counts = template_word_counts(rows, [text for _, text, _ in notices])
    ready = [_template(*notice, counts, threshold) for notice in notices]
    return rows.mapInArrow(_scanner({_words(p): label for p, label in phrases.items()}, ready), SCHEMA)


def template_word_counts(rows: DataFrame, templates: list[str]) -> dict[int, int]:
    """How often each template word occurs in all texts: as many counts as the templates have words."""
    wanted = np.unique([w for t in templates for w in _words(t)]).astype(np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, _, data, bounds in text_slices(batch.column(0)):
                at, found = _lookup(wanted, hash_words(data, bounds, NOT_ALPHANUMERIC).hashes)
                seen += np.bincount(at[found], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(seen)], ["word", "n"])

    totals = rows.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    return {int(np.int64(word).view(np.uint64)): n for word, n in totals}


def _lookup(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value would stand in the sorted `keys`, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return at, keys[at] == values


def _words(text: str) -> tuple[int, ...]:
    data = np.frombuffer(text.encode(), np.uint8)
    return tuple(hash_words(data, np.array([0, len(data)]), NOT_ALPHANUMERIC).hashes.tolist())


def _template(label: str, text: str, named: str, counts: dict[int, int], threshold: float) -> Template:
    words = _words(text)
    rare_first = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
    needed = int(np.ceil(threshold * len(rare_first) - 1e-9))
    return Template(label, np.array(rare_first, np.uint64), needed, int(BLOCK_SPAN * len(words)), np.array(_words(named), np.uint64))


def _scanner(phrases: dict[tuple[int, ...], str], templates: list[Template]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_slices(batch.column(1)):
                words = hash_words(data, bounds, NOT_ALPHANUMERIC)
                n = end - first
                starts, base, labels, score = [[] for _ in range(n)], [set() for _ in range(n)], [set() for _ in range(n)], [0.0] * n
                for phrase, label in phrases.items():
                    for at in _places(words.hashes, phrase).tolist():
                        doc = int(np.searchsorted(words.bounds, at, "right")) - 1
                        if at + len(phrase) <= words.bounds[doc + 1]:
                            starts[doc].append(at - int(words.bounds[doc]))
                            base[doc].add(label)
                            score[doc] = 1.0
                for template in templates:
                    for doc, share in matches(words.hashes, words.bounds, template):
                        labels[doc].add(template.label)
                        score[doc] = max(score[doc], share)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(np.diff(words.bounds)), pa.array([len(s) for s in starts], pa.int64()),
                    pa.array([min(s, default=None) for s in starts], pa.int64()), pa.array([max(s, default=None) for s in starts], pa.int64()),
                    pa.array([",".join(sorted(b)) for b in base]), pa.array([",".join(sorted(b | x)) for b, x in zip(base, labels, strict=True)]),
                    pa.array(score, pa.float64()),
                ], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
    return run


def _places(words: np.ndarray, phrase: tuple[int, ...]) -> np.ndarray:
    """Every place where the phrase's words stand in a row."""
    at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == np.uint64(phrase[0]))
    for k, word in enumerate(phrase[1:], 1):
        at = at[words[at + k] == np.uint64(word)]
    return at


def matches(words: np.ndarray, bounds: np.ndarray, template: Template) -> Iterator[tuple[int, float]]:
    """Texts with a block that matches, and the block's containment: (text, share of the template).

    A block starts at a word of the template and spans `template.span` words at most. Blocks that start
    no later than one anchor are done with it, so the next anchor only looks at later starts."""
    own = np.sort(template.words)
    named = set(np.searchsorted(own, template.named).tolist())
    anchors = np.flatnonzero(np.isin(words, template.prefix))
    if not len(anchors):
        return
    docs = np.searchsorted(bounds, anchors, "right") - 1
    best: dict[int, int] = {}
    reached = -1
    for anchor, doc in zip(anchors.tolist(), docs.tolist(), strict=True):
        low = max(int(bounds[doc]), anchor - template.span + 1, reached)
        high = min(int(bounds[doc + 1]), anchor + template.span)
        if high - low < template.needed or best.get(doc) == len(own):
            continue
        which, there = _lookup(own, words[low:high])
        at = np.flatnonzero(there)
        for k, start in enumerate(at.tolist()):
            if len(at) - k < template.needed:
                break
            inside = at[k : np.searchsorted(at, start + template.span)]
            if len(inside) >= template.needed and named <= (held := set(which[inside].tolist())):
                best[doc] = max(best.get(doc, 0), len(held))
        reached = anchor + 1
    for doc, n in best.items():
        if n >= template.needed:
            yield doc, n / len(own)
