"""Scoring texts with a hashed maximum-entropy language model.

A word's probability is that of its class after the words before it, times its share of the class.
The class follows from a softmax over three hashed features: the last word, the classes of the last two
words, and those of the two before them (a skip). Frequent words are classes of their own; all others are
classed by their ending. Shares are counts over all training documents, and every probability of a text
is proper: each class keeps room for one unseen word.

A feature's evidence for a class is the log of how much more often the class follows it than elsewhere.
Gradient steps over all documents then find how far to trust each kind of feature. Both the counts and
the gradients are sums over tokens, so the model doesn't depend on how the documents are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm.hashing import Words, hash_words, mix, text_slices
from areastats.llm.scratch import stored

# Classes: the end of a text, the most frequent words, and endings.
FREQUENT_CLASSES = 11
ENDINGS = 52
CLASSES = 1 + FREQUENT_CLASSES + ENDINGS
FEATURES = 3
# Last words are hashed to about as many rows as there are distinct words, between these powers of two.
WORD_ROW_BITS = (11, 15)
CLASS_PAIRS = (CLASSES + 1) ** 2
# Tokens added to those seen after a feature, spread over the classes as in the whole corpus.
SMOOTHING = 5
FIRST_TRUST = 0.5
STEP_TOKENS = 512
ROUNDS = 1
# Counts of at most so many frequent words go to every task; those of the others are joined.
SHARED_WORDS = 1 << 18
END = np.uint64(0x656E64)
_HELD_COUNTS = 1 << 20

_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32


@dataclass
class Vocabulary:
    """What is known of the training words: totals, totals by class, and the frequent words' counts."""

    tokens: int
    distinct: int
    frequent: np.ndarray
    class_room: np.ndarray
    class_tokens: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @property
    def word_rows(self) -> int:
        low, high = WORD_ROW_BITS
        return 1 << min(high, max(low, (self.distinct - 1).bit_length()))

    @property
    def rows(self) -> int:
        return self.word_rows + 2 * CLASS_PAIRS

    @property
    def class_shares(self) -> np.ndarray:
        return (self.class_tokens + 1) / (self.class_tokens + 1).sum()


def score_texts(docs: DataFrame, held_out: str, id_column: str = "doc_id", text_column: str = "text",
                rounds: int = ROUNDS) -> DataFrame:
    """Train on the rows where the boolean column `held_out` isn't true, in `rounds` gradient steps, and score all rows.

    Returns `doc_id`, `held_out`, `n_tokens` (words and one end), `n_known` (of them in training),
    `train_tokens`, `base_score` (log10 probability by add-one word frequencies) and `score` (by the
    model). A null or empty text is an end alone. Repeated rows each count and are each scored. With
    nothing to train on, all words are unknown. Other columns play no part."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_column).cast("string").alias("text"))
    training = rows.where("not held_out").select("text")
    counts = stored(training.mapInArrow(_count_words, "word long, ending int, n long")
                    .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "words")
    vocabulary, cut = _vocabulary(counts)
    weights = _train(training, vocabulary, rounds)
    parts = stored(rows.mapInArrow(_scorer(vocabulary, weights), f"row long, {rows.schema['doc_id'].name} "
                   f"{rows.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
                   "logs double, classes double, rare array<long>"), "scores")
    rare = (
        parts.select("row", F.explode("rare").alias("word"))
        .join(counts.where(F.col("n") < cut).select("word", "n"), "word")
        .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more_logs"), F.count("*").alias("more_known"))
    )
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    room = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * room).alias("base_score"), (logs + F.col("classes")).alias("score"))


def _endings(words: Words) -> np.ndarray:
    """A class by a word's last two bytes."""
    last = _LOWER[words.data[words.ends - 1]]
    before = np.where(words.ends - words.starts > 1, _LOWER[words.data[words.ends - 2]], 0)
    return (mix((last * 256 + before).astype(np.uint64)) % np.uint64(ENDINGS)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts, added up within the task as far as memory allows."""
    held, size = [], 0
    for batch in batches:
        for _, _, data, bounds in text_slices(batch.column(0)):
            words = hash_words(data, bounds)
            hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            endings = _endings(words)[first] if len(first) else first
            held.append((np.append(hashes, END), np.append(endings, 0), np.append(n, len(bounds) - 1)))
            size += len(hashes)
            if size > _HELD_COUNTS:
                held = [_added(held)]
                size = len(held[0][0])
                if size > _HELD_COUNTS // 2:
                    yield _count_batch(held[0])
                    held, size = [], 0
    if held:
        yield _count_batch(_added(held))


def _added(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, endings, n = (np.concatenate(x) for x in zip(*parts, strict=True))
    distinct, first, which = np.unique(words, return_index=True, return_inverse=True)
    return distinct, endings[first], np.bincount(which, n, len(distinct)).astype(np.int64)


def _count_batch(counts: tuple) -> pa.RecordBatch:
    words, endings, n = counts
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(n)],
                                      ["word", "ending", "n"])


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, int]:
    """Totals, and the least count that still makes a word one of the shared ones."""
    sizes = counts.groupBy(F.floor(4 * F.log2("n")).alias("size")).agg(
        F.count("*").alias("words"), F.sum("n").alias("n"), F.min("n").alias("least")).orderBy(F.desc("size")).collect()
    cut, shared = 1 << 62, 0
    for size in sizes:
        shared += size.words
        if shared > SHARED_WORDS:
            break
        cut = size.least
    known = counts.where(F.col("n") >= cut).select("word", "n").toArrow()
    words, n = known["word"].to_numpy().view(np.uint64), known["n"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    inner = np.flatnonzero(words != END)
    frequent = words[inner[np.argsort(-n[inner], kind="stable")[:FREQUENT_CLASSES]]]
    own = [int(w) for w in np.append(frequent, END).view(np.int64)]
    by_ending = counts.where(~F.col("word").isin(own)).groupBy("ending").agg(F.count("*"), F.sum("n")).collect()
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for ending, types, total in by_ending:
        tokens[1 + FREQUENT_CLASSES + ending], distinct[1 + FREQUENT_CLASSES + ending] = total, types
    for i, word in enumerate([END, *frequent]):
        tokens[i], distinct[i] = n[words == word].sum(), (words == word).sum()
    return Vocabulary(sum(s.n for s in sizes), sum(s.words for s in sizes), frequent,
                      np.log10(tokens + distinct + 1), tokens, words, n), cut


def _sequence(data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """All tokens with each text's end, where texts end, every token's class and its features' rows."""
    words = hash_words(data, bounds)
    classes = 1 + FREQUENT_CLASSES + _endings(words) if len(words.hashes) else np.zeros(0, np.int64)
    for i, word in enumerate(vocabulary.frequent):
        classes[words.hashes == word] = 1 + i
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    classes = np.insert(classes, words.bounds[1:], 0)
    at = words.bounds + np.arange(len(words.bounds))
    place = np.arange(len(tokens)) - np.repeat(at[:-1], np.diff(at))
    back = [np.where(place >= k, np.roll(classes, k) + 1, 0) for k in range(5)]
    last = np.where(place > 0, np.roll(tokens, 1), np.uint64(0))
    n = vocabulary.word_rows
    rows = [(mix(last) % np.uint64(n)).astype(np.int64), n + back[1] * (CLASSES + 1) + back[2],
            n + CLASS_PAIRS + back[3] * (CLASSES + 1) + back[4]]
    return tokens, at, classes, rows


def _class_chances(rows: list[np.ndarray], weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    marks = weights[rows[0]]
    for more in rows[1:]:
        marks += weights[more]
    marks += bias
    np.exp(marks, out=marks)
    marks /= marks.sum(axis=1, keepdims=True)
    return marks


def _bias(vocabulary: Vocabulary) -> np.ndarray:
    return np.log(vocabulary.class_shares).astype(np.float32)


def _train(training: DataFrame, vocabulary: Vocabulary, rounds: int) -> np.ndarray:
    """A weight for each row of the features and each class. Tasks send sums; no row is sent for a token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each class follows each row."""
        seen = np.zeros(vocabulary.rows * CLASSES, np.int64)
        for batch in batches:
            for _, _, data, bounds in text_slices(batch.column(0)):
                _, _, classes, rows = _sequence(data, bounds, vocabulary)
                seen += np.bincount(np.concatenate([r * CLASSES + classes for r in rows]), minlength=len(seen))
        cells = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(seen[cells])], ["cell", "n"])

    cells = training.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((vocabulary.rows, CLASSES))
    counts.reshape(-1)[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    room = counts.sum(axis=1) + SMOOTHING
    evidence = np.log((counts / vocabulary.class_shares + SMOOTHING) / room[:, None]).astype(np.float32)
    trust = np.full(FEATURES, FIRST_TRUST)
    for _ in range(rounds if vocabulary.tokens else 0):
        sums = dict(training.mapInArrow(_slopes(vocabulary, evidence, room, trust), "place int, part double")
                    .groupBy("place").agg(F.sum("part")).collect())
        slope, bend = np.split(np.array([sums[i] for i in range(FEATURES * (FEATURES + 1))]), [FEATURES])
        # Some tokens' worth of belief in the first trust keeps a tiny corpus from throwing it far off.
        trust = trust + np.linalg.solve(bend.reshape(FEATURES, FEATURES) + 100 * np.eye(FEATURES), slope - 100 * (trust - FIRST_TRUST))
    kinds = np.repeat(trust, (vocabulary.word_rows, CLASS_PAIRS, CLASS_PAIRS))
    return evidence * kinds[:, None].astype(np.float32)


def _slopes(vocabulary: Vocabulary, evidence: np.ndarray, room: np.ndarray, trust: np.ndarray):
    """A task's part of the log-likelihood's slope in each feature's trust, and of how it bends.

    A token isn't evidence for itself: what it added to the counts is taken off first."""
    bias, shares = _bias(vocabulary), vocabulary.class_shares

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, bend = np.zeros(FEATURES), np.zeros((FEATURES, FEATURES))
        for batch in batches:
            for _, _, data, bounds in text_slices(batch.column(0)):
                _, _, classes, rows = _sequence(data, bounds, vocabulary)
                for low in range(0, len(classes), STEP_TOKENS):
                    own, each = classes[low : low + STEP_TOKENS], np.arange(len(classes[low : low + STEP_TOKENS]))
                    marks = np.stack([evidence[r[low : low + STEP_TOKENS]] for r in rows])
                    for k, row in enumerate(rows):
                        others = np.exp(marks[k, each, own].astype(float)) - 1 / (shares[own] * room[row[low : low + STEP_TOKENS]])
                        marks[k, each, own] = np.log(np.maximum(others, SMOOTHING / room[row[low : low + STEP_TOKENS]]))
                    chances = bias + sum(t * m for t, m in zip(trust.astype(np.float32), marks, strict=True))
                    np.exp(chances, out=chances)
                    chances /= chances.sum(axis=1, keepdims=True)
                    weighted = marks * chances
                    mean = weighted.sum(axis=2)
                    slope += (marks[:, each, own] - mean).sum(axis=1)
                    bend += weighted.reshape(FEATURES, -1) @ marks.reshape(FEATURES, -1).T - mean @ mean.T
        parts = np.concatenate((slope, bend.reshape(-1)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)), pa.array(parts)], ["place", "part"])
    return run


def _scorer(vocabulary: Vocabulary, weights: np.ndarray):
    bias = _bias(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        keys, counts = vocabulary.words, vocabulary.counts
        for batch in batches:
            for first, end, data, bounds in text_slices(batch.column(2)):
                n = end - first
                tokens, at, classes, rows = _sequence(data, bounds, vocabulary)
                chances = np.concatenate([
                    _class_chances([r[low : low + STEP_TOKENS] for r in rows], weights, bias)[
                        np.arange(len(classes[low : low + STEP_TOKENS])), classes[low : low + STEP_TOKENS]]
                    for low in range(0, len(tokens), STEP_TOKENS)])
                by_class = np.log10(chances.astype(np.float64)) - vocabulary.class_room[classes]
                known = np.zeros(len(tokens), bool)
                seen = np.zeros(len(tokens), np.int64)
                if len(keys):
                    place = np.minimum(np.searchsorted(keys, tokens), len(keys) - 1)
                    known = keys[place] == tokens
                    seen[known] = counts[place[known]]
                rare = np.concatenate(([0], np.cumsum(~known)))[at].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), batch.column(0).slice(first, n), batch.column(1).slice(first, n),
                    pa.array(np.diff(at)), pa.array(np.add.reduceat(known.astype(np.int64), at[:-1])),
                    pa.array(np.add.reduceat(np.log10(seen + 1.0), at[:-1])), pa.array(np.add.reduceat(by_class, at[:-1])),
                    pa.ListArray.from_arrays(rare, tokens[~known].view(np.int64)),
                ], ["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "classes", "rare"])
                row += n
    return run
