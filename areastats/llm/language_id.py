"""Language identification by a string kernel.

The kernel of two texts is the share of letter n-grams that both have, averaged over n = 1, 2, 3
(a blended spectrum of presence). Nyström landmarks stand in for the training texts, and one ridge
regression per language tells it from the rest. As the kernel is linear in the n-grams' presence, the
landmarks' weights fold into one table, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.llm.hashing import mix, text_slices
from areastats.llm.worker_memory import free_memory

UNKNOWN = "und"
# Labelled documents per language that the classifier is fitted on, about; statistics need no more.
SAMPLE = 400
LANDMARKS = 256
# A text is in none of the known languages if it scores less than this part of what all but one in a
# thousand held-out texts reach. Texts of a language left out of training mostly score a third.
SCORE_MARGIN = 0.7
RIDGE = 1e-3
# Hashed n-grams of 1, 2 and 3 letters.
SIZES = (1 << 8, 1 << 12, 1 << 13)
_ROWS = 256

# Everything between letters reads as one blank; bytes beyond ASCII are parts of letters.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """A weight for each n-gram and language."""

    languages: list[str]
    weights: np.ndarray

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return _kernel_features(data, bounds) @ self.weights


def held_out(id_column: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of a document's id, as text, falls into `part` of `parts`. A missing id counts as ''."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % parts == part


def train_language_model(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                         id_column: str = "doc_id", sample: int = SAMPLE, landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on about `sample` labelled documents per language, chosen by a hash of their ids and texts.

    Rows without a language or text teach nothing. Without any labelled row the model knows no language."""
    rows = docs.select(F.col(text_column).cast("string").alias("text"), F.col(lang_column).cast("string").alias("lang"),
                       F.xxhash64(id_column, text_column).alias("draw")).where("lang is not null and text is not null")
    counts = rows.groupBy("lang").count().collect()
    if not counts:
        return LanguageModel([], np.zeros((sum(SIZES), 0), np.float32))
    # An Arrow table becomes a data frame without Python workers, which rows would need.
    limits = docs.sparkSession.createDataFrame(pa.table({
        "lang": [lang for lang, _ in counts], "most": [int(min(1.0, sample / n) * (1 << 31)) for _, n in counts]}))
    chosen = rows.join(F.broadcast(limits), "lang").where(F.pmod("draw", F.lit(1 << 31)) < F.col("most"))
    chosen = chosen.orderBy("lang", "draw").select("text", "lang").toArrow()
    labels = np.array(chosen["lang"].to_pylist())
    features = np.concatenate([
        _kernel_features(data, bounds) for chunk in chosen["text"].chunks for _, _, data, bounds in text_slices(chunk, rows=_ROWS)])
    return fit(features, labels, landmarks)


def fit(features: np.ndarray, labels: np.ndarray, landmarks: int) -> LanguageModel:
    languages = sorted(set(labels.tolist()))
    pick = np.random.Generator(np.random.PCG64(5)).permutation(len(labels))[:landmarks]
    marks = features[pick]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    strong = values > 1e-6 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    mapped = (features @ marks.T).astype(np.float64) @ root
    wanted = (labels[:, None] == np.array(languages)[None, :]).astype(np.float64)
    # Languages weigh alike, however many documents each has.
    weight = (1 / wanted.sum(axis=0))[np.argmax(wanted, axis=1)][:, None]
    solved = np.linalg.solve(mapped.T @ (weight * mapped) + RIDGE * np.eye(mapped.shape[1]), mapped.T @ (weight * wanted))
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> Column:
    """A struct column `lang_pred`, `score` (0 to 1) for each text; `und` and 0 if it is null or has no letter."""
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for first, end, data, bounds in text_slices(texts, rows=_ROWS):
            marks = model.score(data, bounds)
            for i, text in enumerate(texts.slice(first, end - first).to_pylist()):
                known = len(model.languages) and text and any(map(str.isalpha, text))
                best = int(np.argmax(marks[i])) if known else -1
                names.append(model.languages[best] if known else UNKNOWN)
                scores.append(float(np.clip(marks[i, best], 0, 1)) if known else 0.0)
        free_memory()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # Spark works a deterministic function out again for each filter on its result, in one more Python worker.
    return predict.asNondeterministic()(docs[text_column].cast("string"))


def least_score(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", id_column: str = "doc_id") -> float:
    """The least score of a text in a known language, set on labelled documents that the model didn't learn from.

    Without such documents it is 0."""
    out = held_out(F.col(id_column), 4, 2)
    test = docs.where(out & F.col(lang_column).isNotNull())
    found = test.select(F.col(lang_column).alias("lang"), identify_languages(
        test, train_language_model(docs.where(~out), text_column, lang_column, id_column), text_column).alias("found"))
    reached = found.where("found.lang_pred = lang").agg(F.percentile_approx("found.score", 0.001)).first()[0]
    return SCORE_MARGIN * (reached or 0.0)


def _kernel_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per text whose products with others are the kernel: presence of each hashed n-gram, scaled."""
    n = len(bounds) - 1
    letters = _FOLD[data].astype(np.uint64)
    text = np.repeat(np.arange(n), np.diff(bounds))
    out, grams = [], np.zeros(len(letters), np.uint64)
    for k, size in enumerate(SIZES):
        grams = grams[: max(0, len(letters) - k)] * np.uint64(256) + letters[k:]
        present = np.zeros((n, size), np.float32)
        whole = text[: len(grams)] == text[k:]
        places = grams if k == 0 else mix(grams) % np.uint64(size)
        present[text[: len(grams)][whole], places[whole].astype(np.int64)] = 1
        out.append(present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1) * len(SIZES)))
    return np.concatenate(out, axis=1)
