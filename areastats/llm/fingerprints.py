"""Document fingerprints: the smallest shingle hashes of a text, a bottom-k sketch.

A fingerprint is a string of eight base64 letters per hash, in ascending order. It is the same for
equal texts, and the fingerprint of several texts together follows from theirs alone.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.llm.hashing import hash_shingles, hash_words, text_slices

SKETCH_SIZE = 128
_BYTES = 6
_RANGE = float(1 << (8 * _BYTES))


def sketch_texts(texts: pa.Array, size: int = SKETCH_SIZE) -> list[str]:
    """The fingerprint of each text. A null or empty text, or one without words, has an empty one."""
    out = []
    for first, end, data, bounds in text_slices(texts):
        shingles, sets = hash_shingles(hash_words(data, bounds))
        for i in range(end - first):
            out.append(_write(np.unique(shingles[sets[i] : sets[i + 1]][: 2 * size] >> np.uint64(64 - 8 * _BYTES))[:size]))
    return out


def _write(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - _BYTES :].tobytes()).decode()


def _read(fingerprint: str | None) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint or ""), np.uint8).reshape(-1, _BYTES)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, 8 - _BYTES :] = raw
    return wide.reshape(-1).view(">u8").astype(np.uint64)


def merge(fingerprints: list[str | None], size: int = SKETCH_SIZE) -> str:
    """The fingerprint of the union of several shingle sets."""
    parts = [_read(f) for f in fingerprints]
    return _write(np.unique(np.concatenate(parts))[:size]) if parts else ""


def resemblance(a: str | None, b: str | None, size: int = SKETCH_SIZE) -> float:
    """Estimated Jaccard similarity, 0 to 1; exact while both sets together fit a sketch. Two empty sets are alike."""
    if (a or "") == (b or ""):
        return 1.0
    x, y = _read(a), _read(b)
    both = np.unique(np.concatenate((x, y)))[:size]
    return float(np.isin(both, x, assume_unique=True).__and__(np.isin(both, y, assume_unique=True)).mean())


def distinct_shingles(a: str | None, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below the sketch size."""
    x = _read(a)
    return float(len(x)) if len(x) < size else (size - 1) / ((float(x[size - 1]) + 1) / _RANGE)


def containment(a: str | None, b: str | None, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the shingles of `a` that `b` has too; an empty text is contained in any."""
    if not a:
        return 1.0
    shared = resemblance(a, b, size) * distinct_shingles(merge([a, b], size), size)
    return min(1.0, shared / distinct_shingles(a, size))


def add_fingerprints(rows: DataFrame, texts: dict[str, str], size: int = SKETCH_SIZE) -> DataFrame:
    """Add the fingerprint of each text column: `texts` maps a new column's name to its text column."""
    @F.arrow_udf("string")
    def sketch(column: pa.Array) -> pa.Array:
        return pa.array(sketch_texts(column, size), pa.string())

    return rows.withColumns({name: sketch(F.col(text).cast("string")) for name, text in texts.items()})


def likeness(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """`resemblance` of two fingerprint columns."""
    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([resemblance(i, j, size) for i, j in zip(x, y, strict=True)], dtype=float)

    return compare(a, b)
