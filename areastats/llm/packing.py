"""Packing documents into training sequences of near-equal length by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm.hashing import text_slices
from areastats.llm.tokens import encoder
from areastats.llm.worker_memory import releasing

END_ID = 1
CAPACITY = 2048
# Documents are cut into parts of a quarter sequence at most, so that there are enough to balance.
PARTS = 4
# Sequences that are balanced against each other at a time.
WINDOWS = 256
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cut documents into pieces and pack these into sequences of at most `capacity` ids.

    A document is its token ids and `end_id`. Returns a row per piece: `doc_id`, `start` (its
    document's ids before it), `length`, `ids_crc32` (of its ids as little-endian 32-bit integers),
    `doc_tokens` (ids of the document), `sequence_id` and `offset` (in its sequence, without gaps).

    Each task packs the documents of its own partition, some hundred sequences at a time, so nothing
    is shuffled and no source or group of copies can fill a task. Sequence ids are unique, not dense.
    A null or empty text is one piece with `end_id` alone. Repeated rows are packed each time, under
    the same id. A null id stays null. Other columns play no part."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(releasing(_packer(tokenizer, capacity, end_id)), SCHEMA)


def _packer(tokenizer: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        base, sequences = TaskContext.get().partitionId() << 36, 0
        waiting, held = [], 0
        for batch in batches:
            for first, end, data, bounds in text_slices(batch.column(1)):
                ids, at = encode(data, bounds, end_id)
                doc_ids = batch.column(0).slice(first, end - first).to_pylist()
                for i, doc_id in enumerate(doc_ids):
                    own = ids[at[i] : at[i + 1]]
                    for start, part in _parts(own, capacity):
                        waiting.append((doc_id, start, len(part), zlib.crc32(part), len(own)))
                        held += len(part)
                        if held >= WINDOWS * capacity:
                            out, used = _packed(waiting, capacity, base + sequences)
                            sequences += used
                            waiting, held = [], 0
                            yield out
        if waiting:
            yield _packed(waiting, capacity, base + sequences)[0]
    return run


def _parts(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Whole sequences first, then parts of a fraction of one."""
    whole = len(ids) // capacity * capacity
    for start in range(0, whole, capacity):
        yield start, ids[start : start + capacity]
    step = max(1, capacity // PARTS)
    for start in range(whole, len(ids), step):
        yield start, ids[start : start + step]


def _packed(parts: list[tuple], capacity: int, base: int) -> tuple[pa.RecordBatch, int]:
    lengths = np.array([p[2] for p in parts], np.int64)
    window, n = balanced_windows(lengths, capacity)
    order = np.argsort(window, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.searchsorted(window[order], window[order])
    offset = before - before[first]
    columns = list(zip(*(parts[i] for i in order), strict=True))
    arrays = [pa.array(c, pa.int64()) for c in columns] + [pa.array(window[order] + base), pa.array(offset)]
    return pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]), n


def balanced_windows(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """A window for each part, so that no window holds more than `capacity`, and the number of windows.

    Parts of full length stand alone. The others start with as few windows as their total allows; the
    number rises while any window is too full."""
    window = np.zeros(len(lengths), np.int64)
    full = lengths == capacity
    window[full] = np.arange(full.sum())
    used, rest = int(full.sum()), np.flatnonzero(~full)
    if not len(rest):
        return window, used
    n = max(1, -(-int(lengths[rest].sum()) // capacity))
    while True:
        own = difference(lengths[rest], n)
        if np.bincount(own, lengths[rest], n).max() <= capacity:
            window[rest] = used + own
            return window, used + n
        n += 1


def difference(sizes: np.ndarray, n: int) -> np.ndarray:
    """Deal `sizes` out to n windows by multiway differencing; returns each one's window.

    Every size starts as a partition with one filled window. The two partitions with the largest
    spread are merged, the fullest windows of one with the emptiest of the other, until one is left."""
    heap, merges = [], []
    for i, size in enumerate(sizes.tolist()):
        sums = np.zeros(n, np.int64)
        sums[0] = size
        heap.append((-size if n > 1 else 0, i, sums))
    heapq.heapify(heap)
    node = len(sizes)
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heap[0]
        sums = left + right[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        sums -= sums[-1]
        merges.append((a, b, order))
        heapq.heapreplace(heap, (-int(sums[0]), node, sums))
        node += 1
    places = {heap[0][1]: np.arange(n)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        final = places.pop(len(sizes) + k)
        own = np.empty(n, np.int64)
        own[order] = final
        places[a], places[b] = own, own[::-1]
    return np.array([places[i][0] for i in range(len(sizes))], np.int64)
