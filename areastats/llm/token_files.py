"""Token ids of a corpus in binary files, with constant-time access to any document.

A shard file holds, in this order:

* the ids of its documents in ascending order of their keys, two bytes each where the vocabulary
  allows it and else four, little-endian, every document followed by the end id;
* the index: numpy arrays one after another;
* a JSON description of the arrays, its length as four bytes, and the letters IDS1.

The index maps a document's key to its first record by a minimal perfect hash, checks a stored
fingerprint, and gives the record's place among the ids. A manifest table lists the shards.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.llm.hashing import text_slices
from areastats.llm.perfect_hash import PerfectHash, fingerprints
from areastats.llm.tokens import encoder

END_ID = 1
MAGIC = b"IDS1"
READ_IDS = 1 << 21
MANIFEST = "shard int, path string, first_key long, last_key long, n_docs long, n_ids long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode all texts and write their ids to shard files under `folder`, a path all executors reach.

    Returns the manifest, which is stored in the folder as well: a row per shard, with `start` (ids in
    all shards before it). Shards follow each other in ascending key order. A task that is repeated
    writes a new file, and the manifest names the one that counts.

    A null or empty text is one end id. Rows repeated under one key are records in a row, all found by
    that key. Rows with a null key come first; scans return them, look-ups can't. Other columns play
    no part. An empty table gives an empty manifest."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(_shard_writer(folder, tokenizer, end_id), MANIFEST)
    path = f"{folder}/manifest"
    shards.write.parquet(path)
    shards = docs.sparkSession.read.schema(MANIFEST).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every record of the files, looked up by its key: `doc_id`, `start` (ids before it in the corpus),
    `n_tokens` and `ids_crc32` (of its ids as little-endian 32-bit integers)."""
    n = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(n, "shard").select("path", "start").mapInArrow(
        _shard_reader, "doc_id long, start long, n_tokens long, ids_crc32 long")


class TokenShard:
    """One open shard file."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(place)
        size = self.file.size()
        tail = self.file.read_at(8, size - 8)
        if tail[4:] != MAGIC:
            raise ValueError(f"{path} is no token file")
        n = int.from_bytes(tail[:4], "little")
        about = json.loads(self.file.read_at(n, size - 8 - n))
        self.type = np.dtype(about["type"])
        at, self.index = about["index_at"], {}
        for name, kind, count in about["arrays"]:
            width = np.dtype(kind).itemsize * count
            self.index[name] = np.frombuffer(self.file.read_at(width, at), kind)
            at += width
        self.hash = PerfectHash(self.index["bits"], self.index["before"], self.index["levels"])

    def records(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First record and number of records of each key; a key that isn't here has none."""
        keys = keys.astype(np.int64).view(np.uint64)
        slot = self.hash.numbers(keys)
        known = slot >= 0
        known[known] = self.index["fingerprint"][slot[known]] == fingerprints(keys[known])
        first, count = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        first[known], count[known] = self.index["first"][slot[known]], self.index["count"][slot[known]]
        return first, count

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids from `start` up to `end` of this shard, as 32-bit integers."""
        width = self.type.itemsize
        return np.frombuffer(self.file.read_at((end - start) * width, start * width), self.type).astype("<u4")

    def tokens(self, key: int) -> list[np.ndarray]:
        """The ids of every document stored under `key`."""
        (first,), (count,) = self.records(np.array([key]))
        bounds = self.index["bounds"]
        return [self.ids(int(bounds[r]), int(bounds[r + 1])) for r in range(first, first + count)]


def _shard_writer(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encode = encoder(tokenizer)
        kind = "<u2" if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        store, place = fs.FileSystem.from_uri(folder)
        name = f"shard-{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        out, keys, lengths = None, [], []
        for batch in batches:
            for first, end, data, bounds in text_slices(batch.column(1)):
                if out is None:
                    store.create_dir(place, recursive=True)
                    out = store.open_output_stream(f"{place}/{name}")
                ids, at = encode.encode(data, bounds, end_id)
                out.write(ids.astype(kind))
                keys.append(batch.column(0).slice(first, end - first))
                lengths.append(np.diff(at))
        if out is None:
            return
        keys = pa.chunked_array(keys)
        missing, keys = keys.null_count, keys.drop_null().to_numpy()
        bounds = np.concatenate(([0], np.cumsum(np.concatenate(lengths))))
        _write_index(out, kind, keys, missing, bounds)
        out.close()
        ends = (int(keys[0]), int(keys[-1])) if len(keys) else (None, None)
        row = (task.partitionId(), f"{folder}/{name}", *ends, len(bounds) - 1, int(bounds[-1]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.string(), *[pa.int64()] * 4), strict=True)],
            ["shard", "path", "first_key", "last_key", "n_docs", "n_ids"])
    return run


def _write_index(out, kind: str, keys: np.ndarray, missing: int, bounds: np.ndarray) -> None:
    """`keys` are sorted and belong to the records after the `missing` first ones."""
    distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
    distinct = distinct.astype(np.int64).view(np.uint64)
    perfect = PerfectHash.build(distinct)
    slot = perfect.numbers(distinct)
    index = {"bounds": bounds.astype("<i8"), "keys": keys.astype("<i8"), "bits": perfect.bits,
             "before": perfect.before, "levels": perfect.levels}
    for name, values in (("fingerprint", fingerprints(distinct)), ("first", first + missing), ("count", count)):
        index[name] = np.zeros(len(distinct), np.uint32)
        index[name][slot] = values
    for values in index.values():
        out.write(np.ascontiguousarray(values))
    about = json.dumps({"type": kind, "index_at": int(bounds[-1]) * np.dtype(kind).itemsize,
                        "arrays": [(k, v.dtype.str, len(v)) for k, v in index.items()]}).encode()
    out.write(about + len(about).to_bytes(4, "little") + MAGIC)


def _shard_reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = TokenShard(row["path"])
            bounds, keys = shard.index["bounds"], shard.index["keys"]
            missing = len(bounds) - 1 - len(keys)
            distinct = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
            first, count = shard.records(distinct)
            names = [None] * missing + np.repeat(distinct, count).tolist()
            records = np.concatenate((np.arange(missing), np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())))
            i = 0
            while i < len(records):
                low = int(bounds[records[i]])
                j = max(i + 1, int(np.searchsorted(bounds[records], low + READ_IDS)))
                ids = shard.ids(low, int(bounds[records[j - 1] + 1]))
                at, to = bounds[records[i:j]] - low, bounds[records[i:j] + 1] - low
                yield pa.RecordBatch.from_arrays([
                    pa.array(names[i:j], pa.int64()), pa.array(row["start"] + low + at), pa.array(to - at),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at, to, strict=True)], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])
                i = j
