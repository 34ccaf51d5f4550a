"""Near duplicates: documents whose sets of five-word shingles are nearly the same.

SuperMinHash signatures are cut into bands; documents that agree in a band are compared on their
full shingle sets, and the links found are grouped by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.llm.components import connected_components
from areastats.llm.hashing import hash_shingles, hash_words, mix, text_slices
from areastats.llm.scratch import stored
from areastats.llm.superminhash import band_keys, signatures
from areastats.llm.worker_memory import free_memory, releasing

SIGNATURE_WIDTH = 100
BAND_ROWS = 5
# What one comparison of a bucket may hold; larger buckets are compared block by block.
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 1 << 20
# One in so many members of a large bucket is compared with all others first; at least a few are.
MEMBERS_PER_GUIDE = 64
LEAST_GUIDES = 4
_COLUMNS_AT_ONCE = 4096
# Groups of so many bytes are worth the time that freeing their memory takes.
_LARGE_GROUP = 1 << 22


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 85, width: int = SIGNATURE_WIDTH, band_rows: int = BAND_ROWS) -> DataFrame:
    """Group documents that are linked, directly or over others, by a Jaccard similarity of `percent`.

    Returns a row for every row of `docs`: `doc_id`, `n_shingles` (size of its shingle set),
    `component_id` (smallest id of its group, or its own) and `kept` (true for that smallest id).

    With the default signature a pair right at 85 % misses every band once in 100,000 pairs, and a
    closer pair far more rarely. Every link is confirmed on full sets, so no false one gets through.

    Texts with equal sets are one class, and only its smallest id is compared. A bucket's pairs are
    compared by one matrix product within a task, which returns links that span its groups, not all
    pairs. A bucket too large for a task is cut into blocks, each compared within itself and with a
    few members of the whole bucket, its guides. As copies of one text hang together over the guides,
    what is left are the members outside the bucket's largest group: these are compared with all
    others, so no link is lost. A set is thus sent about twice, however large the bucket; only where
    many thousand members are linked with nothing is it sent once for each block of those.

    A null or empty text has no shingles and is linked with nothing. A row without an id can't be
    named by others: it is left out of all groups, with a null component, and kept. Rows repeated
    under one id stay or go together; if their texts differ, the id links them. Other columns play
    no part."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(docs.mapInArrow(releasing(_signer(width, band_rows)),
                                    "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    named = signed.where("doc_id is not null and n_shingles > 0")
    classes = named.groupBy("set_a", "set_b").agg(F.min_by(F.struct("doc_id", "n_shingles", "bands"), "doc_id").alias("first"))
    classes = stored(classes.select("set_a", "set_b", "first.*"), "classes")
    grouped = _groups(docs, classes, percent)
    classes = classes.join(grouped, classes.doc_id == grouped.node, "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("component_id"))
    return (
        signed.drop("bands").join(classes, ["set_a", "set_b"], "left")
        .withColumn("component_id", F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component_id")), "doc_id"))
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _groups(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The group of every class that is linked with another: `node`, `component`."""
    banded = classes.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = stored(
        banded.groupBy("band")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"),
             F.bit_xor(F.xxhash64("doc_id")).alias("who"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("who_else"))
        .where("n > 1")
        .groupBy("n", "who", "who_else").agg(F.min("band").alias("band"), F.max("size").alias("size"))
        .select("band", "n", _blocks(F.col("n"), F.col("size")).alias("blocks")), "buckets")
    members = banded.join(buckets, "band")
    guides = F.greatest(F.lit(LEAST_GUIDES), F.col("n") / F.col("blocks") / MEMBERS_PER_GUIDE)
    is_guide = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(3)), F.col("n")) < guides)
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    first = members.select("doc_id", "band", F.explode(F.when(is_guide, every).otherwise(F.array(_deal("blocks")))).alias("pair"))
    grouped = connected_components(_compare(docs, first, percent))
    large = buckets.where("blocks > 1").select("band")
    if large.isEmpty():
        return grouped
    rest = stored(_outside_largest_group(banded.join(large, "band"), grouped), "rest")
    if rest.isEmpty():
        return grouped
    found = _compare(docs, rest, percent)
    return connected_components(grouped.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found))


def _blocks(n: Column, size: Column) -> Column:
    return F.ceil(F.greatest(n / BLOCK_DOCUMENTS, size / BLOCK_SHINGLES))


def _deal(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col(blocks))


def _outside_largest_group(members: DataFrame, grouped: DataFrame) -> DataFrame:
    """Pairs of blocks that compare each member outside its bucket's largest group with all other members.

    Members of the largest group lie in the first blocks, the others in the blocks after them. Every
    two blocks meet, but for two of the first."""
    members = members.join(grouped, members.doc_id == grouped.node, "left").select(
        "doc_id", "band", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    groups = members.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    sizes = groups.groupBy("band").agg(
        F.max_by(F.struct("component", "n", "size"), F.struct("n", "component")).alias("top"),
        F.sum("n").alias("n"), F.sum("size").alias("size")).where("n > top.n")
    sizes = sizes.select("band", F.col("top.component").alias("top"), _blocks(F.col("top.n"), F.col("top.size")).alias("inner"),
                         _blocks(F.col("n") - F.col("top.n"), F.col("size") - F.col("top.size")).alias("outer"))
    in_top = F.col("component") == F.col("top")
    own = F.when(in_top, _deal("inner")).otherwise(F.col("inner") + _deal("outer"))
    total = F.col("inner") + F.col("outer")
    met = F.sequence(F.when(in_top, F.col("inner")).otherwise(F.lit(0)).cast("long"), total - 1)
    return members.join(sizes, "band").withColumn("own", own).select("doc_id", "band", F.explode(F.transform(
        met, lambda other: F.least("own", other) * total + F.greatest("own", other))).alias("pair"))


def _compare(docs: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between documents that share a place (`band`, `pair`), enough of them to join each group."""
    places = places.groupBy("doc_id").agg(F.collect_list(F.struct("band", "pair")).alias("places"))
    rows = docs.join(places, "doc_id").mapInArrow(releasing(_placer), "band long, pair long, doc_id long, shingles array<long>")
    return rows.groupBy("band", "pair").applyInArrow(_linker(percent), "a long, b long")


def _signer(width: int, band_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_slices(batch.column(1)):
                shingles, sets = hash_shingles(hash_words(data, bounds))
                keys = band_keys(signatures(shingles, sets, width), band_rows)
                lists = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first),
                    pa.array(np.diff(sets)),
                    *(pa.array(x.view(np.int64)) for x in _digests(shingles, sets)),
                    pa.ListArray.from_arrays(lists, keys.reshape(-1).view(np.int64)),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _digests(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set, equal for equal sets."""
    out = []
    for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(salt)), dtype=np.uint64)))
        out.append(sums[bounds[1:]] - sums[bounds[:-1]])
    return out[0], out[1]


def _placer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of documents, once for each comparison that they take part in."""
    for batch in batches:
        ids, places = batch.column(0), batch.column(2)
        for first, end, data, bounds in text_slices(batch.column(1)):
            shingles, sets = hash_shingles(hash_words(data, bounds))
            for i in range(first, end):
                if not len(own := shingles[sets[i - first] : sets[i - first + 1]]):
                    continue
                at = places.slice(i, 1).flatten()
                step = max(1, BLOCK_SHINGLES // len(own))
                for k in range(0, len(at), step):
                    part = at.slice(k, step)
                    n = len(part)
                    yield pa.RecordBatch.from_arrays([
                        part.field("band"), part.field("pair"), pa.array(np.full(n, ids[i].as_py())),
                        pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(own), np.tile(own, n).view(np.int64)),
                    ], ["band", "pair", "doc_id", "shingles"])


def _linker(percent: int):
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        lists = group.column("shingles").combine_chunks()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        a, b = spanning_links(ids, lists.flatten().to_numpy(), sizes, percent)
        if group.nbytes > _LARGE_GROUP:
            free_memory()
        return pa.table({"a": pa.array(a), "b": pa.array(b)})
    return run


def spanning_links(ids: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all sets of a group exactly; returns links from each linked id to the first of its group.

    Shared shingles are counted for all pairs at once, as the product of a 0/1 matrix with itself;
    shingles that a single set has can't be shared and are left out."""
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, column, seen = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = seen > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for low in range(0, int(shared.sum()), _COLUMNS_AT_ONCE):
        i, j = np.searchsorted(column, (low, low + _COLUMNS_AT_ONCE))
        has = np.zeros((len(ids), min(_COLUMNS_AT_ONCE, int(shared.sum()) - low)), np.float32)
        has[owner[i:j], column[i:j] - low] = 1
        common += has @ has.T
    linked = (100 + percent) * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(linked, True)
    group = np.arange(len(ids))
    while True:
        least = np.where(linked, group[None, :], len(ids)).min(axis=1)
        least = least[least]
        if (least == group).all():
            break
        group = least
    moved = group != np.arange(len(ids))
    return ids[moved], ids[group[moved]]
