"""Trie of conversation openings: how many conversations share their first turns, and what sharing saves.

A node stands for a distinct sequence of first turns and goes by two 64-bit digests of it, so texts are
hashed where they are read and never shuffled. A node belongs to the smallest conversation that starts
with it. Conversations are dealt into shards; each puts its nodes into a table by minimal perfect
hashing and adds up what lies below them, from the deepest turns to the root. The shards' sums add up to
the whole trie's, as each node counts in its own conversation's shard only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.llm.hashing import mix
from areastats.llm.mixing import count_words
from areastats.llm.perfect_hash import PerfectHash
from areastats.llm.scratch import stored

SHARD_ROWS = 1 << 20
# Parents with so many children at least, relative to all nodes, go to every task: no more than this number has them.
WIDE_PARENTS = 1 << 14
NODE = ["depth", "a", "b"]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns (role and text), from the empty one on.

    `conv_id` is the smallest conversation that starts with it, `depth` its number of turns,
    `parent_conv_id` that of the sequence without its last turn, or null. `n_convs` counts conversations
    that start with it, `n_children` and `n_leaves` the sequences one turn longer and the childless ones
    below (itself, if it is one). `saved_tokens` are the words that needn't be worked out again when
    openings are shared: for it and all below, the last turn's words times the conversations beyond the
    first. `ends_sha256` is the hash of the ids of conversations that end there, ascending and comma-joined.

    Turns are ordered by `turn_column`, null first; turns that tie, by a hash of their content, so repeated
    ones follow each other. A null role or text is empty. Rows without a conversation id are left out.
    `conversations` may name conversations that have no turns; they start and end at the root. Without
    any conversation there are no nodes.

    A conversation is put in order by one task, and its turns' digests, some 60 bytes each, share a shard."""
    paths = stored(_paths(turns, conversations, id_column, turn_column, role_column, text_column), "openings")
    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("ending"),
        F.first("n_words").alias("n_words"))
    nothing = F.lit(None).cast("long")
    rows = paths.select("conv_id", *NODE, "up_a", "up_b", nothing.alias("n_convs"), nothing.alias("leaf"), nothing.alias("saved"))
    rows = rows.union(nodes.select(
        "conv_id", *NODE, nothing, nothing, "n_convs", (F.col("ending") == F.col("n_convs")).cast("long"),
        (F.col("n_convs") - 1) * F.col("n_words")))
    shards = 1 + paths.count() // SHARD_ROWS
    sums = rows.repartition(max(shards, int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "conv_id").mapInArrow(
        _add_up, "depth int, a long, b long, up_a long, up_b long, conv_id long, up_conv_id long, n_convs long, "
                 "n_children long, n_leaves long, saved_tokens long, ends string")
    ends = _end_hashes(paths.where("ends").select(*NODE, "conv_id"))
    whole = stored(
        sums.unionByName(ends, allowMissingColumns=True).groupBy(*NODE).agg(
            *[F.max(c).alias(c) for c in ("up_a", "up_b", "conv_id", "up_conv_id", "n_convs", "ends")],
            *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]), "nodes")
    return _with_parents(whole).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _paths(turns: DataFrame, conversations: DataFrame | None, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """A row for each conversation and each number of first turns, 0 included, with the digests of these turns."""
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    digests = [F.xxhash64(F.lit(salt), *content) for salt in (1, 2)]
    own = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv_id"), F.lit(1).alias("kind"), F.col(turn).alias("turn"),
        digests[0].alias("x"), digests[1].alias("y"), count_words(F.col(text)).alias("n_words"))
    known = own.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.where(F.col(conv).isNotNull()).select(F.col(conv).cast("long")))
    nothing = F.lit(0).cast("long")
    starts = known.distinct().select("conv_id", F.lit(0), F.lit(None).cast(own.schema["turn"].dataType), nothing, nothing, nothing)
    order = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = own.union(starts).withColumn("depth", F.row_number().over(order) - 1)
    mark = lambda salt: F.when(F.col("depth") > 0, F.xxhash64(F.lit(salt), "depth", "x", "y")).otherwise(nothing)
    joined = placed.withColumns({"a": F.bit_xor(mark(1)).over(so_far), "b": F.bit_xor(mark(2)).over(so_far)})
    return joined.select("conv_id", *NODE, F.lag("a").over(order).alias("up_a"), F.lag("b").over(order).alias("up_b"),
                         "n_words", F.lead("depth").over(order).isNull().alias("ends"))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A shard's part of every node that its conversations pass: sums over the nodes below that belong to them.

    Rows with `n_convs` are nodes that belong to the row's conversation, the others are places on paths."""
    held = [b for b in batches if len(b)]
    if not held:
        return
    rows = pa.Table.from_batches(held).combine_chunks()
    conv, depth, a, b = (rows[c].to_numpy() for c in ("conv_id", *NODE))
    node = rows["n_convs"].is_valid().to_numpy()
    table = SlotTable(a, b, depth)
    slot, n = table.slots(a, b, depth), table.size
    below = ~node & (depth > 0)
    up_a, up_b = (rows[c].filter(pa.array(below)).to_numpy() for c in ("up_a", "up_b"))
    parent = np.full(n, -1)
    parent[slot[below]] = table.slots(up_a, up_b, depth[below] - 1)
    own, owner, n_convs = slot[node], np.full(n, -1), np.zeros(n, np.int64)
    owned = np.zeros(n, bool)
    owned[own], owner[own] = True, conv[node]
    leaves, saved, children = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for total, name in ((n_convs, "n_convs"), (leaves, "leaf"), (saved, "saved")):
        total[own] = rows[name].filter(pa.array(node)).to_numpy()
    inner = own[parent[own] >= 0]
    np.add.at(children, parent[inner], 1)
    by_depth = np.argsort(table.depth, kind="stable")
    edges = np.searchsorted(table.depth[by_depth], np.arange(1, int(depth.max()) + 2))
    for low, high in zip(edges[-2::-1], edges[:0:-1], strict=True):
        level = by_depth[low:high]
        for total in (leaves, saved):
            np.add.at(total, parent[level], total[level])
    known = lambda at, there: pa.array(np.where(there, owner[at], 0), mask=~there)
    up = np.maximum(parent, 0)
    rooted = parent < 0
    yield pa.RecordBatch.from_arrays([
        pa.array(table.depth.astype(np.int32)), pa.array(table.a), pa.array(table.b),
        pa.array(table.a[up], mask=rooted), pa.array(table.b[up], mask=rooted), known(np.arange(n), owned), known(up, owned[up] & ~rooted),
        pa.array(n_convs), pa.array(children), pa.array(leaves), pa.array(saved), pa.nulls(n, pa.string()),
    ], [*NODE, "up_a", "up_b", "conv_id", "up_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"])


class SlotTable:
    """Slots from 0 on for distinct nodes, by minimal perfect hashing of one key for each."""

    def __init__(self, a: np.ndarray, b: np.ndarray, depth: np.ndarray):
        order = np.lexsort((b, a, depth))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0) | (np.diff(depth[order]) != 0)
        distinct = order[new]
        self.size, self.salt = len(distinct), 0
        while len(np.unique(keys := self._keys(a[distinct], b[distinct], depth[distinct]))) < self.size:
            self.salt += 1
        self.hash = PerfectHash.build(keys)
        at = self.hash.numbers(keys)
        self.a, self.b, self.depth = (np.zeros(self.size, np.int64) for _ in range(3))
        self.a[at], self.b[at], self.depth[at] = a[distinct], b[distinct], depth[distinct]

    def _keys(self, a: np.ndarray, b: np.ndarray, depth: np.ndarray) -> np.ndarray:
        salted = a.view(np.uint64) + mix(depth.astype(np.uint64) + np.uint64(self.salt << 32))
        return mix(salted) ^ b.view(np.uint64)

    def slots(self, a: np.ndarray, b: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The slot of each node; all must be in the table, which is checked on their full digests."""
        at = self.hash.numbers(self._keys(a, b, depth))
        if not ((self.a[at] == a) & (self.b[at] == b) & (self.depth[at] == depth)).all():
            raise ValueError("a node is missing from its shard's table")
        return at


def _end_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each node's conversations.

    Ids are sorted across tasks, and each Arrow batch of them is joined there, so that a node where very
    many conversations end reaches the one task that hashes it as a few texts."""
    n = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = ends.repartitionByRange(n, *NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        _join_ids, "depth int, a long, b long, first long, ids string")
    return lists.repartition(n, *NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_hash_lists, "depth int, a long, b long, ends string")


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in range(4)]
        new = np.any([np.diff(c, prepend=c[:1] - 1) != 0 for c in columns[:3]], axis=0) if len(batch) else np.zeros(0, bool)
        starts = np.flatnonzero(new)
        ids = columns[3].astype(str)
        texts = [",".join(ids[i:j]) for i, j in zip(starts, np.append(starts[1:], len(batch)), strict=True)]
        yield pa.RecordBatch.from_arrays([*(pa.array(c[starts]) for c in columns), pa.array(texts, pa.string())], [*NODE, "first", "ids"])


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, state = None, None
    for batch in batches:
        done = []
        for *now, _, ids in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
            if now == node:
                state.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = now, hashlib.sha256(ids.encode())
        yield _hash_batch(done)
    if node:
        yield _hash_batch([(*node, state.hexdigest())])


def _hash_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    types = (pa.int32(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*NODE, "ends"])


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add `parent_conv_id`, which a node's own shard knows unless the parent belongs to another one.

    Only few nodes can have very many children. These go to every task, so that no task gets all children of one."""
    wide = 1 + nodes.count() // WIDE_PARENTS
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent"), (F.col("n_children") >= wide).alias("wide"))
    key = ["depth", "up_a", "up_b"]
    found = nodes.join(F.broadcast(parents.where("wide").select(*key, F.col("parent").alias("wide_parent"))), key, "left")
    found = found.withColumn("parent_conv_id", F.coalesce("up_conv_id", "wide_parent"))
    open_rows = found.where("parent_conv_id is null and depth > 0").drop("parent_conv_id")
    named = open_rows.join(parents.where("not wide").select(*key, F.col("parent").alias("parent_conv_id")), key)
    return found.where("parent_conv_id is not null or depth = 0").unionByName(named)
