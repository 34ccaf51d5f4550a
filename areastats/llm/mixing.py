"""Mixing sources to target weights: budgets down a tree of groups, then a seeded prefix of each leaf."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.llm.scratch import rest, stored

MAX_EPOCHS = 4
# The key under which a level's weights hold the weight of all values that they don't name.
OTHERS = None
# Parts that a leaf is cut into to find where its prefix ends.
PARTS = 4096
PLAN = pa.schema({"leaf": pa.list_(pa.string()), "epochs": pa.int32(), "rest": pa.int64()})


def count_words(text: Column) -> Column:
    """Words between white space, the default measure of a document."""
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def text_form(text: Column) -> Column:
    """A coarse domain read off the text itself: `table` where cells are ruled off, else `prose`."""
    return F.when(F.coalesce(text, F.lit("")).contains(" | "), F.lit("table")).otherwise(F.lit("prose"))


def share_out(budget: float, weights: Mapping, room: Mapping) -> dict:
    """Split a budget by weight among keys that can take so much each; what one can't take goes to the others."""
    given = dict.fromkeys(room, 0.0)
    open_keys = {k for k in room if weights.get(k, 0) > 0 and room[k] > 0}
    left = min(budget, sum(room[k] for k in open_keys))
    while open_keys and left > 1e-9:
        total = sum(weights[k] for k in open_keys)
        full = {k for k in open_keys if left * weights[k] / total >= room[k] - given[k]}
        if not full:
            for k in open_keys:
                given[k] += left * weights[k] / total
            break
        for k in full:
            left -= room[k] - given[k]
            given[k] = float(room[k])
        open_keys -= full
    return given


def weigh(weights: Mapping, sizes: Mapping) -> dict:
    """A weight for each key of `sizes`; keys that `weights` doesn't name share that of `OTHERS` by size."""
    if not weights:
        return dict.fromkeys(sizes, 1)
    unnamed = sum(n for k, n in sizes.items() if k not in weights) or 1
    return {k: weights[k] if k in weights else weights.get(OTHERS, 0) * n / unnamed for k, n in sizes.items()}


def leaf_budgets(leaves: Mapping[tuple, int], weights: Sequence[Mapping], budget: float,
                 max_epochs: int = MAX_EPOCHS) -> dict[tuple, float]:
    """Tokens to take from each leaf, a tuple with one value per level of the tree.

    `weights[i]` weighs the values of level i against their siblings; if it is empty, all weigh 1.
    Values it doesn't name share its weight for `OTHERS` by their tokens, and get 0 without one. A group
    that runs short, at `max_epochs` times its tokens, leaves the rest to its siblings, and only what
    these can't take goes on to the next level up."""
    def down(level: int, members: Mapping[tuple, float], amount: float) -> dict[tuple, float]:
        if level == len(weights):
            return {leaf: min(amount, room) for leaf, room in members.items()}
        groups = defaultdict(dict)
        for leaf, room in members.items():
            groups[leaf[level]][leaf] = room
        room = {k: usable(level + 1, g) for k, g in groups.items()}
        out = {}
        for k, part in share_out(amount, weigh(weights[level], room), room).items():
            out |= down(level + 1, groups[k], part)
        return out

    def usable(level: int, members: Mapping[tuple, float]) -> float:
        return sum(room for leaf, room in members.items()
                   if all(not w or w.get(leaf[i], w.get(OTHERS, 0)) > 0 for i, w in enumerate(weights) if i >= level))

    return down(0, {leaf: float(n * max_epochs) for leaf, n in leaves.items()}, budget)


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Sequence[Mapping], share: float = 1.0,
                tokens: Column | None = None, text_column: str = "text", id_column: str = "doc_id",
                max_epochs: int = MAX_EPOCHS, seed: int = 17, mix_column: str = "mix") -> DataFrame:
    """Say how often each document goes into a mixture of `share` times the corpus's tokens.

    `levels` names the tree's levels from the top down, `weights` holds a mapping for each. Returns the
    rows of `docs` with a struct column `mix`: the levels' values, `n_tokens` and `copies`, 0 or more.
    It replaces a column of that name; `mix_column` gives it another.

    A leaf gives whole epochs while its budget lasts, then the documents that come first in the seeded
    order of the next epoch. The order's cut is found from sums over 4,096 parts of a leaf and the rows
    of one part, so a leaf with a third of all rows is never gathered. The leaves' totals, one row
    each, are collected.

    Null level values form a group of their own, named ''. A null or empty text has no tokens and
    comes along with its neighbours in the order. Rows that repeat in id and text are chosen together."""
    tokens = count_words(F.col(text_column)) if tokens is None else tokens
    names = list(levels)
    leaf = F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()])
    order = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    rows = stored(docs.select(leaf.alias("leaf"), order.alias("order"), tokens.alias("n")), "leaves")
    totals = {tuple(r.leaf): r.n or 0 for r in rows.groupBy("leaf").agg(F.sum("n").alias("n")).collect()}
    budgets = leaf_budgets(totals, weights, share * sum(totals.values()), max_epochs)
    plan = [dict(zip(PLAN.names, (k, *divmod(round(b), totals[k])), strict=True)) for k, b in budgets.items() if totals[k]]
    # An Arrow table becomes a data frame without Python workers, which rows would need.
    plan = docs.sparkSession.createDataFrame(pa.Table.from_pylist(plan, PLAN))
    # One row per leaf, no more than were just collected, so they may go to every task.
    cuts = F.broadcast(_cuts(rows, F.broadcast(plan)))
    key, at = rest([*docs.columns, mix_column], ["mix", "leaf"]), rest([*docs.columns, mix_column], ["mix", "order"])
    joined = docs.withColumns({key: leaf, at: order}).join(cuts.withColumnRenamed("leaf", key), key, "left")
    place = F.xxhash64(F.col(at), F.col("_epochs"))
    taken = F.coalesce((place < F.col("_part_start")) | (place <= F.col("_last")), F.lit(False))
    copies = F.coalesce(F.col("_epochs") + taken.cast("int"), F.lit(0))
    mix = F.struct(*[F.col(key)[i].alias(n) for i, n in enumerate(names)], tokens.alias("n_tokens"), copies.alias("copies"))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != mix_column.lower()], mix.alias(mix_column))


def _cuts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """For each leaf, its whole epochs and where the next epoch's order ends: all places before a part's
    start fit, and those in the part up to the last one that does, which is null if none does."""
    placed = rows.join(plan, "leaf").withColumn("place", F.xxhash64("order", "epochs"))
    part = F.shiftright("place", 52).cast("int")
    parts = placed.groupBy("leaf", part.alias("part")).agg(F.sum("n").alias("size"), F.first("rest").alias("rest"))
    before = F.sum("size").over(Window.partitionBy("leaf").orderBy("part")) - F.col("size")
    last = (parts.withColumn("before", before).where("before <= rest")
            .groupBy("leaf").agg(F.max_by(F.struct("part", "before"), "part").alias("last")))
    within = Window.partitionBy("leaf").orderBy("place")
    ends = (
        placed.join(F.broadcast(last), "leaf").where(part == F.col("last.part"))
        .withColumn("upto", F.col("last.before") + F.sum("n").over(within))
        .groupBy("leaf").agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("_last"),
                             F.shiftleft(F.first("last.part").cast("long"), 52).alias("_part_start"))
    )
    return plan.join(ends, "leaf", "left").select("leaf", F.col("epochs").alias("_epochs"), "_part_start", "_last")
