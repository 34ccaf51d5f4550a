"""Joining district facts to areas and adding them up.

A roll-up tags each district fact with every area the district belongs to
(the crosswalk) and sums per area.  Two physical shapes are chosen between by
the crosswalk's measured size:

* a crosswalk within the broadcast bound is shipped to every task, so facts are
  joined and partially summed in the scan stage and only per-area partial sums
  are shuffled;
* a larger crosswalk is joined by shuffle, but the facts are first summed to
  district grain so the shuffle carries one row per district and group, not
  raw rows, and a district holding a third of all rows cannot swamp one task.

Sums are the only aggregate rolled up this way; they distribute over the
crosswalk's fan-out, so both shapes give the same answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.session import broadcast_byte_limit, broadcast_row_limit


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Bytes counted for each value of a fixed-width type, and for each value of any row.
_FIXED_WIDTH = {"boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4,
                "long": 8, "double": 8, "timestamp": 8}
_VALUE_OVERHEAD = 8


def _value_bytes(field) -> Column:
    """Bytes one value of a column takes, measured for text and nested values."""
    name = field.dataType.typeName()
    c = F.col(f"`{field.name}`")
    if name in _FIXED_WIDTH:
        return F.lit(_FIXED_WIDTH[name])
    if name in ("string", "binary"):
        return F.coalesce(F.octet_length(c), F.lit(0))
    return F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))


# Measured dimensions by application and plan hash: (frame, rows, bytes) for each plan.
_MEASURED: dict[tuple[str, int], list[tuple[DataFrame, int, int]]] = {}


def _measure(kept: DataFrame) -> tuple[int, int]:
    """Rows and value bytes of a frame, measured once per application and plan.

    A dimension built again over the same inputs has the same plan, whose
    size is then already known; a hash match is confirmed by comparing the
    plans themselves.
    """
    key = (kept.sparkSession.sparkContext.applicationId, kept.semanticHash())
    for frame, n, size in _MEASURED.get(key, []):
        if kept.sameSemantics(frame):
            return n, size
    per_row = reduce(lambda a, b: a + b, [_value_bytes(f) for f in kept.schema.fields],
                     F.lit(0)) + F.lit(_VALUE_OVERHEAD * len(kept.columns))
    n, size = kept.agg(F.count(F.lit(1)), F.sum(per_row)).first()
    _MEASURED.setdefault(key, []).append((kept, int(n), int(size or 0)))
    return int(n), int(size or 0)


def forget_measurements(spark) -> None:
    """Forget the dimensions measured in this application and release them; other cached frames stay."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _MEASURED if k[0] == app]:
        for frame, _, _ in _MEASURED.pop(key):
            frame.unpersist()


def bounded_broadcast(df: DataFrame, max_rows: int | None = None,
                      max_bytes: int | None = None) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only when its rows and bytes are within the bounds.

    The frame is persisted (memory, spilling to disk) and measured once, in
    one job that counts its rows and adds up the bytes of its values; that
    measurement is the size check.  Returns the frame to join with and
    whether it will be broadcast.
    """
    spark = df.sparkSession
    rows_limit = broadcast_row_limit(spark) if max_rows is None else max_rows
    bytes_limit = broadcast_byte_limit(spark) if max_bytes is None else max_bytes
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    n, size = _measure(kept)
    if n <= rows_limit and size <= bytes_limit:
        return F.broadcast(kept), True
    return kept, False


def tag_with_areas(facts: DataFrame, crosswalk: DataFrame, unit: str, by: list[str],
                   measures: dict[str, Column | str], broadcastable: bool | None = None) -> DataFrame:
    """Facts tagged with every area their district belongs to, ready to be summed.

    Columns ``area``, the ``by`` columns and one per entry of ``measures``.
    With a broadcast crosswalk these are the fact rows themselves, joined in
    the scan stage; otherwise the facts are first summed per district and
    ``by`` columns they carry, and those sums are joined by shuffle.  Either
    way, summing the result per area gives the same totals, so a caller can
    sum it with a group-by or a pivot without summing twice.
    """
    if broadcastable is None:
        crosswalk, broadcastable = bounded_broadcast(crosswalk)
    facts = facts.withColumnRenamed(unit, "_unit")
    fact_by = [c for c in by if c in facts.columns]
    if broadcastable:
        rows = facts.select("_unit", *fact_by, *[_as_col(c).alias(n) for n, c in measures.items()])
    else:
        # District grain first: the shuffle join then moves partial sums, not raw rows.
        rows = facts.groupBy("_unit", *fact_by).agg(
            *[F.sum(_as_col(c)).alias(n) for n, c in measures.items()]
        )
    joined = rows.join(crosswalk, rows["_unit"] == crosswalk["lad"], "inner")
    return joined.select("area", *by, *measures)


def roll_up(facts: DataFrame, crosswalk: DataFrame, unit: str, by: list[str],
            sums: dict[str, Column | str], broadcastable: bool | None = None) -> DataFrame:
    """Sum fact measures per area of a crosswalk and per extra grouping columns.

    ``crosswalk`` has columns ``lad`` (the district code) and ``area``, and
    may carry more columns (such as ``level`` for the crosswalks of several
    levels at once) that can be named in ``by``.  Facts join every crosswalk
    row whose ``lad`` equals their ``unit`` column exactly; unmatched facts
    drop, and a district in two areas counts fully in both.  The result has
    ``area``, the ``by`` columns and one column per entry of ``sums`` (null
    when every value is null).
    """
    tagged = tag_with_areas(facts, crosswalk, unit, by, sums, broadcastable)
    return tagged.groupBy("area", *by).agg(*[F.sum(n).alias(n) for n in sums])
