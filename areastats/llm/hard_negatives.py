"""Hard negatives: rows of other labels that come close to an anchor, but not as close as its positives.

All rows are packed into R-trees of a bounded size. Anchors are dealt into blocks, and every block is
searched for in every tree, a task holding one of each. The best rows of all trees are then put together.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.llm.box_tree import BoxTree
from areastats.llm.scratch import new_folder, read_object, stored, write_file

SCALE = 256.0
# Vector components in one tree, and anchors in one block.
TREE_VALUES = 1 << 18
BLOCK_ANCHORS = 1024
MOST_TASKS = 20_000


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, scale: float = SCALE, id_column: str = "vec_id",
                        vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and each of its `positives` best rows of the same label, the `negatives` best rows of
    other labels whose score lies between `least_percent` and `most_percent` of the positive's.

    A score is the inner product of vectors whose components are first multiplied by `scale` and rounded
    down; it is exact while it stays below 2 to the power of 53. Equal scores are taken by smaller ids.
    Returns `anchor_id`, `positive_id`, `rank` (of the negative, from 1), `negative_id`, `positive_score`
    and `negative_score`.

    Rows without an id, label or vector, or with a component that is null or no finite number, take no
    part. A shorter vector counts as filled up with zeros. Rows repeated under one id each take part, but
    an id is never its own positive. An anchor without positives, or a positive without negatives, has no
    rows. The work grows with anchors times rows, as every anchor is held against all that its boxes don't rule out."""
    spark = vectors.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = stored(
        vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & usable).select(
            F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
            F.xxhash64(label_column).alias("label"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
            F.coalesce(anchors, F.lit(False)).alias("asks")), "vectors")
    n, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    width = max(1, width or 0)
    trees = rows.repartitionByRange(1 + n * width // TREE_VALUES, "label", F.get("vector", F.lit(0)), "row").select("id", "label", "vector")
    trees = _written(trees, _tree_packer(new_folder(spark, "trees"), width))
    blocks = 1 + asking // BLOCK_ANCHORS

    def search(asked: DataFrame, count: int, same_label: bool) -> DataFrame:
        """The best rows of all trees for each anchor and each of its `scores`, numbered by `rank`."""
        paths = _written(asked.repartition(blocks), _block_packer(new_folder(spark, "anchors"), width, least_percent, most_percent))
        pairs = spark.createDataFrame([(t,) for t in trees], "tree string").select(
            "tree", F.explode(F.lit(paths).cast("array<string>")).alias("block"))
        pairs = pairs.repartition(min(MOST_TASKS, max(1, len(trees) * len(paths))))
        found = pairs.mapInArrow(_searcher(count, same_label), "row long, part int, score long, id long")
        best = Window.partitionBy("row", "part").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

    anchor_rows = rows.where("asks").select("row", "id", "label", "vector")
    near = stored(search(anchor_rows.withColumn("scores", F.lit(None).cast("array<long>")), positives, True), "positives")
    scores = near.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("rank", "score")))["score"].alias("scores"))
    far = search(anchor_rows.join(scores, "row"), negatives, False)
    near = near.select("row", (F.col("rank") - 1).alias("part"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        far.join(near, ["row", "part"]).join(anchor_rows.select("row", F.col("id").alias("anchor_id")), "row")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def _written(rows: DataFrame, pack) -> list[str]:
    """Paths of the files into which `pack` puts each partition: as many as there are trees or blocks."""
    return [r.path for r in rows.mapInArrow(pack, "path string").collect()]


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix, filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _table(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    held = [b for b in batches if len(b)]
    return pa.Table.from_batches(held).combine_chunks() if held else None


def _tree_packer(folder: str, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := _table(batches):
            tree = BoxTree.build(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"].combine_chunks(), width))
            yield pa.RecordBatch.from_arrays([pa.array([write_file(folder, pickle.dumps(tree))])], ["path"])
    return run


def _block_packer(folder: str, width: int, least_percent: int, most_percent: int):
    """Anchors with their limits: none without `scores`, else a pair for each of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := _table(batches):
            lists = rows["scores"].to_pylist()
            parts = max(len(x) if x else 1 for x in lists)
            least, most = np.full((len(lists), parts), np.inf), np.full((len(lists), parts), -np.inf)
            for i, scores in enumerate(lists):
                if scores is None:
                    least[i, 0], most[i, 0] = -np.inf, np.inf
                for k, score in enumerate(scores or ()):
                    least[i, k], most[i, k] = -(-least_percent * score // 100), most_percent * score // 100
            block = (rows["row"].to_numpy(), _matrix(rows["vector"].combine_chunks(), width), rows["id"].to_numpy(), rows["label"].to_numpy(), least, most)
            yield pa.RecordBatch.from_arrays([pa.array([write_file(folder, pickle.dumps(block))])], ["path"])
    return run


def _searcher(count: int, same_label: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows, *asked = read_object(block)
                found = read_object(tree).search(*asked, count, same_label)
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows[found.query]), pa.array(found.limit.astype(np.int32)), pa.array(found.score), pa.array(found.ids),
                ], ["row", "part", "score", "id"])
    return run
