"""Mining hard negatives: rows of other labels that score just below a row of the anchor's own label.

An anchor's positives are its best-scoring rows of the same label.  Each positive
opens a window of scores for its negatives, and the windows of one anchor overlap.
Their upper limits split the scores into disjoint slots.  Every task keeps only the
best few negatives per slot, tasks' findings are merged per slot, and the best of a
window are then the best of its own slot and all lower ones, read from the top down
to the window's lower limit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlake.llm.tables import stored

#: Numbers in the vectors of the anchors that one pass over the rows compares (32 MB).
ANCHOR_VALUES = 4_000_000
#: Anchors and rows whose scores are held at once.
ANCHORS, ROWS = 512, 1024
#: Rows of a task on large tables.
TASK_ROWS = 65_536

_ANY = np.int64(2**62)
_FOUND = "anchor_id long, slot int, id long, score long"


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, in the fastest type that keeps all of them exact."""
    largest = math.prod(float(np.sqrt((x.astype(float) ** 2).sum(axis=1).max(initial=0))) for x in (anchors, rows))
    exact = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return anchors.astype(exact) @ rows.astype(exact).T


def _best(found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` of each anchor and slot, by descending score and ascending id, and which of them are k-th.

    ``found`` has a row ``anchor, slot, score, id`` per finding.
    """
    found = found[np.lexsort((found[:, 3], -found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    place = np.arange(len(found))
    rank = place - np.maximum.accumulate(np.where(new, place, 0))
    return found[rank < k], rank[rank < k] == k - 1


def _slot_search(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, limits: np.ndarray, same_label: bool,
                 k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that finds the ``k`` best rows per anchor and slot among its own rows.

    Slot ``j`` of an anchor takes scores above ``limits[j + 1]`` up to ``limits[j]``.
    Rows must come by ascending id: a later row then has to beat the k-th best of its
    slot, so nearly all rows are passed over by one comparison.
    """
    tiles = [slice(a, a + ANCHORS) for a in range(0, len(ids), ANCHORS)]

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((0, 4), np.int64) for _ in tiles]
        floors = [limits[tile, 1:].copy() for tile in tiles]
        for batch in batches:
            row_ids, row_labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            values = batch["vector"].flatten().to_numpy().reshape(len(row_ids), -1)
            for first in range(0, len(row_ids), ROWS):
                part = slice(first, first + ROWS)
                for t, tile in enumerate(tiles):
                    scores = _scores(vectors[tile], values[part])
                    usable = (labels[tile, None] == row_labels[part]) == same_label
                    usable &= ids[tile, None] != row_ids[part]
                    upper, floor = limits[tile].astype(scores.dtype), floors[t].astype(scores.dtype)
                    new = [best[t]]
                    for slot in range(floor.shape[1]):
                        a, r = np.nonzero(usable & (scores > floor[:, slot, None]) & (scores <= upper[:, slot, None]))
                        new.append(np.column_stack([a, np.full(len(a), slot), scores[a, r].astype(np.int64), row_ids[part][r]]))
                    if sum(map(len, new[1:])):
                        best[t], last = _best(np.concatenate(new), k)
                        a, slot, score, _ = best[t][last].T
                        floors[t][a, slot] = score
        for tile, found in zip(tiles, best):
            yield pa.RecordBatch.from_arrays([ids[tile][found[:, 0]], pa.array(found[:, 1], pa.int32()), found[:, 3], found[:, 2]],
                                             names=["anchor_id", "slot", "id", "score"])

    return of_partition


def _first(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` findings of each anchor and slot over all tasks, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _whole_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, anchors: Column, scale: int) -> DataFrame:
    """One row ``id, label, vector, is_anchor`` per usable id, vectors in whole numbers and of one length."""
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         F.transform(vector_col, lambda x: x.cast("double")).alias("vector"),
                         F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)) & ~F.isnan(x))
    usable = usable.filter("id is not null and label is not null and vector is not null").filter(finite)
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    one = whole.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    return stored(one.repartition(max(2 * rows.sparkSession.sparkContext.defaultParallelism, 1), "id"), "vectors")


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100,
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``anchors`` is a condition on ``rows``.  A vector's components times ``scale`` are
    rounded down to whole numbers; a score is the inner product of two such vectors,
    higher ones first, ties by smaller id.  An anchor's positives are its first
    ``positives`` other rows of the same label.  For each, the first ``negatives`` rows
    of other labels are returned whose score is from ``low_percent`` to
    ``high_percent`` of the positive's: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows without an id, a label or a vector, or with a null or non-finite component,
    take no part.  Of rows that share an id the one with the smallest label, then
    vector, counts.  Shorter vectors are filled up with zeros.  Scores must fit 64 bits.
    Anchors without positives, and an empty table, give no rows.

    Anchors are compared in blocks of bounded size, each with one pass over all rows
    for positives and one for negatives; rows are never paired in a join.
    """
    spark = rows.sparkSession
    whole = _whole_vectors(rows, id_col, label_col, vector_col, anchors, scale)
    size = whole.agg(F.max(F.size("vector")).alias("length"), F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    length = max(size["length"] or 0, 1)
    filled = whole.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector"))))
    if size["rows"] > TASK_ROWS * whole.rdd.getNumPartitions():
        filled = filled.repartition(math.ceil(size["rows"] / TASK_ROWS), "id")
    by_id = filled.select("id", "label", "vector").sortWithinPartitions("id")
    blocks = max(1, math.ceil(size["anchors"] * length / ANCHOR_VALUES))
    results = []
    for block in range(blocks):
        chosen = filled.filter("is_anchor").filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "label", "vector").toArrow()
        ids, labels = chosen["id"].to_numpy(), chosen["label"].to_numpy()
        vectors = chosen["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), length)

        anywhere = np.tile([_ANY, -_ANY], (len(ids), 1))
        search = _slot_search(ids, labels, vectors, anywhere, True, positives)
        best = stored(_first(by_id.mapInArrow(search, _FOUND), positives), "positives")

        scores = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores")).toPandas()
        place = {anchor: k for k, anchor in enumerate(ids)}
        used = np.array([place[a] for a in scores["anchor_id"]], int)
        above = np.array([[*s, *[s[-1]] * (positives - len(s))] for s in scores["scores"]], np.int64).reshape(-1, positives)
        lowest = -(-above[:, -1:] * low_percent // 100) - 1
        limits = np.hstack([above * high_percent // 100, lowest])
        search = _slot_search(ids[used], labels[used], vectors[used], limits, False, negatives)
        by_anchor = (_first(by_id.mapInArrow(search, _FOUND), negatives).groupBy("anchor_id")
                     .agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("found")))
        results.append(_windows(best, by_anchor, negatives, low_percent, high_percent))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def _windows(positives: DataFrame, by_anchor: DataFrame, k: int, low_percent: int, high_percent: int) -> DataFrame:
    """The first ``k`` negatives in the window of each positive, from the best of all slots in descending order."""
    pairs = positives.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(by_anchor, "anchor_id")
    inside = F.filter("found", lambda n: (-n["below"] * 100 <= F.col("positive_score") * high_percent)
                      & (-n["below"] * 100 >= F.col("positive_score") * low_percent))
    return (pairs.select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(inside, 1, k)).alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                    "positive_score", (-F.col("negative.below")).alias("negative_score")))
