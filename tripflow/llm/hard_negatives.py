"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Every anchor is scored against every row, block by block, as integer matrix
products. An anchor's positives have different scores, so the windows from which
their negatives come overlap. Their upper limits cut the scores into slots that
don't: each block keeps the best few rows of every slot, Spark merges them, and
the best rows below a limit are then the first ones of all slots from there on
down. So one pass answers all windows of an anchor.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

# Vectors of one side of a block, and scores held at once while a block is worked on.
BLOCK = 1 << 17
SCORES = 1 << 22


def integer_rows(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (whole numbers, ``floor(scale * x)``) of the rows that can be scored.

    Left out are rows with a null id, label, vector or component, or a component that isn't
    finite. So are vectors whose product with themselves exceeds 2**56, as scores could then
    overflow. Of rows with one id the one with the smallest label and vector counts.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    length = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)
    rows = vectors.select("vec_id", "label", scaled.alias("scaled")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (length < 2.0**56)
    )
    whole = F.transform("scaled", lambda x: F.floor(x).cast("int"))
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
    return one.select("vec_id", "row.label", "row.vector")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), dtype=np.int32)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _exact(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices in the fastest type that holds every (partial) product of their rows exactly."""
    longest = max(np.einsum("ij,ij->i", m, m, dtype=np.float64).max(initial=0) for m in matrices)
    kind = np.float32 if longest < 2**24 else np.float64 if longest < 2**53 else np.int64
    return [m.astype(kind) for m in matrices]


def _best(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``places`` with the highest scores, of equal ones the first."""
    if len(places) > k:
        places = places[scores[places] >= np.partition(scores[places], -k)[-k]]
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def _slots(scores: np.ndarray, limits: list[int], least: int, most: int):
    """For each slot below one of the descending ``limits`` (and above the next), the places of its useful scores."""
    for limit, below in zip(limits, [*limits[1:], None], strict=True):
        lowest = -(-least * limit // most)
        useful = (scores <= limit) & (scores >= lowest)
        yield np.flatnonzero(useful if below is None else useful & (scores > below))


def _search(rows: DataFrame, anchors: DataFrame, k: int, least: int = 0, most: int = 0) -> DataFrame:
    """The ``k`` best rows for each anchor and slot: ``anchor_id``, ``slot``, ``vec_id``, ``score``.

    Anchors with ``limits`` get rows of other labels, by slot; without, other rows of their own label.
    """
    spark = rows.sparkSession
    anchor_blocks = max(1, math.ceil(anchors.count() / BLOCK))
    row_blocks = max(1, math.ceil(rows.count() / BLOCK), 2 * spark.sparkContext.defaultParallelism // anchor_blocks)

    def dealt(side: DataFrame, own: int, other: int, cell) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        # New names for the columns, as both sides may come from one table.
        renamed = side.select(*[F.col(c).alias(c) for c in side.columns])
        copies = renamed.withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(other - 1))))
        placed = copies.withColumn("cell", cell(F.col("own"), F.col("other"))).drop("own", "other")
        return placed.repartition(row_blocks * anchor_blocks, "cell").groupBy("cell")

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by("vec_id")
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (left, right))
            theirs, own = _exact(_matrix(left["vector"], width), _matrix(right["vector"], width))
            labels, ids = left["label"].to_numpy(), left["vec_id"].to_numpy()
            anchor_labels, anchor_ids = right["label"].to_numpy(), right["vec_id"].to_numpy()
            limits = right["limits"].to_pylist() if "limits" in right.column_names else None
            step = max(1, SCORES // len(ids))
            for start in range(0, len(anchor_ids), step):
                for i, scores in enumerate(own[start : start + step] @ theirs.T, start):
                    same = labels == anchor_labels[i]
                    if limits is None:
                        slots = [np.flatnonzero(same & (ids != anchor_ids[i]))]
                    else:
                        others = np.flatnonzero(~same)
                        slots = [others[p] for p in _slots(scores[others], limits[i], least, most)]
                    for slot, places in enumerate(slots):
                        best = _best(places, scores, k)
                        found.append((np.full(len(best), i), np.full(len(best), slot), best, scores[best]))
        at, slot, best, scores = (np.concatenate(x).astype(np.int64) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        return pa.table(
            {
                "anchor_id": right["vec_id"].take(pa.array(at)),
                "slot": pa.array(slot, pa.int32()),
                "vec_id": left["vec_id"].take(pa.array(best)),
                "score": pa.array(scores, pa.int64()),
            }
        )

    id_type = rows.schema["vec_id"].dataType.simpleString()
    found = (
        dealt(rows, row_blocks, anchor_blocks, lambda own, other: own * anchor_blocks + other)
        .cogroup(dealt(anchors, anchor_blocks, row_blocks, lambda own, other: other * anchor_blocks + own))
        .applyInArrow(score, f"anchor_id {id_type}, slot int, vec_id {id_type}, score long")
    )
    # Spark keeps each task's first k rows of a slot before it shuffles them.
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= k).drop("place")


def _ranked(found: DataFrame, name: str) -> DataFrame:
    """Each anchor's few rows in one array, best first."""
    order = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id", "score")))
    return found.groupBy("anchor_id").agg(order.alias(name))


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    most: int = 100,
    scale: int = 256,
) -> DataFrame:
    """Up to ``negatives`` rows of another label for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` tells which rows are
    anchors. A score is the inner product of two vectors rounded down to whole numbers; of
    equal scores the smaller id comes first. An anchor's positives are the ``positives``
    other rows of its label with the highest scores. A negative's score is at least
    ``least / most`` of the positive's and at most equal to it; ``rank`` 1 has the highest.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. For rows left out see ``integer_rows``. Shorter vectors count as
    ending in zeros. An anchor without positives, or a positive without negatives, has no
    row; neither has an empty table.
    """
    rows = stored(integer_rows(vectors, scale), "scored-vectors")
    own = rows.where(anchors)
    near = stored(_ranked(_search(rows, own, positives), "positives"), "positives")
    limits = F.reverse(F.array_sort(F.array_distinct("positives.score")))
    windows = near.select(F.col("anchor_id").alias("vec_id"), limits.alias("limits"))
    far = _ranked(_search(rows, own.join(windows, "vec_id"), negatives, least, most), "rows")
    pairs = near.join(far, "anchor_id").select("anchor_id", F.explode("positives").alias("positive"), "rows")
    limit = F.col("positive.score")
    window = F.filter("rows", lambda x: (x.score <= limit) & (least * limit <= most * x.score))
    chosen = pairs.select("anchor_id", "positive", F.posexplode(F.slice(window, 1, negatives)).alias("at", "negative"))
    return chosen.select(
        "anchor_id",
        F.col("positive.vec_id").alias("positive_id"),
        (F.col("at") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )
