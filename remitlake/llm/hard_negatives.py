"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are held column by column and searched vertically.  An anchor reads the columns in
which it is largest first.  The smallest and largest values of the columns still to be read
bound what they can add to a score, so rows that can no longer reach a wanted window of
scores leave the candidate bitmap, and only the rest is read to the end, which gives exact
scores.  Anchors are a set of queries: they meet all rows in blocks, a bounded number of
anchors at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.llm.common import saved
from remitlake.session import tabled

#: Components are compared as whole multiples of one over this, which makes scores exact.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A hard negative scores between these per cent of its positive.
WINDOW = (50, 95)
#: Anchors sent to the workers at a time; bounds what they and the driver hold.
ANCHORS = 4096
#: Columns read between two looks at the bounds.
STEP = 8

#: Successive results of one search: scores come negated, so that the smallest pair is the best.
Best = list[tuple[int, int]]


class Anchor(NamedTuple):
    """A query: its vector, and the score windows (lowest, highest) in which rows are wanted."""

    vec_id: int
    label: object
    vector: np.ndarray
    windows: list[tuple[float, float]]


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Scaled vectors as columns of ``width`` components; missing ones are zero, further ones are left out."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE)
    row, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns = np.zeros((width, len(sizes)))
    inside = at < width
    columns[at[inside], row[inside]] = values[inside]
    return columns


def scan(vector: np.ndarray, columns: np.ndarray, spread: np.ndarray, candidates: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact scores of the candidates that score from ``low`` to ``high``.

    ``candidates`` is a bitmap over the block, ``spread`` the smallest and largest value of each column.
    """
    order = np.argsort(-np.abs(vector), kind="stable")
    weights = vector[order]
    ends = np.sort(weights * spread[:, order], axis=0)
    rest = np.append(ends[:, ::-1].cumsum(axis=1)[:, ::-1], [[0], [0]], axis=1)
    alive, scores = None, np.zeros(columns.shape[1])
    for at in range(0, len(order), STEP):
        part = columns[order[at : at + STEP]]
        scores = scores + weights[at : at + STEP] @ (part if alive is None else part[:, alive])
        least, most = rest[:, min(at + STEP, len(order))]
        possible = (scores + most >= low) & (scores + least <= high)
        if alive is None:
            possible &= candidates
            # Until few are left it is cheaper to read whole columns than to pick rows from them.
            if possible.sum() * 4 > len(possible) and at + STEP < len(order):
                candidates = possible
                continue
            alive = np.flatnonzero(possible)
        else:
            alive = alive[possible]
        scores = scores[possible]
        if not len(alive):
            break
    return (np.flatnonzero(candidates), scores[candidates]) if alive is None else (alive, scores)


def _search(batches: Iterator[pa.RecordBatch], anchors: list[Anchor], same_label: bool, top: int) -> Iterator[pa.RecordBatch]:
    """The ``top`` rows of a task in every window of every anchor."""
    best: list[list[Best]] = [[[] for _ in a.windows] for a in anchors]
    width = max(len(a.vector) for a in anchors)
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        columns = matrix(batch.column(2), width)
        spread = np.stack([columns.min(axis=1), columns.max(axis=1)])
        groups = {label: (labels == label) == same_label for label in {a.label for a in anchors}}
        for anchor, found in zip(anchors, best):
            vector = np.pad(anchor.vector, (0, width - len(anchor.vector)))
            # A window that is full is only open to rows that are at least as good as its last one.
            floors = [max(low, -b[-1][0]) if len(b) == top else low for (low, _), b in zip(anchor.windows, found)]
            at, scores = scan(
                vector, columns, spread, groups[anchor.label] & (ids != anchor.vec_id), min(floors), max(h for _, h in anchor.windows)
            )
            for i, (floor, (_, high)) in enumerate(zip(floors, anchor.windows)):
                inside = (scores >= floor) & (scores <= high)
                near, near_ids = scores[inside], ids[at[inside]]
                if len(near) > top:
                    ties = near >= np.partition(near, -top)[-top]
                    near, near_ids = near[ties], near_ids[ties]
                first = np.lexsort((near_ids, -near))[:top]
                found[i] = sorted(found[i] + [(-int(near[j]), int(near_ids[j])) for j in first])[:top]
    rows = [(a.vec_id, i, vec_id, -score) for a, found in zip(anchors, best) for i, b in enumerate(found) for score, vec_id in b]
    columns = zip(*rows) if rows else [[]] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "window", "vec_id", "score"])


def search(rows: DataFrame, anchors: list[Anchor], same_label: bool, top: int) -> DataFrame:
    """``anchor_id``, ``window``, ``rank``, ``vec_id``, ``score``: the best rows in every window, ties by smaller id."""
    found = rows.mapInArrow(
        partial(_search, anchors=anchors, same_label=same_label, top=top), "anchor_id long, window long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``embedding`` of the rows that have all three, with finite components only."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding")
    )


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """For each anchor and each of its closest positives, the closest rows of another label within ``window``.

    Closeness is the inner product of vectors whose components are rounded down to
    multiples of 1 / ``SCALE``; equally close rows come by smaller id.  Rows without an id,
    a label or a whole finite vector take no part.  An anchor never meets a row with its own
    id; if rows share an anchor's id, the smallest is the anchor.  Other repeated rows count
    one by one, shorter vectors are filled with zeros, other columns are ignored, and without
    anchors, positives or rows in the window there are no results.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Every round reads all rows again; even parts keep its tasks equally long.
    vectors = saved(usable(rows).repartition(parts, "vec_id"))
    queries = saved(vectors.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("a")))
    rounds = 2 * queries.count() // ANCHORS + 1
    mined = None
    for turn in range(rounds):
        batch = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == turn).collect()
        anchors = [
            Anchor(r["vec_id"], r["a"]["label"], np.floor(np.array(r["a"]["embedding"], np.float64) * SCALE), [(-np.inf, np.inf)])
            for r in batch
        ]
        if not anchors:
            continue
        closest: dict[int, list[tuple[int, int]]] = {}
        for r in search(vectors, anchors, True, positives).orderBy("anchor_id", "rank").collect():
            closest.setdefault(r["anchor_id"], []).append((r["vec_id"], r["score"]))
        low, high = window
        wanted = [
            a._replace(windows=[(-(-low * score // 100), high * score // 100) for _, score in closest[a.vec_id]])
            for a in anchors if a.vec_id in closest
        ]
        if not wanted:
            continue
        of = [(a, i, vec_id, score) for a, found in closest.items() for i, (vec_id, score) in enumerate(found)]
        of = spark.createDataFrame(of, "anchor_id long, window long, positive_id long, positive_score long")
        near = search(vectors, wanted, False, negatives).join(of, ["anchor_id", "window"])
        made = tabled(near.select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ))
        mined = made if mined is None else mined.unionByName(made)
    nothing = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.createDataFrame([], nothing) if mined is None else mined
