"""Connected components of a graph whose links never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.llm.common import saved


def _attach(edges: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    With ``keep_larger_only`` only the neighbours above the node move (and its
    links count in both directions); otherwise those below it, and itself.
    """
    if keep_larger_only:
        sides = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        around = sides.select(F.col("high").alias("node"), F.col("low").alias("other"))
    else:
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    lowest = around.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.select(F.col("node").alias("of"), F.least("node", "lowest").alias("lowest"))
    moved = around.join(lowest, F.col("node") == F.col("of"))
    if keep_larger_only:
        new = moved.where("other > node").select(F.col("other").alias("high"), F.col("lowest").alias("low"))
    else:
        new = moved.select(F.col("other").alias("high"), F.col("lowest").alias("low")).unionByName(
            lowest.select(F.col("of").alias("high"), F.col("lowest").alias("low"))
        )
    return new.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each round hangs every node's neighbours on the smallest node around it,
    first upwards and then downwards, which ends in one star per component after
    about log(size) rounds.  Rounds are written to the shared checkpoint folder.
    Nodes without a link to another are not returned; null ends are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = saved(edges.distinct())
    state = None
    while True:
        summary = edges.select(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if summary == state or summary[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = summary
        edges = saved(_attach(_attach(edges, True), False))
