"""Assign documents to shards by jump consistent hashing.

A stable key alone decides the shard: no ring table is kept, and adding a shard
moves only the rows that the new shard takes over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm.common import numbered, read_documents, saved

#: Expected jumps are about ln(shards); the chance to need this many is below 1e-30 for a million shards.
JUMPS = 96
SHARDS = 16


def jump_hash(key: Column, shards: int) -> Column:
    """Shard 0 .. shards-1 of a key.

    Starting at shard 0, a key jumps to ``floor((shard + 1) / u)`` with ``u``
    uniform in (0, 1] drawn from the key and the current shard, and stays at the
    last shard below ``shards``.  The jumps do not depend on ``shards``, so with
    one more shard a key either stays or goes to the new one.  A null key is a
    key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11)
        uniform = (draw + 1) / F.lit(float(1 << 53))
        target = F.least(F.floor((state["next"] + 1) / uniform), F.lit(float(1 << 52))).cast("long")
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("at"), target.alias("next"))
        ).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(JUMPS, shards)))
    return F.aggregate(
        steps,
        start,
        jump,
        lambda s: F.when(s["next"] >= shards, s["at"].cast("int")).otherwise(
            F.raise_error(F.lit("the key needs more jumps than provided for")).cast("int")
        ),
    )


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard``, ``grown_shard`` and ``slot`` of every document.

    ``size`` is the text's UTF-8 bytes plus one (a null text has none);
    ``grown_shard`` is the shard once one more is added; ``slot`` numbers a
    shard's rows from 0 without gaps, the same way on every run.  Rows with a
    null key share a shard, repeated rows get slots of their own, other columns
    are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(
        F.col(key).alias(key),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    placed = saved(rows.select(
        "*", jump_hash(F.col(key), shards).alias("shard"), jump_hash(F.col(key), shards + 1).alias("grown_shard")
    ))
    return numbered(placed, ["shard"], [F.col(key)], "slot")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder in 16 shards, decided by document id and shard count alone."""
    placed = assign_shards(read_documents(spark, folder), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
