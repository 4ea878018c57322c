"""The landing table: append-only envelopes, partitioned by UTC send day.

Landing is never updated, so an append per ingest run is enough; a staging
load of one send day reads one partition.  Replays are made harmless by
appending only ids not landed yet.

A stream may meet a better copy of a message (see ``dedup_messages``) after it has
landed another.  Such copies are kept beside the table and take the place of
the first ones when it is read, so its content does not depend on how the
log was split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.operators.envelopes import ENVELOPE_COLUMNS, dedup_messages, new_messages
from remitlake.schemas import ENVELOPE
from remitlake.sources.sinks import path_exists

LANDING_LAYOUT = T.StructType(ENVELOPE.fields + [T.StructField("streamed", T.BooleanType()), T.StructField("send_day", T.DateType())])


def _better_copies(root: str) -> str:
    return f"{root.rstrip('/')}-better-copies"


def read_landing(spark: SparkSession, root: str, days: list | None = None, base: DataFrame | None = None) -> DataFrame:
    """Landed envelopes, optionally only the given send days (partition-pruned).

    ``base`` is an existing landing table adopted as read-only history: its
    rows are part of the landing table without being copied into ``root``.
    """
    parts = []
    if base is not None:
        adopted = base.select(*ENVELOPE_COLUMNS)
        if days is not None:
            adopted = adopted.where(F.to_date("sent_dttm").isin(list(days)))
        parts.append(adopted)
    if path_exists(spark, root):
        rows = spark.read.schema(LANDING_LAYOUT).parquet(root)
        if path_exists(spark, _better_copies(root)):
            better = dedup_messages(spark.read.schema(ENVELOPE).parquet(_better_copies(root)))
            better = better.withColumns({"streamed": F.lit(True), "send_day": F.to_date("sent_dttm")})
            rows = rows.join(better.select("object_id"), "object_id", "left_anti").unionByName(better)
        if days is not None:
            rows = rows.where(F.col("send_day").isin(list(days)))
        parts.append(rows.select(*ENVELOPE_COLUMNS))
    if not parts:
        return spark.createDataFrame([], ENVELOPE)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def append_landing(
    spark: SparkSession, root: str, envelopes: DataFrame, base: DataFrame | None = None, streamed: bool = False
) -> DataFrame:
    """Append envelopes whose id is not landed yet; return the appended rows.

    The appended rows are materialised once (a checkpoint in the shared
    folder), so the anti-join is evaluated before the write and the return
    value does not change when the landing table grows.
    """
    fresh = new_messages(envelopes.select(*ENVELOPE_COLUMNS), read_landing(spark, root, base=base))
    fresh = fresh.checkpoint(eager=True)
    fresh.withColumns({"streamed": F.lit(streamed), "send_day": F.to_date("sent_dttm")}).write.mode("append").partitionBy("send_day").parquet(root)
    return fresh


def land_batch(spark: SparkSession, root: str, envelopes: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Land the messages of one micro-batch; return those that are new or better copies of streamed ones.

    ``envelopes`` has one copy per id.  A batch that is landed again changes nothing.
    """
    fresh = append_landing(spark, root, envelopes, base, streamed=True)
    streamed = spark.read.schema(LANDING_LAYOUT).parquet(root).where("streamed").select("object_id")
    again = envelopes.select(*ENVELOPE_COLUMNS).join(fresh.select("object_id"), "object_id", "left_anti")
    again = again.join(again.select("object_id").join(streamed, "object_id", "left_semi"), "object_id", "left_semi").checkpoint()
    if again.isEmpty():
        return fresh
    held = read_landing(spark, root).join(again.select("object_id"), "object_id", "left_semi")
    better = dedup_messages(held.unionByName(again)).join(held, ENVELOPE_COLUMNS, "left_anti").checkpoint()
    if better.isEmpty():
        return fresh
    better.write.mode("append").parquet(_better_copies(root))
    return fresh.unionByName(better)
