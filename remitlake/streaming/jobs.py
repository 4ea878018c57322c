"""Streaming jobs: ingest, quarantine, operation state, hourly turnover, sessions, mart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.operators.envelopes import (
    ENVELOPE_COLUMNS,
    dedup_messages,
    landable,
    parse_envelopes,
    validate_envelopes,
)
from remitlake.operators.merge import TRANSACTION_KEY, TRANSACTION_ORDER
from remitlake.operators.payloads import extract_transactions
from remitlake.plans.daily import Warehouse
from remitlake.plans.ingest import QUARANTINE_KEY, ingest_records
from remitlake.plans.staging import merge_into
from remitlake.schemas import STAGED_TRANSACTION_COLUMNS, TOPIC_RECORD
from remitlake.sources.day_table import DayTable
from remitlake.sources.landing import land_batch, read_landing
from remitlake.sources.sinks import write_quarantine


def log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Log records as a stream from Parquet files (one file or a folder of them)."""
    reader = spark.readStream.schema(TOPIC_RECORD)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    The checkpoint records which input was committed, so a later run (or a
    run after a crash) resumes where this one stopped.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_transactions(batch: DataFrame) -> DataFrame:
    """Valid TRANSACTION messages of one micro-batch, typed, one per object_id."""
    messages = dedup_messages(landable(parse_envelopes(batch)))
    return extract_transactions(messages).select(*STAGED_TRANSACTION_COLUMNS)


def ingest_stream(
    spark: SparkSession,
    stream: DataFrame,
    landing_root: str,
    quarantine_root: str,
    checkpoint: str,
    landed: DataFrame | None = None,
) -> None:
    """Land each micro-batch against everything landed so far; late messages are kept.

    Of several copies of a message the same one stays, whichever batches they come in.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = parse_envelopes(batch)
        write_quarantine(validate_envelopes(parsed), quarantine_root, QUARANTINE_KEY)
        land_batch(batch.sparkSession, landing_root, dedup_messages(landable(parsed)), landed)

    run_until_caught_up(stream, handle, checkpoint)


def quarantine_stream(spark: SparkSession, stream: DataFrame, quarantine_root: str, checkpoint: str) -> None:
    """Write each micro-batch's unlandable records with reasons, each record once."""

    def handle(batch: DataFrame, epoch: int) -> None:
        write_quarantine(validate_envelopes(parse_envelopes(batch)), quarantine_root, QUARANTINE_KEY)

    run_until_caught_up(stream, handle, checkpoint)


def operation_state_stream(spark: SparkSession, stream: DataFrame, warehouse: Warehouse, checkpoint: str) -> None:
    """Merge each micro-batch's transaction messages into the staged transactions table."""
    def handle(batch: DataFrame, epoch: int) -> None:
        merge_into(warehouse.transactions, batch_transactions(batch), TRANSACTION_KEY, TRANSACTION_ORDER)

    run_until_caught_up(stream, handle, checkpoint)


def mart_refresh_stream(
    spark: SparkSession,
    stream: DataFrame,
    warehouse: Warehouse,
    landing_root: str,
    checkpoint: str,
    landed_before: DataFrame | None = None,
) -> None:
    """Land, stage and refresh the mart days each micro-batch touches."""
    quarantine = f"{warehouse.root}/quarantine/records"

    def handle(batch: DataFrame, epoch: int) -> None:
        ingest_records(batch.sparkSession, batch, landing_root, quarantine, landed_before)
        # All landed messages of the batch, new or not: a replay after a stop before staging appends none.
        ids = parse_envelopes(batch).select("object_id").distinct()
        landed = read_landing(batch.sparkSession, landing_root, base=landed_before).join(ids, "object_id", "left_semi")
        tx_days, rate_days = warehouse.load_all(landed.checkpoint())
        warehouse.refresh_mart(tx_days, rate_days)

    run_until_caught_up(stream, handle, checkpoint)


HOURLY_OPS_COLUMNS = ["window_start", "currency_code", "operation_id", "transaction_dt", "sent_dttm", "object_id", "amount"]


def hourly_turnover_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DayTable:
    """Hourly completed operations and native amount per currency, updated per micro-batch.

    Per batch, completed messages are merged into an operations-by-hour
    table (the newest message of an operation within its hour wins), and the
    hourly totals of the days that batch touched are recomputed.  Messages
    are counted however late they arrive.
    """
    ops_schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampNTZType()),
            T.StructField("currency_code", T.IntegerType()),
            T.StructField("operation_id", T.StringType()),
            T.StructField("transaction_dt", T.TimestampNTZType()),
            T.StructField("sent_dttm", T.TimestampType()),
            T.StructField("object_id", T.StringType()),
            T.StructField("amount", T.LongType()),
        ]
    )
    hourly_schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampNTZType()),
            T.StructField("currency_code", T.IntegerType()),
            T.StructField("operations", T.LongType()),
            T.StructField("amount_total", T.LongType()),
        ]
    )
    ops = DayTable(spark, f"{root}/ops", ops_schema, "day", F.to_date("window_start"), ["operation_id"])
    hourly = DayTable(spark, f"{root}/hourly", hourly_schema, "day", F.to_date("window_start"), ["window_start"])

    def handle(batch: DataFrame, epoch: int) -> None:
        done = batch_transactions(batch).where(F.col("status") == "done")
        rows = done.select(
            F.date_trunc("hour", "transaction_dt").cast("timestamp_ntz").alias("window_start"), *HOURLY_OPS_COLUMNS[1:]
        )
        merge_into(ops, rows, ["window_start", "currency_code", "operation_id"], ["transaction_dt", "sent_dttm", "object_id"])
        # Every day of the batch, changed or not: a replay after a stop between the writes finds no change.
        days = [r["day"] for r in rows.select(F.to_date("window_start").alias("day")).distinct().collect()]
        if not days:
            return
        totals = (
            ops.read_days(days)
            .groupBy("window_start", "currency_code")
            .agg(F.count(F.lit(1)).alias("operations"), F.sum("amount").cast("bigint").alias("amount_total"))
        )
        hourly.replace_days(totals, days)

    run_until_caught_up(stream, handle, checkpoint)
    return hourly


def queued_events_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DayTable:
    """Keep, per operation, its earliest valid 'queued' message (account and time)."""
    schema = T.StructType(
        [
            T.StructField("operation_id", T.StringType()),
            T.StructField("account_number_from", T.LongType()),
            T.StructField("transaction_dt", T.TimestampNTZType()),
            T.StructField("neg_order", T.StringType()),
        ]
    )
    events = DayTable(spark, f"{root}/queued", schema, "day", F.to_date("transaction_dt"), ["operation_id"])

    def handle(batch: DataFrame, epoch: int) -> None:
        queued = batch_transactions(batch).where(F.col("status") == "queued")
        first = queued.groupBy("operation_id").agg(F.min(F.struct("transaction_dt", "account_number_from")).alias("f"))
        rows = first.select(
            "operation_id",
            F.col("f.account_number_from").alias("account_number_from"),
            F.col("f.transaction_dt").alias("transaction_dt"),
            # Merge keeps the greatest order value; inverting the time keeps the earliest event.
            F.format_string("%020d", F.lit(9_000_000_000_000_000) - F.unix_micros(F.col("f.transaction_dt").cast("timestamp"))).alias("neg_order"),
        )
        merge_into(events, rows, ["operation_id"], ["neg_order"])

    run_until_caught_up(stream, handle, checkpoint)
    return events


def dedup_with_watermark(stream: DataFrame, delay: str = "5 minutes") -> DataFrame:
    """Streaming dedup by object_id that forgets ids after the lateness allowance.

    State for an id is kept until the watermark (latest send time minus
    ``delay``) passes its send time, so copies within the allowance are
    dropped and the state stays bounded.  An id seen again after its state
    expired passes again.  The landing stream does not use this: it keeps
    late messages and relies on the anti-join against landed ids.
    """
    envelopes = landable(parse_envelopes(stream))
    return envelopes.withWatermark("sent_dttm", delay).dropDuplicatesWithinWatermark(["object_id"]).select(
        *ENVELOPE_COLUMNS
    )


def write_stream_to_folder(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream to a Parquet folder (file sink: exactly-once per batch)."""
    query = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


__all__ = [
    "dedup_with_watermark",
    "hourly_turnover_stream",
    "ingest_stream",
    "log_stream",
    "mart_refresh_stream",
    "operation_state_stream",
    "quarantine_stream",
    "queued_events_stream",
    "run_until_caught_up",
    "write_stream_to_folder",
]
