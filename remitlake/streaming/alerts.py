"""Watch payments as a stream: alerts for operations that are not settled in time.

Three tables are kept up to date batch by batch.  ``reports`` holds what each message says,
``watch`` when each operation was queued and first settled, and ``alerts`` the operations of
``watch`` that are overdue at the latest time any message reports.  A batch rewrites only the
days that it touches and those that have become due since, so an alert appears as soon as
time has passed and goes if a settlement in time arrives late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.operators.envelopes import dedup_messages, landable, parse_envelopes
from remitlake.operators.payloads import extract_transactions
from remitlake.plans.staging import put_rows
from remitlake.sources.day_table import DayTable
from remitlake.sources.landing import land_batch, read_landing
from remitlake.sources.sinks import path_exists
from remitlake.streaming.jobs import run_until_caught_up

SETTLED = ("done", "blocked", "chargeback")

REPORT = T.StructType([
    T.StructField("object_id", T.StringType()),
    T.StructField("operation_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("transaction_dt", T.TimestampNTZType()),
    T.StructField("currency_code", T.IntegerType()),
    T.StructField("amount", T.LongType()),
])
ALERT = T.StructType([
    T.StructField("operation_id", T.StringType()),
    T.StructField("queued_at", T.TimestampNTZType()),
    T.StructField("due_at", T.TimestampNTZType()),
    T.StructField("settled_at", T.TimestampNTZType()),
    T.StructField("currency_code", T.IntegerType()),
    T.StructField("amount", T.LongType()),
])


def settlement_times(reports: DataFrame, limit: dt.timedelta) -> DataFrame:
    """Per queued operation: when it was first queued, when it is due, and when it was first settled after that."""
    queued = F.min(F.when(F.col("status") == "queued", F.struct("transaction_dt", "object_id", "currency_code", "amount")))
    settled = F.array_sort(F.collect_set(F.when(F.col("status").isin(*SETTLED), F.col("transaction_dt"))))
    found = reports.groupBy("operation_id").agg(queued.alias("q"), settled.alias("settled")).where("q is not null")
    queued_at = F.col("q.transaction_dt")
    return found.select(
        "operation_id", queued_at.alias("queued_at"), (queued_at + F.lit(limit)).alias("due_at"),
        F.get(F.filter("settled", lambda at: at >= queued_at), F.lit(0)).alias("settled_at"), "q.currency_code", "q.amount",
    )


def latest_time(reports: DayTable) -> dt.datetime | None:
    """The greatest execution time reported so far, from the last day that has any."""
    for day in sorted(reports.committed_loads(), reverse=True):
        latest = reports.read_days([day]).agg(F.max("transaction_dt")).first()[0]
        if latest is not None:
            return latest
    return None


def settlement_alerts_stream(
    spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, limit: dt.timedelta = dt.timedelta(minutes=60)
) -> DayTable:
    """Keep the table of alerts up to date with each micro-batch and return it."""
    reports = DayTable(spark, f"{root}/reports", REPORT, "day", F.to_date("transaction_dt"), ["operation_id"])
    watch = DayTable(spark, f"{root}/watch", ALERT, "day", F.to_date("queued_at"), ["operation_id"])
    alerts = DayTable(spark, f"{root}/alerts", ALERT, "day", F.to_date("queued_at"), ["operation_id"])
    clock = f"{root}/clock"

    def handle(batch: DataFrame, epoch: int) -> None:
        messages = dedup_messages(landable(parse_envelopes(batch))).checkpoint()
        land_batch(spark, f"{root}/landing", messages)
        # All copies the landing table holds of the batch's messages: a batch that is replayed lands none anew.
        ids = messages.select("object_id")
        landed = read_landing(spark, f"{root}/landing").join(ids, "object_id", "left_semi")
        said = extract_transactions(landed).select(*REPORT.fieldNames()).checkpoint()
        before = reports.read().join(ids, "object_id", "left_semi").select("operation_id")
        touched = said.select("operation_id").unionByName(before).distinct().checkpoint()
        put_rows(reports, said, ids)
        times = settlement_times(reports.read().join(touched, "operation_id", "left_semi"), limit).checkpoint()
        days = set(put_rows(watch, times, touched))
        now = latest_time(reports)
        if now is None:
            return
        seen = spark.read.parquet(clock).agg(F.max("at")).first()[0] if path_exists(spark, clock) else None
        due = [d for d in watch.committed_loads() if (seen is None or d >= (seen - limit).date()) and d <= now.date()]
        days |= set(due)
        if days:
            late = F.col("settled_at").isNull() | (F.col("settled_at") > F.col("due_at"))
            alerts.replace_days(watch.read_days(sorted(days)).where(late & (F.col("due_at") < F.lit(now).cast("timestamp_ntz"))), sorted(days))
        # Written last: after a stop before this line the next batch looks at the same days again.
        spark.createDataFrame([(now,)], "at timestamp_ntz").coalesce(1).write.mode("append").parquet(clock)

    run_until_caught_up(stream, handle, checkpoint)
    return alerts
