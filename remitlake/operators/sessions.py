"""Activity sessions: runs of events per account separated by more than a gap.

A plain window over each account would put an aggregator account's whole
history into one task.  Sessions are instead built per (account, hour) and
then joined across hour boundaries using one summary row per (account,
hour), so the largest window holds one account's events of one hour, or one
account's active hours -- never its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, account: str, ts: str, gap_minutes: int = 30) -> DataFrame:
    """(account, session_start, session_end, operations) with gaps of at most ``gap_minutes``."""
    gap = gap_minutes * 60 * 1_000_000
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    ev = events.select(F.col(account).alias("acct"), F.col(ts).alias("ts"), micros.alias("us")).withColumn(
        "day", F.date_trunc("hour", F.col("ts").cast("timestamp"))
    )
    # 1. Sessions inside each (account, hour); "day" below names that hour bucket.
    in_day = Window.partitionBy("acct", "day").orderBy("us")
    local = (
        ev.withColumn("_new", F.coalesce(F.col("us") - F.lag("us").over(in_day) > gap, F.lit(True)))
        .withColumn("_sid", F.sum(F.col("_new").cast("int")).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("acct", "day", "_sid")
        .agg(
            F.min("ts").alias("start"),
            F.max("ts").alias("end"),
            F.min("us").alias("start_us"),
            F.max("us").alias("end_us"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    # 2. Per (account, hour): does its first session continue the previous active hour's last one?
    per_day = local.groupBy("acct", "day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("start_us").alias("first_us"),
        F.max("end_us").alias("last_end_us"),
        F.max(F.struct("start_us", "start")).alias("_last"),
    )
    by_day = Window.partitionBy("acct").orderBy("day")
    per_day = per_day.withColumn(
        "continues", F.coalesce(F.col("first_us") - F.lag("last_end_us").over(by_day) <= gap, F.lit(False))
    )
    # The start of the chain that the day's last session belongs to.
    own = F.when((F.col("sessions") > 1) | ~F.col("continues"), F.col("_last.start"))
    per_day = per_day.withColumn("_own", own).withColumn(
        "anchor", F.last("_own", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("prev_anchor", F.lag("anchor").over(by_day))
    # 3. Each local session's global start, then fold sessions sharing it.
    #    (A gap day between buckets is always longer than the session gap.)
    first_of_day = F.col("_sid") == 1
    start = F.when(first_of_day & F.col("continues"), F.col("prev_anchor")).otherwise(F.col("start"))
    return (
        local.join(per_day.select("acct", "day", "continues", "prev_anchor"), ["acct", "day"])
        .withColumn("session_start", start)
        .groupBy("acct", "session_start")
        .agg(F.max("end").alias("session_end"), F.sum("n").alias("operations"))
        .select(F.col("acct").alias(account), "session_start", "session_end", F.col("operations").cast("bigint"))
    )
