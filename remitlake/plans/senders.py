"""Stored daily summaries of who sent money, from which any range of days is answered.

A summary holds the number of operations and a sketch of the distinct senders of one day and
currency, a few kilobytes however many there were.  Sketches of several days merge without
counting an account twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.sources.day_table import DayTable

#: Binary logarithm of a sketch's size; its estimates are off by 0.8% on average.
SKETCH_SIZE = 14

SUMMARY = T.StructType([
    T.StructField("sent_on", T.DateType()),
    T.StructField("currency_code", T.IntegerType()),
    T.StructField("operations", T.LongType()),
    T.StructField("senders", T.BinaryType()),
])


def summary_table(spark: SparkSession, root: str) -> DayTable:
    """The stored summaries, by day."""
    return DayTable(spark, root, SUMMARY, "day", F.col("sent_on"), ["currency_code"], spread=1)


def summarise_days(table: DayTable, tx: DataFrame, days: list | None = None) -> None:
    """Store the summaries of ``days`` (default: all days of ``tx``) in place of their earlier ones.

    ``tx`` holds all operations of those days.  The summaries of other days stay as they are.
    """
    rows = tx.select(F.to_date("transaction_dt").alias("sent_on"), "currency_code", "account_number_from")
    if days is not None:
        rows = rows.where(F.col("sent_on").isin(list(days)))
    made = rows.groupBy("sent_on", "currency_code").agg(
        F.count("*").alias("operations"), F.hll_sketch_agg("account_number_from", F.lit(SKETCH_SIZE)).alias("senders")
    ).checkpoint()
    if days is None:
        days = [r["sent_on"] for r in made.select("sent_on").distinct().collect()]
    table.replace_days(made, days)


def distinct_senders(table: DayTable, ranges: DataFrame | None = None) -> DataFrame:
    """Operations and estimated distinct senders per currency for ranges of days, both ends included.

    ``ranges`` has ``first_day`` and ``last_day``; by default all pairs of days that have a summary.
    Only the stored summaries are read.
    """
    stored = table.read()
    if ranges is None:
        days = stored.select("day").distinct()
        firsts = days.select(F.col("day").alias("first_day"))
        ranges = firsts.join(days.select(F.col("day").alias("last_day")), F.col("first_day") <= F.col("last_day"))
    # Each day's sketch joins those from the same first day on once, and every range ends at one of these sums.
    starts = ranges.select("first_day").distinct()
    from_start = Window.partitionBy("first_day", "currency_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    ahead = F.lead("day").over(Window.partitionBy("first_day", "currency_code").orderBy("day"))
    sums = stored.join(starts, F.col("day") >= F.col("first_day")).select(
        F.col("first_day").alias("_first"), "currency_code", "day", ahead.alias("_next"),
        F.sum("operations").over(from_start).alias("operations"),
        F.hll_sketch_estimate(F.hll_union_agg("senders").over(from_start)).cast("double").alias("senders_est"),
    )
    covers = (
        (F.col("first_day") == F.col("_first")) & (F.col("last_day") >= F.col("day"))
        & (F.col("_next").isNull() | (F.col("last_day") < F.col("_next")))
    )
    return ranges.join(sums, covers).select("first_day", "last_day", "currency_code", "operations", "senders_est")
