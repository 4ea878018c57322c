"""Value operations at the last quote before each: an as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.operators.turnover import MONEY


def quote_spans(quotes: DataFrame, last_day) -> DataFrame:
    """``currency_code``, ``day``, ``quoted_at``, ``until``, ``rate``: each quote on every day on which it is the latest at some time.

    A quote holds until the next one of its currency.  Days without a quote carry the last
    one, so each operation finds its quote under its own currency and day.
    """
    following = F.lead("date_update").over(Window.partitionBy("currency_code").orderBy("date_update"))
    spans = quotes.select(
        "currency_code", F.col("date_update").alias("quoted_at"), F.col("currency_code_div").alias("rate"), following.alias("until")
    )
    first = F.to_date("quoted_at")
    end = F.greatest(first, F.coalesce(F.to_date("until"), last_day))
    return spans.withColumn("day", F.explode(F.sequence(first, end)))


def convert_at_last_quote(tx: DataFrame, rates: DataFrame, base: int = 840) -> DataFrame:
    """Every operation with the last positive quote to ``base`` not later than it, and its exact value then.

    Operations meet quotes by currency and day, so those of a busy currency are spread over
    the days.  The base currency has rate 1 and no quote; without a quote that early there is
    no value.
    """
    quotes = rates.where((F.col("currency_code_div") > 0) & (F.col("currency_code_with") == base) & (F.col("currency_code") != base))
    last_day = tx.agg(F.max(F.to_date("transaction_dt"))).scalar()
    spans = quote_spans(quotes, last_day).withColumnRenamed("currency_code", "quoted")
    at = F.col("transaction_dt")
    holds = (
        (F.col("currency_code") == F.col("quoted")) & (F.to_date(at) == F.col("day"))
        & (at >= F.col("quoted_at")) & (F.col("until").isNull() | (at < F.col("until")))
    )
    rate = F.when(F.col("currency_code") == base, F.lit(1)).otherwise(F.col("rate")).cast("decimal(18,8)")
    return (
        tx.select("operation_id", "transaction_dt", "currency_code", "amount")
        .join(spans, holds, "left")
        .select(
            "operation_id", "transaction_dt", "currency_code", "amount", "quoted_at", rate.alias("rate"),
            (F.col("amount").cast("decimal(19,0)") * rate).cast(MONEY).alias("amount_base"),
        )
    )
