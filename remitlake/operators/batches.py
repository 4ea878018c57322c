"""Send-day slices and bounded batches of landed messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def send_day_filter(day: dt.date) -> Column:
    """UTC send-day slice as a timestamp range, so Parquet can skip row groups."""
    start = dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return (F.col("sent_dttm") >= F.lit(start)) & (F.col("sent_dttm") < F.lit(end))


def cap_batch(landed: DataFrame, day: dt.date, tag: str, n: int = 10000) -> DataFrame:
    """The first ``n`` messages of send day ``day`` with type ``tag``, in (sent_dttm, object_id) order.

    The ordered limit runs as a per-partition top-n followed by a merge of at
    most n rows per partition; only the final n rows are ranked together.
    The batch for n is a prefix of the batch for any larger n.
    """
    order = [F.col("sent_dttm"), F.col("object_id")]
    top = landed.where(send_day_filter(day) & (F.col("object_type") == F.lit(tag))).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
