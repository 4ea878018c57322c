"""Table layouts on disk: staging by transaction day, and an age-bucketed archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.schemas import STAGED_TRANSACTION


def write_by_day(rows: DataFrame, path: str, day_col: str, key: str, min_ranges: int = 8) -> None:
    """Write ``rows`` partitioned by ``day_col``, a busy day spread over several files.

    Rows are range-partitioned on (day, key) from a sample of the data, so
    a day holding many rows -- or one sender's burst, whose operation ids
    are random -- is cut into several key ranges written by different
    tasks.  Each file holds a sorted key range, which gives tight min/max
    statistics for key lookups.  Overwrite is dynamic: only the days present
    in ``rows`` are replaced.
    """
    n = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), min_ranges)
    (
        rows.repartitionByRange(n, F.col(day_col), F.col(key))
        .sortWithinPartitions(day_col, key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )


def staged_by_day_layout() -> T.StructType:
    return T.StructType(STAGED_TRANSACTION.fields + [T.StructField("day", T.DateType())])


def write_staging_by_day(staged: DataFrame, path: str) -> DataFrame:
    """Write staged transactions by transaction day and read the folder back."""
    write_by_day(staged.withColumn("day", F.to_date("transaction_dt")), path, "day", "operation_id")
    return staged.sparkSession.read.schema(staged_by_day_layout()).parquet(path)


def age_bucket(day: Column, as_of: dt.date, months: int = 3, years: int = 2) -> Column:
    """Day for recent rows, first of month for older ones, January 1 for the oldest.

    m0 is the first day of the month ``months`` calendar months before
    ``as_of``'s month; y0 is January 1 of the year ``years`` before.
    """
    m0 = (dt.date(as_of.year, as_of.month, 1).replace(day=1))
    month_index = m0.year * 12 + (m0.month - 1) - months
    m0 = dt.date(month_index // 12, month_index % 12 + 1, 1)
    y0 = dt.date(as_of.year - years, 1, 1)
    return (
        F.when(day >= F.lit(m0), day)
        .when(day >= F.lit(y0), F.trunc(day, "month"))
        .otherwise(F.trunc(day, "year"))
    )


def archive_by_age(staged: DataFrame, path: str, as_of: dt.date | None = None) -> DataFrame:
    """Write an archive copy partitioned by age bucket and read it back.

    Each run writes a version of its own, since rows move to coarser buckets as
    they age; the returned rows are those of this run.
    """
    path = f"{path}/version={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    with_bucket = staged.withColumn("bucket", age_bucket(F.to_date("transaction_dt"), as_of))
    write_by_day(with_bucket, path, "bucket", "operation_id")
    layout = T.StructType(STAGED_TRANSACTION.fields + [T.StructField("bucket", T.DateType())])
    return staged.sparkSession.read.schema(layout).parquet(path)


def read_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """One day of a day-partitioned folder; the filter prunes the other partitions."""
    return spark.read.schema(staged_by_day_layout()).parquet(path).where(F.col("day") == F.lit(day))


# Reference SQL (DuckDB dialect) for the by-day layout read back: every staged row plus its day.
STAGING_BY_DAY_SQL = """
SELECT *, CAST(transaction_dt AS DATE) AS day
FROM staged_transactions
"""
