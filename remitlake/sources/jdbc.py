"""The landing table in a relational database, reached over JDBC.

Connection options (url, user, password, driver) come from the caller and
are passed straight to Spark; they are never logged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from remitlake.operators.envelopes import ENVELOPE_COLUMNS, new_messages


def day_predicates(days: list[dt.date], splits_per_day: int = 4) -> list[str]:
    """WHERE clauses splitting the chosen send days into parallel ranges of ``sent_dttm``.

    Each clause becomes one partition of the read and is evaluated by the
    database, so only the requested days leave it.
    """
    step = dt.timedelta(days=1) / splits_per_day
    clauses = []
    for day in days:
        start = dt.datetime.combine(day, dt.time(0))
        for i in range(splits_per_day):
            lo, hi = start + i * step, start + (i + 1) * step
            clauses.append(f"sent_dttm >= TIMESTAMP '{lo:%Y-%m-%d %H:%M:%S.%f}' AND sent_dttm < TIMESTAMP '{hi:%Y-%m-%d %H:%M:%S.%f}'")
    return clauses


def read_landing_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    connection: dict,
    days: list[dt.date] | None = None,
    num_partitions: int = 8,
    bounds: tuple[dt.datetime, dt.datetime] | None = None,
) -> DataFrame:
    """Landed envelopes read in parallel ranges of ``sent_dttm``.

    With ``days``, one query per (day, range) is sent, each filtered in the
    database.  Without, the whole table is split on ``sent_dttm`` between
    ``bounds`` (required then) into ``num_partitions`` ranges.
    """
    if days:
        return spark.read.jdbc(url, table, predicates=day_predicates(days), properties=connection).select(*ENVELOPE_COLUMNS)
    if bounds is None:
        raise ValueError("bounds are required when reading every day")
    return (
        spark.read.format("jdbc")
        .options(url=url, dbtable=table, **connection)
        .option("partitionColumn", "sent_dttm")
        .option("lowerBound", bounds[0].isoformat(sep=" "))
        .option("upperBound", bounds[1].isoformat(sep=" "))
        .option("numPartitions", num_partitions)
        .load()
        .select(*ENVELOPE_COLUMNS)
    )


def write_landing_jdbc(envelopes: DataFrame, url: str, table: str, connection: dict, batch_size: int = 5000) -> DataFrame:
    """Append envelopes whose id the table lacks, in batched inserts; return the appended rows.

    Only the key column is read back for the anti-join, so a re-run sends
    no duplicate key and succeeds.
    """
    spark = envelopes.sparkSession
    landed_ids = spark.read.format("jdbc").options(url=url, dbtable=table, **connection).load().select("object_id")
    fresh = new_messages(envelopes.select(*ENVELOPE_COLUMNS), landed_ids).checkpoint(eager=True)
    (
        fresh.write.format("jdbc")
        .options(url=url, dbtable=table, **connection)
        .option("batchsize", batch_size)
        .option("isolationLevel", "READ_COMMITTED")
        .mode("append")
        .save()
    )
    return fresh
