"""Staging loads: landed messages -> transactions and rates tables, by day.

A load extracts and validates the messages, merges them into the staging
tables (the newest version of each key wins), rewrites only the days that
gained or lost rows, and returns those days so the mart refresh knows what
to recompute.  Loading a day twice, or days in any order, gives the same
tables because the merge is an idempotent, order-free reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.operators.batches import send_day_filter
from remitlake.operators.merge import (
    RATE_KEY,
    RATE_ORDER,
    TRANSACTION_KEY,
    TRANSACTION_ORDER,
)
from remitlake.operators.payloads import CURRENCY, TRANSACTION, of_type, rate_fields, transaction_fields
from remitlake.schemas import STAGED_RATE, STAGED_RATE_COLUMNS, STAGED_TRANSACTION, STAGED_TRANSACTION_COLUMNS
from remitlake.sources.day_table import DayTable
from remitlake.sources.sinks import write_quarantine


def transactions_table(spark: SparkSession, root: str) -> DayTable:
    """Staged transactions by transaction day, files ordered by operation id."""
    return DayTable(spark, root, STAGED_TRANSACTION, "day", F.to_date("transaction_dt"), ["operation_id"])


def rates_table(spark: SparkSession, root: str) -> DayTable:
    """Staged rates by quote day: a few hundred quotes a day, one file each."""
    return DayTable(
        spark,
        root,
        STAGED_RATE,
        "day",
        F.to_date("date_update"),
        ["currency_code", "currency_code_with", "date_update"],
        spread=1,
    )


def merge_into(table: DayTable, updates: DataFrame, keys: list[str], order: list[str]) -> list:
    """Merge ``updates`` into ``table``; rewrite changed days; return them (a list of dates).

    The days that hold touched keys are found from the key columns alone, and only
    those days are read in full.  One grouped reduction over the stored rows of the touched keys and the
    updates yields, per key, the winning row, whether it is new, and the
    stored row's day.  Stored rows sort after equal updates, so replaying
    an update already stored changes nothing.  The unchanged rest of each
    affected day is carried over as is.
    """
    columns = [f.name for f in table.schema.fields]
    day = table.day_column
    spark = table.spark
    updates = updates.select(*columns)
    wanted = updates.select(*keys).distinct()
    held = table.read().select(*dict.fromkeys([*keys, day])).join(wanted, keys, "left_semi").select(day).distinct()
    touched = table.read_days([r[0] for r in held.collect()]).join(wanted, keys, "left_semi")
    rest = [c for c in columns if c not in keys and c not in order]
    both = touched.select(*columns, F.lit(1).alias("_stored"), F.col(day).alias("_old_day")).unionByName(
        updates.select(*columns, F.lit(0).alias("_stored"), F.lit(None).cast("date").alias("_old_day"))
    )
    best = both.groupBy(*keys).agg(
        F.max(F.struct(*order, *rest, "_stored")).alias("_best"), F.max("_old_day").alias("_old_day")
    )
    changed = (
        best.where(F.col("_best._stored") == 0)
        .select(*keys, "_best.*", "_old_day")
        .select(*columns, "_old_day")
        .checkpoint(eager=True)
    )
    days = sorted(
        {
            d
            for row in changed.select(F.array_compact(F.array(table.day_of, F.col("_old_day"))).alias("d"))
            .select(F.explode("d"))
            .distinct()
            .collect()
            for d in row
        }
    )
    if not days:
        return []
    kept = table.read_days(days).join(changed.select(*keys), keys, "left_anti").select(*columns)
    table.replace_days(kept.unionByName(changed.select(*columns)), days)
    return days


def put_rows(table: DayTable, rows: DataFrame, keys: DataFrame) -> list:
    """Make ``rows`` all that ``table`` holds under ``keys`` (one or more columns); return the rewritten days."""
    held = table.read().select(*dict.fromkeys([*keys.columns, table.day_column])).join(keys, keys.columns, "left_semi")
    new = rows.select(table.day_of.alias(table.day_column))
    days = sorted(r[0] for r in held.select(table.day_column).unionByName(new).distinct().collect())
    if days:
        columns = [f.name for f in table.schema.fields]
        kept = table.read_days(days).join(keys, keys.columns, "left_anti").select(*columns)
        table.replace_days(kept.unionByName(rows.select(*columns)), days)
    return days


def load_messages(
    spark: SparkSession,
    messages: DataFrame,
    tx_table: DayTable,
    rate_table: DayTable,
    quarantine_root: str,
) -> tuple[list, list]:
    """Stage a set of landed envelopes; return (transaction days, rate days) changed.

    Payloads are typed once per message type and checkpointed; valid rows
    feed the merges and rejected ones the quarantine, with no second parse.
    """
    typed_tx = transaction_fields(of_type(messages, TRANSACTION)).drop("payload", "object_type").checkpoint(eager=True)
    typed_rates = rate_fields(of_type(messages, CURRENCY)).drop("payload", "object_type").checkpoint(eager=True)
    rejects = (
        typed_tx.where(F.size("reasons") > 0)
        .select("object_id", "sent_dttm", "reasons")
        .unionByName(typed_rates.where(F.size("reasons") > 0).select("object_id", "sent_dttm", "reasons"))
    )
    write_quarantine(rejects, quarantine_root, ["object_id"])
    tx_days = merge_into(
        tx_table,
        typed_tx.where(F.size("reasons") == 0).select(*STAGED_TRANSACTION_COLUMNS),
        TRANSACTION_KEY,
        TRANSACTION_ORDER,
    )
    rate_days = merge_into(
        rate_table, typed_rates.where(F.size("reasons") == 0).select(*STAGED_RATE_COLUMNS), RATE_KEY, RATE_ORDER
    )
    return tx_days, rate_days


def load_staging_day(
    spark: SparkSession, landed: DataFrame, day, tx_table: DayTable, rate_table: DayTable, quarantine_root: str
) -> tuple[list, list]:
    """Stage the envelopes sent on UTC day ``day``; return the changed days."""
    return load_messages(spark, landed.where(send_day_filter(day)), tx_table, rate_table, quarantine_root)


def affected_days(spark: SparkSession, tx_days: list, rate_days: list) -> DataFrame:
    """(day, kind) of transaction and rate days a load changed."""
    rows = [(d, "transactions") for d in tx_days] + [(d, "rates") for d in rate_days]
    return spark.createDataFrame(rows, "day date, kind string")
