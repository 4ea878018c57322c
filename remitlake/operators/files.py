"""The file feed: CSV exports of another country's service.

Every column arrives as text.  Lines are typed with the same strict rules
as message payloads after trimming surrounding white space; bad lines keep
their file, line number and reasons for the quarantine.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.functions.parsing import canonical_uuid, one_row, strict_int, strict_long, wall_clock
from remitlake.operators.payloads import TEXT_LIMITS
from remitlake.schemas import STAGED_TRANSACTION_COLUMNS, TRANSACTION_FIELDS

FILE_META = ["exported_at", "file_name", "line_no"]
FILE_LINE_KEY = ["file_name", "line_no"]


def _trimmed(name: str):
    return F.regexp_replace(F.col(name), r"(?U)^\s+|\s+$", "")


def _file_parsers() -> dict:
    """The typed fields of a line, from its trimmed ones."""

    def text(n):
        return F.when((F.char_length(n) > 0) & (F.char_length(n) <= TEXT_LIMITS[n]), F.col(n))

    return {
        "operation_id": canonical_uuid(F.col("operation_id")),
        "account_number_from": strict_long(F.col("account_number_from")),
        "account_number_to": strict_long(F.col("account_number_to")),
        "currency_code": strict_int(F.col("currency_code")),
        "country": text("country"),
        "status": text("status"),
        "transaction_type": text("transaction_type"),
        "amount": strict_long(F.col("amount")),
        "transaction_dt": wall_clock(F.col("transaction_dt")),
    }


def typed_file_lines(lines: DataFrame) -> DataFrame:
    """File lines with the nine typed fields and sorted ``reasons`` (empty when valid).

    Each field is trimmed and typed once; the reasons are told from the results.  Lines
    that were typed before, and stored since, stay as they are.
    """
    if "reasons" in lines.columns:
        return lines
    trimmed = lines.select(*FILE_META, one_row(F.struct(*[_trimmed(n).alias(n) for n in TRANSACTION_FIELDS])))
    missing = F.array(*[F.coalesce(F.char_length(n) == 0, F.lit(True)) for n in TRANSACTION_FIELDS])
    typed = F.struct(*[value.alias(n) for n, value in _file_parsers().items()], missing.alias("_missing"))
    checks = [
        F.when(F.col("_missing")[i], F.lit(f"missing_{n}")).when(F.col(n).isNull(), F.lit(f"bad_{n}"))
        for i, n in enumerate(TRANSACTION_FIELDS)
    ]
    return trimmed.select(*FILE_META, one_row(typed)).select(
        *TRANSACTION_FIELDS,
        *FILE_META,
        F.array_sort(F.array_compact(F.array(*checks))).alias("reasons"),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One copy per (file_name, line_no): a file picked up twice repeats whole rows."""
    return lines.dropDuplicates(FILE_LINE_KEY)


def ingest_file_exports(lines: DataFrame) -> DataFrame:
    """Valid, typed lines, one per (file_name, line_no)."""
    return (
        typed_file_lines(distinct_lines(lines))
        .where(F.size("reasons") == 0)
        .select(*TRANSACTION_FIELDS, *FILE_META)
    )


def file_rejects(lines: DataFrame) -> DataFrame:
    """Invalid lines with file, line number, export time and reasons."""
    return (
        typed_file_lines(distinct_lines(lines))
        .where(F.size("reasons") > 0)
        .select("file_name", "line_no", "exported_at", "reasons")
    )


def file_export_audit(lines: DataFrame) -> DataFrame:
    """Per export file: rows, distinct and repeated lines, invalid lines, operations."""
    invalid = (
        typed_file_lines(lines)
        .where(F.size("reasons") > 0)
        .groupBy("file_name")
        .agg(F.count_distinct("line_no").alias("invalid"))
    )
    op = F.lower(_trimmed("operation_id"))
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("lines"),
        F.count_distinct(op).alias("operations"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.min("exported_at").alias("exported_from"),
        F.max("exported_at").alias("exported_to"),
    )
    return per_file.join(invalid, "file_name", "left").select(
        "file_name",
        "rows",
        "lines",
        (F.col("rows") - F.col("lines")).alias("repeated"),
        F.coalesce("invalid", F.lit(0)).cast("bigint").alias("invalid"),
        "operations",
        "first_line",
        "last_line",
        "exported_from",
        "exported_to",
    )


def best_with_ties(rows: DataFrame, key: str, greatest: list[str], then_least: list[str]) -> DataFrame:
    """Per ``key``: the row with the greatest ``greatest`` tuple, ties to the least ``then_least``.

    Two grouped reductions instead of a window, so a key holding very many
    rows is combined map-side rather than ordered in one task.
    """
    top = rows.groupBy(key).agg(F.max(F.struct(*greatest)).alias("_top"))
    top = top.select(key, *[F.col(f"_top.{c}").alias(c) for c in greatest])
    tied = rows.join(top, [key, *greatest], "left_semi")
    rest = [c for c in rows.columns if c not in (key, *then_least)]
    return (
        tied.groupBy(key)
        .agg(F.min(F.struct(*then_least, *rest)).alias("_w"))
        .select(key, "_w.*")
        .select(*rows.columns)
    )


def latest_file_report(valid: DataFrame) -> DataFrame:
    """Per operation, the file line with the greatest (transaction_dt, exported_at).

    Ties keep the smallest (file_name, line_no).
    """
    return best_with_ties(valid, "operation_id", ["transaction_dt", "exported_at"], ["file_name", "line_no"])


def consolidate_feeds(current_tx: DataFrame, valid_file_lines: DataFrame) -> DataFrame:
    """One row per operation across the message feed and the file feed; the latest report wins.

    Order: (transaction_dt, row time, feed) descending with 'messages' after
    'files'; remaining ties keep the smallest file and line.
    """
    messages = current_tx.select(
        *TRANSACTION_FIELDS,
        F.col("sent_dttm").alias("_time"),
        F.lit("messages").alias("feed"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
    )
    files = valid_file_lines.select(
        *TRANSACTION_FIELDS, F.col("exported_at").alias("_time"), F.lit("files").alias("feed"), "file_name", "line_no"
    )
    best = best_with_ties(
        messages.unionByName(files), "operation_id", ["transaction_dt", "_time", "feed"], ["file_name", "line_no"]
    )
    return best.select(*TRANSACTION_FIELDS, "feed")


def reconcile_feeds(current_tx: DataFrame, valid_file_lines: DataFrame) -> DataFrame:
    """Operations in both feeds, with their status, amount and time on each side."""
    f = latest_file_report(valid_file_lines).select(
        "operation_id",
        F.col("status").alias("file_status"),
        F.col("amount").alias("file_amount"),
        F.col("transaction_dt").alias("file_dt"),
        F.col("account_number_from").alias("_file_from"),
    )
    m = current_tx.select(
        "operation_id",
        F.col("status").alias("msg_status"),
        F.col("amount").alias("msg_amount"),
        F.col("transaction_dt").alias("msg_dt"),
        F.col("account_number_from").alias("_msg_from"),
    )
    return m.join(f, "operation_id").select(
        "operation_id",
        "msg_status",
        "file_status",
        "msg_amount",
        "file_amount",
        "msg_dt",
        "file_dt",
        (F.col("msg_amount") == F.col("file_amount")).alias("same_amount"),
        (F.col("msg_status") == F.col("file_status")).alias("same_status"),
        (F.col("_msg_from") == F.col("_file_from")).alias("same_sender"),
    )


def normalised_country(spelling: Column) -> Column:
    """A country's name in NFC form and lower case, without surrounding white space; for distinct values."""

    # Defined here so the function travels to Python workers by value.
    @F.pandas_udf(T.StringType())
    def normalise(spellings: pd.Series) -> pd.Series:
        return spellings.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())

    return normalise(spelling)


def with_normalised_country(rows: DataFrame) -> DataFrame:
    """``rows`` with ``country`` normalised; only the distinct spellings pass through Python."""
    spellings = rows.select(F.col("country").alias("_spelling")).distinct()
    names = spellings.select("_spelling", normalised_country(F.col("_spelling")).alias("_name"))
    joined = rows.join(names, F.col("country") == F.col("_spelling"), "left")
    return joined.withColumn("country", F.col("_name")).drop("_spelling", "_name")


def country_spellings(staged: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Every raw country spelling with its normalised name and row count.

    Rows are counted per spelling first; the Python normaliser then runs
    only over distinct spellings, a handful of values.
    """
    counts = (
        staged.select(F.lit("staged").alias("source"), F.col("country").alias("spelling"))
        .unionByName(file_lines.select(F.lit("files").alias("source"), F.col("country").alias("spelling")))
        .where(F.col("spelling").isNotNull())
        .groupBy("source", "spelling")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.select("source", "spelling", normalised_country(F.col("spelling")).alias("normalised"), "rows")


def as_staged_rows(valid_file_lines: DataFrame) -> DataFrame:
    """File lines in the staging layout; the export time stands in for the send time."""
    return valid_file_lines.select(
        *TRANSACTION_FIELDS,
        F.col("exported_at").alias("sent_dttm"),
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("object_id"),
    ).select(*STAGED_TRANSACTION_COLUMNS)
