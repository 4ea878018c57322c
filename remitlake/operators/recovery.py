"""Find the operations that reports without a usable operation id belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.operators.files import distinct_lines, typed_file_lines
from remitlake.operators.payloads import TRANSACTION, of_type, transaction_fields

#: What a report and its operation have in common.
SHARED = ["account_number_from", "account_number_to", "currency_code", "transaction_type", "amount"]
REPORT = ["source", "report", "status", "transaction_dt", *SHARED]


def _only_id_is_bad(typed: DataFrame) -> DataFrame:
    return typed.where((F.size("reasons") == 1) & F.col("reasons")[0].isin("missing_operation_id", "bad_operation_id"))


def lost_messages(messages: DataFrame) -> DataFrame:
    """Transaction messages whose only fault is their operation id."""
    lost = _only_id_is_bad(transaction_fields(of_type(messages, TRANSACTION)))
    return lost.withColumns({"source": F.lit("messages"), "report": F.col("object_id")}).select(*REPORT)


def lost_lines(lines: DataFrame, source: str) -> DataFrame:
    """Lines of a service's files whose only fault is their operation id, one for each place in a file."""
    place = F.concat("file_name", F.lit(":"), F.col("line_no").cast("string"))
    lost = _only_id_is_bad(typed_file_lines(distinct_lines(lines)))
    return lost.withColumns({"source": F.lit(source), "report": place}).select(*REPORT)


def recover_operation_ids(reports: DataFrame, operations: DataFrame, days: int = 7) -> DataFrame:
    """For each lost report, the operation that agrees with it and is nearest in time.

    Five columns must be equal and the times at most ``days`` apart.  ``candidates`` tells
    how many operations fit; of equally near ones the smallest id is given.  Only the few
    lost reports are spread over the tasks that hold matching operations.
    """
    times = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("transaction_dt", "_at")]
    apart = F.abs(times[0] - times[1])
    fitting = operations.select(*SHARED, F.col("operation_id"), F.col("transaction_dt").alias("_at"))
    found = (
        reports.join(fitting, SHARED)
        .where(apart <= days * 86_400_000_000)
        .groupBy("source", "report")
        .agg(F.count("*").alias("candidates"), F.min(F.struct(apart.alias("apart"), "operation_id")).alias("nearest"))
    )
    return reports.join(found, ["source", "report"], "left").select(
        "source", "report", "status", "transaction_dt", F.col("nearest.operation_id").alias("operation_id"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), (F.col("nearest.apart") / 1e6).alias("seconds_apart"),
    )
