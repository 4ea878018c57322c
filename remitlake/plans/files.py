"""File feed job: type and validate export lines, quarantine bad ones, stage the rest by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.operators.files import FILE_LINE_KEY, file_rejects, ingest_file_exports
from remitlake.schemas import FILE_TRANSACTION
from remitlake.sources.sinks import write_quarantine

FILE_VALID_LAYOUT = ", ".join(
    [
        "operation_id string",
        "account_number_from bigint",
        "account_number_to bigint",
        "currency_code int",
        "country string",
        "status string",
        "transaction_type string",
        "amount bigint",
        "transaction_dt timestamp_ntz",
        "exported_at timestamp",
        "file_name string",
        "line_no int",
        "day date",
    ]
)


def stage_file_exports(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Write valid lines by transaction day and invalid ones to a quarantine; return valid rows."""
    write_quarantine(file_rejects(lines), f"{root}/quarantine", FILE_LINE_KEY)
    valid = ingest_file_exports(lines.select(*[f.name for f in FILE_TRANSACTION.fields]))
    out = f"{root}/valid"
    (
        valid.withColumn("day", F.to_date("transaction_dt"))
        .repartition("day", "file_name")
        .sortWithinPartitions("day", "operation_id")
        .write.partitionBy("day")
        .parquet(out)
    )
    return spark.read.schema(FILE_VALID_LAYOUT).parquet(out).drop("day")
