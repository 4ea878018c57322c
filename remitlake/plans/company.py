"""From every source to the turnover of the whole company, per day and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.operators.files import (
    FILE_LINE_KEY, consolidate_feeds, distinct_lines, file_rejects, ingest_file_exports, typed_file_lines,
)
from remitlake.operators.merge import RATE_KEY, RATE_ORDER, TRANSACTION_KEY, TRANSACTION_ORDER, upsert
from remitlake.operators.payloads import (
    CURRENCY, TRANSACTION, extract_rates, extract_transactions, of_type, rate_fields, transaction_fields, validate_rates, validate_transactions,
)
from remitlake.operators.rates import rates_last_of_day
from remitlake.operators.turnover import company_turnover
from remitlake.plans.archive import write_by_day
from remitlake.plans.ingest import ingest_records
from remitlake.session import tabled
from remitlake.sources.files import parse_exports
from remitlake.sources.landing import read_landing
from remitlake.sources.sinks import write_quarantine
from remitlake.sources.tables import Tables


def read_exports(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Rows of CSV export files; records with another number of fields than their header are quarantined.

    The files are parsed once, into a table that both results are read from.  They are dealt
    out before, as many of them are small in the table that holds them.
    """
    parse_exports(files.repartition("file_name")).write.parquet(f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    cut = records.where("not complete").select(*FILE_LINE_KEY, "exported_at", F.array(F.lit("wrong_field_count")).alias("reasons"))
    write_quarantine(cut, f"{root}/quarantine", FILE_LINE_KEY)
    return records.where("complete").drop("complete")


def turnover_of_all_services(spark: SparkSession, t: Tables, root: str, base: int = 840) -> DataFrame:
    """Land the log, consolidate all feeds by day, and write and return the company's turnover."""
    ingest_records(spark, t.topic_records, f"{root}/landing", f"{root}/quarantine/records", t.landed_messages)
    landed = read_landing(spark, f"{root}/landing", base=t.landed_messages).repartition("object_id")
    # Payloads are parsed once; the valid and the rejected messages are both read from the result.
    typed_tx = tabled(transaction_fields(of_type(landed, TRANSACTION)).drop("payload"))
    typed_rates = tabled(rate_fields(of_type(landed, CURRENCY)).drop("payload"))
    write_quarantine(validate_transactions(typed_tx).unionByName(validate_rates(typed_rates)), f"{root}/quarantine/messages", ["object_id"])
    messages = upsert(t.staged_transactions, extract_transactions(typed_tx), TRANSACTION_KEY, TRANSACTION_ORDER)
    rates = upsert(t.staged_rates, extract_rates(typed_rates), RATE_KEY, RATE_ORDER)

    lines = t.file_transactions.unionByName(read_exports(spark, t.export_files, f"{root}/exports"))
    lines = tabled(typed_file_lines(distinct_lines(lines)))
    write_quarantine(file_rejects(lines), f"{root}/quarantine/lines", FILE_LINE_KEY)
    merged = consolidate_feeds(messages, ingest_file_exports(lines)).withColumn("day", F.to_date("transaction_dt"))
    write_by_day(merged, f"{root}/transactions", "day", "operation_id")

    stored = spark.read.schema(merged.schema).parquet(f"{root}/transactions").drop("day")
    company_turnover(stored, rates_last_of_day(rates), base).write.parquet(f"{root}/turnover")
    return spark.read.parquet(f"{root}/turnover")
