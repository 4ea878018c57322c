"""Sources: day predicates for JDBC, Kafka options, CSV exports read with line numbers."""

import datetime as dt

from pyspark.sql import functions as F

from remitlake.operators import files
from remitlake.sources.files import read_csv_exports
from remitlake.sources.jdbc import day_predicates
from remitlake.sources.kafka import topic_options
from tests.helpers import rows_of


def test_day_predicates_cover_each_day_without_overlap():
    clauses = day_predicates([dt.date(2025, 4, 1)], splits_per_day=4)
    assert len(clauses) == 4
    assert clauses[0].startswith("sent_dttm >= TIMESTAMP '2025-04-01 00:00:00")
    assert clauses[-1].endswith("< TIMESTAMP '2025-04-02 00:00:00.000000'")


def test_kafka_options_keep_caller_security_settings():
    # Made-up settings for the test; nothing here is a real credential.
    opts = topic_options("broker:9092", "payments", {"kafka.security.protocol": "SASL_SSL"})
    assert opts["startingOffsets"] == "earliest" and opts["kafka.security.protocol"] == "SASL_SSL"


def test_csv_exports_round_trip(spark, sf01, tmp_path):
    """File lines written back as CSV files read with the same text and line numbers."""
    lines = spark.read.parquet(f"{sf01}/file_transactions.parquet")
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    some = [r[0] for r in distinct.select("file_name").distinct().orderBy("file_name").limit(3).collect()]
    for name in some:
        rows = distinct.where(F.col("file_name") == name).orderBy("line_no").collect()
        assert [r["line_no"] for r in rows] == list(range(2, len(rows) + 2))
        import csv

        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh)
            w.writerow(files.TRANSACTION_FIELDS)
            for r in rows:
                w.writerow(["" if r[c] is None else r[c] for c in files.TRANSACTION_FIELDS])
    back = read_csv_exports(spark, str(tmp_path))
    want = distinct.where(F.col("file_name").isin(some))
    cols = [*files.TRANSACTION_FIELDS, "file_name", "line_no"]
    assert rows_of(back, cols) == rows_of(want, cols)
