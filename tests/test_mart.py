"""The mart: hand-worked case, reference SQL at sf0.01, and plan shape."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from remitlake import queries
from remitlake.operators import metrics
from remitlake.schemas import STAGED_RATE, STAGED_TRANSACTION
from tests.helpers import duckdb_rows, rows_of

UTC = dt.timezone.utc


def _tx(op, sender, currency, status, amount, when):
    return (
        f"00000000-0000-4000-8000-{op:012d}", sender, 99, currency, "germany", status, "transfer_outgoing",
        amount, when, when.replace(tzinfo=UTC), f"m{op:02d}",
    )


@pytest.fixture()
def hand_case(spark):
    d = dt.datetime
    tx = spark.createDataFrame(
        [
            _tx(1, 1, 978, "done", 1000, d(2024, 3, 1, 9, 5)),
            _tx(2, 1, 978, "done", 2000, d(2024, 3, 1, 10)),
            _tx(3, 1, 978, "blocked", 500, d(2024, 3, 1, 11)),
            _tx(4, 2, 978, "done", 4000, d(2024, 3, 1, 12)),
            _tx(5, 3, 840, "done", 700, d(2024, 3, 1, 13)),
            _tx(6, 4, 949, "done", 9000, d(2024, 3, 1, 14)),
        ],
        STAGED_TRANSACTION,
    )
    r = d(2024, 3, 1)
    rates = spark.createDataFrame(
        [
            (r, 978, 840, dt_dec("1.10"), r.replace(tzinfo=UTC), "r1"),
            (r, 978, 826, dt_dec("0.85"), r.replace(tzinfo=UTC), "r2"),
            (r, 840, 978, dt_dec("0.90"), r.replace(tzinfo=UTC), "r3"),
        ],
        STAGED_RATE,
    )
    return tx, rates


def dt_dec(s):
    import decimal

    return decimal.Decimal(s)


def test_hand_worked_mart(hand_case):
    tx, rates = hand_case
    got = rows_of(metrics.global_metrics(tx, rates))
    day = dt.date(2024, 3, 1)
    # Two rate pairs for 978 must not double anything; 949 has no rate and is dropped.
    assert got == sorted([(day, 840, 700, 1, 1.0, 1), (day, 978, 7500, 4, 2.0, 2)], key=repr)
    fan = rows_of(metrics.global_metrics(tx, rates, fanout_total=True))
    assert (day, 978, 15000, 4, 2.0, 2) in fan
    dropped = rows_of(metrics.currency_days_without_rates(tx, rates))
    assert dropped == [(day, 949, 1, 9000)]


@pytest.mark.parametrize(
    "name,sql",
    [
        ("global_metrics", metrics.GLOBAL_METRICS_SQL),
        ("global_metrics_fanout", metrics.GLOBAL_METRICS_FANOUT_SQL),
        ("account_daily_counts", metrics.ACCOUNT_DAILY_COUNTS_SQL),
        ("currency_days_without_rates", metrics.CURRENCY_DAYS_WITHOUT_RATES_SQL),
    ],
)
def test_matches_reference_sql(spark, sf01, name, sql):
    df = getattr(queries, name)(spark, sf01)
    expected = duckdb_rows(sf01, ["staged_transactions", "staged_rates"], sql, df.columns)
    assert rows_of(df) == expected


def test_by_day_layout_matches_reference_sql(spark, sf01):
    from remitlake.plans import archive

    df = queries.write_staging_by_day(spark, sf01)
    expected = duckdb_rows(sf01, ["staged_transactions"], archive.STAGING_BY_DAY_SQL, df.columns)
    assert rows_of(df) == expected


def test_mart_groups_partition_staging(spark, sf01):
    """Mart groups and dropped groups together cover every (day, currency) exactly once."""
    kept = queries.global_metrics(spark, sf01).select(F.col("date_update").alias("day"), F.col("currency_from").alias("currency_code"))
    dropped = queries.currency_days_without_rates(spark, sf01).select("day", "currency_code")
    tx = spark.read.parquet(f"{sf01}/staged_transactions.parquet")
    every = tx.select(F.to_date("transaction_dt").alias("day"), "currency_code").distinct()
    assert rows_of(kept.unionByName(dropped)) == rows_of(every)


def test_mart_plan_has_no_python_and_prunes_columns(spark, sf01):
    plan = queries.global_metrics(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "country" not in plan.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in plan else True
