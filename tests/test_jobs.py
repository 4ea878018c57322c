"""Staging loads, the daily run and the whole chain: replay, order and rebuild laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from remitlake import queries
from remitlake.operators import merge, metrics
from remitlake.operators.batches import send_day_filter
from remitlake.plans import daily
from remitlake.plans.daily import Warehouse
from remitlake.plans.ingest import ingest_records
from remitlake.sources.landing import append_landing, read_landing
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    names = ["staged_transactions", "staged_rates", "landed_messages", "topic_records"]
    return {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in names}


def _fresh(spark, scratch, tables, name):
    wh = Warehouse(spark, f"{scratch}/{name}")
    wh.initialise(tables["staged_transactions"], tables["staged_rates"])
    return wh


def _send_days(landed):
    return sorted(r[0] for r in landed.select(F.to_date("sent_dttm")).distinct().collect())


def test_day_by_day_in_any_order_equals_all_at_once(spark, scratch, tables):
    landed = tables["landed_messages"]
    days = _send_days(landed)
    together = _fresh(spark, scratch, tables, "together")
    together.load_all(landed)
    one_by_one = _fresh(spark, scratch, tables, "reversed")
    for day in reversed(days[-4:]):
        one_by_one.load_day(landed, day)
    one_by_one.load_all(landed.where(F.to_date("sent_dttm") < F.lit(days[-4])))
    assert rows_of(together.transactions.read()) == rows_of(one_by_one.transactions.read())
    assert rows_of(together.rates.read()) == rows_of(one_by_one.rates.read())


def test_reloading_a_day_changes_nothing(spark, scratch, tables):
    landed = tables["landed_messages"]
    day = _send_days(landed)[-1]
    wh = _fresh(spark, scratch, tables, "replay")
    wh.load_day(landed, day)
    before = rows_of(wh.transactions.read())
    tx_days, rate_days = wh.load_day(landed, day)
    assert tx_days == [] and rate_days == []
    assert rows_of(wh.transactions.read()) == before


def test_staging_equals_merge_of_all_messages(spark, scratch, tables):
    from remitlake.operators.payloads import extract_transactions
    from remitlake.schemas import STAGED_TRANSACTION_COLUMNS

    wh = _fresh(spark, scratch, tables, "all")
    wh.load_all(tables["landed_messages"])
    expected = merge.upsert_transactions(
        tables["staged_transactions"], extract_transactions(tables["landed_messages"]).select(*STAGED_TRANSACTION_COLUMNS)
    )
    got = wh.transactions.read()
    assert rows_of(got.drop("day")) == rows_of(expected)
    assert got.where(F.col("day") != F.to_date("transaction_dt")).count() == 0


def test_run_day_equals_mart_of_staging_after_load(spark, scratch, tables):
    landed = tables["landed_messages"]
    days = _send_days(landed)
    wh = _fresh(spark, scratch, tables, "run")
    for day in days[-3:]:
        mart = daily.run_day(wh, landed, day)
        full = metrics.global_metrics(wh.transactions.read().drop("day"), wh.rates.read().drop("day"))
        assert rows_of(mart) == rows_of(full)


def test_emptied_day_disappears(spark, scratch, tables):
    """An operation alone on its day moves to a later day: the old day becomes empty."""
    from remitlake.plans.staging import merge_into

    wh = _fresh(spark, scratch, tables, "moves")
    tx = tables["staged_transactions"]
    first = tx.orderBy(F.col("transaction_dt").desc()).limit(1).collect()[0]
    lonely, later = (first["transaction_dt"].date() + dt.timedelta(days=n) for n in (400, 401))

    def at(day, object_id):
        return tx.where(F.col("operation_id") == first["operation_id"]).select(
            *[c for c in tx.columns if c not in ("transaction_dt", "object_id")],
            F.lit(dt.datetime.combine(day, dt.time(12))).cast("timestamp_ntz").alias("transaction_dt"),
            F.lit(object_id).alias("object_id"),
        )

    days = merge_into(wh.transactions, at(lonely, "m-1"), merge.TRANSACTION_KEY, merge.TRANSACTION_ORDER)
    assert {lonely, first["transaction_dt"].date()} == set(days)
    merge_into(wh.transactions, at(later, "m-2"), merge.TRANSACTION_KEY, merge.TRANSACTION_ORDER)
    current = wh.transactions.read()
    assert current.where(F.col("day") == F.lit(lonely)).count() == 0
    assert current.where(F.col("day") == F.lit(later)).count() == 1
    assert current.count() == tx.count()


def test_ingest_replay_appends_nothing(spark, scratch, tables):
    landing = f"{scratch}/landing"
    append_landing(spark, landing, tables["landed_messages"])
    first = ingest_records(spark, tables["topic_records"], landing, f"{scratch}/q")
    assert first.join(tables["landed_messages"], "object_id", "left_semi").count() == 0
    again = ingest_records(spark, tables["topic_records"], landing, f"{scratch}/q")
    assert again.count() == 0
    assert read_landing(spark, landing).count() == tables["landed_messages"].count() + first.count()


def test_send_day_filter_reaches_the_scan(spark, data_root):
    landed = spark.read.parquet(f"{data_root}/sf0.001/landed_messages.parquet")
    plan = landed.where(send_day_filter(dt.date(2025, 4, 1)))._jdf.queryExecution().executedPlan().toString()
    assert "sent_dttm" in plan.split("PushedFilters")[1].split("\n")[0]


def test_stream_chain_equals_batch_chain(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert rows_of(queries.stream_mart_refresh(spark, folder)) == rows_of(queries.end_to_end_mart(spark, folder))


def test_interrupted_refresh_is_repaired_next_run(spark, scratch, tables):
    """Staging committed, mart not refreshed (a crash): the next run refreshes those days too."""
    landed = tables["landed_messages"]
    days = _send_days(landed)
    wh = _fresh(spark, scratch, tables, "crash")
    wh.load_day(landed, days[-1])  # staging written, mart refresh never ran
    mart = daily.run_day(wh, landed, days[-2])
    full = metrics.global_metrics(wh.transactions.read().drop("day"), wh.rates.read().drop("day"))
    assert rows_of(mart) == rows_of(full)
    again = Warehouse(spark, f"{scratch}/crash")
    again.initialise(tables["staged_transactions"], tables["staged_rates"])
    assert rows_of(daily.run_day(again, landed, days[-1])) == rows_of(full)


def test_command_line_daily_run(spark, scratch, data_root):
    from remitlake.__main__ import main, query_names

    assert {"global_metrics", "run_day", "status_transitions"} <= set(query_names())
    folder = f"{data_root}/sf0.001"
    main(["run-day", "--tables", folder, "--warehouse", f"{scratch}/cli", "--day", "2025-04-07"])
    main(["run-day", "--tables", folder, "--warehouse", f"{scratch}/cli", "--day", "2025-04-07"])
    wh = Warehouse(spark, f"{scratch}/cli")
    staged_tx = spark.read.parquet(f"{folder}/staged_transactions.parquet")
    staged_rates = spark.read.parquet(f"{folder}/staged_rates.parquet")
    wh.initialise(staged_tx, staged_rates)
    full = metrics.global_metrics(wh.transactions.read().drop("day"), wh.rates.read().drop("day"))
    assert rows_of(wh.mart_rows()) == rows_of(full)
