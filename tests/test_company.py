"""Statements, flows, cohorts and the company's turnover keep their sums."""

import datetime as dt
import json
from collections import defaultdict

from remitlake import queries
from remitlake.operators.files import file_rejects, ingest_file_exports, typed_file_lines
from remitlake.operators.metrics import global_metrics
from remitlake.operators.payloads import TRANSACTION, extract_transactions, of_type, transaction_fields, validate_rates, validate_transactions
from remitlake.plans import company, daily
from remitlake.plans.daily import Warehouse
from remitlake.schemas import ENVELOPE, FILE_TRANSACTION
from remitlake.sources.files import csv_records
from remitlake.sources.tables import Tables
from tests.helpers import rows_of


def sums(rows, value, by="day"):
    total = defaultdict(int)
    for r in rows:
        total[r[by]] += r[value]
    return dict(total)


def test_csv_records_keep_quoted_line_breaks_and_line_numbers():
    # Made-up file: byte-order mark, CRLF, blank line, quoted break and quotes, lone return, cut record.
    content = b'\xef\xbb\xbfa,b\r\n1,"x\r\ny ""z"""\r\n\r\n2,p\rq\r\n3\r\n4,"",'
    found = [(line, fields) for line, header, fields in csv_records(content) if header == ["a", "b"]]
    assert found == [(2, ["1", 'x\r\ny "z"']), (5, ["2", "p\rq"]), (6, ["3"]), (7, ["4", "", ""])]
    assert list(csv_records(b"")) == [] == list(csv_records(b"a,b\n"))


def test_parts_of_turnover_sum_to_the_whole(spark, sf01):
    dynamics = queries.turnover_dynamics(spark, sf01).collect()
    whole = {r["day"]: r["turnover"] for r in dynamics if r["turnover"]}
    flows = queries.country_flows(spark, sf01).collect()
    assert {d: t for d, t in sums(flows, "turnover").items() if t} == whole

    effects = queries.turnover_rate_effect(spark, sf01).collect()
    assert all(r["change"] == r["volume_effect"] + r["rate_effect"] + r["coverage_effect"] for r in effects)
    assert all(r["rate_effect"] == 0 for r in effects if r["currency_code"] == 840)
    changes = {r["day"]: r["change"] for r in dynamics if r["change"]}
    assert {d: c for d, c in sums(effects, "change").items() if c} == changes

    cohorts = queries.sender_cohorts_weekly(spark, sf01).collect()
    assert all(r["retention"] == 1 for r in cohorts if r["week"] == r["cohort_week"])
    weeks = defaultdict(int)
    for day, turnover in whole.items():
        weeks[day - dt.timedelta(days=day.weekday())] += turnover
    assert {w: t for w, t in sums(cohorts, "turnover", "week").items() if t} == weeks


def test_balances_cancel_out_and_run_on(spark, sf01):
    rows = queries.account_balance_daily(spark, sf01).collect()
    net, running = defaultdict(int), defaultdict(int)
    for r in sorted(rows, key=lambda r: r["day"]):
        net[r["day"], r["currency_code"]] += r["net"]
        running[r["account_number"], r["currency_code"]] += r["received"] - r["sent"]
        assert r["running_net"] == running[r["account_number"], r["currency_code"]]
    assert rows and not any(net.values())


def test_backfill_stores_the_whole_mart_in_any_split(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    middle = dt.date(2025, 3, 28)
    split = Warehouse(spark, str(tmp_path / "split"))
    split.initialise(t.staged_transactions, t.staged_rates)
    daily.backfill(split, t.landed_messages, first=middle)
    daily.backfill(split, t.landed_messages, last=middle)
    stored = rows_of(Warehouse(spark, split.root).mart_rows())
    assert stored == rows_of(global_metrics(split.transactions.read().drop("day"), split.rates.read().drop("day")))
    assert stored == rows_of(queries.backfill_mart(spark, sf01))


def test_company_turnover_counts_every_service(spark, sf01):
    rows = queries.company_turnover(spark, sf01).collect()
    countries = {r["country"] for r in rows}
    assert any(c.startswith("ireland") for c in countries) and "russia" in countries
    assert len({(r["day"], r["country"]) for r in rows}) == len(rows)
    messages = sum(r["operations"] for r in queries.country_flows(spark, sf01).collect())
    assert sum(r["operations"] for r in rows) > messages


def test_rejected_rates_are_quarantined_too(spark, sf01, scratch):
    t = Tables(spark, sf01)
    company.turnover_of_all_services(spark, t, scratch)
    kept = {r["object_id"] for r in spark.read.parquet(f"{scratch}/quarantine/messages").collect()}
    rates = {r["object_id"] for r in validate_rates(t.landed_messages).collect()}
    assert rates and rates <= kept


def test_rows_typed_before_are_not_parsed_again(spark):
    # Made-up operations: one valid, one with a bad amount and no country.
    good = {
        "operation_id": "0" * 32, "account_number_from": "1", "account_number_to": "2", "currency_code": "840", "country": "usa",
        "status": "done", "transaction_type": "c2b", "amount": "5", "transaction_dt": "2025-03-01 10:00:00",
    }
    bad = {**good, "amount": "5.5", "country": None}
    sent = dt.datetime(2025, 3, 1, 12)
    messages = spark.createDataFrame([(str(i), TRANSACTION, sent, json.dumps(p)) for i, p in enumerate((good, bad))], ENVELOPE)
    typed = transaction_fields(of_type(messages, TRANSACTION)).drop("payload")
    for read in (extract_transactions, validate_transactions):
        assert len(rows_of(read(messages))) == 1 and rows_of(read(typed)) == rows_of(read(messages))

    rows = [{**p, "exported_at": sent, "file_name": "a.csv", "line_no": i} for i, p in enumerate((good, bad))]
    lines = spark.createDataFrame(rows, FILE_TRANSACTION)
    for read in (ingest_file_exports, file_rejects):
        assert len(rows_of(read(lines))) == 1 and rows_of(read(typed_file_lines(lines))) == rows_of(read(lines))
    assert file_rejects(lines).first()["reasons"] == ["bad_amount", "missing_country"]
