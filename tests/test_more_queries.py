"""Rate merges, affected days, day moves, hourly stream, forecast and the older daily load."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from remitlake import queries
from remitlake.plans import current
from tests import row_rules as R
from tests.helpers import norm_rows, normalise, rows_of


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _landed(folder):
    return pq.read_table(f"{folder}/landed_messages.parquet").to_pylist()


def _rate_candidates(folder):
    rows = [dict(r) for r in pq.read_table(f"{folder}/staged_rates.parquet").to_pylist()]
    for m in _landed(folder):
        if m["object_type"] == "CURRENCY":
            row = R.typed_rate(m["payload"])
            if row is not None:
                row.update(sent_dttm=m["sent_dttm"], object_id=m["object_id"])
                rows.append(row)
    return rows


@pytest.mark.parametrize("narrow", [False, True])
def test_rate_upserts(spark, folder, narrow):
    best = {}
    for r in _rate_candidates(folder):
        key = (r["date_update"], r["currency_code"]) + (() if narrow else (r["currency_code_with"],))
        order = (normalise(r["sent_dttm"]), r["object_id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    want = norm_rows(
        (r["date_update"], r["currency_code"], r["currency_code_with"], r["currency_code_div"], r["sent_dttm"], r["object_id"])
        for _, r in best.values()
    )
    got = queries.upsert_rates_narrow_key(spark, folder) if narrow else queries.upsert_rates(spark, folder)
    assert rows_of(got) == want


def test_affected_days_match_before_after(spark, folder):
    staged = {r["operation_id"]: r for r in pq.read_table(f"{folder}/staged_transactions.parquet").to_pylist()}
    after = {r["operation_id"]: r.asDict() for r in queries.load_staging_day(spark, folder).collect()}
    want = set()
    for op, row in after.items():
        old = staged.get(op)
        if old is None or any(normalise(old[k]) != normalise(row[k]) for k in row):
            want.add((row["transaction_dt"].date(), "transactions"))
            if old is not None:
                want.add((old["transaction_dt"].date(), "transactions"))
    got = {(r["day"], r["kind"]) for r in queries.affected_days(spark, folder).collect()}
    assert {g for g in got if g[1] == "transactions"} == want
    assert all(k in ("transactions", "rates") for _, k in got)


def test_day_moves(spark, folder):
    staged = {r["operation_id"]: r for r in pq.read_table(f"{folder}/staged_transactions.parquet").to_pylist()}
    cur = {r["operation_id"]: r for r in queries.current_transactions(spark, folder).collect()}
    want = [
        (op, s["transaction_dt"].date(), cur[op]["transaction_dt"].date(), s["status"], cur[op]["status"])
        for op, s in staged.items()
        if op in cur and s["transaction_dt"].date() != cur[op]["transaction_dt"].date()
    ]
    assert rows_of(queries.day_moves(spark, folder)) == norm_rows(want)


def test_stream_hourly_turnover(spark, folder):
    from remitlake.operators.payloads import extract_transactions

    log = extract_transactions(current.log_messages(spark.read.parquet(f"{folder}/topic_records.parquet")))
    best = {}
    for m in log.where("status = 'done'").collect():
        hour = m["transaction_dt"].replace(minute=0, second=0, microsecond=0)
        key = (hour, m["currency_code"], m["operation_id"])
        order = (m["transaction_dt"], normalise(m["sent_dttm"]), m["object_id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, m["amount"])
    agg = collections.defaultdict(lambda: [0, 0])
    for (hour, ccy, _), (_, amount) in best.items():
        agg[(hour, ccy)][0] += 1
        agg[(hour, ccy)][1] += amount
    assert rows_of(queries.stream_hourly_turnover(spark, folder)) == norm_rows((h, c, n, a) for (h, c), (n, a) in agg.items())


def test_forecast_covers_next_week(spark, folder):
    fc = queries.turnover_forecast(spark, folder).collect()
    last = queries.turnover_dynamics(spark, folder).agg(F.max("day")).first()[0]
    per = collections.defaultdict(set)
    for r in fc:
        per[r["currency_code"]].add(r["day"])
        assert r["forecast"] >= 0 and r["trend"] >= 0
    assert per and all(days == {last + dt.timedelta(n) for n in range(1, 8)} for days in per.values())


def test_legacy_load_inflates_totals(spark, folder):
    legacy = queries.legacy_daily_load(spark, folder).collect()
    for r in legacy:
        assert r["amount_total"] % r["cnt_accounts_make_transactions"] == 0
    assert len({r["date_update"] for r in legacy}) <= 1


def test_rate_semi_join_broadcasts_at_runtime(spark, folder):
    df = queries.global_metrics(spark, folder)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final and "BroadcastHashJoin" in final


def test_mart_drift_lists_exactly_the_differences(spark, folder):
    from remitlake.operators import metrics

    t = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ["staged_transactions", "staged_rates"]}
    stored = {(r[0], r[1]): (r[2], r[3]) for r in metrics.global_metrics(t["staged_transactions"], t["staged_rates"]).collect()}
    cur_tx = queries.current_transactions(spark, folder)
    cur_rates = queries.current_rates(spark, folder)
    fresh = {(r[0], r[1]): (r[2], r[3]) for r in metrics.global_metrics(cur_tx, cur_rates).collect()}
    want = {k for k in set(stored) | set(fresh) if stored.get(k) != fresh.get(k)}
    got = {(r["date_update"], r["currency_from"]): r for r in queries.mart_drift(spark, folder).collect()}
    assert set(got) == want
    for k, r in got.items():
        assert r["status"] == ("only_stored" if k not in fresh else "only_fresh" if k not in stored else "changed")


def test_conversion_coverage(spark, folder):
    daily = {(r["day"], r["currency_code"]) for r in queries.rates_last_of_day(spark, folder).where("currency_code_with = 840").collect()}
    groups = collections.Counter((r["transaction_dt"].date(), r["currency_code"]) for r in queries.current_transactions(spark, folder).collect())
    got = {(r["day"], r["currency_code"]): r for r in queries.conversion_coverage(spark, folder).collect()}
    assert set(got) == set(groups)
    for (day, ccy), n in groups.items():
        r = got[(day, ccy)]
        same = ccy == 840 or (day, ccy) in daily
        age = 0 if ccy == 840 else next((k for k in range(4) if (day - dt.timedelta(k), ccy) in daily), None)
        assert r["operations"] == n and r["rate_same_day"] == same
        assert r["converted_same_day"] == (n if same else 0)
        assert r["converted_with_carry"] == (n if age is not None else 0)
