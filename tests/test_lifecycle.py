"""Operation lifecycles, sender activity, sessions and sketches against plain Python."""

import collections
import datetime as dt
import math

import pytest

from remitlake import queries
from remitlake.operators import lifecycle, sessions
from remitlake.plans import current
from tests.helpers import norm_rows, normalise, rows_of


@pytest.fixture(scope="module")
def messages(spark, sf01):
    landed = spark.read.parquet(f"{sf01}/landed_messages.parquet")
    records = spark.read.parquet(f"{sf01}/topic_records.parquet")
    msgs = lifecycle.one_per_message(current.message_transactions(landed, records))
    return [r.asDict() for r in msgs.collect()]


@pytest.fixture(scope="module")
def current_tx(spark, sf01):
    return [r.asDict() for r in queries.current_transactions(spark, sf01).collect()]


def _order(m):
    return (m["transaction_dt"], normalise(m["sent_dttm"]), m["object_id"])


def test_status_paths(spark, sf01, messages):
    by_op = collections.defaultdict(list)
    for m in messages:
        by_op[m["operation_id"]].append(m)
    want = []
    for op, ms in by_op.items():
        ms.sort(key=_order)
        path = [s for i, s in enumerate(x["status"] for x in ms) if i == 0 or s != ms[i - 1]["status"]]
        want.append((op, len({x["object_id"] for x in ms}), tuple(path), ms[-1]["status"], ms[0]["transaction_dt"], max(x["transaction_dt"] for x in ms)))
    assert rows_of(queries.status_paths(spark, sf01)) == sorted(want, key=repr)


def _nearest_rank(values, p):
    values = sorted(values)
    return values[max(math.ceil(p * len(values)), 1) - 1]


def test_settlement_latency(spark, sf01, messages):
    queued, done = {}, {}
    for m in messages:
        op = m["operation_id"]
        if m["status"] == "queued" and (op not in queued or (m["transaction_dt"], m["currency_code"]) < queued[op]):
            queued[op] = (m["transaction_dt"], m["currency_code"])
        if m["status"] == "done" and (op not in done or m["transaction_dt"] < done[op]):
            done[op] = m["transaction_dt"]
    groups = collections.defaultdict(list)
    for op, (q, ccy) in queued.items():
        if op in done and done[op] >= q:
            groups[(q.date(), ccy)].append((done[op] - q).total_seconds())
    want = norm_rows((d, c, len(v), _nearest_rank(v, 0.5), _nearest_rank(v, 0.95), max(v)) for (d, c), v in groups.items())
    assert rows_of(queries.settlement_latency(spark, sf01)) == want


def test_status_funnel(spark, sf01, messages):
    first, seen = {}, collections.defaultdict(set)
    for m in messages:
        seen[m["operation_id"]].add(m["status"])
        if m["status"] == "queued":
            key = (m["transaction_dt"], m["currency_code"])
            if m["operation_id"] not in first or key < first[m["operation_id"]]:
                first[m["operation_id"]] = key
    counts = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for op, (q, ccy) in first.items():
        c = counts[(q.date(), ccy)]
        c[0] += 1
        for i, s in enumerate(["in_progress", "done", "blocked", "chargeback"], start=1):
            c[i] += s in seen[op]
    want = sorted(((d, c, *v) for (d, c), v in counts.items()), key=repr)
    got = rows_of(queries.status_funnel(spark, sf01), ["day", "currency_code", "queued", "in_progress", "done", "blocked", "chargeback"])
    assert got == want


def test_late_messages(spark, sf01, messages):
    per = collections.defaultdict(lambda: [0, 0, 0, 0, -1e18])
    for m in messages:
        sent = normalise(m["sent_dttm"])
        hours = (sent - m["transaction_dt"]).total_seconds() / 3600
        p = per[sent.date()]
        p[0] += 1
        p[1] += hours > 1
        p[2] += hours > 24
        p[3] += sent.date() != m["transaction_dt"].date()
        p[4] = max(p[4], hours)
    want = norm_rows((d, *v) for d, v in per.items())
    assert rows_of(queries.late_messages_report(spark, sf01)) == want


def test_stuck_and_chargebacks(spark, sf01, current_tx):
    as_of = max(t["transaction_dt"] for t in current_tx)
    want = sorted(
        (t["operation_id"], round((as_of - t["transaction_dt"]).total_seconds() / 3600, 9))
        for t in current_tx
        if t["status"] in ("queued", "in_progress") and t["transaction_dt"] < as_of - dt.timedelta(hours=24)
    )
    assert rows_of(queries.stuck_operations(spark, sf01), ["operation_id", "hours_stuck"]) == want
    cb = collections.defaultdict(lambda: [0, 0, 0])
    for t in current_tx:
        if t["status"] in ("done", "chargeback"):
            c = cb[(t["transaction_dt"].date(), t["currency_code"])]
            c[0] += t["status"] == "done"
            c[1] += t["status"] == "chargeback"
            c[2] += t["amount"] if t["status"] == "chargeback" else 0
    want = norm_rows((d, c, a, b, b / (a + b), m) for (d, c), (a, b, m) in cb.items())
    assert rows_of(queries.chargeback_rate_daily(spark, sf01)) == want


def test_sender_activity(spark, sf01, current_tx):
    days = collections.defaultdict(set)
    for t in current_tx:
        days[t["transaction_dt"].date()].add(t["account_number_from"])
    first_day = {}
    for d in sorted(days):
        for a in days[d]:
            first_day.setdefault(a, d)
    lo, hi = min(days), max(days)
    want = []
    d = lo
    while d <= hi:
        def window(n):
            return len(set().union(*[days.get(d - dt.timedelta(i), set()) for i in range(n)]))

        want.append((d, len(days.get(d, ())), sum(1 for v in first_day.values() if v == d), window(7), window(30)))
        d += dt.timedelta(1)
    assert rows_of(queries.sender_activity_daily(spark, sf01)) == norm_rows(want)


def test_sender_concentration(spark, sf01, current_tx):
    sums = collections.defaultdict(lambda: collections.defaultdict(int))
    for t in current_tx:
        sums[(t["transaction_dt"].date(), t["currency_code"])][t["account_number_from"]] += t["amount"]
    want = []
    for (d, c), per in sums.items():
        total = sum(per.values())
        top = min(per, key=lambda a: (-per[a], a))
        want.append((d, c, len(per), top, per[top] / total if total else None, sum((v / total) ** 2 for v in per.values()) if total else None))
    assert rows_of(queries.sender_concentration(spark, sf01)) == norm_rows(want)


def _py_sessions(events, gap=dt.timedelta(minutes=30)):
    by = collections.defaultdict(list)
    for acct, ts in events:
        by[acct].append(ts)
    out = []
    for acct, ts in by.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > gap:
                out.append((acct, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((acct, start, prev, n))
    return sorted(out, key=repr)


def test_sessions_cross_midnight_and_chains(spark):
    base = dt.datetime(2025, 4, 1, 23, 40)
    # Made-up activity: a chain across two midnights, a gap of exactly 30 minutes, a lone event.
    stamps = [base, base + dt.timedelta(minutes=25), base + dt.timedelta(minutes=50)]
    stamps += [dt.datetime(2025, 4, 2, 0, 15) + dt.timedelta(minutes=20 * i) for i in range(75)]
    stamps += [stamps[-1] + dt.timedelta(minutes=30), stamps[-1] + dt.timedelta(minutes=61), dt.datetime(2025, 4, 9, 8)]
    events = [(7, s) for s in stamps] + [(8, base), (8, base + dt.timedelta(hours=5))]
    df = spark.createDataFrame(events, "account_number_from long, transaction_dt timestamp_ntz")
    got = rows_of(sessions.sessions(df, "account_number_from", "transaction_dt"))
    assert got == _py_sessions(events)


def test_stream_sessions_match_python(spark, sf01, messages):
    first = {}
    for m in messages:
        if m["status"] == "queued":
            key = (m["transaction_dt"], m["account_number_from"])
            if m["operation_id"] not in first or key < first[m["operation_id"]]:
                first[m["operation_id"]] = key
    log_only = queries.stream_sender_sessions(spark, sf01)
    # The stream reads the log only; compare with the log's queued messages.
    from remitlake.operators.payloads import extract_transactions

    records = spark.read.parquet(f"{sf01}/topic_records.parquet")
    log_msgs = extract_transactions(current.log_messages(records)).where("status = 'queued'").collect()
    firsts = {}
    for m in log_msgs:
        key = (m["transaction_dt"], m["account_number_from"])
        if m["operation_id"] not in firsts or key < firsts[m["operation_id"]]:
            firsts[m["operation_id"]] = key
    assert rows_of(log_only) == _py_sessions([(a, ts) for ts, a in firsts.values()])


def test_approx_distinct_senders(spark, sf01, current_tx):
    exact = collections.defaultdict(set)
    for t in current_tx:
        exact[(t["transaction_dt"].date(), t["currency_code"])].add(t["account_number_from"])
    for r in queries.approx_distinct_senders_daily(spark, sf01).collect():
        n = len(exact[(r["day"], r["currency_code"])])
        if n <= 100:
            assert r["senders_est"] == n
        else:
            assert abs(r["senders_est"] - n) <= 0.05 * n


def test_approx_quantiles(spark, sf01, current_tx):
    groups = collections.defaultdict(list)
    for t in current_tx:
        if t["status"] == "done" and t["transaction_type"] != "authorisation":
            groups[(t["transaction_dt"].date(), t["currency_code"])].append(t["amount"])
    for r in queries.approx_amount_quantiles(spark, sf01).collect():
        values = sorted(groups[(r["day"], r["currency_code"])])
        assert r["operations"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            if len(values) < 100:
                assert r[col] == _nearest_rank(values, q)
            else:
                share = sum(v <= r[col] for v in values) / len(values)
                assert q - 0.01 <= share <= q + 0.01 or r[col] == _nearest_rank(values, q)


def test_heavy_senders(spark, sf01):
    import pyarrow.parquet as pq

    keys = [r["key"] for r in pq.read_table(f"{sf01}/topic_records.parquet", columns=["key"]).to_pylist() if r["key"] is not None]
    digits = [int(k.decode()) for k in keys if k.decode().isdigit()]
    counts = collections.Counter(digits)
    got = {r["account_number_from"]: r["share_est"] for r in queries.approx_heavy_senders(spark, sf01).collect()}
    for acct, n in counts.items():
        share = n / len(digits)
        if share >= 0.01:
            assert abs(got[acct] - share) <= 0.001
        if share < 0.005:
            assert acct not in got


def test_nearest_rank_on_skewed_and_signed_values(spark):
    import random

    rnd = random.Random(5)
    # Made-up values: one group much larger than the others, with repeats, zeros and negatives.
    rows = [("hot", float(rnd.choice([rnd.randint(-50, 50), rnd.randint(0, 10**6)]))) for _ in range(5000)]
    rows += [("small", v) for v in (3.0, -1.5, 0.0, 3.0, 7.25)]
    rows += [("one", 42.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in lifecycle.nearest_rank(df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p99": 0.99}).collect()}
    for g in ("hot", "small", "one"):
        vals = [v for k, v in rows if k == g]
        assert got[g]["operations"] == len(vals) and got[g]["max_v"] == max(vals)
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p99", 0.99)):
            assert got[g][name] == _nearest_rank(vals, p)


def test_status_transitions(spark, sf01, messages):
    by_op = collections.defaultdict(list)
    for m in messages:
        by_op[m["operation_id"]].append(m)
    agg = collections.defaultdict(list)
    for ms in by_op.values():
        ms.sort(key=_order)
        for prev, cur in zip(ms, ms[1:]):
            if prev["status"] != cur["status"]:
                agg[(cur["transaction_dt"].date(), prev["status"], cur["status"])].append(
                    (cur["transaction_dt"] - prev["transaction_dt"]).total_seconds()
                )
    want = norm_rows((d, a, b, len(v), sum(v) / len(v), max(v)) for (d, a, b), v in agg.items())
    assert rows_of(queries.status_transitions(spark, sf01)) == want
