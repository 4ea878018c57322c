"""Daily rates, conversion and turnover checked against plain-Python computations."""

import collections
import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from remitlake import queries
from remitlake.operators import approx, turnover
from tests.helpers import normalise, rows_of

D = decimal.Decimal
BASE = 840


@pytest.fixture(scope="module")
def cur_rates(spark, sf01):
    return [r.asDict() for r in queries.current_rates(spark, sf01).collect()]


@pytest.fixture(scope="module")
def daily(cur_rates):
    best = {}
    for r in cur_rates:
        if r["currency_code_div"] <= 0:
            continue
        key = (r["date_update"].date(), r["currency_code"], r["currency_code_with"])
        if key not in best or r["date_update"] > best[key][1]:
            best[key] = (r["currency_code_div"], r["date_update"])
    return best


@pytest.fixture(scope="module")
def current_tx(spark, sf01):
    return [r.asDict() for r in queries.current_transactions(spark, sf01).collect()]


def test_rates_last_of_day(spark, sf01, daily):
    got = rows_of(queries.rates_last_of_day(spark, sf01))
    want = sorted((normalise(k[0]), k[1], k[2], normalise(v[0]), v[1]) for k, v in daily.items())
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("k", [0, 3])
def test_carry_forward(spark, sf01, daily, k):
    last_day = max(key[0] for key in daily)
    by_pair = collections.defaultdict(dict)
    for (day, a, b), (rate, _) in daily.items():
        by_pair[(a, b)][day] = rate
    want = []
    for (a, b), days in by_pair.items():
        d = min(days)
        src = None
        while d <= last_day:
            if d in days:
                src = d
            if (d - src).days <= k:
                want.append((d, a, b, normalise(days[src]), src, (d - src).days))
            d += dt.timedelta(days=1)
    got = rows_of(queries.rates_carry_forward(spark, sf01, max_age_days=k))
    assert got == sorted(want, key=repr)


def test_convert_amounts_exact(spark, sf01, daily, current_tx):
    got = {r["operation_id"]: r for r in queries.convert_amounts(spark, sf01).collect()}
    assert len(got) == len(current_tx)
    for t in current_tx:
        day = t["transaction_dt"].date()
        rate = D(1) if t["currency_code"] == BASE else (daily.get((day, t["currency_code"], BASE)) or (None,))[0]
        row = got[t["operation_id"]]
        if rate is None:
            assert row["rate"] is None and row["amount_base"] is None
        else:
            assert row["rate"] == rate and row["amount_base"] == D(t["amount"]) * rate


def _counted(spark, sf01):
    conv = turnover.convert_amounts(queries.current_transactions(spark, sf01), queries.rates_last_of_day(spark, sf01))
    return [r.asDict() for r in conv.where("status = 'done' and transaction_type <> 'authorisation'").collect()], conv


def test_dynamics_and_drivers_laws(spark, sf01, current_tx):
    counted, _ = _counted(spark, sf01)
    per_day = collections.defaultdict(lambda: D(0))
    unconverted = collections.Counter()
    for r in counted:
        if r["amount_base"] is None:
            unconverted[r["day"]] += 1
        else:
            per_day[r["day"]] += r["amount_base"]
    days = [t["transaction_dt"].date() for t in current_tx]
    dyn = {r["day"]: r for r in queries.turnover_dynamics(spark, sf01).collect()}
    assert sorted(dyn) == [min(days) + dt.timedelta(n) for n in range((max(days) - min(days)).days + 1)]
    for day, r in dyn.items():
        assert r["turnover"] == per_day[day] and r["unconverted"] == unconverted[day]
        prev = dyn.get(day - dt.timedelta(1))
        assert (r["prev_turnover"] is None) == (prev is None)
        if prev is not None:
            assert r["change"] == r["turnover"] - prev["turnover"]
    drivers = queries.turnover_drivers(spark, sf01).collect()
    sums = collections.defaultdict(lambda: D(0))
    for r in drivers:
        sums[(r["day"], r["dimension"])] += r["delta"]
    for (day, _dim), total in sums.items():
        assert total == dyn[day]["change"]
    assert {r["dimension"] for r in drivers} == {"currency", "country", "type"}


def test_top_senders(spark, sf01):
    counted, _ = _counted(spark, sf01)
    per = collections.defaultdict(lambda: [D(0), 0])
    for r in counted:
        if r["amount_base"] is not None:
            per[(r["day"], r["account_number_from"])][0] += r["amount_base"]
            per[(r["day"], r["account_number_from"])][1] += 1
    got = queries.top_senders_daily(spark, sf01, k=3).collect()
    by_day = collections.defaultdict(list)
    for (day, acct), (t, n) in per.items():
        by_day[day].append((-t, acct, n))
    want = []
    for day, items in by_day.items():
        for rank, (negt, acct, n) in enumerate(sorted(items)[:3], start=1):
            want.append((day, rank, acct, normalise(-negt), n))
    assert rows_of(spark.createDataFrame(got)) == sorted(want, key=repr)


def test_cross_rates_via_base(spark, sf01, daily):
    got = {(r["day"], r["currency_code"], r["currency_code_with"]): r for r in queries.cross_rates_via_base(spark, sf01).collect()}
    days = collections.defaultdict(set)
    for (day, a, b) in daily:
        days[day].update((a, b))
    want = {}
    for day, ccys in days.items():
        for a in ccys:
            for b in ccys:
                if a == b:
                    continue
                if (day, a, b) in daily:
                    want[(day, a, b)] = (daily[(day, a, b)][0], "direct")
                elif a != BASE and b != BASE and (day, a, BASE) in daily and (day, BASE, b) in daily:
                    r = (daily[(day, a, BASE)][0] * daily[(day, BASE, b)][0]).quantize(D("0.00000001"), rounding=decimal.ROUND_HALF_UP)
                    want[(day, a, b)] = (r, "via_base")
    assert set(got) == set(want)
    for k, (rate, source) in want.items():
        assert got[k]["rate"] == rate and got[k]["source"] == source


def test_rate_paths_min_hops(spark, sf01, daily):
    graph = collections.defaultdict(lambda: collections.defaultdict(set))
    for (day, a, b) in daily:
        if a != b:
            graph[day][a].add(b)
    want = {}
    for day, g in graph.items():
        nodes = set(g) | {b for bs in g.values() for b in bs}
        dist = {}
        for s in nodes:
            seen, frontier, d = {s: 0}, [s], 0
            while frontier:
                d += 1
                nxt = []
                for u in frontier:
                    for v in g.get(u, ()):
                        if v not in seen:
                            seen[v] = d
                            nxt.append(v)
                frontier = nxt
            for t, h in seen.items():
                if t != s:
                    dist[(s, t)] = h
        for (s, t), h in dist.items():
            via = {m for m in nodes if m not in (s, t) and (s, m) in dist and (m, t) in dist and dist[(s, m)] + dist[(m, t)] == h}
            want[(day, s, t)] = (h, len(via))
    got = {(r["day"], r["currency_code"], r["currency_code_with"]): (r["hops"], r["via"]) for r in queries.rate_paths_min_hops(spark, sf01).collect()}
    assert got == want


def test_anomalies_window(spark, sf01):
    dyn = sorted((r["day"], float(r["turnover"])) for r in queries.turnover_dynamics(spark, sf01).collect())
    got = {r["day"]: r for r in queries.turnover_anomalies(spark, sf01).collect()}
    for i, (day, t) in enumerate(dyn):
        if i < 7:
            assert day not in got
            continue
        window = [v for _, v in dyn[max(0, i - 28):i]]
        mean = sum(window) / len(window)
        std = (sum((v - mean) ** 2 for v in window) / len(window)) ** 0.5
        assert got[day]["mean_28d"] == pytest.approx(mean) and got[day]["std_28d"] == pytest.approx(std, abs=1e-6)


def test_net_flow_and_chargebacks(spark, sf01, current_tx):
    flows = collections.defaultdict(lambda: [0, 0, 0])
    for t in current_tx:
        if t["status"] != "done":
            continue
        f = flows[(t["transaction_dt"].date(), t["currency_code"])]
        if t["transaction_type"].endswith("_incoming"):
            f[0] += t["amount"]
            f[2] += 1
        elif t["transaction_type"].endswith("_outgoing"):
            f[1] += t["amount"]
            f[2] += 1
    want = sorted(((d, c, i, o, i - o, n) for (d, c), (i, o, n) in flows.items()), key=repr)
    got = rows_of(queries.net_flow_by_direction(spark, sf01), ["day", "currency_code", "incoming", "outgoing", "net", "operations"])
    assert got == want


def test_rate_quality(spark, sf01, cur_rates, daily):
    days = sorted({r["date_update"].date() for r in cur_rates})
    pairs = {(r["currency_code"], r["currency_code_with"]) for r in cur_rates}
    rows_by = collections.defaultdict(list)
    for r in cur_rates:
        rows_by[(r["date_update"].date(), r["currency_code"], r["currency_code_with"])].append(r["currency_code_div"])
    want = set()
    d = days[0]
    while d <= days[-1]:
        for a, b in pairs:
            quotes = rows_by.get((d, a, b))
            if not quotes:
                want.add((d, a, b, "missing"))
            elif any(q <= 0 for q in quotes):
                want.add((d, a, b, "non_positive"))
            if (d, a, b) in daily and (d, b, a) in daily:
                if abs(daily[(d, a, b)][0] * daily[(d, b, a)][0] - 1) > D("0.02"):
                    want.add((d, a, b, "inverse_mismatch"))
        d += dt.timedelta(1)
    got = {(r["day"], r["currency_code"], r["currency_code_with"], r["issue"]) for r in queries.rate_quality(spark, sf01).collect()}
    assert got == want


def test_sampled_estimate_is_consistent(spark, sf01, current_tx):
    sizes = collections.Counter(
        (t["transaction_dt"].date(), t["currency_code"]) for t in current_tx if t["status"] == "done"
    )
    rows = queries.sampled_turnover_estimate(spark, sf01, fraction=0.5).collect()
    assert {(r["day"], r["currency_code"]): r["rows"] for r in rows} == dict(sizes)
    for r in rows:
        assert 0 <= r["sample_rows"] <= r["rows"] and r["ci_low"] <= r["estimate"] <= r["ci_high"]
    sampled, total = sum(r["sample_rows"] for r in rows), sum(r["rows"] for r in rows)
    assert abs(sampled / total - 0.5) < 0.05


def test_sampled_intervals_hold_the_exact_sum(spark):
    """A few very large amounts make up most of each stratum, and most samples miss them."""
    rows = spark.range(300 * 1000).select(
        F.lit("done").alias("status"), (F.col("id") % 300).cast("int").alias("currency_code"),
        F.lit("2025-03-01").cast("timestamp_ntz").alias("transaction_dt"),
        F.floor(F.exp(F.randn(3) * 2 + 8)).alias("amount"),
    ).checkpoint()
    exact = {r["currency_code"]: r["s"] for r in rows.groupBy("currency_code").agg(F.sum("amount").alias("s")).collect()}
    found = approx.sampled_turnover_estimate(rows, fraction=0.05).collect()
    assert sum(r["ci_low"] <= exact[r["currency_code"]] <= r["ci_high"] for r in found) >= 0.9 * len(exact)
