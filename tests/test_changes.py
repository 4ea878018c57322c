"""Mart revisions, quotes before operations, and what made turnover change, against plain computations."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitlake import queries
from remitlake.operators import payloads, shifts
from remitlake.plans import current
from remitlake.session import configure
from remitlake.sources.tables import Tables
from tests.helpers import norm_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def mart(operations, rated):
    """{(day, currency): (amount, operations, senders)} of states given as tuples, for rated groups."""
    groups = defaultdict(list)
    for (at, _, _), currency, sender, amount in operations.values():
        groups[at.date(), currency].append((sender, amount))
    return {
        g: (sum(a for _, a in rows), len(rows), len({s for s, _ in rows})) for g, rows in groups.items() if g in rated
    }


def test_revisions_equal_loading_day_by_day(spark, folder):
    configure(spark)
    t = Tables(spark, folder)
    landed = current.all_messages(t.landed_messages, t.topic_records)
    state = lambda r: ((r["transaction_dt"], r["sent_dttm"], r["object_id"]), r["currency_code"], r["account_number_from"], r["amount"])
    operations = {r["operation_id"]: state(r) for r in t.staged_transactions.collect()}
    rated = {(r["date_update"].date(), r["currency_code"]) for r in t.staged_rates.collect()}
    arrivals = defaultdict(lambda: ([], []))
    for r in payloads.extract_transactions(landed).withColumn("on", F.to_date("sent_dttm")).collect():
        arrivals[r["on"]][0].append(r)
    for r in payloads.extract_rates(landed).withColumn("on", F.to_date("sent_dttm")).collect():
        arrivals[r["on"]][1].append(r)
    expected, before = [], mart(operations, rated)
    for day in sorted(arrivals):
        for r in arrivals[day][0]:
            old = operations.get(r["operation_id"])
            if old is None or state(r)[0] > old[0]:
                operations[r["operation_id"]] = state(r)
        rated |= {(r["date_update"].date(), r["currency_code"]) for r in arrivals[day][1]}
        after = mart(operations, rated)
        for group in before.keys() | after.keys():
            old, new = before.get(group), after.get(group)
            if old != new:
                change = "added" if old is None else "removed" if new is None else "changed"
                old, new = old or (None, None), new or (None, None)
                expected.append((day, *group, change, old[0], new[0], old[1], new[1]))
        before = after
    assert expected and rows_of(queries.mart_revisions(spark, folder)) == norm_rows(expected)
    final = {(r["date_update"], r["currency_from"]): r["amount_total"] for r in queries.end_to_end_mart(spark, folder).collect()}
    assert final == {group: row[0] for group, row in before.items()}


def test_a_group_may_vanish_and_return(spark):
    from remitlake.operators.revisions import mart_revisions

    def at(day, hour=0):
        return dt.datetime(2025, 3, day, hour)

    columns = ["operation_id", "transaction_dt", "sent_dttm", "object_id", "currency_code", "account_number_from", "amount"]
    tx = lambda rows: spark.createDataFrame(rows, columns).withColumn("transaction_dt", F.col("transaction_dt").cast("timestamp_ntz"))
    staged = tx([("a", at(1), at(1), "m1", 840, 1, 10)])
    messages = tx([("a", at(2), at(3), "m2", 840, 1, 10), ("b", at(1), at(5), "m3", 840, 2, 10), ("b", at(1), at(6), "m3b", 840, 2, 10)])
    rates = lambda rows: spark.createDataFrame(rows, "date_update timestamp, currency_code int, sent_dttm timestamp")
    got = mart_revisions(staged, messages, rates([(at(1), 840, at(1))]), rates([(at(2), 840, at(4))]))
    assert rows_of(got) == norm_rows([
        (dt.date(2025, 3, 3), dt.date(2025, 3, 1), 840, "removed", 10, None, 1, None),
        (dt.date(2025, 3, 4), dt.date(2025, 3, 2), 840, "added", None, 10, None, 1),
        (dt.date(2025, 3, 5), dt.date(2025, 3, 1), 840, "added", None, 10, None, 1),
    ])


def test_operations_take_the_last_quote_before_them(spark, folder):
    quotes = defaultdict(list)
    for r in queries.current_rates(spark, folder).collect():
        if r["currency_code_with"] == 840 and r["currency_code_div"] > 0:
            quotes[r["currency_code"]].append((r["date_update"], r["currency_code_div"]))
    expected = []
    for r in queries.current_transactions(spark, folder).collect():
        earlier = [q for q in quotes[r["currency_code"]] if q[0] <= r["transaction_dt"]]
        at, rate = max(earlier) if earlier else (None, None)
        if r["currency_code"] == 840:
            at, rate = None, Decimal(1)
        value = None if rate is None else r["amount"] * rate
        expected.append((r["operation_id"], r["transaction_dt"], r["currency_code"], r["amount"], at, rate, value))
    assert rows_of(queries.convert_at_last_quote(spark, folder)) == norm_rows(expected)


def test_drilldown_equals_all_combinations(spark, folder):
    sums = defaultdict(lambda: defaultdict(Decimal))
    for r in queries.convert_amounts(spark, folder).collect():
        if r["status"] == "done" and r["transaction_type"] != "authorisation":
            sums[r["day"]][r["currency_code"], r["country"].strip(" ").lower(), r["transaction_type"]] += r["amount_base"] or 0
    expected = []
    for r in queries.turnover_dynamics(spark, folder).collect():
        if r["prev_turnover"] is None:
            continue
        now, then = sums[r["day"]], sums[r["day"] - dt.timedelta(days=1)]
        movement = sum(abs(now[c] - then[c]) for c in {*now, *then})
        found = {}
        for fixed in (c for n in (1, 2, 3) for c in combinations(range(3), n)):
            for values in {tuple(c[i] if i in fixed else None for i in range(3)) for c in {*now, *then}}:
                inside = lambda c: all(v is None or v == x for v, x in zip(values, c))
                t, p = (sum((v for c, v in side.items() if inside(c)), Decimal(0)) for side in (now, then))
                if movement and 10 * abs(t - p) >= movement:
                    found[values] = (t, p)
        for values, (t, p) in found.items():
            wider = lambda other: other != values and all(v is None or v == o for v, o in zip(values, other))
            if not any(wider(other) for other in found):
                expected.append((r["day"], *values, t, p, t - p, float(t - p) / float(movement)))
    assert expected and rows_of(queries.turnover_change_drilldown(spark, folder)) == norm_rows(expected)


def test_level_cuts_are_the_cheapest_of_all():
    rng = np.random.default_rng(1)
    for n in range(2, 17):
        y = np.where(np.arange(n) < n // 2, 0.0, rng.choice([0.0, 2.0])) + rng.normal(size=n) * 0.3
        best = []
        for flags in product([0, 1], repeat=n - 1):
            starts = [0, *[i + 1 for i, f in enumerate(flags) if f]]
            parts = [y[a:b] for a, b in zip(starts, [*starts[1:], n])]
            if len(starts) == 1 or min(map(len, parts)) >= 3:
                best.append((round(sum(((p - p.mean()) ** 2).sum() + 0.5 for p in parts), 9), len(starts), starts))
        if n >= 6:
            assert shifts.level_cuts(y, 0.5, shortest=3) == min(best)[2]
        else:
            assert shifts.level_cuts(y, 0.5, shortest=3) == [0]


def test_planted_shift_is_found_and_steady_turnover_has_one_level(spark):
    rows = []
    for i in range(70):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(days=i)
        weekend = 3 if at.weekday() > 4 else 10
        rows += [("done", "sbp_incoming", 1, at, weekend * 1000), ("done", "sbp_incoming", 2, at, weekend * (1000 if i < 30 else 5000))]
    rows.append(("done", "sbp_incoming", 3, dt.datetime(2025, 1, 1), -5))  # a single day, and a negative sum
    tx = spark.createDataFrame(rows, "status string, transaction_type string, currency_code int, transaction_dt timestamp, amount long")
    found = sorted(map(tuple, shifts.level_shifts(tx).collect()))
    assert [(r[0], r[1], r[3]) for r in found] == [
        (1, dt.date(2025, 1, 1), 70), (2, dt.date(2025, 1, 1), 30), (2, dt.date(2025, 1, 31), 40), (3, dt.date(2025, 1, 1), 1),
    ]
    assert found[1][5] is None and found[2][5] == pytest.approx(found[2][4] / found[1][4] - 1) and found[2][5] > 3
