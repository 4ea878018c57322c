"""Links, circles, sender summaries and recovered reports against plain computations."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from remitlake import queries
from remitlake.operators import network, recovery
from remitlake.operators.files import file_rejects
from remitlake.plans import senders
from tests.helpers import norm_rows, rows_of

PAYMENT = "operation_id string, account_number_from long, account_number_to long, transaction_dt timestamp, status string, transaction_type string"


@pytest.fixture(scope="module")
def payments(spark):
    """Made-up payments among few accounts, a third of them through one, some at the same time."""
    rng = random.Random(11)
    rows = []
    for i in range(420):
        ends = [rng.randint(1, 40), rng.randint(1, 40)]
        if i % 3 == 0:
            ends[i % 2] = 99
        at = dt.datetime(2025, 3, 1) + dt.timedelta(hours=rng.randint(0, 500))
        rows.append((f"op{i}", *ends, at, "done" if i % 10 else "queued", "authorisation" if i % 11 == 0 else "sbp_incoming"))
    return spark.createDataFrame(rows, PAYMENT).withColumn("transaction_dt", F.col("transaction_dt").cast("timestamp_ntz"))


def counted(rows):
    return [r for r in rows if r["status"] == "done" and r["transaction_type"] != "authorisation"]


def test_every_circle_is_found(spark, payments):
    ops = sorted(counted(payments.collect()), key=lambda r: r["transaction_dt"])
    by_sender = defaultdict(list)
    for r in ops:
        by_sender[r["account_number_from"]].append(r)
    span, found = dt.timedelta(hours=72), []

    def search(path):
        last = path[-1]
        if last["account_number_to"] == path[0]["account_number_from"]:
            if len(path) > 1:
                found.append(([r["operation_id"] for r in path], path[0]["account_number_from"], len(path), path[0]["transaction_dt"], last["transaction_dt"]))
            return
        if len(path) == 4 or last["account_number_to"] in {r["account_number_from"] for r in path}:
            return
        for r in by_sender[last["account_number_to"]]:
            if last["transaction_dt"] < r["transaction_dt"] <= path[0]["transaction_dt"] + span:
                search([*path, r])

    for r in ops:
        search([r])
    assert {n for _, _, n, *_ in found} == {2, 3, 4}
    assert rows_of(network.circular_payments(payments)) == norm_rows(found)
    # Whichever accounts count as busy, the circles are the same.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(network, "BUSY_SHARE", 0.2)
        assert rows_of(network.circular_payments(payments)) == norm_rows(found)


def test_linked_accounts_share_a_group(spark, payments):
    pairs = Counter()
    for r in counted(payments.collect()):
        a, b = sorted((r["account_number_from"], r["account_number_to"]))
        pairs[a, b] += a != b
    links = [p for p, n in pairs.items() if n >= 2]
    group = {a: a for p in links for a in p}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    sizes, direct = Counter(group.values()), Counter(a for p in links for a in p)
    assert rows_of(network.linked_accounts(payments)) == norm_rows((a, g, sizes[g], direct[a]) for a, g in group.items())
    assert network.linked_accounts(payments.limit(0)).count() == 0


def test_long_chains_and_large_stars_are_one_group_each(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 500)]
    links = spark.createDataFrame([(b, a) for a, b in chain] + star, "a long, b long")
    groups = {r["node"]: r["group_id"] for r in network.connected_groups(links).collect()}
    assert groups == {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(500)}


def test_ranges_count_senders_once_and_a_day_can_be_replaced(spark, sf01, scratch):
    tx = queries.current_transactions(spark, sf01)
    rows = tx.select(F.to_date("transaction_dt").alias("day"), "currency_code", "account_number_from").collect()
    days = sorted({r["day"] for r in rows})
    got = {tuple(r)[:3]: (r["operations"], r["senders_est"]) for r in queries.distinct_senders_range(spark, sf01).collect()}
    expected = {}
    for i, first in enumerate(days):
        seen, count = defaultdict(set), Counter()
        by_day = defaultdict(list)
        for r in rows:
            by_day[r["day"]].append(r)
        for last in days[i:]:
            for r in by_day[last]:
                seen[r["currency_code"]].add(r["account_number_from"])
                count[r["currency_code"]] += 1
            expected |= {(first, last, c): (count[c], len(seen[c])) for c in count}
    assert got.keys() == expected.keys()
    for key, (operations, distinct) in expected.items():
        assert got[key][0] == operations and abs(got[key][1] - distinct) <= 0.05 * distinct

    table = senders.summary_table(spark, f"{scratch}/senders")
    senders.summarise_days(table, tx)
    loads = table.committed_loads()
    # More operations of one day arrive: only its summary is made again.
    senders.summarise_days(table, tx.unionByName(tx.where(F.to_date("transaction_dt") == days[3])), [days[3]])
    again = table.committed_loads()
    assert [d for d in days if loads[d] != again[d]] == [days[3]]
    one_day = spark.createDataFrame([(days[3], days[3])], "first_day date, last_day date")
    replaced = {r["currency_code"]: (r["operations"], r["senders_est"]) for r in senders.distinct_senders(table, one_day).collect()}
    assert replaced == {c: (2 * n, s) for (a, b, c), (n, s) in got.items() if a == b == days[3]}


def test_sketches_of_many_senders_stay_close(spark, scratch):
    tx = spark.range(200_000).select(
        F.timestamp_seconds(1_740_787_200 + F.col("id") % 20 * 86_400).alias("transaction_dt"),
        F.lit(840).alias("currency_code"), (F.col("id") % 90_000).alias("account_number_from"),
    )
    table = senders.summary_table(spark, f"{scratch}/many")
    senders.summarise_days(table, tx)
    exact = [{i % 90_000 for i in range(day, 200_000, 20)} for day in range(20)]
    for r in senders.distinct_senders(table).collect():
        first, last = ((d - dt.date(2025, 3, 1)).days for d in (r["first_day"], r["last_day"]))
        distinct = len(set().union(*exact[first : last + 1]))
        assert abs(r["senders_est"] - distinct) <= 0.05 * distinct


def test_reports_without_id_find_their_operation(spark):
    # Made-up operations and reports.
    at = lambda day, second=0: dt.datetime(2025, 3, day, 12, 0, second)
    same = (1, 2, 840, "sbp_incoming", 500)
    kinds = "account_number_from long, account_number_to long, currency_code int, transaction_type string, amount long"
    operations = spark.createDataFrame(
        [("c", at(3), *same), ("b", at(5), *same), ("a", at(5), *same), ("far", at(20), *same), ("other", at(4), 1, 2, 840, "sbp_incoming", 501)],
        f"operation_id string, transaction_dt timestamp, {kinds}",
    )
    reports = spark.createDataFrame(
        [("messages", "m1", "done", at(4, 10), *same), ("files", "f:2", "done", at(28), *same), ("files", "f:3", "done", at(27), *same)],
        f"source string, report string, status string, transaction_dt timestamp, {kinds}",
    )
    got = {r["report"]: (r["operation_id"], r["candidates"], r["seconds_apart"]) for r in recovery.recover_operation_ids(reports, operations).collect()}
    assert got == {"m1": ("a", 3, 86390.0), "f:2": (None, 0, None), "f:3": ("far", 1, 604800.0)}


def test_every_lost_report_has_a_row(spark, data_root):
    folder = f"{data_root}/sf0.1"  # smaller exports hold no such line
    rows = queries.recover_operation_ids(spark, folder).collect()
    assert len({(r["source"], r["report"]) for r in rows}) == len(rows)
    lost = lambda rejects: rejects.where("reasons in (array('bad_operation_id'), array('missing_operation_id'))")
    landed = {r["object_id"] for r in lost(queries.validate_transactions(spark, folder)).collect()}
    assert landed < {r["report"] for r in rows if r["source"] == "messages"}
    lines = {"files": spark.read.parquet(f"{folder}/file_transactions.parquet"), "exports": queries.csv_export_files(spark, folder)}
    for source, feed in lines.items():
        expected = {f"{r['file_name']}:{r['line_no']}" for r in lost(file_rejects(feed)).collect()}
        assert expected and expected == {r["report"] for r in rows if r["source"] == source}
