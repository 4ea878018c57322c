"""File feed, quality reports, cube and rollup, log audits and on-disk layouts."""

import collections
import datetime as dt
import json
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from remitlake import queries
from remitlake.plans import archive
from tests import row_rules as R
from tests.helpers import norm_rows, normalise, rows_of


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _file_line(r):
    def strip(v):
        return None if v is None else v.strip()

    t = {k: strip(r[k]) for k in R.TX_RULES}
    reasons, row = [], {}
    checks = {
        "operation_id": R.uuid,
        "account_number_from": lambda v: R.integer(v, 64),
        "account_number_to": lambda v: R.integer(v, 64),
        "currency_code": lambda v: R.integer(v, 32),
        "country": lambda v: v if 0 < len(v) <= 80 else None,
        "status": lambda v: v if 0 < len(v) <= 50 else None,
        "transaction_type": lambda v: v if 0 < len(v) <= 50 else None,
        "amount": lambda v: R.integer(v, 64),
        "transaction_dt": R.wall,
    }
    for k, rule in checks.items():
        if not t[k]:
            reasons.append(f"missing_{k}")
            continue
        v = rule(t[k])
        if v is None:
            reasons.append(f"bad_{k}")
        row[k] = v
    return (None if reasons else row), reasons


def test_ingest_file_exports_matches_rules(spark, folder):
    seen, want = set(), []
    for r in pq.read_table(f"{folder}/file_transactions.parquet").to_pylist():
        key = (r["file_name"], r["line_no"])
        if key in seen:
            continue
        seen.add(key)
        row, _ = _file_line(r)
        if row is not None:
            want.append((*[row[k] for k in R.TX_RULES], r["file_name"], r["line_no"]))
    got = rows_of(queries.ingest_file_exports(spark, folder), [*R.TX_RULES, "file_name", "line_no"])
    assert got == norm_rows(want)


def test_file_export_audit(spark, folder):
    rows = pq.read_table(f"{folder}/file_transactions.parquet").to_pylist()
    per = collections.defaultdict(list)
    for r in rows:
        per[r["file_name"]].append(r)
    want = []
    for name, rs in per.items():
        lines = {r["line_no"] for r in rs}
        invalid = {r["line_no"] for r in rs if _file_line(r)[0] is None}
        ops = {r["operation_id"].strip().lower() for r in rs if r["operation_id"] is not None}
        want.append((name, len(rs), len(lines), len(rs) - len(lines), len(invalid), len(ops), min(lines), max(lines)))
    got = rows_of(queries.file_export_audit(spark, folder), ["file_name", "rows", "lines", "repeated", "invalid", "operations", "first_line", "last_line"])
    assert got == norm_rows(want)


def test_country_spellings(spark, folder):
    counts = collections.Counter()
    for src, table in (("staged", "staged_transactions"), ("files", "file_transactions")):
        for r in pq.read_table(f"{folder}/{table}.parquet", columns=["country"]).to_pylist():
            if r["country"] is not None:
                counts[(src, r["country"])] += 1
    want = [(s, sp, unicodedata.normalize("NFC", sp).strip().lower(), n) for (s, sp), n in counts.items()]
    assert rows_of(queries.country_spellings(spark, folder)) == norm_rows(want)


def test_consolidate_and_reconcile(spark, folder):
    cur = {r["operation_id"]: r for r in queries.current_transactions(spark, folder).collect()}
    files = queries.ingest_file_exports(spark, folder).collect()
    best_file = {}
    for f in files:
        key = (f["transaction_dt"], normalise(f["exported_at"]), "files", tuple(-ord(c) for c in f["file_name"]), -f["line_no"])
        if f["operation_id"] not in best_file or key > best_file[f["operation_id"]][0]:
            best_file[f["operation_id"]] = (key, f)
    want = {}
    for op, m in cur.items():
        want[op] = ((m["transaction_dt"], normalise(m["sent_dttm"]), "messages"), m, "messages")
    for op, (key, f) in best_file.items():
        if op not in want or key[:3] > want[op][0]:
            want[op] = (key[:3], f, "files")
    got = {r["operation_id"]: r for r in queries.consolidate_feeds(spark, folder).collect()}
    assert set(got) == set(want)
    for op, (_, row, feed) in want.items():
        assert got[op]["feed"] == feed and got[op]["status"] == row["status"] and got[op]["amount"] == row["amount"]
    rec = {r["operation_id"]: r for r in queries.reconcile_feeds(spark, folder).collect()}
    assert set(rec) == set(cur) & set(best_file)
    for op, r in rec.items():
        f = best_file[op][1]
        assert r["file_status"] == f["status"] and r["same_amount"] == (cur[op]["amount"] == f["amount"])


def test_cube_and_rollup(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cur = queries.current_transactions(spark, folder).collect()
    dims = ["currency_code", "status", "transaction_type"]
    want = {}
    for mask in range(8):
        groups = collections.defaultdict(lambda: [0, 0, set()])
        for t in cur:
            key = tuple(None if mask & (4 >> i) else t[d] for i, d in enumerate(dims))
            g = groups[key]
            g[0] += 1
            g[1] += t["amount"]
            g[2].add(t["account_number_from"])
        for key, (n, a, s) in groups.items():
            want[(*key, mask)] = (n, a, len(s))
    got = {(r["currency_code"], r["status"], r["transaction_type"], r["grouping_id"]): (r["operations"], r["amount_total"], r["senders"]) for r in queries.metrics_cube(spark, folder).collect()}
    assert got == want
    roll = queries.metrics_rollup(spark, folder).collect()
    levels = collections.Counter(r["level"] for r in roll)
    assert levels["all"] == 1 and levels["month"] == len({r["month"] for r in roll if r["level"] == "month_currency"})
    overall = next(r for r in roll if r["level"] == "all")
    assert overall["operations"] == len(cur) and overall["senders"] == len({t["account_number_from"] for t in cur})


def test_log_audits(spark, data_root):
    folder = f"{data_root}/odd"
    recs = pq.read_table(f"{folder}/topic_records.parquet").to_pylist()
    per = collections.defaultdict(lambda: [0, 0, 0])
    for r in recs:
        p = per[(r["topic"], r["partition"])]
        p[0] += 1
        p[1] += r["key"] is None
        env = None
        try:
            doc = json.loads(r["value"].decode("utf-8", errors="replace")) if r["value"] is not None else None
            env = doc if isinstance(doc, dict) else None
        except ValueError:
            env = None
        p[2] += env is None
    got = {(r["topic"], r["partition"]): (r["records"], r["null_keys"], r["unreadable"]) for r in queries.topic_partition_audit(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in per.items()}
    copies = collections.Counter()
    for r in recs:
        env = R.envelope(r["value"])
        if env is not None:
            copies[env[0]] += 1
    red = {r["object_id"]: r["copies"] for r in queries.redelivery_report(spark, folder).collect()}
    assert red == {k: v for k, v in copies.items() if v > 1}
    hourly = queries.hourly_message_volume(spark, folder).agg(F.sum("records"), F.sum("bytes")).first()
    assert hourly[0] == len(recs) and hourly[1] == sum(len(r["value"]) for r in recs if r["value"] is not None)


def test_layouts_on_disk(spark, sf01, scratch):
    staged = spark.read.parquet(f"{sf01}/staged_transactions.parquet")
    back = archive.write_staging_by_day(staged, f"{scratch}/by_day")
    assert rows_of(back.drop("day")) == rows_of(staged)
    day = back.select("day").first()[0]
    one = archive.read_day(spark, f"{scratch}/by_day", day)
    assert "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().executedPlan().toString()
    assert rows_of(one.drop("day")) == rows_of(staged.where(F.to_date("transaction_dt") == F.lit(day)))
    archive.write_staging_by_day(staged, f"{scratch}/by_day")
    assert rows_of(spark.read.parquet(f"{scratch}/by_day").select("operation_id")) == rows_of(staged.select("operation_id"))
    as_of = dt.date(2025, 6, 15)
    arch = archive.archive_by_age(staged, f"{scratch}/archive", as_of)
    assert arch.count() == staged.count()
    for r in arch.select("transaction_dt", "bucket").collect():
        d = r["transaction_dt"].date()
        want = d if d >= dt.date(2025, 3, 1) else (d.replace(day=1) if d >= dt.date(2023, 1, 1) else d.replace(month=1, day=1))
        assert r["bucket"] == want


def test_cap_batch_prefix(spark, sf01):
    from remitlake.operators.batches import cap_batch

    landed = spark.read.parquet(f"{sf01}/landed_messages.parquet")
    day = landed.agg(F.max(F.to_date("sent_dttm"))).first()[0]
    small = cap_batch(landed, day, "TRANSACTION", 5).collect()
    big = cap_batch(landed, day, "TRANSACTION", 50).collect()
    assert [r["object_id"] for r in small] == [r["object_id"] for r in sorted(big, key=lambda r: r["rank"])][:5]
    assert [r["rank"] for r in small] == [1, 2, 3, 4, 5]


def test_upsert_metrics_keeps_unmatched_rows(spark, sf01):
    merged = queries.upsert_metrics(spark, sf01)
    target = queries.global_metrics(spark, sf01)
    keys = ["date_update", "currency_from"]
    assert merged.count() == merged.select(*keys).distinct().count()
    assert target.join(merged, keys, "left_anti").count() == 0


def test_hot_day_is_written_by_several_tasks(spark, scratch):
    import os

    base = dt.datetime(2025, 4, 1, 12)
    # Made-up rows: one day holds almost everything, as an aggregator's busy day would.
    rows = [
        (f"{i:08x}-0000-4000-8000-000000000000", 9100000001, 1, 643, "russia", "done", "sbp_outgoing", i,
         base if i % 50 else base + dt.timedelta(days=1 + i % 3), base.replace(tzinfo=dt.timezone.utc), f"m{i}")
        for i in range(4000)
    ]
    from remitlake.schemas import STAGED_TRANSACTION

    staged = spark.createDataFrame(rows, STAGED_TRANSACTION)
    back = archive.write_staging_by_day(staged, f"{scratch}/hot")
    hot_dir = f"{scratch}/hot/day=2025-04-01"
    files = [f for f in os.listdir(hot_dir) if f.endswith(".parquet")]
    assert len(files) > 1
    for f in files:
        ids = [r[0] for r in spark.read.parquet(f"{hot_dir}/{f}").select("operation_id").collect()]
        assert ids == sorted(ids)
    assert back.count() == len(rows)
