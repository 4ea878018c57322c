"""Streams over a log split into several files, stopped and resumed from the checkpoint."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from remitlake import queries
from remitlake.operators import envelopes
from remitlake.plans.daily import Warehouse
from remitlake.sources.landing import append_landing, read_landing
from remitlake.operators.payloads import extract_transactions
from remitlake.schemas import ENVELOPE, TOPIC_RECORD
from remitlake.streaming import alerts, jobs
from tests.helpers import norm_rows, rows_of


@pytest.fixture(scope="module")
def split_log(spark, data_root, tmp_path_factory):
    """The log written as one file per (offset range), so each trigger reads one file."""
    folder = f"{data_root}/sf0.001"
    records = spark.read.parquet(f"{folder}/topic_records.parquet")
    root = str(tmp_path_factory.mktemp("log"))
    parts = records.withColumn("_slice", F.pmod(F.col("offset"), F.lit(4)))
    for i in range(4):
        parts.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{root}/slice={i}")
    return folder, records, root


def _stream(spark, root, slices):
    # Each call sees only the slices copied so far, like a topic that grows.
    return jobs.log_stream(spark, f"{root}/slice=[{''.join(str(s) for s in slices)}]/*.parquet", files_per_batch=1)


def test_ingest_stream_with_restart_equals_batch(spark, split_log, tmp_path):
    folder, records, root = split_log
    landed = spark.read.parquet(f"{folder}/landed_messages.parquet")
    landing, ckpt = f"{tmp_path}/landing", f"{tmp_path}/ckpt"
    append_landing(spark, landing, landed)
    jobs.ingest_stream(spark, _stream(spark, root, [0, 1]), landing, f"{tmp_path}/q", ckpt)
    jobs.ingest_stream(spark, _stream(spark, root, [0, 1, 2, 3]), landing, f"{tmp_path}/q", ckpt)
    # Replaying everything with a new checkpoint adds nothing either.
    jobs.ingest_stream(spark, _stream(spark, root, [0, 1, 2, 3]), landing, f"{tmp_path}/q", f"{tmp_path}/ckpt2")
    streamed = read_landing(spark, landing)
    batch = queries.ingest_topic(spark, folder)
    assert streamed.count() == landed.count() + batch.count()
    assert rows_of(streamed.select("object_id")) == rows_of(landed.select("object_id").unionByName(batch.select("object_id")))


def test_quarantine_stream_equals_validate(spark, split_log, tmp_path):
    folder, records, root = split_log
    jobs.quarantine_stream(spark, _stream(spark, root, [0, 1, 2]), f"{tmp_path}/q", f"{tmp_path}/c")
    jobs.quarantine_stream(spark, _stream(spark, root, [0, 1, 2, 3]), f"{tmp_path}/q", f"{tmp_path}/c")
    jobs.quarantine_stream(spark, _stream(spark, root, [0, 1, 2, 3]), f"{tmp_path}/q", f"{tmp_path}/c2")
    got = spark.read.parquet(f"{tmp_path}/q")
    assert rows_of(got) == rows_of(envelopes.validate_envelopes(envelopes.parse_envelopes(records)))


def test_operation_state_stream_equals_upsert(spark, split_log, tmp_path):
    folder, records, root = split_log
    wh = Warehouse(spark, str(tmp_path))
    wh.transactions.create(spark.read.parquet(f"{folder}/staged_transactions.parquet"))
    jobs.operation_state_stream(spark, _stream(spark, root, [3, 1]), wh, f"{tmp_path}/c")
    jobs.operation_state_stream(spark, _stream(spark, root, [0, 1, 2, 3]), wh, f"{tmp_path}/c")
    assert rows_of(wh.transactions.read().drop("day")) == rows_of(queries.upsert_transactions(spark, folder))


def test_watermark_dedup_drops_late_records(spark, tmp_path):
    def rec(oid, minute, offset):
        # Made-up envelopes for the test.
        value = json.dumps({"object_id": oid, "object_type": "TRANSACTION", "sent_dttm": f"2025-04-01T10:{minute:02d}:00", "payload": {}})
        return (None, value.encode(), "t", 0, offset, dt.datetime(2025, 4, 1, 10, minute, tzinfo=dt.timezone.utc), 0)

    batches = [[rec("a", 0, 1), rec("a", 1, 2)], [rec("a", 2, 3), rec("b", 59, 4)], [rec("late", 10, 5), rec("c", 59, 6)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.parquet(f"{tmp_path}/in/b{i}")
    stream = jobs.log_stream(spark, f"{tmp_path}/in/*/*.parquet", files_per_batch=1)
    jobs.write_stream_to_folder(jobs.dedup_with_watermark(stream), f"{tmp_path}/out", f"{tmp_path}/ckpt")
    ids = sorted(r[0] for r in spark.read.parquet(f"{tmp_path}/out").select("object_id").collect())
    # Within the allowance a redelivery is dropped; a first-seen id behind the
    # watermark still passes (Spark keeps no state that old to compare with).
    assert ids == ["a", "b", "c", "late"]


def test_hourly_and_session_streams_survive_restart(spark, split_log, tmp_path):
    from remitlake.operators import sessions

    folder, records, root = split_log
    whole = jobs.log_stream(spark, f"{root}/slice=[0123]/*.parquet")
    hourly_once = jobs.hourly_turnover_stream(spark, whole, f"{tmp_path}/h1", f"{tmp_path}/h1c")
    events_once = jobs.queued_events_stream(spark, jobs.log_stream(spark, f"{root}/slice=[0123]/*.parquet"), f"{tmp_path}/e1", f"{tmp_path}/e1c")
    for slices in ([2, 0], [0, 1, 2, 3]):
        hourly = jobs.hourly_turnover_stream(spark, _stream(spark, root, slices), f"{tmp_path}/h2", f"{tmp_path}/h2c")
        events = jobs.queued_events_stream(spark, _stream(spark, root, slices), f"{tmp_path}/e2", f"{tmp_path}/e2c")
    assert rows_of(hourly.read()) == rows_of(hourly_once.read())
    once = sessions.sessions(events_once.read(), "account_number_from", "transaction_dt")
    split = sessions.sessions(events.read(), "account_number_from", "transaction_dt")
    assert rows_of(split) == rows_of(once)


def _records(rows):
    """Made-up log records: one for each (message id, payload)."""
    values = [json.dumps({"object_id": i, "object_type": "TRANSACTION", "sent_dttm": "2025-04-01T10:00:00", "payload": p}) for i, p in rows]
    at = dt.datetime(2025, 4, 1, 10, tzinfo=dt.timezone.utc)
    return [(None, v.encode(), "t", 0, n, at, 0) for n, v in enumerate(values)]


def test_the_same_copy_lands_in_any_split(spark, tmp_path):
    copies = _records([("a", {"x": 7}), ("b", {"x": 1}), ("a", {"x": 5}), ("known", {"x": 1}), ("a", {"x": 6})])
    history = spark.createDataFrame([("known", "TRANSACTION", copies[0][5], '{"x":9}')], ENVELOPE)
    for name, batches in {"one": [copies], "many": [[c] for c in copies], "reversed": [[c] for c in reversed(copies)]}.items():
        for i, rows in enumerate(batches):
            spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.parquet(f"{tmp_path}/{name}/in/b{i}")
        for run in range(2):  # the second run replays everything with a new checkpoint
            stream = jobs.log_stream(spark, f"{tmp_path}/{name}/in/*/*.parquet", files_per_batch=1)
            jobs.ingest_stream(spark, stream, f"{tmp_path}/{name}/landing", f"{tmp_path}/{name}/q", f"{tmp_path}/{name}/c{run}", history)
        landed = read_landing(spark, f"{tmp_path}/{name}/landing", base=history).collect()
        assert sorted((r["object_id"], r["payload"]) for r in landed) == [("a", '{"x":5}'), ("b", '{"x":1}'), ("known", '{"x":9}')]


def expected_alerts(messages, limit):
    queued, settled, now = {}, defaultdict(list), max(r["transaction_dt"] for r in messages)
    for r in messages:
        first = (r["transaction_dt"], r["object_id"], r["currency_code"], r["amount"])
        if r["status"] == "queued":
            queued[r["operation_id"]] = min(first, queued.get(r["operation_id"], first))
        elif r["status"] in ("done", "blocked", "chargeback"):
            settled[r["operation_id"]].append(r["transaction_dt"])
    for operation, (at, _, currency, amount) in queued.items():
        done = min((t for t in settled[operation] if t >= at), default=None)
        if at + limit < now and (done is None or done > at + limit):
            yield operation, at, at + limit, done, currency, amount


def test_alerts_are_the_same_for_any_split_and_restart(spark, split_log, tmp_path):
    folder, records, root = split_log
    messages = extract_transactions(envelopes.dedup_messages(envelopes.landable(envelopes.parse_envelopes(records)))).collect()
    expected = norm_rows(expected_alerts(messages, dt.timedelta(minutes=60)))
    assert expected and rows_of(queries.settlement_alerts(spark, folder)) == expected
    for slices in ([3, 1], [0, 1, 2, 3]):
        found = alerts.settlement_alerts_stream(spark, _stream(spark, root, slices), f"{tmp_path}/a", f"{tmp_path}/c")
        assert found.read().count() > 0
    assert rows_of(found.read().drop("day")) == expected


def test_a_late_settlement_withdraws_its_alert(spark, tmp_path):
    def payload(status, minute, operation=1):
        return {
            "operation_id": f"{operation:032d}", "account_number_from": 1, "account_number_to": 2, "currency_code": 840, "country": "usa",
            "status": status, "transaction_type": "sbp_incoming", "amount": 5, "transaction_dt": f"2025-04-01T{10 + minute // 60}:{minute % 60:02d}:00",
        }

    steps = [[("m1", payload("queued", 0))], [("m2", payload("queued", 90, 2))], [("m3", payload("done", 30))], [("m4", payload("done", 200, 3))]]
    seen = []
    for i, rows in enumerate(steps):
        spark.createDataFrame(_records(rows), TOPIC_RECORD).coalesce(1).write.parquet(f"{tmp_path}/in/b{i}")
        stream = jobs.log_stream(spark, f"{tmp_path}/in/*/*.parquet")
        found = alerts.settlement_alerts_stream(spark, stream, f"{tmp_path}/a", f"{tmp_path}/c")
        seen.append([int(r["operation_id"].replace("-", "")) for r in found.read().collect()])
    assert seen == [[], [1], [], [2]]
