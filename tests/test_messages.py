"""Envelope parsing and payload typing checked against a row-by-row statement of the rules."""

import json

import pyarrow.parquet as pq
import pytest

from remitlake import queries
from remitlake.operators import envelopes, payloads
from tests import row_rules as R
from tests.helpers import normalise, rows_of

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _records(folder):
    return pq.read_table(f"{folder}/topic_records.parquet").to_pylist()


def _landed(folder):
    return pq.read_table(f"{folder}/landed_messages.parquet").to_pylist()


def test_parse_envelopes_matches_rules(spark, folder):
    expected = []
    for r in _records(folder):
        env = R.envelope(r["value"])
        if env is not None:
            oid, otype, sent, _ = env
            expected.append((r["partition"], r["offset"], oid, otype, normalise(sent)))
    got = rows_of(queries.parse_envelopes(spark, folder), ["partition", "offset", "object_id", "object_type", "sent_dttm"])
    assert got == sorted(expected, key=repr)


def test_payload_text_is_the_same_json(spark, folder):
    by_key = {(r["partition"], r["offset"]): R.envelope(r["value"]) for r in _records(folder)}
    for row in queries.parse_envelopes(spark, folder).collect():
        want = by_key[(row["partition"], row["offset"])][3]
        if want is None:
            assert row["payload"] is None
        else:
            assert row["payload"] is not None
            try:
                assert json.loads(row["payload"]) == json.loads(want)
            except ValueError:
                assert row["payload"] == want


def test_validate_and_landable_partition_parsed_rows(spark, folder):
    parsed = queries.parse_envelopes(spark, folder)
    bad = queries.validate_envelopes(spark, folder)
    good = envelopes.landable(parsed)
    assert bad.count() + good.count() == parsed.count()
    for row in bad.collect():
        assert row["reasons"] == sorted(set(row["reasons"])) and row["reasons"]


def test_dedup_keeps_smallest_copy(spark, folder):
    best = {}
    for r in _records(folder):
        env = R.envelope(r["value"])
        if env is None or env[1] is None or env[2] is None or env[3] is None:
            continue
        key = (env[2], env[1], env[3])
        if env[0] not in best or key < best[env[0]]:
            best[env[0]] = key
    got = {r["object_id"]: r for r in queries.dedup_messages(spark, folder).collect()}
    assert set(got) == set(best)
    for oid, (sent, otype, _payload) in best.items():
        assert normalise(got[oid]["sent_dttm"]) == normalise(sent) and got[oid]["object_type"] == otype


def test_dedup_ignores_order_and_extra_copies(spark, folder):
    records = spark.read.parquet(f"{folder}/topic_records.parquet")
    shuffled = records.unionByName(records.sample(fraction=0.3, seed=3)).orderBy("timestamp")
    base = envelopes.dedup_messages(envelopes.landable(envelopes.parse_envelopes(records)))
    more = envelopes.dedup_messages(envelopes.landable(envelopes.parse_envelopes(shuffled)))
    assert rows_of(base) == rows_of(more)


def test_extract_and_validate_transactions_match_rules(spark, folder):
    expected_rows, expected_bad = [], []
    for m in _landed(folder):
        if m["object_type"] != "TRANSACTION":
            continue
        row, reasons = R.typed_transaction(m["payload"])
        if row is None:
            expected_bad.append((m["object_id"], tuple(reasons)))
        else:
            expected_rows.append((m["object_id"], *[normalise(row[k]) for k in R.TX_RULES]))
    got = rows_of(queries.extract_transactions(spark, folder), ["object_id", *R.TX_RULES])
    assert got == sorted(expected_rows, key=repr)
    got_bad = rows_of(queries.validate_transactions(spark, folder), ["object_id", "reasons"])
    assert got_bad == sorted(expected_bad, key=repr)


def test_extract_rates_match_rules(spark, folder):
    expected = []
    for m in _landed(folder):
        if m["object_type"] != "CURRENCY":
            continue
        row = R.typed_rate(m["payload"])
        if row is not None:
            expected.append((m["object_id"], *[normalise(row[k]) for k in R.RATE_RULES]))
    got = rows_of(queries.extract_rates(spark, folder), ["object_id", *R.RATE_RULES])
    assert got == sorted(expected, key=repr)


def test_current_transactions_newest_wins(spark, folder):
    """Brute force over all candidates: staging, landing and the deduplicated log."""
    cands = {}

    def offer(row):
        key = (row["transaction_dt"], normalise(row["sent_dttm"]), row["object_id"])
        cur = cands.get(row["operation_id"])
        if cur is None or key > cur[0]:
            cands[row["operation_id"]] = (key, row)

    for r in pq.read_table(f"{folder}/staged_transactions.parquet").to_pylist():
        offer(r)
    for r in payloads.extract_transactions(spark.read.parquet(f"{folder}/landed_messages.parquet")).collect():
        offer(r.asDict())
    for r in queries.dedup_messages(spark, folder).where("object_type = 'TRANSACTION'").collect():
        row, _ = R.typed_transaction(r["payload"])
        if row is not None:
            row.update(object_id=r["object_id"], sent_dttm=r["sent_dttm"])
            offer(row)
    got = {r["operation_id"]: r for r in queries.current_transactions(spark, folder).collect()}
    assert set(got) == set(cands)
    for op, (key, row) in cands.items():
        assert got[op]["object_id"] == row["object_id"]
        assert got[op]["status"] == row["status"]
