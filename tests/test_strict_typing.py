"""Message fields are accepted only as the JSON types and exact formats they are sent in."""

import json

from pyspark.sql import functions as F

from remitlake.operators.envelopes import parse_envelopes, redelivery_report
from remitlake.operators.payloads import transaction_fields
from remitlake.operators.turnover import convert_amounts

# Messages in this module are made up for the tests, many of them deliberately broken.
SENT = "2025-04-01T09:00:00"


def _envelopes(spark, texts):
    rows = [(0, i, t.encode()) for i, t in enumerate(texts)]
    return parse_envelopes(spark.createDataFrame(rows, "partition int, offset long, value binary")).collect()


def test_envelopes_need_strings_and_strict_json(spark):
    good = {"object_id": "a", "object_type": "TRANSACTION", "sent_dttm": SENT, "payload": {"x": 1}}
    texts = [
        json.dumps(good),
        json.dumps(good | {"object_id": 123}),
        json.dumps(good | {"object_id": {"id": "a"}}),
        json.dumps(good).replace('"', "'"),
        json.dumps(good) + " trailing",
        json.dumps(good | {"object_id": "b", "object_type": 7}),
        json.dumps(good | {"object_id": "c", "sent_dttm": SENT + "\n"}),
        json.dumps(good) + '] {"x":1}',
        json.dumps(good) + '} {"x":1}',
        json.dumps(good | {"object_id": "d", "payload": [{"x": [{"y": 1}]}]}),
    ]
    got = {r["offset"]: r for r in _envelopes(spark, texts)}
    assert sorted(got) == [0, 5, 6, 9]
    assert got[5]["object_type"] is None and got[6]["sent_dttm"] is None


def test_transaction_fields_reject_other_types_and_newlines(spark):
    good = {
        "operation_id": "0" * 32, "account_number_from": 1, "account_number_to": 2, "currency_code": 840,
        "country": "usa", "status": "done", "transaction_type": "sbp_incoming", "amount": "5",
        "transaction_dt": SENT,
    }
    cases = [
        ({}, []),
        ({"country": 5}, ["bad_country"]),
        ({"status": True}, ["bad_status"]),
        ({"transaction_type": {"a": 1}}, ["bad_transaction_type"]),
        ({"amount": "5\n"}, ["bad_amount"]),
        ({"operation_id": "0" * 32 + "\n"}, ["bad_operation_id"]),
        ({"transaction_dt": SENT + "\n"}, ["bad_transaction_dt"]),
    ]
    rows = [(i, json.dumps(good | change)) for i, (change, _) in enumerate(cases)]
    typed = transaction_fields(spark.createDataFrame(rows, "n int, payload string")).select("n", "reasons").collect()
    assert {r["n"]: r["reasons"] for r in typed} == {i: reasons for i, (_, reasons) in enumerate(cases)}


def test_copies_with_different_plain_text_differ(spark):
    rows = [("m", 0, "T", SENT, "abc", SENT), ("m", 0, "T", SENT, "xyz", SENT)]
    df = spark.createDataFrame(rows, "object_id string, partition int, object_type string, s string, payload string, t string")
    df = df.withColumn("sent_dttm", F.to_timestamp("s")).withColumn("timestamp", F.to_timestamp("t"))
    assert [r["identical"] for r in redelivery_report(df).collect()] == [False]


def test_rates_are_carried_up_to_the_last_day_of_any_pair(spark):
    daily = spark.sql(
        "SELECT date'2025-04-01' day, 978 currency_code, 840 currency_code_with, cast(2 as decimal(18,8)) rate"
        " UNION ALL SELECT date'2025-04-03', 840, 978, cast(0.5 as decimal(18,8))"
    )
    tx = spark.sql(
        "SELECT 'o' operation_id, timestamp_ntz'2025-04-03 10:00:00' transaction_dt, 978 currency_code, 'x' country,"
        " 'done' status, 'sbp_incoming' transaction_type, 10L amount, 1L account_number_from"
    )
    assert [int(r["amount_base"]) for r in convert_amounts(tx, daily, max_age_days=3).collect()] == [20]
