"""Declared schemas of every table the jobs read or write.

Schemas are never inferred: readers pass these to Spark so a drifting file
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

ENVELOPE = T.StructType(
    [
        T.StructField("object_id", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("sent_dttm", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The nine business fields of a transaction, in payload order.
TRANSACTION_FIELDS = [
    "operation_id",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
]

TRANSACTION_TYPES = {
    "operation_id": T.StringType(),
    "account_number_from": T.LongType(),
    "account_number_to": T.LongType(),
    "currency_code": T.IntegerType(),
    "country": T.StringType(),
    "status": T.StringType(),
    "transaction_type": T.StringType(),
    "amount": T.LongType(),
    "transaction_dt": T.TimestampNTZType(),
}

STAGED_TRANSACTION = T.StructType(
    [T.StructField(n, TRANSACTION_TYPES[n]) for n in TRANSACTION_FIELDS]
    + [T.StructField("sent_dttm", T.TimestampType()), T.StructField("object_id", T.StringType())]
)
STAGED_TRANSACTION_COLUMNS = [f.name for f in STAGED_TRANSACTION.fields]

RATE_FIELDS = ["date_update", "currency_code", "currency_code_with", "currency_code_div"]

STAGED_RATE = T.StructType(
    [
        T.StructField("date_update", T.TimestampNTZType()),
        T.StructField("currency_code", T.IntegerType()),
        T.StructField("currency_code_with", T.IntegerType()),
        T.StructField("currency_code_div", T.DecimalType(18, 8)),
        T.StructField("sent_dttm", T.TimestampType()),
        T.StructField("object_id", T.StringType()),
    ]
)
STAGED_RATE_COLUMNS = [f.name for f in STAGED_RATE.fields]

FILE_TRANSACTION = T.StructType(
    [T.StructField(n, T.StringType()) for n in TRANSACTION_FIELDS]
    + [
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)

# Columns of a CSV export file as written by the other service.
FILE_CSV_LINE = T.StructType([T.StructField(n, T.StringType()) for n in TRANSACTION_FIELDS])

GLOBAL_METRICS = T.StructType(
    [
        T.StructField("date_update", T.DateType()),
        T.StructField("currency_from", T.IntegerType()),
        T.StructField("amount_total", T.LongType()),
        T.StructField("cnt_transactions", T.LongType()),
        T.StructField("avg_transactions_per_account", T.DoubleType()),
        T.StructField("cnt_accounts_make_transactions", T.LongType()),
    ]
)
GLOBAL_METRICS_COLUMNS = [f.name for f in GLOBAL_METRICS.fields]

PROJECT_TABLES = {
    "topic_records": TOPIC_RECORD,
    "landed_messages": ENVELOPE,
    "staged_transactions": STAGED_TRANSACTION,
    "staged_rates": STAGED_RATE,
    "file_transactions": FILE_TRANSACTION,
}
