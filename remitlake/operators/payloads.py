"""Typed transaction and rate rows from message payloads, with reasons.

A payload is parsed once with ``from_json`` into an all-string struct, so a
number may arrive bare or quoted; each field is then checked with a strict
format rule (``remitlake.functions.parsing``).  Every failing field yields a
reason, so one bad message is quarantined instead of failing a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.functions.parsing import (
    canonical_uuid,
    is_json_string,
    json_candidate,
    one_row,
    rate_decimal,
    strict_int,
    strict_json,
    strict_long,
    wall_clock,
)
from remitlake.schemas import RATE_FIELDS, TRANSACTION_FIELDS

TRANSACTION = "TRANSACTION"
CURRENCY = "CURRENCY"

# Longest accepted text of the string fields (staging column widths).
TEXT_LIMITS = {"country": 80, "status": 50, "transaction_type": 50}

_TX_TEXT_SCHEMA = ", ".join(f"{n} string" for n in TRANSACTION_FIELDS)
# The rate travels under the key currency_with_div; the column is currency_code_div.
_RATE_TEXT_SCHEMA = "date_update string, currency_code string, currency_code_with string, currency_with_div string"


def _text_field(fields: Column, name: str) -> Column:
    """A field that is a JSON string and not too long; else null."""
    fits = F.char_length(fields[name]) <= TEXT_LIMITS[name]
    return F.when(is_json_string(F.col("_document"), name) & fits, fields[name])


def _transaction_parsers(f: Column) -> dict[str, Column]:
    return {
        "operation_id": canonical_uuid(f["operation_id"]),
        "account_number_from": strict_long(f["account_number_from"]),
        "account_number_to": strict_long(f["account_number_to"]),
        "currency_code": strict_int(f["currency_code"]),
        "country": _text_field(f, "country"),
        "status": _text_field(f, "status"),
        "transaction_type": _text_field(f, "transaction_type"),
        "amount": strict_long(f["amount"]),
        "transaction_dt": wall_clock(f["transaction_dt"]),
    }


def _rate_parsers(f: Column) -> dict[str, Column]:
    return {
        "date_update": wall_clock(f["date_update"]),
        "currency_code": strict_int(f["currency_code"]),
        "currency_code_with": strict_int(f["currency_code_with"]),
        "currency_code_div": rate_decimal(f["currency_with_div"]),
    }


def _typed(df: DataFrame, text_schema: str, parsers, raw_names: dict[str, str]) -> DataFrame:
    """Add typed fields plus ``reasons`` (sorted; empty when the row is valid).

    The payload is unwrapped and parsed once per row (each step in its own
    projection); the typed values are produced by a generator, so the reasons,
    and later filters on them, look at the values and do not parse them again.
    Rows that were typed before, and stored since, stay as they are.
    """
    if "reasons" in df.columns:
        return df
    f = F.col("_f")
    values = parsers(f)
    missing = F.array(*[f[raw_names.get(name, name)].isNull() for name in values])
    typed = F.struct(*[v.alias(n) for n, v in values.items()], missing.alias("_missing"), F.col("_obj").isNull().alias("_bad"))
    checks = [
        F.when(F.col("_missing")[i], F.lit(f"missing_{name}")).when(F.col(name).isNull(), F.lit(f"bad_{name}"))
        for i, name in enumerate(values)
    ]
    reasons = F.when(F.col("_bad"), F.array(F.lit("bad_payload"))).otherwise(F.array_sort(F.array_compact(F.array(*checks))))
    parsed = (
        df.withColumn("_cand", json_candidate(F.col("payload")))
        .withColumn("_document", strict_json(F.col("_cand")))
        .withColumn("_obj", F.when(F.col("_document").isNotNull(), F.col("_cand")))
        .drop("_cand")
        .withColumn("_f", F.from_json(F.col("_obj"), text_schema))
    )
    return parsed.select(*df.columns, one_row(typed)).select(*df.columns, *values, reasons.alias("reasons"))


def transaction_fields(messages: DataFrame) -> DataFrame:
    """Messages plus the nine typed transaction fields and ``reasons``."""
    return _typed(messages, _TX_TEXT_SCHEMA, _transaction_parsers, {})


def rate_fields(messages: DataFrame) -> DataFrame:
    """Messages plus the four typed rate fields and ``reasons``."""
    return _typed(messages, _RATE_TEXT_SCHEMA, _rate_parsers, {"currency_code_div": "currency_with_div"})


def of_type(messages: DataFrame, tag: str) -> DataFrame:
    """Exact, case-sensitive match on the message type; other tags are never staged."""
    return messages.where(F.col("object_type") == F.lit(tag))


def extract_transactions(messages: DataFrame) -> DataFrame:
    """Valid TRANSACTION envelopes -> object_id, sent_dttm and the nine typed fields."""
    return (
        messages.transform(lambda m: of_type(m, TRANSACTION))
        .transform(transaction_fields)
        .where(F.size("reasons") == 0)
        .select("object_id", "sent_dttm", *TRANSACTION_FIELDS)
    )


def validate_transactions(messages: DataFrame) -> DataFrame:
    """TRANSACTION envelopes that extract_transactions rejects, with reasons."""
    return (
        messages.transform(lambda m: of_type(m, TRANSACTION))
        .transform(transaction_fields)
        .where(F.size("reasons") > 0)
        .select("object_id", "sent_dttm", "reasons")
    )


def extract_rates(messages: DataFrame) -> DataFrame:
    """Valid CURRENCY envelopes -> object_id, sent_dttm and the four typed rate fields."""
    return (
        messages.transform(lambda m: of_type(m, CURRENCY))
        .transform(rate_fields)
        .where(F.size("reasons") == 0)
        .select("object_id", "sent_dttm", *RATE_FIELDS)
    )


def validate_rates(messages: DataFrame) -> DataFrame:
    """CURRENCY envelopes that extract_rates rejects, with reasons."""
    return (
        messages.transform(lambda m: of_type(m, CURRENCY))
        .transform(rate_fields)
        .where(F.size("reasons") > 0)
        .select("object_id", "sent_dttm", "reasons")
    )
