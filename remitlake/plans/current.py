"""Current state of operations and rates across staging, landing and the log.

Staging holds what earlier loads produced; the landing table and the
retained log hold newer messages (they overlap, and a message present in
both counts once because the merge is idempotent).  The newest report of
each key wins, so no status is overwritten by an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from remitlake.operators.envelopes import dedup_messages, landable, parse_envelopes
from remitlake.operators.merge import (
    RATE_KEY,
    RATE_ORDER,
    TRANSACTION_KEY,
    TRANSACTION_ORDER,
    latest_per_key,
)
from remitlake.operators.payloads import extract_rates, extract_transactions
from remitlake.schemas import STAGED_RATE_COLUMNS, STAGED_TRANSACTION_COLUMNS


def log_messages(records: DataFrame) -> DataFrame:
    """Valid, deduplicated envelopes of the raw log (one per object_id)."""
    return records.transform(parse_envelopes).transform(landable).transform(dedup_messages)


def all_messages(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Landed envelopes plus log envelopes not landed yet: one per object_id."""
    log = log_messages(records)
    landed = landed.select("object_id", "object_type", "sent_dttm", "payload")
    return landed.unionByName(log.join(landed.select("object_id"), "object_id", "left_anti"))


def message_transactions(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Typed rows of every valid TRANSACTION message of landing and log.

    A message present in both appears twice with the same content; callers
    either reduce by key or count distinct object ids.
    """
    from_landing = extract_transactions(landed)
    from_log = extract_transactions(log_messages(records))
    return from_landing.unionByName(from_log).select(*STAGED_TRANSACTION_COLUMNS)


def message_rates(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Typed rows of every valid CURRENCY message of landing and log."""
    from_landing = extract_rates(landed)
    from_log = extract_rates(log_messages(records))
    return from_landing.unionByName(from_log).select(*STAGED_RATE_COLUMNS)


def current_transactions(staged: DataFrame, landed: DataFrame, records: DataFrame) -> DataFrame:
    """One row per operation: the greatest (transaction_dt, sent_dttm, object_id)."""
    candidates = staged.select(*STAGED_TRANSACTION_COLUMNS).unionByName(
        message_transactions(landed, records)
    )
    return latest_per_key(candidates, TRANSACTION_KEY, TRANSACTION_ORDER)


def current_rates(staged_rates: DataFrame, landed: DataFrame, records: DataFrame) -> DataFrame:
    """One row per (date_update, pair): the quote with the greatest (sent_dttm, object_id)."""
    candidates = staged_rates.select(*STAGED_RATE_COLUMNS).unionByName(message_rates(landed, records))
    return latest_per_key(candidates, RATE_KEY, RATE_ORDER)
