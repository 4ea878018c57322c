"""The older daily load, reproduced to reconcile historical dashboard figures.

It differs from ``plans.daily`` on purpose: the extract takes at most
10,000 messages per type and send day, amounts must fit 32 bits, incoming
rows overwrite stored ones whatever their age, rates are keyed on
(date_update, currency_code) only, the mart is computed for the send day
itself, and ``amount_total`` is multiplied by the number of senders.
Other days of the mart are not refreshed, so late rows leave them stale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.operators.batches import cap_batch
from remitlake.operators.merge import RATE_NARROW_KEY, latest_per_key
from remitlake.operators.metrics import global_metrics
from remitlake.operators.payloads import CURRENCY, TRANSACTION, extract_rates, extract_transactions
from remitlake.schemas import STAGED_RATE_COLUMNS, STAGED_TRANSACTION_COLUMNS

EXTRACT_CAP = 10000
INT32_MAX = 2**31 - 1


def overwrite_merge(target: DataFrame, updates: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Incoming rows replace stored ones unconditionally; among updates the last sent wins."""
    tagged = target.select(*columns, F.lit(0).alias("_src")).unionByName(updates.select(*columns, F.lit(1).alias("_src")))
    return latest_per_key(tagged.select("_src", *columns), keys, ["_src", "sent_dttm", "object_id"]).select(*columns)


def legacy_daily_load(landed: DataFrame, staged_tx: DataFrame, staged_rates: DataFrame, day: dt.date) -> DataFrame:
    """Mart rows the older load would write for send day ``day``."""
    tx_batch = cap_batch(landed, day, TRANSACTION, EXTRACT_CAP).drop("rank")
    rate_batch = cap_batch(landed, day, CURRENCY, EXTRACT_CAP).drop("rank")
    tx_updates = extract_transactions(tx_batch).where(F.abs(F.col("amount")) <= INT32_MAX)
    tx = overwrite_merge(staged_tx, tx_updates, ["operation_id"], STAGED_TRANSACTION_COLUMNS)
    rates = overwrite_merge(staged_rates, extract_rates(rate_batch), RATE_NARROW_KEY, STAGED_RATE_COLUMNS)
    mart = global_metrics(tx, rates, fanout_total=True)
    return mart.where(F.col("date_update") == F.lit(day))
