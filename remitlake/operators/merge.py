"""Set-based keyed upserts: the newest version of each key wins.

Instead of one MERGE statement per row, stored and incoming rows are unioned
and reduced to one row per key with a grouped ``max`` over an ordering
struct.  The reduction is associative, so merging in any split or order, or
merging the same rows twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.schemas import GLOBAL_METRICS_COLUMNS, STAGED_RATE_COLUMNS, STAGED_TRANSACTION_COLUMNS

TRANSACTION_KEY = ["operation_id"]
TRANSACTION_ORDER = ["transaction_dt", "sent_dttm", "object_id"]
RATE_KEY = ["date_update", "currency_code", "currency_code_with"]
RATE_NARROW_KEY = ["date_update", "currency_code"]
RATE_ORDER = ["sent_dttm", "object_id"]
METRICS_KEY = ["date_update", "currency_from"]


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Keys here are operation ids or rate keys, each with a handful of
    versions, so the grouping spreads evenly and partial aggregation runs
    before the shuffle.
    """
    rest = [c for c in rows.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*rows.columns)


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Target after merging updates: newest (by ``order``) per key; never deletes."""
    both = target.unionByName(updates.select(*target.columns))
    return latest_per_key(both, keys, order)


def upsert_transactions(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Staged transactions merged by operation id; an older update is ignored."""
    return upsert(
        target.select(*STAGED_TRANSACTION_COLUMNS),
        updates.select(*STAGED_TRANSACTION_COLUMNS),
        TRANSACTION_KEY,
        TRANSACTION_ORDER,
    )


def upsert_rates(target: DataFrame, updates: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Staged rates merged by timestamp and pair; the quote sent last wins.

    ``keys=RATE_NARROW_KEY`` keeps one pair per timestamp and currency, which
    reproduces figures of the older rate table.
    """
    return upsert(
        target.select(*STAGED_RATE_COLUMNS),
        updates.select(*STAGED_RATE_COLUMNS),
        keys or RATE_KEY,
        RATE_ORDER,
    )


def upsert_metrics(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Mart rows: the update where one exists for (day, currency), else the target row."""
    kept = target.join(updates.select(*METRICS_KEY), METRICS_KEY, "left_anti")
    return kept.select(*GLOBAL_METRICS_COLUMNS).unionByName(updates.select(*GLOBAL_METRICS_COLUMNS))
