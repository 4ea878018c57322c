"""The daily mart and its neighbours.

``global_metrics`` answers: per transaction day and currency, how much
moved, in how many operations, from how many sending accounts, for the
currency-days that have a staged rate.  It aggregates twice -- first per
sender, then per currency-day -- so the mean operations per sender comes out
of the same pass and no distinct aggregate multiplies rows.  Staging holds
one row per operation, so counting rows counts operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.schemas import GLOBAL_METRICS_COLUMNS


def account_daily_counts(tx: DataFrame) -> DataFrame:
    """Operations per sender, transaction day and currency (all statuses)."""
    return (
        tx.select("account_number_from", F.to_date("transaction_dt").alias("day"), "currency_code")
        .groupBy("account_number_from", "day", "currency_code")
        .agg(F.count(F.lit(1)).alias("transactions_per_account"))
    )


def rate_days(rates: DataFrame) -> DataFrame:
    """Distinct (day, currency_code) with at least one staged quote.

    Its size is bounded by currencies x days, not by the data volume; the
    adaptive executor broadcasts it once its runtime size is known.
    """
    return rates.select(F.to_date("date_update").alias("day"), "currency_code").distinct()


def currency_day_totals(tx: DataFrame) -> DataFrame:
    """Per (day, currency): amount, operations, senders -- via a per-sender pass.

    The first aggregation combines a hot sender's rows map-side, so even an
    aggregator account holding a large share of rows does not load one task.
    """
    per_sender = (
        tx.select(F.to_date("transaction_dt").alias("day"), "currency_code", "account_number_from", "amount")
        .groupBy("day", "currency_code", "account_number_from")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    )
    return per_sender.groupBy("day", "currency_code").agg(
        F.sum("s").cast("bigint").alias("amount_total"),
        F.sum("n").cast("bigint").alias("cnt_transactions"),
        F.count(F.lit(1)).alias("cnt_accounts_make_transactions"),
    )


def global_metrics(tx: DataFrame, rates: DataFrame, fanout_total: bool = False) -> DataFrame:
    """The mart, one row per (date_update, currency_from) with a staged rate that day.

    ``fanout_total=True`` multiplies ``amount_total`` by the number of senders,
    which is what the older warehouse query reported (its account join had no
    account key).  The other measures are the same in both modes.
    """
    totals = currency_day_totals(tx).join(rate_days(rates), ["day", "currency_code"], "left_semi")
    amount = F.col("amount_total")
    if fanout_total:
        amount = amount * F.col("cnt_accounts_make_transactions")
    return totals.select(
        F.col("day").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        amount.cast("bigint").alias("amount_total"),
        "cnt_transactions",
        (F.col("cnt_transactions") / F.col("cnt_accounts_make_transactions")).alias(
            "avg_transactions_per_account"
        ),
        "cnt_accounts_make_transactions",
    ).select(*GLOBAL_METRICS_COLUMNS)


def currency_days_without_rates(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Currency-days the mart drops because no rate was staged for them."""
    per_day = tx.groupBy(F.to_date("transaction_dt").alias("day"), "currency_code").agg(
        F.count(F.lit(1)).alias("operations"), F.sum("amount").cast("bigint").alias("amount_total")
    )
    return per_day.join(rate_days(rates), ["day", "currency_code"], "left_anti")


def metrics_cube(tx: DataFrame) -> DataFrame:
    """Counts, native amounts and senders for every subset of currency, status, type.

    ``grouping_id`` has bit 4 for currency_code, 2 for status, 1 for
    transaction_type, set when that dimension is rolled up.  Distinct senders
    are counted per sender-level pre-aggregate, so the cube expands the
    reduced (sender x dimensions) rows rather than every operation.
    """
    dims = ["currency_code", "status", "transaction_type"]
    per_sender = tx.groupBy(*dims, "account_number_from").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    return (
        per_sender.cube(*dims)
        .agg(
            F.grouping_id(*dims).cast("int").alias("grouping_id"),
            F.sum("n").cast("bigint").alias("operations"),
            F.sum("s").cast("bigint").alias("amount_total"),
            F.count_distinct("account_number_from").alias("senders"),
        )
        .select(*dims, "grouping_id", "operations", "amount_total", "senders")
    )


# Reference SQL (DuckDB dialect) stating what the mart queries return, over
# views named after the tables.  Tests compare the DataFrame results with it.

GLOBAL_METRICS_SQL = """
SELECT CAST(t.transaction_dt AS DATE) AS date_update,
       t.currency_code AS currency_from,
       CAST(sum(t.amount) AS BIGINT) AS amount_total,
       count(*) AS cnt_transactions,
       CAST(count(*) AS DOUBLE) / count(DISTINCT t.account_number_from) AS avg_transactions_per_account,
       count(DISTINCT t.account_number_from) AS cnt_accounts_make_transactions
FROM staged_transactions t
WHERE EXISTS (SELECT 1 FROM staged_rates r
              WHERE r.currency_code = t.currency_code
                AND CAST(r.date_update AS DATE) = CAST(t.transaction_dt AS DATE))
GROUP BY 1, 2
"""

GLOBAL_METRICS_FANOUT_SQL = """
SELECT CAST(t.transaction_dt AS DATE) AS date_update,
       t.currency_code AS currency_from,
       CAST(sum(t.amount) * count(DISTINCT t.account_number_from) AS BIGINT) AS amount_total,
       count(*) AS cnt_transactions,
       CAST(count(*) AS DOUBLE) / count(DISTINCT t.account_number_from) AS avg_transactions_per_account,
       count(DISTINCT t.account_number_from) AS cnt_accounts_make_transactions
FROM staged_transactions t
WHERE EXISTS (SELECT 1 FROM staged_rates r
              WHERE r.currency_code = t.currency_code
                AND CAST(r.date_update AS DATE) = CAST(t.transaction_dt AS DATE))
GROUP BY 1, 2
"""

ACCOUNT_DAILY_COUNTS_SQL = """
SELECT account_number_from, CAST(transaction_dt AS DATE) AS day, currency_code,
       count(*) AS transactions_per_account
FROM staged_transactions
GROUP BY 1, 2, 3
"""

CURRENCY_DAYS_WITHOUT_RATES_SQL = """
SELECT CAST(t.transaction_dt AS DATE) AS day, t.currency_code,
       count(*) AS operations, CAST(sum(t.amount) AS BIGINT) AS amount_total
FROM staged_transactions t
WHERE NOT EXISTS (SELECT 1 FROM staged_rates r
                  WHERE r.currency_code = t.currency_code
                    AND CAST(r.date_update AS DATE) = CAST(t.transaction_dt AS DATE))
GROUP BY 1, 2
"""


def mart_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Mart rows that differ between a stored mart and one computed from newer data.

    ``status`` is 'only_stored' (the group would disappear), 'only_fresh' (a
    new group) or 'changed'; equal rows are not listed.  Both inputs are one
    row per (date_update, currency_from), so the full join is one-to-one.
    """
    keys = ["date_update", "currency_from"]
    s = stored.select(*keys, F.col("amount_total").alias("stored_amount"), F.col("cnt_transactions").alias("stored_operations"))
    f = fresh.select(*keys, F.col("amount_total").alias("fresh_amount"), F.col("cnt_transactions").alias("fresh_operations"))
    both = s.join(f, keys, "full")
    status = (
        F.when(F.col("fresh_amount").isNull() & F.col("fresh_operations").isNull(), F.lit("only_stored"))
        .when(F.col("stored_amount").isNull() & F.col("stored_operations").isNull(), F.lit("only_fresh"))
        .otherwise(F.lit("changed"))
    )
    differs = ~F.col("stored_amount").eqNullSafe(F.col("fresh_amount")) | ~F.col("stored_operations").eqNullSafe(
        F.col("fresh_operations")
    )
    return both.where(differs).select(
        *keys,
        "stored_amount",
        "fresh_amount",
        (F.coalesce("fresh_amount", F.lit(0)) - F.coalesce("stored_amount", F.lit(0))).alias("amount_delta"),
        "stored_operations",
        "fresh_operations",
        (F.coalesce("fresh_operations", F.lit(0)) - F.coalesce("stored_operations", F.lit(0))).alias("operations_delta"),
        status.alias("status"),
    )
