"""Company turnover in a base currency: conversion, dynamics and drivers.

Amounts are whole minor units (bigint) and rates DECIMAL(18,8); a
conversion multiplies DECIMAL(19,0) by DECIMAL(18,8), which Spark keeps
exact as DECIMAL(38,8).  Assumption: ``amount x rate`` is in the rate's
``currency_code_with`` and every currency has two minor digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.operators.files import normalised_country, with_normalised_country
from remitlake.operators.rates import rates_carry_forward

MONEY = "decimal(38,8)"
# The widest decimal whose sums and differences keep all eight digits of scale:
# those of two DECIMAL(38,8) values would exceed 38 digits, and Spark would round.
WORK = "decimal(37,8)"


def convert_amounts(tx: DataFrame, daily: DataFrame, base: int = 840, max_age_days: int = 0, keep: Sequence[str] = ()) -> DataFrame:
    """Every operation with the day's rate to ``base`` and the exact converted amount.

    ``daily`` is one rate per (day, pair) (see ``rates_last_of_day``); with
    ``max_age_days > 0`` a missing day uses the pair's last earlier rate up to
    that age.  The base currency has rate 1; no rate gives null.  ``keep`` names
    further columns of ``tx`` to carry along.
    """
    # Carried forward first: the last day to fill is the last one of any pair.
    rates = rates_carry_forward(daily, max_age_days) if max_age_days > 0 else daily
    to_base = rates.where(F.col("currency_code_with") == base)
    lookup = to_base.select("day", "currency_code", F.col("rate").alias("_rate"))
    rate = F.when(F.col("currency_code") == base, F.lit(1).cast("decimal(18,8)")).otherwise(F.col("_rate"))
    return (
        tx.select(
            "operation_id",
            F.to_date("transaction_dt").alias("day"),
            "currency_code",
            "country",
            "status",
            "transaction_type",
            "amount",
            "account_number_from",
            *keep,
        )
        .join(lookup, ["day", "currency_code"], "left")
        .withColumn("rate", rate.cast("decimal(18,8)"))
        .withColumn("amount_base", (F.col("amount").cast("decimal(19,0)") * F.col("rate")).cast(MONEY))
        .drop("_rate")
    )


def counted_turnover(converted: DataFrame, statuses=("done",)) -> DataFrame:
    """Rows that count towards turnover: chosen statuses, no account checks."""
    return converted.where(
        F.col("status").isin(list(statuses)) & (F.col("transaction_type") != "authorisation")
    )


def day_spine(days: DataFrame, col: str = "day") -> DataFrame:
    """Every calendar day between the smallest and greatest ``col`` (one column, ``day``).

    The bounds are scalar subqueries of the same plan, so the rows behind
    them are not computed in a separate job, and their shuffles can be reused.
    """
    lo = days.agg(F.min(col)).scalar()
    hi = days.agg(F.max(col)).scalar()
    return days.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))


def turnover_dynamics(converted: DataFrame, statuses=("done",)) -> DataFrame:
    """Turnover per calendar day, change from the previous day, unconverted rows.

    Days run from the first to the last day of all operations with no gaps.
    The day-over-day window runs over the day series only (one row a day).
    """
    counted = counted_turnover(converted, statuses)
    per_day = counted.groupBy("day").agg(
        F.sum("amount_base").alias("_turnover"),
        F.count_if(F.col("amount_base").isNull()).alias("unconverted"),
    )
    spine = day_spine(converted)
    by_day = Window.orderBy("day")
    out = (
        spine.join(per_day, "day", "left")
        .select(
            "day",
            F.coalesce(F.col("_turnover"), F.lit(0)).cast(WORK).alias("_t"),
            F.coalesce(F.col("unconverted"), F.lit(0)).cast("bigint").alias("unconverted"),
        )
        .withColumn("_p", F.lag("_t").over(by_day))
    )
    change = F.col("_t") - F.col("_p")
    return out.select(
        "day",
        F.col("_t").cast(MONEY).alias("turnover"),
        "unconverted",
        F.col("_p").cast(MONEY).alias("prev_turnover"),
        change.cast(MONEY).alias("change"),
        F.when(F.col("_p") != 0, change.cast("double") / F.col("_p").cast("double")).alias("change_pct"),
    )


def turnover_drivers(converted: DataFrame, dynamics: DataFrame, statuses=("done",)) -> DataFrame:
    """Each currency's, country's and type's part of a day's turnover change.

    Per day, dimension and group value present on that day or the day
    before: turnover, the previous day's, their difference and its share of
    the day's total change.  Differences sum to the total change.
    """
    counted = counted_turnover(converted, statuses).select(
        "day",
        F.coalesce(F.col("amount_base"), F.lit(0)).cast(WORK).alias("v"),
        F.explode(
            F.array(
                F.struct(F.lit("currency").alias("dimension"), F.col("currency_code").cast("string").alias("group_value")),
                F.struct(F.lit("country").alias("dimension"), F.lower(F.trim("country")).alias("group_value")),
                F.struct(F.lit("type").alias("dimension"), F.col("transaction_type").alias("group_value")),
            )
        ).alias("g"),
    ).select("day", "g.dimension", "g.group_value", "v")
    per_group = counted.groupBy("day", "dimension", "group_value").agg(F.sum("v").cast(WORK).alias("t"))
    keys = ["day", "dimension", "group_value"]
    prev = per_group.select(F.date_add("day", 1).alias("day"), "dimension", "group_value", F.col("t").alias("p"))
    days = dynamics.where(F.col("prev_turnover").isNotNull()).select("day", "change")
    both = per_group.join(prev, keys, "full").join(days, "day")
    turnover = F.coalesce(F.col("t"), F.lit(0)).cast(WORK)
    previous = F.coalesce(F.col("p"), F.lit(0)).cast(WORK)
    delta = turnover - previous
    return both.select(
        *keys,
        turnover.cast(MONEY).alias("turnover"),
        previous.cast(MONEY).alias("prev_turnover"),
        delta.cast(MONEY).alias("delta"),
        F.when(F.col("change") != 0, delta.cast("double") / F.col("change").cast("double")).alias("share"),
    )


def turnover_anomalies(dynamics: DataFrame, lookback: int = 28, min_history: int = 7, z_limit: float = 3.0) -> DataFrame:
    """Days whose turnover is more than ``z_limit`` deviations from the preceding weeks."""
    by_day = Window.orderBy("day")
    before = by_day.rowsBetween(-lookback, -1)
    t = F.col("turnover").cast("double")
    z = F.when(F.col("std_28d") != 0, (F.col("turnover") - F.col("mean_28d")) / F.col("std_28d"))
    return (
        dynamics.select("day", t.alias("turnover"))
        .withColumn("_n", F.row_number().over(by_day) - 1)
        .withColumn("mean_28d", F.avg("turnover").over(before))
        .withColumn("std_28d", F.stddev_pop("turnover").over(before))
        .where(F.col("_n") >= min_history)
        .withColumn("z", z)
        .withColumn("anomaly", F.coalesce(F.abs("z") > z_limit, F.lit(False)))
        .select("day", "turnover", "mean_28d", "std_28d", "z", "anomaly")
    )


def top_k_per_group(rows: DataFrame, group: list[str], order: list, k: int, spread_by: str, buckets: int = 64) -> DataFrame:
    """Exact top ``k`` per group with rank, without one task sorting a whole group.

    Rows are first ranked inside (group, hash bucket of ``spread_by``) and
    only each bucket's best ``k`` survive; the final ranking then sees at most
    ``buckets x k`` rows per group.  The top k of the union of per-bucket top
    k's is the global top k, so the result is exact.
    """
    bucket = F.pmod(F.xxhash64(spread_by), F.lit(buckets))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        rows.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .withColumn("rank", F.row_number().over(final).cast("int"))
        .where(F.col("rank") <= k)
        .drop("_bucket", "_local")
    )


def top_senders_daily(converted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders with the most completed turnover each day (base currency)."""
    per_sender = (
        counted_turnover(converted)
        .where(F.col("amount_base").isNotNull())
        .groupBy("day", "account_number_from")
        .agg(F.sum("amount_base").cast(MONEY).alias("turnover"), F.count(F.lit(1)).alias("operations"))
    )
    ranked = top_k_per_group(
        per_sender, ["day"], [F.col("turnover").desc(), F.col("account_number_from").asc()], k, "account_number_from"
    )
    return ranked.select("day", "rank", "account_number_from", "turnover", "operations")


def net_flow_by_direction(tx: DataFrame) -> DataFrame:
    """Completed incoming versus outgoing native amounts per day and currency."""
    incoming = F.col("transaction_type").endswith("_incoming")
    outgoing = F.col("transaction_type").endswith("_outgoing")
    return (
        tx.where(F.col("status") == "done")
        .groupBy(F.to_date("transaction_dt").alias("day"), "currency_code")
        .agg(
            F.coalesce(F.sum(F.when(incoming, F.col("amount"))), F.lit(0)).cast("bigint").alias("incoming"),
            F.coalesce(F.sum(F.when(outgoing, F.col("amount"))), F.lit(0)).cast("bigint").alias("outgoing"),
            F.count_if(incoming | outgoing).alias("operations"),
        )
        .select("day", "currency_code", "incoming", "outgoing", (F.col("incoming") - F.col("outgoing")).alias("net"), "operations")
    )


def metrics_rollup(converted: DataFrame) -> DataFrame:
    """Monthly operations, senders and base-currency turnover per currency, per month, overall.

    Rows are pre-reduced per (month, currency, sender) so the rollup's
    distinct sender count expands the reduced rows, not every operation.
    """
    per_sender = (
        converted.withColumn("month", F.trunc("day", "month"))
        .groupBy("month", "currency_code", "account_number_from")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount_base").alias("t"),
            F.count_if(F.col("amount_base").isNull()).alias("u"),
        )
    )
    gid = F.grouping_id("month", "currency_code")
    level = F.when(gid == 0, "month_currency").when(gid == 1, "month").otherwise("all")
    return (
        per_sender.rollup("month", "currency_code")
        .agg(
            level.alias("level"),
            F.sum("n").cast("bigint").alias("operations"),
            F.count_distinct("account_number_from").alias("senders"),
            F.coalesce(F.sum("t"), F.lit(0)).cast(MONEY).alias("turnover"),
            F.sum("u").cast("bigint").alias("unconverted"),
        )
        .select("level", "month", "currency_code", "operations", "senders", "turnover", "unconverted")
    )


def daily_currency_turnover(converted: DataFrame) -> DataFrame:
    """Completed base-currency turnover per day and currency (unconverted rows as 0)."""
    return (
        counted_turnover(converted)
        .groupBy("day", "currency_code")
        .agg(F.coalesce(F.sum("amount_base"), F.lit(0)).cast("double").alias("turnover"))
    )


def turnover_forecast(converted: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Next ``horizon_days`` of daily turnover per currency from same-weekday history.

    Forecast for a day = mean turnover of the same weekday over the whole
    history (missing days count as zero), times the ratio of the last two
    weeks' total to the two weeks before (1 without turnover before).  Every
    currency gets a forecast.  Works on the (currency x day) series only.
    """
    series = daily_currency_turnover(converted)
    last = series.agg(F.max("day")).scalar()
    weeks = F.ceil((F.datediff(last, series.agg(F.min("day")).scalar()) + 1) / 7)
    currencies = series.select("currency_code").distinct()
    weekday_mean = series.groupBy("currency_code", F.dayofweek("day").alias("dow")).agg(
        (F.sum("turnover") / F.first(weeks)).alias("base"), F.count(F.lit(1)).alias("history_days")
    )
    last_two = F.col("day") > F.date_sub(last, 14)
    trend = series.groupBy("currency_code").agg(
        F.sum(F.when(last_two, F.col("turnover"))).alias("_recent"),
        F.sum(F.when(~last_two & (F.col("day") > F.date_sub(last, 28)), F.col("turnover"))).alias("_before"),
    ).select(
        "currency_code",
        F.when(F.col("_before") > 0, F.coalesce("_recent", F.lit(0.0)) / F.col("_before"))
        .otherwise(F.lit(1.0))
        .alias("trend"),
    )
    future = currencies.select(
        "currency_code", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("day")
    ).withColumn("dow", F.dayofweek("day"))
    return (
        future.join(weekday_mean, ["currency_code", "dow"], "left")
        .join(trend, "currency_code", "left")
        .select(
            "currency_code",
            "day",
            (F.coalesce(F.col("base"), F.lit(0.0)) * F.coalesce(F.col("trend"), F.lit(1.0))).alias("forecast"),
            F.coalesce(F.col("history_days"), F.lit(0)).cast("int").alias("history_days"),
            F.coalesce(F.col("trend"), F.lit(1.0)).alias("trend"),
        )
    )


def conversion_coverage(tx: DataFrame, daily: DataFrame, base: int = 840, max_age_days: int = 3) -> DataFrame:
    """Per day and currency: operations, and whether they convert to ``base`` same-day or carried forward.

    A (day, currency) group converts as a whole: it has a same-day rate to
    the base, a rate at most ``max_age_days`` old, or none.  Only the small
    rate tables and the per-group counts are joined.
    """
    to_base = daily.where(F.col("currency_code_with") == base)
    same_day = to_base.select("day", "currency_code", F.lit(True).alias("_same"))
    carried = rates_carry_forward(daily, max_age_days).where(F.col("currency_code_with") == base).select("day", "currency_code", "age_days")
    groups = tx.groupBy(F.to_date("transaction_dt").alias("day"), "currency_code").agg(
        F.count(F.lit(1)).alias("operations")
    )
    is_base = F.col("currency_code") == base
    same = is_base | F.coalesce(F.col("_same"), F.lit(False))
    with_carry = is_base | F.col("age_days").isNotNull()
    return (
        groups.join(same_day, ["day", "currency_code"], "left")
        .join(carried, ["day", "currency_code"], "left")
        .select(
            "day",
            "currency_code",
            "operations",
            same.alias("rate_same_day"),
            F.when(is_base, F.lit(0)).otherwise(F.col("age_days")).alias("rate_age_days"),
            F.when(same, F.col("operations")).otherwise(F.lit(0)).alias("converted_same_day"),
            F.when(with_carry, F.col("operations")).otherwise(F.lit(0)).alias("converted_with_carry"),
        )
    )


def turnover_rate_effect(tx: DataFrame, daily: DataFrame, base: int = 840) -> DataFrame:
    """What volume and what exchange rates did to each currency's turnover since the day before.

    Amounts are summed per day and currency first; rates meet only those sums.  Where
    one of the two days has no rate, the change is a matter of coverage.
    """
    days = tx.select(F.to_date("transaction_dt").alias("day"), "currency_code", "status", "transaction_type", "amount")
    first, last = days.agg(F.min("day")).scalar(), days.agg(F.max("day")).scalar()
    native = counted_turnover(days).groupBy("day", "currency_code").agg(F.sum("amount").alias("n"))
    sides = F.array(
        F.struct("day", F.col("n").alias("today"), F.lit(0).cast("bigint").alias("before")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("bigint").alias("today"), F.col("n").alias("before")),
    )
    both = (
        native.select("currency_code", F.explode(sides).alias("s"))
        .groupBy("s.day", "currency_code")
        .agg(F.sum("s.today").alias("today"), F.sum("s.before").alias("before"))
        .where((F.col("day") > first) & (F.col("day") <= last))
    )
    quotes = daily.where(F.col("currency_code_with") == base)
    now = quotes.select("day", "currency_code", F.col("rate").alias("_now"))
    then = quotes.select(F.date_add("day", 1).alias("day"), "currency_code", F.col("rate").alias("_then"))
    one = F.when(F.col("currency_code") == base, F.lit(1).cast("decimal(18,8)"))
    joined = both.join(now, ["day", "currency_code"], "left").join(then, ["day", "currency_code"], "left")
    joined = joined.withColumn("_now", F.coalesce(one, "_now")).withColumn("_then", F.coalesce(one, "_then"))

    def product(amount: Column, rate: Column) -> Column:
        exact = amount.cast("decimal(19,0)") * rate.cast("decimal(18,8)")
        return F.coalesce(exact, F.lit(0)).cast(WORK)

    rated = F.col("_now").isNotNull() & F.col("_then").isNotNull()
    change = product(F.col("today"), F.col("_now")) - product(F.col("before"), F.col("_then"))
    none = F.lit(0).cast(MONEY)
    return joined.select(
        "day",
        "currency_code",
        change.cast(MONEY).alias("change"),
        F.when(rated, product(F.col("today") - F.col("before"), F.col("_then")).cast(MONEY)).otherwise(none).alias("volume_effect"),
        F.when(rated, product(F.col("today"), F.col("_now") - F.col("_then")).cast(MONEY)).otherwise(none).alias("rate_effect"),
        F.when(rated, none).otherwise(change.cast(MONEY)).alias("coverage_effect"),
    )


def _totals() -> list[Column]:
    """Operations, turnover and unconverted rows of a group of partial sums."""
    return [
        F.sum("operations").alias("operations"),
        F.coalesce(F.sum("turnover"), F.lit(0)).cast(MONEY).alias("turnover"),
        F.sum("unconverted").alias("unconverted"),
    ]


def _partial() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("operations"),
        F.sum("amount_base").alias("turnover"),
        F.count_if(F.col("amount_base").isNull()).alias("unconverted"),
    ]


def country_flows(tx: DataFrame, daily: DataFrame, base: int = 840) -> DataFrame:
    """Turnover per day from the sender's country to the country the receiver last sent from.

    Operations are summed per receiver before the join, so one account that receives
    a large share of them brings a few rows a day.
    """
    sent = F.max(F.struct("transaction_dt", "operation_id", "country")).alias("_last")
    homes = tx.groupBy(F.col("account_number_from").alias("account_number_to")).agg(sent)
    homes = homes.select("account_number_to", F.col("_last.country").alias("_home"))
    converted = counted_turnover(convert_amounts(tx, daily, base, keep=["account_number_to"]))
    per_receiver = converted.groupBy("day", "country", "account_number_to").agg(*_partial())
    flows = per_receiver.join(homes, "account_number_to", "left").groupBy("day", "country", "_home").agg(*_totals())
    named = flows.withColumn("country_from", normalised_country(F.col("country")))
    named = named.withColumn("country_to", normalised_country(F.col("_home")))
    return named.groupBy("day", "country_from", "country_to").agg(*_totals())


def company_turnover(tx: DataFrame, daily: DataFrame, base: int = 840) -> DataFrame:
    """Operations, senders and turnover per day and normalised country."""
    counted = counted_turnover(convert_amounts(tx, daily, base))
    per_sender = counted.groupBy("day", "country", "account_number_from").agg(*_partial())
    named = with_normalised_country(per_sender)
    return named.groupBy("day", "country").agg(*_totals(), F.count_distinct("account_number_from").alias("senders")).select(
        "day", "country", "operations", "senders", "turnover", "unconverted"
    )


def sender_cohorts_weekly(converted: DataFrame) -> DataFrame:
    """Senders by the week of their first operation: how many stay active, and their turnover.

    Windows run over one row per sender and week, then over one per cohort and week.
    """
    counts = (F.col("status") == "done") & (F.col("transaction_type") != "authorisation")
    weekly = converted.groupBy("account_number_from", F.trunc("day", "week").alias("week")).agg(
        F.sum(F.when(counts, F.col("amount_base"))).alias("t")
    )
    first = F.min("week").over(Window.partitionBy("account_number_from")).alias("cohort_week")
    cohorts = weekly.select(first, "week", "t").groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("active"), F.coalesce(F.sum("t"), F.lit(0)).cast(MONEY).alias("turnover")
    )
    begun = F.first("active").over(Window.partitionBy("cohort_week").orderBy("week"))
    return cohorts.withColumn("cohort_size", begun).select(
        "cohort_week", "week", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"), "turnover"
    )


def account_balance_daily(tx: DataFrame) -> DataFrame:
    """Money sent and received per account, currency and day, and the running net.

    An operation from an account to itself is one row with both sides.  The running
    sum orders one row a day.
    """
    none = F.lit(0).cast("bigint")

    def side(account: str, sent: Column, received: Column) -> Column:
        return F.struct(F.col(account).alias("account_number"), sent.alias("sent"), received.alias("received"))

    amount = F.col("amount")
    own = F.array(side("account_number_from", amount, amount))
    two = F.array(side("account_number_from", amount, none), side("account_number_to", none, amount))
    sides = F.when(F.col("account_number_from") == F.col("account_number_to"), own).otherwise(two)
    daily = (
        counted_turnover(tx)
        .select(F.to_date("transaction_dt").alias("day"), "currency_code", F.explode(sides).alias("s"))
        .groupBy("s.account_number", "currency_code", "day")
        .agg(F.sum("s.sent").alias("sent"), F.sum("s.received").alias("received"), F.count(F.lit(1)).alias("operations"))
        .withColumn("net", F.col("received") - F.col("sent"))
    )
    so_far = Window.partitionBy("account_number", "currency_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_net", F.sum("net").over(so_far))
