"""Operation lifecycles from status messages, and sender activity.

An operation sends one message per status change; every message carries the
whole row with its own ``transaction_dt`` and ``status``.  Inputs here are
typed transaction messages, one per ``object_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.operators.merge import latest_per_key

STATUSES = ["queued", "in_progress", "done", "blocked", "chargeback"]


def one_per_message(messages: DataFrame) -> DataFrame:
    """Identical copies of a message (landing and log) collapse to one row."""
    return latest_per_key(messages, ["object_id"], ["transaction_dt", "sent_dttm"])


def status_paths(messages: DataFrame) -> DataFrame:
    """Per operation: message count, ordered status path (repeats collapsed), final status."""
    ordered = F.array_sort(
        F.collect_list(F.struct("transaction_dt", "sent_dttm", "object_id", "status"))
    )
    per_op = messages.groupBy("operation_id").agg(
        F.count_distinct("object_id").alias("messages"),
        ordered.alias("_msgs"),
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
    )
    statuses = F.transform("_msgs", lambda m: m["status"])
    collapsed = F.filter(
        statuses, lambda s, i: (i == 0) | ~F.coalesce(s == F.get(statuses, i - 1), F.lit(False))
    )
    return per_op.select(
        "operation_id",
        "messages",
        collapsed.alias("path"),
        F.element_at(statuses, -1).alias("final_status"),
        "first_dt",
        "last_dt",
    )


def first_queued(messages: DataFrame) -> DataFrame:
    """Per operation: time and currency of its earliest 'queued' message."""
    return (
        messages.where(F.col("status") == "queued")
        .groupBy("operation_id")
        .agg(F.min(F.struct("transaction_dt", "currency_code")).alias("_q"))
        .select("operation_id", F.col("_q.transaction_dt").alias("q"), F.col("_q.currency_code").alias("currency_code"))
    )


def _log_bucket(v):
    """Order-preserving bucket of a number: 16 buckets per doubling of |v|, sign kept."""
    mag = F.floor(F.log2(F.abs(v)) * 16) + 10000
    return F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0)).cast("bigint")


def nearest_rank(values: DataFrame, group: list[str], value: str, fractions: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles per group: smallest v with at least p of values <= v.

    No task orders a whole group.  Values are counted per distinct value,
    then per log-scaled bucket; a running count over a group's buckets
    (a few thousand at most) finds the bucket holding each target rank, and
    only the distinct values of that one bucket are ordered to pick the
    value.  Output: group columns, ``operations`` (group size), one column
    per fraction and ``max_<value>``.
    """
    counted = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c")).withColumn("_b", _log_bucket(F.col(value)))
    per_bucket = counted.groupBy(*group, "_b").agg(F.sum("_c").alias("_bc"))
    upto = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = per_bucket.withColumn("_cum", F.sum("_bc").over(upto)).withColumn(
        "_n", F.sum("_bc").over(Window.partitionBy(*group))
    )
    targets = buckets.select(
        *group,
        "_b",
        "_n",
        (F.col("_cum") - F.col("_bc")).alias("_before"),
        "_cum",
        F.explode(F.array(*[F.struct(F.lit(name).alias("_p"), F.lit(p).alias("_f")) for name, p in fractions.items()])).alias("_t"),
    ).select(*group, "_b", "_n", "_before", "_cum", "_t._p", F.ceil(F.col("_n") * F.col("_t._f")).alias("_rank"))
    targets = targets.where((F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
    inside = Window.partitionBy(*group, "_p").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        counted.join(targets, [*group, "_b"])
        .withColumn("_run", F.col("_before") + F.sum("_c").over(inside))
        .where(F.col("_run") >= F.col("_rank"))
        .groupBy(*group, "_p")
        .agg(F.min(value).alias("_v"))
    )
    wide = picked.groupBy(*group).pivot("_p", list(fractions)).agg(F.first("_v"))
    totals = counted.groupBy(*group).agg(F.sum("_c").alias("operations"), F.max(value).alias("max_" + value))
    return totals.join(wide, group).select(*group, "operations", *fractions, "max_" + value)


def settlement_latency(messages: DataFrame) -> DataFrame:
    """Queued-to-done latency per queue day and currency: count, median, p95, max."""
    done = (
        messages.where(F.col("status") == "done")
        .groupBy("operation_id")
        .agg(F.min("transaction_dt").alias("d"))
    )
    seconds = (F.unix_micros(F.col("d").cast("timestamp")) - F.unix_micros(F.col("q").cast("timestamp"))) / 1e6
    lat = (
        first_queued(messages)
        .join(done, "operation_id")
        .where(F.col("d") >= F.col("q"))
        .select(F.to_date("q").alias("day"), "currency_code", seconds.alias("seconds"))
    )
    out = nearest_rank(lat, ["day", "currency_code"], "seconds", {"median_seconds": 0.5, "p95_seconds": 0.95})
    return out.select(
        "day",
        "currency_code",
        F.col("operations").cast("bigint").alias("operations"),
        "median_seconds",
        "p95_seconds",
        F.col("max_seconds").alias("max_seconds"),
    )


def status_funnel(messages: DataFrame) -> DataFrame:
    """Per queue day and currency: operations queued and how many reach each status."""
    reached = messages.groupBy("operation_id").agg(
        *[F.max(F.col("status") == s).alias(s) for s in STATUSES if s != "queued"]
    )
    return (
        first_queued(messages)
        .join(reached, "operation_id")
        .groupBy(F.to_date("q").alias("day"), "currency_code")
        .agg(
            F.count(F.lit(1)).alias("queued"),
            *[F.count_if(F.col(s)).alias(s) for s in STATUSES if s != "queued"],
        )
    )


def stuck_operations(tx: DataFrame, as_of=None, hours: float = 24) -> DataFrame:
    """Operations still queued or in progress more than ``hours`` before ``as_of``.

    ``as_of`` defaults to the latest transaction time in ``tx`` (a scalar
    subquery of the same plan).
    """
    if as_of is None:
        as_of_col = tx.agg(F.max("transaction_dt")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("timestamp_ntz")
    age_hours = (F.unix_micros(as_of_col.cast("timestamp")) - F.unix_micros(F.col("transaction_dt").cast("timestamp"))) / 3.6e9
    return tx.where(F.col("status").isin("queued", "in_progress") & (age_hours > F.lit(float(hours)))).select("operation_id", "status", "transaction_dt", "currency_code", "amount", age_hours.alias("hours_stuck"))


def chargeback_rate_daily(tx: DataFrame) -> DataFrame:
    """Share of completed operations that end in a chargeback, per day and currency."""
    cb = F.col("status") == "chargeback"
    return (
        tx.where(F.col("status").isin("done", "chargeback"))
        .groupBy(F.to_date("transaction_dt").alias("day"), "currency_code")
        .agg(
            F.count_if(F.col("status") == "done").alias("done"),
            F.count_if(cb).alias("chargebacks"),
            F.coalesce(F.sum(F.when(cb, F.col("amount"))), F.lit(0)).cast("bigint").alias("chargeback_amount"),
        )
        .withColumn("chargeback_rate", F.col("chargebacks") / (F.col("done") + F.col("chargebacks")))
        .select("day", "currency_code", "done", "chargebacks", "chargeback_rate", "chargeback_amount")
    )


def late_messages_report(messages: DataFrame) -> DataFrame:
    """Per send day: messages, those over 1 hour / 1 day late, and those sent on another day."""
    lateness_h = (F.unix_micros("sent_dttm") - F.unix_micros(F.col("transaction_dt").cast("timestamp"))) / 3.6e9
    send_day = F.to_date("sent_dttm")
    return (
        messages.select(send_day.alias("send_day"), lateness_h.alias("h"), F.to_date("transaction_dt").alias("d"))
        .groupBy("send_day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("h") > 1).alias("late_1h"),
            F.count_if(F.col("h") > 24).alias("late_1d"),
            F.count_if(F.col("send_day") != F.col("d")).alias("other_day"),
            F.max("h").alias("max_lateness_hours"),
        )
    )


def day_moves(staged: DataFrame, current: DataFrame) -> DataFrame:
    """Operations whose newest report moved them to another transaction day."""
    old = staged.select("operation_id", F.to_date("transaction_dt").alias("old_day"), F.col("status").alias("old_status"))
    new = current.select("operation_id", F.to_date("transaction_dt").alias("new_day"), F.col("status").alias("new_status"))
    return (
        old.join(new, "operation_id")
        .where(F.col("old_day") != F.col("new_day"))
        .select("operation_id", "old_day", "new_day", "old_status", "new_status")
    )


def sender_activity_daily(tx: DataFrame, spine: DataFrame) -> DataFrame:
    """Active, new and rolling 7- and 30-day active senders for every day of ``spine``.

    Each (sender, active day) adds +1 on that day and -1 where its coverage
    ends (the next active day, or the window length later); a running sum
    over the day series then gives distinct rolling senders without
    expanding rows per window day.
    """
    active = tx.select("account_number_from", F.to_date("transaction_dt").alias("day")).distinct()
    nxt = F.lead("day").over(Window.partitionBy("account_number_from").orderBy("day"))
    first = F.min("day").over(Window.partitionBy("account_number_from"))
    spans = active.withColumn("_next", nxt).withColumn("_first", first)

    def coverage(length: int, name: str) -> DataFrame:
        end = F.least(F.coalesce(F.col("_next"), F.date_add("day", length)), F.date_add("day", length))
        plus = spans.select("day", F.lit(1).alias("d"))
        minus = spans.select(end.alias("day"), F.lit(-1).alias("d"))
        return plus.unionByName(minus).groupBy("day").agg(F.sum("d").alias(name))

    daily = active.groupBy("day").agg(F.count(F.lit(1)).alias("active"))
    new = spans.where(F.col("day") == F.col("_first")).groupBy("day").agg(F.count(F.lit(1)).alias("new"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = spine.join(daily, "day", "left").join(new, "day", "left")
    for length, name in ((7, "_d7"), (30, "_d30")):
        out = out.join(coverage(length, name), "day", "left")
    return out.select(
        "day",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("new", F.lit(0)).cast("bigint").alias("new"),
        F.sum(F.coalesce("_d7", F.lit(0))).over(running).cast("bigint").alias("active_7d"),
        F.sum(F.coalesce("_d30", F.lit(0))).over(running).cast("bigint").alias("active_30d"),
    )


def sender_concentration(tx: DataFrame) -> DataFrame:
    """Per day and currency: senders, top sender, its share and the Herfindahl index."""
    per_sender = tx.groupBy(F.to_date("transaction_dt").alias("day"), "currency_code", "account_number_from").agg(
        F.sum("amount").alias("s")
    )
    total = F.col("total")
    return (
        per_sender.groupBy("day", "currency_code")
        .agg(
            F.count(F.lit(1)).alias("senders"),
            F.sum("s").alias("total"),
            F.max(F.struct("s", (-F.col("account_number_from")).alias("neg"))).alias("_top"),
            F.sum(F.col("s").cast("double") * F.col("s").cast("double")).alias("_sq"),
        )
        .select(
            "day",
            "currency_code",
            "senders",
            (-F.col("_top.neg")).alias("top_sender"),
            F.when(total != 0, F.col("_top.s") / total).alias("top_share"),
            F.when(total != 0, F.col("_sq") / (total.cast("double") * total.cast("double"))).alias("hhi"),
        )
    )


def status_transitions(messages: DataFrame) -> DataFrame:
    """Per day and status change: how many operations moved, and how long the step took.

    Each operation's messages are ordered by (transaction_dt, sent_dttm,
    object_id); a transition is a message whose status differs from the
    previous message's.  The window holds one operation's messages only.
    ``day`` is the date of the later message.
    """
    by_op = Window.partitionBy("operation_id").orderBy("transaction_dt", "sent_dttm", "object_id")
    steps = (
        messages.select("operation_id", "transaction_dt", "sent_dttm", "object_id", "status")
        .withColumn("from_status", F.lag("status").over(by_op))
        .withColumn("_prev_dt", F.lag("transaction_dt").over(by_op))
        .where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status")))
    )
    seconds = (
        F.unix_micros(F.col("transaction_dt").cast("timestamp")) - F.unix_micros(F.col("_prev_dt").cast("timestamp"))
    ) / 1e6
    return (
        steps.groupBy(F.to_date("transaction_dt").alias("day"), "from_status", F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"), F.avg(seconds).alias("avg_seconds"), F.max(seconds).alias("max_seconds"))
    )
