"""How each mart figure changed from one daily load to the next.

Loading send days one after the other and comparing marts would take a load per day.
Instead every operation's successive states are taken from its messages at once.  A state
holds from the send day that brought it until the one that replaced it, so it enters its
mart group on the first and leaves it on the second.  Summed by send day, these signed
changes give every revision of every group in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.operators.merge import TRANSACTION_ORDER

#: Send day of whatever was staged before the first load.
BEFORE = dt.date(1900, 1, 1)
GROUP = ["date_update", "currency_from"]


def _so_far(group: list[str], lag: int) -> Window:
    return Window.partitionBy(*group).orderBy("send_day").rowsBetween(Window.unboundedPreceding, -lag)


def state_changes(staged: DataFrame, messages: DataFrame) -> DataFrame:
    """``send_day``, ``sign`` and the mart's columns of every state that an operation entered (1) or left (-1).

    An operation has few messages, so ordering them by send day loads no task.
    """
    state = F.struct(*TRANSACTION_ORDER, "currency_code", "account_number_from", "amount")
    reports = staged.select("operation_id", F.lit(BEFORE).alias("send_day"), state.alias("state")).unionByName(
        messages.select("operation_id", F.to_date("sent_dttm").alias("send_day"), state.alias("state"))
    )
    daily = reports.groupBy("operation_id", "send_day").agg(F.max("state").alias("state"))
    states = daily.select(
        "send_day",
        F.max("state").over(_so_far(["operation_id"], 1)).alias("old"),
        F.max("state").over(_so_far(["operation_id"], 0)).alias("new"),
    ).where(~F.col("old").eqNullSafe(F.col("new")))
    left = F.struct(F.lit(-1).alias("sign"), F.col("old").alias("state"))
    entered = F.struct(F.lit(1).alias("sign"), F.col("new").alias("state"))
    return (
        states.select("send_day", F.explode(F.array(left, entered)).alias("change"))
        .where("change.state is not null")
        .select("send_day", "change.sign", "change.state.*")
    )


def group_changes(changes: DataFrame) -> DataFrame:
    """Per mart group and send day: by how much amount, operations and senders changed.

    A sender counts while any operation of theirs is in the group.  Changes are summed per
    sender and send day first, so a busy sender brings a row for each send day at most.
    """
    group = [F.to_date("transaction_dt").alias("date_update"), F.col("currency_code").alias("currency_from")]
    per_sender = changes.groupBy(*group, "account_number_from", "send_day").agg(
        F.sum(F.col("sign") * F.col("amount")).alias("amount"), F.sum("sign").alias("operations")
    )
    sender = [*GROUP, "account_number_from"]
    now = F.sum("operations").over(_so_far(sender, 0)) > 0
    before = F.coalesce(F.sum("operations").over(_so_far(sender, 1)) > 0, F.lit(False))
    return (
        per_sender.withColumn("senders", now.cast("int") - before.cast("int"))
        .groupBy(*GROUP, "send_day")
        .agg(*[F.sum(c).alias(c) for c in ("amount", "operations", "senders")])
    )


def first_rates(staged_rates: DataFrame, message_rates: DataFrame) -> DataFrame:
    """Per mart group, the send day from which it has a rate; the mart shows it from then on."""
    quoted = staged_rates.select("date_update", "currency_code", F.lit(BEFORE).alias("send_day")).unionByName(
        message_rates.select("date_update", "currency_code", F.to_date("sent_dttm").alias("send_day"))
    )
    group = [F.to_date("date_update").alias("date_update"), F.col("currency_code").alias("currency_from")]
    return quoted.groupBy(*group).agg(F.min("send_day").alias("rated_on"))


def mart_revisions(staged: DataFrame, messages: DataFrame, staged_rates: DataFrame, message_rates: DataFrame) -> DataFrame:
    """One row per send day and mart group that its load added, removed or changed in any measure.

    ``messages`` and ``message_rates`` are the typed rows of all landed messages.
    """
    rated = first_rates(staged_rates, message_rates)
    changed = group_changes(state_changes(staged, messages))
    nothing = [F.lit(0).cast("long").alias(c) for c in ("amount", "operations", "senders")]
    # A group that gets its first rate appears then, even if no operation changed that day.
    appears = rated.select(*GROUP, F.col("rated_on").alias("send_day"), *nothing)
    steps = changed.unionByName(appears).groupBy(*GROUP, "send_day").agg(*[F.sum(c).alias(c) for c in ("amount", "operations", "senders")])
    measures = ("amount", "operations", "senders")
    running = steps.select(
        *GROUP, "send_day",
        *[F.coalesce(F.sum(c).over(_so_far(GROUP, 1)), F.lit(0)).alias(f"{c}_before") for c in measures],
        *[F.sum(c).over(_so_far(GROUP, 0)).alias(f"{c}_after") for c in measures],
    ).join(rated, GROUP)
    was = (F.col("operations_before") > 0) & (F.col("send_day") > F.col("rated_on"))
    is_ = (F.col("operations_after") > 0) & (F.col("send_day") >= F.col("rated_on"))
    differs = F.lit(False)
    for c in measures:
        differs = differs | (F.col(f"{c}_before") != F.col(f"{c}_after"))
    change = F.when(is_ & ~was, "added").when(was & ~is_, "removed").when(was & is_ & differs, "changed")

    def shown(flag: Column, name: str) -> Column:
        return F.when(flag, F.col(name)).cast("long")

    return running.where(F.col("send_day") > F.lit(BEFORE)).select(
        "send_day", *GROUP, change.alias("change"),
        shown(was, "amount_before").alias("amount_before"), shown(is_, "amount_after").alias("amount_after"),
        shown(was, "operations_before").alias("cnt_before"), shown(is_, "operations_after").alias("cnt_after"),
    ).where("change is not null")
