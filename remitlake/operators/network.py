"""Who pays whom: groups of linked accounts, and money that returns to its sender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.operators.turnover import counted_turnover

#: An account with at least this share of all payments' ends is busy, so there are at most as many as its inverse.
BUSY_SHARE = 0.001


def _hang_on_lowest(edges: DataFrame, neighbours_above: bool) -> DataFrame:
    """Hang the neighbours of each node on the lowest node around it, itself included.

    ``edges`` point from ``high`` to ``low``.  Either the neighbours above a node move, or
    those below it together with the node.
    """
    down = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    around = down.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("other"))) if neighbours_above else down
    lowest = around.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("low"))
    moved = around.join(lowest, "node").select(F.col("other").alias("high"), "low", "node")
    if neighbours_above:
        moved = moved.where("high > node").drop("node")
    else:
        moved = moved.drop("node").unionByName(lowest.select(F.col("node").alias("high"), "low"))
    return moved.where("high > low").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group_id``, the smallest node it can be reached from, for the links ``a`` to ``b``.

    Rounds of hanging nodes on the lowest one around them end in one star per group, after
    about the logarithm of its size.  Each round is checkpointed.  Grouping combines the
    rows of a large star before the shuffle, and adaptive execution splits its join.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    known = None
    while True:
        state = edges.select(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == known or not state[0]:
            stars = edges.select(F.col("high").alias("node"), F.col("low").alias("group_id"))
            return stars.unionByName(stars.select(F.col("group_id").alias("node"), "group_id").distinct())
        known = state
        edges = _hang_on_lowest(_hang_on_lowest(edges, True), False).checkpoint()


def linked_accounts(tx: DataFrame, least_payments: int = 2) -> DataFrame:
    """Every account that repeatedly exchanges completed payments with another, and the group it belongs to."""
    one, other = "account_number_from", "account_number_to"
    links = (
        counted_turnover(tx)
        .where(F.col(one) != F.col(other))
        .groupBy(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
        .count()
        .where(F.col("count") >= least_payments)
        .select("a", "b")
        .checkpoint()
    )
    direct = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    groups = connected_groups(links)
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_accounts"))
    return groups.join(sizes, "group_id").join(direct, "node").select(
        F.col("node").alias("account_number"), "group_id", "group_accounts", "links"
    )


def _ranked(payments: DataFrame) -> DataFrame:
    """Payments with a rank of sender and receiver: busy accounts above all others, then by number.

    No more than ``2 / BUSY_SHARE`` accounts can be busy, so their counts are small enough to send to every task.
    """
    ends = payments.select(F.explode(F.array("src", "dst")).alias("account"))
    total = ends.agg(F.count("*")).scalar()
    busy = ends.groupBy("account").agg(F.count("*").alias("n")).where(F.col("n") >= total * BUSY_SHARE)

    def rank(n: str, account: str) -> Column:
        return F.struct(F.coalesce(n, F.lit(0)).alias("n"), F.col(account).alias("account"))

    for end in ("src", "dst"):
        counts = F.broadcast(busy.select(F.col("account").alias(end), F.col("n").alias("_n")))
        payments = payments.join(counts, end, "left").withColumn(f"{end}_rank", rank("_n", end)).drop("_n")
    return payments


def circular_payments(tx: DataFrame, most: int = 4, hours: int = 72) -> DataFrame:
    """Sequences of 2 to ``most`` completed payments that bring money back to its sender within ``hours``.

    Each circle is searched from its highest ranked account, and only through lower ones.  A
    busy account is thus the end of a search but never passed through, where every payment
    in would have to meet every payment out.  Seen from that account the payments follow each
    other in time but for one step back, from the last payment of the circle to its first.
    Payments meet by account and time, in slots as long as the span.
    """
    span = hours * 3_600_000_000
    micros = F.unix_micros(F.col("transaction_dt").cast("timestamp"))
    payments = counted_turnover(tx).select(
        F.col("operation_id").alias("op"), F.col("account_number_from").alias("src"), F.col("account_number_to").alias("dst"),
        "transaction_dt", micros.alias("at"),
    ).where("src <> dst")
    payments = _ranked(payments).withColumn("slot", F.expr(f"at div {span}")).checkpoint()
    step = F.struct("transaction_dt", "op", "src")
    paths = payments.where("dst_rank < src_rank").select(
        F.col("src").alias("start"), F.col("src_rank").alias("top"), F.col("dst").alias("end"), F.col("at").alias("began"),
        F.col("at").alias("last"), F.col("at").alias("low"), F.col("at").alias("high"), F.array(step).alias("steps"),
    )
    circles = None
    for length in range(2, most + 1):
        slot = F.expr(f"began div {span}")
        ahead = paths.withColumn("near", F.explode(F.array(slot - 1, slot, slot + 1)))
        # Behind the step back, payments stay before the one that the search began with.
        in_turn = F.when(F.col("last") >= F.col("began"), (F.col("at") > F.col("last")) | (F.col("at") < F.col("began"))).otherwise(
            (F.col("at") > F.col("last")) & (F.col("at") < F.col("began"))
        )
        within = F.greatest("high", "at") - F.least("low", "at") <= span
        on = (F.col("src") == F.col("end")) & (F.col("slot") == F.col("near")) & in_turn & within
        if length == most:
            on = on & (F.col("dst") == F.col("start"))
        else:
            on = on & ((F.col("dst") == F.col("start")) | ((F.col("dst_rank") < F.col("top")) & ~F.array_contains("steps.src", F.col("dst"))))
        paths = ahead.join(payments, on).select(
            "start", "top", F.col("dst").alias("end"), "began", F.col("at").alias("last"), F.least("low", "at").alias("low"),
            F.greatest("high", "at").alias("high"), F.concat("steps", F.array(step)).alias("steps"),
        ).checkpoint()
        closed = paths.where("end = start").select(F.array_sort("steps").alias("steps"))
        circles = closed if circles is None else circles.unionByName(closed)
        paths = paths.where("end <> start")
    return circles.select(
        F.col("steps.op").alias("operation_ids"), F.col("steps")[0]["src"].alias("account_number"),
        F.size("steps").cast("long").alias("operations"), F.col("steps")[0]["transaction_dt"].alias("started_at"),
        F.element_at("steps", -1)["transaction_dt"].alias("returned_at"),
    )
