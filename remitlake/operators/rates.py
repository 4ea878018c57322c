"""Daily rate tables derived from current quotes.

Quote tables are bounded by (days x currency pairs), independent of the
transaction volume, so per-pair windows here stay small.  They meet the
large transaction side only through equi-joins on (day, currency), which
the adaptive executor turns into broadcast joins after measuring them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["currency_code", "currency_code_with"]


def rates_last_of_day(rates: DataFrame) -> DataFrame:
    """One positive rate per (day, pair): the quote with the greatest date_update that day."""
    last = F.max(F.struct("date_update", "currency_code_div")).alias("_last")
    return (
        rates.where(F.col("currency_code_div") > 0)
        .groupBy(F.to_date("date_update").alias("day"), *PAIR)
        .agg(last)
        .select(
            "day",
            *PAIR,
            F.col("_last.currency_code_div").cast("decimal(18,8)").alias("rate"),
            F.col("_last.date_update").alias("quoted_at"),
        )
    )


def rates_carry_forward(daily: DataFrame, max_age_days: int = 3) -> DataFrame:
    """Every day from a pair's first quote to the last quoted day, with the latest earlier rate.

    A day gets a row when its source quote is at most ``max_age_days`` old.
    Each quoted day expands to the days up to the pair's next quote (or the
    overall last day), so rows grow with days x pairs only.
    """
    last_day = daily.agg(F.max("day")).scalar()
    nxt = F.lead("day").over(Window.partitionBy(*PAIR).orderBy("day"))
    spans = (
        daily.withColumn("_next", nxt)
        .withColumn("_last_day", last_day)
        .withColumn(
            "_until",
            F.least(
                F.coalesce(F.date_sub("_next", 1), F.col("_last_day")),
                F.date_add("day", max_age_days),
            ),
        )
    )
    return spans.select(
        F.explode(F.sequence("day", "_until")).alias("day_out"),
        *PAIR,
        "rate",
        F.col("day").alias("source_day"),
    ).select(
        F.col("day_out").alias("day"),
        *PAIR,
        "rate",
        "source_day",
        F.datediff("day_out", "source_day").cast("int").alias("age_days"),
    )


def cross_rates_via_base(daily: DataFrame, base: int = 840) -> DataFrame:
    """Daily rates completed through the base currency where no direct quote exists."""
    direct = daily.select("day", *PAIR, "rate", F.lit("direct").alias("source"))
    to_base = daily.where(
        (F.col("currency_code_with") == base) & (F.col("currency_code") != base)
    ).select("day", F.col("currency_code").alias("a"), F.col("rate").alias("r1"))
    from_base = daily.where(
        (F.col("currency_code") == base) & (F.col("currency_code_with") != base)
    ).select("day", F.col("currency_code_with").alias("b"), F.col("rate").alias("r2"))
    via = (
        to_base.join(from_base, "day")
        .where(F.col("a") != F.col("b"))
        .select(
            "day",
            F.col("a").alias("currency_code"),
            F.col("b").alias("currency_code_with"),
            F.round(F.col("r1") * F.col("r2"), 8).cast("decimal(18,8)").alias("rate"),
            F.lit("via_base").alias("source"),
        )
        .join(direct.select("day", *PAIR), ["day", *PAIR], "left_anti")
    )
    return direct.unionByName(via)


def rate_quality(rates: DataFrame, daily: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Missing quotes, non-positive quotes and inverse-pair disagreement per day and pair."""
    quoted = rates.select(F.to_date("date_update").alias("day"), *PAIR, "currency_code_div")
    first_day = quoted.agg(F.min("day")).scalar()
    last_day = quoted.agg(F.max("day")).scalar()
    pairs = quoted.select(*PAIR).distinct()
    # Each pair expands to the calendar span of the table: days x pairs rows.
    grid = pairs.select(*PAIR, F.explode(F.sequence(first_day, last_day)).alias("day"))
    per_day = quoted.groupBy("day", *PAIR).agg(
        F.count_if(F.col("currency_code_div") <= 0).alias("_non_positive")
    )
    missing = grid.join(per_day, ["day", *PAIR], "left_anti").select(
        "day", *PAIR, F.lit("missing").alias("issue")
    )
    non_positive = per_day.where(F.col("_non_positive") > 0).select(
        "day", *PAIR, F.lit("non_positive").alias("issue")
    )
    inverse = daily.select(
        "day",
        F.col("currency_code_with").alias("currency_code"),
        F.col("currency_code").alias("currency_code_with"),
        F.col("rate").alias("_inverse"),
    )
    mismatch = (
        daily.join(inverse, ["day", *PAIR])
        .where(F.abs(F.col("rate") * F.col("_inverse") - 1) > tolerance)
        .select("day", *PAIR, F.lit("inverse_mismatch").alias("issue"))
    )
    return missing.unionByName(non_positive).unionByName(mismatch)


def rate_paths_min_hops(daily: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Fewest quotes to convert a into b per day, and how many currencies shortest paths pass.

    Breadth-first search as repeated joins of the frontier with the day's
    edges; each round adds the pairs first reached with one more hop.  The
    number of rounds is bounded by the number of currencies.  Each round is
    checkpointed to the shared folder, so the lineage stays short and a lost
    executor does not replay earlier rounds.
    """
    edges = daily.select("day", F.col("currency_code").alias("a"), F.col("currency_code_with").alias("b")).distinct()
    edges = edges.where(F.col("a") != F.col("b")).checkpoint(eager=True)
    if max_hops is None:
        nodes = edges.select(F.col("a").alias("c")).union(edges.select(F.col("b").alias("c")))
        max_hops = max(nodes.distinct().count() - 1, 1)
    reached = edges.withColumn("hops", F.lit(1))
    frontier = reached
    for hop in range(2, max_hops + 1):
        step = (
            frontier.select("day", "a", F.col("b").alias("m"))
            .join(edges.select("day", F.col("a").alias("m"), "b"), ["day", "m"])
            .where(F.col("a") != F.col("b"))
            .select("day", "a", "b")
            .distinct()
            .join(reached.select("day", "a", "b"), ["day", "a", "b"], "left_anti")
            .withColumn("hops", F.lit(hop))
        )
        step = step.checkpoint(eager=True)
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        frontier = step
    dist = reached.checkpoint(eager=True)
    first = dist.select("day", "a", F.col("b").alias("m"), F.col("hops").alias("h1"))
    second = dist.select("day", F.col("a").alias("m"), "b", F.col("hops").alias("h2"))
    via = (
        first.join(second, ["day", "m"])
        .join(dist, ["day", "a", "b"])
        .where((F.col("h1") + F.col("h2") == F.col("hops")) & (F.col("a") != F.col("b")))
        .groupBy("day", "a", "b")
        .agg(F.count_distinct("m").alias("_via"))
    )
    return (
        dist.join(via, ["day", "a", "b"], "left")
        .select(
            "day",
            F.col("a").alias("currency_code"),
            F.col("b").alias("currency_code_with"),
            F.col("hops").cast("int").alias("hops"),
            F.coalesce(F.col("_via"), F.lit(0)).cast("int").alias("via"),
        )
    )
