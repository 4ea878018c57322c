"""Sketch-based and sampled measures that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.operators.lifecycle import nearest_rank


def approx_distinct_senders_daily(tx: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact operations and an HLL estimate of distinct senders per day and currency.

    The HLL sketch is mergeable, so partial sketches are combined map-side
    and a hot day costs no more than any other.  Small groups are held in
    the sketch's exact list mode; the estimate is rounded so they report an
    exact count.  With ``lg_k=14`` the relative standard error is about 0.8%.
    """
    return (
        tx.groupBy(F.to_date("transaction_dt").alias("day"), "currency_code")
        .agg(F.count(F.lit(1)).alias("operations"), F.hll_sketch_agg("account_number_from", lg_k).alias("_s"))
        .select(
            "day",
            "currency_code",
            "operations",
            F.round(F.hll_sketch_estimate("_s")).cast("double").alias("senders_est"),
        )
    )


def completed_amounts(tx: DataFrame) -> DataFrame:
    return tx.where((F.col("status") == "done") & (F.col("transaction_type") != "authorisation")).select(
        F.to_date("transaction_dt").alias("day"), "currency_code", "amount"
    )


def approx_amount_quantiles(tx: DataFrame, accuracy: int = 10000, exact_below: int = 100) -> DataFrame:
    """Median, p90 and p99 of completed amounts per day and currency.

    Large groups use ``percentile_approx`` (a mergeable quantile sketch with
    rank error about 1/accuracy).  Groups smaller than ``exact_below`` get the
    exact nearest-rank value; those groups are small by definition, so the
    exact pass runs over a bounded number of rows per group.
    """
    rows = completed_amounts(tx)
    sizes = rows.groupBy("day", "currency_code").agg(F.count(F.lit(1)).alias("operations"))
    qs = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    approx = rows.groupBy("day", "currency_code").agg(qs.alias("_q"))
    small = rows.join(sizes.where(F.col("operations") < exact_below), ["day", "currency_code"], "left_semi")
    exact = nearest_rank(small, ["day", "currency_code"], "amount", {"e50": 0.5, "e90": 0.9, "e99": 0.99})
    return (
        sizes.join(approx, ["day", "currency_code"])
        .join(exact.select("day", "currency_code", "e50", "e90", "e99"), ["day", "currency_code"], "left")
        .select(
            "day",
            "currency_code",
            "operations",
            F.coalesce("e50", F.col("_q")[0]).cast("bigint").alias("p50"),
            F.coalesce("e90", F.col("_q")[1]).cast("bigint").alias("p90"),
            F.coalesce("e99", F.col("_q")[2]).cast("bigint").alias("p99"),
        )
    )


def approx_heavy_senders(records: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Senders (the record key, ASCII digits) holding at least ``report_share`` of keyed records.

    One scan: per-key counts are combined map-side, then divided by the
    total.  Shares are exact, so every sender above 1% is reported and none
    below 0.5% is, with the threshold between the two.
    """
    key = F.col("key").cast("string")
    keyed = records.where(F.col("key").isNotNull()).select(
        F.when(key.rlike("^[0-9]+$"), key.try_cast("bigint")).alias("account_number_from")
    ).where(F.col("account_number_from").isNotNull())
    counts = keyed.groupBy("account_number_from").agg(F.count(F.lit(1)).alias("n"))
    # The total sums the per-sender counts in a scalar subquery that reuses their shuffle,
    # so the log is scanned once.
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("account_number_from", (F.col("n") / total).alias("share_est")).where(
        F.col("share_est") >= report_share
    )


def sampled_turnover_estimate(tx: DataFrame, fraction: float = 0.01, seed: int = 17, z: float = 1.96) -> DataFrame:
    """Per-stratum Bernoulli-sample estimate of completed native turnover with a 95% interval.

    Each done operation enters the sample with probability ``fraction``.
    The Horvitz-Thompson estimate is sum(sampled)/f with variance
    (1-f)/f * sum(amount^2).  Stratum sizes and squares are summed over all
    rows: a sample rarely holds the largest amounts, which make up most of
    the variance, so intervals from sampled squares would be too narrow.
    """
    rows = tx.where(F.col("status") == "done").select(
        F.to_date("transaction_dt").alias("day"), "currency_code", F.col("amount").cast("double").alias("a")
    )
    picked = F.rand(seed) < F.lit(fraction)
    per = rows.withColumn("_in", picked).groupBy("day", "currency_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_in").alias("sample_rows"),
        F.coalesce(F.sum(F.when(F.col("_in"), F.col("a"))), F.lit(0.0)).alias("_s"),
        F.sum(F.col("a") * F.col("a")).alias("_s2"),
    )
    estimate = F.col("_s") / F.lit(fraction)
    half = F.lit(z) * F.sqrt(F.lit((1 - fraction) / fraction) * F.col("_s2"))
    return per.select(
        "day",
        "currency_code",
        "rows",
        "sample_rows",
        estimate.alias("estimate"),
        (estimate - half).alias("ci_low"),
        (estimate + half).alias("ci_high"),
    )
