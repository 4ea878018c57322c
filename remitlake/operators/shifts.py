"""What made turnover change: combinations behind a day's change, and lasting shifts of its level."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.operators.turnover import MONEY, counted_turnover

DIMENSIONS = ["currency_code", "country", "transaction_type"]
#: Sums of converted amounts; leaves room to compare multiples of them exactly.
SUM = "decimal(30,8)"
#: Days that a turnover level lasts at least, and what a further level costs, in variances per log day.
SHORTEST_LEVEL = 7
LEVEL_PRICE = 3


def change_drilldown(converted: DataFrame, days: DataFrame, threshold: float = 0.1) -> DataFrame:
    """The most specific combinations of currency, country and type behind each day's turnover change.

    ``days`` holds the days to explain.  A combination counts if its change is at least
    ``threshold`` of the day's movement, the sum of all changes regardless of sign.  No
    combination changes by more than the movement within any one of its values, so values
    whose own movement is below the limit are left out of all combinations from the start.
    """
    value = F.coalesce(F.col("amount_base"), F.lit(0)).cast(SUM)
    counted = counted_turnover(converted).withColumn("country", F.lower(F.trim("country")))
    sums = counted.groupBy("day", *DIMENSIONS).agg(F.sum(value).cast(SUM).alias("t"))
    none = F.lit(0).cast(SUM)
    both = sums.select("day", *DIMENSIONS, "t", none.alias("p")).unionByName(
        sums.select(F.date_add("day", 1).alias("day"), *DIMENSIONS, none.alias("t"), F.col("t").alias("p"))
    )
    full = both.groupBy("day", *DIMENSIONS).agg(F.sum("t").cast(SUM).alias("t"), F.sum("p").cast(SUM).alias("p")).join(days, "day")
    part = Fraction(str(threshold)).limit_denominator(1000)
    moved = F.abs(F.col("t") - F.col("p"))

    def reaches(change: Column) -> Column:
        return change.cast(SUM) * part.denominator >= F.col("movement") * part.numerator

    def movement(*by: str) -> Column:
        return F.sum(moved).over(Window.partitionBy("day", *by)).cast(SUM)

    # These rows are as many as days times combinations, however many operations there are.
    full = full.withColumn("movement", movement()).where("movement > 0")
    full = full.withColumns({f"_open{i}": reaches(movement(name)) for i, name in enumerate(DIMENSIONS)})
    allowed = [
        F.when(F.expr(" and ".join(f"_open{i}" for i in range(3) if choice >> i & 1)), F.lit(choice)) for choice in range(1, 8)
    ]
    chosen = full.withColumn("fixed", F.explode(F.array_compact(F.array(*allowed))))
    fixed = [F.when(F.col("fixed").bitwiseAND(F.lit(1 << i)) > 0, F.col(name)).alias(name) for i, name in enumerate(DIMENSIONS)]
    found = (
        chosen.groupBy("day", "movement", "fixed", *fixed)
        .agg(F.sum("t").cast(SUM).alias("t"), F.sum("p").cast(SUM).alias("p"))
        .where(reaches(moved))
    )
    other = found.select("day", *[F.col(c).alias(f"_{c}") for c in ("fixed", *DIMENSIONS)])
    covers = (F.col("_fixed") != F.col("fixed")) & (F.col("_fixed").bitwiseAND(F.col("fixed")) == F.col("fixed"))
    for i, name in enumerate(DIMENSIONS):
        covers = covers & ((F.col("fixed").bitwiseAND(F.lit(1 << i)) == 0) | (F.col(name) == F.col(f"_{name}")))
    other = other.withColumnRenamed("day", "_day")
    found = found.join(other, (F.col("day") == F.col("_day")) & covers, "left_anti")
    delta = F.col("t") - F.col("p")
    return found.select(
        "day", *DIMENSIONS, F.col("t").cast(MONEY).alias("turnover"), F.col("p").cast(MONEY).alias("prev_turnover"),
        delta.cast(MONEY).alias("delta"), (delta.cast("double") / F.col("movement").cast("double")).alias("share"),
    )


def level_cuts(y: np.ndarray, price: float, shortest: int = SHORTEST_LEVEL) -> list[int]:
    """Starts of the segments that minimise squared deviations from segment means plus ``price`` per segment.

    Of equally good cuts the fewest win, then the earliest.
    """
    n = len(y)
    if n < 2 * shortest:
        return [0]
    total, squares = np.append(0.0, np.cumsum(y)), np.append(0.0, np.cumsum(y * y))
    cost, segments = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
    cuts: list[list[int]] = [[] for _ in range(n + 1)]
    cost[0] = 0.0
    for end in range(shortest, n + 1):
        start = np.arange(0, end - shortest + 1)
        spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        costs = cost[start] + np.maximum(spread, 0.0) + price
        best = costs.min()
        near = start[costs <= best + 1e-9 * (1 + abs(best))]
        at = min(near, key=lambda s: (segments[s], cuts[s] + [int(s)]))
        cost[end], segments[end], cuts[end] = costs[at], segments[at] + 1, cuts[at] + [int(at)]
    return cuts[n]


def _levels(series: pd.DataFrame) -> pd.DataFrame:
    """The turnover levels of one currency's days."""
    series = series.sort_values("day", ignore_index=True)
    logs = np.log(np.maximum(series["amount"].astype("float64"), 1.0))
    weekday = pd.to_datetime(series["day"]).dt.weekday
    y = (logs - logs.groupby(weekday).transform("mean")).to_numpy()
    noise = max(0.01, float(np.mean(np.diff(y) ** 2)) / 2) if len(y) > 1 else 0.01
    starts = level_cuts(y, LEVEL_PRICE * noise * np.log(len(y)))
    rows, previous = [], None
    for start, end in zip(starts, [*starts[1:], len(y)]):
        mean = sum(int(a) for a in series["amount"][start:end]) / (end - start)
        change = mean / previous - 1 if previous else None
        rows.append((series["currency_code"][0], series["day"][start], series["day"][end - 1], end - start, mean, change))
        previous = mean
    return pd.DataFrame(rows, columns=["currency_code", "first_day", "last_day", "days", "mean_amount", "change"])


def level_shifts(tx: DataFrame) -> DataFrame:
    """Per currency, the spans of days over which completed turnover kept its level.

    Weekday rhythm is taken out first.  A currency's series has one row per day, so each
    fits one task whatever the number of operations.
    """
    daily = (
        counted_turnover(tx)
        .groupBy("currency_code", F.to_date("transaction_dt").alias("day"))
        .agg(F.sum("amount").cast("long").alias("amount"))
    )
    return daily.groupBy("currency_code").applyInPandas(
        _levels, "currency_code int, first_day date, last_day date, days long, mean_amount double, change double"
    )
