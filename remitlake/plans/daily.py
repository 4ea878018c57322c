"""The daily job and the whole chain: staging load, then mart refresh of changed days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.operators.metrics import global_metrics
from remitlake.plans.staging import load_messages, load_staging_day, rates_table, transactions_table
from remitlake.schemas import GLOBAL_METRICS
from remitlake.sources.day_table import DayTable


class Warehouse:
    """Staging tables, mart and quarantine under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.transactions = transactions_table(spark, f"{self.root}/staging/transactions")
        self.rates = rates_table(spark, f"{self.root}/staging/rates")
        self.mart = DayTable(
            spark,
            f"{self.root}/mart/global_metrics",
            GLOBAL_METRICS,
            "day",
            F.col("date_update"),
            ["currency_from"],
            spread=1,
        )
        self.quarantine = f"{self.root}/quarantine/messages"

    def initialise(self, staged_transactions: DataFrame, staged_rates: DataFrame) -> None:
        """Store existing staging tables and their mart, every day of them.

        The warehouse's folders then hold complete tables that others can read alone.
        Tables that exist are left as they are, so an interrupted run can start again.
        """
        for table, rows in ((self.transactions, staged_transactions), (self.rates, staged_rates)):
            if not table.exists():
                table.create(rows)
        if not self.mart.exists():
            days = {*self.transactions.committed_loads(), *self.rates.committed_loads()}
            self.mart.replace_days(global_metrics(self.transactions.read().drop("day"), self.rates.read().drop("day")), days)

    def stale_mart_days(self) -> set:
        """Days whose staging was rewritten after their mart rows were.

        Load ids increase with time and the mart of a day is always written
        after its staging, so a staging load newer than the day's mart load
        means a refresh was interrupted; the next refresh picks those days up.
        """
        mart = self.mart.committed_loads()
        stale = set()
        for table in (self.transactions, self.rates):
            for day, load in table.committed_loads().items():
                if day not in mart or mart[day] < load:
                    stale.add(day)
        return stale

    def refresh_mart(self, tx_days: list, rate_days: list) -> list:
        """Recompute the mart rows of the changed days (and of interrupted refreshes).

        Old rows of those days are replaced as a whole, so groups that
        emptied disappear.
        """
        days = sorted(set(tx_days) | set(rate_days) | self.stale_mart_days())
        if not days:
            return days
        tx = self.transactions.read_days(days).drop("day")
        rates = self.rates.read_days(days).drop("day")
        self.mart.replace_days(global_metrics(tx, rates), days)
        return days

    def load_day(self, landed: DataFrame, day: dt.date) -> tuple[list, list]:
        return load_staging_day(self.spark, landed, day, self.transactions, self.rates, self.quarantine)

    def load_all(self, landed: DataFrame) -> tuple[list, list]:
        """Every send day at once: the merge is order-free, so this equals day-by-day loads."""
        return load_messages(self.spark, landed, self.transactions, self.rates, self.quarantine)

    def mart_rows(self) -> DataFrame:
        return self.mart.read().drop("day")


def yesterday_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)


def run_day(warehouse: Warehouse, landed: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Load send day ``day`` (default yesterday, UTC) and refresh every changed mart day."""
    tx_days, rate_days = warehouse.load_day(landed, day or yesterday_utc())
    warehouse.refresh_mart(tx_days, rate_days)
    return warehouse.mart_rows()


def backfill(warehouse: Warehouse, landed: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Load the send days from ``first`` to ``last`` (default: all landed) and return the stored mart.

    The merge is free of order, so the whole range is one load.
    """
    sent = F.to_date("sent_dttm")
    if first is not None:
        landed = landed.where(sent >= F.lit(first))
    if last is not None:
        landed = landed.where(sent <= F.lit(last))
    return rebuild_all(warehouse, landed)


def rebuild_all(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Load every landed send day, then refresh the mart days that changed."""
    tx_days, rate_days = warehouse.load_all(landed)
    warehouse.refresh_mart(tx_days, rate_days)
    return warehouse.mart_rows()
