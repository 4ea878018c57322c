"""A Parquet table partitioned by day whose days are replaced as a unit.

Plain Parquet has no MERGE, and a dynamic partition overwrite cannot empty
a day whose last row moved elsewhere.  A ``DayTable`` therefore never
rewrites files in place: each write goes to a new load folder
``segments/load=<id>/<day>=<date>/`` and is committed by adding its list of
days to ``manifest/load=<id>/``.  The current rows of a day are those of the
greatest committed load that lists it -- a day listed with no rows is empty.
Readers resolve this with a semi-join on the two partition columns, which
Spark turns into partition pruning.

Days travel as Python lists of dates: they are bounded by the calendar,
not by the data, and a literal list lets Spark prune partitions statically.
Writes are idempotent from the caller's view (the caller passes only
changed days), crash-safe (an uncommitted load is invisible; a retry takes a
new id) and never delete anything.  Superseded load folders stay until an
operator removes them.  One writer at a time is assumed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.sources.sinks import path_exists


def new_load_id() -> str:
    """Increasing, unique load id: nanosecond clock plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class DayTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        day_column: str,
        day_of,
        key: list[str],
        spread: int = 8,
        base: DataFrame | None = None,
    ):
        """``day_of`` maps a row to its day (a Column); ``key`` orders rows in files.

        Rows are range-partitioned on (day, key) from a sample, so a busy
        day is cut into several key ranges and written by several tasks, and
        each file holds a sorted key range.  ``spread`` is the minimum number
        of ranges per write.  ``base`` adopts an
        existing, read-only table as the initial content: its rows count for
        every day no load has replaced yet, so nothing is copied up front.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.day_column = day_column
        self.day_of = day_of
        self.key = key
        self.spread = spread
        self.base = base

    @property
    def segments(self) -> str:
        return f"{self.root}/segments"

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest"

    def exists(self) -> bool:
        return path_exists(self.spark, self.manifest)

    def committed_days(self) -> DataFrame:
        """(day, load) of the current load of every committed day."""
        man = self.spark.read.schema(f"{self.day_column} date, load string").parquet(self.manifest)
        return man.groupBy(self.day_column).agg(F.max("load").alias("load"))

    def committed_loads(self) -> dict:
        """{day: load id} of every committed day (bounded by the calendar)."""
        if not self.exists():
            return {}
        return {r[0]: r[1] for r in self.committed_days().collect()}

    def read(self) -> DataFrame:
        """Current rows with the day column appended."""
        full = T.StructType(
            self.schema.fields
            + [T.StructField("load", T.StringType()), T.StructField(self.day_column, T.DateType())]
        )
        columns = [f.name for f in self.schema.fields]
        parts = []
        committed = self.committed_days() if self.exists() else None
        if self.base is not None:
            adopted = self.base.select(*columns).withColumn(self.day_column, self.day_of)
            if committed is not None:
                adopted = adopted.join(committed.select(self.day_column), self.day_column, "left_anti")
            parts.append(adopted)
        if committed is not None:
            rows = self.spark.read.schema(full).parquet(self.segments)
            parts.append(rows.join(committed, ["load", self.day_column], "left_semi").drop("load"))
        if not parts:
            return self.spark.createDataFrame([], full).drop("load")
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def read_days(self, days: list) -> DataFrame:
        """Current rows of the given days only; the day list prunes partitions statically."""
        return self.read().where(F.col(self.day_column).isin(list(days)))

    def replace_days(self, rows: DataFrame, days: list) -> str:
        """Make ``rows`` the whole content of ``days``; days without rows become empty.

        ``rows`` must only hold rows of ``days``.  The day list is written
        first (so it is recorded before any data), then the rows, then the
        manifest entry that commits them.
        """
        load = new_load_id()
        pending = f"{self.root}/pending/load={load}"
        day_rows = [(d,) for d in sorted(set(days))]
        self.spark.createDataFrame(day_rows, f"{self.day_column} date").coalesce(1).write.parquet(pending)
        shaped = (
            rows.select(*[f.name for f in self.schema.fields])
            .withColumn(self.day_column, self.day_of)
            .repartitionByRange(self.spread_partitions(), F.col(self.day_column), *[F.col(k) for k in self.key])
            .sortWithinPartitions(self.day_column, *self.key)
        )
        shaped.write.partitionBy(self.day_column).parquet(f"{self.segments}/load={load}")
        self.spark.read.parquet(pending).coalesce(1).write.parquet(f"{self.manifest}/load={load}")
        return load

    def spread_partitions(self) -> int:
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.spread)

    def create(self, rows: DataFrame) -> str:
        """Initial load: every day present in ``rows`` (a calendar-bounded list)."""
        days = [r[0] for r in rows.select(self.day_of.alias(self.day_column)).distinct().collect()]
        return self.replace_days(rows, days)
