"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake.session import ensure_checkpoint_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Hash cells per group when rows are numbered; bounds the rows one task numbers in a hot group.
CELLS = 4096


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(rows: DataFrame) -> DataFrame:
    """Rows written once to the shared checkpoint folder, so later steps and lost executors reread them."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def row_key() -> Column:
    """A key that tells documents apart by id and text; identical rows share it."""
    return F.struct(F.xxhash64("text", "doc_id").alias("wide"), F.hash("doc_id", "text").alias("narrow"))


def word_count(text: str = "text") -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def numbered(rows: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, without gathering a group in one task.

    ``rows`` holds narrow columns only.  Identical rows are counted before the
    shuffle and expanded at the end.  Each group is cut into hash cells: the
    cells' totals give every cell its first number, and rows are then numbered
    within their cell in the given order.
    """
    columns = rows.columns
    cell = F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(CELLS))
    counted = rows.withColumn("_cell", cell).groupBy("_cell", *columns).agg(F.count("*").alias("_n"))
    totals = counted.groupBy(*group, "_cell").agg(F.sum("_n").alias("_in_cell"))
    before_cell = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)],
        F.col("_cell").alias("_c"),
        F.coalesce(F.sum("_in_cell").over(before_cell), F.lit(0)).alias("_first"),
    )
    in_cell = (
        Window.partitionBy(*group, "_cell")
        .orderBy(*order, *columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = counted.withColumn("_before", F.coalesce(F.sum("_n").over(in_cell), F.lit(0)))
    same = F.col("_cell") == F.col("_c")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    start = F.col("_first") + F.col("_before")
    return ranked.join(firsts, same).select(
        *columns, F.explode(F.sequence(start, start + F.col("_n") - 1)).alias(name)
    )
