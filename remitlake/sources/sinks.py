"""Writers for quarantine and report folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitlake.operators.envelopes import not_yet_in


def write_quarantine(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append rejected rows not already in the quarantine folder; return the folder's rows.

    The anti-join on ``keys`` makes a replayed batch add nothing.
    """
    spark = rows.sparkSession
    existing = _read_if_exists(spark, path, rows.schema)
    fresh = rows if existing is None else not_yet_in(rows, existing, keys)
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
