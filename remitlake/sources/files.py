"""File sources: CSV, JSON or Parquet files read with a declared schema."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.schemas import FILE_CSV_LINE, FILE_TRANSACTION

FORMATS = ("csv", "json", "parquet")
#: Stands for a carriage return that ends no line while a file is parsed (a private-use character).
LONE_RETURN = "\ue00d"
BATCH_RECORDS = 10_000


def read_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType, options: dict | None = None) -> DataFrame:
    """Read files of one format with a declared schema; the schema is never inferred."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {FORMATS}")
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "PERMISSIVE")
    return reader.options(**(options or {})).load(path)


def csv_records(content: bytes) -> Iterator[tuple[int, list[str], list[str]]]:
    """Line number, header and fields of every record of a CSV file after its header.

    Quoted fields may hold line breaks, so a record's line is that of its first
    character.  A lone carriage return is text, not the end of a record.
    """
    text = re.sub(r"\r(?!\n)", LONE_RETURN, bytes(content).decode("utf-8-sig", errors="replace"))
    csv.field_size_limit(len(text) + 1)
    reader = csv.reader(io.StringIO(text, newline="\n"))
    header, line = None, 1
    for fields in reader:
        fields = [f.replace(LONE_RETURN, "\r") for f in fields]
        if fields and header is None:
            header = fields
        elif fields:
            yield line, header, fields
        line = reader.line_num + 1


def parse_exports(files: DataFrame) -> DataFrame:
    """Text rows of CSV exports, one row of ``files`` (``file_name``, ``exported_at``, ``content``) each.

    Columns are found by the names in the file's header; one that is absent and an
    empty field are null.  ``complete`` tells whether a record has as many fields as
    its header.  Rows leave a file's task in batches, so a large file is never held
    as rows.
    """
    names = [f.name for f in FILE_CSV_LINE.fields]
    schema = T.StructType([*FILE_TRANSACTION.fields, T.StructField("complete", T.BooleanType())])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, exported_at, content in zip(batch["file_name"], batch["exported_at"], batch["content"]):
                records = csv_records(content or b"")
                while some := list(islice(records, BATCH_RECORDS)):
                    header = some[0][1]
                    at = [header.index(n) if n in header else len(header) for n in names]
                    rows = [
                        [(fields[i] or None) if i < len(fields) else None for i in at]
                        + [exported_at, name, line, len(fields) == len(header)]
                        for line, _, fields in some
                    ]
                    yield pd.DataFrame(rows, columns=schema.names)

    return files.select("file_name", "exported_at", "content").mapInPandas(parse, schema)


def read_csv_exports(spark: SparkSession, path: str) -> DataFrame:
    """Parsed export files (``*.csv`` under ``path``), see ``parse_exports``.

    ``file_name`` is the path below ``path``; ``exported_at`` is the file's
    modification time.  Columns stay text so that the typing rules, not the CSV
    reader, decide what is valid.
    """
    root = qualified(spark, path).rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(path)
        .select(
            F.expr(f"substring(_metadata.file_path, {len(root) + 1})").alias("file_name"),
            F.col("modificationTime").alias("exported_at"),
            "content",
        )
    )
    return parse_exports(files).where("complete").drop("complete")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file-system scheme, as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString())
