"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed with a polynomial rolling hash, and from
every window of ``WINDOW`` successive hashes the smallest one is kept, the rightmost
on ties.  Two texts that share ``GRAM + WINDOW - 1`` characters anywhere therefore
share a kept hash, and the kept positions tell where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StringType, StructField, StructType

from remitlake.llm.common import read_documents

GRAM = 24
WINDOW = 41  # any match of 64 characters is found
BASE = 0x9E3779B97F4A7C15
MIX = 0xD6E8FEB86659FD93
LOW = np.uint64(2**32 - 1)


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """The polynomial hash, modulo 2**64, of every run of ``gram`` codes; built from runs of doubled length."""
    run, length = codes.astype(np.uint64) + np.uint64(1), 1
    whole, covered = None, 0
    while True:
        if gram & length:
            factor = np.uint64(pow(BASE, length, 2**64))
            whole = run if whole is None else whole[: len(run) - covered] * factor + run[covered:][: len(whole)]
            covered += length
        if covered == gram:
            return whole
        run = run[:-length] * np.uint64(pow(BASE, length, 2**64)) + run[length:]
        length *= 2


def window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest value of every window of ``window`` values, from minima over doubled lengths."""
    length = 1
    while 2 * length <= window:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = window - length
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept 32-bit hashes and their positions, in text order.

    A text shorter than ``gram`` is hashed whole; one with fewer hashes than a
    window keeps its smallest; an empty text has no fingerprint.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    hashes = gram_hashes(codes, min(gram, len(codes)))
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(MIX)
    # The position, counted from the end, fills the low half: equal hashes are decided for the rightmost.
    ranked = (hashes & ~LOW) | (LOW - np.arange(len(hashes), dtype=np.uint64))
    kept = window_minima(ranked, min(window, len(ranked)))
    kept = kept[np.flatnonzero(np.diff(kept, prepend=~kept[:1]))]
    return (kept >> np.uint64(32)).astype(np.uint32), (LOW - (kept & LOW)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared kept hashes over all kept hashes of two fingerprints; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) + len(b) else 1.0


def in_id_order(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``bucket``, ``guest``: partitions that hold each document before its successor.

    Buckets are ranges of ids; the first document of each range is also sent,
    as a guest, to the end of the range before it (the very first one to the end
    of the last).  Every text is shuffled once.  Null ids come first.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    bucket = F.coalesce(F.width_bucket("doc_id", F.lit(low or 0), F.lit((high or 0) + 1), F.lit(parts)), F.lit(0))
    placed = docs.select("doc_id", "text", bucket.alias("own"))
    # One row per bucket, and no more buckets than partitions.
    firsts = placed.groupBy("own").agg(F.min("doc_id").alias("first")).orderBy("own").collect()
    befores = [(row.own, row.first, firsts[i - 1].own) for i, row in enumerate(firsts)]
    befores = spark.createDataFrame(befores, "of long, first long, before long")
    is_first = (F.col("own") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first"))
    stays = F.struct(F.col("own").alias("bucket"), F.lit(False).alias("guest"))
    visits = F.struct(F.col("before").alias("bucket"), F.lit(True).alias("guest"))
    return (
        placed.join(F.broadcast(befores), is_first, "left")
        .select("doc_id", "text", F.explode(F.when(F.col("before").isNull(), F.array(stays)).otherwise(F.array(stays, visits))).alias("at"))
        .select("doc_id", "text", "at.*")
        .repartitionById(parts + 2, F.col("bucket").cast("int"))
        .sortWithinPartitions("bucket", "guest", "doc_id", F.xxhash64("text"))
    )


def _compare(batches: Iterator[pa.RecordBatch], schema: pa.Schema, gram: int, window: int) -> Iterator[pa.RecordBatch]:
    """Pair each document of a partition with the next one; guests only serve as the last one's successor."""
    waiting = None
    for batch in batches:
        made = []
        for doc_id, text, bucket, guest in zip(*(column.to_pylist() for column in batch.columns)):
            text = text or ""
            print_ = winnow(text, gram, window)
            if waiting and waiting[2] == bucket:
                last_id, last, _, last_print = waiting
                tail = len(last) // 4
                edited = last[: len(last) - tail] + text[:tail]
                edited_print = winnow(edited, gram, window)
                made.append((
                    last_id, len(last), hashlib.sha256(edited.encode()).hexdigest(),
                    last_print[0].astype(">u4").tobytes(), edited_print[0].astype(">u4").tobytes(),
                    likeness(last_print[0], edited_print[0]), likeness(last_print[0], print_[0]),
                    last_print[1].astype(">u4").tobytes(),
                ))
            waiting = None if guest else (doc_id, text, bucket, print_)
        columns = zip(*made) if made else [[]] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def fingerprint_edits(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprints of every document and of an edit of it, and how alike they are.

    The edit replaces the last quarter of a text by the start of the next
    document's, by ascending ``doc_id`` (the last one's next is the first).
    Fingerprints are binary: 4 bytes for each kept hash; ``positions`` holds the
    characters they start at in the same form.  A null text counts as empty, a
    single document is its own successor, equal ids are ordered by text, other
    columns are ignored and an empty table gives an empty result.
    """
    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType),
        StructField("n_chars", LongType()),
        StructField("edited_sha256", StringType()),
        StructField("fingerprint", BinaryType()),
        StructField("edited_fingerprint", BinaryType()),
        StructField("near_edited", DoubleType()),
        StructField("near_next", DoubleType()),
        StructField("positions", BinaryType()),
    ])
    ids = pa.int32() if schema["doc_id"].dataType.typeName() == "integer" else pa.int64()
    arrow = pa.schema(list(zip(
        schema.names,
        [ids, pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.binary()],
    )))
    return in_id_order(docs).mapInArrow(lambda batches: _compare(batches, arrow, gram, window), schema)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and their edited texts, in hexadecimal."""
    made = fingerprint_edits(read_documents(spark, folder))
    return made.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint", "positions")})
