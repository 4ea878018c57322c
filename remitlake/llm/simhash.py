"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 8 bytes that differ in at most ``d`` bits share at least ``8 - d``
bytes position by position.  The inverted index therefore posts a fingerprint
under every choice of ``8 - d`` positions with the bytes found there: two
fingerprints meet in a posting list exactly when their tally of shared positional
bytes reaches that guaranteed minimum.  Members of one list differ in ``d`` bytes
at most, so a list never holds more than ``256 ** d`` fingerprints, however large
the corpus is.  Bits are compared within the lists.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm.common import read_documents, row_key, saved
from remitlake.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Posting lists up to this length are compared pair by pair, longer ones by flipping bits.
PAIRWISE = 64


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, runs)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):  # 64 bytes a shingle
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column: A-Z lower-cased, words between ASCII white space, repeats counted."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _pairs(members: np.ndarray, max_bits: int, dropped: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of members at most ``max_bits`` apart; they differ in the ``dropped`` bytes only."""
    if len(members) <= PAIRWISE:
        left, right = np.triu_indices(len(members), 1)
        near = np.bitwise_count(members[left] ^ members[right]) <= max_bits
        return left[near], right[near]
    code = np.zeros(len(members), dtype=np.int64)
    for i, byte in enumerate(dropped):
        code |= ((members >> np.uint64(8 * byte)) & np.uint64(255)).astype(np.int64) << (8 * i)
    holder = np.full(1 << (8 * len(dropped)), -1)
    holder[code] = np.arange(len(members))
    lefts, rights = [], []
    for flips in range(1, max_bits + 1):
        for bits in combinations(range(8 * len(dropped)), flips):
            other = holder[code ^ sum(1 << b for b in bits)]
            left = np.flatnonzero(other > np.arange(len(members)))
            lefts.append(left)
            rights.append(other[left])
    return np.concatenate(lefts), np.concatenate(rights)


def list_links(members: np.ndarray, max_bits: int, dropped: tuple[int, ...]) -> list[tuple[int, int]]:
    """For each linked member of a posting list, itself and the first member it is connected to."""
    left, right = _pairs(members.astype(np.uint64), max_bits, dropped)
    group = np.arange(len(members))
    while True:  # a link passes the smaller group on, until nothing changes
        lower = np.minimum(group[left], group[right])
        before = group.copy()
        np.minimum.at(group, left, lower)
        np.minimum.at(group, right, lower)
        group = group[group]
        if np.array_equal(before, group):
            break
    moved = np.flatnonzero(group != np.arange(len(members)))
    return list(zip(members[moved].tolist(), members[group[moved]].tolist()))


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a`` and ``b``: links that connect all distinct fingerprints at most ``max_bits`` apart.

    ``fingerprints`` has one row per distinct ``fingerprint``.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    dropped = list(combinations(range(8), max_bits))
    masks = [~sum(255 << (8 * b) for b in choice) & (2**64 - 1) for choice in dropped]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    posted = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed]))

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def verify(choices: pd.Series, lists: pd.Series) -> pd.Series:
        return pd.Series([
            [{"a": a, "b": b} for a, b in list_links(np.asarray(members, dtype=np.int64), max_bits, dropped[c])]
            for c, members in zip(choices, lists)
        ])

    return (
        fingerprints.select("fingerprint", posted.alias("positions", "shared"))
        .groupBy("positions", "shared")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select(F.explode(verify("positions", "members")).alias("link"))
        .select("link.*")
    )


def _classes(rows: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """``of`` (a fingerprint) and the smallest ``first`` among all rows it is connected to."""
    distinct = saved(rows.groupBy("fingerprint").agg(F.min(first).alias("first")))
    connected = components(links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(connected, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), "first", F.coalesce("component", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy(F.col("root").alias("group_root")).agg(F.min("first").alias("group_first"))
    return rooted.join(firsts, F.col("root") == F.col("group_root")).select("of", "group_first")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest id reachable over near fingerprints.

    Null and empty texts have fingerprint 0 and link like any other.  Repeated
    rows stay repeated.  Ids that are null count only where a group has no other.
    """
    rows = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    classes = _classes(rows, F.col("doc_id"), max_bits)
    return rows.join(classes, F.col("fingerprint") == F.col("of")).select(
        "doc_id", "fingerprint", F.col("group_first").alias("component_id")
    )


def deduplicate(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one of each near-duplicate group: the one with the smallest id."""
    key = row_key()
    rows = saved(docs.select("doc_id", key.alias("key"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    kept = _classes(rows, first, max_bits).select(F.col("group_first.key").alias("key")).distinct()
    keyed = docs.select(key.alias("key"), F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    return keyed.dropDuplicates(["key"]).join(kept, "key").select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    found = near_duplicates(read_documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
