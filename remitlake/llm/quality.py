"""Quality rules: simple text measures, and lines that many documents of a host share.

Menus, notices and other page furniture repeat across the documents of a host.  Lines
found in more than ``MAX_SHARE`` of a host's texts are removed, and a document that loses
over half of its words that way is rejected.  A family of near copies counts as one text:
what its members share is their content, not furniture.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm.common import read_documents, saved
from remitlake.llm.components import components

MAX_SHARE = 0.25
#: A line in this many texts or fewer is never furniture, however small the host.
MIN_TEXTS = 10
#: Places of a sketch, how many of them make a list key, and how many near copies agree on.
PLACES, BAND, ALIKE = 32, 4, 20
SEEDS = np.random.default_rng(42).integers(0, 2**64, PLACES, dtype=np.uint64)
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_hash(line: str) -> int:
    """Hash of a line without regard to case and spacing; equal lines of any document agree."""
    return xxhash.xxh64_intdigest(" ".join(line.lower().split())) - 2**63


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of three words that occur twice or more in the text."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    coded = np.fromiter((codes.setdefault(w, len(codes)) for w in words), dtype=np.int64, count=len(words))
    pairs = coded[:-1] * len(codes) + coded[1:]
    if len(codes) > 2_000_000:  # three codes would not fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * len(codes) + coded[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(words), dtype=bool)
    for offset in range(3):
        covered[again + offset] = True
    return int(covered.sum())


def line_sketch(lines: dict[int, int]) -> np.ndarray:
    """Weighted MinHash of a text's lines, from their hashes and words.

    Two texts agree on a place with the probability that a word of either is in a line of both.
    """
    keys = np.fromiter(lines.keys(), dtype=np.int64, count=len(lines))
    weights = np.fromiter(lines.values(), dtype=np.float64, count=len(lines))
    least, sketch = np.full(PLACES, np.inf), np.zeros(PLACES, dtype=np.int16)
    for at in range(0, len(keys), 4096):  # 8 bytes a line and place
        part = keys[at : at + 4096]
        mixed = (part.view(np.uint64)[:, None] ^ SEEDS) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        drawn = -np.log(((mixed >> np.uint64(11)) + np.uint64(1)) / 2.0**53) / weights[at : at + 4096, None]
        first = drawn.argmin(axis=0)
        lower = drawn[first, range(PLACES)] < least
        least = np.where(lower, drawn[first, range(PLACES)], least)
        sketch = np.where(lower, part[first].astype(np.int16), sketch)
    return sketch


def measure_text(text: str) -> dict:
    """The measures of one text, its distinct lines with the words each accounts for, and their sketch."""
    raw = text.encode()
    words = raw.split()
    seen: set[str] = set()
    lines: dict[int, int] = {}
    duplicates = 0
    for line in text.split("\n"):
        n = len(line.encode().split())
        if n:
            duplicates += line in seen
            seen.add(line)
            key = line_hash(line)
            lines[key] = lines.get(key, 0) + n
    return {
        "n_words": len(words),
        "word_chars": len(text) - (len(raw) - len(raw.translate(None, WHITE_SPACE))),
        "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)),
        "n_dup_lines": duplicates,
        "n_repeat_words": repeated_words(words),
        "lines": [{"line": k, "words": n} for k, n in lines.items()],
        "sketch": line_sketch(lines),
    }


def measures(text: Column) -> Column:
    """The measures of a text column; a null text counts as empty."""
    kind = ", ".join(f"{m} long" for m in MEASURES) + ", lines array<struct<line:bigint,words:int>>, sketch array<smallint>"

    @F.pandas_udf(kind)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure_text(t or "") for t in texts], columns=[*MEASURES, "lines", "sketch"])

    return measure(text)


def _text_key() -> Column:
    return F.struct(F.xxhash64("text").alias("wide"), F.hash("text").alias("narrow"))


def families(texts: DataFrame) -> DataFrame:
    """``node`` and ``component``: the texts that are near copies of others of their host, and their family.

    ``texts`` has one row per ``text`` (a number), with its ``host`` and ``sketch``.  Texts that
    agree on a band of their sketches meet in a list and are compared with its first one only,
    so a large family costs one comparison for each member and band.
    """
    bands = [F.xxhash64("host", F.lit(at), F.slice("sketch", at + 1, BAND)) for at in range(0, PLACES, BAND)]
    posted = texts.select("text", "sketch", F.explode(F.array(*bands)).alias("list"))
    firsts = posted.groupBy("list").agg(F.min(F.struct("text", "sketch")).alias("first"), F.count("*").alias("n"))
    firsts = saved(firsts.where("n > 1").select("list", "first"))
    agreed = F.size(F.filter(F.zip_with("sketch", "first.sketch", lambda x, y: x == y), lambda same: same))
    met = posted.join(firsts, "list").where((F.col("text") != F.col("first.text")) & (agreed >= ALIKE))
    return components(met.select(F.col("text").alias("a"), F.col("first.text").alias("b")))


def _common_lines(texts: DataFrame, max_share: float, min_texts: int) -> DataFrame:
    """``on_host`` and ``common_line``: the lines that too many of a host's texts hold, near copies counted once."""
    family = F.coalesce("component", "text").alias("family")
    rooted = texts.join(families(texts), F.col("text") == F.col("node"), "left").select("host", family, "lines")
    sizes = rooted.select("host", "family").distinct().groupBy(F.col("host").alias("on_host")).agg(F.count("*").alias("of"))
    held = rooted.select("host", "family", F.explode("lines.line").alias("common_line")).distinct()
    held = held.groupBy("host", "common_line").agg(F.count("*").alias("n")).where(F.col("n") > min_texts)
    return (
        held.join(sizes, F.col("host").eqNullSafe(F.col("on_host")))
        .where(F.col("n") > max_share * F.col("of"))
        .select("on_host", "common_line")
    )


def _judged(docs: DataFrame, host: str, max_share: float, min_texts: int) -> DataFrame:
    """``doc_id``, ``host``, ``key``, the measures, ``base_failed``, ``kept`` and ``common`` (line hashes to remove)."""
    rows = saved(
        docs.select("doc_id", F.col(host).alias("host"), _text_key().alias("key"), measures(F.col("text")).alias("m"))
        .select("doc_id", "host", "key", "m.*")
    )
    # Exact copies are one document here: a text that is copied does not turn into page furniture.
    texts = rows.where(F.size("lines") > 0).select("host", "key", F.xxhash64("host", "key").alias("text"), "lines", "sketch")
    texts = saved(texts.distinct())
    common = _common_lines(texts, max_share, min_texts)
    lines = texts.select("host", "key", F.explode("lines").alias("l")).select("host", "key", "l.*")
    removed = (
        lines.join(common, F.col("host").eqNullSafe(F.col("on_host")) & (F.col("line") == F.col("common_line")))
        .groupBy(F.col("host").alias("of_host"), F.col("key").alias("of_key"))
        .agg(F.sum("words").alias("removed"), F.collect_list("line").alias("common"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return (
        rows.drop("lines", "sketch")
        .join(removed, F.col("host").eqNullSafe(F.col("of_host")) & (F.col("key") == F.col("of_key")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (2 * left >= F.col("n_words")))
        .drop("of_host", "of_key")
    )


def judge(
    docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE, min_texts: int = MIN_TEXTS
) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``kept`` and ``n_common_words`` of every document.

    Null and empty texts fail the base rules.  A null host is a host like any
    other, repeated rows are judged alike, and other columns are ignored.
    """
    return _judged(docs, host, max_share, min_texts).select(
        "doc_id", *MEASURES, "base_failed", "kept", F.coalesce("removed", F.lit(0)).alias("n_common_words")
    )


def clean(
    docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE, min_texts: int = MIN_TEXTS
) -> DataFrame:
    """The documents that pass, without the lines that their host repeats; columns stay as they are."""

    @F.pandas_udf("string")
    def without(texts: pd.Series, common: pd.Series) -> pd.Series:
        made = []
        for text, lines in zip(texts, common):
            drop = set(lines.tolist())
            made.append("\n".join(x for x in text.split("\n") if not x.strip() or line_hash(x) not in drop))
        return pd.Series(made, dtype=object)

    verdicts = _judged(docs, host, max_share, min_texts).where("kept").select(
        F.col("host").alias("_host"), F.col("key").alias("_key"), F.coalesce("common", F.array().cast("array<bigint>")).alias("_common")
    )
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    keyed = docs.select(row, F.col(host).alias("host"), _text_key().alias("key"))
    found = keyed.join(
        verdicts.dropDuplicates(["_host", "_key"]),
        F.col("host").eqNullSafe(F.col("_host")) & (F.col("key") == F.col("_key")),
    ).select("row", "_common")
    text = F.when(F.size("_common") > 0, without(F.col("row.text"), F.col("_common"))).otherwise(F.col("row.text"))
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of all documents, with their sources as hosts."""
    return judge(read_documents(spark, folder))
