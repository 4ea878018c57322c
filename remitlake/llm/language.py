"""Label the languages of a text, span by span.

The script of a word narrows the languages it can belong to.  Letter trigrams learned
from labelled documents score every word for each of those, and a Viterbi pass with a
fixed cost for changing language finds the best labelling of the whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm.common import read_documents

#: About so many labelled documents of each language are learned from, whole; bounds the model's size.
SAMPLE = 2000
#: Cost, in log probability, of changing language between two words.
SWITCH = 12.0
#: A script counts for a language if it holds at least this share of the letters learned.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"
WORDS = re.compile(r"[^\W\d_]+")

#: First code points of script ranges (Unicode blocks); code points between belong to the range before.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other"),
)
STARTS = np.array([start for start, _ in SCRIPTS])
NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF_RANGE = np.array([NAMES.index(name) for _, name in SCRIPTS])


def script(words: list[str]) -> np.ndarray:
    """The script of each word, by its first letter."""
    return SCRIPT_OF_RANGE[np.searchsorted(STARTS, [ord(w[0]) for w in words], side="right") - 1]


@dataclass
class Model:
    """Log probabilities of trigrams (row 0: unseen) by language, and the languages of each script."""

    languages: list[str]
    rows: dict[str, int]
    logs: np.ndarray
    allowed: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        """One row per word with its log likelihood in each language."""
        padded = [f" {w} " for w in words]
        get = self.rows.get
        found = np.fromiter((get(p[i : i + 3], 0) for p in padded for i in range(len(p) - 2)), dtype=np.int64)
        starts = np.cumsum([0] + [len(p) - 2 for p in padded[:-1]])
        totals = np.add.reduceat(self.logs[found], starts, axis=0)
        return np.where(self.allowed[script(words)], totals, totals.min(axis=1, keepdims=True) - SWITCH)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fifth of them, by a checksum of the id; false for null."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn trigrams from labelled documents that are not held out."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    share = {r["lang"]: min(1.0, sample / r["n"]) for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return Model([], {}, np.zeros((1, 0)), np.zeros((len(NAMES), 0), dtype=bool))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("learn")), F.lit(1_000_000)) / 1_000_000
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams: Counter = Counter()
                for text in texts:
                    for word in WORDS.findall((text or "").lower()):
                        padded = f" {word} "
                        grams.update(padded[i : i + 3] for i in range(len(word)))
                yield pd.DataFrame({"lang": lang, "gram": list(grams), "n": list(grams.values())})

    counted = (
        labelled.where(chance < F.element_at(shares, F.col("lang")))
        .select("lang", "text")
        .mapInPandas(count, "lang string, gram string, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(share)
    rows = {gram: i + 1 for i, gram in enumerate(sorted(counted["gram"].unique()))}
    counts = np.zeros((len(rows) + 1, len(languages)))
    column = {lang: i for i, lang in enumerate(languages)}
    counts[counted["gram"].map(rows).astype(int), counted["lang"].map(column).astype(int)] = counted["n"]
    allowed = np.zeros((len(NAMES), len(languages)))
    np.add.at(allowed, script([g.strip() or "a" for g in rows]), counts[1:])
    allowed = allowed >= SCRIPT_SHARE * np.maximum(allowed.sum(axis=0), 1)
    allowed[~allowed.any(axis=1)] = True  # a script never learned excludes nothing
    return Model(languages, rows, np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(counts))), allowed)


def viterbi(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The labelling of words that maximises their scores less ``switch`` for every change of label."""
    constant = int(scores.sum(axis=0).argmax())
    # If no stretch gains half a switch in another language, no labelling beats a single language.
    lead = np.cumsum(scores - scores[:, [constant]], axis=0)
    lowest = np.minimum.accumulate(np.vstack([np.zeros((1, lead.shape[1])), lead[:-1]]), axis=0)
    if (lead - lowest).max() < switch / 2:
        return np.full(len(scores), constant)
    best = scores[0].tolist()
    came = np.zeros(scores.shape, dtype=np.int32)
    stay = list(range(len(best)))
    for i, row in enumerate(scores[1:].tolist(), 1):
        top = max(best)
        at = best.index(top)
        floor = top - switch
        came[i] = [k if best[k] >= floor else at for k in stay]
        best = [max(b, floor) + r for b, r in zip(best, row)]
    path = np.empty(len(scores), dtype=np.int64)
    path[-1] = int(np.argmax(best))
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path


def label(texts: list[str], model: Model) -> Iterator[tuple[str, float, str]]:
    """Main language, score and spans (``lang:start:end``, in characters) of each text."""
    codes: dict[str, int] = {}
    coded = [np.array([codes.setdefault(w, len(codes)) for w in WORDS.findall(t.lower())], dtype=np.int64) for t in texts]
    if not codes or not model.languages:
        yield from ((UNKNOWN, 0.0, "") for _ in texts)
        return
    words = list(codes)
    table = model.scores(words)
    odds = np.exp(table - table.max(axis=1, keepdims=True))
    odds /= odds.sum(axis=1, keepdims=True)
    letters = np.array([sum(map(str.isalpha, w)) for w in words])  # signs such as ½ and ² count as word characters, too
    for text, code in zip(texts, coded):
        if not letters[code].any():
            yield UNKNOWN, 0.0, ""
            continue
        path = viterbi(table[code])
        main = int(np.bincount(path, weights=letters[code], minlength=len(model.languages)).argmax())
        changes = np.flatnonzero(np.diff(path)) + 1
        starts = [0]
        if len(changes):
            found = [m.start() for m in WORDS.finditer(text.lower())]
            starts += [found[i] for i in changes]
        names = [model.languages[path[i]] for i in [0, *changes]]
        spans = ",".join(f"{n}:{a}:{b}" for n, a, b in zip(names, starts, [*starts[1:], len(text)]))
        yield model.languages[main], float(odds[code, main].mean()), spans


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` from the texts alone.

    ``score`` is the mean probability of the main language over the words.  Texts
    that are null or have no letter are ``und`` with score 0.  Repeated rows are
    labelled alike and other columns are ignored.
    """

    @F.pandas_udf("lang_pred string, score double, spans string")
    def labelled(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(label([t or "" for t in texts], model), columns=["lang_pred", "score", "spans"])

    return docs.select("doc_id", labelled(F.col("text")).alias("found")).select("doc_id", "found.*")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from those that are labelled and not held out."""
    docs = read_documents(spark, folder)
    found = identify(docs, learn(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
