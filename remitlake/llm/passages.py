"""Remove passages that repeat an earlier document, to the word.

A passage repeats if 13 successive words of it also stand in a document with a smaller
id.  Every run of 13 words contains a phrase that stands for it, the five words with the
smallest hash, so equal runs agree on their phrase.  Only a fifth of all phrases are
chosen that way; those found in one document rule their runs out, and the runs of the
others are then compared themselves.

The passages confirmed that way are compiled into Aho-Corasick automata over words, one
for each shard of documents with the passages that its documents repeat, and every
document runs once through the automaton of its shard to find all occurrences.

Texts are dealt to their shards once.  Each step brings its hashes or passages to them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm.common import read_documents
from remitlake.llm.winnowing import gram_hashes, window_minima

RUN = 13
PHRASE = 5
#: Documents that share an automaton; bounds its size, whatever the size of the corpus.
SHARD_DOCUMENTS = 1000
#: First letters of words; the second letters tell those with the same first one apart.
FAN = 256
MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(31))) * MIX


def runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every run of 13 words its hash and that of the phrase that stands for it."""
    if len(words) < RUN:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    coded = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    phrases = window_minima(_mixed(gram_hashes(coded, PHRASE)), RUN - PHRASE + 1)
    return _mixed(gram_hashes(coded, RUN)).view(np.int64), phrases.view(np.int64)


def _hashes(text: Column) -> Column:
    @F.pandas_udf("array<bigint>")
    def phrases(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(runs((t or "").encode().split())[1]) for t in texts], dtype=object)

    return phrases(text)


def _later(rows: DataFrame, every: bool) -> DataFrame:
    """Rows of ``hash`` and ``doc`` whose hash also occurs with a smaller ``doc``, and the smallest, ``first``.

    With ``every`` the smallest document's row counts as well, if there is another.
    Rows are sorted by hash and streamed, so a hash that a third of all documents
    share takes no more memory than any other.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_hash, first_doc, told = None, None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes, docs = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            new = np.concatenate([[hashes[0] != last_hash], hashes[1:] != hashes[:-1]])
            starts = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            firsts = np.where(starts >= 0, docs[np.maximum(starts, 0)], first_doc if first_doc is not None else 0)
            later = docs > firsts
            out_hash, out_doc, out_first = hashes[later], docs[later], firsts[later]
            if every:
                groups, at = np.unique(starts[later], return_index=True)
                add = np.ones(len(groups), dtype=bool)
                if len(groups) and groups[0] == -1 and told:
                    add[0] = False
                where = np.flatnonzero(later)[at[add]]
                out_hash, out_doc = np.append(out_hash, hashes[where]), np.append(out_doc, firsts[where])
                out_first = np.append(out_first, firsts[where])
                told = bool((starts[later] == starts[-1]).any()) or (starts[-1] == -1 and told)
            last_hash, first_doc = hashes[-1], firsts[-1]
            made = [pa.array(out_hash), pa.array(out_doc), pa.array(out_first)]
            yield pa.RecordBatch.from_arrays(made, names=["hash", "doc", "first"])

    dealt = rows.repartition("hash").sortWithinPartitions("hash", "doc")
    return dealt.mapInArrow(compare, "hash bigint, doc bigint, first bigint")


def copies(docs: DataFrame) -> DataFrame:
    """``doc``: ids whose one text also stands under a smaller id."""
    ids = (
        docs.where("doc_id is not null and text is not null")
        .select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("wide"), F.hash("text").alias("narrow"))
        .groupBy("doc")
        .agg(F.min("wide").alias("wide"), F.max("wide").alias("other"), F.min("narrow").alias("narrow"))
        .where("wide = other")
    )
    firsts = ids.groupBy("wide", "narrow").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return ids.join(firsts, ["wide", "narrow"]).where("doc > first").select("doc")


def _by_doc(rows: pa.Table, *columns: str) -> dict[int, list[tuple]]:
    """The rows brought to a shard, listed for each document."""
    found = defaultdict(list)
    for doc, *values in zip(*(rows[c].to_pylist() for c in ("doc", *columns))):
        found[doc].append(tuple(values))
    return found


def _texts(documents: pa.Table, wanted: dict) -> Iterator[tuple[int, list[bytes]]]:
    """The words of the wanted documents of a shard, one at a time."""
    for doc, text in zip(documents["doc"].to_pylist(), documents["text"]):
        if doc is not None and doc in wanted:
            yield doc, (text.as_py() or "").encode().split()


def _candidates(documents: pa.Table, phrases: pa.Table) -> pa.Table:
    """The runs of a shard's documents whose phrase other documents hold, too.

    A copy of a whole text repeats all its runs and need not be compared; it comes with a null phrase.
    """
    shared = _by_doc(phrases, "hash")
    docs, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for doc, words in _texts(documents, shared):
        marks = [h for h, in shared[doc]]
        if None not in marks:
            hashes, stands_for = runs(words)
            found.append(np.unique(hashes[np.isin(stands_for, marks)]))
            docs.append(np.full(len(found[-1]), doc))
    return pa.table({"hash": np.concatenate(found), "doc": np.concatenate(docs)})


def _passages(documents: pa.Table, runs_of: pa.Table) -> pa.Table:
    """Passages of a shard's documents, one a line, for each shard where later documents repeat them."""
    rows = []
    for doc, words in _texts(documents, found := _by_doc(runs_of, "target", "hash")):
        by_target = defaultdict(list)
        for target, run in found[doc]:
            by_target[target].append(run)
        hashes = runs(words)[0]
        for target, wanted in by_target.items():
            inside = np.isin(hashes, wanted).astype(np.int8)
            edges = np.flatnonzero(np.diff(inside, prepend=0, append=0)).tolist()
            lines = [b" ".join(words[a : b + RUN - 1]) for a, b in zip(edges[::2], edges[1::2])]
            rows.append((target, doc, b"\n".join(lines).decode()))
    columns = zip(*rows) if rows else [[]] * 3
    kinds = pa.int64(), pa.int64(), pa.string()
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["shard", "doc", "passages"])


class PassageAutomaton:
    """Finds the runs of given passages in the words of a document.

    A word is two letters to the automaton, each from a range of its own, which keeps
    its nodes narrow: it looks through a node's children one after the other.  A word
    that no passage has is the single letter 0.
    """

    def __init__(self) -> None:
        self.codes: dict[bytes, tuple[int, ...]] = {}
        self.sources: list[int] = []
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        self.compiled = False

    def _letters(self, word: bytes) -> tuple[int, ...]:
        found = self.codes.get(word)
        if found is None:
            second, first = divmod(len(self.codes), FAN)
            found = self.codes[word] = (1 + first, 1 + FAN + second)
        return found

    def add(self, passages: str, source: int) -> None:
        """Add every run of the passages (one a line), which document ``source`` is the first to hold."""
        self.sources.append(source)
        for passage in passages.encode().split(b"\n"):
            coded = tuple(chain.from_iterable(map(self._letters, passage.split())))
            for at in range(0, len(coded) - 2 * RUN + 1, 2):
                self.automaton.add_word(coded[at : at + 2 * RUN], len(self.sources) - 1)

    def covered(self, words: list[bytes], doc: int) -> np.ndarray:
        """A flag for each word: whether a run around it stands in a document before ``doc``."""
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        if self.sources and len(words) >= RUN:
            if not self.compiled:
                self.automaton.make_automaton()
                self.compiled = True
            letters = list(map(self.codes.get, words, repeat((0,))))
            coded = tuple(chain.from_iterable(letters))
            ends = [end for end, source in self.automaton.iter(coded) if self.sources[source] < doc]
            # From the place of a run's last letter to that of its last word.
            ends = np.searchsorted(np.cumsum(list(map(len, letters))), np.array(ends, dtype=np.int64) + 1)
            edges[ends - RUN + 1] += 1
            edges[ends + 1] -= 1
        return np.cumsum(edges[:-1]) > 0


def _locate(documents: pa.Table, passages: pa.Table) -> pa.Table:
    """What is left of a shard's documents.  Copies of whole texts come without passages."""
    automaton, whole = PassageAutomaton(), set()
    for doc, text in zip(passages["doc"].to_pylist(), passages["passages"].to_pylist()):
        if text is None:
            whole.add(doc)
        else:
            automaton.add(text, doc)
    made = []
    for doc, text in zip(documents["doc"].to_pylist(), documents["text"]):
        words = (text.as_py() or "").encode().split()
        if doc is None:
            removed = np.zeros(len(words), dtype=bool)
        elif doc in whole:
            removed = np.full(len(words), len(words) >= RUN)
        else:
            removed = automaton.covered(words, doc)
        n_removed = int(removed.sum())
        kept = [words[i] for i in np.flatnonzero(~removed).tolist()] if n_removed else words
        made.append((doc, len(words), n_removed, b" ".join(kept).decode()))
    columns = zip(*made) if made else [[]] * 4
    kinds = pa.int64(), pa.int64(), pa.int64(), pa.string()
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, by single spaces) of every document.

    Runs are judged on the texts as they come in.  A null text has no words; rows
    with a null id keep all words and count for no other; rows that share an id do
    not count against each other.  Other columns are ignored.  A worker holds one
    shard's texts, about ``SHARD_DOCUMENTS`` of them, with the passages they repeat.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    shards = rows.count() // SHARD_DOCUMENTS + 1

    def shard(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(shards))

    key = F.when(F.col("doc").isNull(), F.xxhash64("text")).otherwise(F.col("doc"))
    texts = rows.select(shard(key).alias("shard"), "doc", "text").groupBy("shard")
    whole = copies(docs).select(shard(F.col("doc")).alias("shard"), "doc")

    phrases = _later(rows.where("doc is not null").select(F.explode(_hashes(F.col("text"))).alias("hash"), "doc"), every=True)
    phrases = phrases.select(shard(F.col("doc")).alias("shard"), "doc", "hash")
    phrases = phrases.unionByName(whole.withColumn("hash", F.lit(None).cast("long")))
    compared = texts.cogroup(phrases.groupBy("shard")).applyInArrow(_candidates, "hash bigint, doc bigint")

    repeated = _later(compared, every=False)
    wanted = repeated.select(shard(F.col("first")).alias("shard"), F.col("first").alias("doc"), shard(F.col("doc")).alias("target"), "hash")
    wanted = wanted.distinct().groupBy("shard")
    passages = texts.cogroup(wanted).applyInArrow(_passages, "shard bigint, doc bigint, passages string")
    passages = passages.unionByName(whole.withColumn("passages", F.lit(None).cast("string")))
    return texts.cogroup(passages.groupBy("shard")).applyInArrow(_locate, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def remove_repeats_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without their repeated passages, as a digest."""
    left = remove_repeats(read_documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
