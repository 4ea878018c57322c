"""Encode texts with a byte-pair tokenizer, long unsplit stretches in parallel halves.

No merge crosses white space, so a text is cut there and a worker encodes every
distinct piece once for as long as it remembers it.  A piece longer than ``LEAF``
characters is encoded as a tree: its halves are encoded side by side, and at each join
a window around the cut is encoded again and widened until it agrees with both halves.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from remitlake.llm.common import read_documents

LEAF = 4096
WINDOW = 64
VOCABULARY = "word_bpe_49k.json"
#: Characters of text that a worker has in work at a time, beyond a single longer text.
SLICE = 1 << 20
#: Distinct pieces that a worker remembers before it starts afresh, and how many it hands over at a time.
REMEMBERED = 1_500_000
PIECES = 4096

#: Ids with the characters each covers, in text order.
Tokens = tuple[list[int], list[tuple[int, int]]]


def _leaves(text: str) -> list[tuple[int, int]]:
    """Ranges of at most ``LEAF`` characters, their number a power of two."""
    cuts = [0, len(text)]
    while max(b - a for a, b in zip(cuts, cuts[1:])) > LEAF:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
    return list(zip(cuts, cuts[1:]))


def _agreed(one: Tokens, other: Tokens, low: int, high: int) -> tuple[int, int] | None:
    """Places in both where two successive tokens are the same, between characters ``low`` and ``high``.

    Whether two neighbours are right depends on those two alone, so sequences that
    share a pair of neighbours can be joined there.
    """
    ids, spans = one
    at = {span: i for i, span in enumerate(spans) if low <= span[0] and span[1] <= high}
    for j in range(1, len(other[1])):
        i = at.get(other[1][j])
        if i and spans[i - 1] == other[1][j - 1] and low <= spans[i - 1][0] and spans[i - 1][1] <= spans[i][0]:
            if (ids[i - 1], ids[i]) == (other[0][j - 1], other[0][j]) and spans[i - 1][0] < spans[i - 1][1] < spans[i][1]:
                return i, j
    return None


def _join(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, start: int, cut: int, end: int) -> Tokens:
    """The tokens of two neighbouring stretches, ``start`` to ``cut`` to ``end``, as if encoded together."""
    reach = WINDOW
    while cut - reach > start or cut + reach < end:
        low, high = max(start, cut - reach), min(end, cut + reach)
        made = tokenizer.encode(text[low:high], add_special_tokens=False)
        middle = made.ids, [(a + low, b + low) for a, b in made.offsets]
        into = (0, 0) if low == start else _agreed(left, middle, low, cut)
        out = (len(right[0]), len(middle[0])) if high == end else _agreed(right, middle, cut, high)
        if into and out and into[1] <= out[1]:
            return (
                left[0][: into[0]] + middle[0][into[1] : out[1]] + right[0][out[0] :],
                left[1][: into[0]] + middle[1][into[1] : out[1]] + right[1][out[0] :],
            )
        reach *= 2
    whole = tokenizer.encode(text[start:end], add_special_tokens=False)
    return whole.ids, [(a + start, b + start) for a, b in whole.offsets]


def encode_unsplit(tokenizer: Tokenizer, text: str) -> list[int]:
    """Token ids of one long stretch without white space."""
    ranges = _leaves(text)
    made = tokenizer.encode_batch([text[a:b] for a, b in ranges], add_special_tokens=False)
    level = [(m.ids, [(a + x, a + y) for x, y in m.offsets]) for (a, _), m in zip(ranges, made)]
    while len(level) > 1:
        joins = [(a, cut, end) for (a, cut), (_, end) in zip(ranges[::2], ranges[1::2])]
        level = [_join(tokenizer, text, one, two, *at) for one, two, at in zip(level[::2], level[1::2], joins)]
        ranges = [(a, end) for a, _, end in joins]
    return level[0][0]


class Encoder:
    """Encodes texts piece by piece, between white space, and remembers the pieces it has met."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.codes: defaultdict[bytes, int] = defaultdict()
        self.codes.default_factory = self.codes.__len__  # a new piece takes the next number
        self.flat, self.start, self.length = np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        ids: list[list[int]] = []
        for at in range(0, len(pieces), PIECES):
            part = pieces[at : at + PIECES]
            short = self.tokenizer.encode_batch_fast([p if len(p) <= LEAF else "" for p in part], add_special_tokens=False)
            ids += [m.ids if len(p) <= LEAF else encode_unsplit(self.tokenizer, p) for p, m in zip(part, short)]
        length = np.array([len(one) for one in ids], dtype=np.int64)
        self.start = np.append(self.start, len(self.flat) + np.cumsum(length) - length)
        self.length = np.append(self.length, length)
        self.flat = np.append(self.flat, np.fromiter((t for one in ids for t in one), "<u4", length.sum()))

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        codes, known = self.codes, len(self.codes)
        pieces = [np.fromiter(map(codes.__getitem__, text.encode().split()), np.int64) for text in texts]
        new = [p.decode() for p in islice(reversed(codes), len(codes) - known)][::-1]
        if new:
            self._learn(new)
        for piece in pieces:
            n = self.length[piece]
            yield self.flat[np.repeat(self.start[piece] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        if len(codes) > REMEMBERED or any(len(p) > LEAF for p in new):
            self._forget()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, as the tokenizer gives them without special tokens."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            if waiting and size + len(text) > SLICE:
                yield from self._encode(waiting)
                waiting, size = [], 0
            waiting.append(text)
            size += len(text)
        yield from self._encode(waiting)


def load(path: str) -> Tokenizer:
    """A tokenizer file, without truncation or padding."""
    # Spark keeps the cores busy; a tokenizer's own threads would only compete for them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder that a worker keeps from task to task."""
    return Encoder(load(path))


def encode(text: Column, path: str) -> Column:
    """Token ids of a text column; null and empty texts have none.  ``path`` is readable on every worker."""

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([ids.view("<i4") for ids in encoder(path).encode([t or "" for t in texts])], dtype=object)

    return encoded(text)


def decode(ids: Column, path: str) -> Column:
    """The text of a column of token ids, special tokens included."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load(path)
        for rows in batches:
            yield pd.Series([tokenizer.decode(r.tolist(), skip_special_tokens=False) for r in rows], dtype=object)

    return decoded(ids)


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def tokenize(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of every document; other columns are ignored."""
    return docs.select("doc_id", encode(F.col("text"), path or tokenizer_path()).alias("ids"))


def digests(docs: DataFrame, path: str | None = None, with_ids: bool = True) -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of the encoded and the decoded form of every document, and its ``ids``.

    A null text counts as empty.  Repeated rows give repeated results, other columns are
    ignored and an empty table gives an empty result.  A worker holds about ``SLICE``
    characters with their ids at a time, or one text if that is longer.
    """
    path = path or tokenizer_path()
    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    @F.pandas_udf(fields)
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = encoder(path).tokenizer
        for texts in batches:
            rows, held = [], 0
            for ids in encoder(path).encode([t or "" for t in texts]):
                back = tokenizer.decode(ids.tolist(), skip_special_tokens=False)
                row = len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(back.encode()).hexdigest()
                rows.append((*row, ids.view("<i4")) if with_ids else row)
                held += len(ids) * with_ids
                if held > SLICE:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)

    names = [field.split()[0] for field in fields.split(", ")]
    return docs.select("doc_id", digest(F.col("text")).alias("made")).select("doc_id", "made.*")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents of a folder."""
    return digests(read_documents(spark, folder), with_ids=False)
