"""Pack documents into training sequences: no padding, and few documents cut.

Every document fills as many whole windows as it can by itself.  What remains is
shorter than a window, so only ``capacity`` lengths occur, and each further window takes
the multiset of remaining lengths that comes closest to filling it (minimum bin slack).
A bitset holds the sums that can be reached, and the counts of each length are read off
by walking back from the best sum.  Only where no choice fills a window is one more
document cut.

Every task packs the documents it reads and holds a bounded pool of them, so no text is
shuffled, and a lost task packs its documents again in the same way.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from remitlake.llm.bpe import SLICE, encoder, tokenizer_path
from remitlake.llm.common import read_documents

CAPACITY = 2048
#: The token that ends every document.
END = 1
#: Pieces shorter than a window that a task collects before it packs half of them.
POOL = 4096
#: Sequences that one task may number.
PER_TASK = 1 << 33


class Piece(NamedTuple):
    """Successive tokens of one document."""

    doc: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


def closest_fill(lengths: list[int], counts: dict[int, int], room: int) -> Counter:
    """How many pieces of each of the (ascending) ``lengths`` to take to fill ``room`` as far as possible.

    Bit ``s`` of ``reached`` is set if some choice adds up to ``s``.  Pieces of one length
    join in bundles of 1, 2, 4 and so on, which can make up any count.
    """
    reached, mask, bundles = 1, (2 << room) - 1, []
    for at in range(bisect_right(lengths, room) - 1, -1, -1):
        length, copies = lengths[at], 1
        left = min(counts[length], room // length)
        while left and not reached >> room:
            copies = min(copies, left)
            bundles.append((length, copies, reached))
            reached |= reached << length * copies & mask
            left, copies = left - copies, 2 * copies
        if reached >> room:
            break
    total = reached.bit_length() - 1
    used: Counter = Counter()
    for length, copies, before in reversed(bundles):
        if not before >> total & 1:
            used[length] += copies
            total -= length * copies
    return used


class Pool:
    """Pieces shorter than a window, by length."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.pieces: dict[int, list[Piece]] = defaultdict(list)
        self.lengths: list[int] = []
        self.counts: Counter = Counter()
        self.number = self.tokens = 0

    def put(self, piece: Piece) -> None:
        length = len(piece.ids)
        if not self.counts[length]:
            insort(self.lengths, length)
        self.pieces[length].append(piece)
        self.counts[length] += 1
        self.number += 1
        self.tokens += length

    def _take(self, length: int) -> Piece:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        self.number -= 1
        self.tokens -= length
        return self.pieces[length].pop()

    def window(self) -> list[Piece]:
        """Take out the pieces of one more full window.

        The last tokens of a task fill shorter windows, each a power of two long.
        """
        room = min(self.capacity, 1 << (self.tokens.bit_length() - 1))
        taken = []
        fitting = bisect_right(self.lengths, room)
        if fitting:  # the longest piece is the hardest to place, so the others are chosen around it
            taken.append(self._take(self.lengths[fitting - 1]))
            room -= len(taken[0].ids)
        for length, copies in closest_fill(self.lengths, self.counts, room).items():
            taken += [self._take(length) for _ in range(copies)]
            room -= length * copies
        if room:  # whatever is left is longer than the gap, or it would have been chosen
            doc, start, ids, doc_tokens = self._take(self.lengths[0])
            taken.append(Piece(doc, start, ids[:room], doc_tokens))
            self.put(Piece(doc, start + room, ids[room:], doc_tokens))
        return taken


def pack_pieces(documents: Iterator[tuple[int | None, np.ndarray]], capacity: int = CAPACITY) -> Iterator[list[Piece]]:
    """The pieces of each sequence, for documents given as id and tokens.  ``capacity`` is a power of two."""
    pool = Pool(capacity)
    for doc, ids in documents:
        whole = len(ids) - len(ids) % capacity
        for start in range(0, whole, capacity):
            yield [Piece(doc, start, ids[start : start + capacity], len(ids))]
        if whole < len(ids):
            pool.put(Piece(doc, whole, ids[whole:].copy(), len(ids)))
        if pool.number >= POOL:
            while pool.number > POOL // 2 and pool.tokens >= capacity:
                yield pool.window()
    while pool.tokens:
        yield pool.window()


def _pack(batches: Iterator[pa.RecordBatch], schema: pa.Schema, path: str, capacity: int, end: int) -> Iterator[pa.RecordBatch]:
    """Tokenise the documents of a task and pack them; sequences are numbered from a range of the task's own."""

    def documents() -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            docs, texts = (column.to_pylist() for column in batch.columns)
            for doc, ids in zip(docs, encoder(path).encode([t or "" for t in texts])):
                yield doc, np.append(ids, np.array([end], "<u4"))

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    rows: list[tuple] = []
    held = 0
    for number, pieces in enumerate(pack_pieces(documents(), capacity), TaskContext.get().partitionId() * PER_TASK):
        offset = 0
        for piece in pieces:
            length = len(piece.ids)
            rows.append((piece.doc, piece.start, length, piece.ids.tobytes(), piece.doc_tokens, number, offset))
            offset += length
        held += offset
        if held > SLICE:
            yield table(rows)
            rows, held = [], 0
    yield table(rows)


def pack(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Every document's tokens, cut into the pieces that make up sequences of ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``ids`` (four little-endian bytes a token), ``doc_tokens``, ``sequence_id`` and ``offset``
    (tokens of its sequence before it).  Sequences are full, but for up to ten shorter ones at
    the end of each task, whose lengths are powers of two.  Every document ends with the token
    ``end``; a null or empty text is that token alone.  Repeated rows are packed one by one,
    other columns are ignored and an empty table gives an empty result.  Which documents share
    a sequence depends on how the table is split.
    """
    if capacity & (capacity - 1) or capacity < 1:
        raise ValueError("capacity must be a power of two")
    kind = docs.schema["doc_id"].dataType
    numbers = [StructField(n, LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    schema = StructType([StructField("doc_id", kind), *numbers[:2], StructField("ids", BinaryType()), *numbers[2:]])
    ids = pa.int32() if kind.typeName() == "integer" else pa.int64()
    arrow = pa.schema([(f.name, pa.binary() if f.name == "ids" else pa.int64() if i else ids) for i, f in enumerate(schema)])
    packed = partial(_pack, schema=arrow, path=path or tokenizer_path(), capacity=capacity, end=end)
    return docs.select("doc_id", "text").mapInArrow(packed, schema)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of a folder's documents stands in the packed sequences, with a checksum for each piece."""
    packed = pack(read_documents(spark, folder))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
