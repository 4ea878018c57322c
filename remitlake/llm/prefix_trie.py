"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

Conversations are peeled from their ends.  The deepest surviving node loses its last turn
and merges into the node of what remains, together with conversations that end there, until
only the root is left; a node is complete once nothing longer is left to merge.  Peeled
level by level this would take a shuffle for every turn of the longest conversation.  Here
conversations are sorted by their turns first, so each task peels a range of them, all
levels in one pass, and holds only the nodes of one path.  Nodes that a range shares with
its neighbours stay open; there are two paths of them per task, which are peeled last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from remitlake.llm.common import saved, word_count

#: Characters that stand for one turn in a path: a digest of role and text, then its number of words.
CODE = 40
#: Ids of conversations with equal turns that are written out as one row, and children that look up their parent as one group.
SPLIT = 4096
NO_ONE = 2**63 - 1

MEASURES = ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")
PARTIAL = "struct<depth:bigint,n_convs:bigint,conv_id:bigint,n_children:bigint,n_leaves:bigint,saved_tokens:bigint,ends:string>"
NODE = (
    "node binary, parent binary, part bigint, depth bigint, n_convs bigint, conv_id bigint, "
    f"n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, path string, partials array<{PARTIAL}>"
)
_PARTIAL = pa.struct([("depth", pa.int64()), *[(m, pa.int64()) for m in MEASURES], ("ends", pa.string())])
_NODE = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("part", pa.int64()), ("depth", pa.int64()),
    *[(m, pa.int64()) for m in MEASURES], ("ends", pa.string()), ("path", pa.string()), ("partials", pa.list_(_PARTIAL)),
])


class Node:
    """A prefix whose conversations are still being merged."""

    __slots__ = ("key", "words", "at_edge", "ends", *MEASURES)

    def __init__(self, key: bytes, words: int, at_edge: bool) -> None:
        self.key, self.words, self.at_edge, self.ends = key, words, at_edge, None
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0
        self.conv_id = NO_ONE

    def merge(self, part: dict) -> None:
        self.n_convs += part["n_convs"]
        self.conv_id = min(self.conv_id, part["conv_id"])
        self.n_children += part["n_children"]
        self.n_leaves += part["n_leaves"]
        self.saved_tokens += part["saved_tokens"]
        self.ends = self.ends or part["ends"]

    def partial(self, depth: int) -> dict:
        return {"depth": depth, "ends": self.ends} | {m: getattr(self, m) for m in MEASURES}


def _fold(node: Node, parent: Node | None, depth: int) -> dict:
    """The row of a node that nothing longer is left to merge into; its parent takes over its conversations."""
    node.n_leaves = node.n_leaves or 1
    node.saved_tokens += (node.n_convs - 1) * node.words
    row = node.partial(depth) | {"node": node.key, "part": 0}
    if parent:
        row |= {"parent": parent.key, "part": parent.n_children // SPLIT}
        parent.merge(row | {"n_children": 1, "ends": None})
    return row


def peel(paths: Iterator[tuple[str, list[dict]]], edges: bool) -> Iterator[dict]:
    """Rows of all nodes of ``paths``, which come sorted, each with what is known of its nodes so far.

    With ``edges`` other tasks hold neighbouring paths: nodes on the first and the
    last path are then returned as two rows of partial results instead.
    """
    stack: list[Node] = []
    first, last, left = None, "", []
    for path, partials in paths:
        shared = 0
        while shared + 1 < len(stack) and path[shared * CODE : (shared + 1) * CODE] == last[shared * CODE : (shared + 1) * CODE]:
            shared += 1
        while len(stack) > shared + 1:
            node = stack.pop()
            if node.at_edge:
                left.append(node.partial(len(stack)))
            else:
                yield _fold(node, stack[-1], len(stack))
        if not stack:
            stack.append(Node(b"", 0, edges))
        for depth in range(len(stack), len(path) // CODE + 1):
            code = path[(depth - 1) * CODE : depth * CODE]
            key = hashlib.md5(stack[-1].key + code.encode(), usedforsecurity=False).digest()
            stack.append(Node(key, int(code[32:], 16), edges and first is None))
        for partial in partials:
            stack[partial["depth"]].merge(partial)
        first, last = path if first is None else first, path
    if edges and stack:
        if left:
            yield {"path": first, "partials": left}
        yield {"path": last, "partials": [node.partial(depth) for depth, node in enumerate(stack)]}
    while stack and not edges:
        node = stack.pop()
        yield _fold(node, stack[-1] if stack else None, len(stack))


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[dict]]]:
    """Each path with the conversations that end there; their ids are digested in order as they pass."""
    path, found, digest = None, {}, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["path"] != path:
                if digest:
                    yield path, [found | {"ends": digest.hexdigest()}]
                path, digest = row["path"], hashlib.sha256()
                found = dict.fromkeys(MEASURES, 0) | {"conv_id": row["conv_id"], "depth": len(path) // CODE}
            elif row["ids"]:
                digest.update(b",")
            digest.update(row["ids"].encode())
            found["n_convs"] += row["n_convs"]
    if digest:
        yield path, [found | {"ends": digest.hexdigest()}]


def _table(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == SPLIT:
            yield pa.RecordBatch.from_pylist(held, schema=_NODE)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema=_NODE)


def _peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _table(peel(_ended(batches), edges=True))


def _peel_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _table(peel(((r["path"], r["partials"]) for b in batches for r in b.to_pylist()), edges=False))


def paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``: the codes of each conversation's turns in order.  Texts are not shuffled."""
    said = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    code = F.concat(F.md5(said), F.lower(F.lpad(F.hex(word_count()), 8, "0")))
    real = F.col("role").isNotNull() | F.col("text").isNotNull()
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", real.alias("real"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    coded = filled.select("conv_id", F.when(F.col("real"), F.struct("turn", "role", code.alias("code"))).alias("said"))
    listed = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return listed.select("conv_id", F.array_join("said.code", "").alias("path"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns count in order of ``turn`` (null first), then role; a null role or text is an
    empty one.  A row with neither is no turn: it only names its conversation, which may
    have no turns at all.  Rows without a ``conv_id`` are left out, repeated rows are
    repeated turns, and an empty table gives an empty result.

    ``conv_id`` is the smallest of the node's ``n_convs`` conversations and, with ``depth``,
    names the node; ``parent_conv_id`` names its parent, one turn shorter.  ``n_leaves`` and
    ``saved_tokens`` sum over the subtree: childless nodes, and words of a node's last turn
    times the conversations that need not repeat it.  ``ends_sha256`` digests the ids, in
    order, of the conversations that end at the node.
    """
    listed = paths(turns)
    ended = listed.groupBy("path", F.floor(F.col("conv_id") / SPLIT).alias("chunk")).agg(
        F.count("*").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    dealt = saved(ended).repartitionByRange("path").sortWithinPartitions("path", "chunk")
    peeled = saved(dealt.mapInArrow(_peel_range, NODE))
    edges = peeled.where("path is not null").repartition(1).sortWithinPartitions("path")
    nodes = saved(peeled.where("path is null").unionByName(edges.mapInArrow(_peel_edges, NODE)))
    groups = F.explode(F.sequence(F.lit(0).cast(LongType()), F.expr(f"n_children div {SPLIT}")))
    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), groups.alias("part")
    )
    ends = F.coalesce("ends", F.lit(hashlib.sha256().hexdigest()))
    return nodes.join(parents, ["parent", "part"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends.alias("ends_sha256")
    )
