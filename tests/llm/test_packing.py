"""Packing against the tokens of every document, and the choice of pieces against all choices."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from remitlake.llm import bpe, packing


def test_fill_is_the_closest_of_all_choices():
    rng = random.Random(5)
    for _ in range(200):
        pieces = [rng.randint(1, 40) for _ in range(rng.randint(0, 9))]
        room = rng.randint(0, 90)
        counts = Counter(pieces)
        used = packing.closest_fill(sorted(counts), counts, room)
        sums = {sum(c) for n in range(len(pieces) + 1) for c in combinations(pieces, n)}
        assert sum(used.elements()) == max(s for s in sums if s <= room)
        assert all(used[length] <= counts[length] for length in used)


def test_sequences_are_full_and_hold_every_token_once():
    rng = random.Random(6)
    documents = [(i, np.arange(n, dtype="<u4")) for i, n in enumerate(rng.choices([1, 7, 60, 63, 64, 65, 500], k=9000))]
    found = defaultdict(list)
    sequences = list(packing.pack_pieces(iter(documents), 64))
    for pieces in sequences:
        for piece in pieces:
            found[piece.doc].append((piece.start, piece.ids.tolist()))
    for doc, ids in documents:
        assert [t for _, part in sorted(found[doc]) for t in part] == ids.tolist()
    lengths = Counter(sum(len(p.ids) for p in pieces) for pieces in sequences)
    short = [n for n, count in lengths.items() for _ in range(count) if n != 64]
    assert len(short) < 7 and all(n & (n - 1) == 0 for n in short)


def test_packed_documents_decode_to_their_tokens(corpus):
    tokenizer = bpe.load(bpe.tokenizer_path())
    rows = packing.pack(corpus, capacity=256).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["length"] * 4 == len(r["ids"]) > 0
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        by_doc[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
    for parts in by_sequence.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 256 or ends[-1] & (ends[-1] - 1) == 0 and ends[-1] < 256
    copies = Counter(r["doc_id"] for r in corpus.collect())
    for r in corpus.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [packing.END]
        parts = sorted(by_doc[r["doc_id"]])
        assert {n for _, _, n in parts} == {len(ids)}
        if copies[r["doc_id"]] == 1:
            assert [t for _, part, _ in parts for t in part] == ids
        assert sum(len(part) for _, part, _ in parts) == len(ids) * copies[r["doc_id"]]


def test_nothing_to_pack(nothing):
    assert packing.pack(nothing).count() == 0
