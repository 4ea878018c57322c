"""The conversation trie against one built from every prefix; the turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

from remitlake.llm import prefix_trie

COLUMNS = "conv_id long, turn int, role string, text string, path string, ends int"


def expected(rows):
    """Every node from the lists of its members."""
    talks = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks[conv] += [(turn is not None, turn or 0, role or "", text or "")] if role is not None or text is not None else []
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, talk in talks.items():
        said = tuple((role, text) for *_, role, text in sorted(talk))
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
        ends[said].append(conv)
    for said in members:
        if said:
            children[said[:-1]].add(said)
    leaves, saved = defaultdict(int), defaultdict(int)
    for said, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", said[-1][1])) if said else 0
        for depth in range(len(said) + 1):
            leaves[said[:depth]] += not children[said]
            saved[said[:depth]] += (len(convs) - 1) * words
    return sorted(
        (min(m), len(s), min(members[s[:-1]]) if s else -1, len(m), len(children[s]), leaves[s], saved[s],
         hashlib.sha256(",".join(map(str, sorted(ends[s]))).encode()).hexdigest())
        for s, m in members.items()
    )


def found(spark, rows):
    made = prefix_trie.prefix_trie(spark.createDataFrame(rows, COLUMNS).repartition(5))
    return sorted(tuple(-1 if v is None else v for v in r) for r in made.collect())


def test_trie_equals_all_prefixes(spark):
    rng = random.Random(2)
    rows = []
    for conv in range(400):
        text = "hello there" if conv % 3 else "good day to you"  # an opening that most conversations share
        rows.append((conv, None, "user", text, "x", 1))
        rows += [(conv, t, rng.choice(["user", "assistant", None]), rng.choice(["yes", "no no", "", None]), "x", 1) for t in range(rng.randint(0, 6))]
    rows += [(1000 + c, t, "user", f"word {t}", "x", 1) for c in range(3) for t in range(120 + c)]  # long, nested in each other
    rows += [(2000, None, None, None, "x", 1), (-7, 0, "user", "", "x", 1), (None, 0, "user", "lost", "x", 1)]
    rows += rows[:3]  # repeated rows
    assert found(spark, rows) == expected(rows)


def test_many_copies_of_one_conversation(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SPLIT", 16)  # on this side only: more rows per copy, more groups of children
    rows = [(c, t, "user", text, "x", 1) for c in range(300) for t, text in enumerate(["a b c", "d", f"e{c % 100}"])]
    assert found(spark, rows) == expected(rows)


def test_no_conversations(spark):
    assert found(spark, []) == []
