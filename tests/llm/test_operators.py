"""Every text operator against a plain computation of what it promises, odd rows included."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from remitlake.llm import bpe, language, mixing, passages, personal_data, quality, sharding, simhash, winnowing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def test_winnowing_guarantees_shared_hashes_and_rightmost_ties():
    one, two = "x" * 90 + "the passage that both of these texts have in common, over sixty-four long" + "y" * 50, None
    two = "q" * 33 + one[90:163] + "z" * 70
    assert set(winnowing.winnow(one)[0]) & set(winnowing.winnow(two)[0])
    assert winnowing.winnow("a" * 100)[1].tolist() == list(range(winnowing.WINDOW - 1, 77))


def test_edits_take_the_next_document(corpus):
    got = {r["doc_id"]: r for r in winnowing.fingerprint_edits(corpus).collect()}
    rows = sorted({(r["doc_id"], r["text"] or "") for r in corpus.collect()})
    for (i, text), (_, after) in zip(rows[2:], [*rows[3:], rows[0]]):
        tail = len(text) // 4
        edited = text[: len(text) - tail] + after[:tail]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_near_duplicates_equal_all_pairs(corpus):
    rows = simhash.near_duplicates(corpus).collect()
    prints = {r["doc_id"]: r["fingerprint"] & (2**64 - 1) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    assert len(rows) == corpus.count()


def test_long_posting_lists_find_every_link():
    rng = np.random.default_rng(3)
    members = np.unique(rng.integers(0, 1 << 16, 400))
    found = {a: b for a, b in simhash.list_links(members, 2, (0, 1))}
    left, right = simhash._pairs(members.astype(np.uint64), 2, (0, 1))
    expected = {(i, j) for i in range(len(members)) for j in range(i + 1, len(members)) if int(members[i] ^ members[j]).bit_count() <= 2}
    assert {tuple(sorted(p)) for p in zip(left.tolist(), right.tolist())} == expected and found


def test_mix_meets_targets(corpus):
    rows = mixing.copies(corpus).collect()
    assert len(rows) == corpus.count() and all(0 <= r["copies"] <= 3 for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
    total = sum(r["size"] for r in rows)
    targets = {s: rs[0]["target"] for s, rs in by_source.items()}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        assert target <= 3 * by_source[source][0]["source_size"] + 1e-6


@pytest.mark.parametrize("text", ["ab" * 9000, "the" * 5000 + "'s" + "é" * 7000, "漢字" * 3000 + "<|endoftext|>" + "x1!" * 3000])
def test_long_unsplit_text_encodes_as_a_whole(text):
    tokenizer = bpe.load(bpe.tokenizer_path())
    assert bpe.encode_unsplit(tokenizer, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoding_equals_the_library(corpus):
    tokenizer = bpe.load(bpe.tokenizer_path())
    texts = {r["doc_id"]: r["text"] or "" for r in corpus.collect()}
    for r in bpe.digests(corpus).collect():
        ids = tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["decoded_sha256"] == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_repeated_passages_equal_plain_search(corpus):
    texts = {r["doc_id"]: words(r["text"]) for r in corpus.collect()}
    first = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][at : at + 13]), i)
    for r in passages.remove_repeats(corpus).collect():
        own = texts[r["doc_id"]]
        gone = {at + k for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < r["doc_id"] for k in range(13)}
        assert (r["n_removed"], r["kept"]) == (len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))


def test_automaton_finds_every_run_of_its_passages():
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}".encode() for i in range(700)]  # more words than first letters
    passage = [vocabulary[i] for i in rng.permutation(700)]
    automaton = passages.PassageAutomaton()
    automaton.add(b" ".join(passage).decode(), 5)
    text = [b"new", *passage[600:613], b"new", *passage[:12], *passage[300:340], b"w1"]
    covered = [1 <= k < 14 or 27 <= k < 67 for k in range(len(text))]
    assert automaton.covered(text, 6).tolist() == covered
    assert not automaton.covered(text, 5).any() and not passages.PassageAutomaton().covered(text, 6).any()


def test_repeated_words_and_common_lines(spark, word):
    text = "a b c x a b c y y"
    runs = Counter(zip(text.split(), text.split()[1:], text.split()[2:]))
    assert quality.measure_text(text)["n_repeat_words"] == 6 and runs[("a", "b", "c")] == 2
    notice = " ".join(word() for _ in range(60))
    rows = [(i, notice + "\n" + " ".join(word() for _ in range(55 if i else 70)), "h") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert [r["doc_id"] for r in quality.clean(docs).collect()] == [0]
    assert notice not in quality.clean(docs).first()["text"]


def test_near_copies_do_not_make_their_lines_common(spark, word):
    base = [" ".join(word() for _ in range(10)) for _ in range(21)]
    rows = []
    for i in range(300):
        own = " ".join(word() for _ in range(10))
        rows.append((i, "\n".join([*base[: i % 21], own, *base[i % 21 + 1 :]]), "copies"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert quality.judge(docs).where("kept and n_common_words = 0").count() == 300


def test_common_lines_do_not_depend_on_the_number_of_documents(spark, word):
    notice, greeting = (" ".join(word() for _ in range(9)) for _ in range(2))
    rows = []
    for size in (50, 500):
        for i in range(size):
            shared = [notice] * (i % 2) + [greeting] * (i % 10 == 0)
            rows.append((i, "\n".join([*shared, " ".join(word() for _ in range(60))]), f"{size}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for r in quality.judge(docs).collect():
        assert r["n_common_words"] == 9 * (r["doc_id"] % 2)


def test_personal_data_is_confirmed_by_checksums():
    # Made-up contact data; the card and account numbers are published test values.
    text = "mail a.b@mail.example.org card 4111 1111 1111 1111 or 4111 1111 1111 1112, iban GB82 WEST 1234 5698 7654 32, 1.2.3.400"
    found = [(kind, text[a:b]) for kind, a, b, _ in personal_data.find(text)]
    assert found == [("email", "a.b@mail.example.org"), ("card", "4111 1111 1111 1111"), ("iban", "GB82 WEST 1234 5698 7654 32")]


@pytest.mark.parametrize("number", [
    "ES9121000418450200051332", "AT611904300234573201", "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947",
])
@pytest.mark.parametrize("after", [" BIC", " EUR", " 12", " 2024 01", " BE68 5390 0754 7034"])
def test_account_numbers_end_at_their_length(number, after):
    # The account numbers are published examples; the sentence is made up.
    text = f"pay to {number}{after}"
    found = [text[a:b] for kind, a, b, _ in personal_data.find(text) if kind == "iban"]
    assert found == [number, *[after.strip()] * (len(after) > 10)]


def test_viterbi_equals_all_labellings():
    rng = np.random.default_rng(5)
    for _ in range(30):
        scores = rng.normal(0, 6, (6, 3))
        def value(path):
            return scores[range(6), path].sum() - 5 * np.count_nonzero(np.diff(path))
        best = max(value(np.array(np.unravel_index(i, (3,) * 6))) for i in range(3**6))
        assert value(language.viterbi(scores, 5.0)) == pytest.approx(best)


def test_language_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.identify_documents(spark, sf01).where("held_out").join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()


def edits(one, two):
    row = list(range(len(two) + 1))
    for i, x in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(two, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_one_more_shard_only_takes_rows(corpus):
    rows = sharding.assign_shards(corpus, 4).collect()
    assert len(rows) == corpus.count()
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
