"""Token counts, prefix trees and repairs against plain versions, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from pathlib import Path

import numpy as np
import pytest

from geopulse.llm import prefix_tree, tokens, turn_repair

TURNS = "conv_id long, turn long, role string, text string, key string, keys int"
EMPTY = hashlib.sha256().hexdigest()


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _vocabulary() -> Path:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder) / "byte_bpe_50k.json"


def test_token_counts_equal_the_tokenizers_library(spark):
    path, rng = _vocabulary(), random.Random(4)
    parts = ["'s", "s", "t", "re", "ll", " ", "  ", "\n", "\t", "12", "é", "!", "<|endoftext|>", "<|endof", "text|>", "word", "　", "日本", "😀", "\0"]
    texts = [None, "", " ", "a" * 30_000, " " * 5_000, "ab" * 9_000, "word, " * 20_000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(3_000)]
    rows = [(i, t, "x", 1) for i, t in enumerate([*texts, "ab", "ab"])] + [(7, "ab", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, valid string, n_bytes int")

    library = pytest.importorskip("tokenizers").Tokenizer.from_file(str(path))
    known = [len(e.ids) for e in library.encode_batch([t or "" for _, t, *_ in rows], add_special_tokens=False)]
    expected = sorted((i, len((t or "").encode()), n, n > 1024) for (i, t, *_), n in zip(rows, known, strict=True))
    assert sorted(map(tuple, tokens.count_tokens(docs, str(path)).collect())) == expected
    assert tokens.count_tokens(docs.limit(0), str(path)).count() == 0


def test_merges_of_overlapping_pairs():
    # Made-up vocabulary: 0 and 0 make 1, 1 and 1 make 2, 0 and 3 make 4.
    pairs = np.array([0 << 32 | 0, 0 << 32 | 3, 1 << 32 | 1])
    small = tokens.Vocabulary(np.arange(4), pairs, np.array([0, 2, 1], np.int32), np.array([1, 2, 4], np.int32), np.zeros(1), "")
    sequences = [[0] * 5, [0, 0, 3], [0, 3], [3], [0] * 8]
    symbols = np.concatenate(sequences).astype(np.int32)
    left = tokens.merge_lengths(symbols, np.array([len(s) for s in sequences]), small)
    assert left.tolist() == [2, 2, 1, 1, 2]


def _conversations(rng: random.Random, count: int) -> dict[int, list[tuple[str, str]]]:
    said = [("system", "Be kind."), ("user", "hi"), ("user", "hi there"), ("assistant", "one two  three"), ("assistant", ""), ("user", " \t")]
    found = {c: [rng.choice(said) for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 9]))] for c in range(-5, count)}
    found[count] = [said[i % 3] for i in range(700)]
    found[count + 1] = found[count][:400] + [said[4]]
    found[count + 2] = found[count]
    return found


def _plain_tree(conversations: dict) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    parents = {p[:-1] for p in members if p}
    children = {p: 0 for p in members}
    leaves, saved = dict(children), dict(children)
    for p, inside in members.items():
        if p:
            children[p[:-1]] += 1
        worth = (len(inside) - 1) * len(p[-1][1].split()) if p else 0
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in parents
            saved[p[:d]] += worth
    return {
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
         _sha(",".join(str(c) for c in m if len(conversations[c]) == len(p))))
        for p, m in members.items()
    }


@pytest.mark.parametrize("batch_turns", [10, 500_000])
def test_prefix_tree_equals_plain_version(spark, monkeypatch, batch_turns):
    monkeypatch.setattr(prefix_tree, "BATCH_TURNS", batch_turns)
    conversations = _conversations(random.Random(8), 300)
    rows = [(c, i or None, r, t or None, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_tree.prefix_tree(table, ids).collect()]
    expected = _plain_tree(conversations)
    assert len(got) == len(expected) and set(got) == expected


def test_prefix_tree_of_nothing_and_of_nulls(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_tree.prefix_tree(none).count() == 0
    assert [r["n_convs"] for r in prefix_tree.prefix_tree(none, spark.createDataFrame([(3,)], "conv_id long")).collect()] == [1]
    rows = [(None, None, None, None, None, None), (4, 1, "", "", "", 0), (4, 1, "", "", "", 0)]
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, TURNS)).orderBy("depth").collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["n_leaves"]) for r in found] == [(None, 0, 2, 1), (None, 1, 2, 1), (4, 2, 1, 1)]


def test_trie_finds_where_paths_leave_it():
    rng, trie, paths = random.Random(2), prefix_tree.Trie(), []
    for conv in range(400):
        turns = [rng.choice("ab") for _ in range(rng.randint(0, 40))]
        base = rng.choice(paths) if paths and conv % 2 else []
        turns = base[: rng.randint(0, len(base))] + turns
        paths.append(turns)
        keys = ["".join(turns[:d]).encode() for d in range(len(turns) + 1)]
        trie.insert(conv, keys, [0] * (len(keys) + 1))
    expected = {}
    for turns in paths:
        for d in range(len(turns) + 1):
            key = "".join(turns[:d]).encode()
            expected[key] = expected.get(key, 0) + 1
    assert {row[0]: row[4] for row in trie.expand()} == expected


def _cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Try every sequence of edits with up to three insertions at a place."""
    seen, faults = set(), []
    for row in rows:
        said = row[1].rstrip(" \t\n\v\f\r")
        faults.append("delete" if not said or row in seen else "cut" if said[-1] not in ".!?" else "")
        seen.add(row)
    best = None
    inserts = [list(i) for n in range(3) for i in itertools.product(("user", "assistant"), repeat=n)]
    options = []
    for row, fault in zip(rows, faults, strict=True):
        cut = fault == "cut"
        here = [(3, "D", [])]
        if fault != "delete":
            here += [(cut, "K", [row]), (2 + cut, "R", [("user", row[1])]), (2 + cut, "R", [("assistant", row[1])])]
        options.append(here)
    for places in itertools.product(inserts, repeat=len(rows) + 1):
        start = 2 * sum(map(len, places))
        if best and start > best[0]:
            continue
        for chosen in itertools.product(*options):
            cost, audit, out = start, "I" * len(places[0]), [(r, "") for r in places[0]]
            for (c, letter, kept), after in zip(chosen, places[1:], strict=True):
                cost, audit = cost + c, audit + letter + "I" * len(after)
                out += kept + [(r, "") for r in after]
            roles = "".join(r[:1] for r, _ in out)
            pairs = roles[1:] if roles[:1] == "s" else roles
            sound = all(r for r, _ in out) and pairs == "ua" * (len(pairs) // 2) and (bool(pairs) or not roles)
            if sound and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, out
    return best


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    said = [("system", "Be kind."), ("user", "Why?"), ("user", "cut off"), ("assistant", "So."), ("assistant", "because"), ("user", " "), (" ", "Who?"), ("", "Hm."), ("tool", "4.")]
    made = {c: [rng.choice(said) for _ in range(rng.randint(1, 3 if c % 4 else 4))] for c in range(120)}
    rows = [(c, i * 2, r, t, "x", 1) for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in [*made, 500, 500]], "conv_id long")
    got = {r["conv_id"]: r for r in turn_repair.report_repairs(spark.createDataFrame(rows, TURNS), ids).collect()}
    for c, turns in made.items():
        cost, audit, out = _cheapest(turns)
        assert (got[c]["cost"], got[c]["audit"], got[c]["repaired_sha256"]) == (cost, audit, _sha("\n".join(f"{r}:{t}" for r, t in out))), turns
        assert got[c]["gaps"] == len(turns) - 1
    assert tuple(got[500]) == (500, 0, 0, 0, 0, 0, 0, "", EMPTY)


def test_long_and_odd_conversations_are_repaired(spark):
    rows = [(1, i, None, f"{i}.", "x", 1) for i in range(3_000)]
    rows += [(2, i, ("assistant", "user")[i % 2], f"{i}.", "x", 1) for i in range(3_001)]
    rows += [(None, None, "user", "Once.", "x", 1)] * 2 + [(None, 5, "assistant", "x" * 100_000, "x", 1), (None, 8, "user", None, "x", 1)]
    got = {r["conv_id"]: r for r in turn_repair.report_repairs(spark.createDataFrame(rows, TURNS)).collect()}
    assert (got[1]["cost"], got[1]["audit"], got[1]["illegal"]) == (6_000, "R" * 3_000, 2_999)
    assert (got[2]["cost"], got[2]["audit"], got[2]["illegal"]) == (2, "I" + "K" * 3_001, 0)
    odd = got[None]
    assert (odd["gaps"], odd["blank"], odd["duplicate"], odd["truncated"], odd["illegal"]) == (2, 1, 1, 1, 1)
    assert (odd["cost"], odd["audit"]) == (7, "KDKD")
    assert turn_repair.report_repairs(spark.createDataFrame([], TURNS)).count() == 0
