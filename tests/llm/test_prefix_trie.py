"""The conversations in these tests are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from wasteflow.llm import prefix_trie
from wasteflow.llm.prefix_trie import common_beginnings, with_turns

TURNS = "conv_id long, turns array<struct<role string, text string>>"


def expected(conversations):
    """Every beginning of every conversation, spelled out."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ids = ",".join(map(str, ends[node]))
        out.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children), len(leaves), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("batch", [20, 100_000])
def test_equals_spelling_out_every_beginning(table, monkeypatch, batch):
    monkeypatch.setattr(prefix_trie, "BATCH_TURNS", batch)
    rng = random.Random(batch)
    texts = [("user", "a"), ("user", ""), ("", "é"), ("userb", ""), ("user", "b"), ("assistant", "long text")]
    rows = [(i - 20, [rng.choice(texts[:rng.choice([1, 2, 6])]) for _ in range(rng.randint(0, 7))]) for i in range(150)]
    rows += [(200 + i, [texts[0]] * 3) for i in range(70)] + [(300, [texts[0]] * 40), (301, [texts[0]] * 33 + [texts[1]])]
    got = sorted(map(tuple, common_beginnings(table(rows, TURNS)).collect()), key=str)
    assert got == expected(rows)


def test_nodes_are_found_from_any_conversation():
    rng, trie, seen = random.Random(1), prefix_trie.Trie(), set()
    for i in range(2000):
        turns = [rng.choice([b"a", b"a", b"a", b"b"]) for _ in range(rng.randint(0, 40))]
        path = prefix_trie._path(turns)
        node, depth = trie.exit_node(path)
        assert depth == max(d for d in range(len(path)) if path[d] in seen or d == 0)
        assert node.top < depth <= node.bottom and node.path[depth] == path[depth]
        trie.insert(path, [1] * len(path), (i, 0, 0))
        seen.update(path)
    assert {row[0] for row in trie.rows()} == seen


def test_turns_in_order(table):
    rows = [(1, 2, "user", "c", 0), (1, None, None, "a", 0), (1, 0, "user", None, 0), (1, 2, "user", "b", 0), (None, 1, "user", "x", 0), (2, 5, "user", "y", 0)]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in with_turns(table(rows, "conv_id long, turn long, role string, text string, known int")).collect()}
    assert got == {1: [("", "a"), ("user", ""), ("user", "b"), ("user", "c")], 2: [("user", "y")]}


def test_empty_table(table):
    assert common_beginnings(table([], TURNS)).collect() == []
    assert [tuple(r) for r in common_beginnings(table([(7, [])], TURNS)).collect()] == [(7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())]
