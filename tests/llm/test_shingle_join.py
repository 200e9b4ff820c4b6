import random
import re

import numpy as np
import pytest

from wasteflow.llm import shingle_join
from wasteflow.llm.shingle_join import link_alike


def expected(docs):
    """All pairs of documents, compared directly."""
    sets = []
    for i, t in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                root = [root[b] if r == root[a] else r for r in root]
    least = {}
    for (i, _), r in zip(docs, root):
        least[r] = min(least.get(r, i), i)
    return sorted((i, len(s), least[r]) for (i, _), s, r in zip(docs, sets, root))


@pytest.mark.parametrize("frequent", [1, 3, 16])
def test_equals_comparison_of_all_pairs(table, monkeypatch, frequent):
    monkeypatch.setattr(shingle_join, "FREQUENT_PARTS", frequent)
    rng = random.Random(frequent)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    docs, i = [], 0
    line = " ".join(word() for _ in range(20))
    for n in (6, 12, 30, 90, 300):
        for _ in range(3):
            base = [word() for _ in range(n)]
            for _ in range(rng.choice([1, 3, 14])):
                words = list(base)
                for _ in range(rng.randint(0, 1 + n // 40)):
                    words[rng.randrange(n)] = word()
                docs.append((i := i + 1, " ".join(words).title() + (" " + line if rng.random() < 0.2 else "")))
    docs += [(900, None), (901, " "), (902, ""), (903, "a"), (904, "A"), (905, "a b"), (906, "b a"), (907, "a b c d e"), (908, "a b c d e f"),
             (909, line), (910, line), (910, line)]
    got = link_alike(table([(*d, 0) for d in docs], "doc_id long, text string, node int"))
    assert sorted(tuple(r) for r in got.collect()) == expected(docs)


def test_large_groups_on_the_edge_of_being_alike(table, monkeypatch):
    monkeypatch.setattr(shingle_join, "FREQUENT_PARTS", 2)
    rng = random.Random(11)
    word = lambda n=10**6: f"w{rng.randrange(n)}"
    base, line, docs = [word() for _ in range(150)], [word() for _ in range(60)], []
    for i in range(500):  # copies with few and with many changes, to words that others may change to as well
        words = base[:rng.choice([150, 150, 140, 115])]
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words)) // 5 * 5 % len(words)] = word(3)
        docs.append((i, " ".join(words)))
    for i in range(1000):  # unlike documents with a long line in common
        docs.append((1000 + i, " ".join([*(word(40) for _ in range(rng.choice([3, 12, 18, 40]))), *line])))
    got = link_alike(table(docs, "doc_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == expected(docs)


def test_pairs_with_many_common_marks_are_made_once(table):
    rng = random.Random(5)
    marks = [(node, mark) for mark in range(60) for node in range(12) if rng.random() < 0.8]
    marks += [(node, 1000 + mark) for mark in range(40) for node in (1, 2, 3)]
    torn = shingle_join._torn(table(marks, "node long, mark long"), None)
    assert torn.filter("mark >= 1000").count() == 3
    sets = table([(node, 10, list(range(10))) for node in range(12)], "node long, n long, shingles array<long>")
    pairs = [tuple(r) for r in shingle_join._pairs(torn, sets, 75).collect()]
    assert set(pairs) == {(a, b) for b in range(12) for a in range(b)}
    assert len(pairs) < 2 * len(set(pairs))


def test_signatures_survive_any_loss():
    rng = np.random.default_rng(0)
    for _ in range(200):
        n = int(rng.integers(30, 400))
        common = np.sort(rng.integers(1, 1 << 63, n, np.uint64))
        a, b = (np.sort(np.concatenate([common, rng.integers(1, 1 << 63, int(n * s), np.uint64)])) for s in rng.uniform(0, 0.14, 2))
        assert 100 * n >= 75 * (len(a) + len(b) - n)
        marks = [signatures_of(x) for x in (a, b)]
        assert np.intersect1d(*marks).size


def signatures_of(keys):
    often = keys % np.uint64(5) > 0
    n = len(keys)
    return shingle_join.signatures(keys[~often], keys[often], n, n - -(-n * 75 // 100) + 1)


def test_empty_table(table):
    assert link_alike(table([], "doc_id long, text string")).collect() == []
