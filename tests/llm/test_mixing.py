import random
from collections import defaultdict

from wasteflow.llm.mixing import cheapest_flow, choose_documents, mixed, source_targets


def test_targets_share_all_words_and_stop_at_the_limit():
    sizes = {"a": 100, "b": 1000, None: 50, "c": 10_000}
    targets = source_targets(sizes, 11_150, (5, 2, 1), 3)
    assert targets["a"] == 300 and targets["b"] == 3000 and abs(sum(targets.values()) - 11_150) < 1e-6
    assert targets[None] == 150 and abs(targets["c"] - 7700) < 1e-6


def test_flow_leaves_shared_documents_to_the_source_that_needs_them():
    offers = {"ab": 100, "a": 100, "b": 10}
    taken = cheapest_flow(offers, {"ab": ["a", "b"], "a": ["a"], "b": ["b"]}, {"a": 100, "b": 110}, 3)
    assert taken == {"ab": 100, "a": 100, "b": 10}


def test_sources_come_near_their_targets(table):
    rng = random.Random(4)
    docs = [(i, "w " * int(2 ** rng.uniform(0, 9)), rng.choice(["a", "b", "b", "b", "c", None]), 1) for i in range(600)]
    docs += [(900, None, "a", 1), (901, " ", None, 1), (902, "x y", "b", 1), (902, "x y", "b", 1), (None, "x", "c", 1)]
    frame = table(docs, "doc_id long, text string, source string, size int")
    rows = choose_documents(frame).collect()
    assert sorted((r.doc_id or -1, r["size"]) for r in rows) == sorted((d[0] or -1, len((d[1] or "").split())) for d in docs)
    source = {d[0]: d[2] for d in docs}
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r["size"] == 0 == r.taken or r.taken % r["size"] == 0 and r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 2 for s in target)
    assert sorted(map(tuple, choose_documents(frame).collect()), key=str) == sorted(map(tuple, rows), key=str)
    mix = mixed(frame).collect()
    assert mixed(frame).columns == frame.columns
    assert sum(len((r.text or "").split()) for r in mix) == sum(r.taken for r in rows)


def test_empty_table(table):
    docs = table([], "doc_id long, text string, source string")
    assert choose_documents(docs).collect() == mixed(docs).collect() == []
