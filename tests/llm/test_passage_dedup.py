import random
import re

from wasteflow.llm.passage_dedup import remove_repeated_passages


def expected(docs, window):
    """All windows of all documents, compared directly."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in docs]
    first = {}
    for (i, _), ws in zip(docs, words):
        for k in range(len(ws) - window + 1):
            w = tuple(ws[k:k + window])
            first[w] = min(first.get(w, i), i)
    out = []
    for (i, _), ws in zip(docs, words):
        gone = set()
        for k in range(len(ws) - window + 1):
            if first[tuple(ws[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, " ".join(w for k, w in enumerate(ws) if k not in gone), len(ws), len(gone)))
    return sorted(out)


def test_equals_direct_comparison_of_all_windows(table):
    rng = random.Random(3)
    pool = [" ".join(rng.choice("ab cé dd eee").strip() or "x" for _ in range(rng.randint(8, 40))) for _ in range(12)]
    docs = [(i * 7 % 101, "\n".join(rng.choices(pool, k=rng.randint(1, 4))) + " " * rng.randint(0, 2)) for i in range(60)]
    docs += [(500, None), (501, ""), (502, " \t\n"), (503, "one"), (504, "a " * 3000), (505, "a " * 40), (506, pool[0]), (506, pool[0])]
    got = remove_repeated_passages(table([(*d, "x") for d in docs], "doc_id long, text string, part string"), 13)
    assert sorted(tuple(r) for r in got.collect()) == expected(docs, 13)


def test_documents_without_an_id_come_last(table):
    text = " ".join(f"w{i}" for i in range(20))
    rows = remove_repeated_passages(table([(None, text), (None, text), (4, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 20), (0, 20), (4, 0)]


def test_empty_table(table):
    assert remove_repeated_passages(table([], "doc_id long, text string")).collect() == []
