import math
import random
import re
from collections import Counter

import pytest

from wasteflow.llm import lexical_search
from wasteflow.llm.lexical_search import rank_documents

DOCS = "doc_id long, text string, score int, item_id string"
ITEMS = "item_id long, text string, doc_id long"


def terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, items, k):
    """Every document scored for every item, term by term."""
    counts = [(i, Counter(terms(t))) for i, t, *_ in docs if terms(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, *_ in items}:
        wanted = {t for i, text, *_ in items if i == item for t in terms(text)}
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, r + 1, s[3], -s[0]) for r, s in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("k, query_bytes, batch", [(10, 4_000_000, 10_000), (3, 400, 16)])
def test_equals_scoring_every_document(spark, table, monkeypatch, k, query_bytes, batch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(lexical_search, "STRETCH_BYTES", 50)
    rng = random.Random(3)
    words = [w + s for w in ("straße", "AB", "Tor", "x1", "Été", "ſ", "key") for s in ("", "a", "b", "7")]
    text = lambda n: "".join(rng.choice(words[:rng.randint(1, len(words))]) + rng.choice([" ", ", ", "_", "\n", "-"]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 40)), 1, "x") for i in range(300)]
    docs += [(1000 + i, docs[7][1], 1, None) for i in range(20)]  # ties
    docs += [(2000, None, 1, "x"), (2001, " .,", 1, "x"), (2002, text(5000), 1, "x"), (None, docs[7][1], 1, "x"), (5, docs[5][1], 1, "x")]
    items = [(i, text(rng.randint(1, 12)), i) for i in range(12)]
    items += [items[0], (1, "tor keyb", 0), (20, None, 0), (21, "unheard of", 0), (None, "tor7 x1a", 0)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = rank_documents(table(docs, DOCS), table(items, ITEMS), k).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, got), key=str) == expected(docs, items, k)


def test_empty_tables(table):
    docs, items = table([(1, "a b", 1, "x")], DOCS), table([(1, "a", 1)], ITEMS)
    assert rank_documents(table([], DOCS), items).collect() == []
    assert rank_documents(docs, table([], ITEMS)).collect() == []
