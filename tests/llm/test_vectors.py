import math

import numpy as np
import pytest

from wasteflow.llm import embedding_dedup, graph_search
from wasteflow.llm.embedding_dedup import link_vectors
from wasteflow.llm.graph_search import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, node string"
ODD = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [math.inf], [1.0] * 15 + [math.nan]]


def sample(n, seed=0):
    """Vectors in small groups around common centres, with copies."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((n // 4, 16))
    vectors = centres[rng.integers(0, len(centres), n)] + rng.standard_normal((n, 16)) * rng.choice([0, 0.1, 0.5], (n, 1))
    return vectors.astype(np.float32)


def cosines(vectors):
    v = vectors.astype(float)
    v /= np.linalg.norm(v, axis=1)[:, None]
    return v @ v.T


@pytest.mark.parametrize("shard", [200, 10_000])
def test_search_finds_the_nearest(table, monkeypatch, shard):
    monkeypatch.setattr(graph_search, "SHARD_ROWS", shard)
    vectors = sample(1500)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)] + [(2000 + i, v, 1, None) for i, v in enumerate(ODD)]
    rows += [(3000, [1.0, 2.0], 1, None), (3050, [2.0, 1.0], 1, None), (3100, [1.0], 1, None)]
    frame = table(rows, SCHEMA)
    got = {}
    for r in nearest(frame, frame.filter("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == {*range(0, 1500, 50), 3000, 3050}
    assert got[3000] == {1: (3050, pytest.approx(0.8))}
    sims, hits = cosines(vectors), 0
    for q in range(0, 1500, 50):
        order = sorted((i for i in range(1500) if i != q), key=lambda i: (-round(sims[q, i], 12), i))[:5]
        assert sorted(got[q]) == [1, 2, 3, 4, 5]
        hits += len({i for i, _ in got[q].values()} & set(order))
        assert all(abs(s - sims[q, i]) < 1e-9 for i, s in got[q].values())
    assert hits >= 0.97 * 5 * 30


def test_ties_go_to_the_smallest_ids(table):
    way = np.random.default_rng(2).standard_normal(16)
    rows = [(i, (way * i).tolist(), 1, "x") for i in range(1, 41)] + [(100, way.tolist(), 1, "x")]
    rows += [(200 + i, v.tolist(), 1, "x") for i, v in enumerate(sample(400, 3))]
    frame = table(rows, SCHEMA)
    got = nearest(frame, frame.filter("vec_id = 100")).collect()
    assert sorted((r["rank"], r.vec_id) for r in got) == [(i, i) for i in range(1, 6)]


@pytest.mark.parametrize("block", [20, 2000])
def test_links_equal_comparison_of_all_pairs(table, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    monkeypatch.setattr(embedding_dedup, "MISSED", 1e-6)
    vectors = np.concatenate([sample(500), sample(4, 5)[:1].repeat(60, 0)])
    vectors[520:] += np.random.default_rng(1).standard_normal((40, 16)).astype(np.float32) * 0.01
    labels = [None if i % 40 == 7 else i % 3 for i in range(len(vectors))]
    near = (cosines(vectors) >= 0.93) & (np.array([-1 if x is None else x for x in labels])[:, None] == np.array([-2 if x is None else x for x in labels]))
    np.fill_diagonal(near, False)
    least = np.arange(len(vectors))
    for _ in range(30):
        least = np.minimum(least, np.where(near, least, len(least)).min(axis=1))
    want = [(i, int(near[i].sum()), int(least[i]), bool(least[i] == i)) for i in range(len(vectors))]
    want += [(2000 + i, 0, 2000 + i, True) for i in range(len(ODD))]
    rows = [(i, v.tolist(), c, "x") for i, (v, c) in enumerate(zip(vectors, labels))] + [(2000 + i, v, 1, None) for i, v in enumerate(ODD)]
    assert sorted(tuple(r) for r in link_vectors(table(rows, SCHEMA)).collect()) == want


def test_empty_tables(table):
    frame = table([], SCHEMA)
    assert nearest(frame, frame).collect() == link_vectors(frame).collect() == []
