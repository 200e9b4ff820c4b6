"""Nearest neighbours by cosine over sharded proximity graphs.

Every shard of some thousand vectors gets a directed graph.  Vectors join it in
growing batches: a greedy search over the graph so far proposes neighbours,
and pruning keeps an edge only if no kept neighbour is nearer to its end by the
factor ``RELAX``, which leaves a few long edges beside the short ones.
Queries walk each shard's graph with a beam, are scored on the original vectors,
and keep their best over all shards.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.functions.workers import ensure_importable
from wasteflow.llm.tables import saved
from wasteflow.llm.vectors import matrix, unit, usable

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 256
RELAX = 1.2
TIE_DIGITS = 12
BATCH = 1_024
PRUNE_CELLS = 4_000_000  # distances held at once


def beam_search(points: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` best points that a greedy walk from ``starts`` finds for each query, best first; -1 where there are fewer."""
    n = len(queries)
    found = np.full((n, max(beam, len(starts))), -1)
    found[:, :len(starts)] = starts
    near = np.full(found.shape, -np.inf, np.float32)
    near[:, :len(starts)] = queries @ points[starts].T
    order = np.argsort(-near, axis=1)[:, :beam]
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    seen = found < 0
    rows = np.arange(n)
    while len(rows):
        rows = rows[~seen[rows].all(axis=1)]
        if not len(rows):
            break
        at = np.argmin(seen[rows], axis=1)
        seen[rows, at] = True
        next_ = graph[found[rows, at]]
        known = (next_ < 0) | (next_[:, :, None] == found[rows][:, None, :]).any(axis=2)
        score = np.einsum("qrd,qd->qr", points[next_], queries[rows])
        score[known] = -np.inf
        all_near = np.concatenate([near[rows], score], axis=1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :found.shape[1]]
        near[rows] = np.take_along_axis(all_near, best, 1)
        found[rows] = np.where(np.isneginf(near[rows]), -1, np.take_along_axis(np.concatenate([found[rows], next_], axis=1), best, 1))
        seen[rows] = np.take_along_axis(np.concatenate([seen[rows], known], axis=1), best, 1) | (found[rows] < 0)
    return found


def pruned(points: np.ndarray, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours of the points ``of`` from their ``candidates`` (-1 for none), near and in different directions."""
    step = max(1, PRUNE_CELLS // candidates.shape[1] ** 2)
    if len(of) > step:
        return np.concatenate([pruned(points, of[i:i + step], candidates[i:i + step]) for i in range(0, len(of), step)])
    candidates = np.where(candidates == of[:, None], -1, candidates)
    own = points[candidates]
    far = 2 - 2 * np.einsum("qcd,qd->qc", own, points[of])
    far[candidates < 0] = np.inf
    between = 2 - 2 * np.matmul(own, own.transpose(0, 2, 1))
    out = np.full((len(of), DEGREE), -1)
    rows = np.arange(len(of))
    for k in range(DEGREE):
        best = np.argmin(far, axis=1)
        open_ = np.isfinite(far[rows, best])
        if not open_.any():
            break
        out[open_, k] = candidates[rows, best][open_]
        far[RELAX ** 2 * between[rows, best] <= far] = np.inf
        far[rows, best] = np.inf
    return out


def build_graph(points: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """A graph over unit vectors (neighbours of each, -1 for none) and the points to start searches from."""
    n = len(points)
    graph = np.full((n, DEGREE), -1)
    order = np.random.default_rng(seed).permutation(n)
    starts = order[:32]
    done = min(n, BATCH // 2)
    first = order[:done]
    close = np.argsort(-(points[first] @ points[first].T), axis=1)[:, :2 * DEGREE]
    graph[first] = pruned(points, first, first[close])
    while done < n:
        batch = order[done:done + min(done, BATCH)]
        done += len(batch)
        graph[batch] = pruned(points, batch, beam_search(points, graph, starts, points[batch], BUILD_BEAM))
        # Edges lead back too; a point with too many of them is pruned again.
        source, target = np.repeat(batch, DEGREE), graph[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        into, start, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(start, count)
        low = 0
        for width in (DEGREE // 2, 4 * DEGREE, int(count.max(initial=0))):
            own = (count > low) & (count <= width)
            low = max(low, width)
            if own.any():
                held = np.repeat(own, count)
                fresh = np.full((own.sum(), width), -1)
                fresh[np.repeat(np.arange(own.sum()), count[own]), place[held]] = source[held]
                graph[into[own]] = pruned(points, into[own], np.concatenate([graph[into[own]], fresh], axis=1))
    return graph, starts


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``embeddings`` for each row of ``queries``: query_id, rank from 1, vec_id, score.

    Both have vec_id and embedding.  Nearness is the cosine in double precision; ties, up to rounding errors, go to the smaller vec_id, and a
    query's own vec_id is no candidate.  Vectors that are null, empty or zero or hold null or non-finite components take no part, and only
    vectors of equal length are compared.  Repeated queries are searched once.  Other columns are dropped.
    """
    spark = embeddings.sparkSession
    ensure_importable(spark)
    size = F.size("embedding").alias("dims")
    rows = usable(embeddings).select("*", size)
    asked = usable(queries).dropDuplicates(["vec_id"]).select("*", size)
    n_queries = asked.count()
    blocks = max(1, math.ceil(n_queries / BLOCK_QUERIES))
    shards = rows.groupBy("dims").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))

    def index(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        vectors = matrix(group["embedding"])
        graph, starts = build_graph(np.ascontiguousarray(_directions(vectors)[0], np.float32))
        return pd.DataFrame({"dims": [vectors.shape[1]], "shard": [group["shard"].iloc[0]], "ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
                             "vectors": [vectors.tobytes()], "graph": [graph.astype(np.int32).tobytes()], "starts": [starts.astype(np.int32).tobytes()]})

    def search(indexes: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if indexes.empty or block.empty:
            return pd.DataFrame({c: [] for c in columns})
        own = indexes.iloc[0]
        ids = np.frombuffer(own["ids"], np.int64)
        points, members = _directions(np.frombuffer(own["vectors"]).reshape(len(ids), -1))
        short = np.ascontiguousarray(points, np.float32)
        graph = np.frombuffer(own["graph"], np.int32).reshape(len(points), -1)
        wanted, asks, out = unit(matrix(block["embedding"])), block["vec_id"].to_numpy(), []
        order = np.lexsort((ids, members))
        first = np.searchsorted(members[order], np.arange(len(points) + 1))
        for low in range(0, len(asks), BATCH):
            part = wanted[low:low + BATCH]
            found = beam_search(short, graph, np.frombuffer(own["starts"], np.int32), part.astype(np.float32), SEARCH_BEAM)
            score = np.where(found < 0, -np.inf, np.einsum("qcd,qd->qc", points[found], part))
            last = -np.partition(-score, k, axis=1)[:, k] if score.shape[1] > k else np.full(len(score), -np.inf)
            for q, vector, s, least in zip(asks[low:low + BATCH].tolist(), found, score, last):
                ties = np.round(s, TIE_DIGITS) >= np.round(least, TIE_DIGITS)
                for v, value in zip(vector[ties].tolist(), s[ties].tolist()):
                    if v >= 0:  # of vectors that point the same way, those with the smallest ids are enough
                        out += [(q, i, value) for i in ids[order[first[v]:min(first[v + 1], first[v] + k + 1)]].tolist() if i != q]
        return pd.DataFrame(out, columns=columns)

    placed = rows.join(F.broadcast(shards), "dims").withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards"))  # one row for each vector length
    indexes = saved(placed.groupBy("dims", "shard").applyInPandas(
        index, "dims int, shard long, ids binary, vectors binary, graph binary, starts binary"))
    spread = indexes.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = (asked.join(F.broadcast(shards), "dims").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))))
    keys = ["dims", "shard", "block"]
    found = spread.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", TIE_DIGITS)), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different directions, as unit vectors, and which of them each row has.  Copies would fill a graph's edges and cut it in two."""
    units = unit(vectors)
    rows = np.ascontiguousarray(np.round(units, TIE_DIGITS) + 0.0).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    _, first, which = np.unique(rows, return_index=True, return_inverse=True)
    return units[first], which.ravel()
