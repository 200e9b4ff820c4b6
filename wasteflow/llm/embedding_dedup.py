"""Linking embeddings of one label that point almost the same way.

Iterative quantisation turns a vector into a balanced binary code: a rotation
is learnt under which the signs of the coordinates lose least.  The bits of a
few such codes are dealt to hash tables.  Vectors that agree in all bits of one table are
candidates, and their cosine is taken on the original vectors.  The number of tables
follows from the cosine and the bits of each, so that a pair just alike enough is
missed with the chance MISSED; the number of bits follows the number of vectors,
so that unlike ones seldom meet.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.workers import ensure_importable
from wasteflow.llm.components import components
from wasteflow.llm.tables import saved
from wasteflow.llm.vectors import has_direction, unit, usable

SAMPLE_VECTORS = 10_000  # for the rotations; every vector is then coded
MISSED = 0.01
BLOCK_ROWS = 2_000  # of one bucket that are compared with as many others in one task

_LINKS = "node long, other long, links long"


def learnt_rotations(vectors: np.ndarray, bits: int, steps: int = 30, seed: int = 1) -> np.ndarray:
    """Columns whose signs are the bits of a unit vector's codes, learnt in whole rotations."""
    dims, rng, found = vectors.shape[1], np.random.default_rng(seed), []
    for _ in range(-(-bits // dims)):
        rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(vectors.T @ np.sign(vectors @ rotation))
            rotation = left @ right
        found.append(rotation[:, rng.permutation(dims)])
    return np.concatenate(found, axis=1)[:, :bits]


def link_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings``.

    Two vectors of equal label and length are linked when their cosine, in double precision, is at least ``least``.  n_links counts
    the other rows linked directly, component_id is the smallest vec_id reachable over links, and kept marks the row that has it.
    Rows without a label, or whose vector is null, empty or zero or holds null or non-finite components, link with nothing.
    Rows with equal ids count as vectors of their own.  Other columns are dropped.
    """
    ensure_importable(embeddings.sparkSession)
    rows = usable(embeddings.filter("label is not null"), ("label",))
    node = F.xxhash64("label", "embedding").alias("node")
    copies = rows.select(node, "label", "embedding").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("times"))
    copies = saved(copies.withColumn("dims", F.size("embedding")))
    counts = copies.groupBy("dims", "label").count().groupBy("dims").agg(F.max("count").alias("most"), F.sum("count").alias("all")).collect()
    found = [_of_length(copies.filter(F.col("dims") == r.dims), r.dims, r.most, r["all"], least) for r in counts]

    links = saved(reduce(DataFrame.unionByName, found, embeddings.sparkSession.createDataFrame([], _LINKS)))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    of_node = components(links.filter("node != other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = copies.select("node", "times").join(degrees, "node", "left").join(of_node, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))

    members = rows.select("vec_id", node).join(known, "node")
    smallest = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = members.join(smallest, "component").select("vec_id", "n_links", "component_id")
    own = F.col("vec_id").cast("long")
    alone = embeddings.filter(F.col("label").isNull() | ~has_direction("embedding")).select(
        own.alias("vec_id"), F.lit(0).cast("long").alias("n_links"), own.alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _of_length(copies: DataFrame, dims: int, most: int, n: int, least: float) -> DataFrame:
    """Links among different vectors of one length: for each node, links to the smallest node it is connected with in a bucket,
    and the number of rows linked directly.  A pair counts in the first table where it meets."""
    bits = max(1, round(math.log2(max(2, most / 8))))
    alike = (1 - math.acos(least) / math.pi) ** bits
    tables = math.ceil(math.log(MISSED) / math.log(1 - alike)) if alike < 1 - MISSED else 1
    sample = copies.filter(F.pmod("node", F.lit(1 << 30)) < int(min(1.0, SAMPLE_VECTORS / n) * (1 << 30))).select("embedding").toPandas()
    vectors = unit(np.stack(sample["embedding"].to_list())) if len(sample) else np.eye(dims)
    rotations = learnt_rotations(vectors, bits * tables)
    powers = 1 << np.arange(bits, dtype=np.int64)

    @F.arrow_udf("array<long>")
    def codes(column: pa.Array) -> pa.Array:
        own = column.flatten().to_numpy().reshape(len(column), -1)
        held = (unit(own) @ rotations > 0).reshape(len(own), tables, bits) @ powers if len(own) else np.zeros((0, tables), np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * tables, pa.int32()), pa.array(held.ravel(), pa.int64()))

    coded = copies.withColumn("codes", codes("embedding"))
    dealt = coded.select("*", F.posexplode("codes").alias("table", "code"))
    full = (dealt.select("label", "table", "code").groupBy("label", "table", "code").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
            .filter("blocks > 1"))
    # A full bucket is cut into blocks, and every pair of blocks is compared in a cell of its own.
    block = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).alias("block")
    cells = (dealt.join(full, ["label", "table", "code"], "left").select("*", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)))
             .withColumn("cell", F.xxhash64("label", "table", "code", F.least("block", "other"), F.greatest("block", "other"))))
    groups = max(1, n * tables // BLOCK_ROWS)
    return (cells.select(F.pmod("cell", F.lit(groups)).alias("task"), "cell", "table", "label", "code", "node", "times", "embedding", "codes",
                         (F.col("block") <= F.col("other")).alias("low"), (F.col("block") == F.col("other")).alias("same"))
            .groupBy("task").applyInPandas(lambda rows: _compared(rows, least), _LINKS))


def _compared(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links within each cell of a task."""
    rows = rows.sort_values(["cell", "node"]).reset_index(drop=True)
    cell = rows["cell"].to_numpy()
    ends = np.append(np.flatnonzero(np.diff(cell)) + 1, len(cell))
    vectors, codes = unit(np.stack(rows["embedding"].to_list())), np.stack(rows["codes"].to_list())
    node, times = rows["node"].to_numpy(), rows["times"].to_numpy()
    table, low, same = rows["table"].to_numpy(), rows["low"].to_numpy(), rows["same"].to_numpy()
    out = []
    for start, end in zip(np.append(0, ends[:-1]), ends):
        if end - start < 2:
            continue
        own = np.arange(start, end)
        a, b = (own, own) if same[start] else (own[low[own]], own[~low[own]])
        near = vectors[a] @ vectors[b].T >= least
        if same[start]:
            np.fill_diagonal(near, False)
        x, y = np.nonzero(near)
        if not len(x):
            continue
        first = (codes[a[x], :table[start]] != codes[b[y], :table[start]]).all(axis=1)
        count = np.zeros(end - start, np.int64)
        np.add.at(count, a[x[first]] - start, times[b[y[first]]])
        if not same[start]:
            np.add.at(count, b[y[first]] - start, times[a[x[first]]])
        x, y = a[x] - start, b[y] - start
        label = np.arange(end - start)
        while True:  # the smallest place reachable over links
            before = label.copy()
            np.minimum.at(label, x, label[y])
            np.minimum.at(label, y, label[x])
            label = label[label]
            if (label == before).all():
                break
        linked = np.unique(np.concatenate([x, y]))
        out.append(pd.DataFrame({"node": node[start + linked], "other": node[start + label[linked]], "links": count[linked]}))
    return pd.concat(out) if out else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("node", "other", "links")})
