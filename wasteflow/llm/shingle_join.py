"""Linking documents whose sets of word shingles are alike.

Shingles that no other document has come first in every document's order,
then rare ones, then frequent ones.  Two alike documents must then share a
signature near the start of their orders: a rare shingle, or two frequent ones,
for which the prefix is longer.  Most documents have too many shingles of
their own to be like any other and send no signature at all.

Documents under one signature are compared with one of them, the centre, which
joins large groups of near copies by a comparison or two for each document.  Two
documents that are alike but not yet connected must then share a shingle that the
centre lacks (or be small enough to be alike within it).  So the documents around
each centre are grouped again by the rarest shingles that the centre lacks, as many as the
missing overlap requires.  Few pairs are left after that, and these are compared.  Documents that are
almost alike share many signatures; of signatures with the same documents one is used, and a pair is
made under the first signature it shares, not under each.
Documents with equal sets are one node from the start.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.functions.workers import ensure_importable
from wasteflow.llm import exchange as ex
from wasteflow.llm.components import components
from wasteflow.llm.hashing import Words, ascending, mixed, text_bytes, word_runs, words_of
from wasteflow.llm.tables import saved

FREQUENT_PARTS = 16  # a shingle in this many parts, or this many times twice in one, is frequent
CENTRE_ROUNDS = 2
EARLIER_MARKS = 32  # of a node, looked through for one that an earlier comparison was made under
_DOC_BITS = np.uint64(20)
_OUT = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()),
                  ("signatures", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64()))])


def shingle_sets(words: Words, n_docs: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles: document numbers, ascending, and 44-bit hashes in the upper bits.

    A document of fewer than ``width`` words has all of them as its one shingle.
    """
    runs, inside = word_runs(words, width)
    at = np.flatnonzero(inside)
    docs, keys = [words.doc[at]], [runs[at]]
    n_words = np.bincount(words.doc, minlength=n_docs)
    first = np.cumsum(n_words) - n_words
    for n in range(1, width):
        short = np.flatnonzero(n_words == n)
        docs.append(short)
        keys.append(mixed(word_runs(words, n)[0][first[short]] + np.uint64(n)))
    doc, key = np.concatenate(docs).astype(np.uint64), np.concatenate(keys) >> _DOC_BITS
    sets = []
    for low in range(0, n_docs, 1 << int(_DOC_BITS)):
        own = (doc >= low) & (doc < low + (1 << int(_DOC_BITS))) if n_docs > 1 << int(_DOC_BITS) else slice(None)
        both = ascending((doc[own] - np.uint64(low)) << (np.uint64(64) - _DOC_BITS) | key[own])
        sets.append(((both >> (np.uint64(64) - _DOC_BITS)).astype(np.int64) + low, both << _DOC_BITS))
    if not sets:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([d for d, _ in sets]), np.concatenate([k for _, k in sets])


def signatures(rare: np.ndarray, frequent: np.ndarray, n: int, needed: int) -> np.ndarray:
    """Hashes of which two documents that are alike enough share one.

    ``rare`` and ``frequent`` are ascending; ``n`` is the size of the whole set.  The signatures withstand the loss of any
    ``needed`` - 1 of the shingles.
    """
    if len(rare) >= needed:
        return rare[:needed]
    needed -= len(rare)
    found = [rare]
    # Sets that are alike differ by less than a third in size, so by one level at most.
    level = int(math.log(n) / math.log(4 / 3) + 1e-9)
    for level in (level, level + 1):
        classes = int((4 / 3) ** level / 8)
        if classes < 2:
            found.append(mixed(frequent[:needed] + np.uint64(level)))
            continue
        kind = (frequent >> np.uint64(24)) % np.uint64(classes)
        order = np.argsort(kind, kind="stable")
        starts = np.flatnonzero(np.diff(kind[order], prepend=np.uint64(classes)) != 0)
        opens = np.zeros(len(kind), int)
        opens[order[starts]] = 1  # the first of a class makes no pair yet
        enough = int(np.searchsorted(np.cumsum(1 - opens), needed)) + 1
        for own in range(classes):
            same = frequent[:enough][kind[:enough] == own]
            a, b = np.triu_indices(len(same), 1)
            found.append(mixed(same[a] * np.uint64(0x9E3779B97F4A7C15) + same[b] + np.uint64(level)))
    return np.concatenate(found)


def link_alike(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable over links, for every row.

    Two documents are linked when their sets of ``width``-word shingles, A-Z in lower case, share at least ``percent``
    (75 or more) of their union.  Fewer words are one shingle; a null or blank text has none and is linked with nothing.
    Sets are compared by hashes of 44 bits.  Rows with equal ids are documents of their own; a component without any id has the
    component_id null.  Other columns are dropped.
    """
    if not 75 <= percent <= 100:
        raise ValueError("documents can be linked from 75 to 100 percent")
    ensure_importable(docs.sparkSession)
    parts = ex.in_parts(docs)
    bits = ex.bucket_bits(parts.n_bytes / 6)

    def opened(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        doc, key = shingle_sets(words_of(text_bytes(table["text"]), lower=True), len(table), width)
        ends = np.searchsorted(doc, np.arange(len(table) + 1))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(key), dtype=np.uint64)])[ends]
        node = mixed(np.diff(sums) + np.diff(ends).astype(np.uint64))
        return table, doc, key, ends, node

    def ask(group: tuple, table: pa.Table) -> pa.Table:
        part = group[0].as_py()
        _, _, key, _, node = opened(table)
        sent = ex.distinct(key, bits, False)
        return ex.as_table([*ex.key_rows(part, 1, sent, bits, False, sent.counts >= 2 * FREQUENT_PARTS),
                            *ex.key_rows(part, 2, ex.distinct(node, bits, True), bits, True, np.zeros(len(np.unique(node)), bool))])

    def describe(group: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table, doc, key, ends, node = opened(table)
        sent = ex.distinct(key, bits, False)
        known = (ex.bits_of(answers, 1) | (sent.counts > 1))[sent.places]
        common = ex.bits_of(answers, 1 + ex.ANSWER)[sent.places]
        nodes = ex.distinct(node, bits, True)
        here = np.zeros(len(node), bool)
        here[np.unique(node, return_index=True)[1]] = True
        here &= ex.bits_of(answers, 2 + 2 * ex.ANSWER)[nodes.places]
        n = np.diff(ends)
        needed = n - -(-n * percent // 100) + 1
        own = np.diff(np.concatenate([[0], np.cumsum(~known)])[ends])
        marks, sets = ([None] * len(n) for _ in range(2))
        for i in np.flatnonzero(here & (n > 0) & (own < needed)).tolist():
            keys = key[ends[i]:ends[i + 1]]
            seen, often = known[ends[i]:ends[i + 1]], common[ends[i]:ends[i + 1]]
            marks[i] = signatures(keys[seen & ~often], keys[seen & often], int(n[i]), int(needed[i] - own[i])).view(np.int64)
            sets[i] = keys[seen].view(np.int64)
        ids = table["doc_id"]
        return pa.Table.from_arrays([ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids, pa.array(n, pa.int64()),
                                     pa.array(node.view(np.int64)), pa.array(marks, pa.list_(pa.int64())),
                                     pa.array(sets, pa.list_(pa.int64()))], schema=_OUT)

    def counted(_: np.ndarray, sizes: np.ndarray, often: np.ndarray | None) -> np.ndarray:
        first = np.zeros(sizes.sum(), bool)
        first[np.cumsum(sizes) - sizes] = True
        return np.stack([np.repeat(sizes > 1, sizes), np.repeat((sizes >= FREQUENT_PARTS) | often, sizes), first])

    texts = parts.texts.groupBy("part")
    answers = ex.answered(texts.applyInArrow(ask, ex.KEYS), counted)
    described = saved(texts.cogroup(answers.groupBy("part")).applyInArrow(
        describe, "doc_id long, n_shingles long, node long, signatures array<long>, shingles array<long>"))
    links = _links(described.filter("signatures is not null"), percent)

    of_node = components(links)
    members = (described.select("doc_id", "n_shingles", "node").join(of_node, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    # Written, so that the join can split a component that holds a third of all rows.
    least = saved(members.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return members.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all nodes which links connect at all.

    ``shingles`` are those that other documents have too; only they can be shared.
    """
    sets = nodes.select("node", F.col("n_shingles").alias("n"), "shingles")
    marks = saved(nodes.select("node", F.explode("signatures").alias("mark")).distinct())
    links = None
    for _ in range(CENTRE_ROUNDS):
        around = _around_centres(_torn(marks, links), sets, percent)
        found = around.filter("linked").select(F.col("node").alias("a"), F.col("centre").alias("b"))
        links = saved(found if links is None else links.unionByName(found))
        marks = saved(_further_marks(around, percent))

    pairs = saved(_pairs(_torn(marks, links), sets, percent).distinct())
    return links.unionByName(_compared(pairs, sets, percent).filter("linked").select(F.col("node").alias("a"), F.col("centre").alias("b")))


def _pairs(torn: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (node, centre) of unconnected nodes with a common mark whose sizes let them be alike.

    A pair is left out where both nodes have the same mark among their last ones before this, as it is made under an earlier one.  So
    every pair is made under its first common mark, and seldom again.
    """
    before = Window.partitionBy("node").orderBy("mark").rowsBetween(-EARLIER_MARKS, -1)
    left = saved(torn.withColumn("earlier", F.collect_list("mark").over(before)).join(sets.select("node", "n", F.size("shingles").alias("known")), "node"))
    a, b = (left.select("mark", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "component", "n", "known", "earlier"))) for x in "ab")
    alike = F.least("known_a", "known_b") >= _overlap("n_a", "n_b", percent)
    new = (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b")) & alike & ~F.arrays_overlap("earlier_a", "earlier_b")
    return a.join(b, "mark").filter(new).select(F.col("node_a").alias("node"), F.col("node_b").alias("centre"))


def _overlap(n_a: str, n_b: str, percent: int) -> Column:
    """How many shingles alike documents of these sizes share at least."""
    return F.expr(f"({percent} * ({n_a} + {n_b}) + {99 + percent}) div {100 + percent}")


def _torn(marks: DataFrame, links: DataFrame | None) -> DataFrame:
    """Marks whose nodes are not all connected yet, with the component of each node; one of all marks with the same nodes."""
    if links is None:
        placed = marks.withColumn("component", F.col("node"))
    else:
        placed = saved(marks.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node")))
    groups = placed.groupBy("mark").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
                                        F.bit_xor("node").alias("nodes"), F.bit_xor(F.xxhash64("node")).alias("hashes"))
    split = saved(groups.filter("low < high").groupBy("size", "nodes", "hashes").agg(F.min("mark").alias("mark")).select("mark"))
    return placed.join(split, "mark")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each node with its centre: the sizes of both, how much they share, what the centre lacks, and whether they are linked."""
    centres = sets.select(F.col("node").alias("centre"), F.col("n").alias("n_centre"), F.col("shingles").alias("of_centre"))
    both = pairs.join(sets, "node").join(centres, "centre").withColumn("lacking", F.array_except("shingles", "of_centre"))
    shared = F.size("shingles") - F.size("lacking")
    return (both.select("node", "centre", "n", "n_centre", shared.alias("shared"), "lacking")
            .withColumn("linked", F.col("shared") >= _overlap("n", "n_centre", percent)))


def _around_centres(torn: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The nodes of each mark compared with its centre, the node with the fewest shingles of its own, which is like most others."""
    torn = saved(torn.join(sets.select("node", "n", (F.col("n") - F.size("shingles")).alias("own")), "node"))
    centres = saved(torn.groupBy("mark").agg(F.min(F.struct("own", "n", "node"))["node"].alias("centre")))
    return saved(_compared(saved(torn.join(centres, "mark").filter("node != centre").select("node", "centre").distinct()), sets, percent))


def _further_marks(around: DataFrame, percent: int) -> DataFrame:
    """Marks of which any two nodes around a centre share one if they are alike and not both linked to it.

    Let two nodes share x and y shingles with the centre, and need t in common.  Either both x and y reach t, which bounds the size of
    each other's partner (``most``), or they share t - min(x, y) shingles that the centre lacks.  Then they also share one of the
    first ones in any common order, if each leaves out as many as it needs, less one, at the end.
    """
    around = around.withColumn("most", F.expr(f"{100 + percent} * shared div {percent} - n"))
    open_ = ~F.col("linked")
    bounds = saved(around.groupBy("centre").agg(F.min("n").alias("least"), F.min(F.when(open_, F.col("n"))).alias("least_open"),
                                                F.max(F.when(open_, F.col("most"))).alias("most_open")).filter("least_open is not null"))
    # A linked node needs partners that are not; the smallest partner that any node can have bounds what it must share.
    nodes = around.join(bounds, "centre").withColumn(
        "partner", F.greatest(F.expr(f"({percent} * n + 99) div 100"), F.when(F.col("linked"), F.col("least_open")).otherwise(F.col("least"))))
    inside = nodes.filter((F.col("most") >= F.col("partner")) & (open_ | (F.col("n") <= F.col("most_open"))))
    needed = F.greatest(_overlap("n", "partner", percent) - F.col("shared"), F.lit(1))
    nodes = nodes.withColumn("first", F.size("lacking") - needed + 1).filter("first > 0")
    lacking = saved(nodes.select("centre", "node", "first", F.explode("lacking").alias("shingle")))
    counts = saved(lacking.groupBy("centre", "shingle").agg(F.count("*").alias("times")))
    rarest = Window.partitionBy("centre", "node").orderBy("times", "shingle")
    outside = lacking.join(counts, ["centre", "shingle"]).withColumn("place", F.row_number().over(rarest)).filter("place <= first and times > 1")
    return (inside.select("node", F.xxhash64("centre").alias("mark"))
            .unionByName(outside.select("node", F.xxhash64("centre", "shingle").alias("mark"))).distinct())
