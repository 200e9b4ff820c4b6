"""Mixing overlapping sources to target weights.

Documents are summed up by the set of sources they belong to.  Each such
pattern offers its words once, and again at a rising cost for every further
pass; a minimum-cost flow sends them to the sources' targets.  Patterns and
sources are few, so the flow is solved on the driver from one sum for each pattern.
Documents are then chosen in blocks: through a block, ordered from large to
small in a seeded order, the words taken follow the pattern's share as closely
as whole documents can, so a source with a third of all documents is many blocks.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.workers import ensure_importable
from wasteflow.llm.tables import numbered, saved

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_DOCS = 10_000


def source_targets(sizes: dict[str | None, int], total: int, weights: Sequence[float], passes: int) -> dict[str | None, float]:
    """Words wanted from each source: ``total`` shared by weight, at most ``passes`` times a source's own.

    Sources in order of code point, null last, take the weights in turn.  What a full source can't take is
    shared among the others by weight, until none is above its limit.
    """
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, open_, targets = float(total), dict(weight), {}
    while open_:
        each = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * each > passes * sizes[s]]
        for s in full or open_:
            targets[s] = float(passes * sizes[s]) if full else open_[s] * each
        if not full:
            break
        for s in full:
            left -= targets[s]
            del open_[s]
    return targets


def cheapest_flow(offers: dict[str, int], members: dict[str, list], targets: dict, passes: int) -> dict[str, float]:
    """Words to take from each pattern so that targets are met with as few repeats as can be.

    Pass ``k`` over a pattern costs ``k`` for each word.  Each step adds words along the cheapest path from a pattern
    with words left to a source that wants some; a path may move words of another pattern to a different source.
    """
    taken = dict.fromkeys(offers, 0.0)
    wanted = dict(targets)
    sent: dict[tuple, float] = defaultdict(float)  # (pattern, source) -> words
    patterns_of = defaultdict(list)
    for p, own in members.items():
        for s in own:
            patterns_of[s].append(p)
    least = 1e-9 * max(1.0, sum(offers.values()))
    for k, pattern in ((k, p) for k in range(1, passes + 1) for p in sorted(offers)):
        room = k * offers[pattern] - taken[pattern]
        while room > least:
            # All moves between sources are free, so a breadth-first search finds a cheapest path.
            came: dict = {("p", pattern): None}
            queue, end = [("p", pattern)], None
            for node in queue:
                kind, name = node
                if kind == "s" and wanted[name] > least:
                    end = node
                    break
                nexts = [("s", s) for s in members[name]] if kind == "p" else [("p", p) for p in patterns_of[name] if sent[p, name] > least]
                for n in nexts:
                    if n not in came:
                        came[n] = node
                        queue.append(n)
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            back = [sent[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "s"]
            words = min([room, wanted[end[1]], *back])
            for a, b in zip(path, path[1:]):
                if a[0] == "p":
                    sent[a[1], b[1]] += words
                else:
                    sent[b[1], a[1]] -= words
            wanted[end[1]] -= words
            taken[pattern] += words
            room -= words
    return taken


def _key(docs: DataFrame, doc_id: str, text: str, sources: str) -> Column:
    """What the choice depends on: id, sources (as JSON) and size in words."""
    own = F.col(sources)
    if docs.schema[sources].dataType.typeName() != "array":
        own = F.array(own.cast("string"))
    own = F.when(F.size(own) > 0, F.array_sort(F.array_distinct(own))).otherwise(F.array(F.lit(None).cast("string")))
    return F.struct(F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias("id"), F.col(doc_id).isNull().alias("no_id"),
                    F.to_json(own).alias("pattern"),
                    F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def _choice(keys: DataFrame, weights: Sequence[float], passes: int, seed: int) -> DataFrame:
    """Columns of the key, ``times`` (rows that share it), ``copies``, ``source_size`` and ``target``."""
    spark = keys.sparkSession
    ensure_importable(spark)
    keys = saved(keys.groupBy("key").agg(F.count("*").alias("times")).select("key.*", "times"))
    patterns = {r.pattern: r for r in keys.groupBy("pattern").agg(
        F.sum(F.col("size") * F.col("times")).alias("words"), F.count("*").alias("docs")).collect()}
    members = {p: json.loads(p) for p in patterns}
    sizes: dict = defaultdict(int)
    for p, r in patterns.items():
        for s in members[p]:
            sizes[s] += r.words
    offers = {p: r.words for p, r in patterns.items()}
    targets = source_targets(sizes, sum(offers.values()), weights, passes)
    taken = cheapest_flow(offers, members, targets, passes)
    plan = spark.createDataFrame(
        [(p, taken[p] / max(1, r.words), -(-r.docs // BLOCK_DOCS), sizes[members[p][0]], targets[members[p][0]]) for p, r in patterns.items()],
        "pattern string, share double, blocks long, source_size long, target double")

    def choose(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["place", "id", "no_id", "size"])
        share, wanted, words, copies = block["share"].iloc[0], 0.0, 0, []
        for size in (block["size"] * block["times"]).tolist():
            wanted += share * size
            n = min(max(round((wanted - words) / size), math.floor(share)), math.ceil(share)) if size else 0
            words += n * size
            copies.append(n)
        return block.assign(copies=copies)[["id", "no_id", "pattern", "size", "times", "copies", "source_size", "target"]]

    # From large to small documents, in a seeded order among those of about one size.
    chance = F.pmod(F.xxhash64("id", "no_id", "size", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    return (keys.join(F.broadcast(plan), "pattern")  # one row for each pattern, which the driver held before
            .withColumns({"place": chance - F.log2(F.greatest("size", F.lit(1))),
                          "block": F.pmod(F.xxhash64("id", F.lit(seed + 1)), "blocks")})
            .groupBy("pattern", "block").applyInPandas(
                choose, "id long, no_id boolean, pattern string, size long, times long, copies long, source_size long, target double"))


def choose_documents(docs: DataFrame, sources: str = "source", weights: Sequence[float] = (5, 2, 1), passes: int = 3, seed: int = 1) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``size`` in words, ``source_size`` and ``target`` of its
    (first) source, and ``taken``, its words in the mix, repeats counted: a multiple of its size up to ``passes``.

    ``sources`` names a string column or an array of strings.  Words are runs of anything but ASCII white space; a null
    text has none.  A null or missing source is a source of its own.  Rows with equal id, sources and size are taken
    alike.  The same rows and seed give the same mix.
    """
    return (_choice(docs.select(_key(docs, "doc_id", "text", sources).alias("key")), weights, passes, seed)
            .select(F.when(~F.col("no_id"), F.col("id")).alias("doc_id"), "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
            .drop("col"))


def mixed(docs: DataFrame, sources: str = "source", weights: Sequence[float] = (5, 2, 1), passes: int = 3, seed: int = 1) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, as often as ``choose_documents`` takes them."""
    frame, names = numbered(docs)
    keyed = frame.withColumn("key", _key(frame, names["doc_id"], names["text"], names[sources]))
    chosen = (_choice(keyed.select("key"), weights, passes, seed).filter("copies > 0")
              .select(F.struct("id", "no_id", "pattern", "size").alias("key"), "copies"))
    return (keyed.join(chosen, "key").withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*[F.col(n).alias(c) for c, n in names.items()]))
