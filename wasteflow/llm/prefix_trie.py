"""A trie of conversations: which turns many of them start with, and what sharing those turns saves.

Every task puts its conversations into a compacted trie, batch by batch.  The
trie is a hash table of its nodes: a node on an edge over the depths (top,
bottom] is stored under the hash of its path down to the depth in that range
that is divisible by the largest power of two.  Halving a conversation's
length by such depths finds the node where it leaves the trie in a few
lookups, however long it is.  Then edges are expanded to one row for each depth, and rows
of equal paths from all tasks are added up, so a beginning that a third of
all conversations share is one row for each batch.

What is shared below a node follows from sums over its members.  Each turn
belongs to the smallest conversation that reaches it, and a conversation owns
its path from some depth on.  So every other member saves the bytes between
the node and the depth where it starts to own its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.workers import ensure_importable
from wasteflow.llm.tables import saved

BATCH_TURNS = 100_000

_ROWS = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("bytes", pa.int64()), ("before", pa.int64()),
                   ("n", pa.int64()), ("first", pa.int64()), ("reused", pa.int64()), ("least_reused", pa.int64()), ("leaves", pa.int64()),
                   ("first_end", pa.int64()), ("ends", pa.string())])
_ROWS_SQL = ("node binary, parent binary, depth long, bytes long, before long, n long, first long, reused long, least_reused long, "
             "leaves long, first_end long, ends string")


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that is divisible by the largest power of two."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """The end of an edge over the depths (top, bottom] of ``path``, the hashes of a conversation's beginnings by length."""

    __slots__ = ("top", "bottom", "path", "sizes", "children", "ends")

    def __init__(self, top: int, bottom: int, path: list[bytes], sizes: list[int]):
        self.top, self.bottom, self.path, self.sizes = top, bottom, path, sizes
        self.children: dict[bytes, Node] = {}
        self.ends: list[tuple[int, int, int]] = []

    def shared(self, path: list[bytes]) -> int:
        """How deep ``path`` follows this edge, at least to its top."""
        low, high = self.top, min(self.bottom, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if path[middle] == self.path[middle] else (low, middle - 1)
        return low


class Trie:
    """Conversations by their common beginnings."""

    def __init__(self):
        self.root = Node(-1, 0, [b""], [0])
        self._nodes: dict[bytes, Node] = {}

    def _store(self, node: Node) -> None:
        self._nodes[node.path[fattest(node.top, node.bottom)]] = node

    def exit_node(self, path: list[bytes]) -> tuple[Node, int]:
        """The node on whose edge ``path`` leaves the trie or ends, and the depth where it does."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = fattest(low, high)
            found = self._nodes.get(path[depth])
            if found is None:
                high = depth - 1
            else:
                node, low = found, found.bottom
        depth = node.shared(path)
        if depth == node.bottom and depth + 1 < len(path) and path[depth + 1] in node.children:
            node = node.children[path[depth + 1]]
            depth = node.shared(path)
        return node, depth

    def insert(self, path: list[bytes], sizes: list[int], end: tuple[int, int, int]) -> None:
        """Add a conversation; ``end`` is its id and what it adds to the sums of every node on its path."""
        node, depth = self.exit_node(path)
        if depth < node.bottom:
            upper = Node(node.top, depth, node.path, node.sizes)
            above = self.exit_node(node.path[:node.top + 1])[0]
            del self._nodes[node.path[fattest(node.top, node.bottom)]]
            above.children[node.path[node.top + 1]] = upper
            upper.children[node.path[depth + 1]] = node
            node.top = depth
            self._store(node)
            self._store(upper)
            node = upper
        if depth + 1 < len(path):
            leaf = Node(depth, len(path) - 1, path, sizes)
            node.children[path[depth + 1]] = leaf
            self._store(leaf)
            node = leaf
        node.ends.append(end)

    def rows(self) -> Iterator[tuple]:
        """One row for each distinct beginning, with sums over the conversations that have it."""
        order = [self.root]
        for node in order:
            order += node.children.values()
        sums: dict[int, tuple[int, int, int, int, int]] = {}
        for node in reversed(order):
            own = [(1, conv_id, reused, reused, leaf) for conv_id, reused, leaf in node.ends]
            n, first, reused, least, leaves = zip(*own, *(sums.pop(id(c)) for c in node.children.values()))
            sums[id(node)] = total = sum(n), min(first), sum(reused), min(least), sum(leaves)
            before = sum(node.sizes[:node.top + 1])
            for depth in range(node.top + 1, node.bottom + 1):
                ends = node.ends if depth == node.bottom else []
                yield (node.path[depth], node.path[depth - 1] if depth else None, depth, node.sizes[depth], before, *total,
                       ends[0][0] if ends else None, ",".join(str(e[0]) for e in ends) if ends else None)
                before += node.sizes[depth]


def _path(turns: list[bytes]) -> list[bytes]:
    path = [b""]
    for turn in turns:
        path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
    return path


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a trie for every BATCH_TURNS turns or so."""
    def flushed(trie: Trie) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*trie.rows()), _ROWS)], schema=_ROWS)

    trie, n = Trie(), 0
    for batch in batches:
        for conv_id, turns, sizes, reused, leaf in zip(*(batch[c].to_pylist() for c in ("conv_id", "turns", "sizes", "reused", "leaf"))):
            trie.insert(_path(turns), [0, *sizes], (conv_id, reused, leaf))
            n += 1 + len(turns)
            if n >= BATCH_TURNS:
                yield flushed(trie)
                trie, n = Trie(), 0
    if n:
        yield flushed(trie)


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, whose pieces come one after another."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        nodes, digests = [], []
        for own, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if own != node:
                if node is not None:
                    nodes.append(node), digests.append(digest.hexdigest())
                node, digest = own, hashlib.sha256(ends.encode())
            else:
                digest.update(f",{ends}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def with_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of role and text by ascending ``turn`` (null first, equal ones by role and text).

    A null role or text becomes empty.  Rows without a conv_id belong to no conversation and are left out.
    """
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    return (conversations.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def common_beginnings(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of conversations (columns conv_id, unique, and turns, an array of role and text).

    * ``conv_id``: the smallest conversation that starts so; ``depth``: its number of turns, 0 for the empty beginning of all;
      ``parent_conv_id``: the conv_id of the beginning without the last turn
    * ``n_convs`` conversations start so; ``n_children`` beginnings have one turn more; ``n_leaves`` beginnings that go on
      from here (or this one) have no children
    * ``saved_bytes``: the text that needs no second copy if every turn from the last one of this beginning on is kept once
    * ``ends_sha256``: of the ascending ids, joined by commas, of the conversations that end here

    Turns are equal if role and text are, compared by hashes of 128 bits.  A conversation without turns ends at depth 0.
    """
    ensure_importable(conversations.sparkSession)
    digest = F.transform("turns", lambda t: F.unhex(F.md5(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))))
    short = saved(conversations.select("conv_id", digest.alias("digests"),
                                       F.transform("turns", lambda t: F.octet_length(t["text"]).cast("long")).alias("sizes")))
    none = F.lit(0).cast("long")

    first = (short.select("conv_id", F.col("digests").alias("turns"), "sizes", none.alias("reused"), none.alias("leaf"))
             .mapInArrow(_beginnings, _ROWS_SQL).groupBy("node").agg(F.min("first").alias("first"), F.first("depth").alias("depth"),
                                                                     F.first("parent").alias("parent")))
    first = saved(first)
    childless = (first.select("node", "first", "depth").unionByName(first.filter("depth > 0").select(F.col("parent").alias("node")), allowMissingColumns=True)
                 .groupBy("node").agg(F.max("first").alias("first"), F.max("depth").alias("depth"), (F.count("*") == 1).alias("leaf")))
    owned = childless.groupBy(F.col("first").alias("conv_id")).agg(F.min("depth").alias("from"), F.max(F.col("leaf").cast("long")).alias("leaf"))
    reused = F.when(F.col("from").isNull(), F.size("sizes")).otherwise(F.greatest(F.col("from") - 1, none)).cast("int")
    rows = saved(short.join(owned, "conv_id", "left")
                 .select("conv_id", F.col("digests").alias("turns"), "sizes",
                         F.aggregate(F.slice("sizes", F.lit(1), reused), none, lambda a, b: a + b).alias("reused"), F.coalesce("leaf", none).alias("leaf"))
                 .repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(_beginnings, _ROWS_SQL))

    nodes = saved(rows.groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("parent", "depth", "before")), F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"),
        F.sum("leaves").alias("n_leaves"), F.sum("reused").alias("reused"), F.min("least_reused").alias("least_reused")))
    ends = (rows.filter("ends is not null").select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
            .select("node", "ends").mapInArrow(_hashed_ends, "node binary, ends_sha256 string"))
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # All members but one reuse the turns up to this node; the one that may own them already has the least.
    shared = F.col("reused") - F.col("n_convs") * F.col("before") + F.greatest(F.col("before") - F.col("least_reused"), none)
    return nodes.join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", none).alias("n_children"), "n_leaves",
        shared.alias("saved_bytes"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
