"""Finding keys that occur in several parts of a corpus.

A corpus is split into parts of a few megabytes of text.  Each part computes
keys (hashes of windows, phrases or shingles) and sends every distinct key
once, packed by key range, so a key that fills a third of the corpus is still
one entry for each part.  The bucket of a key range sees which parts hold a
key and answers with a few bits for each key, in the order it got them.  The
part computes its keys again, reads the answers and decides about its own
texts.  Only keys and bits cross the network besides one shuffle of the texts,
which Spark reuses for every pass over them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 6_000_000
BUCKET_KEYS = 1_000_000
ANSWER = 100

KEYS = "bucket int, part int, step int, n int, payload binary, flags binary"
_KEYS_ARROW = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("step", pa.int32()), ("n", pa.int32()),
                         ("payload", pa.binary()), ("flags", pa.binary())])


class Parts(NamedTuple):
    """``texts`` has columns part, doc_id and text.  Parts below ``n`` hold ascending ranges of
    doc_id; documents without one lie in parts from ``n`` on."""

    texts: DataFrame
    n: int
    n_bytes: int


def in_parts(docs: DataFrame, part_bytes: int = PART_BYTES) -> Parts:
    """Split documents into parts by ranges of doc_id; equal ids share a part."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(math.ceil(n_bytes / part_bytes), min(spark.sparkContext.defaultParallelism, math.ceil(n_bytes / 1e6)), 1)
    cuts = [i / n for i in range(1, n)]
    bounds = docs.agg(F.percentile_approx("doc_id", cuts, 100 * n)).first()[0] if n > 1 else None
    bounds = np.unique(np.array(bounds or [], np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64), side="right").astype(np.int32))

    part = F.when(F.col("doc_id").isNull(), n + F.pmod(F.xxhash64("text"), F.lit(n)).cast("int")) \
        .otherwise(range_of(F.coalesce("doc_id", F.lit(0).cast("long"))))
    return Parts(docs.select(part.alias("part"), "doc_id", "text"), n, n_bytes)


def bucket_bits(n_keys: float) -> int:
    """Bits of a key that name its bucket, for buckets of about BUCKET_KEYS keys."""
    return max(3, math.ceil(math.log2(max(1, n_keys / BUCKET_KEYS))))


def _packed(keys: np.ndarray) -> bytes:
    """Ascending keys as steps, all first bytes before all second bytes and so on, which compresses well."""
    steps = np.diff(keys, prepend=keys.dtype.type(0))
    return steps.view(np.uint8).reshape(len(keys), -1).T.tobytes()


def _unpacked(payload: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(payload, np.uint8).reshape(-1, n)
    steps = np.ascontiguousarray(planes.T).view(np.uint32 if len(planes) == 4 else np.uint64).ravel()
    return np.cumsum(steps, dtype=steps.dtype)


class Sent(NamedTuple):
    """A part's distinct keys, ascending, with the place of each original key and its count."""

    keys: np.ndarray
    places: np.ndarray
    counts: np.ndarray


def distinct(keys: np.ndarray, bits: int, exact: bool) -> Sent:
    """The distinct keys of a part.  Keys that only preselect candidates keep 32 bits beside those
    of their bucket; ``exact`` keeps all 64."""
    if not exact:
        keys = keys >> np.uint64(32 - bits)
    return Sent(*np.unique(keys, return_inverse=True, return_counts=True))


def key_rows(part: int, step: int, sent: Sent, bits: int, exact: bool, flags: np.ndarray | None = None) -> list[tuple]:
    """One row for each bucket that gets keys of this part; ``flags`` has a bit for each distinct key."""
    shift = np.uint64(64 - bits if exact else 32)
    buckets = (sent.keys >> shift).astype(np.int64)
    edges = np.flatnonzero(np.diff(buckets, prepend=-1))
    rows = []
    for lo, hi in zip(edges, [*edges[1:], len(buckets)]):
        own = sent.keys[lo:hi] if exact else sent.keys[lo:hi].astype(np.uint32)
        rows.append((int(buckets[lo]), part, step, int(hi - lo), _packed(own),
                     None if flags is None else np.packbits(flags[lo:hi]).tobytes()))
    return rows


def note_row(part: int, step: int, bits: np.ndarray, n_buckets: int) -> tuple:
    """A row that passes a bucket unchanged: what a part wants to know again in its next pass."""
    return (part % n_buckets, part, -step, len(bits), np.packbits(bits).tobytes(), None)


def as_table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) if rows else [[]] * len(_KEYS_ARROW)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _KEYS_ARROW)], schema=_KEYS_ARROW)


def answered(keys: DataFrame, answer: Callable[[np.ndarray, np.ndarray, np.ndarray | None], np.ndarray]) -> DataFrame:
    """Let each bucket answer its keys.

    ``answer(parts, sizes, flagged)`` gets, for every entry in order of key and then part, its part,
    and for every key the number of parts that hold it and whether any of them set its flag (null without
    flags); it returns a bit for each entry.  It may return several such answers, which then have the steps
    of the question plus 0, ANSWER, 2 * ANSWER and so on.
    """
    def of_step(rows: list[tuple]) -> list[tuple]:
        counts = [r[3] for r in rows]
        keys = np.concatenate([_unpacked(r[4], r[3]) for r in rows])
        order = np.argsort(keys, kind="stable")
        new = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0)
        parts = np.repeat(np.array([r[1] for r in rows], np.int32), counts)[order]
        flagged = None
        if rows[0][5] is not None:
            flags = np.concatenate([np.unpackbits(np.frombuffer(r[5], np.uint8), count=r[3]) for r in rows])
            flagged = np.maximum.reduceat(flags[order], new).astype(bool)
        ends, out = np.cumsum(counts), []
        for i, told in enumerate(np.atleast_2d(answer(parts, np.diff(new, append=len(keys)), flagged))):
            bits = np.empty(len(keys), bool)
            bits[order] = told
            out += [(b, p, s + i * ANSWER, n, np.packbits(bits[e - n:e]).tobytes(), None)
                    for (b, p, s, n, *_), e in zip(rows, ends)]
        return out

    def of_bucket(table: pa.Table) -> pa.Table:
        rows = sorted((tuple(r.values()) for r in table.to_pylist()), key=lambda r: r[1])
        out = [r for r in rows if r[2] < 0]
        for step in sorted({r[2] for r in rows if r[2] >= 0}):
            out += of_step([r for r in rows if r[2] == step])
        return as_table(out)

    return keys.groupBy("bucket").applyInArrow(of_bucket, KEYS)


def bits_of(answers: pa.Table, step: int) -> np.ndarray:
    """The answered or noted bits of one step, in the order of the distinct keys (or as noted)."""
    rows = sorted((r["bucket"], r["n"], r["payload"]) for r in answers.to_pylist() if r["step"] == step)
    return np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(p, np.uint8), count=n).astype(bool)
                                                for _, n, p in rows)])


def covered(starts: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """A mask of ``n`` places that lie in any of the stretches from ``starts``."""
    edge = np.bincount(starts, minlength=n + 1).astype(np.int64)
    edge -= np.bincount(starts + width, minlength=n + 1)
    return np.cumsum(edge[:n]) > 0
