"""Removing word passages that an earlier document already has.

A passage is a window of ``window`` consecutive words.  Fixed-block anchors
find the candidates: every document is indexed by its non-overlapping blocks
of half a window, and every rolling window of that length probes the index.
Two equal passages always hold an indexed block at the same place, so only
windows around a hit are compared as a whole, which extends the hits to
maximal exact repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wasteflow.functions.workers import ensure_importable
from wasteflow.llm import exchange as ex
from wasteflow.llm.hashing import Texts, Words, text_bytes, word_runs, words_of

WORD_BYTES = 6  # of usual text; only sizes the buckets
_OUT = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id``, the kept words joined by one space as ``text``, ``n_words`` and ``n_removed``.

    A word goes if it lies in a window whose words also start in a document with a smaller doc_id.
    Windows are compared as they stand in the input, never across documents, by 64-bit hashes.
    A null text has no words.  Documents without an id count as later than all others and are not
    compared among themselves; rows with equal ids are no earlier than each other.  Other columns are dropped.
    """
    ensure_importable(docs.sparkSession)
    block = (window + 1) // 2
    parts = ex.in_parts(docs)
    bits = ex.bucket_bits(parts.n_bytes / WORD_BYTES)
    n_ordered = parts.n

    def opened(table: pa.Table) -> tuple[pa.Table, Texts, Words]:
        table = table.sort_by("doc_id")
        texts = text_bytes(table["text"])
        return table, texts, words_of(texts)

    def probes(words: Words) -> tuple[ex.Sent, np.ndarray, np.ndarray]:
        """Distinct block hashes, the place where each rolling block starts, and which of them are indexed."""
        hashes, inside = word_runs(words, block)
        at = np.flatnonzero(inside)
        first = np.searchsorted(words.doc, words.doc[at])
        return ex.distinct(hashes[at], bits, False), at, (at - first) % block == 0

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        sent, _, indexed = probes(opened(table)[2])
        return ex.as_table(ex.key_rows(key[0].as_py(), 1, sent, bits, False,
                                       np.bincount(sent.places, indexed, len(sent.keys)) > 0))

    def candidates(words: Words, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of whole windows that hold a hit, given as a mask over words."""
        hashes, inside = word_runs(words, window)
        before = np.concatenate([[0], np.cumsum(hits)])
        n = len(hashes)
        near = before[window - block + 1:window - block + 1 + n] > before[:n]
        at = np.flatnonzero(inside & near)
        return at, hashes[at]

    def extend(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        words = opened(table)[2]
        sent, at, _ = probes(words)
        hits = np.zeros(len(words.doc), bool)
        hits[at] = (ex.bits_of(answers, 1) | (sent.counts > 1))[sent.places]
        part = key[0].as_py()
        whole = ex.distinct(candidates(words, hits)[1], bits, True)
        return ex.as_table([*ex.key_rows(part, 2, whole, bits, True), ex.note_row(part, 1, hits, 1 << bits)])

    def finish(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table, texts, words = opened(table)
        at, hashes = candidates(words, ex.bits_of(answers, -1))
        whole = ex.distinct(hashes, bits, True)
        ids = table["doc_id"].to_numpy()
        ranks = np.cumsum(np.diff(ids, prepend=ids[:1]) != 0) if table["doc_id"].null_count == 0 else np.zeros(len(ids), int)
        rank = ranks[words.doc[at]]
        first = np.full(len(whole.keys), len(ids) + 1)
        np.minimum.at(first, whole.places, rank)
        gone = ex.bits_of(answers, 2)[whole.places] | (first[whole.places] < rank)
        return _kept(table["doc_id"], texts, words, ex.covered(at[gone], window, len(words.doc)))

    found = ex.answered(parts.texts.groupBy("part").applyInArrow(ask, ex.KEYS),
                        lambda parts, sizes, indexed: np.repeat((sizes > 1) & indexed, sizes))
    earlier = ex.answered(
        parts.texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(extend, ex.KEYS),
        lambda parts, sizes, _: np.repeat(parts[np.cumsum(sizes) - sizes], sizes) < np.minimum(parts, n_ordered))
    return parts.texts.groupBy("part").cogroup(earlier.groupBy("part")).applyInArrow(
        finish, "doc_id long, text string, n_words long, n_removed long")


def _kept(ids: pa.ChunkedArray, texts: Texts, words: Words, removed: np.ndarray) -> pa.Table:
    """The result rows of one part: kept words joined by one space."""
    n_docs = len(ids)
    stay = ~removed
    keep = ex.covered(words.starts[stay], (words.ends - words.starts)[stay], len(texts.data))
    n_words = np.bincount(words.doc, minlength=n_docs)
    n_kept = np.bincount(words.doc[stay], minlength=n_docs)
    # Each kept word is written with a space behind it; the last space of a document is left out.
    lengths = (words.ends - words.starts)[stay] + 1
    ends = np.cumsum(lengths)
    out = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    ink = np.ones(len(out), bool)
    ink[ends - 1] = False
    out[ink] = texts.data[keep]
    sizes = np.bincount(words.doc[stay], lengths, n_docs).astype(np.int64)
    stop = np.cumsum(sizes)
    raw = out.tobytes()
    kept = [raw[e - s:max(e - s, e - 1)].decode() for s, e in zip(sizes.tolist(), stop.tolist())]
    return pa.Table.from_arrays([ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids, pa.array(kept, pa.string()),
                                 pa.array(n_words, pa.int64()), pa.array(n_words - n_kept, pa.int64())], schema=_OUT)
