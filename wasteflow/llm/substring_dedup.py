"""Removing byte strings that occur more than once in the corpus.

Prefix-free parsing keeps this far below one entry for each byte.  A rolling
hash picks triggers, which cut the texts into phrases the same way wherever
the same bytes stand.  All strings that start in one phrase share their
trigger, so whole phrases are compared first, with the bytes their strings
have in common, then with all bytes that any of their strings covers.  What
is left are phrases at the edge of a repeat, alike in the first respect and
not in the second: their strings are compared one by one, with each other and
with those of the dictionary, which holds every repeated phrase once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wasteflow.functions.workers import ensure_importable
from wasteflow.llm import exchange as ex
from wasteflow.llm.hashing import Stretches, Texts, mixed, text_bytes

TRIGGER_BYTES = 12
REACH = 32  # a string's trigger lies among its first REACH positions
SLICE_BYTES = 2_000_000
_OUT = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()),
                  ("n_removed", pa.int64()), ("n_spans", pa.int64())])


class _Phrases:
    """The phrases of a run of texts: first and last string start, and the trigger they share."""

    def __init__(self, texts: Texts, length: int):
        self._stretches, self._length = Stretches(texts.data), length
        ends, n = texts.offsets[1:], len(texts.data)
        long_enough = np.flatnonzero(np.diff(texts.offsets) >= length)
        starts = np.flatnonzero(ex.covered(texts.offsets[long_enough],
                                           ends[long_enough] - texts.offsets[long_enough] - length + 1, n))
        least = self._stretches.rolling(TRIGGER_BYTES) & np.uint64(0xFFFFFFFF00000000)
        least |= np.arange(len(least), dtype=np.uint64)
        reach = 1
        while reach < REACH:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        trigger = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero((np.diff(trigger, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        self.first = starts[new]
        self.last = starts[np.append(new[1:], len(starts)) - 1] if len(starts) else starts
        self.trigger = trigger[new]

    def shared(self) -> np.ndarray:
        """Hashes of the bytes that all strings of a phrase have in common."""
        return self._stretches.hashes(self.trigger, self.trigger + self._length - REACH + 1)

    def whole(self, which: np.ndarray) -> np.ndarray:
        """Hashes of all bytes that strings of a phrase cover, and of where its trigger lies."""
        first, last, trigger = self.first[which], self.last[which], self.trigger[which]
        h = self._stretches.hashes(first, last + self._length)
        return mixed(h + ((trigger - first) * 64 + last - trigger + 32).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def strings(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of every single string of some phrases."""
        sizes = self.last[which] - self.first[which] + 1
        at = np.repeat(self.first[which] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return at, self._stretches.hashes(at, at + self._length)


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id``, the remaining bytes as ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    A byte goes if it lies in a string of ``length`` bytes (over 64) that also starts anywhere else, in the
    same document too.  Strings are compared as they stand in the input, within documents, by 64-bit hashes.  A null
    text is empty.  Null and repeated ids change nothing.  Other columns are dropped.
    """
    if length < 2 * REACH:
        raise ValueError(f"strings of at least {2 * REACH} bytes can be compared")
    ensure_importable(docs.sparkSession)
    parts = ex.in_parts(docs)
    bits = ex.bucket_bits(parts.n_bytes / 10)

    def slices(texts: Texts) -> Iterator[tuple[int, _Phrases]]:
        offsets, at = texts.offsets, 0
        while at < len(offsets) - 1:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
            yield int(offsets[at]), _Phrases(Texts(texts.data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]), length)
            at = end

    def opened(table: pa.Table) -> tuple[pa.Table, Texts]:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return table, text_bytes(table["text"])

    def shared_keys(texts: Texts) -> ex.Sent:
        return ex.distinct(np.concatenate([np.zeros(0, np.uint64), *(p.shared() for _, p in slices(texts))]), bits, False)

    def picked(texts: Texts, mask: np.ndarray) -> Iterator[tuple[int, _Phrases, np.ndarray]]:
        """The slices with the phrases that a mask over all phrases picks."""
        done = 0
        for start, phrases in slices(texts):
            n = len(phrases.first)
            yield start, phrases, np.flatnonzero(mask[done:done + n])
            done += n

    def whole_keys(texts: Texts, alike: np.ndarray) -> ex.Sent:
        return ex.distinct(np.concatenate([np.zeros(0, np.uint64), *(p.whole(w) for _, p, w in picked(texts, alike))]), bits, True)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        return ex.as_table(ex.key_rows(key[0].as_py(), 1, shared_keys(opened(table)[1]), bits, False))

    def compare_phrases(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        part, texts = key[0].as_py(), opened(table)[1]
        sent = shared_keys(texts)
        alike = (ex.bits_of(answers, 1) | (sent.counts > 1))[sent.places]
        return ex.as_table([*ex.key_rows(part, 2, whole_keys(texts, alike), bits, True), ex.note_row(part, 1, alike, 1 << bits)])

    def strings(texts: Texts, which: np.ndarray) -> tuple[np.ndarray, ex.Sent]:
        """Starts of the strings in some phrases, and their distinct hashes."""
        found = [(start + at, h) for start, p, w in picked(texts, which) for at, h in [p.strings(w)]]
        at = np.concatenate([np.zeros(0, np.int64), *(a for a, _ in found)])
        return at, ex.distinct(np.concatenate([np.zeros(0, np.uint64), *(h for _, h in found)]), bits, True)

    def compare_strings(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        part, texts = key[0].as_py(), opened(table)[1]
        alike = ex.bits_of(answers, -1)
        sent = whole_keys(texts, alike)
        equal, open_ = np.zeros(len(alike), bool), alike.copy()
        equal[alike] = (ex.bits_of(answers, 2) | (sent.counts > 1))[sent.places]
        # Of equal phrases, the first one in the first part that has them stands for all.
        listed = ex.bits_of(answers, 2 + ex.ANSWER)
        order = np.arange(len(sent.places))
        chosen = np.full(len(sent.keys), len(order))
        np.minimum.at(chosen, sent.places, order)
        open_[alike] = ~equal[alike] | (listed[sent.places] & (chosen[sent.places] == order))
        return ex.as_table([*ex.key_rows(part, 3, strings(texts, open_)[1], bits, True),
                            ex.note_row(part, 1, open_, 1 << bits), ex.note_row(part, 2, equal, 1 << bits)])

    def finish(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table, texts = opened(table)
        open_, equal = ex.bits_of(answers, -1), ex.bits_of(answers, -2)
        at, sent = strings(texts, open_)
        single = at[(ex.bits_of(answers, 3) | (sent.counts > 1))[sent.places]]
        whole = [(start + p.first[w], p.last[w] - p.first[w] + length) for start, p, w in picked(texts, equal)]
        starts = np.concatenate([single, *(s for s, _ in whole)])
        widths = np.concatenate([np.full(len(single), length), *(w for _, w in whole)])
        return _kept(table["doc_id"], texts, ex.covered(starts, widths, len(texts.data)))

    def repeated(_: np.ndarray, sizes: np.ndarray, __: np.ndarray | None) -> np.ndarray:
        return np.repeat(sizes > 1, sizes)

    def repeated_and_first(_: np.ndarray, sizes: np.ndarray, __: np.ndarray | None) -> np.ndarray:
        first = np.zeros(sizes.sum(), bool)
        first[np.cumsum(sizes) - sizes] = True
        return np.stack([np.repeat(sizes > 1, sizes), first])

    texts = parts.texts.groupBy("part")
    alike = ex.answered(texts.applyInArrow(ask, ex.KEYS), repeated)
    equal = ex.answered(texts.cogroup(alike.groupBy("part")).applyInArrow(compare_phrases, ex.KEYS), repeated_and_first)
    single = ex.answered(texts.cogroup(equal.groupBy("part")).applyInArrow(compare_strings, ex.KEYS), repeated)
    return texts.cogroup(single.groupBy("part")).applyInArrow(
        finish, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def _kept(ids: pa.ChunkedArray, texts: Texts, removed: np.ndarray) -> pa.Table:
    """The result rows of one part."""
    offsets = texts.offsets
    gone = np.concatenate([[0], np.cumsum(removed)])[offsets]
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    edges = offsets[offsets < len(removed)]
    begins[edges] = removed[edges]  # a run does not go on into the next document
    spans = np.concatenate([[0], np.cumsum(begins)])[offsets]
    raw, at = texts.data[~removed].tobytes(), offsets - gone
    kept = [raw[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    return pa.Table.from_arrays([ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids, pa.array(kept, pa.binary()),
                                 pa.array(np.diff(offsets)), pa.array(np.diff(gone)), pa.array(np.diff(spans))], schema=_OUT)
