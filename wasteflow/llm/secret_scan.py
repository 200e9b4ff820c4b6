"""Finding secrets in texts by rules that are regular expressions.

Most texts can't match most rules.  From each rule's expression follows which
three-byte strings a match must contain; every task inverts the texts of a
batch by those trigrams, intersects and merges their lists as the rule asks,
and runs the expression on the texts that are left.  A rule that asks for no
trigram, such as a long hexadecimal number, runs on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wasteflow.functions.workers import ensure_importable
from wasteflow.llm.hashing import batches_by_bytes, text_bytes

BATCH_BYTES = 4_000_000
MOST_STRINGS = 32  # alternatives that are followed one by one


class Rule(NamedTuple):
    """A match counts if ``group`` has ``least`` characters or more.  Case matters only where the expression says so."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("private_key", "-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
)

SPANS = "array<struct<kind string, start long, end long>>"


class Need(NamedTuple):
    """Trigrams that a match contains: ``all`` of the parts or any of them.  Parts are trigrams or further needs."""

    all: bool
    parts: tuple


ANYTHING = Need(True, ())


def _trigrams(strings: set[bytes]) -> Need:
    """What a text with one of the strings contains for certain."""
    if not strings or min(map(len, strings)) < 3:
        return ANYTHING
    return Need(False, tuple(Need(True, tuple(sorted({s[i:i + 3] for i in range(len(s) - 2)}))) for s in sorted(strings)))


def _strings(node: tuple) -> set[bytes] | None:
    """All strings that a part of an expression matches, in lower case, if they are few."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).encode().lower()}
    if kind is op.IN and len(value) <= 4 and all(k is op.LITERAL for k, _ in value):
        return {chr(v).encode().lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        each = [_joined(branch) for branch in value[1]]
        return None if None in each else set().union(*each)
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        own = _joined(value[2])
        return None if own is None else own | {b""}
    return None


def _joined(nodes: list[tuple]) -> set[bytes] | None:
    strings = {b""}
    for node in nodes:
        own = _strings(node)
        if own is None or len(strings) * len(own) > MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in own}
    return strings


def _needed(nodes: list[tuple]) -> Need:
    """What a text that matches a sequence of parts contains for certain."""
    parts, strings = [], {b""}
    for node in nodes:
        own = _strings(node)
        if own is not None and len(strings) * len(own) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in own}
            continue
        parts.append(_trigrams(strings))
        strings = own if own is not None else {b""}
        kind, value = node
        if own is None and kind is op.SUBPATTERN:
            parts.append(_needed(value[-1]))
        elif own is None and kind is op.BRANCH:
            each = [_needed(branch) for branch in value[1]]
            parts.append(ANYTHING if ANYTHING in each else Need(False, tuple(each)))
        elif own is None and kind is op.MAX_REPEAT and value[0] > 0:
            parts.append(_needed(value[2]))
    parts = [p for p in (*parts, _trigrams(strings)) if p != ANYTHING]
    return Need(True, tuple(parts))


def needed_trigrams(pattern: str) -> Need:
    """The trigrams, in lower case, that every text with a match of ``pattern`` contains; ``ANYTHING`` if none is certain."""
    return _needed(list(_parser.parse(pattern)))


def _leaves(need: Need) -> set[bytes]:
    return set().union(*({p} if isinstance(p, bytes) else _leaves(p) for p in need.parts))


_LOWER = np.arange(256, dtype=np.int32)
_LOWER[65:91] += 32


class TrigramIndex:
    """For each of some trigrams, the texts that contain it, whatever the case of A-Z."""

    def __init__(self, texts: pa.Array, trigrams: list[bytes]):
        data, ends = text_bytes(texts)
        self._all = np.arange(len(texts))
        codes = np.array([int.from_bytes(t) for t in trigrams], np.int32)
        wanted = np.zeros(1 << 24, bool)
        wanted[codes] = True
        lower = _LOWER[data]
        grams = lower[:-2] << 16 | lower[1:-1] << 8 | lower[2:]
        at = np.flatnonzero(wanted[grams])
        doc = np.searchsorted(ends, at, side="right") - 1
        inside = at + 3 <= ends[doc + 1]
        at, doc = at[inside], doc[inside]
        self._lists = {t: np.unique(doc[grams[at] == code]) for t, code in zip(trigrams, codes)}

    def find(self, need: Need | bytes) -> np.ndarray:
        """The texts that contain what is needed, ascending."""
        if isinstance(need, bytes):
            return self._lists[need]
        found = self._all if need.all else self._all[:0]
        for part in need.parts:
            found = (np.intersect1d if need.all else np.union1d)(found, self.find(part))
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every row's whole ``text``.

    The matches of one rule don't overlap; those of several may.  Spans are in order of start and then of the rules, count characters
    from 0 and leave out ``end``.  A null text counts as empty, rows with equal ids are documents of their own, and other columns are dropped.
    """
    ensure_importable(docs.sparkSession)
    needs = [needed_trigrams(r.pattern) for r in rules]
    trigrams = sorted(set().union(*map(_leaves, needs)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(r.pattern, re.ASCII) for r in rules]
        for batch in batches:
            for part in batches_by_bytes(batch["text"], BATCH_BYTES):
                own = batch.slice(part.start, part.stop - part.start)
                index = TrigramIndex(own["text"], trigrams)
                spans = [[] for _ in range(len(own))]
                for i, (rule, need, pattern) in enumerate(zip(rules, needs, compiled)):
                    for doc in index.find(need).tolist():
                        spans[doc] += [(m.start(), i, m.end()) for m in pattern.finditer(own["text"][doc].as_py() or "")
                                       if m.end(rule.group) - m.start(rule.group) >= rule.least]
                rows = [[{"kind": rules[i].kind, "start": start, "end": end} for start, i, end in sorted(s)] for s in spans]
                yield pa.RecordBatch.from_arrays([own["doc_id"], pa.array(rows, _SPANS_ARROW)], ["doc_id", "spans"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(scan, f"doc_id long, spans {SPANS}")


_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
