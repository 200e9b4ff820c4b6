"""Packing tokenised examples into training sequences under several limits at once.

A sequence has room for so many tokens, segments and tokens that bear loss.
Every task packs its own examples, a few million tokens at a time: into the
open sequence goes the example whose needs point the way of the room left
(largest dot product), and when none fits as a whole, one is cut to fill the
sequence up.  What does not fill a sequence waits for the task's next
examples, so each task pads at most once, and cuts that last rest into
sequences of power-of-two lengths, which need no padding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.workers import ensure_importable

BLOCK_TOKENS = 3_000_000
BLOCK_PIECES = 100_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PACKED = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
_encoders: dict = {}
_libraries: dict = {}


def byte_level_encoder(path: str):
    """An encoder with the vocabulary of a byte-level BPE tokenizer file, several times as fast as the
    library that the file is for, and with the same ids."""
    import tiktoken

    if path not in _encoders:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # Printable bytes stand for themselves; the others follow from code point 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {
            chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        _encoders[path] = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _encoders[path]


def encoded(tokenizer: str, text: str) -> np.ndarray:
    """The ids of a text, special strings in it counting as such."""
    try:
        return byte_level_encoder(tokenizer).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # white space that goes on for a million characters is too much for its expression
        if tokenizer not in _libraries:
            from tokenizers import Tokenizer

            _libraries[tokenizer] = Tokenizer.from_file(tokenizer)
            _libraries[tokenizer].no_truncation()
            _libraries[tokenizer].no_padding()
        return np.array(_libraries[tokenizer].encode(text, add_special_tokens=False).ids, np.uint32)


class Limits(NamedTuple):
    """What one sequence can hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """Tokens ``[start, start + len(ids))`` of a document of ``total`` tokens; loss starts at token ``loss_from``."""

    doc_id: int | None
    total: int
    loss_from: int
    start: int
    ids: np.ndarray

    def cut(self, tokens: int, loss_tokens: int) -> tuple[Piece, Piece]:
        """The longest head within both limits, and the rest."""
        n = min(tokens, max(0, self.loss_from - self.start) + loss_tokens, len(self.ids))
        return self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:])


def pack(pieces: list[Piece], limits: Limits) -> list[list[Piece]]:
    """Sequences that hold every token of ``pieces`` once; all but the last are as full as the limits let them be."""
    sequences = []
    rest = []
    for piece in pieces:
        while len(piece.ids) >= limits.tokens or _loss(piece) > limits.loss_tokens:
            head, piece = piece.cut(limits.tokens, limits.loss_tokens)
            if len(head.ids) < limits.tokens:
                rest.append(head)
            else:
                sequences.append([head])
        if len(piece.ids):
            rest.append(piece)
    waiting = _Waiting(limits)
    for piece in rest:
        waiting.add(piece)
    while waiting.n:
        room, held = limits, []
        while waiting.n and min(room) > 0:
            piece = waiting.take(room)
            if len(piece.ids) > room.tokens or _loss(piece) > room.loss_tokens:
                piece, tail = piece.cut(room.tokens, room.loss_tokens)
                waiting.add(tail)
            held.append(piece)
            room = Limits(room.tokens - len(piece.ids), room.segments - 1, room.loss_tokens - _loss(piece))
        sequences.append(held)
    return sequences


class _Waiting:
    """Pieces in piles of equal size and equally many loss-bearing tokens, so that equal ones are weighed once."""

    def __init__(self, limits: Limits):
        self.n = 0
        self._weights = limits.tokens ** -2, limits.loss_tokens ** -2
        self._places: dict[tuple[int, int], int] = {}
        self._piles: list[list[Piece]] = []
        self._needs, self._live = np.zeros((2, 256)), np.zeros(256, bool)

    def add(self, piece: Piece) -> None:
        key = len(piece.ids), _loss(piece)
        at = self._places.setdefault(key, len(self._piles))
        if at == len(self._piles):
            self._piles.append([])
            if at == len(self._live):
                self._needs, self._live = np.tile(self._needs, 2), np.append(self._live, np.zeros(at, bool))
            self._needs[:, at] = key
        self._piles[at].append(piece)
        self._live[at] = True
        self.n += 1

    def take(self, room: Limits) -> Piece:
        """The piece whose needs point most the way of the room left, one that fits if there is any."""
        size, loss = self._needs
        value = size * (room.tokens * self._weights[0]) + loss * (room.loss_tokens * self._weights[1])
        fits = self._live & (size <= room.tokens) & (loss <= room.loss_tokens)
        at = int(np.argmax(np.where(fits if fits.any() else self._live, value, -1)))
        piece = self._piles[at].pop()
        self._live[at] = bool(self._piles[at])
        self.n -= 1
        return piece


def _loss(piece: Piece) -> int:
    return len(piece.ids) - min(max(0, piece.loss_from - piece.start), len(piece.ids))


def powers_of_two(held: list[Piece]) -> list[list[Piece]]:
    """One unfilled sequence as several whose lengths are powers of two."""
    left, out = sum(len(p.ids) for p in held), []
    held = held[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out.append([])
        while room:
            head, tail = held.pop().cut(room, room)
            room -= len(head.ids)
            out[-1].append(head)
            if len(tail.ids):
                held.append(tail)
    return out


def pack_examples(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), prompt: str | None = None) -> DataFrame:
    """One row for each piece of a document in a sequence: ``doc_id``, ``start`` and ``length`` in the
    document's tokens, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.

    A document is the ids of its whole ``text`` and then ``end_id``; a null text is empty.  With
    ``prompt``, that column's text comes first and bears no loss.  Rows with equal or no ids are packed
    as documents of their own.  ``tokenizer`` is the path of a byte-level BPE file that every executor can read.
    Other columns are dropped.
    """
    ensure_importable(docs.sparkSession)

    def rows(sequences: list[list[Piece]], first: int) -> pa.RecordBatch:
        flat = [(p, first + i, at) for i, held in enumerate(sequences)
                for p, at in zip(held, np.cumsum([0, *(len(p.ids) for p in held)]).tolist())]
        columns = [[p.doc_id for p, *_ in flat], [p.start for p, *_ in flat], [len(p.ids) for p, *_ in flat],
                   [p.ids.tobytes() for p, *_ in flat], [p.total for p, *_ in flat], [s for _, s, _ in flat], [a for *_, a in flat]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PACKED)], schema=_PACKED)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        held: list[Piece] = []
        n_held = 0
        for batch in batches:
            for doc_id, text, before in zip(batch["doc_id"], batch["text"], batch["prompt"]):
                own, head = encoded(tokenizer, text.as_py() or ""), encoded(tokenizer, before.as_py() or "")
                ids = np.concatenate([head, own, [end_id]]).astype("<u4")
                held.append(Piece(doc_id.as_py(), len(ids), len(head), 0, ids))
                n_held += len(ids)
                if n_held >= BLOCK_TOKENS or len(held) >= BLOCK_PIECES:
                    *full, held = pack(held, limits)
                    yield rows(full, number)
                    number += len(full)
                    n_held = sum(len(p.ids) for p in held)
        if held:
            *full, last = pack(held, limits)
            if sum(len(p.ids) for p in last) < limits.tokens:
                full += powers_of_two(last)
            else:
                full.append(last)
            yield rows(full, number)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       (F.col(prompt) if prompt else F.lit(None)).cast("string").alias("prompt")).mapInArrow(
        packed, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
