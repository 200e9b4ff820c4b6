"""Counting the tokens of whole texts.

Encoding is the slow part, and texts repeat words.  For a tokenizer that
drops white space, a text's tokens are those of its words, so every task cuts
its texts at white space, which also bounds what is encoded at once, has the
tokenizer encode each word it has not met yet, and adds up lengths.  No token
leaves the task.  Other tokenizers encode whole texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wasteflow.functions.workers import ensure_importable
from wasteflow.llm.hashing import batches_by_bytes, text_bytes, words_of

BATCH_BYTES = 4_000_000
KNOWN_WORDS = 4_000_000  # word lengths a Python worker remembers, 12 bytes each

_counters: dict[str, _Counter] = {}


class _Counter:
    """Token counts by one tokenizer, with the words met so far."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        one, two = (self._tokenizer.encode(t, add_special_tokens=False).ids for t in ("ab", "cd"))
        self._by_word = all(self._tokenizer.encode(t, add_special_tokens=False).ids == one + two
                            for t in ("ab cd", " ab\tcd\r\n", "ab \n\x0b\x0c cd "))
        self._words, self._lengths = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def _encoded(self, texts: list[str]) -> np.ndarray:
        return np.fromiter((len(e) for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)), np.int32, len(texts))

    def counts(self, column: pa.Array) -> np.ndarray:
        if not self._by_word:
            return self._encoded([t or "" for t in column.to_pylist()])
        texts = text_bytes(column)
        words = words_of(texts)
        met, example, places = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self._words, met)
        new = np.flatnonzero(np.append(self._words, np.uint64(0))[at] != met) if len(self._words) else np.arange(len(met))
        lengths = np.zeros(len(met), np.int32)
        if len(new) < len(met):
            old = np.setdiff1d(np.arange(len(met)), new, assume_unique=True)
            lengths[old] = self._lengths[at[old]]
        if len(new):
            raw = texts.data.tobytes()
            lengths[new] = self._encoded([raw[words.starts[i]:words.ends[i]].decode() for i in example[new]])
            if len(self._words) + len(new) > KNOWN_WORDS:
                self._words, self._lengths = met, lengths
            else:
                self._words = np.insert(self._words, at[new], met[new])
                self._lengths = np.insert(self._lengths, at[new], lengths[new])
        return np.bincount(words.doc, lengths[places], len(column)).astype(np.int64)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole ``text``; null counts as empty.

    ``tokenizer`` is the path of a tokenizer file of the tokenizers library that every executor can
    read.  Nothing is added, cut or padded; special strings in a text count as the library treats them.
    Other columns are dropped.
    """
    ensure_importable(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(tokenizer) or _counters.setdefault(tokenizer, _Counter(tokenizer))
        for batch in batches:
            for part in batches_by_bytes(batch["text"], BATCH_BYTES):
                own = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], pa.array(np.diff(text_bytes(own["text"]).offsets)), pa.array(counter.counts(own["text"]), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
