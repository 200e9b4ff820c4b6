"""Ranking documents for short queries by the terms they share, rare terms counting most.

Documents are reduced once to the terms that queries ask for.  Every task then
inverts its documents block by block and goes through a query's terms, the
rarest first.  A document gets an accumulator when a term first adds to its
score, until the terms left can no longer lift a new document to the k-th
best partial score; from there on only documents with an accumulator are
looked up.  Scores are exact integers, so neither blocks nor tasks change them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.functions.workers import ensure_importable
from wasteflow.llm.tables import saved

QUERY_BYTES = 4_000_000  # text of the queries that are answered together
STRETCH_BYTES = 1_000_000
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
_NO_ID = np.iinfo(np.int64).max


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, a stretch at a time: runs of letters and digits, where every character outside ASCII is a letter
    and only A-Z change to lower case."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + STRETCH_BYTES)
        end = gap.start() if gap else len(text)
        yield _TERM.findall(text[at:end].lower())
        at = end


class Queries(NamedTuple):
    """Queries by number: their ids and their terms, numbered as in ``vocabulary``."""

    ids: list[int | None]
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]


class Corpus(NamedTuple):
    """Documents with terms, terms with repeats, and for each query term the documents that hold it and its weight."""

    n_docs: int
    n_terms: int
    held: np.ndarray
    weights: np.ndarray


def _queries(items: DataFrame, texts: DataFrame) -> Queries:
    found: dict[int | None, set[bytes]] = {row.item_id: set() for row in items.collect()}
    for row in texts.collect():
        found[row.item_id].update(*terms_of(row.text.encode()))
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*found.values())))}
    return Queries(list(found), [np.array(sorted(vocabulary[t] for t in own), np.int64) for own in found.values()], vocabulary)


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_terms`` (with repeats) and the query terms of every document with any term, with their occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, terms, times = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                n, found = 0, []
                for stretch in terms_of(text.as_py()):
                    n += len(stretch)
                    found += [i for t in stretch if (i := vocabulary.get(t)) is not None]
                if n:
                    own, repeats = np.unique(np.array(found, np.int32), return_counts=True)
                    ids.append(doc_id), sizes.append(n), terms.append(own), times.append(repeats)
            ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            flat = [np.concatenate([np.zeros(0, np.int32), *x]) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *(pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in flat)],
                ["doc_id", "n_terms", "terms", "times"])

    return docs.filter("text is not null").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<int>")


def _corpus(postings: DataFrame, n_vocabulary: int) -> Corpus:
    n_docs, n_terms = postings.agg(F.count("*"), F.sum("n_terms")).first()
    held = np.zeros(n_vocabulary, np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    return Corpus(n_docs, n_terms or 0, held, weights)


class Block:
    """The inverted lists of one block of documents, with what each term adds to the score of each document."""

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus):
        self.ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
        sizes = batch["n_terms"].to_numpy()
        terms, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        docs = np.repeat(np.arange(len(self.ids)), batch["terms"].value_lengths().to_numpy())
        length = 10 + 90 * sizes * corpus.n_docs // corpus.n_terms
        adds = corpus.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[docs]))
        order = np.argsort(terms, kind="stable")
        self._docs, self._adds = docs[order], adds[order]
        self._ends = np.searchsorted(terms[order], np.arange(len(corpus.held) + 1))
        self._sums = np.zeros(len(self.ids), np.int64)

    def _list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self._ends[term], self._ends[term + 1])
        return self._docs[own], self._adds[own]

    def best(self, terms: np.ndarray, k: int, reached: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that may be among the ``k`` best, given that ``k`` others ``reached`` a score.

        ``terms`` come rarest first.
        """
        lists = [(docs, adds) for docs, adds in map(self._list, terms) if len(docs)]
        left = np.cumsum([0, *(adds.max() for _, adds in reversed(lists))])[::-1]
        sums, done = self._sums, 0
        while done < len(lists) and left[done] >= max(reached, 1):
            docs, adds = lists[done]
            sums[docs] += adds
            done += 1
            if len(sums) > k:
                reached = max(reached, int(np.partition(sums, -k)[-k]))
        live = np.flatnonzero(sums)
        for docs, adds in lists[done:]:
            at = np.minimum(np.searchsorted(docs, live), len(docs) - 1)
            sums[live] += np.where(docs[at] == live, adds[at], 0)
        scores = sums[live]
        sums[live] = 0
        good = scores >= reached
        return self.ids[live[good]], scores[good]


def _ranked(postings: DataFrame, queries: Queries, corpus: Corpus, k: int) -> DataFrame:
    """Each query's ``k`` best documents of every task."""
    rarest_first = [t[np.argsort(corpus.held[t], kind="stable")] for t in queries.terms]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in rarest_first]
        for batch in batches:
            block = Block(batch, corpus)
            for i, terms in enumerate(rarest_first):
                ids, scores = best[i]
                more = block.best(terms, k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]])
                first = np.lexsort((ids, -scores))[:k]
                best[i] = ids[first], scores[first]
        for item_id, (ids, scores) in zip(queries.ids, best):
            yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(ids), pa.int64()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                                             ["item_id", "doc_id", "score"])

    return postings.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` highest-scoring rows of ``docs`` for each item.

    A term weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``, where N documents have terms and df hold this one.  With tf occurrences
    it adds ``w * (10**9 tf div (1000 tf + 8 m))``, where m is 10 plus 90 times the document's length over the mean length.
    Each of an item's terms counts once.  Documents without a shared term have no score and are not
    returned; equal scores go by ascending doc_id, documents without an id last.  Rows of ``items`` with equal ids (or none) are
    one item with the terms of all their texts.  A null text has no terms.  Other columns are dropped.

    The terms of up to QUERY_BYTES of item text are kept in memory at once; further items take further passes over ``docs``.
    """
    ensure_importable(docs.sparkSession)
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    items = items.selectExpr("cast(item_id as long) item_id", "cast(text as string) text").distinct()
    n = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / QUERY_BYTES)
    found = []
    for i in range(max(n, 1)):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(max(n, 1))) == i)
        queries = _queries(own.select("item_id").distinct(), own.filter("text is not null"))
        postings = saved(_postings(docs, queries.vocabulary))
        found.append(_ranked(postings, queries, _corpus(postings, len(queries.vocabulary)), k))
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
