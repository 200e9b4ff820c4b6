"""Grading documents with an ordinal model.

Ratings are ordered grades.  A cumulative-link model gives every document one
latent score, the sum of its features' weights, and an ascending threshold
for each step between grades; the chance of a grade above step k is the
logistic function of score minus threshold k.  Features are hashed words, the
stems of words (which inflected forms share), runs of punctuation, and how much of the text repeats the word before or is in capitals, so the model is
one array of fixed size.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wasteflow.functions.workers import ensure_importable
from wasteflow.llm.hashing import ascending, Stretches, Texts, batches_by_bytes, mixed, text_bytes, word_runs, words_of

FEATURES = 1 << 18
SAMPLE_DOCS = 8_000  # rated documents that the model is fitted on, at most about
BATCH_BYTES = 2_000_000
SURE = 6
STEM_BYTES = 4
SHARES = np.uint64(16)  # the first features are shares of a text, in eighths

# 0 for ASCII white space, 1 for other ASCII without letters and digits, 2 for all else.
_KIND = np.ones(256, np.uint8)
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 2
_KIND[[32, *range(9, 14)]] = 0


class Model(NamedTuple):
    """Feature weights, and one threshold for each step between grades."""

    weights: np.ndarray
    thresholds: list[float]


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text and the number of every distinct feature of each text."""
    kind = _KIND[texts.data]
    edge = np.diff(kind, prepend=255) != 0
    edge[texts.offsets[texts.offsets < len(kind)]] = True
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], len(kind))
    ink = kind[starts] > 0
    starts, ends = starts[ink], ends[ink]
    stretches = Stretches(texts.data, lower=True)
    hashes = stretches.hashes(starts, ends)
    longer = np.flatnonzero(ends - starts > STEM_BYTES)
    stems = ~stretches.hashes(starts[longer], starts[longer] + STEM_BYTES)
    doc = np.searchsorted(texts.offsets, starts, side="right") - 1
    n = len(texts.offsets) - 1
    again = np.bincount(doc[1:], (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1]), n) / np.maximum(1, np.bincount(doc, minlength=n))
    capitals = np.concatenate([[0], np.cumsum((texts.data >= 65) & (texts.data <= 90))])[texts.offsets]
    capitals = np.diff(capitals) / np.maximum(1, np.diff(texts.offsets))
    shares = np.concatenate([np.minimum(7, again * 8), 8 + np.minimum(7, capitals * 8)]).astype(np.uint64)
    hashed = SHARES + np.concatenate([hashes, stems]) % (np.uint64(FEATURES) - SHARES)
    pairs = ascending(np.concatenate([doc, doc[longer], np.arange(n), np.arange(n)]).astype(np.uint64) * np.uint64(FEATURES)
                      + np.concatenate([hashed, shares]))
    return (pairs // np.uint64(FEATURES)).astype(np.int64), (pairs % np.uint64(FEATURES)).astype(np.int64)


def sketch(texts: Texts) -> np.ndarray:
    """Three numbers for each text, most of which near copies share: the least hashes of its runs of five words."""
    words = words_of(texts, lower=True)
    runs, inside = word_runs(words, 5)
    owner = words.doc[:len(runs)][inside]
    out = np.tile(np.arange(len(texts.offsets) - 1), (3, 1))  # short texts share nothing
    for row, turn in zip(out, (1, 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)):
        if len(owner):
            found, at = np.unique(owner, return_index=True)
            row[found] = np.minimum.reduceat(mixed(runs[inside] * np.uint64(turn)), at).view(np.int64)
    return out.T


def near_copies(sketches: np.ndarray) -> np.ndarray:
    """A mask of rows that share a number with an earlier row.  One group of copies would else make all its words telling."""
    copy = np.zeros(len(sketches), bool)
    for column in sketches.T:
        first = np.zeros(len(column), bool)
        first[np.unique(column, return_index=True)[1]] = True
        copy |= ~first & (np.abs(column) > len(column))
    return copy


def fit(docs: list[np.ndarray], grades: np.ndarray, steps: int = 400, decay: float = 1e-6, rate: float = 0.2) -> Model:
    """Fit weights and thresholds on the feature numbers and grades (from 0) of rated documents.

    Most words of a corpus say nothing about its grades.  Only features that lie at least SURE standard errors off what
    chance would give, at any step between grades, get a weight.  Weights are never positive: a document is good until
    something speaks against it, so short ones are not rated down for what they lack.
    """
    n, levels = len(docs), int(grades.max(initial=0)) + 1
    owner = np.repeat(np.arange(n), [len(d) for d in docs])
    feature = np.concatenate(docs)
    above = (grades[:, None] > np.arange(max(1, levels - 1))).astype(float)
    rates = np.clip(above.mean(axis=0), 0.5 / n, 1 - 0.5 / n)
    held = np.bincount(feature, minlength=FEATURES)
    excess = np.stack([np.bincount(feature, (a - r)[owner], FEATURES) / np.sqrt(r * (1 - r)) for a, r in zip(above.T, rates)])
    telling = (np.abs(excess) > SURE * np.sqrt(np.maximum(held * (1 - held / n), 1))).any(axis=0)
    owner, feature = owner[telling[feature]], feature[telling[feature]]
    used, feature = np.unique(feature, return_inverse=True)
    share = np.bincount(grades, minlength=levels)[grades] ** -0.5  # rare grades count for more than their number
    share /= share.sum()
    theta = np.concatenate([np.zeros(len(used)), np.maximum.accumulate(-np.log(rates / (1 - rates)))])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        score = np.bincount(owner, theta[:len(used)][feature], n)
        error = (1 / (1 + np.exp(-np.clip(score[:, None] - theta[len(used):], -30, 30))) - above) * share[:, None]
        slope = np.concatenate([np.bincount(feature, error.sum(axis=1)[owner], len(used)) + decay * theta[:len(used)], -error.sum(axis=0)])
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        theta -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
        theta[:len(used)] = np.minimum(theta[:len(used)], 0)
        theta[len(used):].sort()
    weights = np.zeros(FEATURES, np.float32)
    weights[used] = theta[:len(used)]
    return Model(weights, theta[len(used):].tolist())


def train(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE_DOCS) -> Model | None:
    """Fit a model on documents rated in ``ratings`` (``doc_id``, ``grade`` from 0 up); None without any.

    Of contradictory ratings the lowest counts; null ids and grades are left out.  When more than ``sample`` documents are rated, a
    share of them, picked by hash of the id, is used.
    """
    ensure_importable(docs.sparkSession)
    ratings = (ratings.select(F.col("doc_id").cast("long").alias("id"), F.col("grade").cast("int").alias("rating"))
               .dropna().groupBy("id").agg(F.min("rating").alias("rating")))
    rated = ratings.count()
    ratings = ratings.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, sample / max(1, rated)) * (1 << 30)))

    @F.arrow_udf("array<int>")
    def numbers(column: pa.Array) -> pa.Array:
        doc, number = features(text_bytes(column))
        ends = np.searchsorted(doc, np.arange(len(column) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(number, pa.int32()))

    @F.arrow_udf("array<long>")
    def sketches(column: pa.Array) -> pa.Array:
        return pa.array(sketch(text_bytes(column)).tolist(), pa.list_(pa.int64()))

    # The sample is bounded, so it goes to the documents and not the other way round.
    rows = (docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
            .join(F.broadcast(ratings), "id")
            .select("id", "rating", numbers("text").alias("features"), sketches("text").alias("sketch")).toPandas())
    if rows.empty:
        return None
    rows = rows.sort_values("id", kind="stable").drop_duplicates("id")
    rows = rows[~near_copies(np.stack(rows["sketch"].to_list()))]
    return fit([np.asarray(f, np.int64) for f in rows["features"]], rows["rating"].to_numpy(np.int64))


def score(text: Column, model: Model) -> Column:
    """The latent score of every whole text; null counts as empty."""
    weights = model.weights

    @F.arrow_udf(DoubleType())
    def total(column: pa.Array) -> pa.Array:
        parts = []
        for part in batches_by_bytes(column, BATCH_BYTES):
            own = column.slice(part.start, part.stop - part.start)
            doc, number = features(text_bytes(own))
            parts.append(np.bincount(doc, weights[number], len(own)))
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return total(text)


def spotless_chance(model: Model | None) -> float:
    """The chance of the top grade for a document that nothing speaks against."""
    return 1 / (1 + math.exp(model.thresholds[-1])) if model else 1.0


def graded(docs: DataFrame, model: Model | None, score_as: str = "score", grade_as: str = "expected_grade", top_as: str = "top_chance") -> DataFrame:
    """``docs`` with three more columns: latent score, expected grade, and the chance of the top grade.

    Without a model, every document gets the score 0, no expected grade and chance 1.  Existing columns of these names are replaced.
    """
    if model is None:
        return docs.withColumns({score_as: F.lit(0.0), grade_as: F.lit(None).cast("double"), top_as: F.lit(1.0)})
    ensure_importable(docs.sparkSession)
    found = docs.withColumn(score_as, score(F.col("text").cast("string"), model))
    chances = [1 / (1 + F.exp(F.lit(t) - F.col(score_as))) for t in model.thresholds]
    return found.withColumns({grade_as: sum(chances[1:], chances[0]), top_as: chances[-1]})
