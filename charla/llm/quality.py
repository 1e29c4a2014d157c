"""A factorisation machine that tells well-formed documents from junk.

A document is a sparse vector of hashed words beside a few structure
statistics and its recorded length.  Each feature has a weight and a short
factor; the product of two factors weighs the pair.  The sum over all pairs is
half of (sum of factors)**2 - sum of squared factors, so scoring takes time in
proportion to the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charla.llm.words import blocks, find_words, word_hashes

WORD_BUCKETS = 1 << 15
FACTORS = 8
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\x0b\x0c", b"\n", b".", b",;:", b"!?", b"|", b"*#$%&@^~=+_<>{}[]\\", b"'\"()-/`"]
_KIND = np.full(256, len(_KINDS), np.int64)  # the rest: bytes of non-ASCII letters, and control characters
for _k, _chars in enumerate(_KINDS):
    _KIND[list(_chars)] = _k
N_KINDS = len(_KINDS) + 1
N_STATISTICS = N_KINDS + 7


@dataclass
class QualityModel:
    """Weights and factors of word buckets and statistics, and the statistics' scale."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def score(self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        """Probability of label 1 for each of n documents."""
        linear = np.bincount(rows, self.weights[features] * values, n)
        pairs = np.zeros(n)
        for factor in self.factors.T:
            part = factor[features] * values
            pairs += np.bincount(rows, part, n) ** 2 - np.bincount(rows, part * part, n)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs / 2, -30, 30)))


def words_and_statistics(data: np.ndarray, offsets: np.ndarray, recorded: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, bucket, value) of hashed words, and a table of statistics.

    Word values are square roots of counts, scaled to length 1 a document.
    ``recorded`` is the recorded number of characters, -1 if unknown.
    """
    n = len(offsets) - 1
    starts, ends, first = find_words(data, offsets)
    n_words = np.diff(first)
    doc = np.repeat(np.arange(n), n_words)
    words = word_hashes(data, starts, ends)
    again = np.bincount(doc[1:][(words[1:] == words[:-1]) & (doc[1:] == doc[:-1])], minlength=n)
    key, count = np.unique(doc * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    rows, buckets = key // WORD_BUCKETS, key % WORD_BUCKETS
    values = np.sqrt(count / np.maximum(n_words[rows], 1))

    size = np.diff(offsets)
    kinds = np.bincount(np.repeat(np.arange(n), size) * N_KINDS + _KIND[data], minlength=n * N_KINDS).reshape(n, N_KINDS)
    different = np.bincount(rows, minlength=n)
    stats = np.empty((n, N_STATISTICS))
    stats[:, :N_KINDS] = np.sqrt(kinds / np.maximum(size, 1)[:, None])
    stats[:, N_KINDS] = np.log1p(size)
    stats[:, N_KINDS + 1] = (size - kinds[:, 3] - kinds[:, 4]) / np.maximum(n_words, 1)
    stats[:, N_KINDS + 2] = different / np.maximum(n_words, 1)
    stats[:, N_KINDS + 3] = np.log1p(n_words) - np.log1p(different)
    stats[:, N_KINDS + 4] = np.log1p(np.maximum(recorded, 0))
    stats[:, N_KINDS + 5] = recorded < 0
    stats[:, N_KINDS + 6] = np.sqrt(again / np.maximum(n_words, 1))
    return rows, buckets, values, stats


def _with_statistics(rows, buckets, values, scaled):
    n = len(scaled)
    return (
        np.concatenate([rows, np.repeat(np.arange(n), N_STATISTICS)]),
        np.concatenate([buckets, WORD_BUCKETS + np.tile(np.arange(N_STATISTICS), n)]),
        np.concatenate([values, scaled.ravel()]),
    )


def _recorded(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column(2).to_numpy(zero_copy_only=False).astype(np.float64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in blocks(batches):
        rows, buckets, values, stats = words_and_statistics(data, offsets, _recorded(part))
        cut = np.searchsorted(rows, np.arange(1, len(offsets) - 1))
        packed = [pa.array([x.tobytes() for x in np.split(a, cut)], pa.binary()) for a in (buckets.astype("<i4"), values.astype("<f4"))]
        yield pa.RecordBatch.from_arrays([part.column(0), *packed, pa.array([s.tobytes() for s in stats], pa.binary())], ["label", "buckets", "values", "stats"])


def _fit(table: list, steps: int, seed: int = 1) -> QualityModel:
    """Minimise the log loss with Adam: ``steps`` batches of up to 200 documents."""
    label = np.array([r["label"] for r in table], np.float64)
    stats = np.stack([np.frombuffer(r["stats"]) for r in table])
    mean, scale = stats.mean(0), stats.std(0) + 0.05
    scaled = np.clip((stats - mean) / scale, -4, 4) / np.sqrt(N_STATISTICS)
    buckets = [np.frombuffer(r["buckets"], "<i4").astype(np.int64) for r in table]
    values = [np.frombuffer(r["values"], "<f4").astype(np.float64) for r in table]
    size = WORD_BUCKETS + N_STATISTICS
    rng = np.random.default_rng(seed)
    theta = np.concatenate([np.zeros((size, 1)), rng.normal(0, 0.05, (size, FACTORS))], 1)
    bias = float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
    m, v, step = np.zeros_like(theta), np.zeros_like(theta), 0
    while step < steps:
        for batch in np.array_split(rng.permutation(len(label)), max(1, len(label) // 200)):
            step += 1
            rows = np.repeat(np.arange(len(batch)), [len(buckets[i]) for i in batch])
            rows, features, x = _with_statistics(rows, np.concatenate([buckets[i] for i in batch]), np.concatenate([values[i] for i in batch]), scaled[batch])
            n = len(batch)
            part = theta[features, 1:] * x[:, None]
            sums = np.stack([np.bincount(rows, p, n) for p in part.T], 1)
            y = bias + np.bincount(rows, theta[features, 0] * x, n) + (sums**2).sum(1) / 2 - np.bincount(rows, (part**2).sum(1), n) / 2
            error = (1 / (1 + np.exp(-np.clip(y, -30, 30))) - label[batch]) / n
            bias -= 0.5 * error.sum()
            slope = (error[rows] * x)[:, None] * np.concatenate([np.ones((len(x), 1)), sums[rows] - part], 1)
            grad = np.stack([np.bincount(features, g, size) for g in slope.T], 1) + 1e-6 * theta
            m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
            theta -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return QualityModel(bias, theta[:, 0], theta[:, 1:], mean, scale)


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, steps: int = 400) -> QualityModel | None:
    """Fit a model on at most ``sample_rows`` labelled documents, drawn by a hash of doc_id.

    ``labels`` has doc_id and quality (0 or 1); other values, and documents
    with contradicting labels, don't count.  Returns None if nothing is
    labelled.
    """
    clear = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
    drawn = clear.filter("label = other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select("doc_id", F.col("label").cast("int"))
    rows = docs.select("doc_id", "text", _known_length(docs)).join(F.broadcast(drawn), "doc_id").select("label", F.col("text").cast("string"), "recorded")
    table = rows.mapInArrow(_features, "label int, buckets binary, values binary, stats binary").collect()
    # rows arrive in any order; a fixed one makes the model reproducible
    return _fit(sorted(table, key=lambda r: (r["stats"], r["buckets"], r["label"])), steps) if table else None


def _known_length(docs: DataFrame) -> Column:
    return (F.coalesce(F.col("n_chars").cast("double"), F.lit(-1.0)) if "n_chars" in docs.columns else F.lit(-1.0)).alias("recorded")


def _scores(batches: Iterator[pa.RecordBatch], model: QualityModel | None) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in blocks(batches):
        if model is None:
            score = np.full(part.num_rows, 0.5)
        else:
            rows, buckets, values, stats = words_and_statistics(data, offsets, _recorded(part))
            scaled = np.clip((stats - model.mean) / model.scale, -4, 4) / np.sqrt(N_STATISTICS)
            score = model.score(*_with_statistics(rows, buckets, values, scaled), part.num_rows)
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score)], ["row", "quality_score"])


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """All rows of ``docs`` with quality_score, the probability that a document is well formed.

    Whole texts are read; NULL and empty texts are scored by their statistics.
    Without a model every score is 0.5.  An existing quality_score is replaced.
    """
    row = F.struct(*[c for c in docs.columns if c != "quality_score"]).alias("row")
    rows = docs.select(row, F.col("text").cast("string").alias("text"), _known_length(docs))
    schema = T.StructType([rows.schema["row"], T.StructField("quality_score", T.DoubleType())])
    return rows.mapInArrow(partial(_scores, model=model), schema).select("row.*", "quality_score")
