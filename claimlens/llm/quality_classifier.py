"""Text quality from n-grams: a support vector machine on features scaled by naive Bayes ratios.

Every text becomes the set of its words and word pairs, hashed. An n-gram
counts by the logarithm of how much likelier good texts are to hold it than
poor ones; a linear model with hinge loss is then fitted on these features by
dual coordinate descent, and its margin is turned into a probability on
documents kept out of the fit. A word that repeats the one before it is read as
one and the same mark, so stuttering texts share a feature whatever they repeat.

Defined cases: a null or empty text has no n-grams and gets the score of a zero
margin; repeated documents score alike; without labels of both kinds every
document scores 0.5, or the one label there is; only id and text are read, so
other columns' names cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.quality_rules import labelled_sample
from claimlens.llm.words import TextBlock, text_blocks, windows

#: Hashed n-gram features.
SPACE = 1 << 20
#: Labelled documents that the model is fitted on, at most.
TRAIN_ROWS = 8_000
#: Documents that score below this are poor.
GOOD_SCORE = 0.3

_AGAIN = np.uint64(0x5851F42D4C957F2D)


def ngram_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words and word pairs of each text: (features, where each text's begin)."""
    texts, words = block.word_texts(), block.word_hashes()
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (texts[1:] == texts[:-1])
    words = np.where(again, _AGAIN, words)
    pairs = windows(words, 2)
    inside = texts[1:] == texts[:-1]
    keys = np.concatenate([words, pairs[inside]]) % np.uint64(SPACE)
    keys = np.sort(keys.astype(np.int64) + np.concatenate([texts, texts[1:][inside]]) * SPACE)
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    return keys % SPACE, np.searchsorted(keys, np.arange(block.n + 1) * SPACE)


@dataclass
class NgramModel:
    """Weight and squared length of each feature, and how a margin becomes a probability."""

    weights: np.ndarray
    lengths: np.ndarray
    slope: float
    offset: float

    def margins(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        def total(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0.0, np.cumsum(values, dtype=np.float64))[bounds])

        return total(self.weights[features]) / np.sqrt(np.maximum(total(self.lengths[features]), 1e-9))

    def score(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(features, bounds) + self.offset, -30, 30)))


def _fit_hinge(rows: list[np.ndarray], ratio: np.ndarray, y: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Weights of a linear model with hinge loss, by dual coordinate descent over unit-length rows."""
    rng = np.random.default_rng(7)
    weights, dual = np.zeros(SPACE), np.zeros(len(rows))
    ratio = ratio.astype(np.float32)
    values = [(v := ratio[r]) / np.float32(max(np.sqrt(v @ v), 1e-9)) for r in rows]
    # The rarer class weighs more, so that both count alike.
    limit = cost * np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum()))
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            slack = y[i] * float(weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - slack, 0.0), limit[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * y[i] * values[i]
                dual[i] = new
    return weights


def _fit_probability(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton's method."""
    a, b = 1.0, 0.0
    # Slightly softened targets keep the curve finite where margins separate the classes.
    n = good.sum()
    target = np.where(good, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        h = p * (1 - p) + 1e-9
        gradient = np.array([((p - target) * margins).sum() + 1e-3 * a, (p - target).sum()])
        hessian = np.array([[(h * margins**2).sum() + 1e-3, (h * margins).sum()], [(h * margins).sum(), h.sum()]])
        move = np.linalg.solve(hessian, gradient)
        a, b = a - np.clip(move[0], -2, 2), b - np.clip(move[1], -2, 2)
        if np.abs(move).max() < 1e-6:
            break
    return float(a), float(b)


def fit_model(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 12) -> NgramModel:
    """Fit the ratios and the hinge-loss model on feature sets and their labels."""
    zeros = np.zeros(SPACE, np.float32)
    if not len(rows) or good.all() or not good.any():
        return NgramModel(zeros, zeros, 1.0, 0.0 if not len(rows) else 4.0 if good.all() else -4.0)

    def fit(part: np.ndarray) -> NgramModel:
        counts = np.zeros((2, SPACE), np.int32)
        for i in part:
            counts[0 if good[i] else 1, rows[i]] += 1
        shares = [(1 + c) / (1 + n) for c, n in zip(counts, (good[part].sum(), (~good[part]).sum()))]
        ratio = np.where(counts[0] + counts[1] > 1, np.log(shares[0] / shares[1]), 0.0)
        weights = _fit_hinge([rows[i] for i in part], ratio, np.where(good[part], 1.0, -1.0), cost, rounds)
        return NgramModel((weights * ratio).astype(np.float32), (ratio**2).astype(np.float32), 1.0, 0.0)

    order = np.random.default_rng(3).permutation(len(rows))
    out, rest = order[: len(rows) // 5], order[len(rows) // 5 :]
    if all(good[part].any() and not good[part].all() for part in (out, rest)):
        features = np.concatenate([rows[i] for i in out])
        margins = fit(rest).margins(features, np.cumsum([0, *(len(rows[i]) for i in out)]))
        slope, offset = _fit_probability(margins, good[out])
    else:
        slope, offset = 4.0, 0.0
    model = fit(order)
    model.slope, model.offset = slope, offset
    return model


def fit_ngram_classifier(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> NgramModel:
    """Fit the classifier on labelled documents, `train_rows` at most, which the driver holds as feature sets."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, block in text_blocks(batch.column(1)):
                found, bounds = ngram_sets(block)
                sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), sets, batch.column(2).slice(i, j - i)], ["id", "features", "good"]
                )

    sample = labelled_sample(docs, labels, train_rows).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("_quality")
    )
    table = sample.mapInArrow(features, "id long, features array<int>, good int").toArrow().sort_by("id")
    rows = [np.asarray(r.values) for r in table["features"]]
    return fit_model(rows, np.asarray(table["good"]) > 0)


def score_quality(docs: DataFrame, model: NgramModel) -> DataFrame:
    """(doc_id, score) for every whole text."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, block in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(model.score(*ngram_sets(block)), pa.float64())],
                    ["doc_id", "score"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scores, "doc_id long, score double"
    )


def keep_good(docs: DataFrame, model: NgramModel, good_score: float = GOOD_SCORE) -> DataFrame:
    """The documents that score `good_score` or more, with all their columns as they are."""
    at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, block in text_blocks(batch.column(at)):
                yield batch.slice(i, j - i).filter(pa.array(model.score(*ngram_sets(block)) >= good_score))

    return docs.mapInArrow(kept, docs.schema)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds


def predict_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every row of `documents`, learned from the labels outside fold 0 of 5."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_ngram_classifier(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return score_quality(docs, model).select(
        "doc_id",
        (F.coalesce(fold(F.col("doc_id"), 5), F.lit(-1)) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
