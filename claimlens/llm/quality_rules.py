"""Quality rules for documents: fixed limits first, then boosted trees over document statistics.

The trees are trained here in numpy on labelled documents and flattened into
node arrays, so a batch of documents walks each tree with array lookups.
Chosen statistics are monotonic: more symbols, repeated lines, repeated words
or capitals never raise a document's score.

Defined cases: a null or empty text has no words and fails the limits; repeated
documents are judged alike; with no labels of both kinds the trees accept all
that pass the limits; columns other than the id and the text are not read, so
their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.words import LINE_CODES, TextBlock, hash_runs, mix, text_blocks, windows

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Labelled documents that the trees are fitted on, at most.
TRAIN_ROWS = 20_000
#: Documents that the trees score below this are rejected.
KEEP_SCORE = 0.5

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Statistics the trees see, with -1 where a higher value may only lower the score.
FEATURES = {
    "log_words": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "capital_share": -1,
    "exclamations_per_word": -1,
    "digits_per_char": 0,
    "words_per_line": 0,
    "stops_per_word": 0,
}


def _marks(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SYMBOLS = _marks(b"#*$%&|<>")
SPACES = _marks(b" \t\n\v\f\r")
CONTINUATION = (np.arange(256) & 0xC0) == 0x80
CAPITALS = _marks(bytes(range(65, 91)))
SMALL = _marks(bytes(range(97, 123)))
DIGITS = _marks(b"0123456789")
STOPS = _marks(b".,;:?")


def _repeat_words(block: TextBlock) -> np.ndarray:
    """Per text, the words covered by windows of WINDOW words that occur twice or more in it."""
    texts = block.word_texts()
    out = np.zeros(block.n, np.int64)
    keys = windows(block.word_hashes(), WINDOW)
    if not len(keys):
        return out
    at = np.flatnonzero(texts[: len(keys)] == texts[WINDOW - 1 :])
    keys = mix(keys[at] + texts[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    hits = at[twice]
    edge = np.zeros(len(texts) + 1, np.int32)
    np.add.at(edge, hits, 1)
    np.add.at(edge, hits + WINDOW, -1)
    covered = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
    return np.diff(np.searchsorted(covered, block.word_bounds))


def _lines(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines with a word, and those of them equal to an earlier line."""
    begins = np.zeros(len(block.data) + 1, bool)
    begins[np.flatnonzero(block.data == 10) + 1] = True
    begins[block.bounds[:-1]] = True
    starts = np.flatnonzero(begins[:-1])
    if not len(starts):
        return np.zeros(block.n, np.int64), np.zeros(block.n, np.int64)
    hashes = hash_runs(block.data, starts, LINE_CODES)
    bounds = np.searchsorted(block.word_starts, np.append(starts, len(block.data)))
    filled = np.diff(bounds) > 0
    texts = np.searchsorted(block.bounds, starts[filled], side="right") - 1
    keys = mix(hashes[filled] + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    lines = np.bincount(texts, minlength=block.n)
    return lines, lines - np.bincount(texts[first], minlength=block.n)


def statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """The base counts and the trees' features for each text of a block."""
    n_words = block.n_words()
    chars = np.diff(block.bounds) - block.count(CONTINUATION)
    lines, dup_lines = _lines(block)
    out = {
        "n_words": n_words,
        "word_chars": chars - block.count(SPACES),
        "n_symbols": block.count(SYMBOLS),
        "n_dup_lines": dup_lines,
        "n_repeat_words": _repeat_words(block),
    }
    words = np.maximum(n_words, 1)
    capitals = block.count(CAPITALS)
    return out | {
        "log_words": np.log1p(n_words),
        "chars_per_word": out["word_chars"] / words,
        "symbols_per_word": out["n_symbols"] / words,
        "dup_line_share": dup_lines / np.maximum(lines, 1),
        "repeat_share": out["n_repeat_words"] / words,
        "capital_share": capitals / np.maximum(capitals + block.count(SMALL), 1),
        "exclamations_per_word": block.count(_marks(b"!")) / words,
        "digits_per_char": block.count(DIGITS) / np.maximum(chars, 1),
        "words_per_line": n_words / np.maximum(lines, 1),
        "stops_per_word": block.count(STOPS) / words,
    }


@dataclass
class Trees:
    """Boosted regression trees as flat node arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of good quality per row of features."""
        rows, out = np.arange(len(x)), np.full(len(x), self.bias)
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                low = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            out += self.value[node]
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    directions: list[int],
    n_trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    min_rows: int = 10,
    l2: float = 1.0,
) -> Trees:
    """Gradient boosting on the logistic loss with histogram splits.

    `directions` holds -1, 0 or 1 per feature. A split on a constrained feature
    must order its two sides' values, and both sides' subtrees stay on their
    side of the midpoint, so the sum of all trees is monotonic.
    """
    nodes: list[list[float]] = []
    roots: list[int] = []
    if not len(y) or y.min() == y.max():
        bias = 0.0 if not len(y) else 4.0 * (1 if y[0] else -1)
        empty = np.zeros(0, int)
        return Trees(empty, empty, empty, empty, empty, empty, depth, bias)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
    bias = float(np.log(y.mean() / (1 - y.mean())))
    margin = np.full(len(y), bias)

    def weight(g: np.ndarray, h: np.ndarray, low: float, high: float) -> np.ndarray:
        return np.clip(-g / (h + l2), low, high)

    def gain(g: np.ndarray, h: np.ndarray, w: np.ndarray) -> np.ndarray:
        return -(g * w + 0.5 * (h + l2) * w * w)

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = grad[rows].sum(), hess[rows].sum()
        own = float(weight(g, h, low, high))
        me = len(nodes)
        nodes.append([0, np.inf, me, me, own * rate])
        best = (float(gain(g, h, own)) + 1e-6, None)
        if level < depth and len(rows) >= 2 * min_rows:
            for f, c in enumerate(cuts):
                b = binned[rows, f]
                gl = np.cumsum(np.bincount(b, grad[rows], len(c) + 1))[:-1]
                hl = np.cumsum(np.bincount(b, hess[rows], len(c) + 1))[:-1]
                nl = np.cumsum(np.bincount(b, minlength=len(c) + 1))[:-1]
                wl, wr = weight(gl, hl, low, high), weight(g - gl, h - hl, low, high)
                fine = (nl >= min_rows) & (len(rows) - nl >= min_rows) & (directions[f] * (wr - wl) >= 0)
                total = np.where(fine, gain(gl, hl, wl) + gain(g - gl, h - hl, wr), -np.inf)
                if len(total) and total.max() > best[0]:
                    k = int(total.argmax())
                    best = (float(total[k]), (f, k, float(wl[k] + wr[k]) / 2))
        if best[1] is None:
            step[rows] = own * rate
            return me
        f, k, middle = best[1]
        to_left = binned[rows, f] <= k
        left_high = middle if directions[f] > 0 else high
        left_low = middle if directions[f] < 0 else low
        right_high = middle if directions[f] < 0 else high
        right_low = middle if directions[f] > 0 else low
        left = grow(rows[to_left], level + 1, left_low, left_high)
        right = grow(rows[~to_left], level + 1, right_low, right_high)
        nodes[me] = [f, cuts[f][k], left, right, 0.0]
        return me

    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess, step = p - y, p * (1 - p), np.zeros(len(y))
        roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
        margin += step
    feature, threshold, left, right, value = zip(*nodes)
    whole = lambda v: np.array(v, np.int64)
    return Trees(
        whole(feature), np.array(threshold), whole(left), whole(right), np.array(value), whole(roots), depth, bias
    )


def document_statistics(docs: DataFrame, trees: Trees | None = None) -> DataFrame:
    """doc_id, the base counts and the features of every whole text; with `trees`, also their score."""
    columns = [*BASE, *FEATURES, *(["score"] if trees else [])]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, block in text_blocks(batch.column(1)):
                found = statistics(block)
                if trees:
                    found["score"] = trees.score(np.stack([found[f] for f in FEATURES], axis=1))
                kinds = [pa.int64() if c in BASE else pa.float64() for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), *(pa.array(found[c], k) for c, k in zip(columns, kinds))],
                    ["doc_id", *columns],
                )

    kinds = ", ".join(f"{c} {'long' if c in BASE else 'double'}" for c in columns)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        judge, f"doc_id long, {kinds}"
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(doc_id, text, _id, _quality): documents with a quality label, `rows` at most, picked by a hash of their id.

    The picked labels are few enough to broadcast, so documents are read once and not shuffled.
    """
    picked = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max("quality").cast("int").alias("_quality"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))


def fit_quality_trees(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Trees:
    """Fit the trees on the statistics of labelled documents, `train_rows` at most."""
    sample = labelled_sample(docs, labels, train_rows)
    quality = sample.select(F.col("doc_id").cast("long"), "_quality").distinct()
    rows = document_statistics(sample).join(quality, "doc_id").orderBy("doc_id").select("_quality", *FEATURES).toPandas()
    return fit_trees(rows[list(FEATURES)].to_numpy(float), rows["_quality"].to_numpy(float), list(FEATURES.values()))


def passes_limits(n_words, n_repeat_words):
    """The fixed limits, for columns and for arrays alike."""
    return ~((n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words))


def keep_good(docs: DataFrame, trees: Trees, keep_score: float = KEEP_SCORE) -> DataFrame:
    """The documents that pass the limits and the trees, with all their columns as they are."""
    at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, block in text_blocks(batch.column(at)):
                found = statistics(block)
                fine = passes_limits(found["n_words"], found["n_repeat_words"])
                fine &= trees.score(np.stack([found[f] for f in FEATURES], axis=1)) >= keep_score
                yield batch.slice(i, j - i).filter(pa.array(fine))

    return docs.mapInArrow(kept, docs.schema)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts, limits and verdict for every row of `documents`, trees fitted on `labels`."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    judged = document_statistics(docs, fit_quality_trees(docs, labels))
    fine = passes_limits(F.col("n_words"), F.col("n_repeat_words"))
    return judged.select(
        "doc_id", *BASE, (~fine).alias("base_failed"), (fine & (F.col("score") >= KEEP_SCORE)).alias("kept"), "score"
    )
