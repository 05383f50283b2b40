"""Language of a text by a bidirectional gated recurrent network over its bytes.

The network reads every word forwards and backwards, gives each byte a
probability for each language, and a document's probabilities are the mean over
all its letters. Its state starts anew with each word (and after 24 bytes of a
longer one), so a word's labels do not depend on where it stands: each distinct
word of a block of texts is read once, and counts as often as it occurs.

The network is trained here in numpy by backpropagation through time on
documents of known language.

Defined cases: a null text, or one without a letter, is `und` with score 0;
repeated documents get equal results; without any document of known language
all are `und`; ties go to the language that comes first in code point order;
only id, text and (to learn from) the language are read, so other columns'
names cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.quality_classifier import fold
from claimlens.llm.words import IS_SPACE, LOWER_WORD_CODES, TextBlock, hash_runs, text_blocks

#: Longest run of bytes that the network reads with one state.
UNIT_BYTES = 24
STATES = 16
#: Documents of known language that the network is trained on, at most.
TRAIN_ROWS = 3_000
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) + np.float32(0.5) * np.tanh(np.float32(0.5) * x)


def _read(codes: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States after each byte, for `codes` of shape (bytes, words), and what the way back needs."""
    size = len(recurrent)
    state, states, kept = np.zeros((codes.shape[1], size), np.float32), [], []
    for code in codes:
        x, h = inputs[code], state @ recurrent
        gates = _sigmoid(x[:, : 2 * size] + h[:, : 2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(x[:, 2 * size :] + reset * h[:, 2 * size :])
        kept.append((code, state, update, reset, new, h[:, 2 * size :]))
        state = new + update * (state - new)
        states.append(state)
    return np.stack(states), kept


def _read_back(slopes: np.ndarray, kept: list[tuple], inputs: np.ndarray, recurrent: np.ndarray) -> list[np.ndarray]:
    """Slopes of the input and recurrent weights, from the last byte to the first."""
    d_inputs, d_recurrent = np.zeros_like(inputs), np.zeros_like(recurrent)
    carried = np.zeros_like(kept[0][1])
    for slope, (code, state, update, reset, new, inner) in zip(slopes[::-1], kept[::-1]):
        carried = carried + slope
        d_new = carried * (1 - update) * (1 - new * new)
        d_update = carried * (state - new) * update * (1 - update)
        d_reset = d_new * inner * reset * (1 - reset)
        hidden = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        d_recurrent += state.T @ hidden
        marks = np.zeros((len(code), 256), np.float32)
        marks[np.arange(len(code)), code] = 1
        d_inputs += marks.T @ np.concatenate([d_update, d_reset, d_new], axis=1)
        carried = carried * update + hidden @ recurrent.T
    return [d_inputs, d_recurrent]


@dataclass
class ByteReader:
    """The languages and the weights: both directions' inputs and recurrence, the output layer."""

    languages: list[str]
    weights: list[np.ndarray]

    def letter_probabilities(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Language probabilities of each byte, for `codes` of shape (bytes, words)."""
        forward, there = _read(codes, *self.weights[:2])
        backward, back = _read(codes[::-1], *self.weights[2:4])
        states = np.concatenate([forward, backward[::-1]], axis=2)
        logits = states @ self.weights[4] + self.weights[5]
        p = np.exp(logits - logits.max(axis=2, keepdims=True))
        return p / p.sum(axis=2, keepdims=True), (states, there, back)

    def slopes(self, codes: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss over the letters of some words with respect to all weights."""
        p, (states, there, back) = self.letter_probabilities(codes)
        p[:, np.arange(codes.shape[1]), language] -= 1
        letters = _LETTER[codes]
        p *= (letters / max(letters.sum(), 1)).astype(np.float32)[:, :, None]
        inner = p @ self.weights[4].T
        half = inner.shape[2] // 2
        return [
            *_read_back(inner[:, :, :half], there, *self.weights[:2]),
            *_read_back(inner[::-1, :, half:], back, *self.weights[2:4]),
            np.tensordot(states, p, ([0, 1], [0, 1])),
            p.sum(axis=(0, 1)),
        ]


def word_units(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(starts, lengths) of all words of a block, long ones in units of UNIT_BYTES."""
    starts = block.word_starts
    if not len(starts):
        return starts, starts
    lengths = np.add.reduceat((~IS_SPACE[block.data]).astype(np.int32), starts)
    # A word ends with its text, even when the next text begins at once.
    pieces = -(-lengths // UNIT_BYTES)
    at = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + at * UNIT_BYTES
    return starts, np.minimum(np.repeat(lengths, pieces) - at * UNIT_BYTES, UNIT_BYTES)


def distinct_units(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start and length of each distinct unit, text and distinct unit of each unit)."""
    starts, lengths = word_units(block)
    texts = np.searchsorted(block.bounds, starts, side="right") - 1
    _, first, which = np.unique(hash_runs(block.data, starts, LOWER_WORD_CODES), return_index=True, return_inverse=True)
    return starts[first], lengths[first], texts, which


def text_probabilities(block: TextBlock, reader: ByteReader) -> np.ndarray:
    """Mean language probabilities over the letters of each text; all zero without one."""
    starts, lengths, texts, which = distinct_units(block)
    found = np.zeros((len(starts), len(reader.languages) + 1), np.float32)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        for part in np.split(own, range(8192, len(own), 8192)):
            codes = _LOWER[block.data[starts[part] + np.arange(length)[:, None]]]
            letters = _LETTER[codes]
            p, _ = reader.letter_probabilities(codes)
            found[part, :-1] = (p * letters[:, :, None]).sum(axis=0)
            found[part, -1] = letters.sum(axis=0)
    sums = np.stack([np.bincount(texts, column[which], block.n) for column in found.T], axis=1)
    return sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def train_reader(texts: pa.Array, languages: list[str], steps: int = 500, batch: int = 512) -> ByteReader:
    """Train on the words of some texts, each language as often as any other, by Adam."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages], np.int64)
    rng = np.random.default_rng(5)
    scale = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    reader = ByteReader(
        names,
        [
            *(scale(*s) for _ in range(2) for s in ((256, 3 * STATES), (STATES, 3 * STATES))),
            scale(2 * STATES, len(names)),
            np.zeros(len(names), np.float32),
        ],
    )
    # words[length][language]: the bytes of units, one per row.
    words: dict[int, dict[int, list[np.ndarray]]] = {}
    for i, _, block in text_blocks(texts):
        starts, lengths = word_units(block)
        own = label[i + np.searchsorted(block.bounds, starts, side="right") - 1]
        for length in np.unique(lengths):
            for name in np.unique(own):
                found = starts[(lengths == length) & (own == name)]
                if len(found):
                    codes = _LOWER[block.data[found[:, None] + np.arange(length)]]
                    words.setdefault(int(length), {}).setdefault(int(name), []).append(codes)
    if not words:
        return reader
    joined = {n: {k: np.concatenate(v) for k, v in by.items()} for n, by in words.items()}
    sizes = np.array(list(joined))
    share = np.array([sum(len(v) for v in joined[n].values()) * n for n in sizes], float)
    first, second = ([np.zeros_like(w) for w in reader.weights] for _ in range(2))
    for step in range(1, steps + 1):
        by = joined[int(rng.choice(sizes, p=share / share.sum()))]
        picked = [(k, v[rng.integers(0, len(v), batch // len(by) + 1)]) for k, v in by.items()]
        codes = np.concatenate([v for _, v in picked]).T
        slopes = reader.slopes(codes, np.repeat([k for k, _ in picked], [len(v) for _, v in picked]))
        rate = 0.02 * (1 - step / (steps + 1)) + 0.001
        for w, g, m, v in zip(reader.weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return reader


def fit_language_reader(docs: DataFrame, train_rows: int = TRAIN_ROWS) -> ByteReader:
    """Train on documents with a language, `train_rows` at most, picked by a hash of their id."""
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    picked = known.select(F.col("doc_id").alias("_id")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    # The picked ids are few enough to broadcast, so texts are read once and not shuffled.
    sample = known.join(F.broadcast(picked.distinct()), known["doc_id"] == picked["_id"], "left_semi")
    table = sample.select("doc_id", "text", "lang").toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    return train_reader(table["text"].combine_chunks(), table["lang"].to_pylist())


def predict_language(docs: DataFrame, reader: ByteReader) -> DataFrame:
    """(doc_id, lang_pred, score) for every whole text."""

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*reader.languages, UNKNOWN], object)
        for batch in batches:
            for i, j, block in text_blocks(batch.column(1), 8 << 20):
                p = text_probabilities(block, reader) if reader.languages else np.zeros((block.n, 1))
                plain = np.diff(np.searchsorted(np.flatnonzero(_LETTER[_LOWER[block.data]] & (block.data < 128)), block.bounds))
                unsure = np.flatnonzero(plain == 0)
                texts = batch.column(1).slice(i, j - i)
                silent = [k for k in unsure if not any(map(str.isalpha, texts[k].as_py() or ""))]
                best, score = p.argmax(axis=1), p.max(axis=1).clip(0, 1)
                if not reader.languages:
                    silent = np.arange(block.n)
                best[silent], score[silent] = len(reader.languages), 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predicted, "doc_id long, lang_pred string, score double"
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every row of `documents`, learned from those outside fold 1 of 3."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    reader = fit_language_reader(docs.where(fold(F.col("doc_id"), 3) != 1))
    held_out = F.coalesce(fold(F.col("doc_id"), 3), F.lit(-1)) == 1
    return predict_language(docs, reader).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
