"""Probability of texts under a word-count model and under a causal self-attention model.

The count model gives every word its smoothed share of all training words.
Counts cover the whole training corpus. The commonest words, a bounded number,
go to all tasks; every other word is joined with its count.

The attention model works on subword ids. A text is its lower-cased words, each
with a space before it, and one end. Ids stand in rows of 8; each is scored
once, from the ids before it in its own row and in the row before, so context
windows overlap. Each of those earlier ids proposes what follows it at that
distance, as counted in the whole training corpus, and attention weighs the
proposals. So a score looks up the wanted id alone, and its cost does not grow
with the number of outputs. The commonest ids have outputs of their own; the rest
share one with others of their kind, and their probability within it comes from
their frequency. The attention is trained here in numpy by gradients: it starts
from a sample, then every task trains it on all of its own training texts, and
the tasks' weights are averaged.

Defined cases: a null text is an empty one, which has only its end; repeated
rows score alike; without training documents the counts are zero and the
attention model is untrained; only id and text are read, so other columns' names
cannot clash.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.piece_tokens import read_model
from claimlens.llm.quality_classifier import fold
from claimlens.llm.scratch import Scratch
from claimlens.llm.words import LOWER_WORD_CODES, TextBlock, hash_runs, text_blocks

#: How the vocabulary's authors split texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose counts every task holds, at most.
COMMON_WORDS = 200_000
#: Documents that the attention model starts from, at most, before it is trained on all.
TRAIN_ROWS = 2_000

ROW, WIDTH, OUTPUTS = 8, 8, 1024
#: Subword ids that occur less often, and in short training less than this part of it, share an output with others of their kind.
OWN_COUNT, OWN_PART = 50, 1 / 500
KINDS = 8
#: How many pairs an input's values start with, spread as outputs are in all texts.
PRIOR = 4.0
BLOCK_BYTES = 3 << 20
#: Counters that are sent and added up together.
COUNTERS = 1024
BATCH_ROWS = 256
#: Rows of a step, and step size, of the training on all texts.
STEP_ROWS, RATE = 512, 0.002

_END_WORD = np.uint64(0x2545F4914F6CDD1D)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, and where each text's begin."""
    bounds = block.word_bounds + np.arange(block.n + 1)
    return np.insert(block.word_hashes(lower=True), block.word_bounds[1:], _END_WORD), bounds


def token_counts(docs: DataFrame) -> DataFrame:
    """(token, n): how often each word, and the end, occurs in all of `docs`."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, block in text_blocks(batch.column(0), BLOCK_BYTES):
                tokens, n = np.unique(text_tokens(block)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n, pa.int64())], ["token", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(counted, "token long, n long")
    return found.groupBy("token").agg(F.sum("n").alias("n"))


def common_counts(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and counts of all tokens at or above the least power of two that leaves `most` or fewer."""
    by_size = counts.groupBy(F.floor(F.log2("n")).alias("size")).count().orderBy(F.desc("size")).collect()
    least, total = 64, 0
    for size, n in by_size:
        total += n
        if total > most:
            break
        least = size
    table = counts.where(F.col("n") >= F.lit(float(2**least))).toArrow()
    tokens = table["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], table["n"].to_numpy()[order]


@functools.lru_cache(maxsize=1)
def _subwords(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
    """The encoder, which ids begin with a space, and each id's kind."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    begins = np.zeros(max(table.values()) + 2, bool)
    begins[[i for text, i in table.items() if text.startswith(b" ")]] = True
    kinds = 4 * begins
    for text, i in table.items():
        first = text.lstrip(b" ")[:1]
        kinds[i] += 0 if first.isalpha() else 1 if first.isdigit() else 2 if first < b"\x80" else 3
    return tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), begins, kinds


def subword_ids(block: TextBlock, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all texts with an end after each, and where each text's begin.

    Each distinct word of the block is encoded once.
    """
    encoder, begins, _ = _subwords(ranks)
    end = len(begins) - 1
    starts = block.word_starts
    if not len(starts):
        return np.full(block.n, end), np.arange(block.n + 1)
    _, first, which = np.unique(hash_runs(block.data, starts, LOWER_WORD_CODES), return_index=True, return_inverse=True)
    ends = np.append(starts[1:], len(block.data))
    lower = _LOWER[block.data].tobytes()
    # A text may end without a space, so a word reaches to the next one at most.
    words = [lower[a:b].split(None, 1)[0].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    ids = np.array(encoder.encode_ordinary(" " + " ".join(words)))
    at = np.append(np.flatnonzero(begins[ids]), len(ids))
    sizes = np.diff(at)[which]
    stops = np.cumsum(sizes)
    found = ids[np.repeat(at[which] - (stops - sizes), sizes) + np.arange(stops[-1])]
    bounds = np.append(0, stops)[block.word_bounds]
    return np.insert(found, bounds[1:], end), bounds + np.arange(block.n + 1)


@dataclass
class AttentionModel:
    """Output and frequency of each subword id, what follows each input, and the attention's weights.

    Inputs are the outputs' numbers, then one for a text's begin and one for nothing. `values` holds the share of each
    output among those that follow an input, in one table for each range of distances.
    """

    output: np.ndarray
    share: np.ndarray
    values: np.ndarray
    weights: dict[str, np.ndarray]

    def rows(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(previous row, row, wanted outputs, text) for rows of ROW ids; -1 wants nothing."""
        lengths = np.diff(bounds)
        n_rows = -(-lengths // ROW)
        first = np.cumsum(n_rows) - n_rows
        text = np.repeat(np.arange(len(lengths)), n_rows)
        place = np.arange(len(ids)) + np.repeat(first * ROW - bounds[:-1], lengths)
        wanted = np.full(len(text) * ROW, -1)
        wanted[place] = self.output[ids]
        given = np.full(len(wanted), OUTPUTS + 1)
        given[1:] = np.where(wanted[1:] >= 0, wanted[:-1], OUTPUTS + 1)
        given[first * ROW] = OUTPUTS
        given = given.reshape(-1, ROW)
        before = np.roll(given, 1, axis=0)
        before[first] = OUTPUTS + 1
        return before, given, wanted.reshape(-1, ROW), text

    def attention(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How much each place of the rows attends to every place of the row before and its own; queries and keys."""
        query, key = self.weights["query"].take(codes[:, ROW:], axis=0), self.weights["key"].take(codes, axis=0)
        found = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
        found += self.weights["distance"][_DISTANCE] + _AHEAD
        nothing = codes > OUTPUTS
        if nothing.any():
            found += (nothing * np.float32(-1e4))[:, None, :]
        # A bound instead of each row's maximum keeps the exponentials finite in one pass.
        np.exp(np.minimum(found, np.float32(60), out=found), out=found)
        found *= 1 / (_total(found) + np.float32(1e-30))
        return found, query, key

    def forward(self, before: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of every output at each place of the rows, and the attention."""
        codes = np.concatenate([before, given], axis=1)
        attention, _, _ = self.attention(codes)
        values = self.values.reshape(-1, OUTPUTS)
        mixed = [(a[:, None, :] @ values[_TABLE // OUTPUTS + c])[:, 0] for a, c in zip(attention, codes)]
        return np.log(np.array(mixed)), attention

    def slopes(self, before: np.ndarray, given: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss with respect to all weights."""
        codes = np.concatenate([before, given], axis=1)
        attention, query, key = self.attention(codes)
        value = self.values.take(_cells(codes, wanted))
        real = wanted >= 0
        weight = (real / max(real.sum(), 1)).astype(np.float32)[:, :, None]
        value *= weight / _total(attention * value)
        scores = np.subtract(weight, value, out=value) * attention
        return {
            "distance": np.bincount(_DISTANCE.ravel(), scores.sum(axis=0).ravel(), 2 * ROW).astype(np.float32),
            "query": _by_code(codes[:, ROW:], scores @ key),
            "key": _by_code(codes, np.ascontiguousarray(scores.transpose(0, 2, 1)) @ query),
        }

    def score(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log10 probability of each text."""
        before, given, wanted, text = self.rows(ids, bounds)
        total = np.zeros(len(given))
        # Few rows at a time stay in the processor's cache.
        for at in range(0, len(given), BATCH_ROWS):
            part = slice(at, at + BATCH_ROWS)
            codes = np.concatenate([before[part], given[part]], axis=1)
            found = self.values.take(_cells(codes, wanted[part]))
            found *= self.attention(codes)[0]
            total[part] = np.where(wanted[part] >= 0, np.log(_total(found))[:, :, 0], 0).sum(axis=1, dtype=float)
        n = len(bounds) - 1
        inside = np.bincount(np.repeat(np.arange(n), np.diff(bounds)), self.share[ids], n)
        return np.bincount(text, total, n) / np.log(10) + inside

    def count_pairs(self, ids: np.ndarray, bounds: np.ndarray, pairs: np.ndarray) -> None:
        """Add to `pairs` how often each output follows each input, by distance."""
        before, given, wanted, _ = self.rows(ids, bounds)
        place, earlier = np.nonzero(_AHEAD == 0)
        for at in range(0, len(given), BATCH_ROWS):
            part = slice(at, at + BATCH_ROWS)
            codes = np.concatenate([before[part], given[part]], axis=1)
            later = wanted[part].take(place, axis=1)
            cells = codes.take(earlier, axis=1) * OUTPUTS + later + _TABLE[place, earlier]
            # What has no output goes to the last cell, where it follows nothing.
            cells[later < 0] = len(pairs) - 1
            np.add.at(pairs, cells.ravel(), 1)

    def with_pairs(self, pairs: np.ndarray, less: int = 0) -> AttentionModel:
        """This model with its values from counted pairs.

        `less` is taken off each count: a text that is itself among those counted must not speak for itself.
        """
        n = pairs.reshape(-1, OUTPUTS + 2, OUTPUTS)
        every = n[0, : OUTPUTS + 1].sum(axis=0) + 0.5
        values = np.maximum(n - less, 0) + (PRIOR * every / every.sum())
        values /= np.maximum(n.sum(axis=2, keepdims=True) - less, 0) + PRIOR
        return AttentionModel(self.output, self.share, values.astype(np.float32), self.weights)


def _total(values: np.ndarray) -> np.ndarray:
    """Sums over the last axis, as one flat product."""
    return (values.reshape(-1, 2 * ROW) @ np.ones(2 * ROW, values.dtype)).reshape(*values.shape[:2], 1)


def _cells(codes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where the values of the wanted outputs stand, for each place that they may attend to."""
    found = (codes * OUTPUTS)[:, None, :] + _TABLE
    found += np.maximum(wanted, 0)[:, :, None]
    return found


def _by_code(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the values of each input."""
    place = codes[:, :, None] * WIDTH + np.arange(WIDTH)
    found = np.bincount(place.ravel(), values.ravel(), (OUTPUTS + 2) * WIDTH)
    return found.reshape(-1, WIDTH).astype(np.float32)


class Adam:
    """Steps along slopes, scaled by their running mean and spread."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.step = weights, 0
        self.first, self.second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    def move(self, slopes: dict[str, np.ndarray], rate: float) -> None:
        self.step += 1
        for name, g in slopes.items():
            self.first[name] += 0.1 * (g - self.first[name])
            self.second[name] += 0.01 * (g * g - self.second[name])
            move = self.first[name] / (1 - 0.9**self.step) / (np.sqrt(self.second[name] / (1 - 0.99**self.step)) + 1e-7)
            self.weights[name] -= (rate * move).astype(np.float32)


#: How far a place of a row is after each place of the row before and its own; what lies ahead is shut out.
_DISTANCE = np.arange(ROW)[:, None] + ROW - np.arange(2 * ROW)
_AHEAD = np.where(_DISTANCE < 0, np.float32(-1e4), np.float32(0))
_DISTANCE = np.maximum(_DISTANCE, 0)
#: Where the values for each distance begin: distances from one power of two to the next share a table.
_TABLE = np.log2(_DISTANCE + 1).astype(int) * (OUTPUTS + 2) * OUTPUTS
PAIRS = (int(np.log2(2 * ROW)) + 1) * (OUTPUTS + 2) * OUTPUTS


def subword_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(ids): the subword ids of each text and its end, as 32-bit integers."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, block in text_blocks(batch.column(0), BLOCK_BYTES):
                ids, bounds = subword_ids(block, ranks)
                ids = ids.astype(np.int32)
                found = [ids[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["ids"])

    return docs.select(F.col("text").cast("string")).mapInArrow(encoded, "ids binary")


def _id_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some texts at a time, and where each text's begin."""
    for batch in batches:
        for at in range(0, len(batch), 1024):
            texts = batch.column(0).slice(at, 1024).to_pylist()
            yield np.frombuffer(b"".join(texts), np.int32), np.cumsum([0, *map(len, texts)]) // 4


def _summed(ids: DataFrame, count: Callable[[np.ndarray, np.ndarray, np.ndarray], None], size: int) -> np.ndarray:
    """The sum over all tasks of `size` counters, to which `count` adds each block of texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-size // COUNTERS) * COUNTERS, np.int64)
        for block in _id_blocks(batches):
            count(*block, total[:size])
        yield from runs(enumerate(total.reshape(-1, COUNTERS)), np.int64)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, n in zip(*(c.to_pylist() for c in batch.columns)):
                total[place] = total.get(place, 0) + np.frombuffer(n, np.int64)
        yield from runs(total.items(), np.float32)

    def runs(counters: Iterable[tuple[int, np.ndarray]], kind: type) -> Iterator[pa.RecordBatch]:
        for place, n in counters:
            if n.any():
                yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([n.astype(kind).tobytes()])], ["place", "n"])

    # Counters travel in runs, which are far fewer rows than the counters.
    schema = "place int, n binary"
    found = ids.mapInArrow(counted, schema).repartition("place").mapInArrow(added, schema).toArrow()
    total = np.zeros((-(-size // COUNTERS), COUNTERS))
    for place, n in zip(*(c.to_pylist() for c in found.columns)):
        total[place] = np.frombuffer(n, np.float32)
    return total.ravel()[:size]


def subword_counts(ids: DataFrame, ranks: bytes) -> np.ndarray:
    """How often each subword id, and the end, occurs in all of `ids`."""

    def count(ids: np.ndarray, bounds: np.ndarray, total: np.ndarray) -> None:
        total += np.bincount(ids, minlength=len(total))

    return _summed(ids, count, len(_subwords(ranks)[1]))


def train_attention(
    texts: pa.Array, ranks: bytes, steps: int = 1500, batch: int = 192, counts: np.ndarray | None = None
) -> AttentionModel:
    """Train on random rows of whole texts, by Adam; frequencies are `counts`, or those of the texts' own ids."""
    _, begins, kinds = _subwords(ranks)
    found = [subword_ids(block, ranks) for _, _, block in text_blocks(texts, BLOCK_BYTES)]
    if counts is None:
        counts = np.bincount(np.concatenate([ids for ids, _ in found] or [np.zeros(0, int)]), minlength=len(begins))
    end = len(begins) - 1
    order = np.argsort(-counts, kind="stable")
    # The end always has an output of its own.
    common = counts[order] >= max(1, min(OWN_COUNT, counts.sum() * OWN_PART))
    own = [end, *order[(order != end) & common][: OUTPUTS - KINDS - 1]]
    output = kinds.astype(np.int64)
    output[own] = KINDS + np.arange(len(own))
    share = np.log10((counts + 0.5) / np.bincount(output, counts + 0.5)[output])
    rng = np.random.default_rng(9)
    weights = {
        **{name: rng.normal(0, 0.1, (OUTPUTS + 2, WIDTH)).astype(np.float32) for name in ("query", "key")},
        "distance": (-0.5 * np.arange(2 * ROW)).astype(np.float32),
    }
    pairs = np.zeros(PAIRS, np.int64)
    model = AttentionModel(output, share, pairs, weights)
    for block in found:
        model.count_pairs(*block, pairs)
    if not found:
        return model.with_pairs(pairs)
    model = model.with_pairs(pairs, less=1)
    before, given, wanted, _ = (np.concatenate(part) for part in zip(*(model.rows(*f) for f in found)))
    adam = Adam(weights)
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(given), batch)
        rate = 0.01 * min(1, step / 50) * (1 - step / (steps + 1)) + 1e-4
        adam.move(model.slopes(before[rows], given[rows], wanted[rows]), rate)
    return model.with_pairs(pairs)


def train_on_all(model: AttentionModel, docs: DataFrame, ranks: bytes, ids: DataFrame | None = None) -> AttentionModel:
    """`model` trained further on every text of `docs`; `ids` may give their `subword_texts`, if they are stored.

    What follows each input is counted in all texts. Then each task trains the attention once over its own texts;
    the mean of the tasks' weights counts each task by its rows.
    """
    ids = subword_texts(docs, ranks) if ids is None else ids
    pairs = _summed(ids, AttentionModel(model.output, model.share, model.values[:0], model.weights).count_pairs, PAIRS)
    start = model.with_pairs(pairs, less=1)
    model = model.with_pairs(pairs)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = AttentionModel(start.output, start.share, start.values, {k: v.copy() for k, v in start.weights.items()})
        adam, rng, rows = Adam(own.weights), np.random.default_rng(9), 0
        for block in _id_blocks(batches):
            before, given, wanted, _ = own.rows(*block)
            order = rng.permutation(len(given))
            for at in range(0, len(order), STEP_ROWS):
                part = order[at : at + STEP_ROWS]
                adam.move(own.slopes(before[part], given[part], wanted[part]), RATE)
            rows += len(given)
        if rows:
            flat = np.concatenate([v.ravel() for v in own.weights.values()]).astype(float)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat))), pa.array(flat * rows), pa.array(np.full(len(flat), rows))],
                ["place", "total", "n"],
            )

    found = ids.mapInArrow(trained, "place long, total double, n long")
    mean = found.groupBy("place").agg((F.sum("total") / F.sum("n")).alias("value")).toArrow().sort_by("place")
    if not len(mean):
        return model
    parts = np.split(mean["value"].to_numpy().astype(np.float32), np.cumsum([v.size for v in model.weights.values()])[:-1])
    weights = {k: part.reshape(v.shape) for (k, v), part in zip(model.weights.items(), parts)}
    return AttentionModel(model.output, model.share, model.values, weights)


def score_texts(docs: DataFrame, training: DataFrame, ranks: bytes, scratch: Scratch, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every whole text of `docs`."""
    picked = training.select(F.col("doc_id").alias("_id")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    # The picked ids are few enough to broadcast, so texts are read once and not shuffled.
    sample = training.join(F.broadcast(picked.distinct()), training["doc_id"] == picked["_id"], "left_semi")
    texts = sample.select("doc_id", "text").toArrow().sort_by("doc_id")["text"].combine_chunks()
    ids = scratch.save(subword_texts(training, ranks))
    model = train_on_all(train_attention(texts, ranks, counts=subword_counts(ids, ranks)), training, ranks, ids)
    scratch.drop(ids)

    counts = scratch.save(token_counts(training))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = np.log10(total + 0.5 * (distinct + 1))
    common, known = common_counts(counts, COMMON_WORDS)
    common, known = np.append(common, np.uint64(2**64 - 1)), np.append(known, 0)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for i, j, block in text_blocks(batch.column(1), BLOCK_BYTES):
                tokens, bounds = text_tokens(block)
                text = np.repeat(np.arange(block.n), np.diff(bounds))
                at = np.searchsorted(common, tokens)
                met = common[at] == tokens
                base = np.bincount(text[met], np.log10(known[at[met]] + 0.5) - size, block.n)
                rare = np.append(0, np.cumsum(~met))[bounds]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row + np.arange(block.n)),
                        batch.column(0).slice(i, j - i),
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.array(np.bincount(text[met], minlength=block.n), pa.int64()),
                        pa.array(base.astype(float)),
                        pa.array(model.score(*subword_ids(block, ranks))),
                        pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(tokens[~met].view(np.int64))),
                    ],
                    ["row", "doc_id", "n_tokens", "n_common", "base_common", "score", "rare"],
                )
                row += block.n

    schema = "row long, doc_id long, n_tokens long, n_common long, base_common double, score double, rare array<long>"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = scratch.save(texts.mapInArrow(scored, schema))
    rare = found.select("row", F.explode("rare").alias("token")).join(counts, "token", "left")
    n = F.coalesce("n", F.lit(0))
    rare = rare.groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(n + 0.5) - F.lit(float(size))).alias("base_rare")
    )
    return found.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_common") + F.coalesce("base_rare", F.lit(0.0))).alias("base_score"),
        "score",
    )


def score_documents(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Log10 probabilities of every row of `documents`, learned from those outside fold 1 of 5."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    training = docs.where(fold(F.col("doc_id"), 5) != 1)
    scores = score_texts(docs, training, read_model(spark, path), Scratch(spark, "text-probability"))
    held_out = F.coalesce(fold(F.col("doc_id"), 5), F.lit(-1)) == 1
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
