"""Spelling variants: words one edit apart, grouped under the much more frequent form they stand for.

One inserted or deleted letter moves a word's letter counts by a squared distance
of 1, one replaced letter by 2. Products of letter-count matrices give these
distances for whole blocks of words at a time; pairs at most two apart, of equal
or adjacent lengths, are then compared letter by letter.

To keep the blocks small, letters fall into LETTER_GROUPS groups of about equal
use. An edit changes the counts of two groups at most, so two near words agree in
all the others: for each choice of groups that may differ, a block holds the words
that agree in the rest. Blocks with more than TILE words are cut into tiles, and
every pair of tiles is compared in a task of its own, so that no pair is lost and
no task holds more than two tiles of a block.

Defined cases: a null or empty text has no words; a table without words gives no
rows; words of any length are compared, and repeated rows of `words` count as one
word with their sum. Only the named columns are read, so others cannot clash.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.scratch import Scratch
from claimlens.llm.words import mix
from claimlens.session import ship_package

#: A group of letters that no edit can all change; more groups make more, smaller blocks.
LETTER_GROUPS = 5
#: Words of a block that are compared with each other in one piece.
TILE = 1000
#: Words of several small blocks whose distances one product gives.
PRODUCT_ROWS = 256
#: Distinct words that a task counts before it hands its counts on.
COUNTED_WORDS = 300_000
#: Characters of a text that are cut into words at a time.
BLOCK_CHARS = 1_000_000
#: Longer words are compared one pair at a time.
MATRIX_LETTERS = 48

LETTERS = "A-Za-zÀ-ÿ"
_RUN = re.compile(f"[{LETTERS}]+")
_BREAK = re.compile(f"[^{LETTERS}]")


def letter_runs(text: str) -> Iterator[list[str]]:
    """The maximal runs of Latin letters of a text, A-Z in lower case, in lists of bounded size."""
    begin = 0
    while begin < len(text):
        cut = _BREAK.search(text, begin + BLOCK_CHARS)
        end = cut.start() if cut else len(text)
        # Lower-casing bytes changes A-Z alone.
        yield _RUN.findall(text[begin:end].encode().lower().decode())
        begin = end


def word_counts(docs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """(word, n): the lower-cased letter runs of all texts with `shortest` or more letters, found `fewest` times or more."""
    ship_package(docs.sparkSession)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            long_enough = [(w, n) for w, n in found.items() if len(w) >= shortest]
            found.clear()
            words, n = zip(*long_enough) if long_enough else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n, pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for runs in letter_runs(text.as_py() or ""):
                    found.update(runs)
                    if len(found) > COUNTED_WORDS:
                        yield counted()
        yield counted()

    found = docs.select(F.col("text").cast("string")).mapInArrow(counts, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def letter_groups(words: DataFrame, groups: int = LETTER_GROUPS) -> dict[int, int]:
    """The group of each letter (by code point): letters in order of use, dealt out back and forth.

    One row per distinct letter comes to the driver, so it is bounded by the alphabet.
    """
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''")
    ordered = letters.groupBy("letter").count().orderBy(F.desc("count"), "letter").collect()
    turn = [*range(groups), *reversed(range(groups))]
    return {ord(row.letter): turn[i % len(turn)] for i, row in enumerate(ordered)}


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All letters of the words after one another as code points, and each word's length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64), np.array([len(w) for w in words])


def agreeing_blocks(words: DataFrame, group_of: dict[int, int], groups: int = LETTER_GROUPS) -> DataFrame:
    """(block, word, n): each word under every block of words that it may be near to."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.fromiter(group_of, np.int64, len(group_of))
        order = np.argsort(values)
        letters, group = values[order], np.fromiter(group_of.values(), np.int64, len(group_of))[order]
        for batch in batches:
            if not len(batch):
                continue
            codes, lengths = _codes(batch.column(0).to_pylist())
            begins = np.cumsum(lengths) - lengths
            marks = mix(codes.astype(np.uint64) + np.uint64(1))
            at = np.minimum(np.searchsorted(letters, codes), len(letters) - 1)
            in_group = np.where(letters[at] == codes, group[at], codes % groups)
            # The sum of a group's letters stands for its letter counts; equal sums by chance only add work.
            sums = [np.add.reduceat(np.where(in_group == g, marks, np.uint64(0)), begins) for g in range(groups)]
            for number, kept in enumerate(combinations(range(groups), groups - 2)):
                key = np.full(len(batch), number, np.uint64)
                for g in kept:
                    key = mix(key + sums[g])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), batch.column(0), batch.column(1)], ["block", "word", "n"]
                )

    return words.select("word", "n").mapInArrow(blocks, "block long, word string, n long")


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes a of b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


class WordBlock:
    """Some words with their letter counts, to be compared in products of parts of the count matrix."""

    def __init__(self, words: list[str]):
        self.words = words
        codes, self.lengths = _codes(words)
        rows = np.repeat(np.arange(len(words)), self.lengths)
        letters, at = np.unique(codes, return_inverse=True)
        # Single precision holds squared distances exactly as long as they stay under 2 ** 24.
        exact = np.float32 if self.lengths.max(initial=0) < 2000 else np.float64
        counts = np.bincount(rows * len(letters) + at, minlength=len(words) * len(letters))
        self.counts = counts.reshape(len(words), len(letters)).astype(exact)
        self.squares = (self.counts**2).sum(axis=1)
        self.short = self.lengths <= MATRIX_LETTERS
        self.letters = np.zeros((len(words), MATRIX_LETTERS + 1), np.int32)
        column = np.arange(len(codes)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        inside = column < MATRIX_LETTERS
        self.letters[rows[inside], column[inside]] = codes[inside]

    def close(self, first: int, last: int, until: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (a, b), a < b, of rows first..last with rows first..until whose letter counts allow one edit."""
        distances = self.squares[first:last, None] + self.squares[None, first:until]
        distances -= 2 * (self.counts[first:last] @ self.counts[first:until].T)
        a, b = np.nonzero(distances <= 2)
        a, b, apart = a[a < b] + first, b[a < b] + first, distances[a, b][a < b]
        fits = np.abs(self.lengths[a] - self.lengths[b]) + apart == 2
        return a[fits], b[fits]

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the words of each pair, of equal or adjacent lengths, are one edit apart."""
        a, b = np.where(self.lengths[a] <= self.lengths[b], a, b), np.where(self.lengths[a] <= self.lengths[b], b, a)
        out = np.zeros(len(a), bool)
        short = self.short[a] & self.short[b]
        for i in np.flatnonzero(~short):
            out[i] = one_edit_apart(self.words[a[i]], self.words[b[i]])
        at = np.flatnonzero(short)
        left, right = self.letters[a[at]], self.letters[b[at]]
        longer = self.lengths[a[at]] < self.lengths[b[at]]
        replaced = (left != right).sum(axis=1) == 1
        # For an added letter: the same up to some letter, and shifted by one after it.
        ahead = np.logical_and.accumulate(left == right, axis=1).sum(axis=1)
        differs = left[:, :-1] != right[:, 1:]
        behind = np.where(differs.any(axis=1), differs.shape[1] - differs[:, ::-1].argmax(axis=1), 0)
        out[at] = np.where(longer, ahead >= behind, replaced)
        return out


def near_pairs(blocks: DataFrame, scratch: Scratch) -> DataFrame:
    """(a, a_n, b, b_n), a < b: the distinct pairs of words one edit apart that share a block."""
    crowded = scratch.save(
        blocks.groupBy("block").agg(F.count("*").alias("size")).where(F.col("size") > TILE)
        .select("block", F.ceil(F.col("size") / TILE).cast("int").alias("tiles"))
    )
    rows = blocks.join(crowded, "block", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    rows = rows.withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    # A tile meets every tile of its block, itself included, each time in a group of its own.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "block", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "word", "n"
    )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in chain(batches, [None]):
            parts = [rest] if rest is not None else []
            if batch is not None:
                parts.append(pa.Table.from_batches([batch]))
            if not parts:
                continue
            # The last group of a batch may go on in the next one.
            table = pa.concat_tables(parts).combine_chunks()
            keys = [table[c].to_numpy() for c in ("block", "low", "high")]
            begins = np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))) if len(table) else keys[0]
            ready = len(table) if batch is None else int(begins[-1]) if len(begins) else 0
            rest = table.slice(ready)
            yield from compared(table.slice(0, ready), begins[begins < ready])

    def compared(table: pa.Table, begins: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The near pairs inside each of the table's groups."""
        sizes = np.diff(np.append(begins, len(table)))
        table = table.filter(pa.array(np.repeat(sizes > 1, sizes)))
        sizes = sizes[sizes > 1]
        if not len(sizes):
            return
        group, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
        tile, mixed = table["tile"].to_numpy(), (table["low"].to_numpy() != table["high"].to_numpy())
        words, n = WordBlock(table["word"].to_pylist()), table["n"].to_numpy()
        first = 0
        while first < len(table):
            # Several small groups, or a part of a large one with all that follows in it.
            fitting = np.searchsorted(ends, first + PRODUCT_ROWS, side="right")
            last = until = int(ends[fitting - 1]) if fitting else 0
            if last <= first:
                last, until = first + PRODUCT_ROWS, int(ends[group[first]])
            a, b = words.close(first, last, until)
            fits = (group[a] == group[b]) & (~mixed[a] | (tile[a] != tile[b]))
            a, b = a[fits], b[fits]
            near = words.near(a, b)
            rows = [(words.words[i], words.words[j], n[i], n[j]) for i, j in zip(a[near], b[near])]
            rows = [(a, an, b, bn) if a < b else (b, bn, a, an) for a, b, an, bn in rows]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["a", "a_n", "b", "b_n"])
            first = last

    return (
        rows.repartition("block", "low", "high")
        .sortWithinPartitions("block", "low", "high")
        .mapInArrow(pairs, "a string, a_n long, b string, b_n long")
        .distinct()
    )


def final_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, root): where the forms of each word with one lead in the end.

    Each form is several times as frequent as the word before it, so the number of steps grows with the
    logarithm of the largest count.
    """
    onward = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = forms.select("word", F.col("form").alias("root"))
    while not (moving := roots.join(onward, "root", "left_semi")).isEmpty():
        ended = roots.join(onward, "root", "left_anti").select("word", "root")
        roots = scratch.save(moving.join(onward, "root").select("word", F.col("next").alias("root")).unionByName(ended))
    return roots


def spelling_groups(words: DataFrame, scratch: Scratch, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of `words` (word, n).

    `n_near` counts the words one edit away. The most frequent of them (of equal ones the first in code-point
    order) is the word's form if it is at least `times` as frequent; `root` is where forms lead, or the word itself.
    """
    ship_package(words.sparkSession)
    words = scratch.save(words.where("word != ''").groupBy("word").agg(F.sum("n").alias("n")))
    pairs = scratch.save(near_pairs(scratch.save(agreeing_blocks(words, letter_groups(words))), scratch))
    near = pairs.select("a", "b", "b_n").union(pairs.select("b", "a", "a_n")).toDF("word", "other", "other_n")
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("best")
    found = words.join(near.groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    much = F.col("n") * times <= -F.col("best.minus")
    found = scratch.save(
        found.select(
            "word", F.when(much, F.col("best.other")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(much, -F.col("best.minus")).alias("form_n"),
        )
    )
    roots = final_forms(found.where("form is not null"), scratch)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def group_spellings(docs: DataFrame) -> DataFrame:
    """Spelling groups of the words of seven or more letters that occur at least twice in all texts of `docs`."""
    return spelling_groups(word_counts(docs), Scratch(docs.sparkSession, "spelling-variants"))
