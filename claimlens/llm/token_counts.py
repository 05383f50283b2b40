"""Token counts of texts under a unigram vocabulary, with shared prefixes computed once.

A word's count is the number of pieces in its likeliest cut. The distinct words
of a block of texts form a trie: walking them in sorted order, the best score
and the number of pieces up to each position are kept for the prefix that a word
shares with the one before it, and only the rest is computed. Each word's count
is stored at its end and added up for every text that holds it.

The vocabulary is a SentencePiece model file. Where its scores are merge ranks
instead of log-probabilities, a piece's probability is taken to fall with its
rank, as word frequencies do.

Defined cases: a null or empty text has no tokens; repeated rows count alike;
equally likely cuts go to the one with fewer pieces; a character that no piece
holds counts one token per UTF-8 byte; only id and text are read, so other
columns' names cannot clash.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.piece_tokens import read_model
from claimlens.llm.words import WORD_CODES, TextBlock, hash_runs, text_blocks

_SPACE = "▁"


@functools.lru_cache(maxsize=2)
def piece_scores(model: bytes) -> tuple[dict[str, float], float]:
    """Log-probability of each piece, and of a byte that stands for part of an unknown character."""
    from sentencepiece import sentencepiece_model_pb2 as model_format

    spec = model_format.ModelProto()
    spec.ParseFromString(model)
    normal = [p for p in spec.pieces if p.type == p.NORMAL]
    if spec.trainer_spec.model_type == spec.trainer_spec.UNIGRAM:
        scores = {p.piece: p.score for p in normal}
    else:
        ranked = sorted(normal, key=lambda p: -p.score)
        total = math.log(sum(1 / (i + 2) for i in range(len(ranked))))
        scores = {p.piece: -math.log(i + 2) - total for i, p in enumerate(ranked)}
    return scores, min(scores.values()) - 10


def count_words(words: list[str], model: bytes) -> np.ndarray:
    """The number of pieces in each word's likeliest cut."""
    scores, unknown = piece_scores(model)
    longest = max(map(len, scores))
    out = np.zeros(len(words), np.int64)
    # Best score and count of pieces up to each position of the word at hand.
    best, count = [0.0], [0]
    previous = ""
    for i in sorted(range(len(words)), key=words.__getitem__):
        word = words[i]
        shared = len(os.path.commonprefix((previous, word)))
        del best[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            top, pieces = best[end - 1] + unknown * size, count[end - 1] + size
            for begin in range(max(0, end - longest), end):
                score = scores.get(word[begin:end])
                if score is not None:
                    score += best[begin]
                    if score > top or score == top and count[begin] + 1 < pieces:
                        top, pieces = score, count[begin] + 1
            best.append(top)
            count.append(pieces)
        out[i] = count[-1]
        previous = word
    return out


def count_block(block: TextBlock, model: bytes) -> np.ndarray:
    """Tokens of each text; every distinct word of the block is cut once."""
    starts = block.word_starts
    if not len(starts):
        return np.zeros(block.n, np.int64)
    _, first, which = np.unique(hash_runs(block.data, starts, WORD_CODES), return_index=True, return_inverse=True)
    ends = np.append(starts[1:], len(block.data))
    data = block.data.tobytes()
    words = [_SPACE + data[a:b].split(None, 1)[0].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    return np.diff(np.append(0, np.cumsum(count_words(words, model)[which]))[block.word_bounds])


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every whole text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, block in text_blocks(batch.column(1), 8 << 20):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(block.n_words()), pa.array(count_block(block, model))],
                    ["doc_id", "n_words", "n_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        counted, "doc_id long, n_words long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of every row of `documents`; the vocabulary defaults to the 32k pieces in TOKENIZER_DIR."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_model(spark, path))
