"""Exact byte-level BPE encoding and decoding with contiguous arrays of part ranks.

A word starts as its single bytes. An array holds its parts side by side, another
the rank of each part's merge with the next. The lowest rank is looked up again and
again; the border between its two parts is deleted and only the ranks beside it are
refreshed. The new words of about a megabyte of text lie in one array, so each step
is a few numpy operations for all of them.

White space cuts texts into chunks that encode alike wherever they stand. A chunk
is cut into words and merged when it first occurs and remembered from then on,
within a bound per task.

Defined cases: a null text is an empty one, and an empty text has no ids; the
special tokens' strings become their ids wherever they stand; texts of any length
are encoded whole; only id and text are read, so other columns' names cannot clash.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.piece_tokens import read_model
from claimlens.session import ship_package

#: Characters of text whose chunks are looked up together.
BLOCK_CHARS = 1_000_000
#: Chunks remembered per task, at most; beyond them the memory starts anew.
MEMORY_CHUNKS = 800_000

_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f" ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
_CHUNK_BORDER = re.compile(f"(?<=[^{_SPACES}]) (?=[^{_SPACES}])")
# Letters and numbers that Unicode has gained since version 16, which the vocabulary's library takes for symbols.
_NEWER = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
_LETTER, _NUMBER = rf"[\p{{L}}--[{_NEWER}]]", rf"[\p{{N}}--[{_NEWER}]]"
_SYMBOL = rf"[[^{_SPACES}\p{{L}}\p{{N}}]||[{_NEWER}]]"
_NEW_CHARACTER = re.compile(f"[{_NEWER}]")
_CONTRACTION = "'(?:[stmd]|re|ve|ll)"
_WORD = regex.compile(rf"{_CONTRACTION}| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACES}\p{{L}}\p{{N}}]+|[{_SPACES}]+")
_EXACT_WORD = regex.compile(rf"(?V1){_CONTRACTION}| ?{_LETTER}+| ?{_NUMBER}+| ?{_SYMBOL}+|[{_SPACES}]+")

_NO_MERGE = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteCodec:
    """Encoder and decoder for one `tokenizer.json` with byte-level BPE."""

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        model, cutter = spec["model"], spec["pre_tokenizer"] or {}
        if (
            model["type"] != "BPE"
            or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
            or (cutter.get("type"), cutter.get("add_prefix_space"), cutter.get("use_regex", True)) != ("ByteLevel", False, True)
            or spec["normalizer"]
            or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
        ):
            raise ValueError("the vocabulary must be plain byte-level BPE that leaves texts as they are")
        vocab = model["vocab"]
        byte_of = {c: bytes([b]) for b, c in enumerate(byte_characters())}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        texts = {i: b"".join(byte_of[c] for c in token) for token, i in vocab.items() if token not in self.added}
        texts |= {i: token.encode() for token, i in self.added.items()}
        self.size = max(texts) + 1
        self.byte_ids = np.array([vocab[c] for c in byte_of], np.int64)

        # A merge's rank is its place in the list; pairs are kept in order for binary search.
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        made = np.full(self.size, -1, np.int64)
        made[self.merged] = np.arange(len(merges))
        if (np.maximum(made[pairs // self.size], made[pairs % self.size]) >= np.arange(len(merges))).any():
            raise ValueError("a merge of the vocabulary comes before one that makes its parts")
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]

        lengths = np.array([len(texts.get(i, b"")) for i in range(self.size)])
        self._surface = np.frombuffer(b"".join(texts.get(i, b"") for i in range(self.size)), np.uint8)
        self._begins, self._lengths = np.cumsum(lengths) - lengths, lengths
        self._memory: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._ranks[at], _NO_MERGE)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each (non-empty) word, as little-endian unsigned 32-bit integers.

        All places of a word's lowest rank are merged in one step: what they
        make only takes part in merges of higher ranks. The steps per word are
        thus no more than the ranks that occur in it, however long it is.
        """
        if not words:
            return []
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks = np.full(len(parts), _NO_MERGE)
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self._rank(parts[inside], parts[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(parts):
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, begins), np.diff(np.append(begins, len(parts))))
            ended = lowest == _NO_MERGE
            if ended.any():
                done.append((word[ended], parts[ended]))
                parts, word, ranks, lowest = (x[~ended] for x in (parts, word, ranks, lowest))
            at = np.flatnonzero(ranks == lowest)
            if not len(at):
                continue
            # Equal parts in a row merge two by two from the left.
            row_begins = np.flatnonzero(np.append(True, np.diff(at) != 1))
            in_row = np.arange(len(at)) - np.repeat(row_begins, np.diff(np.append(row_begins, len(at))))
            at = at[in_row % 2 == 0]
            parts[at] = self.merged[ranks[at]]
            stays = np.ones(len(parts), bool)
            stays[at + 1] = False
            parts, word, ranks = parts[stays], word[stays], ranks[stays]
            at -= np.arange(len(at))
            beside = np.concatenate([at, at[at > 0] - 1])
            ranks[beside] = _NO_MERGE
            beside = beside[beside + 1 < len(parts)]
            beside = beside[word[beside] == word[beside + 1]]
            ranks[beside] = self._rank(parts[beside], parts[beside + 1])
        word, parts = (np.concatenate(x) for x in zip(*done))
        ids = parts[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(word, minlength=len(words))) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _chunks(self, text: str) -> Iterator[list[str]]:
        """The chunks of a text, in lists of about BLOCK_CHARS characters."""
        for span in self.special.split(text) if self.added else [text]:
            if span in self.added:
                yield [span]
                continue
            begin = 0
            while len(span) - begin > BLOCK_CHARS and (cut := _CHUNK_BORDER.search(span, begin + BLOCK_CHARS)):
                yield _CHUNK.findall(span[begin : cut.start()])
                begin = cut.start()
            yield _CHUNK.findall(span[begin:])

    def _learn(self, chunks: set[str]) -> None:
        """Remember the ids of chunks."""
        new = [c for c in chunks if c not in self._memory]
        if len(self._memory) + len(new) > MEMORY_CHUNKS:
            self._memory.clear()
            new = list(chunks)
        self._memory.update((t, np.uint32(i).tobytes()) for t, i in self.added.items())
        # Letters alone, or after a space, are one word; words are chunks of their own too.
        cut = {c: _WORD.findall(c) for c in new if c not in self.added and not c.removeprefix(" ").isalpha()}
        if _NEW_CHARACTER.search("".join(cut)):
            cut = {c: _EXACT_WORD.findall(c) for c in cut}
        words = {w for ws in cut.values() for w in ws}.union(c for c in new if c not in cut)
        words = list(words.difference(self._memory))
        self._memory.update(zip(words, self.merge_words([w.encode() for w in words])))
        known = self._memory
        known.update([(c, b"".join([known[w] for w in ws])) for c, ws in cut.items()])

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        waiting: list[tuple[bool, list[str]]] = []
        room, begun = BLOCK_CHARS, b""

        def flush() -> Iterator[bytes]:
            nonlocal begun
            self._learn({c for _, chunks in waiting for c in chunks})
            found = self._memory
            for last, chunks in waiting:
                begun += b"".join([found[c] for c in chunks])
                if last:
                    yield begun
                    begun = b""
            waiting.clear()

        for text in texts:
            for chunks in self._chunks(text):
                waiting.append((False, chunks))
                room -= sum(map(len, chunks)) if len(chunks) > 1 else 16
                if room < 0:
                    yield from flush()
                    room = BLOCK_CHARS
            waiting.append((True, []))
        yield from flush()

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, special tokens included."""
        ids = np.frombuffer(ids, "<u4")
        n = self._lengths[ids]
        ends = np.cumsum(n)
        total = int(ends[-1]) if len(ends) else 0
        return self._surface[np.repeat(self._begins[ids] - (ends - n), n) + np.arange(total)].tobytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _codec(tokenizer: bytes) -> ByteCodec:
    return ByteCodec(tokenizer)


def encode_documents(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """(doc_id, ids, decoded): the ids of every whole text and the text that they decode to."""
    ship_package(docs.sparkSession)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                ids = list(codec.encode_all(t or "" for t in part.column(1).to_pylist()))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *(len(x) // 4 for x in ids)]), pa.int32()),
                    pa.array(np.frombuffer(b"".join(ids), "<i4")),
                )
                decoded = pa.array(map(codec.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, decoded], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encoded, "doc_id long, ids array<int>, decoded string"
    )


def token_digests(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): what `encode_documents` gives, as digests made in its tasks."""
    ship_package(docs.sparkSession)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            rows = [
                (len(ids) // 4, sha(ids), sha(codec.decode(ids).encode()))
                for ids in codec.encode_all(t.as_py() or "" for t in batch.column(1))
            ]
            columns = zip(*rows) if rows else ([], [], [])
            types = (pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token digests of every row of `documents`; the vocabulary defaults to the 50k byte-level one in TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_model(spark, path))
