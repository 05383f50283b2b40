"""Exact SentencePiece encoding of merge-type vocabularies, and decoding, without the merge loop.

Merge-type (BPE) vocabularies define an encoding by repeated merges. Instead of
merging, each word is covered by longest matches that an Aho-Corasick automaton
finds; two neighbouring tokens stand only if merging their joined text gives
just these two again, and a bitfield remembers positions from which the rest of
the word cannot be covered. The one cover whose neighbours all agree is the
encoding that merging gives.

No piece of such a vocabulary holds a word begin after another character, so
words are encoded one by one and an encoded word is remembered for the next
time it occurs, within a bound per task.

Defined cases: a null text is an empty one; an empty text is its begin and end
ids; characters that the vocabulary lacks become the ids of their UTF-8 bytes;
only id and text are read, so other columns' names cannot clash.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of remembered words per task, at most; beyond them the memory starts anew.
MEMORY_CHARS = 2_500_000
#: Texts with more characters than this are not remembered word by word.
LONGEST_REMEMBERED = 64

_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]*")


class PieceCodec:
    """Encoder and decoder for one `.model` file with merge-type pieces."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as model_format

        spec = model_format.ModelProto()
        spec.ParseFromString(model)
        normalizer = spec.normalizer_spec
        if (
            spec.trainer_spec.model_type != spec.trainer_spec.BPE
            or not spec.trainer_spec.byte_fallback
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or not normalizer.add_dummy_prefix
        ):
            raise ValueError("the model must be merge-type with byte fallback and leave texts as they are")
        normal = [(i, p) for i, p in enumerate(spec.pieces) if p.type == p.NORMAL]
        self.begin, self.end = spec.trainer_spec.bos_id, spec.trainer_spec.eos_id
        #: The id of each piece, and of each byte for characters without one, as it stands in encoded texts.
        self.encoded = {p.piece: np.uint32(i).tobytes() for i, p in normal}
        self.scores = {p.piece: p.score for _, p in normal}
        if any(_SPACE in p.lstrip(_SPACE) for p in self.encoded):
            raise ValueError("a piece of the model crosses a word begin")
        self.text = {i: p.piece.replace(_SPACE, " ").encode() for i, p in normal}
        self.bytes: dict[int, bytes] = {}
        for i, p in enumerate(spec.pieces):
            if p.type == p.BYTE:
                value = int(p.piece[3:5], 16)
                self.bytes[value], self.text[i] = np.uint32(i).tobytes(), bytes([value])
        self._compatible: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}
        self._room = MEMORY_CHARS
        self.automaton = ahocorasick.Automaton()
        for piece in self.encoded:
            # A piece that merging never reaches cannot stand in an encoding.
            if self.merge(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """The pieces that merging gives for a short text: best score first, then leftmost."""
        parts = list(text)
        left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        heap: list[tuple[float, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(parts) and (joined := parts[a] + parts[b]) in self.scores:
                heapq.heappush(heap, (-self.scores[joined], a, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, a, joined = heapq.heappop(heap)
            b = right[a]
            if not parts[a] or b >= len(parts) or parts[a] + parts[b] != joined:
                continue
            parts[a], parts[b], right[a] = joined, "", right[b]
            if right[b] < len(parts):
                left[right[b]] = a
            offer(left[a], a)
            offer(a, right[a])
        return [p for p in parts if p]

    def compatible(self, a: str, b: str) -> bool:
        """Whether merging the joined text of two tokens gives the two tokens again."""
        known = self._compatible.get((a, b))
        if known is None:
            known = self._compatible[a, b] = self._merges_apart(a, b)
        return known

    def _merges_apart(self, a: str, b: str) -> bool:
        """Merge the joined text of two tokens until a merge crosses their border or none is left."""
        score, parts, border = self.scores.get, [*a, *b], len(a)
        values = [score(x + y) for x, y in zip(parts, parts[1:])]
        while best := max((v for v in values if v is not None), default=None):
            i = values.index(best)
            if i + 1 == border:
                return False
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del values[i]
            border -= i + 1 < border
            if i:
                values[i - 1] = score(parts[i - 1] + parts[i])
            if i < len(values):
                values[i] = score(parts[i] + parts[i + 1])
        return True

    def cover(self, text: str) -> list[str]:
        """The tokens of a text, by longest matches with backtracking; unknown characters stand alone."""
        longest = [piece for _, piece in self.automaton.iter_long(text)]
        if sum(map(len, longest)) == len(text) and all(map(self.compatible, longest, longest[1:])):
            return longest
        matches: list[list[str]] = [[] for _ in text]
        for last, piece in self.automaton.iter(text):
            matches[last + 1 - len(piece)].append(piece)
        tokens: list[str] = []
        choice: list[int] = []
        failed = bytearray(len(text) // 8 + 1)
        at = 0
        option = len(matches[0]) - 1 if text else -1
        while at < len(text):
            if not matches[at]:
                # Nothing merges with an unknown character, so it separates what is before and after it.
                tokens.append(text[at])
                choice.append(-1)
                at += 1
                option = len(matches[at]) - 1 if at < len(text) else -1
                continue
            previous = tokens[-1] if tokens and choice[-1] >= 0 else None
            while option >= 0:
                piece = matches[at][option]
                after = at + len(piece)
                if not failed[after >> 3] >> (after & 7) & 1 and (previous is None or self.compatible(previous, piece)):
                    break
                option -= 1
            if option >= 0:
                tokens.append(piece)
                choice.append(option)
                at = after
                option = len(matches[at]) - 1 if at < len(text) else -1
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(tokens.pop())
                option = choice.pop() - 1
        return tokens

    def _encode_word(self, word: str) -> bytes:
        out = b"".join(self.encoded.get(t) or b"".join(self.bytes[b] for b in t.encode()) for t in self.cover(word))
        if len(word) <= LONGEST_REMEMBERED:
            self._room -= len(word)
            if self._room < 0:
                self._words.clear()
                self._compatible.clear()
                self._room = MEMORY_CHARS
            self._words[word] = out
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers, begin and end included."""
        known, parts = self._words.get, [np.uint32(self.begin).tobytes()]
        if text:
            parts.extend(known(w) or self._encode_word(w) for w in _WORD.findall(_SPACE + text.replace(" ", _SPACE)) if w)
        parts.append(np.uint32(self.end).tobytes())
        return b"".join(parts)

    @functools.cached_property
    def _surface(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all pieces after one another, and where each piece's begin and how many they are."""
        texts = [self.text.get(i, b"") for i in range(max(self.text) + 1)]
        lengths = np.array([len(t) for t in texts])
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids: the pieces' texts without the space that encoding puts first."""
        surface, begins, lengths = self._surface
        ids = np.frombuffer(ids, "<u4")
        n = lengths[ids]
        ends = np.cumsum(n)
        total = int(ends[-1]) if len(ends) else 0
        found = surface[np.repeat(begins[ids] - (ends - n), n) + np.arange(total)].tobytes()
        return found.removeprefix(b" ").decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The model file's bytes, read once on the driver from local or cluster storage."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return spark.read.format("binaryFile").load(path).first()["content"]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, decoded): the ids of every whole text and the text that they decode to."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                ids = [codec.encode(t or "") for t in part.column(1).to_pylist()]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *(len(x) // 4 for x in ids)]), pa.int32()),
                    pa.array(np.frombuffer(b"".join(ids), "<i4")),
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists, pa.array(map(codec.decode, ids), pa.string())], ["doc_id", "ids", "decoded"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encoded, "doc_id long, ids array<int>, decoded string"
    )


def token_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): what `encode_documents` gives, as digests made in its tasks."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            ids = [codec.encode(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in ids]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def tokenize_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token digests of every row of `documents`; the model defaults to the 32k pieces in TOKENIZER_DIR."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_model(spark, path))
