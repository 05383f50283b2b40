import hashlib
import os
import random

import numpy as np
import pytest

from claimlens.llm import byte_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    with open(path, "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def odd_texts(texts):
    """Texts made up for the tests: white space of all kinds, special tokens, repeats and characters of all planes."""
    rng = random.Random(8)
    spaces = [" ", "  ", "\n", " \n ", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\u200b"]
    words = ["don't", "we'LL", "x's", "été", "12½", "٣٤", "a\u0301", "日本", "😀", "!?", "aaaa", "7abc", "-x", "\U0001e6c0b", "\u088fc", "<|endoftext|>"]
    mixed = ["".join(rng.choice([rng.choice(spaces), rng.choice(words)]) for _ in range(40)) for _ in range(300)]
    planes = ["".join(chr(c) for c in range(a, a + 997) if not 0xD800 <= c < 0xE000) for a in range(0, 0x33000, 997)]
    return [*(t or "" for t in texts), *mixed, *planes, "a" * 5001, "ab" * 3000, "the" * 900, "<|endoftext|>" * 3, "<|endoftext|"]


def test_encoding_agrees_with_the_library(odd_texts, tokenizer, library):
    codec = byte_tokens.ByteCodec(tokenizer)
    found = list(codec.encode_all(odd_texts))
    assert len(found) == len(odd_texts)
    for text, ids in zip(odd_texts, found):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == wanted, text[:50]
        assert codec.decode(ids) == library.decode(wanted, skip_special_tokens=False) == text


def test_blocks_and_memory_change_nothing(odd_texts, tokenizer, monkeypatch):
    wanted = list(byte_tokens.ByteCodec(tokenizer).encode_all(odd_texts[:300]))
    monkeypatch.setattr(byte_tokens, "BLOCK_CHARS", 90)
    monkeypatch.setattr(byte_tokens, "MEMORY_CHUNKS", 30)
    assert list(byte_tokens.ByteCodec(tokenizer).encode_all(odd_texts[:300])) == wanted


def test_other_vocabularies_are_refused(tokenizer):
    with pytest.raises(ValueError):
        byte_tokens.ByteCodec(tokenizer.replace(b'"add_prefix_space":false', b'"add_prefix_space":true').replace(
            b'"add_prefix_space": false', b'"add_prefix_space": true'))


def test_tables_hold_ids_and_texts(docs, no_docs, tokenizer, spark, tmp_path):
    whole = {(r.doc_id, tuple(r.ids), r.decoded) for r in byte_tokens.encode_documents(docs, tokenizer).collect()}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digests = byte_tokens.tokenize_documents(spark, str(tmp_path)).collect()
    assert len(digests) == docs.count()
    assert {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in digests} == {
        (i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(t.encode()).hexdigest())
        for i, ids, t in whole
    }
    assert byte_tokens.encode_documents(no_docs, tokenizer).count() == 0
    assert byte_tokens.token_digests(no_docs, tokenizer).count() == 0
