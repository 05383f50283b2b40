import hashlib
import os

import numpy as np
import pytest

from claimlens.llm import piece_tokens, token_counts


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_encoding_agrees_with_the_library(texts, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    codec = piece_tokens.PieceCodec(model)
    more = ["a\0b", "▁a▁▁b", "<s>x</s>", "  two  spaces ", "\r\n\n", "thethethe" * 200, "😀 ١٢٣ é", "<0x0A>"]
    for text in [*(t or "" for t in texts), *more]:
        wanted = library.encode(text, add_bos=True, add_eos=True)
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == wanted
        assert codec.decode(ids) == library.decode(wanted)


def test_a_small_memory_changes_nothing(texts, model, monkeypatch):
    wanted = [piece_tokens.PieceCodec(model).encode(t or "") for t in texts[:20]]
    monkeypatch.setattr(piece_tokens, "MEMORY_CHARS", 50)
    codec = piece_tokens.PieceCodec(model)
    assert [codec.encode(t or "") for t in texts[:20]] == wanted


def test_tables_hold_ids_and_texts(docs, no_docs, model):
    whole = {(r.doc_id, tuple(r.ids), r.decoded) for r in piece_tokens.encode_documents(docs, model).collect()}
    digests = piece_tokens.token_digests(docs, model).collect()
    assert len(digests) == docs.count()
    assert {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in digests} == {
        (i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(t.encode()).hexdigest())
        for i, ids, t in whole
    }
    assert piece_tokens.encode_documents(no_docs, model).count() == 0


def plain_count(word, scores, unknown):
    """Likeliest cut of one word on its own."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[end - 1][0] + unknown * size, -best[end - 1][1] - size)]
        options += [
            (best[b][0] + scores[word[b:end]], -best[b][1] - 1) for b in range(max(0, end - 16), end) if word[b:end] in scores
        ]
        top, pieces = max(options)
        best.append((top, -pieces))
    return best[-1][1]


def test_shared_prefixes_give_the_same_counts(docs, no_docs, model):
    scores, unknown = token_counts.piece_scores(model)
    found = token_counts.count_tokens(docs, model).collect()
    assert len(found) == docs.count()
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    known = {}
    for row in found:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        for word in words:
            known[word] = known.get(word) or plain_count("▁" + word, scores, unknown)
        assert (row.n_words, row.n_tokens) == (len(words), sum(known[w] for w in words))
    assert token_counts.count_tokens(no_docs, model).count() == 0
