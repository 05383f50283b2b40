import base64
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimlens.llm import language_id, text_probability


def slope(loss, weight, place, step=1e-4):
    kept = weight[place]
    weight[place] = kept + step
    above = loss()
    weight[place] = kept - step
    below = loss()
    weight[place] = kept
    return (above - below) / (2 * step)


def test_recurrent_slopes():
    rng = np.random.default_rng(0)
    shapes = ((256, 48), (16, 48), (256, 48), (16, 48), (32, 2), (2,))
    reader = language_id.ByteReader(["a", "b"], [rng.normal(0, 0.3, s) for s in shapes])
    codes, wanted = np.array([list(b"hello"), list(b"world")]).T, np.array([0, 1])
    loss = lambda: -np.log(reader.letter_probabilities(codes)[0][:, np.arange(2), wanted]).mean()
    for weight, found in zip(reader.weights, reader.slopes(codes, wanted)):
        place = np.unravel_index(np.abs(found).argmax(), weight.shape)
        assert found[place] == pytest.approx(slope(loss, weight, place), rel=1e-3)


def test_languages_are_learned(spark, docs, no_docs):
    # Two made-up languages that differ in their letters.
    rows = [(i, " ".join(["abba", "baab"] * 9 if i % 2 else ["xyzz", "zyx"] * 9), "ab" if i % 2 else "xy") for i in range(60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    reader = language_id.fit_language_reader(known)
    asked = [(1, "BAAB abba ba"), (2, "zzyx 12"), (3, None), (4, ""), (5, "12 !?"), (6, "日本"), (7, "xyz" * 5000)]
    found = language_id.predict_language(spark.createDataFrame(asked, "doc_id long, text string"), reader).collect()
    names = {r.doc_id: r.lang_pred for r in found}
    assert names | {6: None} == {1: "ab", 2: "xy", 3: "und", 4: "und", 5: "und", 6: None, 7: "xy"}
    assert names[6] in ("ab", "xy") and all(0 <= r.score <= 1 for r in found)
    assert language_id.predict_language(docs, reader).count() == docs.count()
    untrained = language_id.fit_language_reader(no_docs)
    assert {r.lang_pred for r in language_id.predict_language(docs, untrained).collect()} == {"und"}


def test_held_out_languages(spark, data_dir):
    found = language_id.identify_languages(spark, f"{data_dir}/sf0.1").where("held_out")
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "lang").where("lang is not null")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def test_attention_slopes(texts, ranks):
    model = text_probability.train_attention(pa.array(texts[:9]), ranks, steps=2)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    block = next(text_probability.text_blocks(pa.array(texts[:2])))[2]
    before, given, wanted, _ = (part[:5] for part in model.rows(*text_probability.subword_ids(block, ranks)))

    def loss():
        odds, _ = model.forward(before, given)
        row, place = np.nonzero(wanted >= 0)
        return (np.log(np.exp(odds).sum(axis=2)) - np.take_along_axis(odds, wanted.clip(0)[:, :, None], 2)[:, :, 0])[row, place].mean()

    for name, found in model.slopes(before, given, wanted).items():
        place = np.unravel_index(np.abs(found).argmax(), found.shape)
        assert found[place] == pytest.approx(slope(loss, model.weights[name], place), rel=1e-3), name


def test_each_id_is_scored_once_and_only_from_those_before(texts, ranks):
    model = text_probability.train_attention(pa.array(texts[:9]), ranks, steps=20)
    ids, bounds = text_probability.subword_ids(next(text_probability.text_blocks(pa.array(texts[:12])))[2], ranks)
    _, _, wanted, text = model.rows(ids, bounds)
    assert (wanted >= 0).sum() == len(ids)
    assert np.bincount(text, (wanted >= 0).sum(axis=1)).tolist() == np.diff(bounds).tolist()
    # Scores of a text's beginnings are the running sums of one and the same scores.
    one = ids[: bounds[1]]
    running = [model.score(one[:n], np.array([0, n]))[0] for n in range(1, 40)]
    assert (np.diff(running) < 0).all()
    before, given, *_ = model.rows(one, np.array([0, len(one)]))
    odds, _ = model.forward(before, given)
    changed = given.copy()
    changed[0, 5:] = 3
    assert np.allclose(model.forward(before[:1], changed[:1])[0][0, :5], odds[0, :5], atol=1e-4)


def test_word_probabilities_agree_with_a_plain_version(docs, no_docs, ranks, scratch, monkeypatch):
    monkeypatch.setattr(text_probability, "COMMON_WORDS", 5)
    training = docs.where("doc_id % 3 != 0")
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(t for r in training.collect() for t in tokens(r.text))
    total, size = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    found = text_probability.score_texts(docs, training, ranks, scratch, train_rows=20).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(found) == docs.count()
    for r in found:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / size) for t in own))
        assert r.score < 0
    assert text_probability.score_texts(no_docs, no_docs, ranks, scratch).count() == 0


def test_subwords_count_in_all_training_texts(spark, ranks, scratch):
    subwords = [base64.b64decode(line.split()[0]) for line in ranks.splitlines()]
    *common, known, new = [w.decode() for w in subwords if re.fullmatch(rb" [a-z]{6,}", w)][-302:]
    ids = spark.range(30).toDF("doc_id")
    first = ids.orderBy(F.xxhash64("doc_id"), "doc_id").first()[0]
    rows = [(i, "a b c" if i == first else "".join(common * 2) + known) for i in range(30)]
    schema = "doc_id long, text string"
    asked = spark.createDataFrame([(1, known), (2, new)], schema)
    found = text_probability.score_texts(asked, spark.createDataFrame(rows, schema), ranks, scratch, train_rows=1)
    scores = {r.doc_id: r.score for r in found.collect()}
    assert scores[1] - scores[2] == pytest.approx(math.log10(29.5 / 0.5), abs=1e-4)


def test_a_thousand_subwords_are_told_by_those_before(spark, ranks, scratch):
    words = [line.split()[0] for line in ranks.splitlines()]
    words = [w.decode() for w in map(base64.b64decode, words) if re.fullmatch(rb" [a-z]{6,}", w)][:1000]
    # Made-up texts in which each word is always followed by the same one.
    docs = spark.createDataFrame([(i, "".join(words[i:] + words[:i])) for i in range(60)], "doc_id long, text string")
    found = text_probability.score_texts(docs, docs, ranks, scratch, train_rows=20).collect()
    assert len(found) == 60 and all(r.score > r.base_score / 2 for r in found)


def test_all_texts_train_the_attention_model(docs, texts, ranks):
    start = text_probability.train_attention(pa.array(texts[:2]), ranks, steps=5)
    trained = text_probability.train_on_all(start, docs, ranks)
    asked = text_probability.subword_ids(next(text_probability.text_blocks(pa.array(texts[20:40])))[2], ranks)
    assert trained.score(*asked).sum() > start.score(*asked).sum() + 1


def test_pipeline_stages(spark, data_dir):
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, tables)
        assert after.columns == docs.columns, name
        assert 0 < after.select("doc_id").distinct().count() <= before.count(), name
        assert after.select("doc_id", "text").subtract(before.select("doc_id", "text")).count() == 0, name
        before = after
    found = corpus_pipeline.run(spark, tables)
    assert found.count() > 0 and found.where("size(ids) < 2").count() == 0
