from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import quality_classifier, quality_rules
from .conftest import WORD


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 8)}
    lines, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in lines
            lines.add(line)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, repeated, len(covered)


def test_statistics_agree_with_a_plain_version(docs):
    found = quality_rules.document_statistics(docs).select("doc_id", *quality_rules.BASE).collect()
    wanted = [(r.doc_id, *plain_statistics(r.text)) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 3))
    good = (x[:, 0] < 0.5) ^ (rng.random(2000) < 0.1)
    trees = quality_rules.fit_trees(x, good.astype(float), [-1, 0, 1])
    assert ((trees.score(x) > 0.5) == (x[:, 0] < 0.5)).mean() > 0.95
    grid = np.repeat(rng.random((50, 1, 3)), 40, axis=1)
    for feature, direction in ((0, -1), (2, 1)):
        moved = grid.copy()
        moved[:, :, feature] = np.linspace(0, 1, 40)
        steps = np.diff(trees.margin(moved.reshape(-1, 3)).reshape(50, 40), axis=1)
        assert (direction * steps >= -1e-9).all()


def test_trees_without_both_kinds_of_labels():
    assert quality_rules.fit_trees(np.zeros((0, 2)), np.zeros(0), [0, 0]).score(np.ones((3, 2))).tolist() == [0.5] * 3
    assert (quality_rules.fit_trees(np.ones((9, 2)), np.ones(9), [0, 0]).score(np.ones((3, 2))) > 0.9).all()


def labels(spark, docs, kind="doc_id % 2"):
    return docs.select("doc_id", F.expr(kind).cast("int").alias("quality")).withColumn("toxic", F.lit(0))


def test_rules_keep_rows_as_they_are(spark, docs, no_docs):
    trees = quality_rules.fit_quality_trees(docs, labels(spark, docs, "1"))
    kept = quality_rules.keep_good(docs, trees)
    assert kept.schema == docs.schema
    wanted = [r for r in docs.collect() if (s := plain_statistics(r.text))[0] >= 20 and 100 * s[4] <= 30 * s[0]]
    assert sorted(kept.collect(), key=str) == sorted(wanted, key=str)
    assert quality_rules.keep_good(no_docs, trees).count() == 0
    assert quality_rules.fit_quality_trees(no_docs, labels(spark, no_docs)).score(np.ones((1, 10))).tolist() == [0.5]


def test_classifier_scores_all_rows(spark, docs, no_docs):
    model = quality_classifier.fit_ngram_classifier(docs, labels(spark, docs))
    scores = quality_classifier.score_quality(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert quality_classifier.score_quality(no_docs, model).count() == 0
    assert quality_classifier.keep_good(docs, model, 0.0).schema == docs.schema
    untrained = quality_classifier.fit_ngram_classifier(no_docs, labels(spark, no_docs))
    assert {r.score for r in quality_classifier.score_quality(docs, untrained).collect()} == {0.5}


@pytest.mark.parametrize("size", ["sf0.1"])
def test_held_out_quality(spark, data_dir, size):
    found = quality_classifier.predict_quality(spark, f"{data_dir}/{size}").where("held_out")
    marked = found.join(spark.read.parquet(f"{data_dir}/{size}/labels.parquet"), "doc_id")
    right, n = marked.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 500 and right > 0.97
