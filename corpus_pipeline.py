"""Prepare a training corpus from raw documents: filter, deduplicate, mix and tokenize.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents, so a lost
executor costs only the stage it was running. All stages but the last keep the
columns of their input. `tables_dir` holds `documents.parquet` and
`labels.parquet`; the models of the first two stages are fitted on them.

Rows repeat on purpose after the mixing stage: a document taken twice is there
twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimlens.llm import near_duplicates, piece_tokens, quality_classifier, quality_rules, source_mix
from claimlens.llm.scratch import Scratch


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rule_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the boosted trees over their statistics."""
    trees = quality_rules.fit_quality_trees(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))
    return quality_rules.keep_good(docs, trees)


def quality_classifier_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the n-gram classifier finds good.

    It is fitted on the raw documents: the rules before it have taken most of the poor ones out of `docs`.
    """
    model = quality_classifier.fit_ngram_classifier(
        _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels")
    )
    return quality_classifier.keep_good(docs, model)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by 80% or more."""
    return near_duplicates.one_of_each(docs, Scratch(spark, "near-duplicates"), stored=True)


def source_mix_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the target mix of sources, each as often as it is taken."""
    return source_mix.mixed_documents(docs, Scratch(spark, "source-mix"))


def token_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_tokens.encode_documents(docs, piece_tokens.read_model(spark, path))


STAGES = [
    ("quality rules", quality_rule_stage),
    ("quality classifier", quality_classifier_stage),
    ("near duplicates", near_duplicate_stage),
    ("source mix", source_mix_stage),
    ("tokens", token_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = _read(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
