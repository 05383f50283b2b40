"""Mixing document sources to target weights by hash thresholds, without sorting documents.

Sources share a total number of words by their weights, none taking more than a
given number of passes over its documents. A source takes whole passes first;
for the rest, documents whose hash lies under a threshold are taken once more.
The threshold comes from a histogram of words by source and hash bucket: the
bucket in which the budget runs out is split into finer buckets, and only its
documents are counted again, until it holds one document.

A document's hash depends on its id alone. Reruns therefore agree, and what a
smaller budget takes is part of what a larger one takes.

Defined cases: a null text has no words; documents without words are taken like
others but count nothing; a null source is a source of its own, after all
others; rows that repeat an id are taken alike; an empty table gives an empty
mix. The per-source table has one row per source; documents are never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
#: Bits of a document's hash, and how many of them each histogram resolves.
HASH_BITS, LEVEL_BITS = 48, 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_hash(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_passes: int) -> DataFrame:
    """(source, source_size, target): the words each source should give.

    Weights go to the sources in code point order, repeating. A source's share
    is its weight times one common level, or `max_passes` times its size if
    that is less. Taking the sources as capped in the order in which they reach
    their cap gives one candidate level each; the largest is the common level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_passes))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), "_rank")
    every = Window.partitionBy()
    return (
        ranked.withColumns({"_weight": weight, "_cap": cap})
        .withColumns(
            {
                "_capped": F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
                "_open": F.sum("_weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)),
                "_total": F.sum("source_size").over(every) * F.lit(float(total_share)),
            }
        )
        .withColumn("_level", F.max((F.col("_total") - F.col("_capped")) / F.col("_open")).over(every))
        .select("source", "source_size", F.least("_cap", F.col("_level") * F.col("_weight")).alias("target"))
    )


def plan_mix(
    sizes: DataFrame,
    scratch: Scratch,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Per source: its size and target, its whole passes and the hash under which documents are taken once more.

    `sizes` has (source, size, hash) for each document.
    """
    targets = scratch.save(source_targets(sizes, weights, total_share, max_passes))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("passes", passes.cast("long"))
    edge = plan.select(
        F.col("source").alias("_source"),
        F.lit(0).cast("long").alias("_bucket"),
        (F.col("target") - F.col("passes") * F.col("source_size")).alias("_left"),
    )
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = sizes.join(
            edge,
            sizes["source"].eqNullSafe(edge["_source"])
            & (F.shiftrightunsigned(sizes["hash"], shift + LEVEL_BITS) == edge["_bucket"]),
        )
        buckets = inside.groupBy("_source", F.shiftrightunsigned("hash", shift).alias("_bucket")).agg(
            F.sum("size").alias("_size"), F.first("_left").alias("_left")
        )
        before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        edge = scratch.save(
            buckets.withColumn("_left", F.col("_left") - F.coalesce(F.sum("_size").over(before), F.lit(0)))
            .where("_left >= 0 and _size > _left")
            .select("_source", "_bucket", "_left", "_size")
        )
    # The document on the edge is taken when that brings the source nearer to its target.
    under = edge.select("_source", (F.col("_bucket") + (2 * F.col("_left") >= F.col("_size")).cast("long")).alias("under"))
    # Where whole passes give all the words that a source should, not even documents without words come once more.
    more = F.col("target") > F.col("passes") * F.col("source_size")
    return plan.join(under, plan["source"].eqNullSafe(under["_source"]), "left").select(
        "source", "source_size", "target", "passes", F.when(more, F.coalesce("under", F.lit(0))).otherwise(0).alias("under")
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, hash) of every document."""
    return docs.select(
        "doc_id", F.col("source").cast("string"), word_count(F.col("text")).alias("size"), document_hash(F.col("doc_id")).alias("hash")
    )


def mixed_documents(docs: DataFrame, scratch: Scratch, **options) -> DataFrame:
    """The mix itself: each document's row as often as it is taken, with the columns of `docs`."""
    sizes = scratch.save(document_sizes(docs).drop("doc_id"))
    plan = scratch.save(plan_mix(sizes, scratch, **options))
    times = plan["passes"] + (document_hash(docs["doc_id"]) < plan["under"]).cast("long")
    taken = docs.join(plan, docs["source"].cast("string").eqNullSafe(plan["source"]))
    taken = taken.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), times.cast("int").alias("times"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every row of `documents` when its sources are mixed 5 : 2 : 1, repeating."""
    scratch = Scratch(spark, "source-mix")
    sizes = scratch.save(document_sizes(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    plan = scratch.save(plan_mix(sizes, scratch))
    return sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * (F.col("passes") + (F.col("hash") < F.col("under")).cast("long"))).alias("taken"),
    )
