"""Live mention report over a stream of appended review-fact rows.

Fact rows arrive as a file stream and meet the (static) product flags in a
stream-static join. Every row contributes 0/1 counts per feature — eligible,
broad mention, exact mention — and a streaming aggregation keeps the running
sums per feature in checkpointed state. Sums are order-independent, so the
final report equals the batch report over the whole fact however the rows
arrived, and a restart resumes from the committed state without counting a
row twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.text import round_half_even
from claimlens.operators import mentions as M
from claimlens.plans import pipeline as PL
from claimlens.rules import FeatureRules


def mention_contributions(flagged: DataFrame, rules: FeatureRules, min_rating: int = M.MIN_RATING) -> DataFrame:
    """Per fact row and feature: (claim, eligible, mention, exact) as 0/1 longs."""
    text = M.review_text()
    cols = set(flagged.columns)
    structs = []
    for f in rules.with_broad_rules():
        ok: Column = (
            (F.col("rating") >= min_rating) & F.coalesce(F.col(f.flag), F.lit(False))
            if f.flag in cols else F.lit(False)
        )
        ok = F.coalesce(ok, F.lit(False))
        broad = ok & F.coalesce(text.rlike(M.broad_pattern(f)), F.lit(False))
        exact = ok & F.coalesce(text.rlike(M.exact_pattern(f)), F.lit(False)) if f.exact else F.lit(False)
        structs.append(F.struct(
            F.lit(f.name).alias("claim"),
            F.lit(f.flag in cols).alias("has_flag"),
            ok.cast("long").alias("e"), broad.cast("long").alias("m"), exact.cast("long").alias("x"),
        ))
    return flagged.select(F.inline(F.array(*structs)))


def finish_report(totals: DataFrame) -> DataFrame:
    """Running sums per claim → the mention report columns and order."""
    def cnt(c: str) -> Column:
        return F.when(F.col("has_flag"), F.col(c)).cast("long")

    def pct(c: str) -> Column:
        return F.when(F.col("eligible") == 0, F.lit(0.0)).otherwise(
            round_half_even(F.col(c) * 100.0 / F.col("eligible"), 1)
        )

    return (
        totals.select("claim", cnt("e").alias("eligible"), cnt("m").alias("mentions"), cnt("x").alias("exact"))
        .select("claim", "eligible", "mentions", pct("mentions").alias("mention_pct"), "exact",
                pct("exact").alias("exact_pct"))
        .orderBy(F.col("mention_pct").desc_nulls_last(), "claim")
    )


def start_mention_stream(
    fact_stream: DataFrame, dim: DataFrame, rules: FeatureRules, state_dir: str, output_dir: str
):
    """Start the streaming aggregation; each batch replaces the output with the current totals."""
    flags = [c for c in dim.columns if c.startswith("has_")]
    flagged = fact_stream.join(dim.select("product_id", *flags), "product_id", "left")
    totals = mention_contributions(flagged, rules).groupBy("claim", "has_flag").agg(
        F.sum("e").alias("e"), F.sum("m").alias("m"), F.sum("x").alias("x")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def mention_counts_stream(spark: SparkSession, base: str, max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
    """Stream the review fact through the mention counter and return the report it holds.

    Each micro-batch takes up to `max_bytes_per_trigger` of fact files and adds
    its counts to the checkpointed totals. Totals belong to one written fact:
    when the pipeline writes the fact anew, counting starts anew too, so no
    review is counted twice.
    """
    out = PL.ensure_etl(spark, base)
    rules = PL.Landed(spark, base).rules()
    fact_path = out.path("review_fact")
    fact_schema = spark.read.parquet(fact_path).schema
    stream = spark.readStream.schema(fact_schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(fact_path)
    dim = spark.read.parquet(out.path("product_dim"))
    run = spark.read.parquet(out.path("fact_run")).first()["run_id"]
    q = start_mention_stream(stream, dim, rules, out.path(f"stream/{run}/state"), out.path(f"stream/{run}/mentions"))
    q.awaitTermination()
    return finish_report(spark.read.parquet(out.path(f"stream/{run}/mentions")))
