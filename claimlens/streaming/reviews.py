"""Incremental review ingestion with Structured Streaming.

Landed review pages are read as a file stream. A product's reviews depend on
all of its pages (paging stops at the first short page), so whether a page's
reviews belong to the raw review table can change when a page of the same
product lands later. Ingestion therefore keeps two append-only logs, written
per micro-batch under a folder named by the batch id:

* a page index — (product, page, fetch time, number of reviews), one row per
  landed page — which is all that deciding a product's kept pages needs, and
* the flattened reviews of the batch's pages, tagged with their page, fetch
  time and batch.

Each landed page is parsed and flattened exactly once, so ingestion costs the
same however the pages are split into batches. Reading the table reprocesses
every product from the page index: the latest fetch of each page, the first
short page, the pages kept through it. A page that lands after a later page
of its product therefore re-decides that product at the next read, and
reviews are selected by joining the log with the kept pages.

Progress lives in the stream checkpoint; a replayed batch overwrites its own
folders, so a restart neither loses nor repeats pages.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import pages as P
from claimlens.operators import reviews as R
from claimlens.plans import pipeline as PL

PAGE_SCHEMA = "queried_product_id string, page_no int, fetched_at timestamp, body string"
PAGE_KEYS = ["queried_product_id", "page_no", "fetched_at"]


def parse_pages(batch: DataFrame) -> DataFrame:
    """Landed page rows → one parsed row per (product, page, fetch time), with `n_reviews`.

    Rows equal in product, page and fetch time are copies and count once.
    """
    parsed = batch.repartition("queried_product_id", "page_no").select(
        *PAGE_KEYS, R.response_reviews(F.col("body")).alias("reviews")
    )
    return (
        parsed.groupBy(*PAGE_KEYS)
        .agg(F.any_value("reviews").alias("reviews"))
        .withColumn("n_reviews", F.when(F.col("reviews").isNull(), 0).otherwise(F.size("reviews")).cast("int"))
    )


def ingest_review_stream(spark: SparkSession, pages_stream: DataFrame, state_dir: str, output_dir: str):
    """Start the ingestion query over a stream of landed pages; returns the StreamingQuery."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        pages = parse_pages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            pages.select(*PAGE_KEYS, "n_reviews").write.mode("overwrite").parquet(
                f"{output_dir}/index/batch={batch_id}"
            )
            R.flatten(R.review_elements(pages)).write.mode("overwrite").parquet(
                f"{output_dir}/reviews/batch={batch_id}"
            )
        finally:
            pages.unpersist()

    return (
        pages_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def kept_pages(index: DataFrame, worklist: DataFrame, limit: int = R.PAGE_LIMIT) -> DataFrame:
    """Per worklist product, the pages that count: latest fetch of each page, 0 through the first short one.

    Of copies landed in several batches the earliest batch is used, so each
    page's reviews are taken once.
    """
    latest = index.groupBy("queried_product_id", "page_no").agg(
        F.max_by(
            F.struct("fetched_at", "batch", "n_reviews"), F.struct("fetched_at", (-F.col("batch")).alias("b"))
        ).alias("p")
    ).select("queried_product_id", "page_no", "p.*")
    wl = worklist.select(F.col("model_code").alias("queried_product_id"), F.col("pos").alias("pos_product"))
    return R.assemble_pages(latest, limit, products=wl)


def read_ingested(spark: SparkSession, output_dir: str, worklist: DataFrame) -> DataFrame:
    """The raw review table built from the ingestion logs, in review order."""
    index = spark.read.parquet(f"{output_dir}/index")
    reviews = spark.read.parquet(f"{output_dir}/reviews")
    kept = kept_pages(index, worklist).select(*PAGE_KEYS, "batch", "pos_product")
    rows = reviews.join(kept, [*PAGE_KEYS, "batch"])
    return rows.orderBy(*R.ORDER_COLUMNS).select(*R.RAW_REVIEW_COLUMNS)


def review_stream_ingest(
    spark: SparkSession, base: str, max_bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Stream the landed review pages into the ingestion logs and return the raw review table.

    Each micro-batch takes up to `max_bytes_per_trigger` of landed files.
    """
    out = PL.default_output(spark, base)
    landed = PL.Landed(spark, base)
    worklist_path = out.path("stream/worklist")
    P.review_worklist(PL.raw_products(landed)).write.mode("overwrite").parquet(worklist_path)
    worklist = spark.read.parquet(worklist_path)
    stream = (
        spark.readStream.schema(PAGE_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        # A pattern, since a stream takes a plain path for a folder and the table may be one file.
        .parquet(f"{base.rstrip('/')}/review_pages.parque[t]")
    )
    q = ingest_review_stream(spark, stream, out.path("stream/review_state"), out.path("stream/review_log"))
    q.awaitTermination()
    return read_ingested(spark, out.path("stream/review_log"), worklist)
