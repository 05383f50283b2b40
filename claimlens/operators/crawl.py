"""What a crawler still has to fetch to complete a broken or unfinished crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.reviews import PAGE_LIMIT, response_reviews
from claimlens.operators.validation import is_bad_page

#: Pages of one product that a window orders at once.
BLOCK = 10_000


def good_pages(review_pages: DataFrame) -> DataFrame:
    """(model_code, page_no, n_reviews) of the pages whose latest fetch is sound; negative page numbers are ignored."""
    state = F.struct(is_bad_page(F.col("body")).alias("bad"), F.coalesce(F.size(response_reviews(F.col("body"))), F.lit(0)).alias("n"))
    return (
        review_pages.where("page_no >= 0")
        .select(F.col("queried_product_id").alias("model_code"), "page_no", "fetched_at", state.alias("state"))
        .groupBy("model_code", "page_no").agg(F.max_by("state", "fetched_at").alias("state"))
        .where("not state.bad").select("model_code", "page_no", F.greatest("state.n", F.lit(0)).alias("n_reviews"))
    )


def _with_previous(pages: DataFrame) -> DataFrame:
    """Adds `previous`, the product's next lower page number, or -1.

    Pages are ordered in blocks, and each block's first page follows the last one of the block before, so no task
    orders all pages of a product that has very many.
    """
    blocks = pages.withColumn("block", F.floor(F.col("page_no") / BLOCK))
    before = blocks.groupBy("model_code", "block").agg(F.max("page_no").alias("last")).select(
        "model_code", "block", F.lag("last").over(Window.partitionBy("model_code").orderBy("block")).alias("before")
    )
    in_block = F.lag("page_no").over(Window.partitionBy("model_code", "block").orderBy("page_no"))
    return blocks.withColumn("in_block", in_block).join(before, ["model_code", "block"]).select(
        *pages.columns, F.coalesce("in_block", "before", F.lit(-1)).alias("previous")
    )


def review_pages_to_fetch(worklist: DataFrame, review_pages: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """(model_code, from_page, to_page): runs of review pages that are missing or bad, per worklist product.

    A product's reviews end at its first good page with fewer than `limit` reviews. Without one, a last run has no
    end: fetch until a short page comes.
    """
    codes = worklist.select("model_code").distinct()
    good = good_pages(review_pages).join(codes, "model_code", "left_semi")
    ends = good.groupBy("model_code").agg(
        F.min(F.when(F.col("n_reviews") < limit, F.col("page_no"))).alias("end"), F.max("page_no").alias("last")
    )
    gaps = (
        _with_previous(good.select("model_code", "page_no")).where("page_no > previous + 1")
        .join(ends, "model_code").where("end is null or page_no <= end")
        .select("model_code", (F.col("previous") + 1).alias("from_page"), (F.col("page_no") - 1).alias("to_page"))
    )
    open_runs = codes.join(ends, "model_code", "left").where("end is null").select(
        "model_code", (F.coalesce("last", F.lit(-1)) + 1).alias("from_page"), F.lit(None).cast("int").alias("to_page")
    )
    return gaps.union(open_runs)


def crawl_plan(urls: DataFrame, product_pages: DataFrame, worklist: DataFrame, review_pages: DataFrame) -> DataFrame:
    """(kind, model_code, url, from_page, to_page): catalog products without a landed page, and review pages to fetch."""
    landed = product_pages.select("model_code").distinct()
    products = urls.join(landed, "model_code", "left_anti").select(
        F.lit("product").alias("kind"), "model_code", "url", F.lit(None).cast("int").alias("from_page"), F.lit(None).cast("int").alias("to_page")
    )
    reviews = review_pages_to_fetch(worklist, review_pages)
    return products.union(reviews.select(F.lit("reviews"), "model_code", F.lit(None).cast("string"), "from_page", "to_page"))
