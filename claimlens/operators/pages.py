"""Sitemap discovery and product-page extraction over landed documents.

Each landed page is turned into a small product record where it is read, by
narrow column expressions. Only these records are exchanged, to pick the latest
fetch per code and to join the sitemap codes; HTML never is.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import html as H
from claimlens.operators.ordering import exclusive_offsets

DEFAULT_HOST = "https://shop.lavatech-demo.test"
DEFAULT_CATEGORY_PATH = "/it/it/catalogo/lavastoviglie/"

PRODUCT_COLUMNS = [
    "model_code", "name", "serie", "install_type", "energy_class", "avg_rating",
    "review_count", "is_discontinued", "highlights_raw", "url",
]


def sitemap_pattern(host: str = DEFAULT_HOST, category_path: str = DEFAULT_CATEGORY_PATH) -> str:
    """Host, a path under the category with at least one segment, then an 8-14 character code."""
    return (
        "(?i)" + re.escape(host)
        + "(" + re.escape(category_path) + r'[^<\s"]+/([A-Za-z0-9]{8,14}))'
    )


def sitemap_matches(
    sitemaps: DataFrame, host: str = DEFAULT_HOST, category_path: str = DEFAULT_CATEGORY_PATH
) -> DataFrame:
    """Every product URL match, with its global rank by (sitemap_seq, offset in body).

    The rank is gap-free across documents: each document's match count is
    summed over earlier documents on a one-row-per-document projection, in
    bounded windows (`exclusive_offsets`), so no task orders all documents
    and no ordering ever runs over URLs.
    """
    pat = sitemap_pattern(host, category_path)
    docs = sitemaps.select(
        "sitemap_seq",
        F.regexp_extract_all("body", F.lit(pat), 1).alias("paths"),
        F.regexp_extract_all("body", F.lit(pat), 2).alias("codes"),
    )
    counts = docs.select("sitemap_seq", F.size("paths").alias("n"))
    offsets = exclusive_offsets(counts, "sitemap_seq", None, "n", out="base")
    return (
        docs.join(offsets, "sitemap_seq")
        .select("sitemap_seq", "base", F.posexplode(F.arrays_zip("paths", "codes")).alias("i", "m"))
        .select(
            F.col("m.codes").alias("model_code"),
            F.concat(F.lit(host), F.col("m.paths")).alias("url"),
            (F.col("base") + F.col("i") + 1).cast("long").alias("rank"),
        )
    )


def dedup_keep_last(matches: DataFrame) -> DataFrame:
    """One row per code: URL of its last occurrence, rank of its first, occurrence count."""
    return matches.groupBy("model_code").agg(
        F.max_by("url", "rank").alias("url"),
        F.min("rank").alias("first"),
        F.count(F.lit(1)).alias("n"),
    )


def sitemap_product_urls(
    sitemaps: DataFrame, host: str = DEFAULT_HOST, category_path: str = DEFAULT_CATEGORY_PATH
) -> DataFrame:
    """Distinct catalog codes with their URL and the position of their first occurrence."""
    return dedup_keep_last(sitemap_matches(sitemaps, host, category_path)).select(
        "model_code", "url", F.col("first").alias("pos")
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Parse each landed page into its product attributes (one row per page row)."""
    text = H.visible_text(F.col("html"))
    name = H.product_name(F.col("html"))
    avg, cnt = H.rating_summary(F.col("html"))
    return (
        pages.select(
            "model_code", "fetched_at",
            name.alias("name"),
            H.energy_class(F.col("html")).alias("energy_class"),
            avg.alias("avg_rating"),
            cnt.alias("review_count"),
            H.is_discontinued(text).alias("is_discontinued"),
            H.page_highlights(H.payload_chunks(F.col("html"), F.col("model_code"))).alias("highlights_raw"),
        )
        .withColumn("serie", H.name_series(F.col("name")))
        .withColumn("install_type", H.install_type(F.col("name")))
    )


def latest_per_code(records: DataFrame) -> DataFrame:
    """Keep the latest fetch of each model code; equal fetch times are copies."""
    cols = [c for c in records.columns if c not in ("model_code", "fetched_at")]
    return records.groupBy("model_code").agg(
        F.max_by(F.struct(*cols), "fetched_at").alias("r")
    ).select("model_code", "r.*")


def extract_products(
    sitemaps: DataFrame,
    pages: DataFrame,
    host: str = DEFAULT_HOST,
    category_path: str = DEFAULT_CATEGORY_PATH,
) -> DataFrame:
    """Raw product table: one row per sitemap code with a landed page, plus its sitemap `pos`."""
    urls = sitemap_product_urls(sitemaps, host, category_path)
    records = latest_per_code(page_records(pages))
    return urls.join(records, "model_code").select(*PRODUCT_COLUMNS, "pos")


def review_worklist(products: DataFrame) -> DataFrame:
    """Products whose reviews are collected: a review count above zero."""
    return products.filter(F.coalesce("review_count", F.lit(0)) > 0).select("model_code", "review_count", "pos")
