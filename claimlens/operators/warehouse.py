"""Product dimension and review fact.

Review rows carry their order as columns (product position, page, position in
page). The gap-free surrogate key is computed from page-level counts: each
page's offset comes from bounded running totals (see `ordering`), then a row
number inside each page (at most one page of reviews per window partition).
No window holds all fact rows, all pages, or all products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.text import blank_to_null
from claimlens.operators.ordering import exclusive_offsets
from claimlens.operators.reviews import ORDER_COLUMNS

DIM_BASE = ["product_id", "serie", "install_type", "energy_class", "avg_rating", "review_count", "is_discontinued"]

FACT_COLUMNS = [
    "review_key", "review_id", "product_id", "review_product_id", "year", "month", "day", "time",
    "rating", "is_incentivized", "rating_programs", "rating_loading", "rating_washing", "rating_noise",
    "country", "age_midpoint", "household_size", "household", "usage_weekly", "title_en", "text_en",
]

FLAG_PREFIX = "has_"


def flag_columns(df: DataFrame, exclude=()) -> list[str]:
    """`has_*` flag columns of a table, in column order, less an exclusion list (no evidence columns)."""
    ex = set(exclude)
    return [
        c for c in df.columns
        if c.startswith(FLAG_PREFIX) and not c.endswith("_evidence") and c not in ex and c[len(FLAG_PREFIX):] not in ex
    ]


def _nullify_text(df: DataFrame) -> DataFrame:
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(*[blank_to_null(F.col(c)).alias(c) if c in text_cols else F.col(c) for c in df.columns])


def dedup_keep_first(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The first whole row per key, by the given order columns."""
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.min_by(F.struct(*others), F.struct(*order)).alias("r"))
        .select(key, "r.*")
        .select(*df.columns)
    )


def product_dim(staged_products: DataFrame, order: str = "pos") -> DataFrame:
    """One row per product id: seven attributes and the flags sorted by name; blanks become NULL."""
    flags = sorted(flag_columns(staged_products))
    renamed = staged_products.withColumnRenamed("model_code", "product_id")
    cols = [c for c in DIM_BASE if c in renamed.columns] + flags
    with_order = renamed.select(*cols, F.col(order).alias("_order"))
    return _nullify_text(dedup_keep_first(with_order, "product_id", ["_order"]).drop("_order"))


def surrogate_key(reviews: DataFrame, key: str = "review_key") -> DataFrame:
    """Prepend `review_key` = 1..N in (pos_product, page_no, pos) order, gap-free.

    Reviews are counted per page; each page's offset is the number of reviews
    on all earlier pages, found by `exclusive_offsets` in bounded windows. A
    review's key is its page offset plus its rank within the page.
    """
    pages = reviews.groupBy("pos_product", "page_no").agg(F.count(F.lit(1)).alias("_n"))
    page_base = exclusive_offsets(pages, "pos_product", "page_no", "_n", out="_base")
    in_page = F.row_number().over(Window.partitionBy("pos_product", "page_no").orderBy("pos"))
    keyed = reviews.join(page_base, ["pos_product", "page_no"]).withColumn(
        key, (F.col("_base") + in_page).cast("long")
    )
    return keyed.select(key, *[c for c in reviews.columns])


def review_fact(staged_reviews: DataFrame) -> DataFrame:
    """Review fact: surrogate key, product id, dates, ratings, demographics, English text.

    Order columns stay on the result (after the published columns) so later
    steps can still address rows by position.
    """
    keyed = surrogate_key(staged_reviews)
    renamed = keyed.withColumnRenamed("queried_product_id", "product_id")
    out = renamed.select(*FACT_COLUMNS, *ORDER_COLUMNS)
    return _nullify_text(out)
