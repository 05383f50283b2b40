"""Review collection over landed API responses.

A landed response is parsed once with a fixed schema. Pages are reduced to
one fetch per (product, page) and cut at the first short page by their keys and
counts alone, so the reviews of a product with thousands of pages never land in
a single task. Each review keeps explicit order columns
(`pos_product`, `page_no`, `pos`) instead of relying on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.text import json_unescape

PAGE_LIMIT = 50

ENGLISH_LOCALES = ("en_GB", "en_IE", "en_US")

# Exact Italian labels of the per-aspect ratings and of the survey questions.
ASPECT_LABELS = {
    "rating_programs": "Varietà di programmi",
    "rating_loading": "Comfort di carico",
    "rating_washing": "Risultati di lavaggio ed asciugatura",
    "rating_noise": "Rumorosità",
}
CONTEXT_LABELS = {
    "age": "Età",
    "household": "Descrivi te stesso/a:",
    "usage_frequency": "Quanto spesso usi questo prodotto?",
}

RAW_REVIEW_COLUMNS = [
    "queried_product_id", "review_product_id", "review_id", "locale", "date", "rating", "title",
    "text", "user", "recommendation", "is_incentivized", "is_verified", "upvotes", "downvotes",
    "rating_programs", "rating_loading", "rating_washing", "rating_noise", "age", "household",
    "usage_frequency",
]
ORDER_COLUMNS = ["pos_product", "page_no", "pos"]
PAGE_KEYS = ["queried_product_id", "page_no"]

RESPONSE_SCHEMA = "struct<data:struct<reviews:struct<reviews:array<string>>>>"
# The same list with nothing read of its elements, to count them.
COUNT_SCHEMA = "struct<data:struct<reviews:struct<reviews:array<struct<>>>>>"
REVIEW_SCHEMA = (
    "struct<id:string,productId:string,locale:string,date:string,rating:int,title:string,"
    "text:string,user:string,recommendation:boolean,upVotes:int,downVotes:int,"
    "badges:array<struct<id:string>>,"
    "secondaryRating:array<struct<category:string,value:int>>,"
    "context:array<struct<category:string,value:string>>>"
)


def response_reviews(body: Column) -> Column:
    """The raw JSON of each review at data.reviews.reviews; NULL when absent or unparsable."""
    return F.from_json(body, RESPONSE_SCHEMA).getField("data").getField("reviews").getField("reviews")


def response_size(body: Column) -> Column:
    """How many reviews `response_reviews` finds; 0 when it finds no list.

    The reviews are passed over unread. Only a list that this cannot count, as it holds other things than objects,
    is read in full.
    """
    listed = F.from_json(body, COUNT_SCHEMA).getField("data").getField("reviews").getField("reviews")
    return F.coalesce(F.array_size(listed), F.array_size(response_reviews(body)), F.lit(0))


# An escaped UTF-16 surrogate pair (one character outside the Basic Multilingual Plane, such as an
# emoji) whose backslash is not itself escaped.
SURROGATE_ESCAPE = r"(?<!\\)\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"


def element_text(element: Column) -> Column:
    """A review element's compact JSON text with its characters as the response sent them.

    Spark's JSON writer escapes characters outside the Basic Multilingual Plane
    as surrogate pairs; the responses carry them as plain characters. Each
    distinct escaped pair in the text is decoded and written back, inside the
    JVM.
    """
    pairs = F.array_distinct(F.regexp_extract_all(element, F.lit(SURROGATE_ESCAPE), 0))
    return F.aggregate(pairs, element, lambda acc, pair: F.replace(acc, pair, json_unescape(pair)))


def landed_pages(review_pages: DataFrame) -> DataFrame:
    """One fetch per (product, page): the latest; copies count once. Adds `n_reviews`.

    Responses are hash-partitioned by (product, page) before they are parsed,
    so parsing runs in as many tasks as there are shuffle partitions however
    few files the responses landed in, and the per-page reduction that
    follows reuses that partitioning (one exchange in all). The page number
    is part of the key, so a product with very many pages is spread too.
    """
    parsed = review_pages.repartition(*PAGE_KEYS).select(
        *PAGE_KEYS, "fetched_at", response_reviews(F.col("body")).alias("reviews")
    )
    return (
        parsed.groupBy(*PAGE_KEYS)
        .agg(F.max_by("reviews", "fetched_at").alias("reviews"), F.max("fetched_at").alias("fetched_at"))
        .withColumn("n_reviews", _n_reviews())
    )


def _n_reviews() -> Column:
    return F.when(F.col("reviews").isNull(), 0).otherwise(F.size("reviews")).cast("int")


def page_sizes(review_pages: DataFrame) -> DataFrame:
    """`landed_pages` without the reviews themselves: only keys, times and counts are exchanged."""
    return review_pages.select(*PAGE_KEYS, "fetched_at", response_size(F.col("body")).alias("n")).groupBy(*PAGE_KEYS).agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by("n", "fetched_at").alias("n_reviews")
    )


def page_stops(pages: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Per product, the first page with fewer than `limit` reviews (NULL if none)."""
    return pages.groupBy("queried_product_id").agg(
        F.min(F.when(F.col("n_reviews") < limit, F.col("page_no"))).alias("stop")
    )


def assemble_pages(
    pages: DataFrame, limit: int = PAGE_LIMIT, products: DataFrame | None = None, sizes: DataFrame | None = None
) -> DataFrame:
    """Keep pages from 0 through the first page with fewer than `limit` reviews.

    All pages are kept when there is no short page. When `products`
    (queried_product_id plus any per-product columns) is given, only its
    products are kept and its columns are carried onto the pages. `sizes` may
    give the pages' `page_sizes`, if they are stored.

    Which pages stay is decided on their keys and counts. The pages with their
    reviews are then joined by product and page number, as `landed_pages` has
    dealt them, so a product with a large share of all pages is never gathered.
    """
    sizes = (pages if sizes is None else sizes).select(*PAGE_KEYS, "n_reviews").repartition("queried_product_id")
    stops = page_stops(sizes, limit)
    if products is not None:
        stops = products.join(stops, "queried_product_id", "left")
    kept = sizes.drop("n_reviews").join(stops, "queried_product_id").filter(
        F.col("stop").isNull() | (F.col("page_no") <= F.col("stop"))
    )
    return pages.join(kept.drop("stop"), PAGE_KEYS)


def review_elements(pages: DataFrame) -> DataFrame:
    """One row per review element of each page, with its 0-based position.

    Per-product columns joined onto the pages (such as `pos_product`) are
    carried along.
    """
    carried = [c for c in pages.columns if c not in ("reviews", "n_reviews", "page_no", "queried_product_id")]
    return pages.select(
        "queried_product_id", *carried, "page_no", F.posexplode("reviews").alias("pos", "review")
    ).withColumn("pos", F.col("pos").cast("int"))


def flatten(elements: DataFrame) -> DataFrame:
    """Nested review JSON → the 21 raw review columns (plus the key columns carried in).

    Defaults apply to absent keys: text fields become '', votes become 0. A
    key present with a null value stays NULL, which needs the key list of the
    raw element, not just the parsed struct; only a title or text is never NULL. The element is parsed once
    into a struct column; every field is then read from that column.
    """
    carried = [c for c in elements.columns if c != "review"]
    parsed = elements.select(
        *carried,
        F.from_json("review", REVIEW_SCHEMA).alias("_r"),
        F.json_object_keys("review").alias("_k"),
    )
    r = F.col("_r")

    def present(field: str, default) -> Column:
        return F.when(F.array_contains(F.col("_k"), field), r.getField(field)).otherwise(F.lit(default))

    def scrub(field: str) -> Column:
        return F.translate(F.coalesce(r.getField(field), F.lit("")), "\r\n", "  ")

    def last_entry(arr: str, label: str, default):
        hit = F.try_element_at(F.filter(r.getField(arr), lambda e: e.getField("category") == label), F.lit(-1))
        return F.when(hit.isNull(), F.lit(default)).otherwise(hit.getField("value"))

    badge_ids = F.transform(F.coalesce(r.getField("badges"), F.array()), lambda b: b.getField("id"))
    cols = {
        "review_product_id": present("productId", ""),
        "review_id": r.getField("id"),
        "locale": present("locale", ""),
        "date": present("date", ""),
        "rating": r.getField("rating"),
        "title": scrub("title"),
        "text": scrub("text"),
        "user": present("user", ""),
        "recommendation": r.getField("recommendation"),
        "is_incentivized": F.coalesce(F.array_contains(badge_ids, "incentivizedReview"), F.lit(False)),
        "is_verified": F.coalesce(F.array_contains(badge_ids, "verifiedPurchaser"), F.lit(False)),
        "upvotes": present("upVotes", 0),
        "downvotes": present("downVotes", 0),
    }
    for col, label in ASPECT_LABELS.items():
        cols[col] = last_entry("secondaryRating", label, None)
    for col, label in CONTEXT_LABELS.items():
        cols[col] = last_entry("context", label, "")
    keep = [c for c in carried if c not in cols]
    return parsed.select(*keep, *[v.alias(k) for k, v in cols.items()])


def reviews_for_products(
    worklist: DataFrame, review_pages: DataFrame, limit: int = PAGE_LIMIT, pages: DataFrame | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Review elements of the assembled pages of worklist products, stamped with the product position.

    `pages` may be given as an already reduced `landed_pages` table (for
    instance a stored one) so the responses are not parsed again, and `sizes`
    as a stored `page_sizes` table.
    """
    wl = worklist.select(F.col("model_code").alias("queried_product_id"), F.col("pos").alias("pos_product"))
    if pages is None:
        # Counted apart, so that the responses themselves are moved once.
        pages, sizes = landed_pages(review_pages), page_sizes(review_pages) if sizes is None else sizes
    return review_elements(assemble_pages(pages, limit, products=wl, sizes=sizes))


def extract_reviews(
    worklist: DataFrame, review_pages: DataFrame | None, limit: int = PAGE_LIMIT, pages: DataFrame | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Raw review table with order columns: every review of every worklist product."""
    return flatten(reviews_for_products(worklist, review_pages, limit, pages, sizes)).select(
        *RAW_REVIEW_COLUMNS, *ORDER_COLUMNS
    )


def distinct_reviews(raw: DataFrame) -> DataFrame:
    """First row per review id in review order; rows without an id are all kept."""
    keyed = raw.filter(F.col("review_id").isNotNull())
    first = keyed.groupBy("review_id").agg(
        F.min_by(F.struct(*[c for c in raw.columns if c != "review_id"]), F.struct(*ORDER_COLUMNS)).alias("r")
    ).select("review_id", "r.*")
    return first.select(*raw.columns).unionByName(raw.filter(F.col("review_id").isNull()))


def collection_gaps(worklist: DataFrame, pages: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Per worklist product: how completely its reviews were collected.

    `pages` is a `landed_pages` table. For each product whose page badge
    promises reviews: pages landed, pages kept (0 through the first short
    page), the short page that ended paging (NULL when paging never ended,
    i.e. later pages are still missing), reviews kept, and the gap between
    the badge count and the reviews kept. All per-product figures come from
    aggregates, so a product with very many pages is reduced in parallel.
    """
    landed = pages.groupBy("queried_product_id").agg(F.count(F.lit(1)).alias("pages_landed"))
    kept = assemble_pages(pages, limit).groupBy("queried_product_id").agg(
        F.count(F.lit(1)).alias("pages_kept"), F.sum("n_reviews").cast("long").alias("reviews_kept")
    )
    stops = page_stops(pages, limit).withColumnRenamed("stop", "last_page")
    per_product = landed.join(kept, "queried_product_id", "left").join(stops, "queried_product_id", "left")
    wl = worklist.select(F.col("model_code").alias("queried_product_id"), "review_count", "pos")
    joined = wl.join(per_product, "queried_product_id", "left")
    return joined.select(
        F.col("queried_product_id").alias("model_code"),
        F.col("review_count").cast("long").alias("badge_count"),
        F.coalesce("pages_landed", F.lit(0)).cast("long").alias("pages_landed"),
        F.coalesce("pages_kept", F.lit(0)).cast("long").alias("pages_kept"),
        F.col("last_page").cast("int").alias("last_page"),
        F.coalesce("reviews_kept", F.lit(0)).cast("long").alias("reviews_kept"),
        (F.col("review_count") - F.coalesce("reviews_kept", F.lit(0))).cast("long").alias("gap"),
        F.col("last_page").isNotNull().alias("complete"),
        "pos",
    )
