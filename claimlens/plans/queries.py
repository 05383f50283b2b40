"""One function per published query: `(spark, landed_dir) -> DataFrame`.

`landed_dir` is a folder holding the landed tables as `<name>.parquet`.
Extraction and staging queries are lazy plans over those tables. Queries on
the warehouse (and on translated text) read the tables of a pipeline run
under the session's work folder, running the pipeline first when no finished
run for that input exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions import html as H
from claimlens.operators import pages as P
from claimlens.operators import reviews as R
from claimlens.operators import staging as S
from claimlens.operators import translation as T
from claimlens.operators import warehouse as W
from claimlens.plans import pipeline as PL
from claimlens.sources import csv as CSV

DRILLDOWN_CLAIM = "turbo_dry"


def _landed(spark: SparkSession, base: str) -> PL.Landed:
    return PL.Landed(spark, base)


def _etl(spark: SparkSession, base: str) -> PL.EtlTables:
    return PL.ensure_etl(spark, base)


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return PL.stored_table(spark, base, name)


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return _landed(spark, base).table("product_pages")


def _distinct_pages(spark: SparkSession, base: str) -> DataFrame:
    return _pages(spark, base).dropDuplicates(["model_code", "fetched_at"])


# ---------------------------------------------------------------------------
# Sitemaps and product pages
# ---------------------------------------------------------------------------

def sitemap_product_urls(spark: SparkSession, base: str) -> DataFrame:
    """Catalog product URLs and model codes, one row per distinct code."""
    return P.sitemap_product_urls(_landed(spark, base).table("sitemaps")).orderBy("pos")


def sitemap_dedup_keep_last(spark: SparkSession, base: str) -> DataFrame:
    """Per code: last URL, first position and number of occurrences."""
    return P.dedup_keep_last(P.sitemap_matches(_landed(spark, base).table("sitemaps"))).orderBy("first")


def page_visible_text(spark: SparkSession, base: str) -> DataFrame:
    return _pages(spark, base).select("model_code", "fetched_at", H.visible_text(F.col("html")).alias("text"))


def page_discontinued_flag(spark: SparkSession, base: str) -> DataFrame:
    return _pages(spark, base).select(
        "model_code", "fetched_at", H.is_discontinued(H.visible_text(F.col("html"))).alias("is_discontinued")
    )


def page_product_name(spark: SparkSession, base: str) -> DataFrame:
    return _pages(spark, base).select("model_code", "fetched_at", H.product_name(F.col("html")).alias("name"))


def name_series(spark: SparkSession, base: str) -> DataFrame:
    return page_product_name(spark, base).withColumn("serie", H.name_series(F.col("name")))


def name_install_type(spark: SparkSession, base: str) -> DataFrame:
    return page_product_name(spark, base).withColumn("install_type", H.install_type(F.col("name")))


def page_energy_class(spark: SparkSession, base: str) -> DataFrame:
    return _pages(spark, base).select("model_code", "fetched_at", H.energy_class(F.col("html")).alias("energy_class"))


def page_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    avg, cnt = H.rating_summary(F.col("html"))
    return _pages(spark, base).select("model_code", "fetched_at", avg.alias("avg_rating"), cnt.alias("review_count"))


def page_payload_chunks(spark: SparkSession, base: str) -> DataFrame:
    chunks = H.payload_chunks(F.col("html"), F.col("model_code"))
    return _distinct_pages(spark, base).select(
        "model_code", "fetched_at", F.posexplode(chunks).alias("chunk_no", "chunk")
    ).withColumn("chunk_no", (F.col("chunk_no") + 1).cast("int"))


def payload_headlines(spark: SparkSession, base: str) -> DataFrame:
    return page_payload_chunks(spark, base).select(
        "model_code", "fetched_at", "chunk_no", F.posexplode(H.chunk_headlines(F.col("chunk"))).alias("pos", "headline")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def page_claims(spark: SparkSession, base: str) -> DataFrame:
    return _distinct_pages(spark, base).select(
        "model_code", "fetched_at",
        H.page_highlights(H.payload_chunks(F.col("html"), F.col("model_code"))).alias("highlights_raw"),
    )


def extract_products(spark: SparkSession, base: str) -> DataFrame:
    """Write the raw product table, one row per catalog code with a landed page, and return it in sitemap order."""
    written = PL.write_raw_products(_landed(spark, base), PL.new_output(spark, base))
    return written.orderBy("pos").select(*P.PRODUCT_COLUMNS)


def review_worklist(spark: SparkSession, base: str) -> DataFrame:
    return P.review_worklist(PL.raw_products(_landed(spark, base))).orderBy("pos")


# ---------------------------------------------------------------------------
# Review responses
# ---------------------------------------------------------------------------

def _landed_review_pages(spark: SparkSession, base: str) -> DataFrame:
    return R.landed_pages(_landed(spark, base).table("review_pages"))


def assemble_review_pages(spark: SparkSession, base: str) -> DataFrame:
    sizes = R.page_sizes(_landed(spark, base).table("review_pages"))
    return R.assemble_pages(sizes).select("queried_product_id", "page_no", "n_reviews")


def review_response_scan(spark: SparkSession, base: str) -> DataFrame:
    elems = R.review_elements(_landed_review_pages(spark, base))
    return elems.select(
        "queried_product_id", "page_no", "pos",
        F.get_json_object("review", "$.id").alias("review_id"), R.element_text(F.col("review")).alias("review"),
    )


def _flat_all(spark: SparkSession, base: str, assembled: bool) -> DataFrame:
    pages = _landed_review_pages(spark, base)
    if assembled:
        # Counted apart, so that the responses themselves are moved once.
        pages = R.assemble_pages(pages, sizes=R.page_sizes(_landed(spark, base).table("review_pages")))
    return R.flatten(R.review_elements(pages))


def flatten_reviews(spark: SparkSession, base: str) -> DataFrame:
    return _flat_all(spark, base, True).orderBy("queried_product_id", "page_no", "pos").select(*R.RAW_REVIEW_COLUMNS)


def entries_to_columns(spark: SparkSession, base: str) -> DataFrame:
    return _flat_all(spark, base, False).select(
        "queried_product_id", "page_no", "pos", *R.ASPECT_LABELS, *R.CONTEXT_LABELS
    )


def badge_flags(spark: SparkSession, base: str) -> DataFrame:
    return _flat_all(spark, base, False).select(
        "queried_product_id", "page_no", "pos", "is_incentivized", "is_verified"
    )


def scrub_newlines(spark: SparkSession, base: str) -> DataFrame:
    return _flat_all(spark, base, False).select("queried_product_id", "page_no", "pos", "title", "text")


def split_locale(spark: SparkSession, base: str) -> DataFrame:
    from claimlens.functions.text import locale_parts

    lang, country = locale_parts(F.col("locale"))
    return _flat_all(spark, base, True).select(
        "queried_product_id", "page_no", "pos", "locale", lang.alias("language"), country.alias("country")
    )


def date_parts(spark: SparkSession, base: str) -> DataFrame:
    from claimlens.functions.text import date_parts as parts

    p = parts(F.col("date"))
    return _flat_all(spark, base, True).select(
        "queried_product_id", "page_no", "pos", "date", *[v.alias(k) for k, v in p.items()]
    )


def encode_categories(spark: SparkSession, base: str) -> DataFrame:
    enc = S.encode_categories(_landed(spark, base).labels())
    return _flat_all(spark, base, True).select(
        "queried_product_id", "page_no", "pos", *[v.alias(k) for k, v in enc.items()]
    )


def reviews_for_products(spark: SparkSession, base: str) -> DataFrame:
    landed = _landed(spark, base)
    wl = P.review_worklist(PL.raw_products(landed))
    return (
        R.reviews_for_products(wl, landed.table("review_pages"))
        .select("queried_product_id", "pos_product", "page_no", "pos",
                F.get_json_object("review", "$.id").alias("review_id"))
        .orderBy(*R.ORDER_COLUMNS)
    )


def extract_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Write the raw review table, and return it in worklist, page and position order."""
    landed = _landed(spark, base)
    written = PL.write_raw_reviews(landed, PL.new_output(spark, base), PL.raw_products(landed))
    return written.orderBy(*R.ORDER_COLUMNS).select(*R.RAW_REVIEW_COLUMNS)


def distinct_reviews(spark: SparkSession, base: str) -> DataFrame:
    raw = PL.raw_reviews(_landed(spark, base))
    return R.distinct_reviews(raw).orderBy(*R.ORDER_COLUMNS).select(*R.RAW_REVIEW_COLUMNS)


def review_collection_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per reviewed product: pages landed and kept, the page that ended paging, and reviews missing."""
    return R.collection_gaps(
        P.review_worklist(_read(spark, base, "raw_products")), _read(spark, base, "review_pages_latest")
    ).orderBy("pos").drop("pos")


# ---------------------------------------------------------------------------
# Product staging
# ---------------------------------------------------------------------------

def filter_category(spark: SparkSession, base: str) -> DataFrame:
    return S.filter_category(PL.raw_products(_landed(spark, base))).orderBy("pos").select(*P.PRODUCT_COLUMNS)


def clean_names(spark: SparkSession, base: str) -> DataFrame:
    return PL.raw_products(_landed(spark, base)).orderBy("pos").select(
        "model_code", F.col("name").alias("name_raw"), S.clean_name(F.col("name")).alias("name")
    )


def split_claims(spark: SparkSession, base: str) -> DataFrame:
    return PL.raw_products(_landed(spark, base)).select(
        "model_code", F.posexplode(S.split_claims(F.col("highlights_raw"))).alias("pos", "claim")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def _flag_rows(spark: SparkSession, base: str, evidence: bool) -> DataFrame:
    landed = _landed(spark, base)
    rules = landed.rules()
    kept = S.filter_category(PL.raw_products(landed)).withColumn("_claims", S.split_claims(F.col("highlights_raw")))
    structs = []
    for f in rules.with_product_rule():
        value = (S.feature_evidence(F.col("_claims"), f.product) if evidence
                 else S.feature_flag(F.col("_claims"), f.product))
        structs.append(F.struct(F.lit(f.name).alias("feature"), value.alias("v")))
    col = "evidence" if evidence else "has_flag"
    return kept.select("model_code", F.inline(F.array(*structs))).withColumnRenamed("v", col)


def feature_flags(spark: SparkSession, base: str) -> DataFrame:
    return _flag_rows(spark, base, False)


def feature_evidence(spark: SparkSession, base: str) -> DataFrame:
    return _flag_rows(spark, base, True)


def stage_products(spark: SparkSession, base: str) -> DataFrame:
    """Write the staged products, and return them in sitemap order; fails when none is left."""
    landed = _landed(spark, base)
    written = PL.write_staged_products(landed, PL.new_output(spark, base), PL.raw_products(landed))
    return written.orderBy("pos").select(*S.staged_product_columns(landed.rules()))


def active_products(spark: SparkSession, base: str) -> DataFrame:
    return S.active_products(PL.staged_products(_landed(spark, base))).orderBy("pos").select("model_code", "name")


def feature_prevalence(spark: SparkSession, base: str) -> DataFrame:
    landed = _landed(spark, base)
    return S.feature_prevalence(PL.staged_products(landed), landed.rules()).orderBy("feature_pos").drop("feature_pos")


# ---------------------------------------------------------------------------
# Review staging and translation
# ---------------------------------------------------------------------------

def reviews_in_catalog(spark: SparkSession, base: str) -> DataFrame:
    return PL.reviews_in_catalog(_landed(spark, base)).orderBy(*R.ORDER_COLUMNS).select(*R.RAW_REVIEW_COLUMNS)


def translation_memo(spark: SparkSession, base: str) -> DataFrame:
    return T.translation_memo(_landed(spark, base).table("translation_cache"))


def cache_lookup(spark: SparkSession, base: str) -> DataFrame:
    landed = _landed(spark, base)
    return T.cache_lookup(PL.reviews_in_catalog(landed), T.translation_memo(landed.table("translation_cache")))


def translate_reviews(spark: SparkSession, base: str) -> DataFrame:
    return (
        _read(spark, base, "stg_reviews")
        .orderBy(*R.ORDER_COLUMNS)
        .select("queried_product_id", "page_no", "pos", "review_id", "route", "title_en", "text_en")
    )


def translation_resume(spark: SparkSession, base: str) -> DataFrame:
    """Translate in two runs, the first stopped after one batch; return the memo they leave."""
    import uuid

    landed = _landed(spark, base)
    memo_dir = f"{PL.default_output(spark, base).root}/resume/{uuid.uuid4().hex}"
    base_memo = landed.table("translation_cache")
    reviews = S.reviews_in_catalog(_read(spark, base, "raw_reviews"), _read(spark, base, "stg_products"))
    for stop in (1, None):
        saved = T.translation_memo(base_memo, T.read_saved_entries(spark, memo_dir))
        lookup = T.cache_lookup(reviews, saved)
        T.translate_misses(spark, lookup, saved, T.keep_original, memo_dir, stop_after_batches=stop)
    return T.translation_memo(base_memo, T.read_saved_entries(spark, memo_dir))


def translation_routes(spark: SparkSession, base: str) -> DataFrame:
    """Per review language: staged reviews taken from the memo, kept as English, or translated."""
    return T.route_summary(_read(spark, base, "stg_reviews")).orderBy(F.col("n_reviews").desc(), "language")


def stage_reviews(spark: SparkSession, base: str) -> DataFrame:
    return (
        _read(spark, base, "stg_reviews")
        .orderBy(*R.ORDER_COLUMNS)
        .select(*R.RAW_REVIEW_COLUMNS, *PL.STAGED_REVIEW_APPENDED)
    )


# ---------------------------------------------------------------------------
# Warehouse
# ---------------------------------------------------------------------------

def _dim(spark, base):
    return _read(spark, base, "product_dim")


def _fact(spark, base):
    return _read(spark, base, "review_fact")


def load_product_dim(spark: SparkSession, base: str) -> DataFrame:
    return _dim(spark, base)


def dedup_products_keep_first(spark: SparkSession, base: str) -> DataFrame:
    staged = _read(spark, base, "stg_products")
    flags = sorted(W.flag_columns(staged))
    renamed = staged.withColumnRenamed("model_code", "product_id")
    return W.dedup_keep_first(renamed.select(*W.DIM_BASE, *flags, "pos"), "product_id", ["pos"]).drop("pos")


def load_review_fact(spark: SparkSession, base: str) -> DataFrame:
    return _fact(spark, base).orderBy("review_key").select(*W.FACT_COLUMNS)


def surrogate_review_key(spark: SparkSession, base: str) -> DataFrame:
    keyed = W.surrogate_key(_read(spark, base, "stg_reviews"))
    return keyed.select("review_key", "queried_product_id", "page_no", "pos", "review_id").orderBy("review_key")


def select_flag_columns(spark: SparkSession, base: str) -> DataFrame:
    """Flag columns of the product dimension, as rows (a schema listing, not a data scan)."""
    flags = W.flag_columns(_dim(spark, base))
    rows = [(f, f[len(W.FLAG_PREFIX):], i + 1) for i, f in enumerate(flags)]
    return spark.createDataFrame(rows, "flag string, claim string, pos int")


# ---------------------------------------------------------------------------
# Rating report
# ---------------------------------------------------------------------------


# ---------------------------------------------------------------------------
# Mention report
# ---------------------------------------------------------------------------


# ---------------------------------------------------------------------------
# Estimates, audit, files
# ---------------------------------------------------------------------------

def approx_reviewers_per_product(spark: SparkSession, base: str) -> DataFrame:
    """Rows and an estimate of distinct non-empty users per queried product (HyperLogLog sketch).

    2^14 registers keep the error under 5% for large products and make small ones nearly exact.
    """
    raw = _read(spark, base, "raw_reviews")
    return raw.groupBy("queried_product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("user") != "", F.col("user")), F.lit(14))), F.lit(0)
        ).alias("approx_users"),
    )


def approx_rating_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles of the overall rating per product from a mergeable quantile sketch."""
    fact = _fact(spark, base).filter(F.col("rating").isNotNull())
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], 10000)
    return fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "product_id", "n",
        F.col("q")[0].cast("int").alias("q25"), F.col("q")[1].cast("int").alias("q50"),
        F.col("q")[2].cast("int").alias("q75"),
    )


def etl_stage_audit(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "audit")


def _csv_path(spark, base):
    return f"{_etl(spark, base).root}/handoff/raw_products_csv"


def csv_sink(spark: SparkSession, base: str) -> DataFrame:
    """Write the raw product table as headered CSV in sitemap order, then return it as read back.

    The table is range-partitioned by position, so every task writes one
    sorted part and the part names follow the order; no single task writes
    the whole file.
    """
    raw = _read(spark, base, "raw_products").orderBy("pos")
    CSV.csv_sink(raw, _csv_path(spark, base), P.PRODUCT_COLUMNS)
    return CSV.csv_scan_strings(spark, _csv_path(spark, base)).orderBy("_file", "_row").drop("_file", "_row")


def csv_scan_strings(spark: SparkSession, base: str) -> DataFrame:
    csv_sink(spark, base)
    return CSV.csv_scan_strings(spark, _csv_path(spark, base)).orderBy("_file", "_row")


def csv_scan_typed(spark: SparkSession, base: str) -> DataFrame:
    raw = _read(spark, base, "raw_products")
    csv_sink(spark, base)
    return CSV.csv_scan_typed(spark, _csv_path(spark, base), raw.select(*P.PRODUCT_COLUMNS).schema).orderBy(
        "_file", "_row"
    )


def warehouse_scan_sql(spark: SparkSession, base: str) -> DataFrame:
    """Ad hoc SQL over the warehouse: mean overall rating per energy class and install type."""
    _dim(spark, base).createOrReplaceTempView("product_dim")
    _fact(spark, base).createOrReplaceTempView("review_fact")
    return spark.sql(
        """
        SELECT p.energy_class, p.install_type, COUNT(*) AS n_reviews, AVG(f.rating) AS mean_rating
        FROM review_fact f JOIN product_dim p ON f.product_id = p.product_id
        WHERE f.rating IS NOT NULL
        GROUP BY p.energy_class, p.install_type
        ORDER BY p.energy_class, p.install_type
        """
    )
