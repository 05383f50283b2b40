"""The extract-stage-load pipeline: landed documents → staged tables → product dimension and review fact.

Each stage writes its table under an output folder and the next stage reads
it back, so lineage is cut at every stage boundary and a lost executor only
costs the stage it was running. Row order is carried in explicit columns,
never in file order.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import pages as P
from claimlens.operators import reviews as R
from claimlens.operators import staging as S
from claimlens.operators import translation as T
from claimlens.operators import validation
from claimlens.operators import warehouse as W
from claimlens.rules import CodeLabels, FeatureRules, load_code_labels, load_feature_rules
from claimlens.session import size_tasks
from claimlens.sources.scratch import Scratch
from claimlens.sources.tables import child_names, input_fingerprint, modified_at, read_landed, table_exists, work_dir

log = logging.getLogger("claimlens")

STAGED_REVIEW_APPENDED = [
    "language", "country", "age_midpoint", "household_size", "usage_weekly", "title_en", "text_en",
    "year", "month", "day", "time",
]

PRODUCT_TABLES = ("stg_products", "product_dim")
RAW_TABLES = ("raw_products", "review_pages_latest", "raw_reviews")


@dataclass
class Landed:
    """The landed tables of one crawl, read from `<base>/<name>.parquet`."""

    spark: SparkSession
    base: str

    def __post_init__(self) -> None:
        size_tasks(self.spark)

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.base, name)

    def rules(self) -> FeatureRules:
        return load_feature_rules(self.table("feature_rules"))

    def labels(self) -> CodeLabels:
        return load_code_labels(self.table("code_labels"))


@dataclass
class EtlTables:
    """Locations of the tables one pipeline run writes."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def memo_dir(self) -> str:
        return self.path("memo")


def default_output(spark: SparkSession, base: str) -> EtlTables:
    """Output folder of a landed folder's present tables: `<work dir>/claimlens/<its path>/<input fingerprint>`.

    Runs over later crawls in the same landed folder lie beside each other.
    """
    place = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return EtlTables(f"{work_dir(spark)}/claimlens/{place}/{input_fingerprint(spark, base)}")


def new_output(spark: SparkSession, base: str) -> EtlTables:
    """A new folder beside the default one, for single steps that must not touch a finished run's tables."""
    return EtlTables(f"{default_output(spark, base).root}-{uuid.uuid4().hex[:12]}")


def previous_raw_reviews(spark: SparkSession, out: EtlTables) -> str | None:
    """The newest raw review table of `out` or of the runs beside it."""
    beside = out.root.rsplit("/", 1)[0]
    found = {f"{beside}/{run}/raw_reviews" for run in child_names(spark, beside)} | {out.path("raw_reviews")}
    found = [p for p in found if table_exists(spark, p)]
    return max(found, key=lambda p: modified_at(spark, f"{p}/_SUCCESS"), default=None)


# ---------------------------------------------------------------------------
# Lazy stages over landed tables (no writes)
# ---------------------------------------------------------------------------

def raw_products(landed: Landed) -> DataFrame:
    return P.extract_products(landed.table("sitemaps"), landed.table("product_pages"))


def raw_reviews(landed: Landed, products: DataFrame | None = None) -> DataFrame:
    products = raw_products(landed) if products is None else products
    return R.extract_reviews(P.review_worklist(products), landed.table("review_pages"))


def staged_products(landed: Landed, products: DataFrame | None = None) -> DataFrame:
    products = raw_products(landed) if products is None else products
    return S.stage_products(products, landed.rules())


def reviews_in_catalog(landed: Landed) -> DataFrame:
    products = raw_products(landed)
    return S.reviews_in_catalog(raw_reviews(landed, products), staged_products(landed, products))


# ---------------------------------------------------------------------------
# The written pipeline
# ---------------------------------------------------------------------------

def _write(df: DataFrame, path: str) -> DataFrame:
    start = time.perf_counter()
    df.write.mode("overwrite").parquet(path)
    log.info("wrote %s in %.1fs", path.rsplit("/", 1)[-1], time.perf_counter() - start)
    return df.sparkSession.read.parquet(path)


def _any_review(pages: DataFrame, worklist: DataFrame) -> bool:
    """Whether extraction yields a review: some kept page of a worklist product holds one.

    Decided on the stored page sizes, so the review table is written once, in place.
    """
    wl = worklist.select(F.col("model_code").alias("queried_product_id"))
    kept = R.assemble_pages(pages, products=wl)
    return kept.filter(F.col("n_reviews") > 0).limit(1).count() > 0


def write_defects(landed: Landed, scratch: Scratch, fail_on=()) -> DataFrame:
    """Write the defects of the landed review pages; raise `DefectError` if one has a reason in `fail_on`."""
    defects = scratch.save(validation.review_defects(landed.table("review_pages")))
    log.info("defects of landed review pages: %d", defects.count())
    validation.refuse(defects, fail_on)
    return defects


def write_raw_products(landed: Landed, out: EtlTables) -> DataFrame:
    """Write the raw product table and log its size."""
    products = _write(raw_products(landed), out.path("raw_products"))
    log.info("extracted products: %d", products.count())
    return products


def write_raw_reviews(landed: Landed, out: EtlTables, products: DataFrame) -> DataFrame:
    """Write the raw review table of `products`; when there is no review, keep the one of the run before.

    A crawl without any review is a failed one: the landed folder's earlier reviews are worth more.
    """
    spark = landed.spark
    landed_pages = landed.table("review_pages")
    pages = _write(R.page_sizes(landed_pages), out.path("review_pages_latest"))
    worklist = P.review_worklist(products)
    if not _any_review(pages, worklist) and (previous := previous_raw_reviews(spark, out)):
        log.warning("no review extracted; keeping the raw review table %s", previous)
        kept = spark.read.parquet(previous)
        return kept if previous == out.path("raw_reviews") else _write(kept, out.path("raw_reviews"))
    return _write(R.extract_reviews(worklist, landed_pages, sizes=pages), out.path("raw_reviews"))


def write_staged_products(landed: Landed, out: EtlTables, products: DataFrame) -> DataFrame:
    """Write the staged products and log how common each feature is; raise `EmptyStageError` when there are none."""
    rules = landed.rules()
    staged = _write(S.stage_products(products, rules), out.path("stg_products"))
    if staged.isEmpty():
        raise S.EmptyStageError("no product survived staging")
    prevalence = _write(S.feature_prevalence(staged, rules), out.path("feature_prevalence"))
    for row in prevalence.orderBy("feature_pos").toLocalIterator():
        log.info("feature %s: %d of %d active products (%d%%)", row["feature"], row["n"], row["n_active"], row["pct"])
    return staged


def _finished(spark: SparkSession, out: EtlTables, *names: str) -> list[DataFrame] | None:
    """The named tables of a run, if all of them are complete."""
    if all(table_exists(spark, out.path(n)) for n in names):
        return [spark.read.parquet(out.path(n)) for n in names]
    return None


def load_raw_reviews(landed: Landed, out: EtlTables, resume: bool) -> tuple[DataFrame, DataFrame]:
    """The raw product and raw review tables; with `resume`, as they are in `out` if complete."""
    if resume and (found := _finished(landed.spark, out, "raw_products", "raw_reviews")):
        return tuple(found)
    found = _finished(landed.spark, out, "raw_products") if resume else None
    products = found[0] if found else write_raw_products(landed, out)
    return products, write_raw_reviews(landed, out, products)


def load_products(landed: Landed, out: EtlTables, resume: bool) -> tuple[DataFrame, DataFrame]:
    """The staged products and the product dimension; with `resume`, as they are in `out` if complete."""
    if resume and (found := _finished(landed.spark, out, "stg_products", "product_dim")):
        return tuple(found)
    found = _finished(landed.spark, out, "raw_products")
    staged = write_staged_products(landed, out, found[0] if found else write_raw_products(landed, out))
    return staged, _write(W.product_dim(staged), out.path("product_dim"))


def run_etl(
    spark: SparkSession,
    base: str,
    out: EtlTables | None = None,
    translator: T.Translator = T.keep_original,
    batch_size: int = T.DEFAULT_BATCH,
    max_translate_tasks: int | None = None,
    fail_on=(),
    strict_dates: bool = False,
    resume: bool = False,
) -> EtlTables:
    """Run extract, stage and load; write every stage's table under `out`.

    Raises `EmptyStageError` when no product or review survives staging. When
    extraction finds no review, the previous raw review table is kept.
    Translation settings: `translator` and its `batch_size`, after which the
    memo is saved; at most `max_translate_tasks` tasks call the translator at once.
    With `fail_on`, reasons of `validation`, the run stops before staging if a
    landed review page has such a defect. `strict_dates` makes it fail on a
    review date that cannot be read, instead of leaving its parts empty.
    `resume` takes the product and raw review tables that are complete in `out` as they are.
    """
    out = out or default_output(spark, base)
    landed = Landed(spark, base)
    products, reviews = load_raw_reviews(landed, out, resume)
    if fail_on:
        write_defects(landed, Scratch(spark, "review-defects"), fail_on)
    staged, dim = load_products(landed, out, resume)

    in_catalog = S.reviews_in_catalog(reviews, staged)
    start = time.perf_counter()
    translated, n_new = T.translate_reviews(
        spark, in_catalog, landed.table("translation_cache"), out.memo_dir, translator, batch_size,
        max_tasks=max_translate_tasks,
    )
    log.info("translation step in %.1fs", time.perf_counter() - start)
    # Derived after the join with the translations, which then moves fewer columns.
    derived = S.derive_review_columns(translated, landed.labels(), strict_dates)
    stg_reviews = derived.select(*R.RAW_REVIEW_COLUMNS, *STAGED_REVIEW_APPENDED, "route", *R.ORDER_COLUMNS)
    if stg_reviews.isEmpty():
        raise S.EmptyStageError("no review survived staging")
    stg_reviews = _write(stg_reviews, out.path("stg_reviews"))
    log.info("translated review ids in this run: %d", n_new)

    fact = _write(W.review_fact(stg_reviews), out.path("review_fact"))
    # Names this fact, so that running totals over it are not added to those over an earlier one.
    _write(spark.range(1).select(F.lit(uuid.uuid4().hex).alias("run_id")), out.path("fact_run"))
    log.info("loaded %d products and %d reviews", dim.count(), fact.count())
    _write(stage_audit(spark, out), out.path("audit"))
    return out


def ensure_etl(spark: SparkSession, base: str, **kwargs) -> EtlTables:
    """The pipeline's tables for a landed folder, running the pipeline unless a finished run exists."""
    out = default_output(spark, base)
    if not table_exists(spark, out.path("audit")):
        run_etl(spark, base, out, resume=True, **kwargs)
    return out


def stored_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of the pipeline for a landed folder, running as much of the pipeline as the table needs.

    Product tables need no review, and raw reviews no staging or translation.
    """
    size_tasks(spark)
    out = default_output(spark, base)
    if not table_exists(spark, out.path("audit")):
        if name in PRODUCT_TABLES:
            load_products(Landed(spark, base), out, resume=True)
        elif name in RAW_TABLES:
            load_raw_reviews(Landed(spark, base), out, resume=True)
        else:
            ensure_etl(spark, base)
    return spark.read.parquet(out.path(name))


def untranslated_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The staged reviews without English title and text, for results that need none."""
    reviews, staged = (stored_table(spark, base, name) for name in ("raw_reviews", "stg_products"))
    return S.derive_review_columns(S.reviews_in_catalog(reviews, staged), Landed(spark, base).labels())


def stage_audit(spark: SparkSession, out: EtlTables) -> DataFrame:
    """Row counts per stage of one run; `from_cache + translated = stage_reviews kept`."""
    t = {n: spark.read.parquet(out.path(n)) for n in
         ("raw_products", "raw_reviews", "stg_products", "stg_reviews", "product_dim", "review_fact")}

    def count(name, stage, metric, df=None):
        df = t[name] if df is None else df
        return df.agg(F.count(F.lit(1)).cast("long").alias("n")).select(
            F.lit(stage).alias("stage"), F.lit(metric).alias("metric"), "n"
        )

    translated = (
        t["stg_reviews"].filter(F.col("route") == T.MISS)
        .select(T.review_key_id("review_id").alias("rid")).distinct()
    )
    parts = [
        count("raw_products", "extract", "products"),
        count("raw_reviews", "extract", "reviews"),
        count("raw_products", "stage_products", "read"),
        count("stg_products", "stage_products", "kept"),
        count("raw_reviews", "stage_reviews", "read"),
        count("stg_reviews", "stage_reviews", "kept"),
        count("stg_reviews", "stage_reviews", "translated", translated),
        count("product_dim", "load", "products"),
        count("review_fact", "load", "reviews"),
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    m = counts.withColumn("k", F.concat_ws(".", "stage", "metric"))
    pivot = m.groupBy().agg(*[
        F.max(F.when(F.col("k") == k, F.col("n"))).alias(k.replace(".", "__"))
        for k in ("stage_products.read", "stage_products.kept", "stage_reviews.read",
                  "stage_reviews.kept", "stage_reviews.translated")
    ])
    derived = pivot.select(F.inline(F.array(
        F.struct(F.lit("stage_products").alias("stage"), F.lit("excluded").alias("metric"),
                 (F.col("stage_products__read") - F.col("stage_products__kept")).alias("n")),
        F.struct(F.lit("stage_reviews").alias("stage"), F.lit("excluded").alias("metric"),
                 (F.col("stage_reviews__read") - F.col("stage_reviews__kept")).alias("n")),
        F.struct(F.lit("stage_reviews").alias("stage"), F.lit("from_cache").alias("metric"),
                 (F.col("stage_reviews__kept") - F.col("stage_reviews__translated")).alias("n")),
    )))
    return counts.unionByName(derived)
