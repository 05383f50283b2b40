"""What steps read, move and run: no more than their results need."""

import pytest
from pyspark.sql import functions as F

from claimlens.functions.text import date_parts
from claimlens.operators import reviews as R
from claimlens.operators import translation as T
from claimlens.operators import validation
from claimlens.plans import analyses
from claimlens.plans import pipeline as PL
from claimlens.plans import queries as Q
from claimlens.session import size_tasks

PRODUCTS = ("sitemaps", "product_pages", "feature_rules")


@pytest.fixture
def landed_with(spark, data_dir, tmp_path):
    """A landed folder that holds only the named tables."""

    def copy(*names):
        for name in names:
            spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return copy


def test_flags_need_no_reviews(spark, landed_with):
    flags = Q.select_flag_columns(spark, landed_with(*PRODUCTS)).collect()
    assert flags and [r.pos for r in flags] == list(range(1, len(flags) + 1))


def test_sharing_groups_need_no_translations(spark, landed_with):
    base = landed_with("sitemaps", "product_pages", "review_pages")
    groups = analyses.review_sharing_groups(spark, base)
    assert groups.count() == PL.stored_table(spark, base, "raw_reviews").select("queried_product_id").distinct().count() > 0


def test_conflicts_need_no_translations(spark, landed_with):
    base = landed_with("sitemaps", "product_pages", "review_pages")
    assert analyses.text_rating_conflicts(spark, base).count() > 0


def test_published_reviews_need_no_translations(spark, landed_with):
    base = landed_with(*PRODUCTS, "review_pages", "code_labels")
    assert analyses.publish_reviews(spark, base).count() > 0


def test_a_run_goes_on_from_the_tables_of_single_queries(spark, landed_with):
    base = landed_with(*PRODUCTS, "review_pages", "code_labels", "translation_cache")
    raw = PL.stored_table(spark, base, "raw_reviews")
    PL.ensure_etl(spark, base)
    # Files that a query still reads are not written anew.
    assert raw.count() == PL.stored_table(spark, base, "raw_reviews").count() > 0


def test_pages_of_one_product_are_spread(spark):
    pages = spark.range(64).select(
        F.lit("A").alias("queried_product_id"), F.col("id").cast("int").alias("page_no"),
        F.current_timestamp().alias("fetched_at"), F.lit('{"data":{"reviews":{"reviews":[{},{}]}}}').alias("body"),
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        kept = R.assemble_pages(R.landed_pages(pages), limit=2)
        assert kept.count() == 64
        assert kept.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_page_sizes_are_those_of_the_latest_fetch(spark):
    body = lambda n: '{"data":{"reviews":{"reviews":[%s]}}}' % ",".join(["{}"] * n)
    rows = [("A", 0, 1, body(3)), ("A", 0, 2, body(1)), ("A", 0, 2, body(1)), ("A", 1, 1, "error"), ("B", 0, 1, body(2))]
    pages = spark.createDataFrame(rows, "queried_product_id string, page_no int, fetched_at long, body string")
    columns = ["queried_product_id", "page_no", "fetched_at", "n_reviews"]
    sizes = sorted(map(tuple, R.page_sizes(pages).select(*columns).collect()))
    assert sizes == sorted(map(tuple, R.landed_pages(pages).select(*columns).collect()))
    assert sizes == [("A", 0, 2, 1), ("A", 1, 1, 0), ("B", 0, 1, 2)]


def test_dates_are_matched_once_for_each_part(spark):
    dates = ["2024-01-02T03:04:05.120Z", "20240102T0304", "2024-02-30", "2024-01-02\n", "2024-01-02 03:04:05,000000001+01:00", "", None, "a|b"]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "i int, d string")
    found = df.select("i", *[v.alias(k) for k, v in date_parts(F.col("d")).items()])
    assert [tuple(r)[1:] for r in found.orderBy("i").collect()] == [
        (2024, 1, 2, "03:04:05.120000"), (2024, 1, 2, "03:04:00"), (None,) * 4, (2024, 1, 2, "00:00:00"),
        (2024, 1, 2, "03:04:05"), (None,) * 4, (None,) * 4, (None,) * 4,
    ]
    plan = found.select("year")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp") + plan.count("RLIKE") <= 2


def test_copies_start_no_python(spark, work, monkeypatch):
    def unused(translator):
        raise AssertionError("copied in Python")

    monkeypatch.setattr(T, "_translate_frame", unused)
    rows = [("a", "Gut", None, T.MISS), ("b", "  ", " Text ", T.MISS), ("c", "x", "y", T.HIT)]
    lookup = spark.createDataFrame(rows, "review_id string, title string, text string, status string")
    memo_dir = f"{work}/copies"
    saved = T.translation_memo(T.read_saved_entries(spark, memo_dir))
    assert T.translate_misses(spark, lookup, saved, T.keep_original, memo_dir) == 2
    memo = T.translation_memo(T.read_saved_entries(spark, memo_dir))
    assert sorted(map(tuple, memo.collect())) == [("a", "Gut", ""), ("b", "", " Text ")]


def test_a_translation_restart_loads_no_warehouse(spark, landed_with):
    base = landed_with(*PRODUCTS, "review_pages", "code_labels", "translation_cache")
    assert Q.translation_resume(spark, base).count() > 0
    assert not PL.table_exists(spark, PL.default_output(spark, base).path("review_fact"))


def test_responses_are_counted_without_reading_them_but_lists_of_other_things_too(spark):
    bodies = ['{"data": {"reviews": {"reviews": %s}}}' % r for r in ("[{}, {}]", '["a", {"id": 1}]', "[]", "null")] + ["{", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    found = rows.select(R.response_size(F.col("body")).alias("n"), "i").orderBy("i").collect()
    assert [r["n"] for r in found] == [2, 2, 0, 0, 0, 0]


def test_a_larger_shuffle_gets_more_tasks_than_the_session_names(spark):
    settings = {
        "spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        size_tasks(spark)
        pages = spark.range(2000).selectExpr(
            "cast(id as string) queried_product_id", "0 page_no", "timestamp_seconds(id) fetched_at", "sha2(string(id), 256) body"
        )
        assert R.landed_pages(pages).rdd.getNumPartitions() > 8
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("query", [Q.encode_categories, Q.flatten_reviews, Q.split_locale, Q.date_parts, Q.reviews_for_products])
def test_review_responses_are_moved_once(spark, data_dir, query):
    plan = query(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    # The exchange of whole responses by page is the only one that a plan asks for by both keys.
    assert sum("RepartitionByExpression [queried_product_id" in line and "page_no" in line for line in plan.splitlines()) == 1


def test_a_review_is_read_once_for_all_fields_that_are_never_null(spark):
    reviews = '{"title": "a null b"}, {"title": null, "text": null}, {"title": "x", "date": "soon"}'
    body = '{"data": {"reviews": {"reviews": [%s]}}}' % reviews
    rows = [("A", 0, 1, body), ("A", 1, 1, body + ", null")]
    pages = spark.createDataFrame(rows, "queried_product_id string, page_no int, fetched_at long, body string")
    defects = validation.review_defects(pages)
    first = defects.where("page_no = 0").select("pos", "reason").collect()
    assert sorted(map(tuple, first)) == [(1, validation.NULL_FIELD), (2, validation.BAD_DATE)]
    bad = defects.where(F.col("reason") == validation.BAD_PAGE).select("page_no").collect()
    assert [r["page_no"] for r in bad] == [1]
    plan = defects._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(MapType") == 1


def test_a_tasks_share_of_a_large_shuffle_is_bounded(spark):
    share, first = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    before = {k: spark.conf.get(k, None) for k in (share, first)}
    try:
        spark.conf.unset(share)
        spark.conf.set(first, "false")
        size_tasks(spark)
        # About 40 MB, which one task would take with Spark's own bound.
        rows = spark.range(600_000).selectExpr("id", "sha2(string(id), 256) text").repartition("id")
        assert rows.rdd.getNumPartitions() > 1
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
