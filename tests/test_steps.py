"""What the steps of a run write, keep, log and refuse."""

import logging

import pytest

from claimlens.operators.staging import EmptyStageError, derive_review_columns
from claimlens.operators.validation import DefectError
from claimlens.plans import pipeline as PL
from claimlens.plans import queries as Q
from claimlens.rules import CodeLabels

TABLES = ("sitemaps", "product_pages", "review_pages", "translation_cache", "feature_rules", "code_labels")


@pytest.fixture
def landed_copy(spark, data_dir, tmp_path):
    """A landed folder of its own, with a function to change one of its tables, as a new crawl would."""

    def put(name, where="true"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").where(where)
        table.write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")

    for name in TABLES:
        put(name)
    return str(tmp_path), put


def test_an_empty_crawl_keeps_the_reviews_of_the_one_before(spark, landed_copy, caplog):
    base, put = landed_copy
    before = Q.extract_reviews(spark, base).collect()
    assert before
    put("review_pages", "false")
    with caplog.at_level(logging.WARNING, "claimlens"):
        assert Q.extract_reviews(spark, base).collect() == before
    assert "no review extracted" in caplog.text


def test_products_are_logged_and_must_not_be_empty(spark, landed_copy, caplog):
    base, put = landed_copy
    with caplog.at_level(logging.INFO, "claimlens"):
        n = Q.extract_products(spark, base).count()
        assert Q.stage_products(spark, base).count() <= n
    assert f"extracted products: {n}" in caplog.text and "active products" in caplog.text
    put("product_pages", "false")
    assert Q.extract_products(spark, base).count() == 0
    with pytest.raises(EmptyStageError):
        Q.stage_products(spark, base)


def test_a_run_stops_before_staging_at_refused_defects(spark, landed_copy, work):
    base, _ = landed_copy
    out = PL.new_output(spark, base)
    with pytest.raises(DefectError):
        PL.run_etl(spark, base, out, fail_on=["null_field"])
    from claimlens.sources.tables import path_exists

    assert path_exists(spark, out.path("raw_products")) and not path_exists(spark, out.path("stg_products"))


def test_strict_dates_refuse_what_cannot_be_read(spark):
    columns = "locale string, date string, age string, household string, usage_frequency string"
    rows = spark.createDataFrame([("it_IT", d, "", "", "") for d in ("2024-05-06", "", None, " ")], columns)
    years = [r.year for r in derive_review_columns(rows, CodeLabels(), strict_dates=True).collect()]
    assert years == [2024, None, None, None]
    bad = rows.union(spark.createDataFrame([("it_IT", "soon", "", "", "")], columns))
    assert derive_review_columns(bad, CodeLabels()).collect()[-1].year is None
    with pytest.raises(Exception, match="unreadable review date: soon"):
        derive_review_columns(bad, CodeLabels(), strict_dates=True).collect()
