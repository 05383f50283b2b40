"""Parts of the two reports, the hand-off files and the audit, on small tables made up for the tests."""

import pytest
from pyspark.sql import functions as F
from claimlens.plans import pipeline as PL
from claimlens.plans import queries as Q
from claimlens.rules import Feature, FeatureRules
from claimlens.sources import csv as CSV

RULES = FeatureRules((
    Feature("quiet", 1, product="silen", exact="Quiet Mode", broad=(r"\bnoise", "loud")),
    Feature("dry", 2, product="asciug", broad=("wet",)),
    Feature("plain", 3, product="xyz"),
))


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        (1, "a", 5, 4, None, 1, 2, "Quiet mode!", None),
        (2, "a", 2, 3, None, None, 5, None, "so LOUD and Wet"),
        (3, "b", 4, 5, None, 2, None, "Noise", "anoise"),
        (4, "b", None, 1, None, 2, 4, "loud", ""),
        (5, "orphan", 5, 5, 5, 5, 5, "wet", "wet"),
        (6, None, 3, 5, 5, 5, 5, "announced", "quietmode"),
    ]
    columns = "review_key long, product_id string, rating int, rating_programs int, rating_loading int, rating_washing int, " \
        "rating_noise int, title_en string, text_en string"
    return spark.createDataFrame(rows, columns)


@pytest.fixture(scope="module")
def dim(spark):
    return spark.createDataFrame([("a", True, False), ("b", False, None)], "product_id string, has_quiet boolean, has_dry boolean")


def test_hand_off_files_keep_text_order_and_types(spark, tmp_path):
    columns = "code string, n int, score double, ok boolean, note string"
    rows = [
        ("c", 4, 1.5, True, 'quoted "x", with comma'), ("a", None, None, None, "two\nlines"), ("b", 7, 2.0, False, None),
        ("d", 0, -1.0, True, " spaces "), ("e", 1, 0.5, None, "N/A"),
    ]
    df = spark.createDataFrame(rows, columns).coalesce(1)
    path = f"{tmp_path}/csv"
    CSV.csv_sink(df, path, ["code", "missing", "n", "score", "ok", "note"])
    text = CSV.csv_scan_strings(spark, path).orderBy("_file", "_row").drop("_file", "_row")
    assert text.columns == ["code", "missing", "n", "score", "ok", "note"]
    assert [tuple(r) for r in text.collect()] == [
        ("c", "", "4", "1.5", "true", 'quoted "x", with comma'), ("a", "", "", "", "", "two\nlines"), ("b", "", "7", "2.0", "false", ""),
        ("d", "", "0", "-1.0", "true", " spaces "), ("e", "", "1", "0.5", "", "N/A"),
    ]
    typed = CSV.csv_scan_typed(spark, path, df.schema).orderBy("_file", "_row").drop("_file", "_row")
    assert [f.dataType for f in typed.schema] == [f.dataType for f in df.schema]
    assert [tuple(r) for r in typed.collect()] == [*rows[:4], ("e", 1, 0.5, None, None)]
    guessed = dict(CSV.csv_scan_typed(spark, path).dtypes)
    assert (guessed["n"], guessed["score"], guessed["ok"], guessed["code"]) == ("int", "double", "boolean", "string")


@pytest.fixture(scope="module")
def run(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    return base, PL.ensure_etl(spark, base)


def test_audit_counts_what_each_stage_wrote(spark, run):
    base, out = run
    found = {(r.stage, r.metric): r.n for r in Q.etl_stage_audit(spark, base).collect()}
    table = lambda name: spark.read.parquet(out.path(name))
    size = lambda name: table(name).count()
    missed = table("stg_reviews").where("route = 'miss'").select(F.coalesce("review_id", F.lit(""))).distinct().count()
    assert found == {
        ("extract", "products"): size("raw_products"), ("extract", "reviews"): size("raw_reviews"),
        ("stage_products", "read"): size("raw_products"), ("stage_products", "kept"): size("stg_products"),
        ("stage_products", "excluded"): size("raw_products") - size("stg_products"),
        ("stage_reviews", "read"): size("raw_reviews"), ("stage_reviews", "kept"): size("stg_reviews"),
        ("stage_reviews", "excluded"): size("raw_reviews") - size("stg_reviews"),
        ("stage_reviews", "translated"): missed, ("stage_reviews", "from_cache"): size("stg_reviews") - missed,
        ("load", "products"): size("product_dim"), ("load", "reviews"): size("review_fact"),
    }


def test_warehouse_by_sql_and_its_flag_columns(spark, run):
    base, out = run
    products = {r.product_id: (r.energy_class, r.install_type) for r in spark.read.parquet(out.path("product_dim")).collect()}
    ratings = {}
    for r in spark.read.parquet(out.path("review_fact")).where("rating is not null").select("product_id", "rating").collect():
        ratings.setdefault(products[r.product_id], []).append(r.rating)
    found = {(r.energy_class, r.install_type): (r.n_reviews, r.mean_rating) for r in Q.warehouse_scan_sql(spark, base).collect()}
    assert found == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in ratings.items()}

    rules = PL.Landed(spark, base).rules()
    flags = sorted(f.flag for f in rules.with_product_rule())
    assert [tuple(r) for r in Q.select_flag_columns(spark, base).collect()] == [(f, f[4:], i) for i, f in enumerate(flags, 1)]
