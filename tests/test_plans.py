"""Physical plan shape: one fact scan per report, no Python where expressions suffice, bounded windows."""

import os
import re
import uuid
from claimlens.operators import pages as P
from claimlens.operators import reviews as R
from claimlens.operators import warehouse as W


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans_of(plan: str, folder: str) -> int:
    return sum(1 for line in plan.splitlines() if "FileScan" in line and folder in line)


def _tables(spark, work):
    root = f"{work}/plans-{uuid.uuid4().hex}"
    fact_rows = [
        (i, f"P{i % 3}", f"r{i}", 1 + i % 5, 1 + (i * 3) % 5, None, 2, 4, 5, "it", "titolo", "testo")
        for i in range(1, 40)
    ]
    spark.createDataFrame(
        fact_rows,
        "review_key long, product_id string, review_id string, rating int, rating_programs int, "
        "rating_loading int, rating_washing int, rating_noise int, pos int, country string, title_en string, text_en string",
    ).write.parquet(f"{root}/fact_t")
    spark.createDataFrame(
        [("P0", True, False), ("P1", False, None), ("P2", True, True)],
        "product_id string, has_a boolean, has_b boolean",
    ).write.parquet(f"{root}/dim_t")
    return spark.read.parquet(f"{root}/fact_t"), spark.read.parquet(f"{root}/dim_t")


def test_extraction_runs_without_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    products = P.extract_products(
        spark.read.parquet(f"{base}/sitemaps.parquet"), spark.read.parquet(f"{base}/product_pages.parquet")
    )
    reviews = R.extract_reviews(P.review_worklist(products), spark.read.parquet(f"{base}/review_pages.parquet"))
    for df in (products, reviews):
        assert "EvalPython" not in _plan(df)


def test_surrogate_key_has_no_window_over_all_reviews(spark):
    reviews = spark.createDataFrame(
        [(p, g, i, f"r{p}{g}{i}") for p in range(3) for g in range(2) for i in range(4)],
        "pos_product long, page_no int, pos int, review_id string",
    )
    plan = _plan(W.surrogate_key(reviews))
    # Every window over review rows is partitioned by page; the only unpartitioned one runs over groups of products.
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    unpartitioned = [w for w in windows if re.search(r"\], \[\], \[", w)]
    assert all("_gn" in w for w in unpartitioned)
