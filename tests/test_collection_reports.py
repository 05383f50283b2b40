"""Review collection completeness and translation routes on hand-built rows.

Review ids and texts below are made up for the tests.
"""

import json
from datetime import datetime

from claimlens.operators import reviews as R
from claimlens.operators import translation as T

PAGE_SCHEMA = "queried_product_id string, page_no int, fetched_at timestamp, body string"
T0 = datetime.fromisoformat("2026-03-01")


def _page(n):
    return json.dumps({"data": {"reviews": {"reviews": [{"id": f"r{i}"} for i in range(n)]}}})


def test_collection_gaps(spark):
    pages = spark.createDataFrame(
        [
            ("A", 0, T0, _page(50)), ("A", 1, T0, _page(7)),            # complete: 57 reviews
            ("B", 0, T0, _page(50)), ("B", 1, T0, _page(50)),           # no short page yet
            ("C", 0, T0, _page(50)), ("C", 1, T0, _page(3)), ("C", 2, T0, _page(50)),  # stray page after stop
            ("D", 0, T0, "{truncated"),  # made-up broken body: an error body counts as empty
            ("Z", 0, T0, _page(5)),                                      # not on the worklist
        ],
        PAGE_SCHEMA,
    )
    worklist = spark.createDataFrame(
        [("A", 57, 1), ("B", 120, 2), ("C", 60, 3), ("D", 4, 4), ("E", 9, 5)],
        "model_code string, review_count int, pos long",
    )
    got = {r.model_code: tuple(r)[1:-1] for r in R.collection_gaps(worklist, R.landed_pages(pages)).collect()}
    assert got == {
        "A": (57, 2, 2, 1, 57, 0, True),
        "B": (120, 2, 2, None, 100, 20, False),
        "C": (60, 3, 2, 1, 53, 7, True),
        "D": (4, 1, 1, 0, 0, 4, True),
        "E": (9, 0, 0, None, 0, 9, False),
    }


def test_route_summary_counts_each_route_per_language(spark):
    rows = [("it", T.HIT), ("it", T.MISS), ("it", T.MISS), ("en", T.BYPASS), ("en", T.HIT), ("", T.MISS), (None, T.MISS)]
    df = spark.createDataFrame(rows, "language string, route string")
    got = {r.language: (r.n_reviews, r.from_memo, r.english_original, r.translated) for r in T.route_summary(df).collect()}
    assert got == {"it": (3, 1, 0, 2), "en": (2, 1, 1, 0), "": (1, 0, 0, 1), None: (1, 0, 0, 1)}
