"""Analyses of reviewers, texts and crawls against plain versions in Python, on small tables made up for the tests."""

import math
import random
import re
from datetime import datetime, timedelta

import numpy as np
import pytest

from claimlens.operators import adjustment, conflicts, crawl, publishing
from claimlens.plans import analyses
from claimlens.sources.scratch import Scratch


@pytest.fixture
def scratch(spark):
    return Scratch(spark, "test")


TRAITS = "country string, age_midpoint int, household_size int, usage_weekly double"


def _traits(rng):
    return rng.choice(["IT", "it", "DE", None]), rng.choice([None, 30, 50]), rng.choice([1, 2, None]), rng.choice([3.5, None])


def test_adjusted_ratings_equal_a_fit_with_all_effects(spark, scratch):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", "b", "c", None]), rng.choice([None, 1, 2, 4, 5, 5]), *_traits(rng), rng.random() < 0.3) for _ in range(400)]
    rows += [("alone", 1, "XX", None, None, None, True)]
    schema = f"product_id string, rating int, {TRAITS}, is_incentivized boolean"
    found = {r.product_id: tuple(r)[1:] for r in adjustment.adjusted_product_ratings(spark.createDataFrame(rows, schema), scratch).collect()}

    rated = [r for r in rows if r[1] is not None]
    values = sorted({(i, r[i]) for r in rated for i in (0, 2, 3, 4, 5, 6)}, key=str)
    x = np.array([[1.0, *(float(r[i] == v) for i, v in values)] for r in rated])
    y = np.array([float(r[1]) for r in rated])
    fit = np.linalg.solve(x.T @ x + np.diag([0.0] + [1.0] * len(values)), x.T @ y)
    others = sum(x[:, k].mean() * fit[k] for k, (i, _) in enumerate(values, 1) if i)
    wanted = {}
    for k, (i, product) in enumerate(values, 1):
        if i == 0:
            own = [r[1] for r in rated if r[0] == product]
            wanted[product] = pytest.approx((len(own), sum(own) / len(own), fit[0] + fit[k] + others), abs=1e-9)
    assert found == wanted and len(found) == 5

    same = spark.createDataFrame([r[:1] + (4,) + r[2:] for r in rows], schema)
    assert {r.adjusted_rating for r in adjustment.adjusted_product_ratings(same, scratch).collect()} == {4.0}
    assert adjustment.adjusted_product_ratings(same.limit(0), scratch).count() == 0


def test_too_many_trait_values_are_refused(spark, scratch, monkeypatch):
    monkeypatch.setattr(adjustment, "MAX_VALUES", 7)
    fact = spark.createDataFrame([("a", 1, str(i), 1, 1, 1.0, True) for i in range(9)], f"product_id string, rating int, {TRAITS}, is_incentivized boolean")
    with pytest.raises(ValueError, match="distinct values"):
        adjustment.adjusted_product_ratings(fact, scratch)


def test_a_text_is_judged_by_all_other_reviews(spark):
    rng = random.Random(3)
    words = ["Ottima", "rotta", "però", "ROTTA", "lava", "bene", "male"]
    rows = [
        (i % 7, i // 7, 0, f"p{i % 3}", None if i % 5 else f"r{i}", rng.choice(["it_IT", "it", "de_DE"]), rng.choice([None, 1, 3, 4, 5]),
         rng.choice([None, "", "Ottima!"]), " ".join(rng.choices(words, k=rng.randint(0, 5))))
        for i in range(150)
    ]
    rows += [(9, 0, i, "p", "sure", "en_GB", s, None, t) for i, (s, t) in enumerate([(1, "awful broken")] * 30 + [(5, "awful broken")] + [(5, "great")] * 30 + [(2, "great")])]
    rows += [(10, 0, 0, "p", "only", None, 5, "unread", "word")]
    schema = "pos_product int, page_no int, pos int, queried_product_id string, review_id string, locale string, rating int, title string, text string"
    found = sorted((tuple(r) for r in conflicts.text_rating_conflicts(spark.createDataFrame(rows, schema)).collect()), key=str)

    read = [(r[3], r[4], (r[5] or "").split("_")[0], r[6], set(re.findall(r"[^\W\d_]+", f"{r[7] or ''} {r[8]}".lower()))) for r in rows if r[6]]
    wanted = []
    for i, (product, review, language, rating, own) in enumerate(read):
        others = [(r[3] <= 3, r[4]) for j, r in enumerate(read) if j != i and r[2] == language]
        n_all, p_all = sum(n for n, _ in others), sum(not n for n, _ in others)
        odds = math.log((n_all + 1) / (p_all + 1))
        for word in own:
            n, p = sum(neg for neg, s in others if word in s), sum(not neg for neg, s in others if word in s)
            if n + p:
                odds += math.log((n + 1) / (n_all + 2)) - math.log((p + 1) / (p_all + 2))
        p = 1 / (1 + math.exp(-odds))
        wanted.append((product, review, language, rating, p, p >= 0.9 if rating > 3 else p <= 0.1))
    wanted.sort(key=str)
    key = lambda r: (str(r[:4]), round(r[4], 9))
    for a, b in zip(sorted(found, key=key), sorted(wanted, key=key), strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4], abs=1e-12) and a[5] == b[5]
    assert [r[3] for r in found if r[1] == "sure" and r[5]] == [2, 5]
    assert next(r[4] for r in found if r[1] == "only") == 0.5


def test_rare_words_speak_for_a_review_as_common_ones_do(spark, monkeypatch):
    # Reviews made up for the test.
    rng = random.Random(7)
    words = [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(0, 0, i, "p", f"r{i}", rng.choice(["it_IT", "en_GB"]), rng.choice([1, 5]), "", " ".join(rng.choices(words, k=4))) for i in range(60)]
    schema = "pos_product int, page_no int, pos int, queried_product_id string, review_id string, locale string, rating int, title string, text string"
    reviews = spark.createDataFrame(rows, schema)
    found = []
    for most in (conflicts.COMMON_WORDS, 5):
        monkeypatch.setattr(conflicts, "COMMON_WORDS", most)
        found.append({r.review_id: round(r.p_negative, 12) for r in conflicts.text_rating_conflicts(reviews).collect()})
    assert found[0] == found[1] and len(found[0]) == 60


def _body(n):
    return '{"data": {"reviews": {"reviews": [' + ", ".join(['{"id": "x"}'] * n) + "]}}}"


def test_pages_that_a_crawl_still_needs(spark, monkeypatch):
    monkeypatch.setattr(crawl, "BLOCK", 3)
    day = lambda n: datetime(2026, 3, 1) + timedelta(days=n)
    landed = {
        "done": {0: 50, 1: 50, 2: 3, 7: 50}, "none": {}, "open": {0: 50, 1: 50}, "gaps": {1: 50, 2: 50, 8: 50, 9: 0},
        "bad": {0: "oops", 1: 50, 2: "oops"}, "late": {-1: 2, 4: 50, 20: 50}, "short": {0: 0}, "unlisted": {3: 50},
    }
    rows = [(code, page, day(1), n if n == "oops" else _body(n)) for code, pages in landed.items() for page, n in pages.items()]
    # A later good fetch replaces a bad one, and a later bad fetch a good one.
    rows += [("done", 1, day(0), "oops"), ("done", 1, day(1), _body(50)), ("open", 1, day(2), "oops")]
    pages = spark.createDataFrame(rows, "queried_product_id string, page_no int, fetched_at timestamp, body string")
    codes = spark.createDataFrame([(c,) for c in landed if c != "unlisted"], "model_code string")
    urls = spark.createDataFrame([("done", "u1"), ("new", "u2"), ("DONE", "u3")], "model_code string, url string")
    found = crawl.crawl_plan(urls, codes, codes, pages)
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted([
        ("product", "new", "u2", None, None), ("product", "DONE", "u3", None, None),
        ("reviews", "none", None, 0, None), ("reviews", "open", None, 1, None),
        ("reviews", "gaps", None, 0, 0), ("reviews", "gaps", None, 3, 7),
        ("reviews", "bad", None, 0, 0), ("reviews", "bad", None, 2, None),
        ("reviews", "late", None, 0, 3), ("reviews", "late", None, 5, 19), ("reviews", "late", None, 21, None),
    ], key=str)


def test_all_of_them_run_on_landed_documents(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    ratings = analyses.adjusted_product_ratings(spark, base).collect()
    assert ratings and all(abs(r.adjusted_rating - r.mean_rating) < 2 for r in ratings)
    assert all(0 <= r.importance <= 1 for r in analyses.rating_drivers(spark, base).collect())
    assert analyses.text_rating_conflicts(spark, base).where("p_negative between 0 and 1").count() > 0
    published = analyses.publish_reviews(spark, base)
    assert published.groupBy(*publishing.TRAITS).count().where("count < 5").isEmpty() and not published.isEmpty()
    # All products of this sample have a page.
    assert {r.kind for r in analyses.crawl_plan(spark, base).collect()} == {"reviews"}
