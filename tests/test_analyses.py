"""Analyses against plain versions in Python, on small random tables made up for the tests."""

import math
import random
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from claimlens.operators import history, mention_words, sharing, validation
from claimlens.operators.pages import page_records
from claimlens.rules import Feature, FeatureRules
from claimlens.sources.scratch import Scratch

RULES = FeatureRules((
    Feature("quiet", 1, product="silen", exact="Quiet", broad=("noise", "loud")),
    Feature("dry", 2, product="asciug", broad=("wet",)),
    Feature("rare", 3, product="xyz", broad=("zzz",)),
))
FACT = "product_id string, rating int, rating_programs int, rating_loading int, rating_washing int, rating_noise int, " \
    "year int, month int, title_en string, text_en string, review_key long"
DIM = "product_id string, has_quiet boolean, has_dry boolean, has_rare boolean"


@pytest.fixture
def scratch(spark):
    return Scratch(spark, "test")


@pytest.fixture(scope="module")
def dim_rows():
    rng = random.Random(2)
    return [(f"p{i}", rng.random() < 0.5, rng.choice([True, False, None]), True) for i in range(12)] + [("unread", True, True, True)]


@pytest.fixture(scope="module")
def fact_rows():
    rng = random.Random(3)
    words = ["noise", "so LOUD", "wet dishes", "fine", None, "good"]
    stars = [None, 1, 2, 3, 4, 5]
    return [
        (f"p{rng.randrange(14)}", *(rng.choice(stars) for _ in range(4)), None, rng.choice([2023, 2024, None]),
         rng.randint(1, 12), rng.choice(words), rng.choice(words), i)
        for i in range(500)
    ]


@pytest.fixture(scope="module")
def tables(spark, fact_rows, dim_rows):
    return spark.createDataFrame(fact_rows, FACT), spark.createDataFrame(dim_rows, DIM)


def test_words_with_the_highest_likelihood_ratio(spark, dim_rows):
    rng = random.Random(6)
    words = ["Silenzio", "però", "acqua", "ottimo", "è", "rumore", "bello", "b2b", "ÀCQUA"]
    rows = [
        (f"p{rng.randrange(12)}", rng.choice(["it", "de"]), rng.choice([None, "", "Ottimo!"]), " ".join(rng.choices(words, k=4)))
        for _ in range(300)
    ]
    reviews = spark.createDataFrame(rows, "queried_product_id string, language string, title string, text string")
    products = spark.createDataFrame(dim_rows, DIM).withColumnRenamed("product_id", "model_code")
    found = {(r.feature, r.language, r["rank"]): tuple(r)[3:] for r in mention_words.learn_mention_words(reviews, products, 3).collect()}

    wanted = {}
    for i, feature in enumerate(("quiet", "dry", "rare"), 1):
        has = {d[0]: bool(d[i]) for d in dim_rows}
        for language in ("it", "de"):
            sets = [(has[r[0]], set(re.findall(r"[^\W\d_]+", f"{r[2] or ''} {r[3]}".lower()))) for r in rows if r[1] == language]
            all_ = Counter(h for h, _ in sets)
            if not all_[True] or not all_[False]:
                continue
            scored = []
            for word in set().union(*(s for _, s in sets)):
                n = Counter(h for h, s in sets if word in s)
                if n[True] / all_[True] <= n[False] / all_[False]:
                    continue
                score = 0
                for h in (True, False):
                    for seen, column in ((n[h], n[True] + n[False]), (all_[h] - n[h], len(sets) - n[True] - n[False])):
                        score += 2 * seen * math.log(seen * len(sets) / (all_[h] * column)) if seen else 0
                scored.append((-score, word, n[True], n[False]))
            for rank, (score, word, a, b) in enumerate(sorted(scored)[:3], 1):
                wanted[feature, language, rank] = (word, a, b, pytest.approx(-score))
    assert found == wanted and found


def test_groups_join_the_ends_of_long_chains(spark, scratch):
    chain = [(f"m{i:02d}", f"r{j}") for i in range(60) for j in (i, i + 1)]
    others = [("a", "x"), ("b", "x"), ("b", "x"), ("A", "X"), ("c", None), ("d", " "), ("e", " "), ("c", "y"), ("f", "")]
    rows = chain + others
    random.Random(1).shuffle(rows)
    reviews = spark.createDataFrame(rows, "queried_product_id string, review_id string")
    found = {r.queried_product_id: tuple(r)[1:] for r in sharing.review_sharing_groups(reviews, scratch).collect()}
    wanted = {m: ("m00", 60, 61) for m, _ in chain} | {"a": ("a", 2, 1), "b": ("a", 2, 1), "A": ("A", 1, 1)}
    assert found == wanted | {"c": ("c", 1, 1), "d": ("d", 1, 0), "e": ("e", 1, 0), "f": ("f", 1, 0)}


def test_a_return_to_old_values_is_a_new_version(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/product_pages.parquet")
    records = page_records(pages.limit(40)).collect()
    attributes = lambda r: tuple(r[c] for c in history.ATTRIBUTES)
    html = {(r.model_code, r.fetched_at): r.html for r in pages.select("model_code", "fetched_at", "html").collect()}
    one, two = records[0], next(r for r in records if r.name != records[0].name)
    day = lambda n: datetime(2026, 3, 1) + timedelta(days=n)
    texts = [html[r.model_code, r.fetched_at] for r in (one, one, two, one)]
    made_up = [("same", day(i), t) for i, t in enumerate(texts)] + [("same", day(3), texts[3]), ("SAME", day(2), texts[0])]
    df = spark.createDataFrame(made_up, "model_code string, fetched_at timestamp, html string")
    found = sorted(history.product_history(df).collect())
    assert [tuple(r)[:4] for r in found] == [
        ("SAME", 1, day(2), None), ("same", 1, day(0), day(2)), ("same", 2, day(2), day(3)), ("same", 3, day(3), None),
    ]
    wanted = {r["version"]: attributes(r) for r in found if r.model_code == "same"}
    assert wanted[1] == wanted[3] != wanted[2]
    assert wanted[1][0] == one.name and wanted[2][0] == two.name


@pytest.fixture(scope="module")
def bodies():
    """Made-up responses with the reasons that each page and its reviews have."""
    page = lambda *reviews: '{"data": {"reviews": {"reviews": [' + ", ".join(reviews) + "]}}}"
    return [
        (page(), []), ("{}", []), ('{"data": {}}', []), ('{"data": {"reviews": {"reviews": null}}}', []),
        ('{"data": null}', ["bad_page"]), ('{"data": "{}"}', ["bad_page"]), ('{"data": {"reviews": []}}', ["bad_page"]),
        ('{"data": {"reviews": {"reviews": {}}}}', ["bad_page"]), ('{"data": {"reviews": null}}', ["bad_page"]),
        ("[1]", ["bad_page"]), ('{"data": {"rev', ["bad_page"]), ("{} x", ["bad_page"]), ("{}, {}", ["bad_page"]), ("", ["bad_page"]),
        (page('{"id": "a", "title": null, "text": null}', '{"id": "b", "date": "soon"}'), [(0, "a", "null_field"), (1, "b", "bad_date")]),
        (page('{"date": "2024-02-30", "badges": null}'), [(0, None, "null_field"), (0, None, "bad_date")]),
        (page('{"id": "c", "date": null, "user": null, "title": ""}', '{"id": "d", "date": " "}', '{"date": "2024-02-03T04:05:06Z"}'), []),
    ]


def test_defects_of_landed_pages(spark, bodies):
    now = datetime(2026, 3, 2)
    rows = [("p", i, now, b) for i, (b, _) in enumerate(bodies)]
    rows += [rows[4], ("p", 5, now - timedelta(days=1), "{}"), ("p", 0, now - timedelta(days=1), "nothing")]
    pages = spark.createDataFrame(rows, "queried_product_id string, page_no int, fetched_at timestamp, body string")
    defects = validation.review_defects(pages)
    found = sorted((tuple(r)[1:] for r in defects.collect()), key=str)
    wanted = [(i, *((None, None, d) if d == "bad_page" else d)) for i, (_, ds) in enumerate(bodies) for d in ds]
    assert found == sorted(wanted, key=str)
    validation.refuse(defects, ())
    validation.refuse(defects.where("reason = 'bad_page'"), ["bad_date"])
    with pytest.raises(validation.DefectError, match="bad_date"):
        validation.refuse(defects, ["bad_date"])
    with pytest.raises(ValueError, match="unknown"):
        validation.refuse(defects, ["late"])
