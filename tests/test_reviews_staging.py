"""Review flattening, paging, staging and translation on hand-built rows.

Review texts, ids and users below are made up for the tests.
"""

import json
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimlens.functions.text import date_parts, locale_parts
from claimlens.operators import reviews as R
from claimlens.operators import staging as S
from claimlens.operators import translation as T
from claimlens.rules import CodeLabels, Feature, FeatureRules

PAGE_SCHEMA = "queried_product_id string, page_no int, fetched_at timestamp, body string"


def _page(reviews):
    return json.dumps({"data": {"reviews": {"reviews": reviews}}})


def test_flatten_defaults_nulls_and_last_entry(spark):
    review = {
        "id": "r1", "productId": "P2", "locale": "it_IT", "date": "2024-01-02T03:04:05.000+02:00",
        "rating": 4, "title": "a\r\nb", "text": None, "upVotes": None,
        "badges": [{"id": "verifiedPurchaser"}],
        "secondaryRating": [{"category": "Rumorosità", "value": 2}, {"category": "Rumorosità", "value": 5}],
        "context": [{"category": "Età", "value": "Da 25 a 34"}, {"category": "età", "value": "x"}],
    }
    only_id = {"id": "r2"}
    df = spark.createDataFrame([("P1", 0, datetime.fromisoformat("2026-03-01"), _page([review, only_id]))], PAGE_SCHEMA)
    rows = R.flatten(R.review_elements(R.landed_pages(df))).orderBy("pos").collect()
    a, b = rows
    assert (a.title, a.text, a.upvotes, a.downvotes) == ("a  b", "", None, 0)
    assert (a.is_verified, a.is_incentivized, a.rating_noise, a.rating_programs) == (True, False, 5, None)
    assert (a.age, a.household, a.review_product_id) == ("Da 25 a 34", "", "P2")
    assert (b.review_id, b.locale, b.rating, b.recommendation, b.upvotes) == ("r2", "", None, None, 0)


def test_assemble_stops_at_first_short_page_and_keeps_latest_fetch(spark):
    full = _page([{"id": f"x{i}"} for i in range(50)])
    short = _page([{"id": "s"}])
    rows = [
        ("A", 0, datetime.fromisoformat("2026-03-01"), full),
        ("A", 1, datetime.fromisoformat("2026-03-01"), short),
        ("A", 1, datetime.fromisoformat("2026-03-02"), full),  # refetched later: now full
        ("A", 2, datetime.fromisoformat("2026-03-01"), _page([])),
        ("A", 3, datetime.fromisoformat("2026-03-01"), full),  # stray page past the stop
        ("B", 0, datetime.fromisoformat("2026-03-01"), "{not json"),  # made-up broken body
        ("B", 1, datetime.fromisoformat("2026-03-01"), full),
        ("C", 0, datetime.fromisoformat("2026-03-01"), full),
        ("C", 0, datetime.fromisoformat("2026-03-01"), full),  # landed twice
    ]
    df = spark.createDataFrame(rows, PAGE_SCHEMA)
    got = sorted((r.queried_product_id, r.page_no, r.n_reviews) for r in R.assemble_pages(R.landed_pages(df)).collect())
    assert got == [("A", 0, 50), ("A", 1, 50), ("A", 2, 0), ("B", 0, 0), ("C", 0, 50)]


def test_distinct_reviews_keeps_first_and_all_null_ids(spark):
    cols = ["review_id", "pos_product", "page_no", "pos", "queried_product_id"]
    df = spark.createDataFrame(
        [("r", 2, 0, 0, "B"), ("r", 1, 5, 3, "A"), (None, 1, 0, 0, "A"), (None, 1, 0, 1, "A")],
        "review_id string, pos_product long, page_no int, pos int, queried_product_id string",
    ).select(*cols)
    got = sorted((r.review_id or "", r.queried_product_id, r.pos) for r in R.distinct_reviews(df).collect())
    assert got == [("", "A", 0), ("", "A", 1), ("r", "A", 3)]


def test_locale_and_dates(spark):
    df = spark.createDataFrame(
        [("sr_Latn_RS", "2024-08-22T21:35:07.001Z"), ("it", "20240102T030405"), ("", ""),
         (None, "2024-05-14T07:25:00.000+02:00"), ("en_US", "not a date")],
        "locale string, date string",
    )
    lang, country = locale_parts(F.col("locale"))
    parts = date_parts(F.col("date"))
    rows = df.select(lang.alias("l"), country.alias("c"), *[v.alias(k) for k, v in parts.items()]).collect()
    assert [tuple(r) for r in rows] == [
        ("sr", "Latn_RS", 2024, 8, 22, "21:35:07.001000"),
        ("it", "", 2024, 1, 2, "03:04:05"),
        ("", "", None, None, None, None),
        ("", "", 2024, 5, 14, "07:25:00"),
        ("en", "US", None, None, None, None),
    ]


def test_clean_names_and_split_claims(spark):
    df = spark.createDataFrame(
        [('"Lavastoviglie, 60 cm"QWS4000004', "Quick Start: avvio rapido | Nota: valori | Nota bene, lungo | corto | https://x.y/z | Scopri di più qui | Nota* asterisco lungo"),
         ("Lavastoviglie QWS4000004 ", ""), ("  ,Forno QWs4000004", None)],
        "name string, highlights_raw string",
    )
    rows = df.select(S.clean_name(F.col("name")).alias("n"), S.split_claims(F.col("highlights_raw")).alias("c")).collect()
    assert rows[0].n == "Lavastoviglie, 60 cm" and rows[0].c == ["Quick Start: avvio rapido", "Nota: valori"]
    assert rows[1].n == "Lavastoviglie QWS4000004" and rows[1].c == []
    assert rows[2].n == "Forno QWs4000004" and rows[2].c == []


def test_feature_flags_evidence_and_prevalence(spark):
    rules = FeatureRules((
        Feature("turbo_dry", 1, product=r"Turbo\s*Dry"),
        Feature("link_app", 2, product=r"Link\s*App"),
    ))
    long_pre = "😀" * 45 + " prima "
    raw = spark.createDataFrame(
        [("A", "Lavastoviglie", "https://h/lavastoviglie/a/A", False, long_pre + "TURBODRY   asciuga | Link App: usa il telefono"),
         ("B", "Dishwasher", "https://h/accessori/b", False, "Turbo Dry bene ok ok"),
         ("C", "Forno", "https://h/forni/c", None, "Turbo Dry bene ok ok"),
         ("D", "lavastoviglie", "https://h/forni/d", True, "")],
        "model_code string, name string, url string, is_discontinued boolean, highlights_raw string",
    )
    for c, t in [("serie", "string"), ("install_type", "string"), ("energy_class", "string"),
                 ("avg_rating", "double"), ("review_count", "int")]:
        raw = raw.withColumn(c, F.lit(None).cast(t))
    staged = S.stage_products(raw, rules)
    got = {r.model_code: r for r in staged.collect()}
    assert set(got) == {"A", "D"}
    a = got["A"]
    assert a.has_turbo_dry and a.has_link_app
    assert a.has_turbo_dry_evidence == "..." + "😀" * 33 + " prima TURBODRY asciuga..."
    assert got["D"].has_turbo_dry is False and got["D"].has_turbo_dry_evidence == ""
    prev = {r.feature: (r.n, r.n_active, r.pct) for r in S.feature_prevalence(staged, rules).collect()}
    assert prev == {"turbo_dry": (1, 1, 100), "link_app": (1, 1, 100)}
    none_active = S.feature_prevalence(staged.filter("model_code = 'D'"), rules)
    assert {r.feature: r.pct for r in none_active.collect()} == {"turbo_dry": 0, "link_app": 0}


def test_encode_categories_exact_labels(spark):
    labels = CodeLabels({"age": {"Da 25 a 34": 29.0}, "household": {"coppia": 2.0}, "usage": {"raramente": 0.1}})
    df = spark.createDataFrame([("Da 25 a 34", "coppia", "raramente"), ("DA 25 A 34", "", "x")],
                               "age string, household string, usage_frequency string")
    enc = S.encode_categories(labels)
    rows = [tuple(r) for r in df.select(*[v.alias(k) for k, v in enc.items()]).collect()]
    assert rows == [(29, 2, 0.1), (None, None, None)]


def _staged(spark):
    rows = [
        # review_id, locale, title, text, pos_product, page_no, pos
        ("m1", "it_IT", "ciao", "testo", 1, 0, 0),
        ("m1", "en_US", "later", "row", 2, 0, 0),
        ("e1", "en_GB", "Hi", "There", 1, 0, 1),
        ("c1", "de_DE", "hallo", "welt", 1, 0, 2),
        (None, "fr_FR", "sans", "id", 1, 0, 3),
        ("b1", "it_IT", "", "  ", 1, 0, 4),
    ]
    return spark.createDataFrame(
        rows, "review_id string, locale string, title string, text string, pos_product long, page_no int, pos int"
    )


def _memo(spark):
    return spark.createDataFrame(
        [("c1", "Hello", "World", datetime.fromisoformat("2026-01-01")), ("c1", "Edited", "Later", datetime.fromisoformat("2026-02-01")),
         ("", "Blank", "Shared", datetime.fromisoformat("2026-01-01"))],
        T.MEMO_SCHEMA,
    )


def _upper():
    def upper(texts: pd.Series) -> pd.Series:
        """A stand-in translator: upper-cases its input."""
        return texts.str.upper()

    return upper


def test_translation_routes_memo_and_rerun(spark, work):
    import uuid

    memo_dir = f"{work}/memo-{uuid.uuid4().hex}"
    reviews = _staged(spark)
    out, n = T.translate_reviews(spark, reviews, _memo(spark), memo_dir, _upper())
    got = {(r.review_id, r.pos_product): (r.route, r.title_en, r.text_en) for r in out.collect()}
    assert got[("m1", 1)] == ("miss", "CIAO", "TESTO")
    assert got[("m1", 2)] == ("miss", "CIAO", "TESTO")
    assert got[("e1", 1)] == ("bypass", "Hi", "There")
    assert got[("c1", 1)] == ("hit", "Hello", "World")
    assert got[(None, 1)] == ("hit", "Blank", "Shared")
    assert got[("b1", 1)] == ("miss", "", "")
    assert n == 2
    again, n2 = T.translate_reviews(spark, reviews, _memo(spark), memo_dir, _upper())
    assert n2 == 0
    assert {(r.review_id, r.pos_product): (r.route, r.title_en, r.text_en) for r in again.collect()} == got


def test_translation_resumes_after_interruption(spark, work):
    import uuid

    memo_dir = f"{work}/memo-{uuid.uuid4().hex}"
    rows = [(f"id{i:03d}", "it_IT", f"t{i}", f"x{i}", 1, 0, i) for i in range(7)]
    reviews = spark.createDataFrame(
        rows, "review_id string, locale string, title string, text string, pos_product long, page_no int, pos int"
    )
    base = spark.createDataFrame([], T.MEMO_SCHEMA)
    saved = T.translation_memo(base, T.read_saved_entries(spark, memo_dir))
    lookup = T.cache_lookup(reviews, saved)
    first = T.translate_misses(spark, lookup, saved, _upper(), memo_dir, batch_size=3, stop_after_batches=1)
    assert first == 3
    saved = T.translation_memo(base, T.read_saved_entries(spark, memo_dir))
    lookup = T.cache_lookup(reviews, saved)
    second = T.translate_misses(spark, lookup, saved, _upper(), memo_dir, batch_size=3)
    assert second == 4
    final = {r.review_id: r.title_en for r in T.translation_memo(base, T.read_saved_entries(spark, memo_dir)).collect()}
    assert final == {f"id{i:03d}": f"T{i}" for i in range(7)}
    entries = T.read_saved_entries(spark, memo_dir).count()
    assert entries == 7


def test_finished_batches_outlive_a_failed_job(spark, work):
    """Every batch but one is translated before the service of this made-up translator fails."""
    import uuid

    memo_dir = f"{work}/memo-{uuid.uuid4().hex}"
    rows = [(f"id{i:03d}", f"t{i}", f"x{i}", T.MISS) for i in range(30)]
    lookup = spark.createDataFrame(rows, "review_id string, title string, text string, status string")
    none = spark.createDataFrame([], T.MEMO_SCHEMA)

    def failing(texts: pd.Series) -> pd.Series:
        import time

        if "t7" in set(texts):
            time.sleep(5)
            raise RuntimeError("service not available")
        return texts.str.upper()

    with pytest.raises(Exception, match="service not available"):
        T.translate_misses(spark, lookup, none, failing, memo_dir, batch_size=3)
    saved = {r.review_id for r in T.read_saved_entries(spark, memo_dir).collect()}
    assert 15 <= len(saved) <= 27 and "id007" not in saved
    again = T.translate_misses(spark, lookup, T.translation_memo(T.read_saved_entries(spark, memo_dir)), _upper(), memo_dir, 3)
    assert again == 30 - len(saved)
    assert sorted(r.review_id for r in T.read_saved_entries(spark, memo_dir).collect()) == [r[0] for r in rows]


def test_paced_translator_takes_its_time_and_keeps_results():
    import time

    texts = pd.Series(["a", "b", "c", "d"])
    slow = T.paced(T.keep_original, 0.02)
    start = time.monotonic()
    out = slow(texts)
    assert time.monotonic() - start >= 0.08
    assert list(out) == ["a", "b", "c", "d"]


def test_task_cap_translates_the_same_ids(spark, work):
    import uuid

    rows = [(f"id{i:03d}", "it_IT", f"t{i}", f"x{i}", 1, 0, i) for i in range(20)]
    reviews = spark.createDataFrame(
        rows, "review_id string, locale string, title string, text string, pos_product long, page_no int, pos int"
    ).repartition(6)
    base = spark.createDataFrame([], T.MEMO_SCHEMA)
    memo_dir = f"{work}/memo-{uuid.uuid4().hex}"
    lookup = T.cache_lookup(reviews, base.select("review_id", "title_en", "text_en"))
    n = T.translate_misses(spark, lookup, base, _upper(), memo_dir, batch_size=3, max_tasks=2)
    assert n == 20
    final = {r.review_id: r.title_en for r in T.translation_memo(base, T.read_saved_entries(spark, memo_dir)).collect()}
    assert final == {f"id{i:03d}": f"T{i}" for i in range(20)}


def test_element_text_writes_back_characters_outside_the_basic_plane(spark):
    from pyspark.sql import functions as F

    from claimlens.operators.reviews import element_text, response_reviews

    # Made-up responses: an emoji written plainly, and text holding a literal backslash-u sequence.
    bodies = [
        '{"data": {"reviews": {"reviews": [{"id": "a", "text": "ok \U0001F600 \U0001F600 fine"}]}}}',
        '{"data": {"reviews": {"reviews": [{"id": "b", "text": "path \\\\uD83D\\\\uDE00 kept"}]}}}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    out = [
        r[0] for r in df.select(F.explode(response_reviews(F.col("body"))).alias("e"))
        .select(element_text(F.col("e"))).collect()
    ]
    assert out == [
        '{"id":"a","text":"ok \U0001F600 \U0001F600 fine"}',
        '{"id":"b","text":"path \\\\uD83D\\\\uDE00 kept"}',
    ]
