"""Rule tables, date parts and review defaults on small made-up rows."""

from pyspark.sql import functions as F

from claimlens.functions.text import date_parts
from claimlens.operators import reviews as R
from claimlens.operators import staging as S
from claimlens.rules import load_feature_rules


def test_every_pattern_of_a_feature_counts(spark):
    rules = [(1, "dry", 1, "product", "turbo"), (2, "dry", 1, "product", "a|b dry"), (3, "dry", 1, "exact", "x"), (4, "dry", 1, "exact", "y")]
    feature = load_feature_rules(
        spark.createDataFrame(rules, "rule_id long, feature string, feature_pos int, scope string, pattern string")
    ).by_name("dry")
    claims = spark.createDataFrame([(["Turbo"],), (["b dry"],), (["other"],)], "claims array<string>")
    assert [r[0] for r in claims.select(S.feature_flag(F.col("claims"), feature.product)).collect()] == [True, True, False]
    assert feature.exact == "(?:x)|(?:y)"


def test_times_stay_as_written_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        # The clocks skip this hour in Rome.
        row = spark.createDataFrame([("2026-03-29T02:30:00+01:00",)], "d string").select(
            *(c.alias(n) for n, c in date_parts(F.col("d")).items())
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.year, row.month, row.day, row.time) == (2026, 3, 29, "02:30:00")


def test_defaults_are_for_absent_keys_only(spark):
    texts = ['{"id":"1"}', '{"id":"2","locale":null,"date":null,"user":null,"productId":null,"upVotes":null}']
    elements = spark.createDataFrame([("A", 0, i, t) for i, t in enumerate(texts)], "queried_product_id string, page_no int, pos int, review string")
    absent, null = R.flatten(elements).orderBy("pos").select("locale", "date", "user", "review_product_id", "upvotes").collect()
    assert tuple(absent) == ("", "", "", "", 0) and tuple(null) == (None,) * 5
