"""Surrogate keys, the rank-sum test and the mention report on hand-built rows (texts are invented)."""

import itertools
import math
from pyspark.sql import functions as F
from claimlens.operators import warehouse as W
from claimlens.rules import Feature, FeatureRules


def test_surrogate_key_is_gap_free_in_order_for_any_partitioning(spark):
    rows = [(p, g, i, f"r{p}-{g}-{i}") for p in (3, 1, 2) for g in (0, 1, 4) for i in range(p + g)]
    df = spark.createDataFrame(rows, "pos_product long, page_no int, pos int, review_id string")
    expected = [r[3] for r in sorted(rows)]
    for parts in (1, 3, 7):
        keyed = W.surrogate_key(df.repartition(parts)).orderBy("review_key").collect()
        assert [r.review_key for r in keyed] == list(range(1, len(rows) + 1))
        assert [r.review_id for r in keyed] == expected


def test_dedup_keep_first_keeps_whole_first_row(spark):
    df = spark.createDataFrame([("A", 2, "late"), ("A", 1, "early"), ("B", 5, "only")], "k string, o int, v string")
    got = {r.k: (r.o, r.v) for r in W.dedup_keep_first(df, "k", ["o"]).collect()}
    assert got == {"A": (1, "early"), "B": (5, "only")}


def _brute_p(x, y):
    n1, n2 = len(x), len(y)
    allv = x + y
    n = n1 + n2
    ranks = {}
    s = sorted(allv)
    for v in set(allv):
        first = s.index(v)
        last = len(s) - 1 - s[::-1].index(v)
        ranks[v] = (first + last) / 2 + 1
    u1 = sum(ranks[v] for v in x) - n1 * (n1 + 1) / 2
    ties = {v: allv.count(v) for v in set(allv)}
    tie = sum(t ** 3 - t for t in ties.values())
    if len(ties) == 1:
        return u1, 1.0
    big = max(u1, n1 * n2 - u1)
    if tie == 0 and min(n1, n2) <= 8:
        hits = total = 0
        for combo in itertools.combinations(range(n), n1):
            xs = [allv[i] for i in combo]
            ys = [allv[i] for i in range(n) if i not in combo]
            u = sum((a > b) + 0.5 * (a == b) for a in xs for b in ys)
            total += 1
            hits += u >= big - 1e-9
        return u1, min(1.0, 2 * hits / total)
    sd = math.sqrt(n1 * n2 / 12 * ((n + 1) - tie / (n * (n - 1))))
    return u1, min(1.0, math.erfc((big - n1 * n2 / 2 - 0.5) / sd / math.sqrt(2)))


def test_rounding_is_half_even(spark):
    from claimlens.functions.text import round_half_even

    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,), (-0.125,)], "x double")
    got = [r.v for r in df.select(round_half_even(F.col("x"), 2).alias("v")).collect()]
    assert got == [0.12, 0.38, 2.5, -0.12]


def _fact(spark):
    rows = [
        (1, "A", 5, "TimeLight works", "great app"),
        (2, "A", 4, None, "nothing relevant"),
        (3, "A", 3, "app", "low rating"),
        (4, "B", 5, "app", "product without the claim"),
        (5, "Z", 5, "app", "orphan review"),
        (6, "A", None, "app", "no rating"),
    ]
    return spark.createDataFrame(
        rows, "review_key long, product_id string, rating int, title_en string, text_en string"
    ).withColumn("country", F.lit("IT"))


RULES = FeatureRules((
    Feature("link_app", 1, product="x", exact=r"time\s*light", broad=(r"\bapp\b",)),
    Feature("no_flag", 2, product=None, exact=None, broad=("anything",)),
    Feature("product_only", 3, product="y"),
))
