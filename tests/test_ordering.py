"""Running offsets and the surrogate key against plain-Python running sums."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlens.operators.ordering import exclusive_offsets
from claimlens.operators.warehouse import surrogate_key


def brute_offsets(rows):
    out, total = {}, 0
    for major, minor, v in sorted(rows):
        out[(major, minor)] = total
        total += v
    return out


@pytest.mark.parametrize("major_block,minor_block", [(1, 1), (2, 3), (4096, 1024)])
def test_offsets_match_running_sum(spark, major_block, minor_block):
    rng = random.Random(7)
    rows = []
    for major in rng.sample(range(0, 500), 40):
        # one "hot" major key with many minor keys, the rest with few
        n_minor = 200 if major % 7 == 0 else rng.randint(1, 5)
        for minor in rng.sample(range(0, 1000), n_minor):
            rows.append((major, minor, rng.randint(0, 50)))
    df = spark.createDataFrame(rows, "major long, minor int, n long").repartition(5)
    got = {
        (r["major"], r["minor"]): r["offset"]
        for r in exclusive_offsets(df, "major", "minor", "n", major_block=major_block, minor_block=minor_block).collect()
    }
    assert got == brute_offsets(rows)


def test_offsets_without_minor(spark):
    rows = [(5, 3), (1, 0), (9, 7), (2, 2), (30, 1)]
    df = spark.createDataFrame(rows, "seq long, n int")
    got = {r["seq"]: r["base"] for r in exclusive_offsets(df, "seq", None, "n", out="base", major_block=2).collect()}
    assert got == {1: 0, 2: 0, 5: 2, 9: 5, 30: 12}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 6), st.integers(0, 49)), min_size=1, max_size=60, unique=True))
def test_surrogate_key_is_gap_free_and_ordered(spark, triples):
    rows = [(p, g, i, f"r{n}") for n, (p, g, i) in enumerate(triples)]
    df = spark.createDataFrame(rows, "pos_product long, page_no int, pos int, review_id string").repartition(3)
    keyed = surrogate_key(df).collect()
    by_key = sorted(keyed, key=lambda r: r["review_key"])
    assert [r["review_key"] for r in by_key] == list(range(1, len(rows) + 1))
    assert [(r["pos_product"], r["page_no"], r["pos"]) for r in by_key] == sorted(triples)
