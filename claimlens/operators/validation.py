"""Defects of landed review pages that a load would pass over in silence.

An error body and a page of the wrong shape both look like a page without reviews,
which ends a product's paging; null fields and unreadable dates are patched or lost.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.text import date_parts, strip
from claimlens.operators.reviews import response_reviews

BAD_PAGE, NULL_FIELD, BAD_DATE = "bad_page", "null_field", "bad_date"
REASONS = (BAD_PAGE, NULL_FIELD, BAD_DATE)
# Review fields that are written as absent, never as null, in a sound response.
NEVER_NULL = ("title", "text", "badges", "secondaryRating", "context")


class DefectError(ValueError):
    """Raised when landed pages have a defect that the caller does not accept."""


def _members(value: Column) -> Column:
    """The members of a JSON object; null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def is_bad_page(body: Column) -> Column:
    """Whether a body is no JSON object, or has something else where its review list or the way to it should be.

    What is absent makes an empty page, not a bad one.
    """
    # In brackets, text after the object makes the whole invalid.
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    # Most pages are one object that leads to a review, which is seen without taking the page apart.
    sound = F.try_variant_get(parsed, "$[1]", "variant").isNull() & (
        F.try_variant_get(parsed, "$[0].data.reviews.reviews[0]", "variant").isNotNull()
    )
    whole = F.try_variant_get(parsed, "$", "array<variant>")
    bad = F.coalesce(F.size(whole) != 1, F.lit(True))
    inside = _members(F.get(whole, 0))
    bad = bad | inside.isNull()
    for key in ("data", "reviews"):
        here = F.map_contains_key(inside, key)
        inside = _members(F.try_element_at(inside, F.lit(key)))
        bad = bad | F.coalesce(here & inside.isNull(), F.lit(False))
    listed = F.try_element_at(inside, F.lit("reviews"))
    there = F.map_contains_key(inside, "reviews") & ~F.is_variant_null(listed)
    no_list = there & F.try_variant_get(listed, "$", "array<variant>").isNull()
    return F.when(sound, False).otherwise(bad | F.coalesce(no_list, F.lit(False)))


def review_defects(review_pages: DataFrame) -> DataFrame:
    """(queried_product_id, page_no, pos, review_id, reason): each defect of the latest fetch of every page.

    A bad page has no position and review id. `null_field` stands once for a review with any null among the
    fields that are never null, `bad_date` for a date that is neither blank nor readable.
    """
    keys = ["queried_product_id", "page_no"]
    # Fetches of one page at one time are copies; should they differ, the digest picks one.
    fetches = review_pages.where("fetched_at is not null").select(
        *keys, F.struct("fetched_at", F.xxhash64("body").alias("digest")).alias("fetch"), "body"
    )
    none = F.array().cast("array<string>")
    parsed = fetches.select(
        *keys, "fetch", is_bad_page(F.col("body")).alias("bad"), F.coalesce(response_reviews(F.col("body")), none).alias("reviews")
    )
    # A page without reviews keeps a row, for its own defect.
    rows = parsed.select(*keys, "fetch", "bad", F.posexplode_outer("reviews").alias("pos", "review"))
    # Read once for all fields, and only where something is null.
    rows = rows.select(
        "*", F.get_json_object("review", "$.date").alias("date"),
        F.when(F.col("review").contains("null"), F.from_json("review", "map<string,string>")).alias("fields"),
    )
    fields, date = F.col("fields"), F.col("date")
    null_field = functools.reduce(
        Column.__or__, [F.map_contains_key(fields, f) & F.try_element_at(fields, F.lit(f)).isNull() for f in NEVER_NULL]
    )
    bad_date = (strip(date) != "") & date_parts(date)["year"].isNull()
    reasons = F.array_compact(F.array(
        F.when(F.col("bad") & (F.coalesce("pos", F.lit(0)) == 0), BAD_PAGE), F.when(null_field, NULL_FIELD), F.when(bad_date, BAD_DATE)
    ))
    found = rows.select(*keys, "fetch", "pos", F.get_json_object("review", "$.id").alias("review_id"), F.explode(reasons).alias("reason"))
    whole_page = F.col("reason") == BAD_PAGE
    # Only the defects are moved to find those of latest fetches, not the reviews.
    latest = fetches.groupBy(*keys).agg(F.max("fetch").alias("latest")).toDF("product", "page", "latest")
    same_page = F.col("queried_product_id").eqNullSafe(F.col("product")) & F.col("page_no").eqNullSafe(F.col("page"))
    return found.join(latest, same_page & (F.col("fetch") == F.col("latest")), "left_semi").select(
        *keys, F.when(~whole_page, F.col("pos")).cast("int").alias("pos"), F.when(~whole_page, F.col("review_id")).alias("review_id"), "reason"
    ).distinct()


def refuse(defects: DataFrame, fail_on) -> None:
    """Raise `DefectError` if a defect has one of the reasons in `fail_on`."""
    unknown = set(fail_on) - set(REASONS)
    if unknown:
        raise ValueError(f"unknown reasons: {sorted(unknown)}")
    if fail_on:
        counts = {r["reason"]: r["count"] for r in defects.where(F.col("reason").isin(*fail_on)).groupBy("reason").count().collect()}
        if counts:
            raise DefectError(f"landed review pages have defects: {counts}")
