"""Reviews that can be published without showing who wrote them.

Country and survey answers together may fit only a few people. Reviews whose mix of
traits fits too few are published with fewer traits, or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.text import strip
from claimlens.operators.stats import ASPECTS
from claimlens.sources.scratch import Scratch

#: The last one is given up first.
TRAITS = ("country", "age_midpoint", "household_size", "usage_weekly")
MIN_PERSONS = 5


def published_mixes(persons: DataFrame, scratch: Scratch, k: int = MIN_PERSONS) -> DataFrame:
    """(traits, shown): what is shown of each mix of traits that can be published.

    `persons` has one row per mix and user, and one with a null user for a mix of nobody known. All reviews of a mix
    share its fate, so only the mixes are grouped anew, not the reviews.
    """
    left, published = persons, None
    for n_shown in range(len(TRAITS), -1, -1):
        shown = F.struct(*[
            (F.col(f"traits.{t}") if i < n_shown else F.lit(None).cast(persons.schema["traits"].dataType[t].dataType)).alias(t)
            for i, t in enumerate(TRAITS)
        ])
        left = left.withColumn("shown", shown)
        enough = left.groupBy("shown").agg(F.count_distinct("user").alias("persons")).where(F.col("persons") >= k)
        enough = scratch.save(enough.select("shown"))
        found = left.join(enough, "shown", "left_semi").select("traits", "shown").distinct()
        published = found if published is None else published.union(found)
        if n_shown:
            left = scratch.save(left.join(enough, "shown", "left_anti").select("traits", "user"))
    return published


def publish_reviews(staged_reviews: DataFrame, scratch: Scratch, k: int = MIN_PERSONS) -> DataFrame:
    """Product, year, ratings and traits of each review whose shown traits fit at least `k` persons.

    Persons are distinct user names; reviews without one are published with others, but count for nobody.
    """
    none_if_empty = F.when(F.col("country") != "", F.col("country")).alias("country")
    reviews = staged_reviews.select(
        F.col("queried_product_id").alias("product_id"), "year", *ASPECTS,
        F.struct(none_if_empty, *TRAITS[1:]).alias("traits"), F.when(strip(F.col("user")) != "", F.col("user")).alias("user"),
    )
    persons = scratch.save(reviews.select("traits", "user").distinct())
    return reviews.join(published_mixes(persons, scratch, k), "traits").select("product_id", "year", *ASPECTS, "shown.*")
