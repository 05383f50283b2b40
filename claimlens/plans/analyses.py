"""Queries beyond the two standing reports: `(spark, landed_dir) -> DataFrame`, one function each.

Most read the tables of a pipeline run, which is made first, as far as needed, when there is none.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import adjustment, conflicts, crawl, drivers, effects, history, mention_words
from claimlens.operators import pages as P
from claimlens.operators import publishing, sharing, signals
from claimlens.operators.reviews import ORDER_COLUMNS, distinct_reviews
from claimlens.plans import pipeline as PL
from claimlens.sources.scratch import Scratch


def claim_effects(spark: SparkSession, base: str) -> DataFrame:
    """How far each advertised feature moves each rating, all other features held equal."""
    return effects.claim_effects(PL.stored_table(spark, base, "review_fact"), PL.stored_table(spark, base, "product_dim"))


def review_sharing_groups(spark: SparkSession, base: str) -> DataFrame:
    """Models that share reviews, directly or through other models."""
    return sharing.review_sharing_groups(PL.stored_table(spark, base, "raw_reviews"), Scratch(spark, "sharing"))


def product_history(spark: SparkSession, base: str) -> DataFrame:
    """Write every version of every product over the landed crawls, and return the table."""
    return Scratch(spark, "product-history").save(history.product_history(PL.Landed(spark, base).table("product_pages")))


def validate_reviews(spark: SparkSession, base: str, fail_on: Iterable[str] = ()) -> DataFrame:
    """Write the defects of the landed review pages, and return the table; raise if one is in `fail_on`."""
    return PL.write_defects(PL.Landed(spark, base), Scratch(spark, "review-defects"), fail_on)


def rating_change_points(spark: SparkSession, base: str) -> DataFrame:
    """Per product, the month from which its ratings differ most from those before."""
    return signals.rating_change_points(PL.stored_table(spark, base, "review_fact"))


def claim_complaints(spark: SparkSession, base: str) -> DataFrame:
    """Products whose dissatisfied owners mention an advertised feature, against other products with it."""
    rules = PL.Landed(spark, base).rules()
    return signals.claim_complaints(PL.stored_table(spark, base, "review_fact"), PL.stored_table(spark, base, "product_dim"), rules)


def uncovered_claims(spark: SparkSession, base: str) -> DataFrame:
    """Advertised claims that no feature rule recognises."""
    return signals.uncovered_claims(PL.stored_table(spark, base, "raw_products"), PL.Landed(spark, base).rules())


def learn_mention_words(spark: SparkSession, base: str) -> DataFrame:
    """Per feature and language, the words that mark reviews of products advertising it."""
    return mention_words.learn_mention_words(PL.stored_table(spark, base, "stg_reviews"), PL.stored_table(spark, base, "stg_products"))


def adjusted_product_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The rating each product would have if all products had the same reviewers."""
    return adjustment.adjusted_product_ratings(PL.stored_table(spark, base, "review_fact"), Scratch(spark, "adjusted-ratings"))


def rating_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Per series, how much each aspect adds to what explains the overall rating."""
    return drivers.rating_drivers(PL.stored_table(spark, base, "review_fact"), PL.stored_table(spark, base, "product_dim"))


def text_rating_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Reviews whose text says the opposite of their stars."""
    reviews = PL.stored_table(spark, base, "raw_reviews").select(
        "queried_product_id", "review_id", "locale", "rating", "title", "text", *ORDER_COLUMNS
    )
    # Stored, as the words are read several times.
    return conflicts.text_rating_conflicts(Scratch(spark, "conflicts").save(distinct_reviews(reviews)))


def publish_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Write the reviews without anything that shows who wrote them, and return the table."""
    scratch = Scratch(spark, "published-reviews")
    return scratch.save(publishing.publish_reviews(PL.untranslated_reviews(spark, base), scratch))


def crawl_plan(spark: SparkSession, base: str) -> DataFrame:
    """Write the list of pages that a crawler still has to fetch, and return it.

    Reads the landed documents alone, as a broken crawl may not load.
    """
    landed = PL.Landed(spark, base)
    plan = crawl.crawl_plan(
        P.sitemap_product_urls(landed.table("sitemaps")), landed.table("product_pages"),
        P.review_worklist(PL.raw_products(landed)), landed.table("review_pages"),
    )
    return Scratch(spark, "crawl-plan").save(plan)
