"""Groups of models that share reviews.

Shops return one review for several sibling models. Models that share a review,
directly or through others, belong together; between groups no review is shared, so
tests and samples may treat groups as independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.text import strip
from claimlens.operators.components import connected_components
from claimlens.sources.scratch import Scratch


def review_sharing_groups(raw_reviews: DataFrame, scratch: Scratch) -> DataFrame:
    """(queried_product_id, group_id, n_models, n_reviews) for every model with a raw review.

    `group_id` is the group's smallest model code and `n_reviews` counts its distinct review ids. Reviews without
    an id link nothing. A review's smallest model is linked with its other models, so that one shared by very
    many models gives one link for each, not one for each pair.
    """
    returned = raw_reviews.select("queried_product_id", "review_id").where(strip(F.col("review_id")) != "")
    returned = scratch.save(returned.distinct())
    first = scratch.save(returned.groupBy("review_id").agg(F.min("queried_product_id").alias("first")))
    links = returned.join(first, "review_id").where("queried_product_id != first").select("first", "queried_product_id")
    found = connected_components(links.distinct(), scratch)

    models = raw_reviews.select("queried_product_id").distinct().join(
        found.withColumnRenamed("node", "queried_product_id"), "queried_product_id", "left"
    )
    models = scratch.save(
        models.select("queried_product_id", F.coalesce("component", "queried_product_id").alias("group_id"))
    )
    n_models = models.groupBy("group_id").agg(F.count("*").alias("n_models"))
    # All models of a review are in one group, so its first model places it.
    n_reviews = (
        first.groupBy(F.col("first").alias("queried_product_id")).agg(F.count("*").alias("n"))
        .join(models, "queried_product_id").groupBy("group_id").agg(F.sum("n").alias("n_reviews"))
    )
    return models.join(n_models, "group_id").join(n_reviews, "group_id", "left").select(
        "queried_product_id", "group_id", "n_models", F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews")
    )
