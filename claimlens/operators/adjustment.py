"""Product ratings as they would be if all products had the same reviewers.

Countries, households and incentivized reviewers rate differently, and products
differ in who reviews them. A least-squares fit gives every product and every value of
a reviewer trait an effect of its own, with a small penalty that makes the fit unique.

The effects of products, of which there may be any number, are taken out of the
equations first: each follows from its product's sums once the effects of the traits
are known. What is left has one equation per trait value, so the reviews are only ever
counted and summed by Spark, and the last step solves a small system.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.sources.scratch import Scratch

TRAITS = ("country", "age_midpoint", "household_size", "usage_weekly", "is_incentivized")
PENALTY = 1.0
#: Traits are codes, such as countries; more distinct values than this mean that a column holds something else.
MAX_VALUES = 3000

# Stands for the constant, which every review has.
_ALL = ""


def _trait_keys() -> Column:
    """The constant and the review's trait values, told apart by their trait's number; null is a value of its own."""
    keys = [F.coalesce(F.concat(F.lit(f"{i}:"), F.col(t).cast("string")), F.lit(str(i))) for i, t in enumerate(TRAITS)]
    return F.array(F.lit(_ALL), *keys)


def _pairs(rows: DataFrame, keys: str, *others: str) -> DataFrame:
    """Every ordered pair (a, b) of a row's few keys."""
    return rows.select(keys, *others, F.explode(keys).alias("a")).select("a", F.explode(keys).alias("b"), *others)


def _trait_effects(products: DataFrame, combinations: DataFrame) -> tuple[dict[str, float], float]:
    """The effects of the constant and all trait values, and what they add to an average review."""
    together = _pairs(combinations, "keys", "n").groupBy("a", "b").agg(F.sum("n").alias("together"))
    own = _pairs(products, "values", "n").groupBy("a.key", "b.key").agg(
        F.sum(F.col("a.n") * F.col("b.n") / (F.col("n") + PENALTY)).alias("own")
    ).toDF("a", "b", "own")
    sums = products.select("n", "y", F.inline("values").alias("key", "n_value", "y_value")).groupBy("key").agg(
        F.sum(F.col("y_value") - F.col("n_value") * F.col("y") / (F.col("n") + PENALTY)).alias("y")
    )
    right = {r["key"]: r["y"] for r in sums.limit(MAX_VALUES + 1).collect()}
    if len(right) > MAX_VALUES:
        raise ValueError(f"the reviewer traits have over {MAX_VALUES} distinct values")
    if not right:
        return {}, 0.0
    place = {key: i for i, key in enumerate(sorted(right))}
    counts = np.zeros((len(place), len(place)))
    matrix = np.diag([0.0 if key == _ALL else PENALTY for key in place])
    # At most MAX_VALUES squared rows. Traits that never meet in a review may still meet in a product.
    for a, b, own_part, n in own.join(together, ["a", "b"], "left").toLocalIterator():
        counts[place[a], place[b]] = n or 0
        matrix[place[a], place[b]] += (n or 0) - own_part
    effects = np.linalg.solve(matrix, np.array([right[key] for key in place]))
    shares = counts[place[_ALL]] / counts[place[_ALL], place[_ALL]]
    return dict(zip(place, effects.tolist())), float(shares @ effects)


def adjusted_product_ratings(fact: DataFrame, scratch: Scratch) -> DataFrame:
    """(product_id, n_reviews, mean_rating, adjusted_rating) per product with rated reviews.

    The adjusted rating is the product's effect and the average effect of all reviewers' traits on top of the
    fit's constant. It is not clipped, so it may leave the scale.
    """
    rated = fact.where("rating is not null").select("product_id", "rating", _trait_keys().alias("keys"))
    cells = scratch.save(rated.groupBy("product_id", "keys").agg(F.count("*").alias("n"), F.sum("rating").alias("y")))
    # Ratings are taken from their mean, so that equal ratings leave nothing to explain.
    mean = cells.agg((F.sum("y") / F.sum("n")).alias("m")).first()["m"] or 0.0
    by_value = cells.select("product_id", "n", "y", F.explode("keys").alias("key")).groupBy("product_id", "key").agg(
        F.sum("n").alias("n"), F.sum("y").alias("total")
    ).withColumn("y", F.col("total") - F.col("n") * F.lit(mean))
    of_all = lambda c: F.max(F.when(F.col("key") == _ALL, F.col(c))).alias(c)
    products = scratch.save(by_value.groupBy("product_id").agg(
        of_all("n"), of_all("y"), of_all("total"), F.collect_list(F.struct("key", "n", "y")).alias("values")
    ))
    effects, average = _trait_effects(products, cells.groupBy("keys").agg(F.sum("n").alias("n")))
    table = fact.sparkSession.createDataFrame(list(effects.items()), "key string, effect double")
    # One row per trait value: at most MAX_VALUES.
    explained = products.select("product_id", "n", "y", "total", F.inline("values").alias("key", "n_value", "y_value")).join(
        F.broadcast(table), "key"
    ).groupBy("product_id", "n", "y", "total").agg(F.sum(F.col("n_value") * F.col("effect")).alias("by_traits"))
    own = (F.col("y") - F.col("by_traits")) / (F.col("n") + PENALTY)
    return explained.select(
        "product_id", F.col("n").alias("n_reviews"), (F.col("total") / F.col("n")).alias("mean_rating"),
        (own + F.lit(mean + average)).alias("adjusted_rating"),
    )
