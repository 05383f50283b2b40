"""How far each advertised feature moves each rating when all others are held equal.

Products advertise several features at once, so comparing products with and without
one of them mixes their effects. A least-squares fit on all flags tells them apart; a
small penalty on the effects keeps it defined when features always come together.

Flags belong to the product, so all that the fit needs of a product's reviews is how
many there are and what their ratings add up to. These sums are added up for equal
flags, which one pass over the fact gives for every feature and aspect. Standard errors
allow for reviews of one product being alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.text import claim_label, round_half_even
from claimlens.operators.stats import ASPECTS
from claimlens.operators.warehouse import flag_columns
from claimlens.session import ship_package

PENALTY = 1.0


def flag_moments(fact: DataFrame, dim: DataFrame, flags: list[str]) -> DataFrame:
    """Per aspect and combination of flags: sums over products of review counts, rating sums and their products.

    `x` holds a leading 1 and then 1 or 0 for each flag.
    """
    per_product = (
        fact.select("product_id", F.inline(F.array(*[
            F.struct(F.lit(label).alias("rating"), F.col(c).cast("double").alias("value")) for c, label in ASPECTS.items()
        ])))
        .where("value is not null")
        .groupBy("product_id", "rating")
        .agg(F.count("*").cast("double").alias("n"), F.sum("value").alias("y"))
    )
    x = F.array(F.lit(1.0), *[F.coalesce(F.col(f), F.lit(False)).cast("double") for f in flags])
    return per_product.join(dim.select("product_id", x.alias("x")), "product_id").groupBy("rating", "x").agg(
        F.sum("n").alias("n"), F.sum("y").alias("y"),
        F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("n") * F.col("y")).alias("ny"),
        F.sum(F.col("y") * F.col("y")).alias("yy"),
    )


def _weighted_products(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sum of each row's products with itself, times its weight, as one flat row."""
    return ((x * weights[:, None]).T @ x).ravel()


def claim_effects(fact: DataFrame, dim: DataFrame, exclude=()) -> DataFrame:
    """(claim, rating, n, effect, std_err) per flag and aspect with ratings; effect and error have 3 decimals.

    Reviews without a product drop out; a null flag counts as not advertised.
    """
    ship_package(fact.sparkSession)
    flags = flag_columns(dim, exclude)
    size = len(flags) + 1
    moments = flag_moments(fact, dim, flags)

    def normal_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rating, part in frame.groupby("rating"):
                x = np.stack(part["x"])
                sums = _weighted_products(x, part["n"].to_numpy()), x.T @ part["y"].to_numpy()
                yield pd.DataFrame({"rating": [rating], "n": [part["n"].sum()], "a": [sums[0]], "c": [sums[1]]})

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        a = np.sum(np.stack(part["a"]), axis=0).reshape(size, size)
        a += np.diag([0.0] + [PENALTY] * len(flags))
        inverse = np.linalg.inv(a)
        fit = np.linalg.solve(a, np.sum(np.stack(part["c"]), axis=0))
        return pd.DataFrame({"rating": part["rating"][:1], "n": [part["n"].sum()], "fit": [fit], "inverse": [inverse.ravel()]})

    fits = moments.mapInPandas(normal_sums, "rating string, n double, a array<double>, c array<double>").groupBy(
        "rating").applyInPandas(solve, "rating string, n double, fit array<double>, inverse array<double>")

    def error_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rating, part in frame.groupby("rating"):
                x, first = np.stack(part["x"]), part.iloc[0]
                fitted = x @ first["fit"]
                # Summed squares of what the products' rating sums differ from the fitted ones.
                squares = part["yy"] - 2 * fitted * part["ny"] + fitted**2 * part["nn"]
                yield pd.DataFrame({
                    "rating": [rating], "n": [first["total"]], "fit": [first["fit"]], "inverse": [first["inverse"]],
                    "b": [_weighted_products(x, squares.to_numpy())],
                })

    def effects(part: pd.DataFrame) -> pd.DataFrame:
        first = part.iloc[0]
        inverse = first["inverse"].reshape(size, size)
        spread = inverse @ np.sum(np.stack(part["b"]), axis=0).reshape(size, size) @ inverse
        errors = np.sqrt(np.maximum(np.diag(spread), 0))
        return pd.DataFrame({
            "flag": flags, "rating": first["rating"], "n": int(first["n"]), "effect": first["fit"][1:], "std_err": errors[1:],
        })

    # One row per aspect joins the moments.
    fitted = moments.join(F.broadcast(fits.withColumnRenamed("n", "total")), "rating")
    found = fitted.mapInPandas(
        error_sums, "rating string, n double, fit array<double>, inverse array<double>, b array<double>"
    ).groupBy("rating").applyInPandas(effects, "flag string, rating string, n long, effect double, std_err double")
    # Adding zero turns a negative zero into a plain one.
    value = lambda c: (round_half_even(F.col(c), 3) + F.lit(0.0)).alias(c)
    return found.select(claim_label(F.col("flag")).alias("claim"), "rating", "n", value("effect"), value("std_err"))
