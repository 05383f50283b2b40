"""Which aspects drive overall satisfaction in each product series.

Aspects are rated alike by the same owner, so the share of the overall rating's variance
that an aspect explains depends on which others are already known. Its importance is the
mean of what it adds over all orders in which the aspects can be added.

Everything follows from sums and sums of products of the ratings, which one aggregate
gives per series; Python sees one row per series.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, combinations_with_replacement
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.text import round_half_even
from claimlens.operators.stats import ASPECTS
from claimlens.session import ship_package

# Part of a correlation matrix's spread below which a direction counts as a repetition of others.
REPEATED = 1e-10


def explained_share(correlations: np.ndarray, chosen: tuple[int, ...]) -> float:
    """The share of the first variable's variance that the best linear fit from the chosen ones explains."""
    if not chosen:
        return 0.0
    at = list(chosen)
    with_first = correlations[at, 0]
    return float(with_first @ np.linalg.pinv(correlations[np.ix_(at, at)], rcond=REPEATED, hermitian=True) @ with_first)


def importances(correlations: np.ndarray) -> list[float]:
    """For each variable after the first, its mean gain in explained share over all orders of adding them."""
    others = range(1, len(correlations))
    known = {s: explained_share(correlations, s) for k in range(len(correlations)) for s in combinations(others, k)}
    k = len(others)
    gains = dict.fromkeys(others, 0.0)
    for before, share in known.items():
        # As many orders begin with exactly these aspects, followed by the new one.
        weight = factorial(len(before)) * factorial(k - len(before) - 1) / factorial(k) if len(before) < k else 0
        for new in set(others) - set(before):
            gains[new] += weight * (known[tuple(sorted((*before, new)))] - share)
    return [max(gains[i], 0.0) for i in others]


def rating_drivers(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """(serie, aspect, n, importance) per series whose overall ratings differ; null is a series of its own.

    Only reviews with all five ratings count. The importances of a series add up to the share of the variance that
    all aspects explain together. An aspect that is always rated the same explains nothing.
    """
    ship_package(fact.sparkSession)
    columns, labels = list(ASPECTS), list(ASPECTS.values())
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    value = lambda i: F.col(columns[i]).cast("long")
    per_product = fact.dropna(subset=columns).groupBy("product_id").agg(
        F.count("*").alias("n"),
        *[F.sum(value(i)).alias(f"s{i}") for i in range(len(columns))],
        *[F.sum(value(i) * value(j)).alias(f"p{i}{j}") for i, j in pairs],
    )
    sums = [c for c in per_product.columns if c != "product_id"]
    per_serie = per_product.join(dim.select("product_id", "serie"), "product_id").groupBy("serie").agg(
        *[F.sum(c).alias(c) for c in sums]
    )

    def explain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for row in frame.to_dict("records"):
                n = int(row["n"])
                spread = np.zeros((len(columns), len(columns)))
                for i, j in pairs:
                    # Whole numbers of any size, so a constant column has a spread of exactly 0.
                    spread[i, j] = spread[j, i] = n * int(row[f"p{i}{j}"]) - int(row[f"s{i}"]) * int(row[f"s{j}"])
                if spread[0, 0] == 0:
                    continue
                scale = np.sqrt(np.diag(spread))
                scale[scale == 0] = 1
                shares = importances(spread / np.outer(scale, scale))
                found += [(row["serie"], label, n, share) for label, share in zip(labels[1:], shares)]
            yield pd.DataFrame(found, columns=["serie", "aspect", "n", "importance"])

    return per_serie.mapInPandas(explain, "serie string, aspect string, n long, importance double").withColumn(
        "importance", round_half_even(F.col("importance"), 6)
    )
