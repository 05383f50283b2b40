"""Versions of each product over repeated crawls, with the time that each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.pages import page_records

ATTRIBUTES = [
    "name", "serie", "install_type", "energy_class", "avg_rating", "review_count", "is_discontinued", "highlights_raw",
]


def product_history(product_pages: DataFrame) -> DataFrame:
    """(model_code, version, valid_from, valid_to, attributes...): one row per stretch of equal fetches.

    A version begins at a product's first fetch and wherever an attribute differs from the fetch before, so a
    return to earlier values is a new version. It is valid until the next one begins; the last has no end.
    Fetches equal in code and time count once. Pages are parsed where they are read: only their attributes are
    exchanged, and a window holds the fetches of one product.
    """
    fetches = page_records(product_pages).dropDuplicates(["model_code", "fetched_at"])
    in_time = Window.partitionBy("model_code").orderBy("fetched_at")
    now = F.struct(*ATTRIBUTES)
    begins = fetches.withColumn("_before", F.lag(now).over(in_time)).where(
        F.col("_before").isNull() | ~now.eqNullSafe(F.col("_before"))
    )
    return begins.select(
        "model_code", F.row_number().over(in_time).cast("int").alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"), *ATTRIBUTES,
    )
