"""Running offsets in a global row order without a single-partition window.

Several results number rows in a global order (the surrogate review key, the
rank of a URL across sitemap documents). A window ordered over the whole table
would put every row in one task. Instead the order is split into three levels
of bounded size:

1. groups of `major_block` consecutive major keys — one row per group, so the
   only global window runs over (number of major keys / `major_block`) rows;
2. blocks of `minor_block` consecutive minor keys within a major key — a
   window per group, so a major key with very many minor keys (a product with
   thousands of review pages) is spread over blocks, not held in one row list;
3. single rows — a window per block, at most `minor_block` rows each.

A row's offset is the sum of the three exclusive running totals. Everything
depends only on the key values, never on partitioning, so a recomputed task
after a lost executor yields the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAJOR_BLOCK = 4096
MINOR_BLOCK = 1024

_BEFORE = (Window.unboundedPreceding, -1)


def _exclusive_sum(value: str, window: Window) -> Column:
    return F.coalesce(F.sum(value).over(window.rowsBetween(*_BEFORE)), F.lit(0)).cast("long")


def exclusive_offsets(
    df: DataFrame,
    major: str,
    minor: str | None,
    value: str,
    out: str = "offset",
    major_block: int = MAJOR_BLOCK,
    minor_block: int = MINOR_BLOCK,
) -> DataFrame:
    """(major, minor, out): the sum of `value` over all rows before each row in (major, minor) order.

    `df` has one row per (major, minor) with integral, non-negative keys and a
    count `value`. With `minor` None the order is by `major` alone.
    """
    minor_col = F.col(minor) if minor else F.lit(0)
    keys = [major, minor] if minor else [major]
    rows = df.select(
        *keys,
        F.col(value).cast("long").alias("_v"),
        F.floor(F.col(major) / major_block).alias("_g"),
        F.floor(minor_col / minor_block).alias("_b"),
    )
    blocks = rows.groupBy("_g", major, "_b").agg(F.sum("_v").alias("_bn"))
    groups = blocks.groupBy("_g").agg(F.sum("_bn").alias("_gn"))

    group_base = groups.select("_g", _exclusive_sum("_gn", Window.orderBy("_g")).alias("_gbase"))
    block_base = blocks.select(
        "_g", major, "_b", _exclusive_sum("_bn", Window.partitionBy("_g").orderBy(major, "_b")).alias("_bbase")
    )
    if not minor:
        # One row per major key: blocks are rows, and the input is read only for them.
        return block_base.join(group_base, "_g").select(major, (F.col("_gbase") + F.col("_bbase")).alias(out))
    row_base = rows.select(
        *keys, "_g", "_b", _exclusive_sum("_v", Window.partitionBy(major, "_b").orderBy(minor)).alias("_rbase")
    )
    return (
        row_base.join(block_base, ["_g", major, "_b"])
        .join(group_base, "_g")
        .select(*keys, (F.col("_gbase") + F.col("_bbase") + F.col("_rbase")).alias(out))
    )
