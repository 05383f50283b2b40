"""Headered UTF-8 CSV hand-off files.

CSV is only a hand-off format here; stages exchange Parquet. The reader keeps
file order explicitly (file, block start, row id within the split) because
several results depend on the first or last row of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructType

from claimlens.functions.text import NULL_TOKENS

_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_sink(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Overwrite a headered CSV folder with the given column order (default: the frame's).

    Columns named in `columns` but absent from the frame are written empty,
    which is how a header that is the union of several row shapes is kept.
    """
    cols = columns or df.columns
    out = df.select(*[
        (F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c) for c in cols
    ])
    out.write.mode("overwrite").options(**_CSV_OPTIONS).option("emptyValue", "").csv(path)


def csv_scan_strings(spark: SparkSession, path: str) -> DataFrame:
    """Every column as a string ('' for empty fields), plus `_file` and `_row` for file order."""
    df = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false").csv(path)
    data_cols = df.columns
    return df.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in data_cols],
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_row"),
    )


def csv_scan_typed(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens=NULL_TOKENS,
) -> DataFrame:
    """Read staging CSV as typed values: null tokens become NULL, then each column is cast.

    With a schema, values are cast to it (integers through double, so '4.0'
    reads as 4; booleans from true/false in any case). Without one, Spark
    infers the types.
    """
    if schema is None:
        df = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "true").csv(path)
        return df.select(*[
            F.when(F.col(c).cast("string").isin(*null_tokens), None).otherwise(F.col(c)).alias(c)
            if dict(df.dtypes)[c] == "string" else F.col(c)
            for c in df.columns
        ])
    raw = csv_scan_strings(spark, path)
    cols = []
    for field in schema.fields:
        c = F.col(field.name) if field.name in raw.columns else F.lit("")
        c = F.when(c.isin(*null_tokens), F.lit(None)).otherwise(c)
        t = field.dataType
        if isinstance(t, (IntegerType, LongType)):
            c = c.try_cast("double").try_cast(t.simpleString())
        elif isinstance(t, BooleanType):
            c = F.lower(c).try_cast("boolean")
        elif isinstance(t, DoubleType):
            c = c.try_cast("double")
        else:
            c = c.try_cast(t.simpleString())
        cols.append(c.alias(field.name))
    return raw.select(*cols, "_file", "_row")
