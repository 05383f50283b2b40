"""Product and review staging: category filter, name cleaning, claims, feature flags.

Feature flags and evidence are one `select` over the product table: each
feature's product pattern becomes an `exists` / `filter` over the claims array,
so adding a feature to the rule table adds columns, not passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.text import WS, ci, collapse_ws, date_parts, locale_parts, strip, uni
from claimlens.rules import CodeLabels, FeatureRules, label_map

CLAIM_DELIMITER = " | "
MIN_CLAIM_LENGTH = 10
EVIDENCE_BEFORE = 40
EVIDENCE_AFTER = 60

# Highlight pieces that are boilerplate rather than claims.
NOISE_ANCHORED = [uni(r"^Nota[\s*]"), uni(r"^https?://")]
NOISE_ANYWHERE = ci(r"Visualizza tutte|Assistenza gratuita|Registra il tuo|Scopri di più")

ACCESSORY_PATH = "/accessori/"
CATEGORY_PATH_WORD = "/lavastoviglie"
CATEGORY_NAME_WORDS = ("lavastoviglie", "dishwasher")

STAGED_PRODUCT_BASE = [
    "model_code", "name", "serie", "install_type", "energy_class", "avg_rating", "review_count",
    "is_discontinued", "url",
]


class EmptyStageError(RuntimeError):
    """Raised when no row survives a staging step."""


def filter_category(products: DataFrame) -> DataFrame:
    """Reject accessory URLs, then keep dishwasher URLs or names (uncleaned, case-insensitive)."""
    url = F.lower(F.coalesce("url", F.lit("")))
    name = F.lower(F.coalesce("name", F.lit("")))
    keep = ~url.contains(ACCESSORY_PATH) & (
        url.contains(CATEGORY_PATH_WORD)
        | name.contains(CATEGORY_NAME_WORDS[0])
        | name.contains(CATEGORY_NAME_WORDS[1])
    )
    return products.filter(keep)


def clean_name(name: Column) -> Column:
    """Drop quotes, then one trailing upper-case model code, then edge commas and white space."""
    no_quotes = F.translate(F.coalesce(name, F.lit("")), '"', "")
    no_code = F.regexp_replace(no_quotes, r"[A-Z0-9]{8,}$", "")
    return F.regexp_replace(no_code, uni(rf"^[{WS[1:-1]},]+|[{WS[1:-1]},]+$"), "")


def split_claims(highlights_raw: Column) -> Column:
    """Claims of a raw highlights string: pieces over 10 characters that are not boilerplate."""
    pieces = F.split(F.coalesce(highlights_raw, F.lit("")), r"\Q" + CLAIM_DELIMITER + r"\E")

    def keep(p: Column) -> Column:
        ok = F.length(strip(p)) > MIN_CLAIM_LENGTH
        for pat in NOISE_ANCHORED:
            ok = ok & ~p.rlike(pat)
        return ok & ~p.rlike(NOISE_ANYWHERE)

    return F.transform(F.filter(pieces, keep), strip)


def feature_flag(claims: Column, pattern: str) -> Column:
    """True when some single claim matches the pattern, ignoring case."""
    return F.coalesce(F.exists(claims, lambda c: c.rlike(ci(pattern))), F.lit(False))


def feature_evidence(claims: Column, pattern: str) -> Column:
    """'...' + snippet + '...' around the first match in the first matching claim, else ''.

    The window runs from 40 characters before the match to 60 after it,
    clipped to the claim. Offsets are in code points: the match start is the
    length of the text before the first match.
    """
    pat = ci(pattern)
    claim = F.get(F.filter(claims, lambda c: c.rlike(pat)), 0)
    before = F.get(F.split(claim, pat, 2), 0)
    start = F.length(before)
    end = start + F.length(F.regexp_extract(claim, pat, 0))
    lo = F.greatest(start - EVIDENCE_BEFORE, F.lit(0))
    snippet = F.substring(claim, lo + 1, end + EVIDENCE_AFTER - lo)
    return F.when(claim.isNull(), F.lit("")).otherwise(
        F.concat(F.lit("..."), collapse_ws(strip(snippet)), F.lit("..."))
    )


def stage_products(raw_products: DataFrame, rules: FeatureRules) -> DataFrame:
    """Dishwashers only, cleaned names, claims joined as `highlights`, flag and evidence per feature.

    Extra columns on the input (such as the sitemap `pos`) are carried after
    the staged columns.
    """
    kept = filter_category(raw_products).withColumn("_claims", split_claims(F.col("highlights_raw")))
    cols = [F.col(c) for c in STAGED_PRODUCT_BASE if c != "name"]
    cols.insert(1, clean_name(F.col("name")).alias("name"))
    cols.append(F.array_join("_claims", CLAIM_DELIMITER).alias("highlights"))
    for f in rules.with_product_rule():
        cols.append(feature_flag(F.col("_claims"), f.product).alias(f.flag))
        cols.append(feature_evidence(F.col("_claims"), f.product).alias(f.evidence))
    extra = [c for c in raw_products.columns if c not in STAGED_PRODUCT_BASE and c != "highlights_raw"]
    return kept.select(*cols, *extra)


def staged_product_columns(rules: FeatureRules) -> list[str]:
    cols = list(STAGED_PRODUCT_BASE) + ["highlights"]
    for f in rules.with_product_rule():
        cols += [f.flag, f.evidence]
    return cols


def active_products(staged: DataFrame) -> DataFrame:
    """Products that are not discontinued; a missing flag counts as active."""
    return staged.filter(~F.col("is_discontinued").eqNullSafe(True))


def feature_prevalence(staged: DataFrame, rules: FeatureRules) -> DataFrame:
    """Per feature: active products with it, all active products and a floored percent.

    One global aggregate computes every feature's count in a single pass;
    the row per feature is unpacked from an array of structs afterwards.
    """
    feats = rules.with_product_rule()
    active = active_products(staged)
    aggs = [F.count(F.lit(1)).alias("n_active")] + [
        F.count_if(F.col(f.flag)).alias(f"n_{i}") for i, f in enumerate(feats)
    ]
    totals = active.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.pos).alias("feature_pos"), F.lit(f.name).alias("feature"), F.col(f"n_{i}").alias("n"))
        for i, f in enumerate(feats)
    ])
    return (
        totals.select("n_active", F.inline(rows))
        .select(
            "feature_pos", "feature", F.col("n").cast("long").alias("n"),
            F.col("n_active").cast("long").alias("n_active"),
            F.when(F.col("n_active") == 0, F.lit(0).cast("long"))
            .otherwise(F.floor(F.col("n") * 100 / F.col("n_active")).cast("long")).alias("pct"),
        )
    )


def reviews_in_catalog(raw_reviews: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Reviews whose queried product is a staged model code (exact match)."""
    codes = staged_products.select(F.col("model_code").alias("queried_product_id")).distinct()
    return raw_reviews.join(codes, "queried_product_id", "left_semi")


def encode_categories(labels: CodeLabels) -> dict[str, Column]:
    """Survey answers → age midpoint, household size and weekly uses (unknown → NULL)."""
    return {
        "age_midpoint": F.try_element_at(label_map(labels.get("age")), F.col("age")).cast("int"),
        "household_size": F.try_element_at(label_map(labels.get("household")), F.col("household")).cast("int"),
        "usage_weekly": F.try_element_at(label_map(labels.get("usage")), F.col("usage_frequency")).cast("double"),
    }


def derive_review_columns(reviews: DataFrame, labels: CodeLabels, strict_dates: bool = False) -> DataFrame:
    """Append language, country, encoded answers and date parts to raw review rows.

    A date that cannot be read has null parts; with `strict_dates` it fails the job. Blank dates are no error.
    """
    lang, country = locale_parts(F.col("locale"))
    parts = date_parts(F.col("date"))
    if strict_dates:
        unreadable = parts["year"].isNull() & (strip(F.col("date")) != "")
        error = F.raise_error(F.concat(F.lit("unreadable review date: "), "date")).cast("int")
        parts["year"] = F.when(unreadable, error).otherwise(parts["year"])
    enc = encode_categories(labels)
    return reviews.select(
        "*",
        lang.alias("language"), country.alias("country"),
        *[v.alias(k) for k, v in enc.items()],
        *[v.alias(k) for k, v in parts.items()],
    )
