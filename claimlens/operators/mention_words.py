"""Words that mark reviews of products with a feature, learned from the reviews' original texts.

They suggest new wordings for the hand-written mention patterns in languages whose
reviews have not been translated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.warehouse import FLAG_PREFIX, flag_columns

WORDS_PER_FEATURE = 20


def review_words(title: Column, text: Column) -> Column:
    """The distinct runs of letters of a review's title and text, in lower case."""
    whole = F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(text, F.lit("")))
    return F.array_distinct(F.transform(F.regexp_extract_all(whole, F.lit(r"\p{L}+"), 0), F.lower))


def _cell(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def learn_mention_words(staged_reviews: DataFrame, products: DataFrame, k: int = WORDS_PER_FEATURE) -> DataFrame:
    """(feature, language, rank, word, n_true, n_false, score): the `k` words that speak most for each feature.

    `n_true` and `n_false` count the reviews of products with and without the feature that hold the word; the score
    is the likelihood ratio of the two shares. Only words with a higher share where the feature is advertised count.

    Words are counted once for all features: per product first, then per language with one count for each feature.
    The best are picked in each task before the ranking, so no task sorts all words of a language.
    """
    flags = flag_columns(products)
    product = products.select(F.col("model_code").alias("queried_product_id"), *flags)
    reviews = staged_reviews.select(
        "queried_product_id", "language", review_words(F.col("title"), F.col("text")).alias("words")
    )
    # An empty word stands for the review itself, so its count is the number of reviews.
    words = reviews.select("queried_product_id", "language", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))
    counts = (
        words.groupBy("queried_product_id", "language", "word").agg(F.count("*").alias("n"))
        .join(product, "queried_product_id")
        .groupBy("language", "word")
        .agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(f), F.col("n")).otherwise(0)).alias(f) for f in flags])
    )
    by_feature = counts.select("language", "word", "n", F.inline(F.array(*[
        F.struct(F.lit(f[len(FLAG_PREFIX):]).alias("feature"), F.col(f).alias("n_true")) for f in flags
    ]))).withColumn("n_false", F.col("n") - F.col("n_true"))
    totals = by_feature.where("word = ''").select(
        "language", "feature", F.col("n_true").alias("all_true"), F.col("n_false").alias("all_false")
    )
    rows = by_feature.where("word != ''").join(totals, ["language", "feature"]).where(
        "all_true > 0 and all_false > 0 and n_true * all_false > n_false * all_true"
    )
    with_word, total = F.col("n"), F.col("all_true") + F.col("all_false")
    score = 2 * sum(
        _cell(observed, row * column / total)
        for observed, row, column in (
            (F.col("n_true"), F.col("all_true"), with_word),
            (F.col("n_false"), F.col("all_false"), with_word),
            (F.col("all_true") - F.col("n_true"), F.col("all_true"), total - with_word),
            (F.col("all_false") - F.col("n_false"), F.col("all_false"), total - with_word),
        )
    )
    best = Window.partitionBy("feature", "language").orderBy(F.desc("score"), "word")
    return rows.withColumn("score", score).withColumn("rank", F.row_number().over(best).cast("int")).where(
        F.col("rank") <= k
    ).select("feature", "language", "rank", "word", "n_true", "n_false", "score")
