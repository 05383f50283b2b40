"""Reviews whose text says the opposite of their stars, such as one star under praise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.text import locale_parts
from claimlens.operators.mention_words import review_words
from claimlens.operators.reviews import ORDER_COLUMNS
from claimlens.operators.stats import NEGATIVE_MAX

#: From here on a text is surely that of a negative review, and up to there surely not.
SURELY, SURELY_NOT = 0.9, 0.1
#: Words whose counts every task holds, at most; the others are joined with theirs.
COMMON_WORDS = 100_000


def text_rating_conflicts(reviews: DataFrame) -> DataFrame:
    """(queried_product_id, review_id, language, rating, p_negative, conflict) per rated review.

    `p_negative` is how likely the words are those of a negative review, judged by all other reviews of the language:
    a review's own part is taken off the counts of its words, so its rating never speaks for itself. It is a conflict
    if the words are surely negative and the rating is not, or the other way round.

    `reviews` has at most one row per place in the order columns.
    """
    negative = (F.col("rating") <= NEGATIVE_MAX).cast("int")
    keys = [*ORDER_COLUMNS, "queried_product_id", "review_id", "language", "rating"]
    # An empty word stands for the review itself, so its counts are those of the reviews.
    words = reviews.where("rating is not null").withColumn("language", locale_parts(F.col("locale"))[0]).select(
        *keys, F.explode(F.concat(F.array(F.lit("")), review_words(F.col("title"), F.col("text")))).alias("word")
    )
    counts = words.groupBy("language", "word").agg(F.sum(negative).alias("n"), F.sum(1 - negative).alias("p"))
    # A word of one review alone says nothing about it, as that review's own part is taken off.
    counts = counts.where("word = '' or n + p > 1")
    common = F.broadcast(counts.orderBy(F.desc(F.col("n") + F.col("p")), "language", "word").limit(COMMON_WORDS))
    # Most words meet their counts where they are read, so only the rare ones and one row of each review are moved.
    place = ["language", "word"]
    rare = words.join(common, place, "left_anti").join(counts.join(common, place, "left_anti"), place)
    others = words.join(common, place).unionByName(rare)
    others = others.withColumn("n", F.col("n") - negative).withColumn("p", F.col("p") - (1 - negative))
    whole, known = F.col("word") == "", (F.col("word") != "") & (F.col("n") + F.col("p") > 0)
    ratio = F.log((F.col("n") + 1) / (F.col("p") + 1))
    summed = others.groupBy(*keys).agg(
        F.sum(F.when(whole | known, ratio).otherwise(0.0)).alias("ratios"), F.count_if(known).alias("n_words"),
        F.max(F.when(whole, F.col("n"))).alias("all_n"), F.max(F.when(whole, F.col("p"))).alias("all_p"),
    )
    odds = F.col("ratios") - F.col("n_words") * F.log((F.col("all_n") + 2) / (F.col("all_p") + 2))
    p = F.col("p_negative")
    wrong = F.when(F.col("rating") > NEGATIVE_MAX, p >= SURELY).otherwise(p <= SURELY_NOT)
    return summed.withColumn("p_negative", 1 / (1 + F.exp(-odds))).select(*keys[len(ORDER_COLUMNS):], "p_negative", wrong.alias("conflict"))
