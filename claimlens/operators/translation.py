"""English titles and texts for staged reviews: memo first, English originals next, a translator last.

The memo is an append-only Parquet table keyed by review id. A review id is
resolved once, by its first row in review order: a memo hit, an English
locale (copied as is), or a miss that goes to the translator. Misses are
translated in numbered batches, one task each, and every task saves its batch
to the memo as it ends. A run that stops part-way thus loses only the batches
under way, resumes with the ids that are not yet saved, and a finished run
translates nothing on the next go.

The translator is any function from a pandas Series of texts to a Series of
English texts. It runs inside `mapInPandas`, one Arrow batch at a time, on the
misses only; blank inputs never reach it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions.text import strip
from claimlens.operators.reviews import ENGLISH_LOCALES, ORDER_COLUMNS
from claimlens.session import ship_package
from claimlens.sources.tables import delete_path, path_exists

Translator = Callable[[pd.Series], pd.Series]

MEMO_COLUMNS = ["review_id", "title_en", "text_en", "cached_at"]
# Folders of the memo: joined files, and one of small files for each run that is not finished.
ENTRIES, FRESH = "entries", "fresh"
MEMO_SCHEMA = "review_id string, title_en string, text_en string, cached_at timestamp"
DEFAULT_BATCH = 50
INDEX_BUCKETS = 4096
# Batches, and so tasks, of one Spark job.
WAVE_BATCHES = 4096
BLANK_SALTS = 64
# Ids of a batch when texts are only copied: an interruption then loses no translator's work.
COPIED_BATCH = 5000

HIT, BYPASS, MISS = "hit", "bypass", "miss"


def keep_original(texts: pd.Series) -> pd.Series:
    """A translator that returns its input; stands in where no translation service is configured."""
    return texts.astype(object)


def paced(translator: Translator, seconds_per_text: float) -> Translator:
    """A translator that takes at least `seconds_per_text` per text it is given.

    Each task calls the service one Arrow batch at a time, so with at most
    `max_tasks` tasks per wave (see `translate_misses`) the calls across the
    cluster stay under `max_tasks / seconds_per_text` texts a second.
    """
    import time

    def run(texts: pd.Series) -> pd.Series:
        start = time.monotonic()
        out = translator(texts)
        wait = len(texts) * seconds_per_text - (time.monotonic() - start)
        if wait > 0:
            time.sleep(wait)
        return out

    return run


def review_key_id(review_id) -> F.Column:
    """Memo key of a review: its id, '' when it has none (all id-less reviews share one entry)."""
    return F.coalesce(F.col(review_id) if isinstance(review_id, str) else review_id, F.lit(""))


def translation_memo(*entries: DataFrame) -> DataFrame:
    """One entry per review id: the earliest written; ties go to the smallest (title, text)."""
    union = None
    for e in entries:
        e = e.select(*MEMO_COLUMNS)
        union = e if union is None else union.unionByName(e)
    return (
        union.withColumn("review_id", review_key_id("review_id"))
        .groupBy("review_id")
        .agg(
            F.min_by(
                F.struct("title_en", "text_en"), F.struct("cached_at", "title_en", "text_en")
            ).alias("m")
        )
        .select("review_id", "m.title_en", "m.text_en")
    )


def first_rows(reviews: DataFrame) -> DataFrame:
    """The first row (in review order) of every review id: its title, text and locale."""
    return (
        reviews.withColumn("rid", review_key_id("review_id"))
        .groupBy("rid")
        .agg(F.min_by(F.struct("title", "text", "locale"), F.struct(*ORDER_COLUMNS)).alias("f"))
        .select(F.col("rid").alias("review_id"), "f.title", "f.text", "f.locale")
    )


def cache_lookup(reviews: DataFrame, memo: DataFrame, english_locales=ENGLISH_LOCALES) -> DataFrame:
    """Route of every review id: 'hit' (in the memo), 'bypass' (English original) or 'miss'."""
    firsts = first_rows(reviews)
    hits = memo.select("review_id", F.lit(True).alias("_hit"))
    return firsts.join(hits, "review_id", "left").select(
        "review_id",
        F.when(F.col("_hit"), F.lit(HIT))
        .when(F.coalesce(F.col("locale"), F.lit("")).isin(*english_locales), F.lit(BYPASS))
        .otherwise(F.lit(MISS))
        .alias("status"),
        "title",
        "text",
    )


def gap_free_index(df: DataFrame, key: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Number rows 0..N-1 by `key` (unique) without a single-partition sort.

    Rows are hashed into a fixed number of buckets; a bucket's offset is the
    row count of the buckets before it, computed on a table of `buckets` rows.
    The numbering depends only on the keys, never on partitioning.
    """
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_base"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    return b.join(offsets, "_bucket").withColumn("_index", F.col("_base") + within).drop("_bucket", "_base")


def _translate_frame(translator: Translator):
    def run(batches):
        for pdf in batches:
            out = pd.DataFrame({"review_id": pdf["review_id"]})
            for src, dst in (("title", "title_en"), ("text", "text_en")):
                vals = pdf[src].fillna("")
                blank = vals.str.strip() == ""
                res = pd.Series([""] * len(vals), index=vals.index, dtype=object)
                if (~blank).any():
                    res[~blank] = translator(vals[~blank]).fillna("").astype(str).values
                out[dst] = res
            yield out

    return run


def _copied(src: str):
    """A title or text as `keep_original` leaves it: itself, or '' if it is blank."""
    text = F.coalesce(F.col(src), F.lit(""))
    return F.when(strip(text) == "", "").otherwise(text).alias(f"{src}_en")


def translate_misses(
    spark: SparkSession,
    lookup: DataFrame,
    saved_memo: DataFrame,
    translator: Translator,
    memo_dir: str,
    batch_size: int = DEFAULT_BATCH,
    stop_after_batches: int | None = None,
    max_tasks: int | None = None,
) -> int:
    """Translate every miss not yet in the memo, saving each batch of `batch_size` ids as it is done.

    Ids are numbered 0..N-1 and cut into batches. Each batch is a task of its
    own that commits its file when it ends, whatever becomes of the job, so an
    interruption loses at most the batches under way. At the end the small
    files are joined into few. Returns the number of ids translated in this
    call; `stop_after_batches` ends the run early, the way an interrupted job
    would. `max_tasks` caps how many tasks call the translator at once, for a
    rate-limited service: a job then has no more batches than that.
    """
    ship_package(spark)
    todo = lookup.filter(F.col("status") == MISS).join(
        saved_memo.select("review_id"), "review_id", "left_anti"
    )
    per_job = max_tasks or WAVE_BATCHES
    numbered = (
        gap_free_index(todo.select("review_id", "title", "text"), "review_id")
        .withColumn("batch", F.floor(F.col("_index") / batch_size).cast("long"))
        .withColumn("wave", F.floor(F.col("batch") / WAVE_BATCHES).cast("long"))
    )
    # Pending misses are stored by wave, so each job reads its own folder, not the whole list.
    run = uuid.uuid4().hex
    plan_path = f"{memo_dir}/_pending/{run}"
    numbered.write.partitionBy("wave").parquet(plan_path)
    pending = spark.read.schema(numbered.schema).parquet(plan_path)
    n = pending.count()
    n_batches = -(-n // batch_size)
    if stop_after_batches is not None:
        n_batches = min(n_batches, stop_after_batches)
    if not n_batches:
        return 0
    fresh = f"{memo_dir}/{FRESH}/{run}"
    first = 0
    while first < n_batches:
        wave = first // WAVE_BATCHES
        last = min(first + per_job, (wave + 1) * WAVE_BATCHES, n_batches)
        batches = pending.filter((F.col("wave") == wave) & F.col("batch").between(first, last - 1)).select(
            "review_id", "title", "text", (F.col("batch") - first).cast("int").alias("task")
        )
        batches = batches.repartitionById(last - first, "task")
        if translator is keep_original:
            # Copies need no Python, whose start would take most of a small batch's time.
            translated = batches.select("review_id", _copied("title"), _copied("text"))
        else:
            translated = batches.mapInPandas(
                _translate_frame(translator), "review_id string, title_en string, text_en string"
            )
        translated = translated.withColumn("cached_at", F.current_timestamp())
        # This commit algorithm makes a task's file visible when the task ends, not when the job does.
        translated.select(*MEMO_COLUMNS).write.mode("append").option(
            "mapreduce.fileoutputcommitter.algorithm.version", "2"
        ).parquet(fresh)
        first = last
    small = spark.read.schema(MEMO_SCHEMA).parquet(fresh)
    small.coalesce(spark.sparkContext.defaultParallelism).write.mode("append").parquet(f"{memo_dir}/{ENTRIES}")
    delete_path(spark, fresh)
    return min(n_batches * batch_size, n)


def read_saved_entries(spark: SparkSession, memo_dir: str) -> DataFrame:
    """Entries saved by earlier runs, interrupted ones included (empty when none were written)."""
    paths = [p for p in (f"{memo_dir}/{ENTRIES}", f"{memo_dir}/{FRESH}") if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], MEMO_SCHEMA)
    return spark.read.schema(MEMO_SCHEMA).option("recursiveFileLookup", True).parquet(*paths)


def resolve_translations(reviews: DataFrame, lookup: DataFrame, memo: DataFrame) -> DataFrame:
    """English title and text of every review row from its id's route.

    Hits and translated misses take the memo's values (the memo now holds
    the misses); bypassed ids take their first row's original title and text.
    """
    per_id = lookup.join(memo.withColumnRenamed("title_en", "m_title").withColumnRenamed("text_en", "m_text"),
                         "review_id", "left").select(
        "review_id",
        F.when(F.col("status") == BYPASS, F.lit(BYPASS)).otherwise(F.col("status")).alias("route"),
        F.when(F.col("status") == BYPASS, F.col("title")).otherwise(F.col("m_title")).alias("title_en"),
        F.when(F.col("status") == BYPASS, F.col("text")).otherwise(F.col("m_text")).alias("text_en"),
    )
    # Reviews without an id all share the blank entry: a hot key that a hash join would send to one
    # task. The blank entry (one row) is repeated under BLANK_SALTS salts and each id-less review
    # takes a salt from its position, so those reviews spread over BLANK_SALTS tasks in one pass.
    blank = F.col("_rid") == ""
    keyed = reviews.withColumn("_rid", review_key_id("review_id")).withColumn(
        "_salt", F.when(blank, F.pmod(F.xxhash64(*ORDER_COLUMNS), F.lit(BLANK_SALTS))).otherwise(F.lit(0))
    )
    salted = per_id.withColumnRenamed("review_id", "_rid").withColumn(
        "_salt",
        F.explode(F.when(blank, F.sequence(F.lit(0), F.lit(BLANK_SALTS - 1))).otherwise(F.array(F.lit(0)))),
    )
    return keyed.join(salted, ["_rid", "_salt"], "left").drop("_rid", "_salt")


def translate_reviews(
    spark: SparkSession,
    reviews: DataFrame,
    base_memo: DataFrame,
    memo_dir: str,
    translator: Translator = keep_original,
    batch_size: int = DEFAULT_BATCH,
    max_tasks: int | None = None,
) -> tuple[DataFrame, int]:
    """Append `route`, `title_en` and `text_en` to review rows; returns (rows, ids translated now).

    A route says how the landed memo `base_memo` covers a review, so it stays the same when a rerun
    finds the translations of an earlier run saved in `memo_dir`.
    """
    saved = translation_memo(base_memo, read_saved_entries(spark, memo_dir))
    lookup_path = f"{memo_dir}/_lookup/{uuid.uuid4().hex}"
    cache_lookup(reviews, translation_memo(base_memo)).write.parquet(lookup_path)
    lookup = spark.read.parquet(lookup_path)
    if translator is keep_original:
        batch_size = max(batch_size, COPIED_BATCH)
    n = translate_misses(spark, lookup, saved, translator, memo_dir, batch_size, max_tasks=max_tasks)
    memo = translation_memo(base_memo, read_saved_entries(spark, memo_dir))
    return resolve_translations(reviews, lookup, memo), n


def route_summary(staged_reviews: DataFrame) -> DataFrame:
    """Per review language: staged rows and how their English text was obtained.

    `from_memo` rows reuse an earlier translation, `english_original` rows were
    written in English, `translated` rows went to the translator.
    One global grouping by language, partial per partition.
    """
    route = F.col("route")
    return staged_reviews.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(route == HIT).alias("from_memo"),
        F.count_if(route == BYPASS).alias("english_original"),
        F.count_if(route == MISS).alias("translated"),
    )
