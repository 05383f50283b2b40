"""Near-duplicate documents by an LSH forest over MinHash signatures, confirmed on full shingle sets.

A document's set holds its distinct runs of lower-cased words. The signature
has one byte for each of 128 hash functions; a forest of 16 sorted orders reads
it from 16 different places. Documents whose signatures share the longest
prefix in an order stand side by side there, so each is compared with its
neighbours: where documents are dense, neighbours share long prefixes, and
where they are sparse, short ones.

Large groups of copies of one original need one thing more. Copies may each be
near the original but not near each other, and only a few of them can stand
beside it. In each region of an order (documents that share a prefix), all are
therefore also compared with the one that shares regions with the most others:
the original shares them with nearly all of its copies.

Neither finds every pair where many documents share a template. An exact search
therefore follows: two sets that agree enough must share one of the rarest shingles
of each, so documents of different groups that share such a shingle are compared too.
How rare a shingle is only matters for speed; any order that all documents share finds
all pairs.

Candidates are compared on full sets in two passes; the second leaves out those
that the first has already joined, which changes no component and keeps the
comparisons in proportion to a group's size.

Defined cases: a text with fewer words than a shingle is one shingle of all its
words; a text without words has an empty set and is linked with nothing; texts
with equal sets are one to the search and share its component; rows that repeat
an id belong together; a row without an id has its text's component but is no
one's representative. Only id and text are read, so other columns' names cannot
clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.scratch import Scratch
from claimlens.llm.words import TextBlock, mix, text_blocks, windows

HASHES, ORDERS, KEY_BYTES = 128, 16, 16
#: Signature bytes that documents of one region share.
REGION_BYTES = 3
#: Neighbours on each side that a document is compared with in each order.
NEIGHBOURS = 3
#: How far below the threshold an estimated similarity may lie before the pair is left out: over four deviations.
SLACK = 0.13
#: Counters that tell common shingles from rare ones; each counts all shingles whose hash ends alike.
COUNTERS = 1 << 18

_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: TextBlock, n: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, bounds = block.word_hashes(lower=True), block.word_bounds
    runs = windows(words, n)
    out = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        size = last - first
        if size >= n:
            found = np.sort(runs[first : last - n + 1])
            out.append(found[np.append(True, found[1:] != found[:-1])])
        else:
            out.append(windows(words[first:last], size) if size else words[:0])
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of HASHES bytes per non-empty set."""
    sets = [s for s in sets if len(s)]
    if not sets:
        return np.zeros((0, HASHES), np.uint8)
    values = np.concatenate(sets)
    begins = np.cumsum([0, *(len(s) for s in sets[:-1])])
    lowest = [np.minimum.reduceat(values * m, begins) for m in _MULTIPLIERS]
    return (mix(np.stack(lowest, axis=1)) >> np.uint64(56)).astype(np.uint8)


def shingle_counts(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """How many documents' shingles fall to each of COUNTERS counters, over all texts."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, block in text_blocks(batch.column(0)):
                found = np.concatenate(shingle_sets(block, shingle_words))
                total += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["counter", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(counts, "counter long, n long")
    out = np.zeros(COUNTERS, np.int64)
    table = found.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out[table["counter"].to_numpy()] = table["n"].to_numpy()
    return out


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a set, rarest first, of which one must be among those of any set that agrees by `percent` or more."""
    needed = -(-len(shingles) * percent // 100)
    order = np.lexsort((shingles, counts[(shingles % np.uint64(COUNTERS)).astype(np.int64)]))
    return shingles[order[: len(shingles) - needed + 1]]


def document_sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, signature, rare): each text's set size, fingerprint, signature and rarest shingles."""
    common = shingle_counts(docs, shingle_words)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, block in text_blocks(batch.column(1)):
                found = shingle_sets(block, shingle_words)
                rows = iter(signatures(found))
                total = lambda f: pa.array(np.array([f(s).sum(dtype=np.uint64) for s in found], np.uint64).view(np.int64))
                rare = [rarest(s, common, percent).view(np.int64) if len(s) else s.view(np.int64) for s in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(i, j - i),
                        pa.array([len(s) for s in found], pa.int64()),
                        total(lambda s: s),
                        total(mix),
                        pa.array([next(rows).tobytes() if len(s) else None for s in found], pa.binary()),
                        pa.ListArray.from_arrays(np.cumsum([0, *map(len, rare)]).astype(np.int32), np.concatenate(rare)),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature", "rare"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sets, "doc_id long, n_shingles long, set_a long, set_b long, signature binary, rare array<long>"
    )


def sharing_rare_shingles(sets: DataFrame, components: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """(a, b): documents of different components that share one of their rarest shingles and may be alike by size.

    Most rare shingles occur in one component only and are left out before anything is paired. All sets hold their
    shingles in one order, so the first that two sets share has only as many after it as may still agree: pairs for
    which these are too few are left out as well.
    """
    placed = sets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("n_shingles").alias("n"), F.coalesce("component", "doc_id").alias("component"),
        F.posexplode("rare").alias("place", "shingle"),
    )
    ends = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    shared = scratch.save(ends.where("low != high").select("shingle"))
    members = scratch.save(placed.join(shared, "shingle", "left_semi"))
    scratch.drop(shared)
    side = lambda s: members.select(
        "shingle", F.col("doc_id").alias(s), F.col("n").alias(f"n{s}"), (F.col("n") - F.col("place")).alias(f"rest{s}"),
        F.col("component").alias(f"c{s}"),
    )
    fits = (
        f"a < b and ca != cb and 100 * least(na, nb) >= {percent} * greatest(na, nb)"
        f" and {100 + percent} * least(resta, restb) >= {percent} * (na + nb)"
    )
    return side("a").join(side("b"), "shingle").where(fits).select("a", "b")


def forest_neighbours(orders: DataFrame) -> DataFrame:
    """(a, b): documents beside each other in a sorted order that share a region.

    Orders are sorted over all tasks by range. The few neighbours that a task's
    border separates in one order are found in the others.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            number, ids = table["number"].to_numpy(), table["id"].to_numpy()
            keys = b"".join(table["key"].to_pylist())
            region = np.frombuffer(keys, np.uint8).reshape(-1, KEY_BYTES)[:, :REGION_BYTES].astype(np.int64)
            region = (number * 256**REGION_BYTES) + region @ (256 ** np.arange(REGION_BYTES))
            for step in range(1, NEIGHBOURS + 1):
                # Rows carried over from the last batch have met each other there.
                first = max(0, (0 if rest is None else len(rest)) - step)
                a, b = ids[first:-step], ids[first + step :]
                near = (region[first:-step] == region[first + step :]) & (a != b)
                a, b = a[near], b[near]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            rest = pa.RecordBatch.from_struct_array(table.slice(max(0, len(table) - NEIGHBOURS)).to_struct_array().combine_chunks())

    return (
        orders.repartitionByRange("number", "key", "id")
        .sortWithinPartitions("number", "key", "id")
        .mapInArrow(pairs, "a long, b long")
    )


def region_centres(orders: DataFrame, scratch: Scratch) -> DataFrame:
    """(a, b): each document of a region of three or more with the one most central to its regions."""
    region = orders.select("number", F.substring("key", 1, REGION_BYTES).alias("region"), "id")
    crowds = region.groupBy("number", "region").agg(F.count("*").alias("crowd")).where("crowd > 2")
    inside = scratch.save(region.join(scratch.save(crowds), ["number", "region"]))
    weight = scratch.save(inside.groupBy("id").agg(F.sum("crowd").alias("weight")))
    inside = inside.join(weight, "id")
    # A struct's largest value is the largest weight, then the smallest id.
    best = inside.groupBy("number", "region").agg(F.max(F.struct("weight", (-F.col("id")).alias("minus"))).alias("best"))
    centres = scratch.save(best.select("number", "region", (-F.col("best.minus")).alias("centre")))
    return (
        inside.join(centres, ["number", "region"])
        .where("id != centre")
        .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
    )


def likely_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures and set sizes allow the wanted similarity."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES) for c in (2, 3))
            # Unequal values agree in one byte of 256 by chance.
            similar = ((a == b).mean(axis=1) * 256 - 1) / 255
            yield batch.select([0, 1]).filter(pa.array(similar >= percent / 100 - SLACK))

    side = lambda at: sets.select(F.col("doc_id").alias(at), F.col("signature").alias(f"s{at}"), F.col("n_shingles").alias(f"n{at}"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)")
        .select("a", "b", "sa", "sb")
        .mapInArrow(agree, "a long, b long")
    )


def confirmed_links(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity, as a stored table.

    The ids of the paired documents are stored first: where they are few, Spark sees their size and picks those
    documents as it reads, so that no other text is moved.
    """

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                left, right = (
                    [s for _, _, block in text_blocks(part.column(c)) for s in shingle_sets(block, shingle_words)]
                    for c in (2, 3)
                )
                both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)])
                every = np.array([len(x) + len(y) for x, y in zip(left, right)]) - both
                yield part.select([0, 1]).filter(pa.array(100 * both >= percent * every))

    pairs = scratch.save(pairs)
    paired = scratch.save(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(paired, "doc_id", "left_semi")
    side = lambda at: texts.select(F.col("doc_id").alias(at), F.col("text").alias(f"t{at}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "ta", "tb")
    links = scratch.save(both.mapInArrow(similar, "a long, b long"))
    scratch.drop(paired)
    scratch.drop(pairs)
    return links


def near_duplicates(docs: DataFrame, scratch: Scratch, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    Documents are linked when their sets share `percent` or more of their
    union; a component's id is the smallest doc_id that links reach.
    """
    sets = scratch.save(document_sets(docs, shingle_words, percent))
    alike = scratch.save(sets.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")))
    firsts = scratch.save(
        sets.join(alike.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", "n_shingles", "signature")
        .dropDuplicates(["doc_id"])
    )
    twice = F.concat("signature", "signature")
    orders = firsts.select(
        F.col("doc_id").alias("id"),
        F.posexplode(F.array(*(F.substring(twice, 1 + i * HASHES // ORDERS, KEY_BYTES) for i in range(ORDERS)))).alias("number", "key"),
    )
    beside = scratch.save(likely_pairs(forest_neighbours(orders).distinct(), firsts, percent))
    central = scratch.save(likely_pairs(region_centres(orders, scratch).distinct(), firsts, percent))

    # First pass: the centres, and for each document one neighbour.
    nearest = beside.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = confirmed_links(central.union(nearest).distinct(), docs, shingle_words, percent, scratch)
    joined = scratch.save(connected_components(links, scratch))
    scratch.drop(central)
    # Second pass: what is left between different components, and what the forest has missed.
    side = lambda at: joined.select(F.col("node").alias(at), F.col("component").alias(f"c{at}"))
    left = beside.join(side("a"), "a", "left").join(side("b"), "b", "left").where("coalesce(ca, a) != coalesce(cb, b)")
    left = left.select("a", "b").join(nearest, ["a", "b"], "left_anti")
    rare = sets.select("doc_id", "n_shingles", "rare").join(firsts.select("doc_id"), "doc_id", "left_semi")
    missed = likely_pairs(sharing_rare_shingles(rare, joined, percent, scratch).distinct(), firsts, percent)
    more = confirmed_links(left.union(missed).distinct(), docs, shingle_words, percent, scratch)
    scratch.drop(beside)
    found = scratch.save(connected_components(links.union(more), scratch))

    firsts = alike.join(found, alike["first"] == found["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component_id")
    )
    return sets.join(scratch.save(firsts), ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def numbered_rows(docs: DataFrame, scratch: Scratch, stored: bool) -> DataFrame:
    """`docs` as (key, row), with a key that tells rows apart and stays the same each time they are read.

    A row of a stored table is known by its Parquet file and its place there. Other rows are stored with a number.
    """
    if stored:
        try:
            places = docs.select("_metadata.file_path", "_metadata.row_index", F.struct(*docs.columns).alias("row"))
        except AnalysisException:
            stored = False
    if not stored:
        return scratch.save(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")))
    files = sorted(r.file_path for r in places.select("file_path").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "file long, file_path string")
    return places.join(F.broadcast(numbers), "file_path").select(
        (F.shiftleft("file", 40) + F.col("row_index")).alias("key"), "row"
    )


def one_of_each(docs: DataFrame, scratch: Scratch, stored: bool = False, **options) -> DataFrame:
    """One row of each group of near duplicates in `docs`, with all its columns as they are.

    `stored` says that `docs` is a table as read from Parquet files, which then need not be copied.

    Rows are told apart by a key of their own, so repeated and missing ids
    neither keep a copy nor drop another text. The row with the smallest id
    stays, one without an id only if no other has one.
    """
    rows = numbered_rows(docs, scratch, stored)
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"), scratch, **options)
    ids = rows.select("key", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "key"))
    kept = groups.withColumnRenamed("doc_id", "key").join(ids, "key").groupBy("component_id").agg(first.alias("first"))
    kept = scratch.save(kept.select(F.col("first.key").alias("key")))
    return rows.join(kept, "key", "left_semi").select("row.*")


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all rows of `documents`: three-word shingles, similarity 0.85 or more."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    groups = near_duplicates(docs, Scratch(spark, "near-duplicates"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
