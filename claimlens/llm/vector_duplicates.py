"""Near-duplicate vectors by greedy search on robust-pruned neighbour graphs.

Vectors of one label are dealt to the clusters of their nearest centres; each
also joins the next nearest cluster, so clusters overlap. Every shard of a
cluster gets a flat graph: a vector's nearest neighbours, less those that
another neighbour already leads to. A vector's lists from its shards are
united. A search then starts at a shard's medoid, follows the most similar
vectors seen, and once within range spreads to every neighbour in range.

Each vector searches the shards of every cluster that a vector within range of
it can belong to: the planes halfway between centres tell which those are, so
no link is lost between clusters. A vector is counted only in the shard it
belongs to, so links are counted without being listed. In every shard some searches are audited against all its vectors; when
one has missed a link, the search is repeated wider. All links are confirmed by
cosine in double precision.

A large cluster is cut into shards of bounded size, and its searches into
batches of bounded size, so a group of copies that holds much of the table is
spread over many tasks. Equal vectors are searched once and counted as often as
they occur.

Defined cases: a null, empty or zero vector, one with a null, infinite or NaN
component, or one without a label is linked with nothing; vectors of different
length are never linked; rows that repeat an id are separate vectors that share
a component. Only vec_id, embedding and label are read, so other columns' names
cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.scratch import Scratch

#: Vectors that serve as cluster centres, at most: they are picked by a hash of the id and broadcast.
CENTRES = 1024
#: Centres nearer to each other than this are one, so a group of copies is not torn apart.
CENTRE_COSINE = 0.9
SHARD_ROWS, BATCH_ROWS = 500, 2000
#: Clusters that a vector joins.
JOINED = 2
#: Nearest centres whose planes towards the others are looked at; more rule out more clusters, and never a needed one.
PLANES = 4
#: Neighbours that a list keeps, and how much nearer another neighbour must be to replace one.
DEGREE, ALPHA = 16, 1.2
#: Similar vectors that a search follows at first, and how far below the threshold it still spreads.
WIDTH, MARGIN = 8, 0.02
AUDITED = 16


def reachable(x: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the centres' places, nearest first, and which of them may be nearest to a vector within `cosine`.

    A vector nearer to centre h than to centre k lies on h's side of the plane
    between them, so it is out of range if that plane is.
    """
    near = x @ centres.T
    order = np.argsort(-near, axis=1, kind="stable")
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = np.sqrt(1 - cosine**2) if cosine > 0 else 1.0
    may = np.ones(near.shape, bool)
    for k in order[:, :PLANES].T:
        may &= near[np.arange(len(x)), k][:, None] - near <= reach * apart[k] + 1e-9
    return order, np.take_along_axis(may, order, 1)


def nearest_clusters(vectors: DataFrame, centres: pd.DataFrame, cosine: float) -> DataFrame:
    """`vectors` with the numbers of the clusters to join and search, nearest first; 0 where the label has no centre."""
    by = {
        key: (own["number"].to_numpy(), np.array(own["x"].tolist()))
        for key, own in centres.groupby(["label", "size"])
    }

    def assigned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            clusters: list = [[0]] * len(frame)
            for key, rows in frame.groupby(["label", "size"]).indices.items():
                if key in by:
                    numbers, x = by[key]
                    order, may = reachable(np.stack(frame["x"].to_numpy()[rows]), x, cosine)
                    may[:, :JOINED] = True
                    for row, found, wanted in zip(rows, numbers[order], may):
                        clusters[row] = found[wanted]
            yield frame.assign(clusters=clusters)

    schema = "id long, label string, size int, x array<double>, copies long, clusters array<int>"
    return vectors.select("id", "label", "size", "x", "copies").mapInPandas(assigned, schema)


def pick_centres(vectors: DataFrame) -> pd.DataFrame:
    """Bounded sample of vectors, without those that nearly repeat an earlier one of their label."""
    n = min(CENTRES, vectors.count() // SHARD_ROWS + 1)
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(n).select("label", "size", "x").toPandas()
    kept: dict[tuple, list[np.ndarray]] = {}
    new = []
    for label, size, x in rows.itertuples(index=False):
        x, others = np.asarray(x), kept.setdefault((label, size), [])
        new.append(all(x @ o < CENTRE_COSINE for o in others))
        if new[-1]:
            others.append(x)
    return rows[np.array(new, bool)].assign(number=range(1, sum(new) + 1))


def pruned_lists(x: np.ndarray) -> list[np.ndarray]:
    """For each vector the neighbours that no kept neighbour leads to, and one that makes a ring of all."""
    n = len(x)
    ring = np.random.default_rng(n).permutation(n)
    after = np.empty(n, int)
    after[ring] = np.roll(ring, -1)
    out = []
    x = x.astype(np.float32)
    for first in range(0, n, 256):
        cosines = x[first : first + 256] @ x.T
        near = np.argsort(-cosines, axis=1)[:, : 4 * DEGREE]
        for i, candidates in enumerate(near, first):
            candidates = candidates[candidates != i]
            to_me = 1 - cosines[i - first, candidates]
            between = 1 - x[candidates] @ x[candidates].T
            left, kept = np.ones(len(candidates), bool), [after[i]]
            while left.any() and len(kept) <= DEGREE:
                best = int(left.argmax())
                kept.append(candidates[best])
                left &= ALPHA * between[best] > to_me
                left[best] = False
            out.append(np.unique(kept))
    return out


def range_search(
    queries: np.ndarray, x: np.ndarray, lists: np.ndarray, medoid: int, cosine: float, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) positions of the pairs within `cosine` that searches from the medoid find.

    `lists` has a row of neighbours per vector, filled up with the vector itself.
    The search runs in single precision; what it finds is confirmed in double.
    """
    rough_queries, rough_x = queries.astype(np.float32), x.astype(np.float32)
    seen = np.full((len(queries), len(x)), -2, np.float32)
    seen[:, medoid] = rough_queries @ rough_x[medoid]
    done = np.zeros(seen.shape, bool)
    while True:
        last = np.partition(seen, -min(width, len(x)), axis=1)[:, -min(width, len(x))]
        # Vectors not seen yet lie below any bound.
        bound = np.maximum(last, np.float32(-1.5))
        follow = (seen >= np.minimum(bound, np.float32(cosine - MARGIN))[:, None]) & ~done
        query, vector = np.nonzero(follow)
        if not len(query):
            break
        done |= follow
        new = np.zeros(seen.shape, bool)
        new[np.repeat(query, lists.shape[1]), lists[vector].ravel()] = True
        query, vector = np.nonzero(new & (seen == -2))
        for at in range(0, len(query), 1 << 15):
            q, v = query[at : at + (1 << 15)], vector[at : at + (1 << 15)]
            seen[q, v] = np.einsum("ij,ij->i", rough_queries[q], rough_x[v])
    query, vector = np.nonzero(seen >= cosine - 1e-5)
    exact = np.empty(len(query))
    for at in range(0, len(query), 1 << 15):
        part = slice(at, at + (1 << 15))
        exact[part] = np.einsum("ij,ij->i", queries[query[part]], x[vector[part]])
    return query[exact >= cosine], vector[exact >= cosine]


def audited_search(queries: np.ndarray, x: np.ndarray, lists: np.ndarray, medoid: int, cosine: float):
    """`range_search`, wider until some queries compared with all vectors have missed nothing."""
    width = WIDTH
    sample = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    # Pairs on the very threshold may round either way.
    true = (queries[sample] @ x.T >= cosine + 1e-12).sum(axis=1)
    while True:
        query, vector = range_search(queries, x, lists, medoid, cosine, width)
        if (np.bincount(query, minlength=len(queries))[sample] >= true).all() or width >= len(x):
            return query, vector
        width *= 4


def group_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node that the links (a, b) reach."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def shard_links(vectors: DataFrame, scratch: Scratch, cosine: float) -> DataFrame:
    """(id, n_links, root): links counted in each shard, and a vector of the same group there."""
    shard = ["label", "size", "cluster", "part"]
    counts = vectors.groupBy("label", "size", F.col("clusters")[0].alias("cluster")).agg(F.count("*").alias("rows"))
    visits = vectors.select("label", "size", F.explode("clusters").alias("cluster")).groupBy("label", "size", "cluster")
    cuts = counts.join(visits.agg(F.count("*").alias("visits")), ["label", "size", "cluster"]).select(
        "label",
        "size",
        "cluster",
        F.ceil(F.col("rows") / SHARD_ROWS).cast("int").alias("parts"),
        F.ceil(F.col("visits") / BATCH_ROWS).cast("int").alias("batches"),
    )
    cuts = scratch.save(cuts)
    deal = lambda pieces, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.col(pieces)).cast("int")

    joined = vectors.select("*", F.posexplode(F.slice("clusters", 1, JOINED)).alias("rank", "cluster")).drop("clusters")
    joined = joined.join(cuts, ["label", "size", "cluster"]).withColumn("part", deal("parts", 1))
    joined = scratch.save(joined.withColumn("home", F.col("rank") == 0).drop("rank", "parts"))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["id"].to_numpy()
        lists = pruned_lists(np.stack(frame["x"].to_numpy()))
        return pd.DataFrame({"id": ids, "near": [ids[n] for n in lists]})

    built = joined.select(*shard, "id", "x").groupBy(shard).applyInPandas(build, "id long, near array<long>")
    united = scratch.save(built.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
    nodes = joined.join(united, "id").withColumn("batch", F.explode(F.sequence(F.lit(0), F.col("batches") - 1)))
    queries = vectors.select("id", "label", "size", "x", F.explode("clusters").alias("cluster")).join(
        cuts, ["label", "size", "cluster"]
    )
    queries = queries.withColumn("batch", deal("batches", 2)).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )

    def search(nodes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(nodes) or not len(queries):
            return pd.DataFrame({"id": [], "n_links": [], "root": []})
        ids, x = nodes["id"].to_numpy(), np.stack(nodes["x"].to_numpy())
        place = pd.Index(ids)
        inside = [found[found >= 0] for found in map(place.get_indexer, nodes["near"])]
        lists = np.repeat(np.arange(len(x))[:, None], max(map(len, inside)), axis=1)
        for i, found in enumerate(inside):
            lists[i, : len(found)] = found
        medoid = int((x @ x.mean(axis=0)).argmax())
        asked, wanted = queries["id"].to_numpy(), np.stack(queries["x"].to_numpy())
        home, copies = nodes["home"].to_numpy(bool), nodes["copies"].to_numpy()
        pairs = []
        for at in range(0, len(asked), 256):
            query, vector = audited_search(wanted[at : at + 256], x, lists, medoid, cosine)
            query = query + at
            true = home[vector] & (asked[query] != ids[vector])
            pairs.append((query[true], vector[true]))
        query, vector = (np.concatenate(p) for p in zip(*pairs))
        every = np.unique(np.concatenate([asked, ids]))
        root = group_roots(len(every), np.searchsorted(every, asked[query]), np.searchsorted(every, ids[vector]))
        links = np.zeros(len(every), np.int64)
        np.add.at(links, np.searchsorted(every, asked[query]), copies[vector])
        told = (links > 0) | (root != np.arange(len(every)))
        return pd.DataFrame({"id": every[told], "n_links": links[told], "root": every[root[told]]})

    key = [*shard, "batch"]
    return (
        nodes.select(*key, "id", "x", "near", "home", "copies")
        .groupBy(key)
        .cogroup(queries.select(*key, "id", "x").groupBy(key))
        .applyInPandas(search, "id long, n_links long, root long")
    )


def near_vectors(embeddings: DataFrame, scratch: Scratch, cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of `embeddings`."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), x.alias("x"))
    # The largest component scales the vector first, so that squares neither overflow nor vanish.
    largest = F.array_max(F.transform("x", F.abs))
    sound = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (largest > 0)
    scaled = F.transform("x", lambda v: v / largest)
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, v: s + v * v))
    unit = rows.withColumn("scaled", F.when(F.col("label").isNotNull() & sound, scaled))
    unit = scratch.save(unit.select("vec_id", "label", F.transform("scaled", lambda v: v / length).alias("x")))

    alike = unit.where("x is not null").groupBy("label", "x").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    alike = scratch.save(alike.where("id is not null").withColumn("size", F.size("x")))
    clustered = scratch.save(nearest_clusters(alike, pick_centres(alike), cosine))
    found = scratch.save(shard_links(clustered, scratch, cosine))
    components = connected_components(found.select("id", "root"), scratch).toDF("id", "component")
    links = found.groupBy("id").agg(F.sum("n_links").alias("links"))
    groups = alike.join(links, "id", "left").join(components, "id", "left").select(
        "label",
        "x",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    return unit.join(scratch.save(groups), ["label", "x"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def group_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all rows of `embeddings`: equal labels and a cosine of 0.98 or more."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    groups = near_vectors(embeddings, Scratch(spark, "vector-duplicates"))
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
