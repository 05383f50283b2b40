"""A prefix trie of conversations, built as a burst trie over Spark partitions.

Conversations that begin alike share the nodes of their common turns, which shows
what a model server can reuse between them. A turn is known by a digest of its role
and text, a conversation by the digests of its turns in order.

Equal conversations are one sequence with a count. All sequences start in the root's
container. A container with more than CONTAINER_SEQUENCES of them bursts: the next
turn's id decides which new container a sequence goes to, and its old one becomes a
head of the trie. What is left are small containers of suffixes: each is sorted in
one task and swept once, with a stack of the open nodes, into its part of the trie.
The heads are then summed up from the containers below them, deepest first.

A prefix shared by very many conversations thus costs one pass over them for each
of its turns, and is never gathered in one task.

Defined cases: turns are taken in order of `turn` (null first, then role, text); a
null role or text is empty; rows without a conversation id are left out; an empty
table has no trie. Only the named columns are read, so others cannot clash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.scratch import Scratch
from claimlens.session import ship_package

#: A container with more sequences than this bursts.
CONTAINER_SEQUENCES = 10_000
#: Bytes that stand for one turn in a path.
TURN_BYTES = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_SUMS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _digest(value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * TURN_BYTES))


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as structs of an id and the text's length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.struct(
            F.col("turn"), F.substring(role, 1, 64).alias("role"), F.substring(text, 1, 64).alias("text"),
            _digest(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
            F.length(text).cast("long").alias("chars"),
        ).alias("t"),
    )
    ordered = F.sort_array(F.collect_list("t"))
    return turns.groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["id"].alias("id"), t["chars"].alias("chars"))).alias("turns")
    )


def distinct_sequences(conversations: DataFrame, scratch: Scratch) -> DataFrame:
    """(path, chars, conv_id, n, ends): each distinct sequence of turns with the conversations that are just it.

    `ends` is the digest of their ids in ascending order. Ids pass through a task one after another, so a
    sequence with any number of copies takes no more memory than one without.
    """
    paths = scratch.save(
        conversations.select(
            "conv_id",
            F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), "").alias("hex"),
            F.transform("turns", lambda t: t["chars"]).alias("chars"),
        ).select("conv_id", F.unhex("hex").alias("path"), F.unhex(F.md5("hex")).alias("key"), "chars")
    )

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, n, sha = None, 0, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for k, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if k != key:
                    if n:
                        done.append((first, n, sha.hexdigest()))
                    key, first, n, sha = k, conv, 0, hashlib.sha256()
                sha.update(b"%d" % conv if not n else b",%d" % conv)
                n += 1
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, d)) for d in done], fields)
        if n:
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, (first, n, sha.hexdigest())))], fields)

    fields = pa.schema([("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])
    copies = paths.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    return copies.mapInArrow(ends, "conv_id long, n long, ends string").join(paths, "conv_id").select(
        "path", "chars", "conv_id", "n", "ends"
    )


def _prefix(depth: int) -> Column:
    """A digest of a path's first `depth` turns."""
    return F.unhex(F.md5(F.substring("path", 1, depth * TURN_BYTES)))


def burst(sequences: DataFrame, scratch: Scratch, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """Containers and heads.

    The first table holds the sequences that go on below the last head on their path, with that head's prefix
    (`head`), its depth (`head_depth`) and their container's prefix (`container`). The list holds, for each
    depth, the sequences that end at a head of that depth, with its prefix (`head`).
    """
    waiting = sequences.withColumn("head", _prefix(0))
    settled, ended = [], []
    depth = 0
    while True:
        size = F.octet_length("path")
        ended.append(waiting.where(size == depth * TURN_BYTES))
        going = waiting.where(size > depth * TURN_BYTES).withColumn("container", _prefix(depth + 1))
        crowded = going.groupBy("container").agg(F.count("*").alias("size")).where(F.col("size") > limit)
        going = scratch.save(going.join(crowded, "container", "left").withColumn("head_depth", F.lit(depth)))
        settled.append(going.where("size is null").drop("size"))
        bursting = going.where("size is not null")
        if bursting.isEmpty():
            break
        waiting = bursting.select("path", "chars", "conv_id", "n", "ends", F.col("container").alias("head"))
        depth += 1
    containers = settled[0]
    for more in settled[1:]:
        containers = containers.unionByName(more)
    return containers, ended


class _Node:
    """An open node of the sweep: its totals so far and its finished children, which wait for its smallest member."""

    __slots__ = ("least", "n", "leaves", "saved", "chars", "ends", "children")

    def __init__(self, chars: int):
        self.least, self.n, self.leaves, self.saved, self.chars, self.ends, self.children = None, 0, 0, 0, chars, NO_ENDS, []


def sweep(containers: DataFrame) -> DataFrame:
    """The nodes of all containers, each container sorted and swept in one task.

    A container's top node has its head's prefix in `head` and no parent yet; all others have a null `head`.
    """
    schema = f"head binary, depth long, parent_conv_id long, {_SUMS}"
    fields = pa.schema(
        [("head", pa.binary()), ("depth", pa.int64()), ("parent_conv_id", pa.int64())]
        + [(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in _SUMS.split(", ")]
    )

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_Node] = []
        done: list[tuple] = []
        container = head = None
        path, top = b"", 0

        def close(until: int) -> None:
            """Close the open nodes deeper than `until` turns."""
            while top + len(stack) - 1 > until and stack:
                node = stack.pop()
                node.leaves = node.leaves or 1
                node.saved += (node.n - 1) * node.chars
                depth = top + len(stack)
                for child in node.children:
                    done.append((None, depth + 1, node.least, *child))
                own = (node.least, node.n, len(node.children), node.leaves, node.saved, node.ends)
                if stack:
                    above = stack[-1]
                    above.least = node.least if above.least is None else min(above.least, node.least)
                    above.n += node.n
                    above.leaves += node.leaves
                    above.saved += node.saved
                    above.children.append(own)
                else:
                    done.append((head, depth, None, *own))

        for batch in chain(batches, [None]):
            for row in batch.to_pylist() if batch is not None else ():
                if row["container"] != container:
                    close(-1)
                    container, head, top, path = row["container"], row["head"], row["head_depth"] + 1, b""
                new, chars = row["path"], row["chars"]
                # A container's sequences agree up to its top node.
                shared = top - 1
                if stack:
                    size = min(len(path), len(new)) // TURN_BYTES
                    a = np.frombuffer(path, np.uint8, size * TURN_BYTES).reshape(-1, TURN_BYTES)
                    b = np.frombuffer(new, np.uint8, size * TURN_BYTES).reshape(-1, TURN_BYTES)
                    same = (a == b).all(axis=1)
                    shared = size if same.all() else int(same.argmin())
                    close(shared)
                stack.extend(_Node(c) for c in chars[shared:])
                node = stack[-1]
                node.n += row["n"]
                node.least = row["conv_id"] if node.least is None else min(node.least, row["conv_id"])
                node.ends = row["ends"]
                path = new
            if batch is None:
                close(-1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*done), fields)] if done else [pa.array([], f.type) for f in fields],
                schema=fields,
            )
            done.clear()

    return (
        containers.select("container", "head", "head_depth", "path", "chars", "conv_id", "n", "ends")
        .repartition("container")
        .sortWithinPartitions("container", "path")
        .mapInArrow(nodes, schema)
    )


def conversation_trie(turns: DataFrame, scratch: Scratch, limit: int | None = None) -> DataFrame:
    """One row per node of the trie of `turns` (conv_id, turns), as `ordered_turns` gives it.

    A node stands for a distinct sequence of first turns, from the root without turns (depth 0). `conv_id` is the
    smallest conversation that starts with it and `n_convs` their number; `parent_conv_id` is its parent's
    `conv_id`. `n_leaves` counts the nodes without children from it down, itself included; `saved_tokens` sums,
    over the same nodes, each node's length of the last text for all but one of its conversations, which is what
    need not be read again. `ends_sha256` is the digest of the ids of the conversations that end at the node.
    """
    ship_package(turns.sparkSession)
    sequences = scratch.save(distinct_sequences(turns, scratch))
    containers, ended = burst(sequences, scratch, limit or CONTAINER_SEQUENCES)
    swept = scratch.save(sweep(containers))
    finished = [swept.where("head is null").select(*NODE_COLUMNS)]
    tops = swept.where("head is not null")
    for depth in reversed(range(len(ended))):
        # What hangs below the heads of this depth: container tops, deeper heads, and sequences that end here.
        below = tops.where(F.col("depth") == depth + 1)
        own = ended[depth].select("head", "conv_id", F.col("n").alias("n_convs"), "ends")
        parts = below.select("head", "conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends"))
        parts = parts.unionByName(own.select("*", F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens")))
        heads = parts.groupBy("head").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count_if(F.col("ends").isNull()).alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
            F.coalesce(F.max("ends"), F.lit(NO_ENDS)).alias("ends_sha256"),
        )
        parents = heads = scratch.save(heads)
        finished.append(below.drop("parent_conv_id").join(
            parents.select("head", F.col("conv_id").alias("parent_conv_id")), "head").select(*NODE_COLUMNS))
        # The last turn's length and the head above come from the sequence of the head's smallest conversation.
        above = sequences.select("conv_id", _prefix(max(depth - 1, 0)).alias("above"), "chars")
        heads = heads.join(above, "conv_id").select(
            F.col("above").alias("head"), F.lit(depth).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
            "conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("saved_tokens") + (F.col("n_convs") - 1) * (F.get("chars", depth - 1) if depth else F.lit(0))).alias("saved_tokens"),
            "ends_sha256",
        )
        tops = tops.unionByName(scratch.save(heads)) if depth else heads
    finished.append(tops.select(*NODE_COLUMNS))
    nodes = finished[0]
    for more in finished[1:]:
        nodes = nodes.unionByName(more)
    return nodes
