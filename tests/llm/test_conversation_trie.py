import hashlib
import random
from collections import defaultdict

import pytest

from claimlens.llm import conversation_trie as ct


def plain_trie(conversations):
    """All nodes of the trie of {conv_id: [(role, text), ...]}, by listing every prefix of every conversation."""
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        found = [below(c) for c in children[path]]
        saved = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        return sum(n for n, _ in found) or 1, saved + sum(s for _, s in found)

    return sorted(
        (
            min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), *below(p),
            hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest(),
        )
        for p, m in members.items()
    )


@pytest.fixture(scope="module")
def conversations():
    """Chat turns made up for the tests: few different ones, so that many conversations begin alike; copies and empty texts."""
    rng = random.Random(5)
    turns = [("user", "hi"), ("assistant", "hello there"), ("user", ""), ("", "été 😀"), ("user", "hello there")]
    found = {i: [rng.choice(turns) for _ in range(rng.randint(1, 7))] for i in range(10, 260)}
    found |= {i: found[10] for i in range(1000, 1040)} | {5: [turns[0]] * 300, -7: [turns[0]] * 299 + [turns[1]]}
    return found


@pytest.fixture(scope="module")
def table(spark, conversations):
    rows = [(c, i if i else None, r or None, t or None, b"x", 1) for c, ts in conversations.items() for i, (r, t) in enumerate(ts)]
    random.Random(1).shuffle(rows)
    rows.append((None, 1, "user", "without a conversation", b"x", 1))
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path binary, size int")


@pytest.mark.parametrize("limit", [None, 20, 60])
def test_nodes_equal_a_plain_version(table, conversations, scratch, limit):
    nodes = ct.conversation_trie(ct.ordered_turns(table), scratch, limit)
    assert nodes.columns == ct.NODE_COLUMNS
    found = sorted(tuple(-1 if v is None else v for v in r) for r in nodes.collect())
    assert found == plain_trie(conversations)


def test_conversations_without_turns_end_at_the_root(spark, scratch):
    rows = [(1, []), (2, []), (3, [(b"a" * 16, 4)])]
    turns = spark.createDataFrame(rows, "conv_id long, turns array<struct<id:binary,chars:long>>")
    found = {r.depth: r for r in ct.conversation_trie(turns, scratch).collect()}
    assert (found[0].conv_id, found[0].n_convs, found[0].n_children, found[0].n_leaves) == (1, 3, 1, 1)
    assert found[0].ends_sha256 == hashlib.sha256(b"1,2").hexdigest()
    assert (found[1].conv_id, found[1].parent_conv_id, found[1].ends_sha256) == (3, 1, hashlib.sha256(b"3").hexdigest())


def test_an_empty_table_has_no_trie(table, scratch):
    assert ct.conversation_trie(ct.ordered_turns(table.limit(0)), scratch).count() == 0
