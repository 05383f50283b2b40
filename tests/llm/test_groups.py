import random

import numpy as np
import pytest

from claimlens.llm import near_duplicates, vector_duplicates
from claimlens.llm.components import connected_components
from .conftest import SCHEMA, WORD, made_up_text


def roots(nodes, links):
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark, scratch):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 200)] + [(300, 301), (301, 302), (302, 300)]
    links += [(rng.randint(400, 600), rng.randint(400, 600)) for _ in range(120)] + [(7, 7), (900, 901), (900, 901)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long"), scratch)
    links = [(a, b) for a, b in links if a != b]
    ends = {n for pair in links for n in pair}
    assert {r.node: r.component for r in found.collect()} == roots(ends, links)
    assert found.count() == len(ends)
    assert connected_components(spark.createDataFrame([], "a long, b long"), scratch).count() == 0


def shingles(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def test_near_duplicates_agree_with_all_pairs(spark, docs, scratch):
    rng = random.Random(8)
    many = [str(n) for n in range(3000)]
    rows = [(r.doc_id, r.text) for r in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()]
    # Copies of one original that are near it, though many are not near each other.
    original = made_up_text(rng, 200, many).split()
    for i in range(1000, 1060):
        copy = list(original)
        for place in rng.sample(range(200), 4):
            copy[place] = "new" + rng.choice(many)
        rows.append((i, " ".join(copy)))
    rows.append((1060, " ".join(original).upper()))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), scratch, 3, 85)
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    wanted = roots(sets, links)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {i: (len(sets[i]), wanted[i]) for i in sets}


@pytest.mark.parametrize("partitions", [1, 7])
def test_pairs_among_pages_of_one_template_are_found(spark, scratch, partitions):
    """Pages made up for the test share most of their words; only the planted pairs are near enough."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(10**6)}"
    template = [word() for _ in range(150)]
    pages = []
    for i in range(4000):
        own = [word() for _ in range(50)]
        pages.append(template + own)
        if i % 40 == 0:
            copy = [*template, *own]
            copy[rng.randrange(200)] = word()
            copy[rng.randrange(200)] = word()
            pages.append(copy)
    table = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "doc_id long, text string").repartition(partitions)
    found = near_duplicates.near_duplicates(table, scratch, 5, 80).where("doc_id != component_id")
    # The page after every 40th one is its copy.
    assert {r.doc_id: r.component_id for r in found.collect()} == {41 * k + 1: 41 * k for k in range(100)}


def test_stored_rows_are_known_by_their_place(spark, scratch, tmp_path):
    rows = [(i % 3, f"text number {i // 2} of the table", None) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, file_path string").repartition(5).write.parquet(str(tmp_path / "t"))
    docs = spark.read.parquet(str(tmp_path / "t"))
    keys = [r.key for r in near_duplicates.numbered_rows(docs, scratch, True).collect()]
    assert len(set(keys)) == 60 and not scratch._written
    assert near_duplicates.one_of_each(docs, scratch, stored=True).count() == 30
    assert near_duplicates.one_of_each(docs.join(docs, "doc_id", "left_semi").union(docs), scratch).count() == 30


def test_one_document_of_each_group_stays(docs, no_docs, scratch):
    kept = near_duplicates.one_of_each(docs, scratch)
    assert kept.schema == docs.schema
    ids = [r.doc_id for r in kept.collect()]
    copies = [r.doc_id for r in docs.collect() if r.text == docs.first().text]
    assert len(copies) > 2 and [i for i in ids if i in copies] == [min(copies)]
    assert near_duplicates.one_of_each(no_docs, scratch).count() == 0


def test_one_row_stays_of_repeated_and_missing_ids(spark, scratch):
    one, two, three = ("a b c d e f g", "h i j k l m n", "o p q r s t u")
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (1, three), (5, three), (None, None), (7, "")]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    wanted = [(1, one), (None, two), (1, three), (None, None), (7, "")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(wanted, key=str)


def test_no_link_is_lost_between_many_clusters(spark, scratch, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "SHARD_ROWS", 12)
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1)[:, None]
    x = unit(rng.normal(size=(600, 64)))
    aside = rng.normal(size=x.shape)
    aside = unit(aside - (aside * x).sum(axis=1)[:, None] * x)
    x = np.concatenate([x, 0.981 * x + np.sqrt(1 - 0.981**2) * aside])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = vector_duplicates.near_vectors(table, scratch).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (1, i % 600) for i in range(1200)}


@pytest.mark.parametrize("n", [0, 900])
def test_vectors_agree_with_all_pairs(spark, scratch, n):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    x = centres[rng.integers(0, 12, n)] + rng.normal(size=(n, 16)) * rng.choice([0.02, 0.1, 0.6], (n, 1))
    rows = [(i, [float(np.float32(v)) for v in x[i]], i % 2) for i in range(n)]
    rows += [(2000 + i, rows[0][1], 0) for i in range(30 if n else 0)]
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [1e-38] * 16, [3e38] * 16]
    rows += [(3000 + i, v, 0) for i, v in enumerate(odd)] + [(4000, [1.0] * 16, None)]
    schema = "vec_id long, embedding array<float>, label int, id string, x int, clusters int"
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], schema)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_vectors(table, scratch).collect()}
    sound = [r for r in rows if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    unit = np.array([np.array(r[1], float) / np.linalg.norm(np.array(r[1], float)) for r in sound])
    label, ids = np.array([r[2] for r in sound]), np.array([r[0] for r in sound])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(sound), dtype=bool)
    wanted = roots([r[0] for r in rows], [(ids[a], ids[b]) for a, b in np.argwhere(near) if a < b])
    links = dict(zip(ids, near.sum(axis=1)))
    assert len(found) == len(rows)
    right = sum(found[i][0] for i in found) / max(1, near.sum())
    assert near.sum() == 0 or 0.99 < right <= 1
    assert all(n <= links.get(i, 0) for i, (n, _) in found.items())
    assert {i: c for i, (_, c) in found.items()} == wanted


def test_schema_names_do_not_matter(spark, scratch):
    table = spark.createDataFrame([(1, "a b c d e f g", *[None] * 10), (2, "a b c d e f g", *[None] * 10)], SCHEMA)
    assert [r.doc_id for r in near_duplicates.one_of_each(table, scratch).collect()] == [1]
