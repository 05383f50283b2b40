import random
from collections import Counter

import pytest

from claimlens.llm import spelling_variants as sv
from claimlens.llm.scratch import Scratch


def edits(word, letters):
    """All words one edit away from a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (out | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_groups(counts):
    """The groups of a word count, by trying every edit of every word."""
    letters = {c for w in counts for c in w}
    out = {}
    for word, n in counts.items():
        near = [w for w in edits(word, letters) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 10 * n else None
        out[word] = [form, None, n, len(near), counts.get(form)]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row[1] = root
    return {w: tuple(row) for w, row in out.items()}


@pytest.fixture(scope="module")
def counts():
    """Words made up for the tests: few letters, so that many are near, with chains, ties and long words."""
    rng = random.Random(3)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(7, 9))): rng.choice([2, 3, 30, 400]) for _ in range(900)}
    long = "xyzw" * 30
    chain = {"magnolia": 5000, "magnolla": 450, "magnnlla": 40, "magnnxla": 3, "zzzzzzz": 7, long: 90, long + "q": 2, "😀" * 8: 2}
    return words | chain | {long[:50] + "k" + long[51:]: 4, long[:-1]: 2}


@pytest.mark.parametrize("tile", [1000, 40])
def test_groups_equal_a_plain_version(spark, scratch, counts, tile, monkeypatch):
    monkeypatch.setattr(sv, "TILE", tile)
    words = spark.createDataFrame([(w, n, "x", 1) for w, n in counts.items()], "word string, n long, block string, tile int")
    found = sv.spelling_groups(words, scratch).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain_groups(counts)


def test_one_edit_apart():
    pairs = [("abc", "abd"), ("abc", "ab"), ("abc", "xabc"), ("abc", "acb"), ("abc", "abc"), ("abcd", "ab"), ("", "a")]
    assert [sv.one_edit_apart(a, b) for a, b in pairs] == [True, True, True, False, False, False, True]


def test_words_of_whole_texts(docs, texts, spark, monkeypatch):
    rows = [r.text or "" for r in docs.select("text").collect()]
    wanted = Counter(w for t in rows for w in sv._RUN.findall("".join(c.lower() if c < "\x80" else c for c in t)))
    found = {r.word: r.n for r in sv.word_counts(docs, 4, 3).collect()}
    assert found == {w: n for w, n in wanted.items() if len(w) >= 4 and n >= 3}
    monkeypatch.setattr(sv, "BLOCK_CHARS", 10)
    assert Counter(w for t in rows for ws in sv.letter_runs(t) for w in ws) == wanted


def test_a_table_without_words(no_docs, spark):
    assert sv.group_spellings(no_docs).count() == 0
