import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = (
    "doc_id long, text string, lang string, source string, "
    "_id long, _quality int, score double, size long, hash string, component string, source_size string, passes int"
)


def made_up_text(rng, n, words="the of and river stone light walks under over green boat seven".split()):
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "er"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Texts made up for the tests: ordinary, odd, repeated and one very long."""
    rng = random.Random(4)
    plain = [made_up_text(rng, rng.randint(25, 120)) for _ in range(40)]
    odd = [
        None,
        "",
        " \n\t ",
        "word",
        "two words",
        "!!! ### 123",
        "été ÀÉ 日本語  x \x85y",
        "no break",
        "same line\nsame line\nsame line\nother",
        "ab" * 4000,
        made_up_text(rng, 20_000),
        "A B C " * 60,
    ]
    return [*plain, *odd, plain[0], plain[0], plain[1] + " end"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with a repeated row, a null id, and columns named like inner ones."""
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3]) for i, t in enumerate(texts)]
    rows += [rows[2], (None, texts[3], None, "b")]
    return spark.createDataFrame([(*r, i, 1, 0.5, 7, "h", "c", "s", 1) for i, r in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def scratch(spark):
    from claimlens.llm.scratch import Scratch

    return Scratch(spark, "test")
