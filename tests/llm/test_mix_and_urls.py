import re
from urllib.parse import urljoin, urlsplit

import pytest

from claimlens.llm import source_mix, url_aliases

from .conftest import WORD


def plain_targets(sizes, weights, share, passes):
    """Share out by weight, cut sources at their cap and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, out = share * sum(sizes.values()), set(order), {}
    while free:
        total = sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / total > passes * sizes[s]]
        if not over:
            return out | {s: left * weight[s] / total for s in free}
        for s in over:
            out[s] = passes * sizes[s]
            free.discard(s)
        left = share * sum(sizes.values()) - sum(out.values())
    return out


@pytest.mark.parametrize("share", [0.3, 1.5, 2.0])
def test_mix_meets_targets(spark, data_dir, scratch, share):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet") if share == 0.3 else None
    docs = docs or spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    words = {}
    for r in docs.select("source", "text").collect():
        words.setdefault(r.source, []).append(len(WORD.findall(r.text or "")))
    sizes = scratch.save(source_mix.document_sizes(docs))
    plan = {r.source: r for r in source_mix.plan_mix(sizes, scratch, total_share=share).collect()}
    wanted = plain_targets({s: sum(n) for s, n in words.items()}, (5, 2, 1), share, 2)
    assert {s: r.target for s, r in plan.items()} == pytest.approx(wanted)
    taken = {}
    for r in source_mix.mixed_documents(docs, scratch, total_share=share).select("source", "text").collect():
        taken[r.source] = taken.get(r.source, 0) + len(WORD.findall(r.text or ""))
    for source, target in wanted.items():
        # Whole documents are taken, so half the largest one is the most that can be missing.
        assert abs(taken.get(source, 0) - target) <= max(words[source]) / 2 + 1


def test_no_document_comes_more_often_than_allowed(spark, scratch):
    rows = [(i, "" if i % 3 else "some words here", "a" if i % 2 else "b") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mixed_documents(docs, scratch, total_share=2.0).groupBy("doc_id").count().collect()
    assert {r["count"] for r in mixed} == {2} and len(mixed) == 200


def test_mix_of_odd_rows(docs, no_docs, scratch):
    mixed = source_mix.mixed_documents(docs, scratch)
    assert mixed.schema == docs.schema
    again = source_mix.mixed_documents(docs, scratch)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, again.collect()))
    assert source_mix.mixed_documents(no_docs, scratch).count() == 0


def test_a_smaller_budget_is_part_of_a_larger_one(docs, scratch):
    small, large = (
        {r.doc_id for r in source_mix.mixed_documents(docs, scratch, total_share=s).collect()} for s in (0.2, 0.6)
    )
    assert small <= large and len(small) < len(large)


#: Pages made up for the test: aliases over several steps, odd URLs and clashing column names.
PAGES = [
    (1, "http://a.example.net/x", "<html>"),
    (2, "http://b.org/y", '<link href="http://a.example.net/x" rel="canonical">'),
    (3, "HTTP://C.org/z", '<META http-equiv=refresh content="0; url=//b.org/y/">'),
    (4, "http://c.org/q", None),
    (5, None, None),
    (6, "no scheme", "x"),
    (7, "http://m.c.org/z?x", ""),
    (8, "http://ok.org/fr/a", "<link rel=canonical href=/de>"),
    (9, "http://ok.org/de/", ""),
    (9, "http://ok.org/de/", ""),
    (10, "http://net", ""),
    (11, "x://shop.example.com/de/?a=/fr/", ""),
    (12, "http://mixed.org/1", '<link rel="canonical" href="http://a.example.net/x">'),
    (13, "http://mixed.org/1", '<link rel="canonical" href="http://d.example.net/en/2">'),
    (14, "http://d.example.net/en/2", ""),
]


def test_aliases_share_decisions(spark, scratch):
    pages = spark.createDataFrame([(*p, "c", "h") for p in PAGES], "page_id long, url string, html string, component string, host string")
    found = url_aliases.judge_urls(pages, url_aliases.rule_table(spark, url_aliases.RULES), scratch)
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert found.count() == len(PAGES)
    # An allowed page among the aliases comes before a blocked one; a page's own rule before both.
    assert rows == {
        1: ("a.example.net", "/x", "net/", "block"),
        2: ("b.org", "/y", None, "allow"),
        3: ("c.org", "/z", None, "allow"),
        4: ("c.org", "/q", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("m.c.org", "/z", None, "allow"),
        8: ("ok.org", "/fr/a", "org/fr/", "allow"),
        9: ("ok.org", "/de/", None, "allow"),
        10: ("net", "", None, "allow"),
        11: ("shop.example.com", "/de/", "example.com/de/", "block"),
        12: ("mixed.org", "/1", None, "allow"),
        13: ("mixed.org", "/1", None, "allow"),
        14: ("d.example.net", "/en/2", "example.net/en/", "allow"),
    }
    without = url_aliases.judge_urls(pages.where("page_id < 12"), url_aliases.rule_table(spark, url_aliases.RULES), scratch)
    assert {r.page_id for r in without.where("verdict = 'block'").collect()} == {1, 2, 3, 7, 11}
    nothing = url_aliases.judge_urls(pages.limit(0), url_aliases.rule_table(spark, url_aliases.RULES), scratch)
    assert nothing.count() == 0


def test_links_lead_where_a_browser_would_go(spark):
    links = ["?id=3", "#top", "../z", "./w", "w/", "/v?next=http://b.org/", "../../../up", "//B.org/q/../r", "https://b.org", "w/../../k#a", ".", "..", ""]
    rows = [(f"http://h{i}.org/x/y/page", link) for i, link in enumerate(links)] + [("http://top.org", "k")]
    pages = spark.createDataFrame([(url, f'<link rel="canonical" href="{link}">') for url, link in rows], "url string, html string")
    wanted = set()
    for url, link in rows:
        whole = urljoin(url, link)
        # Joined once more, as the steps of a whole URL's path are taken too.
        host, path = re.match("https?://([^/?#]*)([^?#]*)", urljoin(whole, urlsplit(whole).path)).groups()
        wanted.add((url[len("http://"):], host.lower() + path.rstrip("/")))
    found = {tuple(r) for r in url_aliases.alias_links(pages).collect()}
    assert found == {(a, b) for a, b in wanted if a != b} and len(found) == len(links) - 2


def test_rules_agree_with_a_plain_version(spark, data_dir):
    found = url_aliases.filter_pages(spark, f"{data_dir}/sf0.01").collect()
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").collect()}
    assert len(found) == len(urls)
    for r in found:
        host, path = re.match(r"([^/?#]*)([^?#]*)", urls[r.page_id].split("://", 1)[1]).groups()
        fits = [
            (len(h + p), h + p, v)
            for v, h, p in url_aliases.RULES
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, r.verdict))
