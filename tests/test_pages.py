"""Page extraction expressions on hand-made HTML (all page text here is invented for the tests)."""

from pyspark.sql import functions as F

from claimlens.functions import html as H
from claimlens.operators import pages as P


def _one(spark, html, expr, code="QWX1234567"):
    df = spark.createDataFrame([(code, html)], "model_code string, html string")
    return df.select(expr.alias("v")).first()["v"]


def test_visible_text_skips_scripts_styles_comments_and_decodes(spark):
    html = ("<html><head><style>.a{}</style></head><body><!-- hidden --><p> Uno &amp; due </p>"
            "<script>var x = '<p>no</p>';</script><div>\n tre&nbsp;</div><p>   </p></body></html>")
    assert _one(spark, html, H.visible_text(F.col("html"))) == "Uno & due tre"


def test_discontinued_wordings(spark):
    for text, want in [
        ("<p>Questo modello non è più disponibile</p>", True),
        ("<p>NON E PIU DISPONIBILE</p>", True),
        ("<p>Prodotto esaurito, non ancora disponibile</p>", True),
        ("<p>Prodotto</p><p>non</p><p>disponibile</p>", True),
        ("<p>Disponibile subito</p>", False),
    ]:
        assert _one(spark, text, H.is_discontinued(H.visible_text(F.col("html")))) is want, text


def test_product_name_fuses_spans_and_drops_badges(spark):
    html = "<h1><span>Serie 4</span><span>&quot;Lavastoviglie&quot;</span><span>4,5 (120)</span></h1><h1>Other</h1>"
    assert _one(spark, html, H.product_name(F.col("html"))) == 'Serie 4"Lavastoviglie"'
    assert _one(spark, "<p>no heading</p>", H.product_name(F.col("html"))) == ""


def test_series_and_install_type(spark):
    df = spark.createDataFrame(
        [("Serie 6 Lavastoviglie libera installazione a incasso",), ("SERIE  2 built-in",), ("nessuno",)], "name string"
    )
    rows = df.select(H.name_series(F.col("name")).alias("s"), H.install_type(F.col("name")).alias("t")).collect()
    assert [(r.s, r.t) for r in rows] == [("Serie 6", "freestanding"), ("SERIE  2", "built-in"), ("", "")]


def test_energy_class_icon_then_alt(spark):
    icon = '<img src="/m/ENERGY_CLASS_ICON_2021_B.png" alt="Etichetta energetica D">'
    alt = '<img alt="logo"><img src="x" alt="etichetta energetica C"><img alt="Etichetta energetica A">'
    low = '<img src="/m/ENERGY_CLASS_ICON_2021_b.png">'
    assert _one(spark, icon, H.energy_class(F.col("html"))) == "B"
    assert _one(spark, alt, H.energy_class(F.col("html"))) == "C"
    assert _one(spark, low, H.energy_class(F.col("html"))) == ""


def test_rating_badge_shapes(spark):
    avg, cnt = H.rating_summary(F.col("html"))
    df = spark.createDataFrame(
        [("<b>4,5 (120)</b>",), ("<b>4.5 (120)</b>",), ("<b>5 (12)</b>",), ("<b>4,5 (1.234)</b>",)], "html string"
    )
    rows = [(r.a, r.c) for r in df.select(avg.alias("a"), cnt.alias("c")).collect()]
    assert rows == [(4.5, 120), (4.5, 120), (None, None), (None, None)]


def _push(payload: str) -> str:
    escaped = payload.replace("\\", "\\\\").replace('"', '\\"')
    return f'<script>self.__next_f.push([1,"{escaped}"])</script>'


def _headline(text: str) -> str:
    return '{"headline":{"footnoteDataArray":[],"text":"' + text + '"}}'


def test_payload_headlines_and_claims(spark):
    code = "QWX1234567"
    other = _push('{"id":"QWX9999999","highlights":[' + _headline("Other model claim text here") + "]}")
    empty = _push(f'{{"id":"{code}","highlights":[' + _headline("short") + "]}")
    texts = [
        "  Turbo Dry per stoviglie asciutte  ",
        "Turbo Dry per stoviglie asciutte",
        "Quick Start: avvio rapido \\u00e8 qui",
        "Stelle 😀 su ogni piatto lavato",
    ]
    outside = _headline("Outside the highlights array")
    mine = _push(f'{{"id":"{code}😀","highlights":[' + ",".join(map(_headline, texts)) + f'],"more":[{outside}]}}')
    mine = mine.replace(":[{", ": [{")
    html = "<html>" + other + empty + mine + "</html>"
    claims = _one(spark, html, H.page_highlights(H.payload_chunks(F.col("html"), F.col("model_code"))), code)
    # Escapes inside the payload's own texts stay as written.
    assert claims == (
        "Turbo Dry per stoviglie asciutte | Quick Start: avvio rapido \\u00e8 qui | Stelle 😀 su ogni piatto lavato"
    )


def test_highlights_end_where_brackets_balance(spark):
    first, second = _headline("A claim [with brackets] inside"), _headline("A claim after one more ] bracket")
    chunk = '{"highlights":[' + first + "," + second + "," + _headline("Lost behind the stray bracket") + "]}"
    df = spark.createDataFrame([(chunk,), ("no array",), ('"highlights":[' + first,)], "chunk string")
    found = [r[0] for r in df.select(H.chunk_headlines(F.col("chunk"))).collect()]
    assert found == [
        ["A claim [with brackets] inside", "A claim after one more "], [], ["A claim [with brackets] inside"]
    ]


def test_hidden_markup_adds_nothing_to_text_and_names(spark):
    text, name = H.visible_text(F.col("html")), H.product_name(F.col("html"))
    assert _one(spark, "<p>foo <!-- x --> bar l&apos;acqua</p><template>shown</template>", text) == "foo bar l'acqua shown"
    assert _one(spark, "<!-- <h1>No</h1> --><h1>Lava<!-- -->stoviglie</h1>", name) == "Lavastoviglie"


def test_energy_class_reads_real_alt_texts_only(spark):
    html = '<!-- <img alt="Etichetta energetica B"> --><img data-alt="Etichetta energetica A" alt="Etichetta energetica C">'
    assert _one(spark, html, H.energy_class(F.col("html"))) == "C"


def test_badge_with_a_no_break_space(spark):
    assert _one(spark, "<b>4,5\u00a0(120)</b>", F.struct(*H.rating_summary(F.col("html"))))[:] == (4.5, 120)


def test_large_chunk_does_not_overflow(spark):
    code = "QWX1234567"
    filler = "x\\\"y " * 80_000
    payload = f'{{"id": "{code}", "pad": "{filler}", "highlights":[' + _headline("A claim that is long enough") + "]}"
    html = _push(payload)
    assert len(html) > 400_000
    got = _one(spark, html, H.page_highlights(H.payload_chunks(F.col("html"), F.col("model_code"))), code)
    assert got == "A claim that is long enough"


def test_sitemap_matches_rank_and_dedup(spark):
    h = P.DEFAULT_HOST + P.DEFAULT_CATEGORY_PATH
    body1 = f"<loc>{h}serie-2/ABCD123456</loc><loc>{h}ABCD999999</loc><loc>{h}x/abcd123456</loc>"
    body0 = f"<loc>{h}old/ABCD123456</loc><loc>{P.DEFAULT_HOST}/it/it/catalogo/forni/a/ZZZZ123456</loc><loc>{h}s/AB12</loc>"
    df = spark.createDataFrame([(1, body1), (0, body0)], "sitemap_seq long, body string")
    rows = {r.model_code: (r.url, r.first, r.n) for r in P.dedup_keep_last(P.sitemap_matches(df)).collect()}
    assert rows == {
        "ABCD123456": (h + "serie-2/ABCD123456", 1, 2),
        "abcd123456": (h + "x/abcd123456", 3, 1),
    }


def test_markup_inside_attributes_and_html5_names(spark):
    # Made-up pages: ">" and "=" inside quoted values, a stray quote, and entities that only HTML5 names.
    html = (
        """<h1 title='x > y' data-a="b=c>d">Serie 4<span data-x="1>2"> Uno &check;</span></h1><p class=it's>a &amp;check; b &LT;i&GT;</p>"""
        """<img hidden src="a>b.png" title="no alt='Etichetta energetica A'" alt="5 > 4, Etichetta energetica C"><b>&apos;don't&apos;</b>"""
    )
    row = _pages(spark, html)
    assert row.text == "Serie 4 Uno \u2713 a &check; b <i> 'don't'"
    assert row.name == "Serie 4Uno \u2713"
    assert row.energy == "C"


def _pages(spark, html):
    page = F.col("html")
    columns = H.visible_text(page).alias("text"), H.product_name(page).alias("name"), H.energy_class(page).alias("energy")
    return spark.createDataFrame([(html,)], "html string").select(*columns).first()
