"""Product-page extraction as Column expressions over raw HTML.

No DOM is built. Markup is cut with regular expressions and entities are
decoded with commons-text, so every expression runs inside the JVM and a page
is handled by one task without a Python round trip. Patterns that scan a whole
page use possessive quantifiers: a repeated alternation group recurses once
per character in Java's engine and overflows the stack on pages of a few
hundred kilobytes.
"""

from __future__ import annotations

import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.functions.text import WS, ci, collapse_ws, json_unescape, strip, uni, unescape_html

# Markup that carries no visible text: comments, and script and style blocks.
_HIDDEN = r"(?is)<!--.*?-->|<(script|style)\b[^>]*+>.*?</\1\s*>|<(?:script|style)\b[^>]*+>.*"
# What stands for hidden markup: a tag, so that it parts text nodes without adding a character.
_NOTHING = "<i>"
# The rest of a tag after its name: a quoted attribute value may hold any character, ">" included.
_TAG_REST = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+>"""
# A tag, a doctype or a processing instruction.
_TAG = rf"<[!/?]?[A-Za-z]{_TAG_REST}|<![^>]*+>"

# A rating badge such as "4,5 (120)": decimal, optional space, count in parentheses.
RATING_BADGE = uni(r"([0-9]+[.,][0-9]+)\s*\(([0-9]+)\)")
_BADGE_IN_NAME = uni(r"\d+[.,]\d+\s*\(\d+\)")

# Italian wordings for "no longer available".
DISCONTINUED = ci(r"non\s+[èe]\s+pi[ùu]\s+disponibil|prodotto[^\n]*non[^\n]*disponibil")

SERIES = ci(r"Serie\s+\d+")
FREESTANDING = ci(r"libera\s+installazione|freestanding")
BUILT_IN = ci(r"incasso|built.in|integrat|scomparsa")

ENERGY_ICON = r"ENERGY_CLASS_ICON_\d+_([A-G])\."
ENERGY_ALT = uni(r"[Ee]tichetta\s+energetica\s+([A-G])\b")
# The alt text of an image, past any other attributes.
_IMG_ALT = (
    r"""(?i)<img\b(?:\s*+(?!alt\s*+=)[^\s>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+)*+"""
    r"""\s*+alt\s*+=\s*+(?:"([^"]*+)"|'([^']*+)')"""
)

# The string literal of each embedded Next.js chunk; it ends at the first unescaped quote.
PAYLOAD_CHUNK = r'self\.__next_f\.push\(\[1,"([^"\\]*+(?:\\.[^"\\]*+)*+)"\]\)'
# Payloads may have white space around colons.
HIGHLIGHTS_START = r'"highlights"\s*:\s*\['
HEADLINE_TEXT = r'(?s)"headline"\s*:\s*\{\s*"footnoteDataArray"\s*:.*?"text"\s*:\s*"([^"]*+)'


def _named_characters() -> Column:
    """The characters of HTML5's entity names that the entity decoder, which knows HTML4's, lacks.

    Those with a meaning in markup keep an HTML4 name, so that the decoder handles them last.
    """
    safe = {c: f"&{n};" for n, c in (("amp", "&"), ("lt", "<"), ("gt", ">"), ("quot", '"'))}
    names = {n[:-1]: safe.get(c, c) for n, c in html5.items() if n[-1] == ";" and n[:-1] not in name2codepoint}
    return F.from_json(F.lit(json.dumps(names)), "map<string,string>")


def _visible(html: Column) -> Column:
    """The HTML without its hidden markup; characters that only HTML5 names are decoded."""
    shown = F.regexp_replace(html, _HIDDEN, _NOTHING)
    names = F.array_distinct(F.regexp_extract_all(shown, F.lit("&([A-Za-z][A-Za-z0-9]*+);"), 1))
    known = _named_characters()
    return F.aggregate(
        F.filter(names, lambda n: F.map_contains_key(known, n)), shown,
        lambda text, n: F.replace(text, F.concat(F.lit("&"), n, F.lit(";")), F.try_element_at(known, n)),
    )


def _text_nodes(visible: Column) -> Column:
    """Decoded, stripped, non-empty text nodes of HTML without hidden markup, in order."""
    pieces = F.split(visible, _TAG)
    return F.filter(F.transform(pieces, lambda p: strip(unescape_html(p))), lambda p: p != "")


def visible_text(html: Column) -> Column:
    """Text nodes outside scripts, styles and comments, joined by one space."""
    return F.array_join(_text_nodes(_visible(html)), " ")


def is_discontinued(text: Column) -> Column:
    """True when the visible text says the product is no longer available."""
    return F.coalesce(text.rlike(DISCONTINUED), F.lit(False))


def product_name(html: Column) -> Column:
    """Text of the first h1, nodes fused without separator, rating badges removed."""
    h1 = F.regexp_extract(_visible(html), rf"(?is)<h1\b{_TAG_REST}(.*?)</h1\s*>", 1)
    fused = F.array_join(_text_nodes(h1), "")
    return strip(F.regexp_replace(fused, _BADGE_IN_NAME, ""))


def name_series(name: Column) -> Column:
    """First 'Serie N' as written, else ''."""
    return F.regexp_extract(F.coalesce(name, F.lit("")), SERIES, 0)


def install_type(name: Column) -> Column:
    """'freestanding', 'built-in' or '' by ordered keyword rules."""
    n = F.coalesce(name, F.lit(""))
    return F.when(n.rlike(FREESTANDING), "freestanding").when(n.rlike(BUILT_IN), "built-in").otherwise("")


def energy_class(html: Column) -> Column:
    """Energy letter from the label icon file name, else from the first label image alt text."""
    icon = F.regexp_extract(html, ENERGY_ICON, 1)
    alts = F.transform(
        F.regexp_extract_all(_visible(html), F.lit(_IMG_ALT), 0),
        lambda tag: unescape_html(
            F.concat(F.regexp_extract(tag, _IMG_ALT, 1), F.regexp_extract(tag, _IMG_ALT, 2))
        ),
    )
    first_alt = F.get(F.filter(alts, lambda a: a.rlike(ENERGY_ALT)), 0)
    from_alt = F.coalesce(F.regexp_extract(first_alt, ENERGY_ALT, 1), F.lit(""))
    return F.when(icon != "", icon).otherwise(from_alt)


def rating_summary(html: Column) -> tuple[Column, Column]:
    """(average, count) of the first rating badge anywhere in the page, else NULLs."""
    avg = F.regexp_extract(html, RATING_BADGE, 1)
    cnt = F.regexp_extract(html, RATING_BADGE, 2)
    return (
        F.when(avg != "", F.translate(avg, ",", ".").try_cast("double")),
        F.when(cnt != "", cnt.try_cast("int")),
    )


def payload_chunks(html: Column, model_code: Column) -> Column:
    """Decoded payload chunks that mention the page's model and carry highlights."""
    raw = F.regexp_extract_all(html, F.lit(PAYLOAD_CHUNK), 1)
    kept = F.filter(raw, lambda c: c.contains(model_code) & c.contains("highlights"))
    return F.transform(kept, json_unescape)


def chunk_headlines(chunk: Column) -> Column:
    """Headline texts of the first highlights array of a decoded chunk, as written.

    The array ends where its brackets balance, those inside strings included.
    The text after its opening bracket is cut at each closing one; the array
    takes the pieces up to the first that leaves no bracket open.
    """
    after = F.array_join(F.slice(F.split(chunk, HIGHLIGHTS_START, 2), 2, 1), "")
    pieces = F.split(after, r"\]", -1)
    start = F.struct(F.lit(1).alias("open"), F.lit(0).alias("taken"))

    def take(state: Column, piece: Column) -> Column:
        opened = F.length(piece) - F.length(F.replace(piece, F.lit("["), F.lit("")))
        done = state["open"] == 0
        return F.struct(
            F.when(done, 0).otherwise(state["open"] + opened - 1).alias("open"),
            F.when(done, state["taken"]).otherwise(state["taken"] + 1).alias("taken"),
        )

    taken = F.aggregate(pieces, start, take)["taken"]
    return F.regexp_extract_all(F.array_join(F.slice(pieces, 1, taken), "]"), F.lit(HEADLINE_TEXT), 1)


def claims_from_headlines(headlines: Column) -> Column:
    """Strip headlines, keep those over 20 characters, drop repeats keeping the first."""
    stripped = F.transform(headlines, strip)
    return F.array_distinct(F.filter(stripped, lambda h: F.length(h) > 20))


def page_highlights(chunks: Column) -> Column:
    """Claims of the first chunk that has any, joined with ' | ', else ''."""
    per_chunk = F.transform(chunks, lambda c: claims_from_headlines(chunk_headlines(c)))
    first = F.get(F.filter(per_chunk, lambda cl: F.size(cl) > 0), 0)
    return F.coalesce(F.array_join(first, " | "), F.lit(""))


__all__ = [
    "WS",
    "collapse_ws",
    "visible_text",
    "is_discontinued",
    "product_name",
    "name_series",
    "install_type",
    "energy_class",
    "rating_summary",
    "payload_chunks",
    "chunk_headlines",
    "claims_from_headlines",
    "page_highlights",
]
