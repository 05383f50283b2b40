"""String, date and rounding expressions shared by the operators.

Patterns are written for Java's regex engine. `(?U)` makes `\\s`, `\\w` and `\\b`
Unicode-aware, the way crawled Italian text needs; `(?i)` is added where a rule
ignores case. Python's notion of white space also counts the ASCII separators
0x1c-0x1f, so stripping uses an explicit class that includes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as str.strip() and str.split() understand it.
WS = r"[\s\x1c-\x1f]"

NULL_TOKENS = ("", "NA", "N/A", "None", "null")


def ci(pattern: str) -> str:
    """A case-insensitive, Unicode-aware Java pattern."""
    return "(?iU)" + pattern


def uni(pattern: str) -> str:
    """A case-sensitive, Unicode-aware Java pattern."""
    return "(?U)" + pattern


def any_of(patterns) -> str:
    """One alternation of several patterns, each kept as its own group."""
    return "|".join(f"(?:{p})" for p in patterns)


def strip(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, uni(rf"^{WS}+|{WS}+$"), "")


def collapse_ws(c: Column) -> Column:
    """Replace each run of white space by one space."""
    return F.regexp_replace(c, uni(rf"{WS}+"), " ")


def unescape_html(c: Column) -> Column:
    """Decode HTML entities (named, decimal and hex) with commons-text, which lacks the apostrophe's name."""
    return F.call_function(
        "reflect",
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        F.replace(c, F.lit("&apos;"), F.lit("&#39;")),
    )


def json_unescape(c: Column) -> Column:
    """Decode one level of JSON string escaping (\\" \\\\ \\n \\uXXXX ...)."""
    return F.get(F.from_json(F.concat(F.lit('["'), c, F.lit('"]')), "array<string>"), 0)


def round_half_even(c: Column, digits: int) -> Column:
    """Scale by 10^d, round to the nearest integer with ties to even, scale back."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def blank_to_null(c: Column) -> Column:
    """Empty strings and the usual missing-value words become NULL."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None)).otherwise(c)


def claim_label(flag_or_name: Column) -> Column:
    """`has_turbo_dry` or `turbo_dry` → `Turbo Dry`."""
    name = F.regexp_replace(flag_or_name, r"^has_", "")
    return F.initcap(F.translate(name, "_", " "))


def locale_parts(locale: Column) -> tuple[Column, Column]:
    """Split at the first underscore: (language, country); country is '' without one."""
    loc = F.coalesce(locale, F.lit(""))
    parts = F.split(loc, "_", 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


_ISO = (
    r"^(\d{4})-?(\d{2})-?(\d{2})(?:[T ](\d{2}):?(\d{2})(?::?(\d{2})(?:[.,](\d{1,9}))?)?)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2}(?::?\d{2})?)?)?$"
)


def date_parts(date: Column) -> dict[str, Column]:
    """ISO-8601 text → wall-clock year, month, day and time as written.

    Offsets are ignored rather than applied, so the parts are what the writer
    saw on the clock. Compact (`20240102T030405`) and extended forms are both
    read. Blank or invalid text gives NULL parts. The time is `HH:MM:SS`, with
    six fraction digits appended only when the fraction is non-zero.
    """
    d = F.coalesce(date, F.lit(""))

    def stamped(parts):
        part = lambda i: F.when(F.get(parts, i) == "", "00").otherwise(F.get(parts, i))
        frac = F.rpad(F.substring(F.get(parts, 4), 1, 6), 6, "0")
        return F.concat(F.get(parts, 0), F.lit(" "), part(1), F.lit(":"), part(2), F.lit(":"), part(3), F.lit("."), frac)

    # One replacement finds all parts; the lambda takes them from its result without matching again.
    found = F.when(d.rlike(_ISO), F.split(F.regexp_replace(d, _ISO, "$1-$2-$3|$4|$5|$6|$7|"), r"\|"))
    stamp = F.get(F.transform(F.array(found), stamped), 0)
    frac = F.substring(stamp, 21, 6)
    ts = stamp.try_cast("timestamp_ntz")
    # Taken from the text: formatting would read the time in the session's zone.
    hms = F.substring(stamp, 12, 8)
    time = F.when(
        ts.isNotNull(),
        F.when(frac.cast("int") != 0, F.concat(hms, F.lit("."), frac)).otherwise(hms),
    )
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "time": time,
    }
