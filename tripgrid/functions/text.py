"""Text column expressions: whitespace stripping, `void` defaults, number text,
URL and XML escaping, and URL slugs.

All of these stay inside the JVM except the accent fold, which needs Unicode
compatibility decomposition and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace as Python's str.isspace() sees it: Java's Unicode White_Space
# class plus the four ASCII separator controls U+001C..U+001F.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"
_EDGE_WS = r"(?U)^" + WS_CLASS + r"+|" + WS_CLASS + r"+$"

VOID = "void"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and newlines included)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def void(c: Column) -> Column:
    """Stripped text, with `void` for NULL or blank values."""
    s = strip_ws(c)
    return F.when(c.isNull() | (s == ""), F.lit(VOID)).otherwise(s)


def is_blank(c: Column) -> Column:
    return c.isNull() | (strip_ws(c) == "")


def plain_decimal(x: Column) -> Column:
    """Shortest decimal text that gives the same double, without exponent or trailing zeros."""
    text = x.cast("string")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.", "")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).cast("int")
    large = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    moved = F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)).otherwise(
        F.concat(F.substring(large, F.lit(1), power + 1), F.lit("."), F.substring(large, power + 2, F.lit(400))))
    full = F.when(text.contains("E"), F.concat(F.when(x < 0, "-").otherwise(""), moved)).otherwise(text)
    return F.regexp_replace(full, r"\.0*$|(\.[0-9]*[1-9])0+$", "$1")


def number_text(x: Column, keep_zero_fraction: bool) -> Column:
    """`plain_decimal` text of a double, `void` for NULL; whole numbers end in `.0` if ``keep_zero_fraction``."""
    text = plain_decimal(x)
    if keep_zero_fraction:
        text = F.when(text.rlike(r"^-?\d+$"), F.concat(text, F.lit(".0"))).otherwise(text)
    return F.when(x.isNull(), F.lit(VOID)).otherwise(text)


def url_component(c: Column) -> Column:
    """Percent-encode UTF-8 bytes of everything except ASCII letters, digits and `_.-~`."""
    enc = F.url_encode(c)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def xml_escape(c: Column) -> Column:
    """Escape only `&`, `<` and `>` (in that order, so `&` is not doubled)."""
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    return F.replace(c, F.lit(">"), F.lit("&gt;"))


def _fold(value):
    if value is None:
        return None
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def ascii_fold(values: pd.Series) -> pd.Series:
    """Compatibility-decompose and drop every non-ASCII character."""
    return values.map(_fold, na_action="ignore")


# Python's `\w` and `\s` over ASCII text, spelled out for Java regexes.
_ASCII_NOT_SLUG = r"[^A-Za-z0-9_\t\n\x{0B}\f\r\x{1C}-\x{1F} -]"
_ASCII_DASH_RUN = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} -]+"
_ASCII_EDGE_WS = r"^[\t\n\x{0B}\f\r\x{1C}-\x{1F} ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} ]+$"


def slug(name: Column, max_len: int = 150) -> Column:
    """Canonical slug: ASCII fold, keep word characters, whitespace and `-`,
    collapse `-`/space runs into one `-`, strip edge `-` and `_`, cut to
    ``max_len`` and drop a trailing `-`; empty gives NULL."""
    s = F.lower(F.regexp_replace(ascii_fold(name), _ASCII_NOT_SLUG, ""))
    s = F.regexp_replace(s, _ASCII_DASH_RUN, "-")
    s = F.regexp_replace(s, r"^[-_]+|[-_]+$", "")
    s = F.when(F.length(s) > max_len, F.regexp_replace(F.substring(s, 1, max_len), "-+$", "")).otherwise(s)
    return F.when((s == "") | s.isNull(), F.lit(None).cast("string")).otherwise(s)


def slug_lake(name: Column, max_len: int = 150) -> Column:
    """Legacy lake slug: like :func:`slug` but edge hyphens stay."""
    s = F.regexp_replace(ascii_fold(name), _ASCII_NOT_SLUG, "")
    s = F.lower(F.regexp_replace(s, _ASCII_EDGE_WS, ""))
    s = F.substring(F.regexp_replace(s, _ASCII_DASH_RUN, "-"), 1, max_len)
    return F.when((s == "") | s.isNull(), F.lit(None).cast("string")).otherwise(s)


def slug_unicode(name: Column, max_len: int = 150) -> Column:
    """Legacy Unicode slug: keeps letters of any script, turns whitespace and `_`
    runs into `-`, keeps hyphen runs, strips edge `-`; empty gives ``."""
    s = F.lower(strip_ws(name))
    s = F.regexp_replace(s, r"(?U)[^\p{L}\p{N}_\s\x{1C}-\x{1F}-]", "")
    s = F.regexp_replace(s, r"(?U)[\s\x{1C}-\x{1F}_]+", "-")
    s = F.substring(F.regexp_replace(s, r"^-+|-+$", ""), 1, max_len)
    return F.coalesce(s, F.lit(""))
