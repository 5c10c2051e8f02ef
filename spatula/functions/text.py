"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ASCII_SPACE = " "


def trim_ws(c: Column | str, spaces_only: bool = False) -> Column:
    """Remove white space at both ends; null stays null, all-blank becomes ''.

    ``btrim`` works character by character inside generated code, so long
    values cost one pass and no regular expression.
    """
    chars = ASCII_SPACE if spaces_only else UNICODE_WHITESPACE
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(chars))


def lookup_key(c: Column | str) -> Column:
    """Key under which a value is looked up in a category map."""
    return F.lower(trim_ws(c))


def category_map(mapping: Mapping[str, str]) -> dict[str, str]:
    """Normalise a category map's keys the way values are looked up.

    Keys are trimmed and lower-cased; two keys that then collide must agree.
    """
    out: dict[str, str] = {}
    for key, value in mapping.items():
        norm = key.strip(UNICODE_WHITESPACE).lower()
        if norm in out and out[norm] != value:
            raise ValueError(f"category keys collide with different values: {norm!r}")
        out[norm] = value
    return out


def map_literal(mapping: Mapping[str, str]) -> Column:
    """A literal ``map<string,string>`` column."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def normalize_category(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace an alias by its canonical value; a miss keeps the value as it is."""
    col = F.col(c) if isinstance(c, str) else c
    norm = category_map(mapping)
    if not norm:
        return col
    return F.coalesce(F.try_element_at(map_literal(norm), lookup_key(col)), col)


def is_category_variant(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """True when the value's lookup key is an alias in the map."""
    norm = category_map(mapping)
    if not norm:
        return F.lit(False)
    return F.coalesce(lookup_key(c).isin(list(norm)), F.lit(False))


def sql_whitespace_literal() -> str:
    """The white space set as a SQL expression of ``chr`` codes, for reference queries."""
    return " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)
