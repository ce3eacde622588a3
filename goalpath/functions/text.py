"""Attribute clean-up as native column expressions.

Browsers send attribute values in mixed case, with stray white space and with
several spellings of "missing".  Normalising once lets every later comparison
be exact.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpath.schema import BLANK_SPELLINGS, NORMALIZED_FIELDS, STRING_EVENT_COLUMNS, WHITESPACE


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing space, tab, newline and carriage return.

    Plain ``trim`` only removes spaces and leaves tabs behind.
    """
    return F.btrim(col, F.lit(WHITESPACE))


def normalized(col: Column, field: str) -> Column:
    """Trimmed, lower-cased value; a DOM path also loses its inner spaces."""
    out = F.lower(strip_ws(col))
    if field == "path":
        out = F.replace(out, F.lit(" "), F.lit(""))
    return out


def is_blank(col: Column) -> Column:
    """True for values that only spell "missing": empty, ``null`` or ``undefined``."""
    return F.lower(strip_ws(col)).isin(*BLANK_SPELLINGS)


def cleaned(col: Column) -> Column:
    """NULL for blank spellings; other values are left exactly as they are."""
    return F.when(~is_blank(col), col)


def normalize_events(events: DataFrame, fields: Iterable[str] = NORMALIZED_FIELDS) -> DataFrame:
    """Trim and lower-case the element attributes of every event row."""
    fields = [f for f in fields if f in events.columns]
    return events.withColumns({f: normalized(F.col(f), f) for f in fields})


def clean_attributes(events: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Turn blank spellings into NULL in every text column but merchant and uid."""
    if fields is None:
        fields = [c for c in STRING_EVENT_COLUMNS if c not in ("merchant", "uid")]
    fields = [f for f in fields if f in events.columns]
    return events.withColumns({f: cleaned(F.col(f)) for f in fields})


def prepared(col: Column, field: str) -> Column:
    """Normalised value, NULL for blank spellings.

    A normalised value is already trimmed and lower-cased, so the blank test
    compares it directly instead of normalising it again.
    """
    n = normalized(col, field)
    return F.when(~n.isin(*BLANK_SPELLINGS), n)


def prepare_attributes(events: DataFrame) -> DataFrame:
    """Normalise, then clean: the form in which events are analysed."""
    fields = [f for f in NORMALIZED_FIELDS if f in events.columns]
    return events.withColumns({f: prepared(F.col(f), f) for f in fields})


def html_escape(col: Column) -> Column:
    """Escape ``& < > " '`` for safe embedding in HTML text and attributes."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out
