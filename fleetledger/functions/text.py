"""Text helpers: space trimming, fixed-width slicing, byte widths, NULL-safe concatenation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces only (tabs and other characters stay)."""
    return F.btrim(c, F.lit(" "))


def blank(c: Column) -> Column:
    """Empty text as NULL."""
    return F.nullif(c, F.lit(""))


def fixed_field(record: Column, start: int, length: int) -> Column:
    """Characters ``start``..``start+length-1`` (1-based) trimmed of spaces; empty or past the end is NULL."""
    return blank(trim_spaces(F.substring(record, start, length)))


def utf8_width(c: Column) -> Column:
    """Length in UTF-8 bytes, the unit column widths are declared in."""
    return F.octet_length(c)


def concat_skip_null(*cols: Column) -> Column:
    """Concatenate treating NULL parts as empty text."""
    return F.concat_ws("", *cols)


def exceeds_width(c: Column, width: int) -> Column:
    """True when a non-NULL value is longer than ``width`` bytes; NULL and empty never exceed."""
    return F.coalesce(utf8_width(c) > F.lit(width), F.lit(False))
