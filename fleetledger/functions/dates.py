"""Parsing of YYYYMMDD date text from fixed-width records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER_DATE = "00000000"


def parse_yyyymmdd(text: Column) -> tuple[Column, Column]:
    """Return ``(date, error)`` for trimmed date text.

    NULL or ``00000000`` is a missing date (NULL, no error).  Eight digits that
    form a calendar date give that date; anything else gives NULL and error.
    """
    missing = text.isNull() | (text == F.lit(PLACEHOLDER_DATE))
    parsed = F.when(text.rlike(r"\A[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))
    date = F.when(~missing, parsed)
    error = ~missing & parsed.isNull()
    return date, F.coalesce(error, F.lit(False))
