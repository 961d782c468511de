"""Signed overpunch text for fixed-format consumers, as Column expressions.

An amount is written in cents: the digits of ``cents div 10`` without
padding, then one character for the last digit that also carries the sign.
Zero and NULL are written as ``0000000000{``.  An amount with more than two
decimals has no encoding (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.schemas import ENCODED_ZERO, MONEY

# Last-digit characters for 0..9: positive amounts, then negative amounts.
POSITIVE_DIGITS = "{ABCDEFGHI"
NEGATIVE_DIGITS = "}JKLMNOPQR"


def encode_overpunch(amount: Column) -> Column:
    a = amount.cast(MONEY)
    cents = F.abs(a) * F.lit(100)
    whole = cents == F.floor(cents)
    head = F.floor(cents / F.lit(10)).cast("decimal(38,0)").cast("string")
    digit = (cents % F.lit(10)).cast("int")
    pos_char = F.lit(POSITIVE_DIGITS).substr(digit + F.lit(1), F.lit(1))
    neg_char = F.lit(NEGATIVE_DIGITS).substr(digit + F.lit(1), F.lit(1))
    return (F.when(a.isNull() | (a == 0), F.lit(ENCODED_ZERO))
            .when(~whole, F.lit(None).cast("string"))
            .when(a > 0, F.concat(head, pos_char))
            .otherwise(F.concat(head, neg_char)))


def decode_overpunch(text: Column) -> Column:
    """Amount of an encoded text; NULL for text that is not of the encoded form."""
    valid = text.rlike(r"\A[0-9]+[{}A-R]\z")
    last = F.substring(text, -1, 1)
    lead = text.substr(F.lit(1), F.length(text) - F.lit(1))
    pos_idx = F.instr(F.lit(POSITIVE_DIGITS), last)
    neg_idx = F.instr(F.lit(NEGATIVE_DIGITS), last)
    digit = F.when(pos_idx > 0, pos_idx - 1).otherwise(neg_idx - 1)
    sign = F.when(pos_idx > 0, F.lit(1)).otherwise(F.lit(-1))
    cents = F.try_add(F.try_multiply(lead.try_cast("decimal(38,0)"), F.lit(10)), digit.cast("decimal(38,0)"))
    value = (cents * sign / F.lit(100)).try_cast(MONEY)
    return F.when(valid, value)
