"""Product code (GTIN) validation and canonicalisation as column expressions.

A code is accepted when, after removing surrounding Unicode white space, it
is exactly 8, 12, 13 or 14 ASCII digits, not all zeros, and its GS1 check
digit holds. The canonical form is the code left-padded with zeros to 14
digits, so every rendering of one product (leading zero, padding, spaces)
maps to one key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcheck.functions.text import strip_ws

GTIN_LENGTH = 14

# Reject reasons, in the order they are tested.
REASON_MISSING = "missing"
REASON_FORMAT = "format"
REASON_ALL_ZERO = "all_zero"
REASON_CHECK_DIGIT = "check_digit"

_DIGITS = "^(?:[0-9]{8}|[0-9]{12,14})\\z"


# Every other hexadecimal digit of a number of 14.
_LOW_DIGITS = 0x0F0F0F0F0F0F0F


def _weighted_digit_sum(padded: Column) -> Column:
    """Digits of a 14-digit text with weights 3, 1, 3, 1, ... added up.

    Read as hexadecimal, the text is a number whose bytes hold two digits each. Their
    weighted sums fit a byte, and the bytes of a number add up to its remainder by 255.
    """
    pairs = F.conv(padded, 16, 10).cast("bigint")
    sums = pairs.bitwiseAND(F.lit(_LOW_DIGITS)) + F.shiftright(pairs, 4).bitwiseAND(F.lit(_LOW_DIGITS)) * 3
    return sums % 255


def gtin_reason(raw: Column) -> Column:
    """Why a raw code is rejected, or NULL when it is a valid GTIN."""
    s = strip_ws(raw)
    padded = F.lpad(s, GTIN_LENGTH, "0")
    return (
        F.when(s.isNull() | (s == ""), F.lit(REASON_MISSING))
        .when(~s.rlike(_DIGITS), F.lit(REASON_FORMAT))
        .when(padded == "0" * GTIN_LENGTH, F.lit(REASON_ALL_ZERO))
        .when(_weighted_digit_sum(padded) % 10 != 0, F.lit(REASON_CHECK_DIGIT))
    )


def canonical_gtin(raw: Column) -> Column:
    """The 14-digit canonical code, or NULL when the raw code is not a valid GTIN."""
    s = strip_ws(raw)
    padded = F.lpad(s, GTIN_LENGTH, "0")
    valid = (
        s.rlike(_DIGITS)
        & (padded != "0" * GTIN_LENGTH)
        & (_weighted_digit_sum(padded) % 10 == 0)
    )
    return F.when(valid, padded)
