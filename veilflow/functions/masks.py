"""Masking of card and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_DIGITS = "0123456789"
MASKED_DIGITS = "XXXXXXXXXX"


def mask_digits(value: Column, keep: int = 4, on_short: str = "mask") -> Column:
    """Replace the ASCII digits of all but the last ``keep`` characters by X.

    Separators, length and non-ASCII digits are unchanged, and a value of
    exactly ``keep`` characters stays as it is.  A value shorter than ``keep``
    has all its ASCII digits masked (``on_short="mask"``) or raises
    (``on_short="error"``); it is never let through unmasked.  Null stays null.
    """
    n = F.char_length(value)
    head = F.substring(value, F.lit(1), n - keep)
    tail = F.substring(value, -keep, keep)
    full = F.translate(value, ASCII_DIGITS, MASKED_DIGITS)
    if on_short == "error":
        short = F.raise_error(F.concat(F.lit("value shorter than "), F.lit(str(keep)),
                                       F.lit(" characters")))
    elif on_short == "mask":
        short = full
    else:
        raise ValueError("on_short must be 'mask' or 'error'")
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(n < keep, short)
            .otherwise(F.concat(F.translate(head, ASCII_DIGITS, MASKED_DIGITS), tail)))
