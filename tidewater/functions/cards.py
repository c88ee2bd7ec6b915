"""Card number checks as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import strip_outer


def card_digits(card_number: Column) -> Column:
    """Card number without outer white space and without spaces and hyphens."""
    return F.translate(strip_outer(card_number), " -", "")


def is_ascii_digits(c: Column) -> Column:
    """True for non-empty text made only of ASCII 0-9."""
    return c.rlike(r"^[0-9]+\z")


def card_number_status(card_number: Column) -> Column:
    """'card_format', 'luhn' or 'valid' for a card number text.

    The Luhn checksum is Spark's built-in ``luhn_check``; it only runs on text
    already known to be ASCII digits, since it accepts other digit forms.
    """
    digits = card_digits(card_number)
    return (
        F.when(~is_ascii_digits(digits), F.lit("card_format"))
        .when(~F.call_function("luhn_check", digits), F.lit("luhn"))
        .otherwise(F.lit("valid"))
    )
