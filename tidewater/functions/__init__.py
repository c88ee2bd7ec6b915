"""Column expressions shared by the operators; all JVM-side except where noted."""

from tidewater.functions.cards import card_digits, card_number_status, is_ascii_digits
from tidewater.functions.numbers import decimal_number, normalized_double, python_float_text
from tidewater.functions.text import field, first_field, is_header, split_fields, strip_outer
from tidewater.functions.times import (
    card_timestamp,
    iso_timestamp,
    seconds_between,
    tick_timestamp,
    window_end,
    window_start,
)

__all__ = [
    "card_digits",
    "card_number_status",
    "card_timestamp",
    "decimal_number",
    "field",
    "first_field",
    "is_ascii_digits",
    "is_header",
    "iso_timestamp",
    "normalized_double",
    "python_float_text",
    "seconds_between",
    "split_fields",
    "strip_outer",
    "tick_timestamp",
    "window_end",
    "window_start",
]
