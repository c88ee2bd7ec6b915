"""Column expressions for raw comma-separated lines.

Landed files are split on every comma, with no quoting or escaping, so a quoted
comma adds a field. All helpers return Spark columns and stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes by default (str.isspace()):
# ASCII tab, line feed, vertical tab, form feed, carriage return, the four
# information separators 0x1C-0x1F, space, next line 0x85, no-break space 0xA0,
# ogham space mark 0x1680, en quad to hair space 0x2000-0x200A, line separator
# 0x2028, paragraph separator 0x2029, narrow no-break space 0x202F, medium
# mathematical space 0x205F and ideographic space 0x3000.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def split_fields(line: Column | str) -> Column:
    """Split a line on every comma, keeping empty and trailing fields."""
    return F.split(F.col(line) if isinstance(line, str) else line, ",", -1)


def field(parts: Column, index: int) -> Column:
    """Zero-based field of a split line, null when the line is too short."""
    return F.get(parts, index)


def strip_outer(c: Column) -> Column:
    """Remove outer white space the way Python's ``str.strip()`` does.

    ``btrim`` with an explicit character set scans from both ends without a
    regular expression.
    """
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def first_field(line: Column) -> Column:
    """Text before the first comma (the whole line when it has none)."""
    return F.substring_index(line, ",", 1)


def is_header(line: Column, first_column_name: str) -> Column:
    """A header repeats the first column name exactly as its first field."""
    return first_field(line) == F.lit(first_column_name)
