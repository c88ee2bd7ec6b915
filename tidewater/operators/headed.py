"""Reading files whose first line names their columns.

Senders may order, add and leave out columns from file to file. Fields are
found by the name above them, never by their position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import decimal_number
from tidewater.functions.text import field, split_fields, strip_outer
from tidewater.functions.times import iso_timestamp
from tidewater.schemas import TRANSACTION_COLUMNS

OBJECT = ["bucket", "object_name"]

# Columns of a transaction that are not text. Every other column is.
TYPED_FIELDS = {"amount": decimal_number, "transaction_time": iso_timestamp}


def file_headers(lines: DataFrame) -> DataFrame:
    """Column names of every object, from its first line: bucket, object_name, header.

    Names are stripped of outer white space and lower-cased.
    """
    names = F.transform(split_fields("line"), lambda name: F.lower(strip_outer(name)))
    return lines.filter((F.col("line_no") == 1) & F.col("line").isNotNull()).select(*OBJECT, names.alias("header"))


def named_columns(headers: DataFrame) -> list[str]:
    """The distinct names in ``headers``: those of a transaction in their usual order, then others by name."""
    found = {row.name for row in headers.select(F.explode("header").alias("name")).distinct().collect()} - {""}
    return [c for c in TRANSACTION_COLUMNS if c in found] + sorted(found - set(TRANSACTION_COLUMNS))


def transactions_by_header(lines: DataFrame) -> DataFrame:
    """Typed transactions of files that name their columns: one column per name in any file.

    A line is left out if it has fewer fields than its file has columns, or an
    amount or time that does not parse; further fields are ignored. A column that
    a file lacks is null for its lines, empty text stays empty, and of columns
    with the same name the first counts. Files without a first line have no rows.
    """
    headers = file_headers(lines)
    columns = named_columns(headers)
    # A file may hold most of the lines: the join is one that Spark can split by size.
    headed = lines.filter(F.col("line_no") > 1).select(*OBJECT, split_fields("line").alias("parts")).join(headers, OBJECT)
    place = {c: F.array_position("header", c).cast("int") for c in columns}
    values = {c: TYPED_FIELDS.get(c, lambda text: text)(field(F.col("parts"), place[c] - 1)) for c in columns}
    # Numbered names keep file columns apart from those used here.
    numbered = headed.select("parts", "header", *[values[c].alias(f"_{i}") for i, c in enumerate(columns)])
    accepted = F.size("parts") >= F.size("header")
    for i, c in enumerate(columns):
        if c in TYPED_FIELDS:
            accepted &= (place[c] == 0) | F.col(f"_{i}").isNotNull()
    record = F.struct(*[F.col(f"_{i}").alias(c) for i, c in enumerate(columns)])
    kept = numbered.select(F.explode(F.when(accepted, F.array(record))).alias("record"))
    return kept.select("record.*")
