"""Line parsers: raw landed lines to typed records.

Every parser works on a DataFrame with at least a ``line`` column and keeps the
other columns (bucket, object_name, line_no, landed_at, notice ids, arrival
times) as they are, so the same code runs on whole line tables, on delivered
lines of notified files, and on streams. Rejected lines are dropped; the
``classify_*`` forms keep every line with an ``accepted`` flag so that rejects
can be quarantined instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import decimal_number
from tidewater.functions.text import field, is_header, split_fields, strip_outer
from tidewater.functions.times import iso_timestamp, tick_timestamp
from tidewater.schemas import CARD_COLUMNS, TRANSACTION_COLUMNS

# First column name of each kind of file; a line starting with it is a header.
HEADER_FIRST_FIELD = {"transactions": "transaction_id", "ticks": "timestamp", "cards": "transaction_id"}

_PARTS = "_parts"


def _passthrough(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("line", _PARTS, "accepted")]


def rows_where(df: DataFrame, record: list[str], keep: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``df`` whose ``record`` columns satisfy ``keep``.

    Parsed columns are expensive expressions. A plain filter on them would be
    pushed by the optimizer below an earlier repartition and evaluated twice,
    once to filter and once to project. Packing the record into a one-element
    array, filtering that array with a higher-order function and expanding it
    with ``inline`` parses each line exactly once, after any repartition.
    Output: the other columns of ``df``, then the record columns.
    """
    others = [c for c in df.columns if c not in record]
    return df.select(*others, F.inline(F.filter(F.array(F.struct(*record)), keep)))


def drop_header_rows(lines: DataFrame, kind: str) -> DataFrame:
    """Remove header lines of one kind of file, wherever they occur."""
    return lines.filter(~is_header(F.col("line"), HEADER_FIRST_FIELD[kind]))


def classify_transactions(lines: DataFrame) -> DataFrame:
    """Every line with typed transaction fields and ``accepted``.

    A line is accepted with at least 9 comma fields (extras ignored, no
    trimming), a decimal amount and an ISO-8601 time.
    """
    parts = split_fields(F.col("line"))
    typed = {
        "transaction_id": field(F.col(_PARTS), 0),
        "user_id": field(F.col(_PARTS), 1),
        "amount": decimal_number(field(F.col(_PARTS), 2)),
        "currency": field(F.col(_PARTS), 3),
        "transaction_type": field(F.col(_PARTS), 4),
        "transaction_time": iso_timestamp(field(F.col(_PARTS), 5)),
        "merchant": field(F.col(_PARTS), 6),
        "location": field(F.col(_PARTS), 7),
        "status": field(F.col(_PARTS), 8),
    }
    out = lines.withColumn(_PARTS, parts)
    out = out.select(*out.columns, *[expr.alias(name) for name, expr in typed.items()])
    accepted = (
        (F.size(F.col(_PARTS)) >= 9)
        & F.col("amount").isNotNull()
        & F.col("transaction_time").isNotNull()
    )
    return out.withColumn("accepted", accepted).drop(_PARTS)


def ingest_transactions(lines: DataFrame) -> DataFrame:
    """Typed transactions from the lines that parse; other lines are dropped."""
    out = rows_where(classify_transactions(lines), [*TRANSACTION_COLUMNS, "accepted"], lambda r: r["accepted"])
    keep = [c for c in _passthrough(lines) if c not in TRANSACTION_COLUMNS]
    return out.select(*keep, *TRANSACTION_COLUMNS)


def classify_ticks_tolerant(lines: DataFrame) -> DataFrame:
    """Every line with lenient tick fields and ``accepted``.

    Exactly 4 comma fields, each stripped of outer white space; price and volume
    must be decimal numbers. The time stays text and is not checked.
    """
    parts = split_fields(F.col("line"))
    out = lines.withColumn(_PARTS, parts)
    out = out.select(
        *out.columns,
        strip_outer(field(F.col(_PARTS), 0)).alias("timestamp"),
        strip_outer(field(F.col(_PARTS), 1)).alias("ticker"),
        decimal_number(field(F.col(_PARTS), 2)).alias("price"),
        decimal_number(field(F.col(_PARTS), 3)).alias("volume"),
    )
    accepted = (F.size(F.col(_PARTS)) == 4) & F.col("price").isNotNull() & F.col("volume").isNotNull()
    return out.withColumn("accepted", accepted).drop(_PARTS)


def ingest_ticks_tolerant(lines: DataFrame) -> DataFrame:
    """Leniently parsed ticks: timestamp text, ticker, price, volume."""
    fields = ["timestamp", "ticker", "price", "volume"]
    out = rows_where(classify_ticks_tolerant(lines), [*fields, "accepted"], lambda r: r["accepted"])
    keep = [c for c in _passthrough(lines) if c not in fields]
    return out.select(*keep, *fields)


def classify_ticks_timed(lines: DataFrame) -> DataFrame:
    """Every line with strictly parsed (ts, ticker, price) and ``accepted``.

    Exactly 4 comma fields, not trimmed; field 1 a valid 'y-M-d H:m:s' time read
    as UTC, field 3 a decimal number. Field 4 must exist but is not examined.
    """
    parts = split_fields(F.col("line"))
    out = lines.withColumn(_PARTS, parts)
    out = out.select(
        *out.columns,
        tick_timestamp(field(F.col(_PARTS), 0)).alias("ts"),
        field(F.col(_PARTS), 1).alias("ticker"),
        decimal_number(field(F.col(_PARTS), 2)).alias("price"),
        field(F.col(_PARTS), 3).alias("volume_text"),
    )
    accepted = (F.size(F.col(_PARTS)) == 4) & F.col("ts").isNotNull() & F.col("price").isNotNull()
    return out.withColumn("accepted", accepted).drop(_PARTS)


def ingest_ticks_timed(lines: DataFrame, strict: bool = False, keep_volume_text: bool = False) -> DataFrame:
    """Strictly parsed ticks: ts, ticker, price.

    With ``strict`` a malformed non-header line fails the job instead of being
    dropped. ``keep_volume_text`` also returns the unexamined fourth field.
    """
    out = classify_ticks_timed(lines)
    fields = ["ts", "ticker", "price", "volume_text"]
    if strict:
        bad = ~F.col("accepted") & ~is_header(F.col("line"), HEADER_FIRST_FIELD["ticks"])
        out = out.withColumn(
            "accepted", F.when(bad, F.raise_error(F.lit("malformed tick line"))).otherwise(F.col("accepted"))
        )
    out = rows_where(out, [*fields, "accepted"], lambda r: r["accepted"])
    keep = [c for c in _passthrough(lines) if c not in fields]
    extra = ["volume_text"] if keep_volume_text else []
    return out.select(*keep, "ts", "ticker", "price", *extra)


def split_card_fields(lines: DataFrame) -> DataFrame:
    """Every line with its field count and the 11 card fields by position.

    Missing fields are null; fields past the eleventh are dropped.
    """
    parts = split_fields(F.col("line"))
    out = lines.withColumn(_PARTS, parts)
    return out.select(
        *[c for c in out.columns if c != _PARTS],
        F.size(F.col(_PARTS)).alias("field_count"),
        *[field(F.col(_PARTS), i).alias(name) for i, name in enumerate(CARD_COLUMNS)],
    )


def ingest_card_rows(lines: DataFrame) -> DataFrame:
    """Card rows of exactly 11 text fields; headers and other counts dropped."""
    out = split_card_fields(drop_header_rows(lines, "cards"))
    keep = [c for c in _passthrough(lines) if c not in CARD_COLUMNS]
    return out.filter(F.col("field_count") == 11).select(*keep, *CARD_COLUMNS)


def rejected_lines(lines: DataFrame, rule: str) -> DataFrame:
    """Non-header lines a parser rejects, for a quarantine table.

    ``rule`` is 'transactions', 'ticks_tolerant' or 'ticks_timed'.
    """
    classify = {
        "transactions": (classify_transactions, "transactions"),
        "ticks_tolerant": (classify_ticks_tolerant, "ticks"),
        "ticks_timed": (classify_ticks_timed, "ticks"),
    }
    fn, kind = classify[rule]
    keep = _passthrough(lines)
    classified = fn(drop_header_rows(lines, kind)).select(*keep, "line", "accepted")
    return rows_where(classified, ["line", "accepted"], lambda r: ~r["accepted"]).select(
        F.lit(rule).alias("rule"), *keep, "line"
    )
