"""Declared schemas of the landing zone and of the tables the jobs write.

Inputs are never schema-inferred: streams in particular need these to start.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

NOTICE_SCHEMA = StructType([
    StructField("notice_id", LongType()),
    StructField("publish_time", TimestampType()),
    StructField("topic", StringType()),
    StructField("payload", BinaryType()),
    StructField("attributes", StructType([
        StructField("event_type", StringType()),
        StructField("bucket_id", StringType()),
        StructField("object_id", StringType()),
        StructField("payload_format", StringType()),
    ])),
])

LINE_SCHEMA = StructType([
    StructField("bucket", StringType()),
    StructField("object_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
    StructField("landed_at", TimestampType()),
])

# Transaction fields in file order, with their typed Spark types.
TRANSACTION_FIELDS = [
    ("transaction_id", StringType()),
    ("user_id", StringType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
    ("transaction_type", StringType()),
    ("transaction_time", TimestampType()),
    ("merchant", StringType()),
    ("location", StringType()),
    ("status", StringType()),
]
TRANSACTION_COLUMNS = [name for name, _ in TRANSACTION_FIELDS]

# Tick fields in file order.
TICK_COLUMNS = ["timestamp", "ticker", "price", "volume"]

# Card fields in file order; all are text as landed.
CARD_COLUMNS = [
    "transaction_id",
    "event_timestamp",
    "Card_Number",
    "CVV",
    "ExpiryDate",
    "Issued_Date",
    "Credit_Card_Name",
    "First_Name",
    "Last_Name",
    "IssuerName",
    "CardType",
]

# Validation checks in the order they run; the first failure names the stage.
CARD_STAGES = ["parse", "required", "issuer", "card_type", "card_format", "luhn", "type"]

TOLERANT_TICK_SCHEMA = StructType([
    StructField("timestamp", StringType()),
    StructField("ticker", StringType()),
    StructField("price", DoubleType()),
    StructField("volume", DoubleType()),
])

TIMED_TICK_SCHEMA = StructType([
    StructField("ts", TimestampType()),
    StructField("ticker", StringType()),
    StructField("price", DoubleType()),
])

LOOKUP_SCHEMA = StructType([
    StructField("list_name", StringType()),
    StructField("key_value", StringType()),
    StructField("valid", BooleanType()),
])

__all__ = [
    "CARD_COLUMNS",
    "CARD_STAGES",
    "LINE_SCHEMA",
    "LOOKUP_SCHEMA",
    "NOTICE_SCHEMA",
    "TICK_COLUMNS",
    "TIMED_TICK_SCHEMA",
    "TOLERANT_TICK_SCHEMA",
    "TRANSACTION_COLUMNS",
    "TRANSACTION_FIELDS",
]
