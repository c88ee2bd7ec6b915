"""Allow-lists: issuer and card-type keys with a validity flag.

The lists are written by hand, so a key may repeat, flags are free text
(``True``, ``TRUE `` with a space, ``no``, empty). Keys stay exactly as written;
a key is allowed when any of its rows carries a flag that reads ``true``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import strip_outer

# The two lists, with the key column each table uses.
LIST_KEYS = {"issuer": "issuer_name", "card_type": "card_type"}


def flag_is_true(flag) -> F.Column:
    return F.coalesce(F.lower(strip_outer(flag)) == F.lit("true"), F.lit(False))


def lookup_table_load(issuer_flags: DataFrame, card_type_flags: DataFrame) -> DataFrame:
    """One row per list and distinct key: list_name, key_value, valid."""
    def one(df: DataFrame, list_name: str) -> DataFrame:
        key = LIST_KEYS[list_name]
        return df.select(
            F.lit(list_name).alias("list_name"),
            F.col(key).alias("key_value"),
            flag_is_true(F.col("valid")).alias("valid"),
        )

    return (
        one(issuer_flags, "issuer")
        .unionByName(one(card_type_flags, "card_type"))
        .groupBy("list_name", "key_value")
        .agg(F.bool_or("valid").alias("valid"))
    )


def allowed_keys(lookups: DataFrame, list_name: str, as_column: str) -> DataFrame:
    """Distinct keys of one list whose flag is true, ready to join on."""
    return (
        lookups.filter((F.col("list_name") == list_name) & F.col("valid"))
        .select(F.col("key_value").alias(as_column))
        .distinct()
    )


def allowed_key_tables(lookups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Allowed issuer keys (as IssuerName) and card-type keys (as CardType)."""
    return allowed_keys(lookups, "issuer", "IssuerName"), allowed_keys(lookups, "card_type", "CardType")
