"""Transaction jobs over a landing-zone folder: each takes (spark, folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tidewater.operators import transactions as tx
from tidewater.operators.headed import transactions_by_header
from tidewater.operators.ingest import ingest_transactions as parse_transactions
from tidewater.schemas import TRANSACTION_COLUMNS, TRANSACTION_FIELDS
from tidewater.session import run_folder
from tidewater.sinks.growing import GrowingTable
from tidewater.sinks.layout import DayPartitionedTable
from tidewater.sources.tables import LandingZone

KEYS = ["bucket", "object_name", "line_no"]


def _transactions(spark: SparkSession, folder: str) -> DataFrame:
    return parse_transactions(LandingZone(spark, folder).txn_lines)


def ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions of every transaction line that parses."""
    return _transactions(spark, folder).select(*KEYS, *TRANSACTION_COLUMNS)


def partitioned_clustered_write(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write parsed transactions by UTC day, sorted by user and merchant within
    a day, and read the table back."""
    table = DayPartitionedTable(spark, output or f"{run_folder(spark, 'transactions')}/transactions")
    table.replace_days(tx.with_txn_day(_transactions(spark, folder)))
    return table.read()


def transactions_in_day_range(spark: SparkSession, folder: str, first_day: dt.date | str = "2024-05-06",
                              last_day: dt.date | str = "2024-05-12", user_id: str | None = None,
                              table_path: str | None = None) -> DataFrame:
    """Rows of the day-partitioned transactions table within [first_day,
    last_day], optionally for one user. Only the requested day partitions are
    listed and read. Without ``table_path`` the table is first written from the
    folder's transaction lines."""
    if table_path is None:
        table_path = f"{run_folder(spark, 'transactions')}/transactions"
        DayPartitionedTable(spark, table_path).replace_days(tx.with_txn_day(_transactions(spark, folder)))
    return DayPartitionedTable(spark, table_path).read_days(first_day, last_day, user_id)


def transaction_backfill(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Reload every landed transaction file into the day-partitioned table,
    replacing only the days present in the input. Returns the rows written."""
    table = DayPartitionedTable(spark, output or f"{run_folder(spark, 'transaction_backfill')}/transactions")
    rows = tx.with_txn_day(_transactions(spark, folder))
    days = table.replace_days(rows)
    return table.read_day_list(days)


def load_headed_files(lines: DataFrame, output: str, batch_id: int | None = None) -> DataFrame:
    """Add files that name their columns to a transactions table, which gains the
    columns that are new to it. Returns the whole table.

    ``lines`` holds whole files. A ``batch_id`` that the table has already adds nothing.
    """
    table = GrowingTable(lines.sparkSession, output, StructType([StructField(*f) for f in TRANSACTION_FIELDS]))
    table.append(transactions_by_header(lines), batch_id)
    return table.read()


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return tx.latest_versions(_transactions(spark, folder))


def transaction_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts, amounts and active users per currency and status."""
    return tx.transaction_daily_totals(_transactions(spark, folder))


def transaction_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids occurring more than once, exact repeats told apart."""
    return tx.transaction_duplicate_ids(_transactions(spark, folder))


def user_merchant_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Successful spend per user, merchant and currency on current records."""
    return tx.user_merchant_spend(_latest(spark, folder))


def user_location_jumps(spark: SparkSession, folder: str, gap_seconds: int = 3600) -> DataFrame:
    """Consecutive successful transactions of a user in different places."""
    return tx.user_location_jumps(_latest(spark, folder), gap_seconds)


def approx_distinct_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active users per day."""
    return tx.approx_distinct_users_daily(_transactions(spark, folder))


def transaction_amount_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions scored against a robust per-user amount model."""
    return tx.transaction_amount_anomalies(_transactions(spark, folder))


def transaction_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes between consecutive versions of transactions."""
    return tx.transaction_status_transitions(_transactions(spark, folder))
