"""Loading the landing zone's tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``. Reads are lazy, so column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import ensure_utc

# Which line table holds the files of each notification topic.
TOPIC_TABLES = {
    "transactions": "txn_lines",
    "ticks": "tick_lines",
    "cards": "card_lines",
}


# Tables holding raw lines; parsing them is the CPU-heavy part of every job.
LINE_TABLES = ("txn_lines", "tick_lines", "card_lines", "card_archive_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the landing zone."""
    ensure_utc(spark)
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df) if name in LINE_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a line scan over the number of tasks in ``spark.tidewater.scanPartitions``.

    Unset, the default, scans are left as they are. Setting it helps where a
    table is one or two large row groups and parsing would keep few cores busy;
    it costs a shuffle of the lines.
    """
    tasks = df.sparkSession.conf.get("spark.tidewater.scanPartitions", None)
    return df.repartition(int(tasks)) if tasks else df


@dataclass(frozen=True)
class LandingZone:
    """The landing zone's tables in one folder."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        ensure_utc(self.spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @property
    def notices(self) -> DataFrame:
        return self.table("bucket_notices")

    @property
    def txn_lines(self) -> DataFrame:
        return self.table("txn_lines")

    @property
    def tick_lines(self) -> DataFrame:
        return self.table("tick_lines")

    @property
    def card_lines(self) -> DataFrame:
        return self.table("card_lines")

    @property
    def card_archive_lines(self) -> DataFrame:
        return self.table("card_archive_lines")

    @property
    def issuer_flags(self) -> DataFrame:
        return self.table("issuer_flags")

    @property
    def card_type_flags(self) -> DataFrame:
        return self.table("card_type_flags")

    @property
    def pan_viewers(self) -> DataFrame:
        return self.table("pan_viewers")

    def lines_of_topic(self, topic: str) -> DataFrame:
        return self.table(TOPIC_TABLES[topic])
