"""Spark session settings and the shared working folder.

All parsing assumes the session time zone is UTC. Jobs that write tables or
checkpoints of their own put them under the shared folder named by the
cluster's ``spark.checkpoint.dir`` setting, never under a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def ensure_state_store(spark: SparkSession) -> None:
    """Keep the state of streams in RocksDB. State with timers needs it, and Spark's default store fails."""
    spark.conf.set(STATE_STORE, SESSION_SETTINGS[STATE_STORE])


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Landed times carry no zone or are converted to UTC, and dates are UTC
    dates; Spark reads zone-less text and truncates timestamps to dates in the
    session time zone, so every job runs with it set to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library relies on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tidewater", settings: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings and further ones applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in (SESSION_SETTINGS | (settings or {})).items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    return configure(builder.getOrCreate())


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "their checkpoints and staging tables"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/tidewater/{job}-{uuid.uuid4().hex[:12]}"
