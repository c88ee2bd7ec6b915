"""Tick jobs over a landing-zone folder: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import changelog as chg
from tidewater.operators import dedup as dd
from tidewater.operators import ticks as tk
from tidewater.operators.ingest import ingest_ticks_timed as parse_timed
from tidewater.operators.ingest import ingest_ticks_tolerant as parse_tolerant
from tidewater.operators.ordering import object_batches
from tidewater.session import run_folder
from tidewater.sinks.tables import BatchTable, append_new_batches
from tidewater.schemas import TOLERANT_TICK_SCHEMA
from tidewater.sources.tables import LandingZone

KEYS = ["bucket", "object_name", "line_no"]


def _tolerant(spark: SparkSession, folder: str) -> DataFrame:
    return parse_tolerant(LandingZone(spark, folder).tick_lines)


def _timed(spark: SparkSession, folder: str, keep_volume_text: bool = False) -> DataFrame:
    return parse_timed(LandingZone(spark, folder).tick_lines, keep_volume_text=keep_volume_text)


def ingest_ticks_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Leniently parsed ticks of every tick line."""
    return _tolerant(spark, folder).select(*KEYS, "timestamp", "ticker", "price", "volume")


def ingest_ticks_timed(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Strictly parsed ticks (event time, ticker, price) of every tick line."""
    return parse_timed(LandingZone(spark, folder).tick_lines, strict=strict).select(*KEYS, "ts", "ticker", "price")


def assign_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks with event time, arrival and lateness."""
    return tk.assign_event_time(_timed(spark, folder))


def tumbling_window(spark: SparkSession, folder: str, length_seconds: int = 60) -> DataFrame:
    """Ticks with their fixed window."""
    return tk.tumbling_window(_timed(spark, folder), length_seconds).select(
        *KEYS, "ticker", "ts", "window_start", "window_end"
    )


def windowed_mean_price(spark: SparkSession, folder: str, length_seconds: int = 60) -> DataFrame:
    """Mean price per ticker and window over all landed ticks."""
    return tk.windowed_mean_price(_timed(spark, folder), length_seconds)


def project_ticker_price(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker and mean price per window, window dropped."""
    return tk.project_ticker_price(windowed_mean_price(spark, folder))


def running_price_total(spark: SparkSession, folder: str) -> DataFrame:
    """All-time price total per ticker, repeats included."""
    return tk.running_price_total(_tolerant(spark, folder))


def ohlc_price_bars(spark: SparkSession, folder: str, length_seconds: int = 60) -> DataFrame:
    """Open/high/low/close bars with volume per ticker and window."""
    return tk.ohlc_price_bars(_timed(spark, folder, keep_volume_text=True), length_seconds)


def ticker_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily tick count, volume and VWAP per ticker."""
    return tk.ticker_daily_volume(_tolerant(spark, folder))


def price_volatility_windows(spark: SparkSession, folder: str, length_seconds: int = 60) -> DataFrame:
    """Price dispersion per ticker and window with at least two ticks."""
    return tk.price_volatility_windows(_timed(spark, folder), length_seconds)


def ticker_last_price(spark: SparkSession, folder: str) -> DataFrame:
    """Latest event time and last price per ticker."""
    return tk.ticker_last_price(_timed(spark, folder))


def late_tick_report(spark: SparkSession, folder: str, threshold_seconds: int = 3600) -> DataFrame:
    """Back-dated and future-dated ticks per tick file."""
    return tk.late_tick_report(_timed(spark, folder), threshold_seconds)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile per ticker and day."""
    return tk.approx_price_quantiles(_timed(spark, folder))


def tick_price_anomalies(spark: SparkSession, folder: str, history_seconds: int = 3600) -> DataFrame:
    """Every tick scored against its ticker's preceding hour of prices."""
    return tk.tick_price_anomalies(_timed(spark, folder), history_seconds)


def fingerprint_records(spark: SparkSession, folder: str) -> DataFrame:
    """Leniently parsed ticks with their content fingerprint."""
    return dd.fingerprint_records(ingest_ticks_tolerant(spark, folder))


def _arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return _tolerant(spark, folder).withColumn("arrival", F.col("landed_at"))


def dedup_with_ttl(spark: SparkSession, folder: str, lifetime_seconds: int = 60) -> DataFrame:
    """Admitted ticks under expiring deduplication, arrival = landing time."""
    return dd.dedup_with_ttl(_arrivals(spark, folder), lifetime_seconds)


def distinct_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct tick record."""
    return dd.distinct_ticks(_tolerant(spark, folder))


def dedup_windowed_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per ticker and minute over deduplicated ticks."""
    return dd.dedup_windowed_mean(dedup_with_ttl(spark, folder))


def fingerprint_repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated fingerprints with copies, files, arrival span and admissions."""
    return dd.fingerprint_repeat_report(_tolerant(spark, folder), run_folder(spark, "fingerprint_repeat_report"))


def approx_distinct_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tick records per ticker."""
    return dd.approx_distinct_fingerprints(_tolerant(spark, folder))


def _batches(spark: SparkSession, folder: str) -> DataFrame:
    return object_batches(LandingZone(spark, folder).tick_lines)


def accumulating_updates(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Changelog table of cumulative window means, one landed object per batch.

    A run appends the batches that the table at ``output`` does not hold yet.
    """
    batches = _batches(spark, folder)
    changes = chg.accumulating_updates(_timed(spark, folder), batches)
    return append_new_batches(changes, batches, output or f"{run_folder(spark, 'accumulating_updates')}/changelog")


def late_data_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Window means with the count of late ticks each window absorbed."""
    return chg.late_data_updates(_timed(spark, folder), _batches(spark, folder))


def windowed_mean_with_watermark(spark: SparkSession, folder: str, delay_seconds: int = 600) -> DataFrame:
    """Window means under an opt-in watermark that drops old ticks."""
    return chg.windowed_mean_with_watermark(_timed(spark, folder), _batches(spark, folder), delay_seconds)


def running_total_changelog(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Changelog table of all-time totals per ticker, one landed object per batch.

    A run appends the batches that the table at ``output`` does not hold yet.
    """
    batches = _batches(spark, folder)
    changes = chg.running_total_changelog(_tolerant(spark, folder), batches)
    return append_new_batches(changes, batches, output or f"{run_folder(spark, 'running_total_changelog')}/changelog")


def append_table_sink(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Append typed ticks to a table, one landed object per batch id, then
    write every batch a second time, as a replay after a failure would.

    All batches go out in one job and into common files; the table knows each
    of them by its id and takes it once.
    """
    batches = _batches(spark, folder)
    ticks = chg.attach_batches(_tolerant(spark, folder), batches)
    table = BatchTable(spark, output or f"{run_folder(spark, 'append_table_sink')}/ticks", TOLERANT_TICK_SCHEMA)
    table.write_batches(ticks)
    table.write_batches(ticks)
    return table.read().select("batch_id", "timestamp", "ticker", "price", "volume")
