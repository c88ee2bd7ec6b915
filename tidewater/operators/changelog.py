"""Changelogs of a landing zone replayed one object per trigger.

A streaming job that reads one landed object per trigger emits, after each
trigger, the cumulative value of every group that object touched. These
operators compute the same changelog for the whole landing zone in one batch
pass: batch ids come from ``object_batches`` and cumulative values from window
functions over the batch order, so nothing depends on running thousands of
tiny micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ordering import running_along_batches
from tidewater.operators.ticks import DEFAULT_WINDOW_SECONDS, tumbling_window


def attach_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Add each row's batch_id from its object. The object table is a small
    fraction of the lines; adaptive execution broadcasts it when it fits."""
    return rows.join(batches.select("bucket", "object_name", "batch_id"), ["bucket", "object_name"])


def object_window_partials(ticks: DataFrame, length_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per object, ticker and window: price sum, tick count and latest tick
    time. Every later step works on these partials, combined map-side, so the
    ticks are parsed once and only partials meet the object table."""
    return (
        tumbling_window(ticks, length_seconds)
        .groupBy("bucket", "object_name", F.col("ticker").alias("Ticker"), "window_start", "window_end")
        .agg(F.sum("price").alias("_s"), F.count(F.lit(1)).alias("_n"), F.max("ts").alias("_max_ts"))
    )


def accumulating_updates(ticks: DataFrame, batches: DataFrame,
                         length_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per batch and each (ticker, window) it touches: the mean over all ticks
    of that group in batches up to and including this one."""
    per_batch = attach_batches(object_window_partials(ticks, length_seconds), batches)
    w = Window.partitionBy("Ticker", "window_start").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_batch.select(
        "batch_id", "Ticker", "window_start", "window_end",
        (F.sum("_s").over(w) / F.sum("_n").over(w)).alias("Avg_Price"),
    )


def running_total_changelog(ticks: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch and each ticker it touches: all-time price total so far,
    rounded half up to 4 places. Ticks are summed per object first; the
    running sum per ticker is blocked along batch ids, so a ticker present in
    every file is not one long window."""
    per_object = ticks.groupBy("bucket", "object_name", F.col("ticker").alias("Ticker")).agg(
        F.sum("price").alias("_s")
    )
    per_batch = attach_batches(per_object, batches)
    running = running_along_batches(per_batch, "_s", "sum", "_total", keys=("Ticker",))
    return running.select("batch_id", "Ticker", F.round("_total", 4).alias("Total_Price"))


def _prior_max_per_object(partials: DataFrame, batches: DataFrame) -> DataFrame:
    """Per object: batch_id and the greatest tick time of all earlier batches
    (objects without ticks keep their place in the order)."""
    per_object = partials.groupBy("bucket", "object_name").agg(F.max("_max_ts").alias("_obj_max"))
    per_batch = batches.join(per_object, ["bucket", "object_name"], "left").select(
        "bucket", "object_name", "batch_id", F.unix_micros("_obj_max").alias("_max_us")
    )
    running = running_along_batches(per_batch, "_max_us", "max", "_prior_us", inclusive=False)
    return running.select("bucket", "object_name", "batch_id", "_prior_us")


def late_data_updates(ticks: DataFrame, batches: DataFrame,
                      length_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Windowed means that keep absorbing back-dated ticks, with the count of
    ticks that arrived after their window had already been passed.

    All ticks of one (object, ticker, window) partial share their batch and
    window end, so lateness is decided per partial.
    """
    partials = object_window_partials(ticks, length_seconds)
    rows = partials.join(_prior_max_per_object(partials, batches), ["bucket", "object_name"])
    late = F.coalesce(F.unix_micros("window_end") <= F.col("_prior_us"), F.lit(False))
    return rows.groupBy("Ticker", "window_start", "window_end").agg(
        (F.sum("_s") / F.sum("_n")).alias("Avg_Price"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).cast("bigint").alias("late_ticks"),
        F.max("batch_id").alias("last_batch"),
    )


def windowed_mean_with_watermark(ticks: DataFrame, batches: DataFrame, delay_seconds: int = 600,
                                 length_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Windowed means under an event-time watermark of ``delay_seconds``.

    The watermark during a batch is the greatest tick time of earlier batches
    minus the delay; a tick whose window ended at or before it is dropped.
    """
    partials = object_window_partials(ticks, length_seconds)
    rows = partials.join(_prior_max_per_object(partials, batches), ["bucket", "object_name"])
    watermark = F.col("_prior_us") - F.lit(delay_seconds * 1_000_000)
    kept = F.coalesce(F.unix_micros("window_end") > watermark, F.lit(True))
    rows = rows.withColumn("_kept", kept)
    return rows.groupBy("Ticker", "window_start", "window_end").agg(
        (F.sum(F.when(F.col("_kept"), F.col("_s"))) / F.sum(F.when(F.col("_kept"), F.col("_n")))).alias("Avg_Price"),
        F.coalesce(F.sum(F.when(F.col("_kept"), F.col("_n"))), F.lit(0)).cast("bigint").alias("kept"),
        F.coalesce(F.sum(F.when(~F.col("_kept"), F.col("_n"))), F.lit(0)).cast("bigint").alias("dropped"),
    )
