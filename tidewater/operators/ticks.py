"""Tick analytics over event-time windows.

Windows are fixed, epoch-aligned and half-open, computed as plain column
arithmetic on microseconds so that they work the same on batch and streaming
input, for any window length. Every aggregate is a hash aggregate with a
map-side partial step: a ticker that holds a tenth of all ticks is combined
within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewater.functions.numbers import decimal_number
from tidewater.functions.times import seconds_between, tick_timestamp, window_end, window_start
from tidewater.operators.ordering import with_context_copies

DEFAULT_WINDOW_SECONDS = 60

# Order that decides which of two ticks is first or last in a group.
TICK_ORDER = ["ts", "landed_at", "bucket", "object_name", "line_no"]


def assign_event_time(ticks: DataFrame) -> DataFrame:
    """Ticks with their own time as event time, landing time as arrival."""
    return ticks.select(
        "bucket",
        "object_name",
        "line_no",
        "ticker",
        "price",
        F.col("ts").alias("event_time"),
        F.col("landed_at").alias("arrival"),
        seconds_between(F.col("landed_at"), F.col("ts")).alias("lateness_s"),
    )


def tumbling_window(ticks: DataFrame, length_seconds: int = DEFAULT_WINDOW_SECONDS, ts: str = "ts") -> DataFrame:
    """Add window_start and window_end of the tick's fixed window."""
    start = window_start(F.col(ts), length_seconds)
    return ticks.withColumn("window_start", start).withColumn(
        "window_end", window_end(F.col("window_start"), length_seconds)
    )


def windowed_mean_price(ticks: DataFrame, length_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Unweighted, unrounded mean price and tick count per ticker and window."""
    return (
        tumbling_window(ticks, length_seconds)
        .groupBy(F.col("ticker").alias("Ticker"), "window_start", "window_end")
        .agg(F.avg("price").alias("Avg_Price"), F.count(F.lit(1)).alias("ticks"))
    )


def project_ticker_price(means: DataFrame) -> DataFrame:
    """Two-column form of windowed means: Ticker and Avg_Price, window dropped."""
    return means.select("Ticker", "Avg_Price")


def running_price_total(ticks: DataFrame) -> DataFrame:
    """All-time price total per ticker, rounded half up to 4 places on output."""
    return ticks.groupBy(F.col("ticker").alias("Ticker")).agg(
        F.round(F.sum("price"), 4).alias("Total_Price"), F.count(F.lit(1)).alias("ticks")
    )


def ohlc_price_bars(ticks: DataFrame, length_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Open, high, low, close and volume per ticker and window.

    ``ticks`` carries ``volume_text`` (the unexamined fourth field); volume sums
    it where it is a decimal number. Open and close follow ``TICK_ORDER``.
    """
    order = F.struct(*[F.col(c) for c in TICK_ORDER])
    return (
        tumbling_window(ticks, length_seconds)
        .withColumn("_volume", decimal_number(F.col("volume_text")))
        .groupBy(F.col("ticker").alias("Ticker"), "window_start", "window_end")
        .agg(
            F.min_by("price", order).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", order).alias("close_price"),
            F.sum("_volume").alias("volume"),
            F.count(F.lit(1)).alias("ticks"),
        )
    )


def ticker_daily_volume(ticks_tolerant: DataFrame) -> DataFrame:
    """Per ticker and UTC day: ticks, volume and volume-weighted mean price.

    Ticks whose time text is not a valid tick time are skipped.
    """
    timed = ticks_tolerant.withColumn("_ts", tick_timestamp(F.col("timestamp"))).filter(
        F.col("_ts").isNotNull()
    )
    agg = timed.groupBy(F.col("ticker").alias("Ticker"), F.to_date("_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("_pv"),
    )
    return agg.select(
        "Ticker",
        "day",
        "ticks",
        "volume",
        F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume")).alias("vwap"),
    )


def price_volatility_windows(ticks: DataFrame, length_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per ticker and window with at least 2 ticks: mean, population standard
    deviation and (high - low) / low in percent."""
    agg = (
        tumbling_window(ticks, length_seconds)
        .groupBy(F.col("ticker").alias("Ticker"), "window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.avg("price").alias("mean_price"),
            F.stddev_pop("price").alias("stddev_price"),
            F.max("price").alias("_hi"),
            F.min("price").alias("_lo"),
        )
        .filter(F.col("ticks") >= 2)
    )
    return agg.select(
        "Ticker",
        "window_start",
        "window_end",
        "ticks",
        "mean_price",
        "stddev_price",
        F.when(F.col("_lo") != 0, (F.col("_hi") - F.col("_lo")) / F.col("_lo") * 100).alias("range_pct"),
    )


def ticker_last_price(ticks: DataFrame) -> DataFrame:
    """Latest event time per ticker and the price of its last tick."""
    order = F.struct(*[F.col(c) for c in TICK_ORDER])
    return ticks.groupBy(F.col("ticker").alias("Ticker")).agg(
        F.max("ts").alias("last_ts"),
        F.max_by("price", order).alias("price"),
        F.count(F.lit(1)).alias("ticks"),
    )


def late_tick_report(ticks: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per tick file: ticks, back-dated (beyond the threshold) and future-dated
    counts, and the greatest lag of landing behind event time."""
    lag = seconds_between(F.col("landed_at"), F.col("ts"))
    return ticks.groupBy("bucket", "object_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(lag > threshold_seconds).alias("late"),
        F.count_if(F.col("ts") > F.col("landed_at")).alias("future"),
        F.max(lag).alias("max_lag_s"),
    )


def approx_price_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of price per ticker and UTC day.

    ``percentile_approx`` keeps a bounded sketch per group, merged across tasks,
    so a hot ticker never gathers its prices in one place.
    """
    agg = ticks.groupBy(F.col("ticker").alias("Ticker"), F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.percentile_approx("price", [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.select("Ticker", "day", "ticks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def _price_summary(price: Column, window: WindowSpec) -> Column:
    """Count, sum, population variance and least of the prices in a window."""
    return F.struct(
        F.count(price).over(window).alias("n"), F.sum(price).over(window).alias("sum"),
        F.var_pop(price).over(window).alias("variance"), F.min(price).over(window).alias("low"),
    )


def _merged_summary(a: Column, b: Column) -> Column:
    """Count, mean and variance of two sets of prices together; equal prices have a variance of exactly 0."""
    n = a["n"] + b["n"]
    mean = (a["sum"] + b["sum"]) / n
    apart = a["sum"] / a["n"] - b["sum"] / b["n"]
    variance = (a["variance"] * a["n"] + b["variance"] * b["n"] + apart * apart * a["n"] * b["n"] / n) / n
    flat = (a["variance"] == 0) & (b["variance"] == 0) & (a["low"] == b["low"])

    def summary(mean: Column, variance: Column) -> Column:
        return F.struct(n.alias("n"), mean.alias("mean"), variance.alias("variance"))

    return (
        F.when(a["n"] == 0, summary(b["sum"] / b["n"], b["variance"]))
        .when(b["n"] == 0, summary(a["sum"] / a["n"], a["variance"]))
        .when(flat, summary(a["low"], F.lit(0.0)))
        .otherwise(summary(mean, variance))
    )


def tick_price_anomalies(ticks: DataFrame, history_seconds: int = 3600, threshold: float = 6.0,
                         min_history: int = 5) -> DataFrame:
    """Score each tick against its ticker's behaviour over the preceding span.

    The baseline of a tick at time t is the mean and population standard
    deviation of the ticker's prices in [t - span, t). A tick is flagged when
    at least ``min_history`` ticks form the baseline and its price lies more
    than ``threshold`` deviations from the mean (or moves at all off a flat
    baseline).

    Ticks are bucketed by time into spans and each tick is also copied, as
    context, into the next span, so a busy ticker is spread over many
    partitions. A baseline is then the end of one span and the start of the
    next. Both are running aggregates, so a tick costs the same however many
    ticks its baseline holds.
    """
    span_us = history_seconds * 1_000_000
    rows = ticks.select(
        "bucket", "object_name", "line_no", "ticker", "ts", "price", F.unix_micros("ts").alias("_t")
    )
    # Context stands one span later: what lies at or after a tick's time there is within its baseline.
    at = F.when(F.col("_own"), F.col("_t")).otherwise(F.col("_t") + span_us)
    spans = Window.partitionBy("ticker", "_b")
    start = spans.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    end = spans.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    places = {c: F.when(F.col("_own"), F.col(c)) for c in ("bucket", "object_name", "line_no", "ts")}
    scored = with_context_copies(rows, "_t", span_us).withColumns({"_at": at, **places}).select(
        "*",
        _price_summary(F.when(F.col("_own"), F.col("price")), start).alias("_start"),
        _price_summary(F.when(~F.col("_own"), F.col("price")), end).alias("_end"),
    ).filter("_own").select("*", _merged_summary(F.col("_start"), F.col("_end")).alias("_base")).select(
        "*",
        F.col("_base.mean").alias("baseline_mean"),
        F.sqrt("_base.variance").alias("baseline_std"),
        F.col("_base.n").alias("baseline_ticks"),
    )
    z = F.when(F.col("baseline_std") > 0, (F.col("price") - F.col("baseline_mean")) / F.col("baseline_std"))
    flagged = (F.col("baseline_ticks") >= min_history) & F.coalesce(
        F.abs(z) > threshold, F.col("price") != F.col("baseline_mean")
    )
    return scored.select(
        "bucket", "object_name", "line_no", F.col("ticker").alias("Ticker"), "ts", "price",
        "baseline_mean", "baseline_std", "baseline_ticks", z.alias("z_score"),
        F.coalesce(flagged, F.lit(False)).alias("is_anomaly"),
    )
