"""Streaming jobs. Each entry point takes input, output and checkpoint
locations and settings, starts its queries and returns them.

Triggers default to the original processing-time settings (1 s for window
means, 5 s for totals); pass ``trigger={"availableNow": True}`` to process
what has landed and stop. Every sink commits one micro-batch at most once
(``BatchTable`` / ``SnapshotTable``), and every query keeps its progress and
state in its checkpoint, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidewater.operators.cards import (
    accepted_records,
    dead_letter_records,
    route_valid_invalid,
)
from tidewater.operators.dedup import record_key_columns
from tidewater.operators.ingest import ingest_ticks_timed, ingest_ticks_tolerant, ingest_transactions
from tidewater.operators.transactions import user_daily_spend, with_txn_day
from tidewater.schemas import CARD_COLUMNS, LINE_SCHEMA, TRANSACTION_COLUMNS
from tidewater.sinks.keyed import LatestStatusTable
from tidewater.sinks.layout import TRANSACTION_TABLE_SCHEMA
from tidewater.sinks.tables import BatchTable
from tidewater.sources.lookups import lookup_table_load
from tidewater.sources.notices import DEFAULT_SCHEME
from tidewater.streaming.dedup_state import ADMITTED_SCHEMA, dedup_stream
from tidewater.streaming.intake import ObjectFiles, consume, start_intake, usable_notice_stream
from tidewater.streaming.sources import stream_table


@dataclass
class StreamSettings:
    """Settings shared by the streaming jobs; without a ``trigger`` each job uses its own."""

    trigger: dict | None = None
    scheme: str = DEFAULT_SCHEME
    max_files_per_trigger: int | None = None


def with_trigger(settings: StreamSettings | None, seconds: int = 1) -> StreamSettings:
    settings = settings or StreamSettings()
    return settings if settings.trigger else replace(settings, trigger={"processingTime": f"{seconds} seconds"})


def _write_or_consume(table: BatchTable, df: DataFrame, batch_id: int) -> None:
    if table.is_committed(batch_id):
        consume(df)
    else:
        table.write_batch(df, batch_id)


def _staged(spark: SparkSession, table: BatchTable, settings: StreamSettings) -> DataFrame:
    """Stream of a staging table's rows, at most the set number of files at a time."""
    return stream_table(spark, table.path, table.full_schema(), settings.max_files_per_trigger)


# -- transactions -----------------------------------------------------------

def transaction_etl(spark: SparkSession, notices_path: str, lines_path: str, output: str, checkpoint: str,
                    settings: StreamSettings | None = None) -> list[StreamingQuery]:
    """Notices on the 'transactions' topic -> typed transactions table,
    partitioned by txn_day and sorted by user and merchant within a day."""
    settings = with_trigger(settings)
    table = BatchTable(spark, output, TRANSACTION_TABLE_SCHEMA, partition_cols=("txn_day",),
                       sort_cols=("user_id", "merchant"))

    def handle(lines: DataFrame, batch_id: int) -> None:
        rows = with_txn_day(ingest_transactions(lines)).select(*TRANSACTION_COLUMNS, "txn_day")
        _write_or_consume(table, rows, batch_id)

    notices = usable_notice_stream(spark, notices_path, "transactions", settings.scheme,
                                   settings.max_files_per_trigger)
    return [start_intake(notices, lines_path, handle, f"{checkpoint}/intake", settings.trigger)]


def transaction_table(spark: SparkSession, output: str) -> DataFrame:
    return BatchTable(spark, output, TRANSACTION_TABLE_SCHEMA, partition_cols=("txn_day",)).read()


def transaction_latest_status(spark: SparkSession, lines_path: str, output: str, checkpoint: str,
                              settings: StreamSettings | None = None, buckets: int = 64) -> list[StreamingQuery]:
    """Landed transaction files -> a table with the current row of each transaction.

    Each micro-batch is merged into the table, see ``LatestStatusTable``.
    """
    settings = with_trigger(settings)
    table = LatestStatusTable(spark, output, buckets)

    def handle(lines: DataFrame, batch_id: int) -> None:
        table.upsert(ingest_transactions(lines), batch_id)

    q = (
        stream_table(spark, lines_path, LINE_SCHEMA, settings.max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint}/latest")
        .trigger(**settings.trigger)
        .start()
    )
    return [q]


def user_daily_spend_stream(spark: SparkSession, lines_path: str, output: str, checkpoint: str,
                            settings: StreamSettings | None = None) -> list[StreamingQuery]:
    """Landed transaction files -> running spend per user, day and currency,
    written as an update-mode changelog per micro-batch."""
    settings = with_trigger(settings)
    table = BatchTable(spark, output, USER_SPEND_TABLE_SCHEMA)
    lines = stream_table(spark, lines_path, LINE_SCHEMA, settings.max_files_per_trigger)
    totals = user_daily_spend(ingest_transactions(lines))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_or_consume(table, batch, batch_id)

    q = (
        totals.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint}/spend")
        .trigger(**settings.trigger)
        .start()
    )
    return [q]


# -- ticks -----------------------------------------------------------------

STAGED_TIMED_SCHEMA = StructType([
    StructField("ts", TimestampType()),
    StructField("ticker", StringType()),
    StructField("price", DoubleType()),
])

MEAN_CHANGELOG_SCHEMA = StructType([
    StructField("Ticker", StringType()),
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("Avg_Price", DoubleType()),
])


def ticker_minute_mean(spark: SparkSession, notices_path: str, lines_path: str, output: str, checkpoint: str,
                       settings: StreamSettings | None = None, window: str = "60 seconds",
                       watermark: str | None = None) -> list[StreamingQuery]:
    """Notices on the 'ticks' topic -> changelog of mean price per ticker and
    event-time window. Late ticks keep updating their windows unless an
    opt-in ``watermark`` delay is given, which then bounds the window state.

    Two queries share a staging table of parsed ticks: the intake query
    (notices joined with lines) and the windowed aggregation.
    """
    settings = with_trigger(settings)
    staged = BatchTable(spark, f"{output}/_staged_ticks", STAGED_TIMED_SCHEMA)
    changelog = BatchTable(spark, f"{output}/changelog", MEAN_CHANGELOG_SCHEMA)

    def stage(lines: DataFrame, batch_id: int) -> None:
        _write_or_consume(staged, ingest_ticks_timed(lines).select("ts", "ticker", "price"), batch_id)

    notices = usable_notice_stream(spark, notices_path, "ticks", settings.scheme,
                                   settings.max_files_per_trigger)
    intake = start_intake(notices, lines_path, stage, f"{checkpoint}/intake", settings.trigger)
    if "availableNow" in settings.trigger:
        intake.awaitTermination()

    ticks = _staged(spark, staged, settings)
    if watermark:
        ticks = ticks.withWatermark("ts", watermark)
    means = ticks.groupBy(F.window("ts", window).alias("w"), F.col("ticker").alias("Ticker")).agg(
        F.avg("price").alias("Avg_Price")
    ).select("Ticker", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "Avg_Price")

    def emit(batch: DataFrame, batch_id: int) -> None:
        _write_or_consume(changelog, batch, batch_id)

    agg = (
        means.writeStream.outputMode("update")
        .foreachBatch(emit)
        .option("checkpointLocation", f"{checkpoint}/means")
        .trigger(**settings.trigger)
        .start()
    )
    return [intake, agg]


STAGED_TOLERANT_SCHEMA = StructType([
    StructField("timestamp", StringType()),
    StructField("ticker", StringType()),
    StructField("price", DoubleType()),
    StructField("volume", DoubleType()),
    StructField("arrival", TimestampType()),
])

TOTAL_CHANGELOG_SCHEMA = StructType([
    StructField("Ticker", StringType()),
    StructField("Total_Price", DoubleType()),
])


def ticker_dedup_total(spark: SparkSession, notices_path: str, lines_path: str, output: str, checkpoint: str,
                       settings: StreamSettings | None = None, lifetime_seconds: int = 60,
                       disorder: str = "0 seconds") -> list[StreamingQuery]:
    """Notices on the 'ticks' topic -> expiring deduplication -> changelog of
    the all-time price total per ticker.

    Three queries joined by staging tables: intake (arrival = the notice's
    publish time), the stateful deduplication writing admitted ticks, and the
    running total. Spark does not allow an aggregation after the stateful
    deduplication in one query, hence the staging table between them.

    An admission is forgotten once a tick arrives ``lifetime_seconds`` after it;
    where notices come out of order, ``disorder`` keeps it for so much longer.
    """
    settings = with_trigger(settings, 5)
    staged = BatchTable(spark, f"{output}/_staged_ticks", STAGED_TOLERANT_SCHEMA)
    admitted = BatchTable(spark, f"{output}/admitted", ADMITTED_SCHEMA)
    changelog = BatchTable(spark, f"{output}/changelog", TOTAL_CHANGELOG_SCHEMA)
    wait = "availableNow" in settings.trigger

    def stage(lines: DataFrame, batch_id: int) -> None:
        # Of copies with equal arrival one at most is admitted, so one is enough.
        ticks = ingest_ticks_tolerant(lines).select(*record_key_columns(), "arrival").distinct()
        _write_or_consume(staged, ticks, batch_id)

    notices = usable_notice_stream(spark, notices_path, "ticks", settings.scheme,
                                   settings.max_files_per_trigger)
    intake = start_intake(notices, lines_path, stage, f"{checkpoint}/intake", settings.trigger)
    if wait:
        intake.awaitTermination()

    staged_stream = _staged(spark, staged, settings)
    kept = dedup_stream(staged_stream, lifetime_seconds, disorder=disorder)

    def admit(batch: DataFrame, batch_id: int) -> None:
        _write_or_consume(admitted, batch, batch_id)

    dedup = (
        kept.writeStream.outputMode("append")
        .foreachBatch(admit)
        .option("checkpointLocation", f"{checkpoint}/dedup")
        .trigger(**settings.trigger)
        .start()
    )
    if wait:
        dedup.awaitTermination()

    admitted_stream = _staged(spark, admitted, settings)
    totals = admitted_stream.groupBy(F.col("ticker").alias("Ticker")).agg(
        F.round(F.sum("price"), 4).alias("Total_Price")
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        _write_or_consume(changelog, batch, batch_id)

    total = (
        totals.writeStream.outputMode("update")
        .foreachBatch(emit)
        .option("checkpointLocation", f"{checkpoint}/totals")
        .trigger(**settings.trigger)
        .start()
    )
    return [intake, dedup, total]


GLOBAL_PARTIAL_SCHEMA = StructType([
    StructField("Ticker", StringType()),
    StructField("bucket", StringType()),
    StructField("object_name", StringType()),
    StructField("ticks", LongType()),
    StructField("first_ts", TimestampType()),
    StructField("last_ts", TimestampType()),
])


def global_window_state(spark: SparkSession, lines_path: str, output: str, checkpoint: str,
                        settings: StreamSettings | None = None) -> list[StreamingQuery]:
    """Landed tick files -> per-ticker state over the whole stream.

    Each micro-batch appends its partial counts per ticker and object;
    ``global_state`` adds them up. So an object counts once, however its lines
    are split over files and micro-batches.
    """
    settings = with_trigger(settings)
    table = BatchTable(spark, output, GLOBAL_PARTIAL_SCHEMA)
    lines = stream_table(spark, lines_path, LINE_SCHEMA, settings.max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = ingest_ticks_timed(batch).groupBy(F.col("ticker").alias("Ticker"), "bucket", "object_name").agg(
            F.count(F.lit(1)).alias("ticks"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        _write_or_consume(table, partial, batch_id)

    q = (
        lines.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint}/state")
        .trigger(**settings.trigger)
        .start()
    )
    return [q]


def global_state(spark: SparkSession, output: str) -> DataFrame:
    """Per ticker: ticks, objects, first and last event time seen so far."""
    return BatchTable(spark, output, GLOBAL_PARTIAL_SCHEMA).read().groupBy("Ticker").agg(
        F.sum("ticks").cast("bigint").alias("ticks"),
        F.count_distinct("bucket", "object_name").alias("objects"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


OBJECT_SCHEMA = StructType([
    StructField("kind", StringType()),
    StructField("bucket", StringType()),
    StructField("object_name", StringType()),
    StructField("landed_at", TimestampType()),
    StructField("line_count", LongType()),
])


def file_arrival_stream(spark: SparkSession, lines_paths: dict[str, str], output: str, checkpoint: str,
                        settings: StreamSettings | None = None) -> list[StreamingQuery]:
    """Watched landing folders -> one event per landed object (kind, bucket,
    object, landing time, line count). ``lines_paths`` maps a kind
    ('transactions', 'ticks', 'cards') to its line table location."""
    settings = with_trigger(settings)
    table = BatchTable(spark, output, OBJECT_SCHEMA)
    streams = [
        stream_table(spark, path, LINE_SCHEMA, settings.max_files_per_trigger).withColumn("kind", F.lit(kind))
        for kind, path in lines_paths.items()
    ]
    lines = streams[0]
    for s in streams[1:]:
        lines = lines.unionByName(s)

    files = {kind: ObjectFiles(spark, path, f"{checkpoint}/files-{kind}") for kind, path in lines_paths.items()}

    def handle(batch: DataFrame, batch_id: int) -> None:
        # An object's lines may lie in several files: it is emitted with the
        # first of them, counted over all that have landed, and never again.
        key = ["kind", "bucket", "object_name"]
        seen = table.read().filter(F.col("batch_id") != batch_id).select(*key)
        fresh = batch.select(*key).distinct().join(seen, key, "left_anti").persist()
        landed = reduce(DataFrame.unionByName, (
            held.lines_of(fresh.filter(F.col("kind") == kind), held.refresh()).withColumn("kind", F.lit(kind)) for kind, held in files.items()))
        objects = landed.join(fresh, key, "left_semi").groupBy(*key).agg(
            F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("line_count"))
        _write_or_consume(table, objects, batch_id)
        consume(batch)
        fresh.unpersist()

    q = (
        lines.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint}/objects")
        .trigger(**settings.trigger)
        .start()
    )
    return [q]


# -- cards -----------------------------------------------------------------

def card_validation(spark: SparkSession, notices_path: str, lines_path: str, issuer_flags_path: str,
                    card_type_flags_path: str, output: str, checkpoint: str,
                    settings: StreamSettings | None = None) -> list[StreamingQuery]:
    """Notices on the 'cards' topic -> every non-header line classified by its
    first failed check, written to an accepted table and a dead-letter table.
    The fields as landed go to ``<output>_restricted``, a table of its own that
    only reprocessing should be allowed to read: it shows full card numbers.

    Every micro-batch joins the allow-lists as they were when the job started.
    """
    settings = with_trigger(settings)
    lookups = lookup_table_load(spark.read.parquet(issuer_flags_path), spark.read.parquet(card_type_flags_path))
    accepted_table = BatchTable(spark, f"{output}/accepted", ACCEPTED_TABLE_SCHEMA)
    dead_table = BatchTable(spark, f"{output}/dead_letter", DEAD_LETTER_TABLE_SCHEMA)
    raw_table = BatchTable(spark, f"{output}_restricted", RAW_CARD_SCHEMA)

    def handle(lines: DataFrame, batch_id: int) -> None:
        routed = route_valid_invalid(lines, lookups).persist()
        _write_or_consume(accepted_table, accepted_records(routed), batch_id)
        _write_or_consume(dead_table, dead_letter_records(routed), batch_id)
        _write_or_consume(raw_table, routed, batch_id)
        routed.unpersist()

    notices = usable_notice_stream(spark, notices_path, "cards", settings.scheme,
                                   settings.max_files_per_trigger)
    return [start_intake(notices, lines_path, handle, f"{checkpoint}/intake", settings.trigger)]


ACCEPTED_TABLE_SCHEMA = StructType(
    [
        StructField("notice_id", LongType()),
        StructField("bucket", StringType()),
        StructField("object_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("arrival", TimestampType()),
    ]
    + [
        StructField(c, TimestampType() if c == "event_timestamp" else LongType() if c == "CVV" else StringType())
        for c in CARD_COLUMNS
    ]
    + [StructField("is_luhn_valid", BooleanType())]
)

DEAD_LETTER_TABLE_SCHEMA = StructType(
    [
        StructField("notice_id", LongType()),
        StructField("bucket", StringType()),
        StructField("object_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("arrival", TimestampType()),
    ]
    + [StructField(c, TimestampType() if c == "event_timestamp" else StringType()) for c in CARD_COLUMNS]
    + [
        StructField("card_valid", BooleanType()),
        StructField("stage", StringType()),
        StructField("error", StringType()),
    ]
)

RAW_CARD_SCHEMA = StructType(
    [StructField("notice_id", LongType()), StructField("line_no", IntegerType())]
    + [StructField(c, StringType()) for c in CARD_COLUMNS]
    + [StructField("stage", StringType())]
)

USER_SPEND_TABLE_SCHEMA = StructType([
    StructField("user_id", StringType()),
    StructField("day", DateType()),
    StructField("currency", StringType()),
    StructField("transactions", LongType()),
    StructField("amount_total", DoubleType()),
])
