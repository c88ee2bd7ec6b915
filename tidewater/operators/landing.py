"""Monitoring of the landing zone: notices against landed objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.notices import decode_notices

# Notification topic of each kind of file.
KIND_OF_TOPIC = {"transactions": "transactions", "ticks": "ticks", "cards": "cards"}


def landed_objects(lines: DataFrame, kind: str) -> DataFrame:
    """One row per object of a line table: kind, bucket, object_name, landed_at, lines."""
    return lines.groupBy("bucket", "object_name").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("line_count")
    ).select(F.lit(kind).alias("kind"), "bucket", "object_name", "landed_at", "line_count")


def landing_reconciliation(usable: DataFrame, lines_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Objects never announced, announced more than once, or announced without lines.

    ``usable`` is ``notification_paths`` output. One row per kind and object that
    has lines or is named by a usable notice of its topic.
    """
    announced = usable.groupBy(
        F.col("topic").alias("kind"), "bucket", F.col("name").alias("object_name")
    ).agg(F.count_distinct("notice_id").alias("notices"))
    objects = None
    for kind, lines in lines_by_kind.items():
        part = landed_objects(lines, kind).select("kind", "bucket", "object_name", F.col("line_count").alias("lines"))
        objects = part if objects is None else objects.unionByName(part)
    announced = announced.filter(F.col("kind").isin(list(lines_by_kind)))
    joined = objects.join(announced, ["kind", "bucket", "object_name"], "full_outer")
    notices = F.coalesce(F.col("notices"), F.lit(0)).cast("bigint")
    lines_n = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(lines_n == 0, F.lit("missing"))
        .when(notices == 0, F.lit("unannounced"))
        .when(notices > 1, F.lit("repeated"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "kind", "bucket", "object_name", notices.alias("notices"), lines_n.alias("lines"), status.alias("status")
    )


def notice_redeliveries(notices: DataFrame) -> DataFrame:
    """Per topic and UTC publish day: messages, redeliveries, unusable notices,
    objects and objects named by more than one usable notice."""
    decoded = decode_notices(notices).withColumn("day", F.to_date("publish_time"))
    # Redelivered rows are identical, so one decoded row per (topic, day, id)
    # stands for all of its copies.
    per_id = decoded.groupBy("topic", "day", "notice_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("bucket", ignorenulls=True).alias("bucket"),
        F.first("name", ignorenulls=True).alias("name"),
    )
    per_object = (
        per_id.filter(F.col("bucket").isNotNull())
        .groupBy("topic", "day", "bucket", "name")
        .agg(F.count(F.lit(1)).alias("ids"))
        .groupBy("topic", "day")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.count_if(F.col("ids") > 1).alias("repeated_objects"),
        )
    )
    per_day = per_id.groupBy("topic", "day").agg(
        F.sum("copies").alias("messages"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("bucket").isNull()).alias("unusable"),
    )
    return per_day.join(per_object, ["topic", "day"], "left").select(
        "topic",
        "day",
        F.col("messages").cast("bigint").alias("messages"),
        "distinct_ids",
        (F.col("messages") - F.col("distinct_ids")).cast("bigint").alias("redelivered"),
        "unusable",
        F.coalesce(F.col("objects"), F.lit(0)).cast("bigint").alias("objects"),
        F.coalesce(F.col("repeated_objects"), F.lit(0)).cast("bigint").alias("repeated_objects"),
    )


def notice_lag_report(usable: DataFrame, lines_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Per kind and UTC landing day: how long landed objects waited for their
    first usable notice.

    Objects are joined with the earliest usable notice naming them (both sides
    reduced to one row per object first). lag_s is publish time minus landing
    time in seconds; objects never announced are counted, not timed.
    """
    first_notice = usable.groupBy(
        F.col("topic").alias("kind"), "bucket", F.col("name").alias("object_name")
    ).agg(F.min("publish_time").alias("first_notice"))
    objects = None
    for kind, lines in lines_by_kind.items():
        part = landed_objects(lines, kind).select("kind", "bucket", "object_name", "landed_at")
        objects = part if objects is None else objects.unionByName(part)
    joined = objects.join(first_notice, ["kind", "bucket", "object_name"], "left").withColumn(
        "lag_s", (F.unix_micros("first_notice") - F.unix_micros("landed_at")) / F.lit(1_000_000.0)
    )
    return joined.groupBy("kind", F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.col("first_notice").isNull()).alias("unannounced"),
        F.percentile_approx("lag_s", 0.5, 10_000).alias("median_lag_s"),
        F.percentile_approx("lag_s", 0.95, 10_000).alias("p95_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
    )
