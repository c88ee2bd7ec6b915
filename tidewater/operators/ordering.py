"""Landing order of objects and running values along it, computed in parallel.

Several jobs replay the landing zone as if each object arrived in its own
micro-batch: batch ids number the objects by (landed_at, bucket, object_name)
from 0, and running totals or maxima follow that order. A window over the
whole table without a partition key would run in a single task, so both are
computed in blocks:

* objects are cut into blocks by approximate quantiles of landing time, each
  block numbered locally, and a small per-block count table gives offsets;
* a running value is computed within a block, and the running value of the
  earlier blocks is carried in from a per-block summary table.

The per-block tables have one row per block, so the windows over them are
small by construction. ``with_context_copies`` serves time-range windows the
same way: rows are cut into time buckets, each bucket also receiving the rows
of the bucket before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OBJECT_ORDER = ["landed_at", "bucket", "object_name"]

# Batches per block when carrying running values along batch ids.
BATCH_BLOCK = 4096


def _block_count(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def landing_blocks(objects: DataFrame, n_blocks: int) -> DataFrame:
    """Add ``_block``: equal-landing-time objects share a block, and blocks
    follow landing order. Boundaries come from ``percentile_approx`` (a bounded
    sketch, ``n_blocks - 1`` numbers)."""
    key = F.unix_micros("landed_at")
    if n_blocks <= 1:
        return objects.withColumn("_block", F.lit(0))
    probs = [i / n_blocks for i in range(1, n_blocks)]
    bounds = objects.agg(F.percentile_approx(key, probs, 10_000).alias("b")).first()["b"] or []
    bounds_lit = F.array(*[F.lit(int(b)) for b in bounds]) if bounds else F.array().cast("array<bigint>")
    return objects.withColumn("_block", F.size(F.filter(bounds_lit, lambda b: b <= key)))


def object_batches(lines: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """One row per object with its batch_id: its rank in landing order from 0.

    Output: bucket, object_name, landed_at, batch_id.
    """
    spark = lines.sparkSession
    n_blocks = n_blocks or _block_count(spark)
    objects = lines.groupBy("bucket", "object_name").agg(F.max("landed_at").alias("landed_at"))
    blocked = landing_blocks(objects, n_blocks)
    within = blocked.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_block").orderBy(*OBJECT_ORDER)) - 1
    )
    offsets = (
        blocked.groupBy("_block")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_block", "_offset")
    )
    # At most n_blocks rows: broadcast by construction.
    return within.join(F.broadcast(offsets), "_block").select(
        "bucket", "object_name", "landed_at", (F.col("_offset") + F.col("_rank")).cast("bigint").alias("batch_id")
    )


def running_along_batches(df: DataFrame, value: str, how: str, out: str,
                          keys: tuple[str, ...] = (), inclusive: bool = True,
                          block: int = BATCH_BLOCK) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` along ``batch_id``, per ``keys``.

    ``df`` has at most one row per (keys, batch_id). With ``inclusive`` the
    row's own value counts, otherwise only earlier batches do (null if none).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    b = F.floor(F.col("batch_id") / F.lit(block))
    blocked = df.withColumn("_blk", b)
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys, "_blk").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, frame_end)
    local = blocked.withColumn("_local", agg(value).over(w))
    carry = (
        blocked.groupBy(*keys, "_blk")
        .agg(agg(value).alias("_tot"))
        .withColumn(
            "_carry",
            agg("_tot").over(
                Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(*keys, "_blk", "_carry")
    )
    joined = local.join(carry, [*keys, "_blk"], "left")
    if how == "sum":
        combined = F.when(
            F.col("_local").isNull() & F.col("_carry").isNull(), F.lit(None)
        ).otherwise(F.coalesce("_local", F.lit(0)) + F.coalesce("_carry", F.lit(0)))
    else:
        combined = F.greatest("_local", "_carry")
    return joined.withColumn(out, combined).drop("_blk", "_local", "_carry")


def with_context_copies(df: DataFrame, time_us: str, span_us: int) -> DataFrame:
    """Each row twice from one pass: in its own time bucket of ``span_us``
    (``_own`` true) and, as context, in the next bucket (``_own`` false).

    A range window of at most one span per (key, ``_b``) then sees every row
    of the span before each own row, while a busy key is spread over many
    buckets instead of one partition.
    """
    b = F.floor(F.col(time_us) / F.lit(span_us))
    copies = F.array(
        F.struct(b.alias("_b"), F.lit(True).alias("_own")),
        F.struct((b + 1).alias("_b"), F.lit(False).alias("_own")),
    )
    return df.select("*", F.inline(copies))
