"""Mixing the documents of several sources to target weights.

Every source gets a target in words. A document is repeated as many whole times
as its source's target holds the source's size. The rest is drawn by Pareto
order sampling: a document's rank is the odds of a random number divided by the
odds of its inclusion, and documents are taken by rank until the rest is used
up. A document longer than the rest has no chance; the others share its part.
The last place goes to the document whose length fits what is left best.

Random numbers are hashes of the ids, so reruns agree. Null texts and texts
without words have size 0 and are never drawn. A null source is a source like
any other. Repeated rows are documents of their own; which of two equal rows is
drawn makes no difference. An empty table gives an empty mix. Other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
BUCKETS = 4_096


def _numbered(sources: DataFrame) -> DataFrame:
    """Each source's place (``nth``, from 0) by code point, null last, without gathering them in one task."""
    parts = Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))
    numbered = sources.withColumn("nth", F.row_number().over(parts) - 1)
    counts = sources.groupBy("part").agg(F.count("*").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per partition of the table of sources.
    before = F.broadcast(counts.select("part", earlier.alias("earlier")))
    return numbered.join(before, "part").withColumn("nth", F.col("nth") + F.col("earlier")).drop("part", "earlier")


def shared_out(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target``: ``share`` times all sizes (``source_size``), dealt by ``weight``.

    No target exceeds ``most`` times its source's size; what a source cannot
    take is dealt to the others until none is above. Only sums reach the driver.
    """
    size = F.col("source_size").cast("double")
    total, rate, full = share * (sources.agg(F.sum(size)).first()[0] or 0), 0.0, -1
    while True:
        above = (most * size <= rate * F.col("weight")) if full >= 0 else F.lit(False)
        held, open_weight, n = sources.agg(
            F.sum(F.when(above, most * size)), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if n == full or not open_weight:
            return sources.withColumn("target", F.least(most * size, F.lit(rate) * F.col("weight")))
        rate, full = (total - (held or 0)) / open_weight, n


def _odds(chance: Column) -> Column:
    return chance / (1 - chance)


def mix(docs: DataFrame, folder: str, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
        seed: int = 13, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document: id, ``size`` in words, ``source_size``, its source's ``target`` and ``copies`` in the mix.

    Sources are weighted in the order of their names, ``weights`` repeating.
    Sizes and sources go to tables in ``folder``, which all executors must reach.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.cast("long").alias("size"),
                               F.monotonically_increasing_id().alias("row")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(sources.repartitionByRange(F.asc_nulls_last("source")).withColumn("part", F.spark_partition_id()), "sources")
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("nth") % len(weights)).cast("int"))
    sources = stored(shared_out(stored(_numbered(sources).withColumn("weight", weight), "weighted"), share, most), "targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.select(F.col("source").alias("of"), "source_size", "target", whole.alias("whole"),
                             (F.col("target") - whole * F.col("source_size")).alias("rest"))

    known = sizes.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    able = known.where("size > 0 and size <= rest")
    chance = able.groupBy("source").agg((F.first("rest") / F.sum("size")).alias("chance")).withColumnRenamed("source", "of")
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 12) + 0.5) / 2.0**52
    rank = F.when(F.col("chance") < 1, _odds(random) / _odds(F.col("chance"))).otherwise(random / 2.0**52)
    ranked = able.join(chance, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("rank", rank)
    # Running sums are taken in buckets of ranks, so that no source meets in one task.
    ranked = ranked.withColumn("bucket", F.floor(BUCKETS * F.col("rank") / (1 + F.col("rank"))))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    buckets = ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("bucket").alias("in"), F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("rank", "id", "size", "row").rowsBetween(Window.unboundedPreceding, 0))
    ranked = ranked.withColumn("inside", inside).join(buckets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
    ranked = stored(ranked.select("source", "row", "id", "size", "rest", (F.col("inside") + F.col("before")).alias("upto")), "ranked")

    drawn = F.col("upto") <= F.col("rest")
    left = ranked.groupBy("source").agg((F.first("rest") - F.coalesce(F.max(F.when(drawn, F.col("upto"))), F.lit(0))).alias("left"))
    off = F.abs(F.col("size") - F.col("left"))
    last = ranked.where(~drawn).join(left.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).where(off < F.col("left"))
    last = last.groupBy("source").agg(F.min_by("row", F.struct(off, F.xxhash64("id"), "row")).alias("row")).select("row")
    extra = ranked.where(drawn).select("row").union(last).withColumn("extra", F.lit(1))
    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    return known.join(extra, "row", "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.cast("long").alias("copies"))
