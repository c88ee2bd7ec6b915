"""Landed files whose records arrived before, in an earlier file.

The search goes through an inverted index: from each record to the files that
hold it. Only records held by several files matter, and they are of two sorts:

* Records in a few files link those files pair by pair. Records held by exactly
  the same files are counted together first, so that a whole file sent again
  makes one pair however many lines it has.
* Records in many files (a heartbeat line, say) would make a pair for any two of
  these files. Here files are grouped by the exact set of frequent records they
  hold, and the sets are compared instead of the files. Within a set only its
  earliest file can be an answer that the first sort does not already give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import normalized_double

FREQUENT_FILES = 32


def field_digest(rows: DataFrame, fields: list[str]) -> Column:
    """A digest that two rows share exactly if all ``fields`` are equal.

    Nulls equal nulls and NaN equals NaN; null and empty text differ.
    """
    types = dict(rows.dtypes)
    exact = {
        "double": lambda c: normalized_double(F.col(c)),
        "timestamp": lambda c: F.unix_micros(F.col(c)),
    }
    return F.md5(F.to_json(F.struct(*[exact.get(types[c], F.col)(c).alias(c) for c in fields])))


def file_records(rows: DataFrame, kind: str, record: Column) -> DataFrame:
    """The distinct records of every file: kind, record, file."""
    file = F.struct("landed_at", "bucket", "object_name")
    return rows.select(F.lit(kind).alias("kind"), record.alias("record"), file.alias("file")).distinct()


def _pairs_by_rare_records(shared: DataFrame, frequent_files: int) -> DataFrame:
    """Pairs of files with the number of rare records they share."""
    holders = (
        shared.filter(F.col("files") <= frequent_files)
        .groupBy("kind", "record").agg(F.sort_array(F.collect_list("file")).alias("holders"))
        .groupBy("kind", "holders").agg(F.count(F.lit(1)).alias("records"))
    )
    later = holders.select("kind", "records", "holders", F.posexplode("holders").alias("place", "file"))
    return later.select(
        "kind", "file", "records", F.explode(F.slice("holders", F.lit(1), F.col("place"))).alias("earlier")
    ).groupBy("kind", "file", "earlier").agg(F.sum("records").alias("rare"))


def resent_file_report(occurrences: DataFrame, folder: str, frequent_files: int = FREQUENT_FILES) -> DataFrame:
    """One row per file that shares a record with an earlier file of its kind.

    ``occurrences`` holds ``file_records`` of any kinds. ``records`` counts the
    file's distinct records and ``repeated`` those found in any earlier file;
    the original is the earlier file sharing most records with it (the earliest
    on a tie), ``shared`` the number they share. Files are ordered by landing
    time, bucket and name.

    The index is stored under ``folder``, since every step reads it.
    ``frequent_files`` only decides how a record is counted, not whether. The
    work grows with the number of different sets of frequent records.
    """
    spark = occurrences.sparkSession
    occurrences.write.parquet(f"{folder}/records")
    index = spark.read.parquet(f"{folder}/records")
    held = index.groupBy("kind", "record").agg(F.count(F.lit(1)).alias("files"), F.min("file").alias("first_file"))
    index.join(held.filter(F.col("files") > 1), ["kind", "record"]).write.parquet(f"{folder}/shared_records")
    shared = spark.read.parquet(f"{folder}/shared_records")

    frequent = shared.filter(F.col("files") > frequent_files)
    sets = frequent.groupBy("kind", "file").agg(F.struct(
        F.count(F.lit(1)).alias("size"),
        F.bit_xor(F.xxhash64("record")).alias("a"),
        F.bit_xor(F.xxhash64(F.lit("b"), "record")).alias("b"),
    ).alias("held"))
    first_of_set = sets.groupBy("kind", "held").agg(F.min("file").alias("file"))
    members = frequent.join(first_of_set, ["kind", "file"]).select("kind", "record", "held", "file")
    common = members.select("kind", "record", "held").join(
        members.select("kind", "record", F.col("held").alias("other"), F.col("file").alias("earlier")),
        ["kind", "record"],
    ).groupBy("kind", "held", "other", "earlier").agg(F.count(F.lit(1)).alias("common"))

    by_set = sets.join(common, ["kind", "held"]).filter(F.col("earlier") < F.col("file")).select(
        "kind", "file", "earlier", F.col("common").alias("shared")
    )
    by_pair = (
        _pairs_by_rare_records(shared, frequent_files)
        .join(sets, ["kind", "file"], "left")
        .join(sets.select("kind", F.col("file").alias("earlier"), F.col("held").alias("other")),
              ["kind", "earlier"], "left")
        .join(common.select("kind", "held", "other", "common"), ["kind", "held", "other"], "left")
        .select("kind", "file", "earlier", (F.col("rare") + F.coalesce("common", F.lit(0))).alias("shared"))
    )
    originals = by_pair.unionByName(by_set).groupBy("kind", "file").agg(
        F.min(F.struct((-F.col("shared")).alias("less"), "earlier")).alias("best")
    )
    repeated = shared.filter(F.col("first_file") < F.col("file")).groupBy("kind", "file").agg(
        F.count(F.lit(1)).alias("repeated")
    )
    sizes = index.groupBy("kind", "file").agg(F.count(F.lit(1)).alias("records"))
    return sizes.join(repeated, ["kind", "file"]).join(originals, ["kind", "file"]).select(
        "kind",
        "file.bucket",
        "file.object_name",
        "records",
        "repeated",
        F.col("best.earlier.bucket").alias("original_bucket"),
        F.col("best.earlier.object_name").alias("original_name"),
        (-F.col("best.less")).alias("shared"),
    )
