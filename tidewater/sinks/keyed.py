"""The current row of every transaction, kept up to date by merging batches.

Rows lie in hash buckets of their transaction_id. A batch rewrites the buckets
that hold its ids and leaves the files of all others as they are; its changes
appear in one step (see ``FolderVersions``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidewater.operators.transactions import VERSION_ORDER, latest_versions, merged_versions
from tidewater.schemas import LINE_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_FIELDS
from tidewater.sinks.tables import _FileSystem
from tidewater.sinks.versions import FolderVersions

# The line that a version of a transaction was read from; never null.
LINE = ["bucket", "object_name", "line_no"]
# So many lines of an object share a bucket; a larger object is spread over several.
LINES_TOGETHER = 100_000

_ORDER_FIELDS = [LINE_SCHEMA[c] for c in VERSION_ORDER]
_VALUE_FIELDS = [StructField(name, dtype) for name, dtype in TRANSACTION_FIELDS]
_SLOT = StructField("slot", IntegerType())

MERGED_SCHEMA = StructType([*_ORDER_FIELDS, *_VALUE_FIELDS, _SLOT])
CURRENT_SCHEMA = StructType([
    *_VALUE_FIELDS, LINE_SCHEMA["landed_at"], StructField("versions", LongType()),
    StructField("_version", StructType(_ORDER_FIELDS)),
])


class LatestStatusTable:
    """Current row per transaction_id, with the number of versions merged into it.

    A version is known by its bucket, object and line, and counts once. So
    batches may come in any order, overlap, split an object or repeat, and the
    table stays the same. To tell what has been merged already, a batch reads
    only the lines kept in the buckets of its own objects.

    ``buckets`` holds for a new table; one that exists keeps its own number.
    One job at a time may write; any number may read.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self._new_buckets = buckets
        self._fs = _FileSystem(spark, self.path)
        self._versions = FolderVersions(spark, self.path)
        self._written: set[str] = set()

    def _listed(self, kind: str) -> dict[int, str]:
        """Folders of the newest version: 'current' rows by bucket, or 'merged' lines by batch."""
        found = [(part.split("="), folder) for part, folder in self._versions.folders()]
        return {int(number): folder for (name, number), folder in found if name == kind}

    def _write(self, rows: DataFrame, slot: Column, folder: str) -> dict[int, str]:
        """Write rows by bucket and return the folder of each bucket."""
        rows.withColumn("slot", slot).repartition("slot").write.partitionBy("slot").parquet(f"{self.path}/{folder}")
        return {int(name.removeprefix("slot=")): f"{folder}/{name}" for name in self._fs.child_dirs(f"{self.path}/{folder}")}

    def _current(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], CURRENT_SCHEMA)
        return self.spark.read.schema(CURRENT_SCHEMA).parquet(*[f"{self.path}/{f}" for f in folders])

    def _merged(self, folders: list[str]) -> DataFrame:
        """Versions with their bucket as ``slot``, so that a filter on it opens those buckets only."""
        found = self.spark.read.schema(MERGED_SCHEMA).option("basePath", f"{self.path}/merged")
        return found.parquet(*[f"{self.path}/{f}" for f in folders])

    def upsert(self, transactions: DataFrame, batch_id: int | None = None) -> bool:
        """Merge typed transactions (with bucket, object_name, line_no and landed_at).

        Without ``batch_id`` the next free one is taken. Returns False for a
        batch that is in the table already.
        """
        current, merged = self._listed("current"), self._listed("merged")
        if batch_id is None:
            batch_id = max(merged, default=-1) + 1
        elif batch_id in merged:
            return False
        buckets = next(iter(self._listed("buckets")), self._new_buckets)

        def slot(*key: str | Column) -> Column:
            return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")

        # The batch's new lines are stored first: what follows reads them back instead of parsing again.
        of_line = slot("bucket", "object_name", F.floor(F.col("line_no") / LINES_TOGETHER))
        new = transactions.select(*VERSION_ORDER, *TRANSACTION_COLUMNS)
        if merged:
            slots = [row.slot for row in new.select(of_line.alias("slot")).distinct().collect()]
            known = self._merged(list(merged.values())).filter(F.col("slot").isin(slots))
            new = new.join(known.select(*LINE), LINE, "left_anti")
        run = f"run={uuid.uuid4().hex}"
        self._write(new.dropDuplicates(LINE), of_line, f"merged/{run}")

        of_id = slot("transaction_id")
        changes = latest_versions(self._merged([f"merged/{run}"]))
        touched = [row.slot for row in changes.select(of_id.alias("slot")).distinct().collect()]
        held = self._current([current[s] for s in touched if s in current])
        written = self._write(merged_versions(held.unionByName(changes)), of_id, f"current/{run}")
        self._written |= set(written.values())
        self._versions.add(
            [(f"buckets={buckets}", "")]
            + [(f"current={s}", folder) for s, folder in (current | written).items()]
            + [(f"merged={b}", folder) for b, folder in (merged | {batch_id: f"merged/{run}"}).items()])
        return True

    def read(self) -> DataFrame:
        """One row per transaction_id: its nine fields, landed_at and versions."""
        rows = self._current(list(self._listed("current").values()))
        return rows.select(*TRANSACTION_COLUMNS, "landed_at", "versions")

    def drop_replaced(self, oldest_version: int | None = None) -> list[str]:
        """Delete replaced bucket files; see ``FolderVersions.drop_replaced``."""
        return self._versions.drop_replaced(self._written, oldest_version)
