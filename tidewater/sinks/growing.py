"""A table that gains columns while rows are added to it.

Stored files are never touched: the table's columns are kept beside them, and
a file without one of the columns reads as null there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tidewater.sinks.versions import FolderVersions


class GrowingTable:
    """Rows added batch by batch under columns that may become more.

    A batch and the columns it brings appear in one step. ``schema`` holds for a
    new table. One job at a time may write; any number may read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self._new_schema = schema
        self._versions = FolderVersions(spark, self.path)

    def _folders(self) -> dict[str, str]:
        return dict(self._versions.folders())

    def schema(self) -> StructType:
        """The table's columns, in the order in which it gained them."""
        columns = self._folders().get("columns")
        if columns is None:
            return self._new_schema
        # Read from the one empty file that describes them.
        return self.spark.read.parquet(f"{self.path}/{columns}").schema

    def append(self, rows: DataFrame, batch_id: int | None = None) -> bool:
        """Add rows, matching columns by name without regard to case.

        Columns the table lacks are added to it; those the rows lack are null
        for them. A column whose type differs from the table's is an error.
        Without ``batch_id`` the next free one is taken. Returns False for a
        batch that is in the table already.
        """
        folders = self._folders()
        batches = {int(part.removeprefix("batch=")) for part in folders if part != "columns"}
        if batch_id is None:
            batch_id = max(batches, default=-1) + 1
        elif batch_id in batches:
            return False
        schema = self.schema()
        held = {field.name.lower(): field for field in schema}
        for field in rows.schema:
            known = held.get(field.name.lower())
            if known and known.dataType != field.dataType:
                raise ValueError(f"column {field.name} is {field.dataType.simpleString()}, in the table {known.dataType.simpleString()}")
        added = [StructField(f.name, f.dataType) for f in rows.schema if f.name.lower() not in held]
        run = f"data/{uuid.uuid4().hex}"
        if added or "columns" not in folders:
            schema = StructType([*schema, *added])
            self.spark.createDataFrame([], schema).write.parquet(f"{self.path}/{run}/columns")
            folders["columns"] = f"{run}/columns"
        # Files use the table's spelling of a name.
        names = {field.name.lower(): field.name for field in schema}
        rows.toDF(*[names[c.lower()] for c in rows.columns]).write.parquet(f"{self.path}/{run}/rows")
        self._versions.add([*folders.items(), (f"batch={batch_id}", f"{run}/rows")])
        return True

    def read(self) -> DataFrame:
        """All rows under all columns."""
        folders = [f"{self.path}/{folder}" for part, folder in self._folders().items() if part != "columns"]
        if not folders:
            return self.spark.createDataFrame([], self.schema())
        return self.spark.read.schema(self.schema()).parquet(*folders)
