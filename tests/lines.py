"""Building small landing-zone tables from literal rows for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import LINE_SCHEMA, NOTICE_SCHEMA

BASE = dt.datetime(2024, 5, 6, 9, 0, 0)


def line_table(spark: SparkSession, objects: dict[tuple[str, str], list[str]],
               landed: dict[tuple[str, str], dt.datetime] | None = None) -> DataFrame:
    """A line table: every object's lines numbered from 1, one landing time each."""
    rows = []
    for i, ((bucket, name), lines) in enumerate(objects.items()):
        at = (landed or {}).get((bucket, name), BASE + dt.timedelta(minutes=i))
        rows += [(bucket, name, n + 1, text, at) for n, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def notice_rows(spark: SparkSession, notices: list[tuple[int, dt.datetime, str, bytes]]) -> DataFrame:
    return spark.createDataFrame([(i, t, topic, payload, None) for i, t, topic, payload in notices], NOTICE_SCHEMA)


def notice_payload(bucket: str, name: str) -> bytes:
    return ('{"kind": "object", "bucket": "%s", "name": "%s"}' % (bucket, name)).encode()


def write_file(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as one Parquet file ``folder/name`` (test landing zones)."""
    import glob
    import os
    import uuid

    tmp = os.path.join(folder, f"_tmp-{uuid.uuid4().hex}")
    df.coalesce(1).write.parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name)
    os.rename(part, target)
    return target
