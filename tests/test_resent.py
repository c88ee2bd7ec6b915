"""The report of re-sent files against a comparison of every two files."""

from __future__ import annotations

import random

import pytest
from tidewater.operators.ingest import ingest_ticks_tolerant
from tidewater.operators.resent import field_digest, file_records, resent_file_report


def _expected(files: list[set[str]]) -> dict:
    found = {}
    for i, mine in enumerate(files):
        earlier = files[:i]
        overlaps = [len(mine & other) for other in earlier]
        if any(overlaps):
            best = overlaps.index(max(overlaps))
            found[f"f{i:03}"] = (len(mine), len(mine & set().union(*earlier)), f"f{best:03}", overlaps[best])
    return found


@pytest.mark.parametrize("frequent_files", [1, 3, 100])
def test_equals_comparing_every_two_files(spark, scratch, frequent_files):
    """Any bound on frequent records gives the same report, with one record in every file."""
    rng = random.Random(5)
    files = []
    for i in range(40):
        records = {"heartbeat", *(f"r{rng.randrange(120)}" for _ in range(rng.randrange(9)))}
        files.append(set(rng.choice(files)) if i and rng.random() < 0.2 else records)
    rows = spark.createDataFrame(
        [(r, "b", f"f{i:03}", i) for i, records in enumerate(files) for r in sorted(records) * 2],
        "record string, bucket string, object_name string, landed_at int",
    )
    report = resent_file_report(file_records(rows, "any", rows["record"]), f"{scratch}/index", frequent_files)
    got = {r.object_name: (r.records, r.repeated, r.original_name, r.shared) for r in report.collect()}
    assert got == _expected(files)


def test_digest_compares_fields_as_values(spark):
    rows = spark.sql("""
        SELECT * FROM VALUES (1, 'x', 0.0D), (1, 'x', -0.0D), (2, NULL, 1D), (3, '', 1D),
                             (4, 'x', double('nan')), (4, 'x', double('nan')) AS t(class, text, number)""")
    found = rows.select("class", field_digest(rows, ["text", "number"]).alias("d")).distinct().collect()
    assert len(found) == 4 and len({r.d for r in found}) == 4
