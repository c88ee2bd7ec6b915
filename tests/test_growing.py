"""Files read by their header lines, and the table that takes on their columns."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.lines import line_table
from tidewater.operators.headed import transactions_by_header
from tidewater.plans.transactions import load_headed_files
from tidewater.sinks.growing import GrowingTable


def test_fields_follow_their_names(spark):
    lines = line_table(spark, {
        ("b", "1.csv"): ["transaction_id,amount,user_id", "t1,5.00,u1", "t2,,u2", "t3,6", "t4,7,,further"],
        ("b", "2.csv"): [" Amount ,bucket,transaction_id,amount,odd name,,header", "8,x,t5,9,y,,z"],
        ("b", "3.csv"): ["user_id,transaction_time", "u6,2024-05-06T10:00:00Z", "u7,yesterday"],
        ("b", "4.csv"): ["transaction_id,amount"],
    })
    rows = transactions_by_header(lines)
    assert rows.columns == ["transaction_id", "user_id", "amount", "transaction_time", "bucket", "header", "odd name"]
    time = dt.datetime(2024, 5, 6, 10)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        ("t1", "u1", 5.0, None, None, None, None), ("t4", "", 7.0, None, None, None, None),
        ("t5", None, 8.0, None, "x", "z", "y"), (None, "u6", None, time, None, None, None)], key=str)


def test_table_gains_columns_and_keeps_its_files(spark, scratch):
    def load(name, lines, batch_id=None):
        return load_headed_files(line_table(spark, {("b", name): lines}), f"{scratch}/t", batch_id)

    first = load("1.csv", ["transaction_id,amount,location", "t1,5,", "t2,6,Rome"], 7)
    files = set(first.inputFiles())
    assert len(first.columns) == 9
    second = load("2.csv", ["channel,amount,transaction_id", "web,7,t3"])
    third = load("1.csv", ["transaction_id,amount,location", "t1,5,", "t2,6,Rome"], 7)
    assert second.columns == third.columns == [*first.columns, "channel"]
    assert files < set(third.inputFiles())
    got = sorted(tuple(r) for r in third.select("transaction_id", "amount", "location", "channel").collect())
    assert got == [("t1", 5.0, "", None), ("t2", 6.0, "Rome", None), ("t3", 7.0, None, "web")]


def test_types_must_agree_and_case_does_not_matter(spark, scratch):
    table = GrowingTable(spark, f"{scratch}/t", spark.range(0).schema)
    table.append(spark.range(2).selectExpr("id as ID"))
    assert sorted(r.id for r in table.read().collect()) == [0, 1]
    with pytest.raises(ValueError, match="id is string"):
        table.append(spark.range(1).selectExpr("string(id) as id"))
