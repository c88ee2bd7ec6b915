"""Streaming jobs: results equal the batch rules, restarts neither lose nor
repeat rows, and replays add nothing."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from pyspark.sql import functions as F

from tests.lines import BASE, line_table, notice_payload, notice_rows, write_file
from tidewater.streaming import jobs

NOW = jobs.StreamSettings(trigger={"availableNow": True})


def run(queries):
    for q in queries:
        q.awaitTermination()


def landing(spark, scratch, topic, objects, landed=None):
    """Write a line table file; returns (notices folder, lines path, lines)."""
    lines = line_table(spark, objects, landed)
    lines_path = write_file(lines, f"{scratch}/lines", f"{topic}_lines.parquet")
    return f"{scratch}/notices", lines_path, lines


def add_notices(spark, scratch, name, rows):
    write_file(notice_rows(spark, rows), f"{scratch}/notices", name)


TXN = "t{i},u{u},{a}.00,USD,DEBIT,2024-05-0{d}T10:00:00Z,M,L,SUCCESS"


def test_transaction_etl_restart_keeps_every_row_once(spark, scratch):
    objects = {
        ("bk", "a.csv"): ["transaction_id,user_id,amount", TXN.format(i=1, u=1, a=5, d=6), TXN.format(i=2, u=2, a=6, d=7)],
        ("bk", "b.csv"): [TXN.format(i=3, u=1, a=7, d=6), "bad,line"],
        ("bk", "unannounced.csv"): [TXN.format(i=9, u=9, a=9, d=9)],
    }
    notices, lines_path, _ = landing(spark, scratch, "txn", objects)
    t = BASE
    add_notices(spark, scratch, "n1.parquet", [(1, t, "transactions", notice_payload("bk", "a.csv")),
                                               (1, t, "transactions", notice_payload("bk", "a.csv")),
                                               (2, t, "ticks", notice_payload("bk", "b.csv")),
                                               (3, t, "transactions", b"not json")])
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run(jobs.transaction_etl(spark, notices, lines_path, out, ck, NOW))
    assert sorted(r.transaction_id for r in jobs.transaction_table(spark, out).collect()) == ["t1", "t2"]
    add_notices(spark, scratch, "n2.parquet", [(1, t, "transactions", notice_payload("bk", "a.csv")),
                                               (4, t, "transactions", notice_payload("bk", "b.csv")),
                                               (5, t, "transactions", notice_payload("bk", "b.csv"))])
    run(jobs.transaction_etl(spark, notices, lines_path, out, ck, NOW))
    run(jobs.transaction_etl(spark, notices, lines_path, out, ck, NOW))
    table = jobs.transaction_table(spark, out)
    assert sorted(r.transaction_id for r in table.collect()) == ["t1", "t2", "t3", "t3"]
    assert sorted(str(r.txn_day) for r in table.filter(F.col("txn_day") == "2024-05-06").collect()) == [
        "2024-05-06"] * 3


def test_lines_and_notices_in_any_order_while_the_job_runs(spark, scratch):
    lines, notices, out = f"{scratch}/lines", f"{scratch}/notices", f"{scratch}/out"
    add = lambda name, i, day: write_file(
        line_table(spark, {("bk", name): [TXN.format(i=i, u=1, a=5, d=day)]}), lines, f"{i}.parquet")
    add("a.csv", 1, 6)
    add_notices(spark, scratch, "n1.parquet", [(1, BASE, "transactions", notice_payload("bk", "a.csv")),
                                               (2, BASE, "transactions", notice_payload("bk", "early.csv"))])
    query, = jobs.transaction_etl(spark, notices, lines, out, f"{scratch}/ck")
    try:
        query.processAllAvailable()
        assert [r.transaction_id for r in jobs.transaction_table(spark, out).collect()] == ["t1"]
        add("early.csv", 2, 7)  # its notice has been read before
        add("new.csv", 3, 8)
        add_notices(spark, scratch, "n2.parquet", [
            (3, BASE - dt.timedelta(days=40), "transactions", notice_payload("bk", "new.csv"))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.transaction_id for r in jobs.transaction_table(spark, out).collect()) == ["t1", "t2", "t3"]
