"""Line parsers on small landed files with odd lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException

from tests.lines import line_table
from tidewater.operators.ingest import (
    drop_header_rows,
    ingest_card_rows,
    ingest_ticks_timed,
    ingest_ticks_tolerant,
    ingest_transactions,
    rejected_lines,
)

TXN_HEADER = "transaction_id,user_id,amount,currency,transaction_type,transaction_time,merchant,location,status"


def test_transactions(spark):
    lines = line_table(spark, {("b", "t.csv"): [
        TXN_HEADER,
        "t1,u1,10.50,INR,DEBIT,2024-05-06T06:03:23Z,Shop,City,SUCCESS",
        "t2,u1,10.50,INR,DEBIT,2024-05-06T06:03:23Z,Shop,City",  # 8 fields
        "t3,u2,7.00,USD,DEBIT,2024-05-06T06:03:23Z,,City,failed,extra",  # 10 fields, empty merchant
        "t4,u2,1.5d,USD,DEBIT,2024-05-06T06:03:23Z,Shop,City,SUCCESS",
        "t5,u2,3.00,USD,DEBIT,10:00:00,Shop,City,SUCCESS",
        "t6,u3,2.00,USD,DEBIT,2026-04-12T10:00:00+05:30,Shop,City,PENDING",
        "",
        TXN_HEADER,
    ]})
    rows = {r.transaction_id: r for r in ingest_transactions(lines).collect()}
    assert sorted(rows) == ["t1", "t3", "t6"]
    assert rows["t3"].merchant == "" and rows["t3"].status == "failed"
    assert rows["t6"].transaction_time == dt.datetime(2026, 4, 12, 4, 30)
    rejected = rejected_lines(lines, "transactions").collect()
    assert sorted(r.line_no for r in rejected) == [3, 5, 6, 8]


def test_ticks_tolerant(spark):
    lines = line_table(spark, {("b", "k.csv"): [
        "timestamp,ticker,price,volume",
        "2024-05-06 02:16:32,PFVI,95.15,4625",
        "\t2024-05-06 02:16:32 ,\tPFVI ,95.15\t, 4625.0",
        ",,,",
        '2024-05-06 02:16:32,"A,B",1.0,2',
        "2024-05-06 02:16:32,,1.0,2",
        "2024-05-06 02:16:32,X,1.0,n/a",
        "06-05-2024 02:17,zz,3,4",
    ]})
    got = [(r.line_no, r.timestamp, r.ticker, r.price, r.volume) for r in ingest_ticks_tolerant(lines).orderBy("line_no").collect()]
    assert got == [
        (2, "2024-05-06 02:16:32", "PFVI", 95.15, 4625.0),
        (3, "2024-05-06 02:16:32", "PFVI", 95.15, 4625.0),
        (6, "2024-05-06 02:16:32", "", 1.0, 2.0),
        (8, "06-05-2024 02:17", "zz", 3.0, 4.0),
    ]


def test_ticks_timed_and_strict_mode(spark):
    lines = line_table(spark, {("b", "k.csv"): [
        "timestamp,ticker,price,volume",
        "2024-05-06 02:16:32,AAA,95.15,not-a-number",
        "2024-5-6 2:16:32,AAA,95.15,",
        "",
        "2024-05-06T02:16:32Z,AAA,1,1",
        "2021-01-01 00:00:00, AAA ,2,2",
    ]})
    got = [(r.line_no, r.ts, r.ticker) for r in ingest_ticks_timed(lines).orderBy("line_no").collect()]
    assert got == [
        (2, dt.datetime(2024, 5, 6, 2, 16, 32), "AAA"),
        (3, dt.datetime(2024, 5, 6, 2, 16, 32), "AAA"),
        (6, dt.datetime(2021, 1, 1), " AAA "),
    ]
    with pytest.raises(PySparkException):
        ingest_ticks_timed(lines, strict=True).collect()
    ok = line_table(spark, {("b", "k.csv"): ["timestamp,ticker,price,volume", "2024-05-06 02:16:32,AAA,1,1"]})
    assert ingest_ticks_timed(ok, strict=True).count() == 1


def test_headers_dropped_anywhere_but_exactly(spark):
    lines = line_table(spark, {("b", "k.csv"): [
        "timestamp,ticker,price,volume", "1,2,3,4", "timestamp,ticker,price,volume", "Timestamp,x", " timestamp,y",
    ]})
    assert [r.line_no for r in drop_header_rows(lines, "ticks").orderBy("line_no").collect()] == [2, 4, 5]


def test_card_rows_need_exactly_eleven_fields(spark):
    good = "c1,2024-05-06 08:43:34,4111111111111111,123,09/25,06/17,Name,First,Last,Issuer,Type"
    lines = line_table(spark, {("b", "c.csv"): [
        "transaction_id,event_timestamp,Card_Number,CVV,ExpiryDate,Issued_Date,Credit_Card_Name,First_Name,"
        "Last_Name,IssuerName,CardType",
        good,
        good + ",extra",
        "c2,2024-05-06 08:43:34,4111111111111111,123,09/25,06/17,Name,First,Last,Issuer",
        "",
        "c3,,, ,,,,,,,",
    ]})
    rows = ingest_card_rows(lines).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 6]
    assert rows[1].CVV == " " and rows[1].Card_Number == ""


def test_jobs_read_times_as_utc_whatever_the_session_zone(spark, sf001):
    from tidewater.plans import ticks

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    first = ticks.ingest_ticks_timed(spark, sf001).orderBy("bucket", "object_name", "line_no").first()
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    raw = spark.read.parquet(f"{sf001}/tick_lines.parquet").filter(
        (F.col("bucket") == first.bucket) & (F.col("object_name") == first.object_name) & (F.col("line_no") == first.line_no)
    ).first().line
    assert first.ts == dt.datetime.strptime(raw.split(",")[0], "%Y-%m-%d %H:%M:%S")
