"""Windows, deduplication, fingerprints and per-object changelogs."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import statistics


from tests.lines import BASE, line_table
from tidewater.operators import changelog as chg
from tidewater.operators import ticks as tk
from tidewater.operators.ingest import ingest_ticks_timed, ingest_ticks_tolerant
from tidewater.operators.ordering import object_batches, running_along_batches


def test_window_edges_are_half_open(spark):
    lines = line_table(spark, {("b", "k.csv"): ["2023-01-01 09:00:59,A,10,1", "2023-01-01 09:01:00,A,20,1",
                                                "1969-12-31 23:59:59,A,5,1"]})
    rows = tk.tumbling_window(ingest_ticks_timed(lines)).orderBy("line_no").collect()
    assert [r.window_start for r in rows] == [
        dt.datetime(2023, 1, 1, 9, 0), dt.datetime(2023, 1, 1, 9, 1), dt.datetime(1969, 12, 31, 23, 59)
    ]
    assert all(r.window_end - r.window_start == dt.timedelta(seconds=60) for r in rows)


def test_windowed_mean_keeps_case_and_late_rows(spark):
    lines = line_table(spark, {("b", "k.csv"): [
        "2026-01-01 09:00:01,AAPL,100,1", "2023-01-01 09:00:01,AAPL,10,1", "2023-01-01 09:00:30,AAPL,20,1",
        "2023-01-01 09:00:30,aapl,99,1",
    ]})
    got = {(r.Ticker, r.window_start.year): (r.Avg_Price, r.ticks) for r in tk.windowed_mean_price(ingest_ticks_timed(lines)).collect()}
    assert got == {("AAPL", 2026): (100.0, 1), ("AAPL", 2023): (15.0, 2), ("aapl", 2023): (99.0, 1)}


def arrivals(spark, offsets):
    rows = [("t", "X", 1.0, 109.0, BASE + dt.timedelta(seconds=o)) for i, o in enumerate(offsets)]
    return spark.createDataFrame(rows, "timestamp string, ticker string, price double, volume double, arrival timestamp")


def tick_objects(spark, files):
    """files: list of (name, landed offset minutes, [lines])."""
    objects = {("b", name): lines for name, _, lines in files}
    landed = {("b", name): BASE + dt.timedelta(minutes=m) for name, m, _ in files}
    return line_table(spark, objects, landed)


def test_object_batches_follow_landing_order(spark):
    files = [(f"f{i:03d}.csv", (i * 7) % 50, ["x"]) for i in range(50)]
    lines = tick_objects(spark, files)
    got = {r.object_name: r.batch_id for r in object_batches(lines, n_blocks=4).collect()}
    expected = {name: i for i, (name, _, _) in enumerate(sorted(files, key=lambda f: (f[1], f[0])))}
    assert got == expected


def test_running_values_across_blocks(spark):
    df = spark.createDataFrame([(i, "k" if i % 3 else "j", float(i)) for i in range(40)], "batch_id long, key string, v double")
    rows = running_along_batches(df, "v", "sum", "total", keys=("key",), block=4).collect()
    for r in rows:
        expected = sum(float(i) for i in range(r.batch_id + 1) if ("k" if i % 3 else "j") == r.key)
        assert r.total == expected
    rows = running_along_batches(df, "v", "max", "prior", inclusive=False, block=4).collect()
    assert {r.batch_id: r.prior for r in rows} == {i: (float(i - 1) if i else None) for i in range(40)}


def test_accumulating_updates_emit_cumulative_means(spark):
    lines = tick_objects(spark, [("a.csv", 0, ["2023-01-01 09:00:10,A,20,1"]), ("b.csv", 1, ["nothing"]),
                                 ("c.csv", 2, ["2023-01-01 09:00:20,A,40,1", "2023-01-01 09:05:00,B,1,1"])])
    ticks = ingest_ticks_timed(lines)
    got = sorted((r.batch_id, r.Ticker, r.Avg_Price) for r in chg.accumulating_updates(ticks, object_batches(lines)).collect())
    assert got == [(0, "A", 20.0), (2, "A", 30.0), (2, "B", 1.0)]


def test_running_total_changelog_rounds_and_accumulates(spark):
    lines = tick_objects(spark, [("a.csv", 0, ["t,A,0.00015,1", "t,B,1,1"]), ("b.csv", 1, ["t,A,1.1,1"])])
    ticks = ingest_ticks_tolerant(lines)
    got = sorted((r.batch_id, r.Ticker, r.Total_Price) for r in chg.running_total_changelog(ticks, object_batches(lines)).collect())
    assert got[0][:2] == (0, "A") and abs(got[0][2] - 0.0002) < 1e-4
    assert got[1] == (0, "B", 1.0)
    assert got[2][:2] == (1, "A") and abs(got[2][2] - 1.1002) < 1e-4


def test_late_ticks_and_watermark(spark):
    lines = tick_objects(spark, [
        ("a.csv", 0, ["2026-01-01 00:00:00,A,1,1"]),
        ("b.csv", 1, ["2023-01-01 09:00:00,A,10,1", "2025-12-31 23:55:00,A,7,1"]),
        ("c.csv", 2, ["2023-01-01 09:00:30,A,20,1", "2026-01-01 00:00:30,A,3,1"]),
    ])
    ticks = ingest_ticks_timed(lines)
    batches = object_batches(lines)
    late = {(r.window_start.year, r.window_start.month): (r.Avg_Price, r.late_ticks, r.last_batch)
            for r in chg.late_data_updates(ticks, batches).collect()}
    assert late[(2023, 1)] == (15.0, 2, 2)
    assert late[(2026, 1)] == (2.0, 0, 2)
    assert late[(2025, 12)] == (7.0, 1, 1)
    wm = {(r.window_start.year, r.window_start.month): (r.Avg_Price, r.kept, r.dropped)
          for r in chg.windowed_mean_with_watermark(ticks, batches, 600).collect()}
    assert wm[(2023, 1)] == (None, 0, 2)
    assert wm[(2025, 12)] == (7.0, 1, 0)
    assert wm[(2026, 1)] == (2.0, 2, 0)


def test_ohlc_and_last_price_order_ties_by_landing(spark):
    lines = tick_objects(spark, [("a.csv", 0, ["2023-01-01 09:00:10,A,5,10", "2023-01-01 09:00:10,A,6,n/a"]),
                                 ("b.csv", 1, ["2023-01-01 09:00:10,A,7,109.0", "2023-01-01 09:00:50,A,1,nan"])])
    ticks = ingest_ticks_timed(lines, keep_volume_text=True)
    bar = tk.ohlc_price_bars(ticks).first()
    assert (bar.open_price, bar.high_price, bar.low_price, bar.close_price, bar.ticks) == (5.0, 7.0, 1.0, 1.0, 4)
    assert bar.volume != bar.volume  # a nan volume makes the sum nan
    last = tk.ticker_last_price(ingest_ticks_timed(lines)).first()
    assert (last.last_ts, last.price, last.ticks) == (dt.datetime(2023, 1, 1, 9, 0, 50), 1.0, 4)


def test_price_anomalies_cost_the_same_however_dense_ticks_are(spark):
    seconds = [0, 0, 5, 9, 3599, 3600, 3601, 3605, 3609, 3700, 7100, 7200, 7205, 7300, 11000]
    prices = [float(10 + i * i % 7) for i in range(len(seconds))]
    lines = line_table(spark, {("b", "k.csv"): [
        f"{dt.datetime(2024, 5, 6) + dt.timedelta(seconds=s)},A,{p},1" for s, p in zip(seconds, prices)]})
    scored = tk.tick_price_anomalies(ingest_ticks_timed(lines))
    for row, t in zip(scored.orderBy("line_no").collect(), seconds, strict=True):
        base = [p for s, p in zip(seconds, prices) if t - 3600 <= s < t]
        assert row.baseline_ticks == len(base)
        if base:
            assert abs(row.baseline_mean - statistics.fmean(base)) < 1e-9
            assert abs(row.baseline_std - statistics.pstdev(base)) < 1e-9
    # A frame that moves at both ends is summed up anew for every tick.
    frames = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]*),", scored._jdf.queryExecution().executedPlan().toString())
    assert frames and set(frames) == {"unboundedpreceding$()"}
