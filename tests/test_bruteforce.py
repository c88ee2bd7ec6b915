"""Queries whose results SQL cannot state, checked by brute force in Python
over the sample landing zone."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tidewater.operators.ingest import ingest_ticks_tolerant
from tidewater.plans import cards, ticks, transactions
from tidewater.plans import reference_sql as sql


def test_fingerprints_equal_python_md5_of_python_text(spark, sf001):
    rows = ticks.fingerprint_records(spark, sf001).collect()
    assert rows
    for r in rows:
        text = f"{r.timestamp}_{r.price!r}_{r.ticker}_{r.volume!r}"
        assert r.fingerprint == hashlib.md5(text.encode("utf-8")).hexdigest()


def test_fingerprint_repeat_report_by_brute_force(spark, sf001):
    report = {r.fingerprint: r for r in ticks.fingerprint_repeat_report(spark, sf001).collect()}
    rows = ticks.fingerprint_records(spark, sf001).join(
        spark.read.parquet(f"{sf001}/tick_lines.parquet").select("bucket", "object_name", "line_no", "landed_at"),
        ["bucket", "object_name", "line_no"],
    ).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.fingerprint].append(r)
    repeated = {f: g for f, g in groups.items() if len(g) > 1}
    assert set(report) == set(repeated)
    for f, g in repeated.items():
        got = report[f]
        assert got.copies == len(g)
        assert got.objects == len({(r.bucket, r.object_name) for r in g})
        assert got.first_arrival == min(r.landed_at for r in g)
        assert got.last_arrival == max(r.landed_at for r in g)
        admitted, last = 0, None
        for t in sorted({r.landed_at for r in g}):
            if last is None or (t - last).total_seconds() >= 60:
                admitted, last = admitted + 1, t
        assert got.admitted == admitted


def test_approximate_distinct_counts_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact_users = dict(con.execute(
        f"WITH t AS ({sql.TYPED_TRANSACTIONS}) SELECT CAST(transaction_time AS DATE), count(DISTINCT user_id) FROM t GROUP BY 1"
    ).fetchall())
    for r in transactions.approx_distinct_users_daily(spark, sf001).collect():
        assert abs(r.users_est - exact_users[r.day]) <= 0.05 * exact_users[r.day]
    exact_prints = defaultdict(set)
    for r in ticks.fingerprint_records(spark, sf001).collect():
        exact_prints[r.ticker].add(r.fingerprint)
    for r in ticks.approx_distinct_fingerprints(spark, sf001).collect():
        assert abs(r.distinct_est - len(exact_prints[r.ticker])) <= 0.05 * len(exact_prints[r.ticker])


def test_approximate_quantiles_within_rank_error(spark, sf001):
    prices = defaultdict(list)
    for r in ticks.ingest_ticks_timed(spark, sf001).collect():
        prices[(r.ticker, r.ts.date())].append(r.price)
    for r in ticks.approx_price_quantiles(spark, sf001).collect():
        values = sorted(prices[(r.Ticker, r.day)])
        n = len(values)
        assert r.ticks == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got or (math.isnan(v) and math.isnan(got))]
            allowed = max(1.0, 0.01 * n)
            assert any(abs(rank - q * n) <= allowed for rank in ranks), (r, q, ranks)


def test_masking_by_reader(spark, sf001):
    viewers = [r.viewer for r in spark.read.parquet(f"{sf001}/pan_viewers.parquet").collect()]
    accepted = {(r.bucket, r.object_name, r.line_no): r.Card_Number for r in cards.accepted_records(spark, sf001).collect()}
    for reader in [viewers[0], viewers[0].upper(), viewers[0] + " ", "nobody"]:
        masked = cards.mask_card_number(spark, sf001, reader).collect()
        assert len(masked) == len(accepted)
        for r in masked:
            expected = accepted[(r.bucket, r.object_name, r.line_no)] if reader in viewers else None
            assert r.Card_Number == expected
    hidden = cards.masked_dead_letters(spark, sf001, "nobody")
    assert hidden.filter(F.col("Card_Number").isNotNull() | F.col("CVV").isNotNull()).count() == 0


def test_dead_letters_never_expose_numbers(spark, sf001):
    dead = cards.dead_letter_records(spark, sf001).collect()
    stages = {(r.bucket, r.object_name, r.line_no): r.stage for r in cards.route_valid_invalid(spark, sf001).collect()}
    assert len(dead) == sum(1 for s in stages.values() if s)
    for r in dead:
        assert r.stage == stages[(r.bucket, r.object_name, r.line_no)] and r.error and r.card_valid is False
        for secret in (r.Card_Number, r.CVV):
            if secret:
                assert secret not in r.error


def test_tick_anomaly_baselines_by_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = ticks.ingest_ticks_timed(spark, folder).collect()
    by_ticker = defaultdict(list)
    for r in rows:
        by_ticker[r.ticker].append((r.ts, r.price))
    scored = ticks.tick_price_anomalies(spark, folder).collect()
    assert len(scored) == len(rows)
    for r in scored:
        history = [p for t, p in by_ticker[r.Ticker] if 0 < (r.ts - t).total_seconds() <= 3600]
        assert r.baseline_ticks == len(history)
        if history:
            mean = sum(history) / len(history)
            std = math.sqrt(sum((p - mean) ** 2 for p in history) / len(history))
            assert abs(r.baseline_mean - mean) <= 1e-9 * max(1.0, abs(mean))
            assert abs(r.baseline_std - std) <= 1e-6 * max(1.0, std)
            flagged = len(history) >= 5 and (abs(r.price - mean) > 6 * std if std > 0 else r.price != mean)
            assert r.is_anomaly == flagged
        else:
            assert not r.is_anomaly


def test_amount_scores_follow_their_model(spark, sf001):
    out = transactions.transaction_amount_anomalies(spark, sf001).collect()
    assert len(out) == transactions.ingest_transactions(spark, sf001).count()
    for r in out:
        if r.score is not None and r.expected_amount is not None:
            assert r.is_anomaly == (r.score > 3.5)
        assert r.model in ("user", "currency")
    assert sum(r.is_anomaly for r in out) <= 0.03 * len(out)
