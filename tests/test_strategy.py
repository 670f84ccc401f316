"""Backtest, price ranges, matched trades and the repaired history, against plain versions."""

import datetime as dt
from collections import defaultdict, deque

import pytest

from tests.helpers import norm
from tickbar import jobs
from tickbar.operators.backtest import backtest_signals
from tickbar.operators.forecast import forecast_bands
from tickbar.operators.positions import match_trades
from tickbar.operators.quality import dq_gate
from tickbar.operators.signals import latest_bars, signalled_bars


def history(spark, data_dir, folder="sf0.01"):
    return spark.read.parquet(f"{data_dir}/{folder}/bar_history.parquet")


def by_asset(rows):
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["asset_code"], r["market_time"])):
        out[r["asset_code"]].append(r)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_equals_a_bar_by_bar_replay(spark, data_dir, folder):
    bars = history(spark, data_dir, folder)
    want = []
    for code, rows in by_asset(signalled_bars(latest_bars(bars), 10, 1.5).collect()).items():
        held = None
        for bar, nxt in zip(rows, rows[1:]):
            price = nxt["open_price"] if (nxt["open_price"] or 0) > 0 else nxt["close_price"]
            if bar["signal"] == "buy" and held is None:
                held = (nxt["market_time"], price)
            elif bar["signal"] == "sell" and held:
                want.append((code, *held, nxt["market_time"], price, price / held[1] - 1))
                held = None
        if held:
            want.append((code, *held, None, None, rows[-1]["close_price"] / held[1] - 1))
    got = backtest_signals(bars, 10, 1.5).collect()
    assert len(want) > 20
    assert sorted(map(norm, got), key=repr) == sorted(map(norm, want), key=repr)


def test_ranges_hold_closes_and_beat_one_fixed_width(spark, data_dir):
    bars = history(spark, data_dir, "sf0.1")
    rows = forecast_bands(bars).collect()
    closes = {(r["asset_code"], r["market_time"]): r["close_price"] for r in latest_bars(bars).collect()}
    first = min(t for _, t in closes).date()
    assert len(rows) == sum(t.date() > first for _, t in closes)
    assert all(0 < r["lower"] <= r["upper"] for r in rows)
    hits, moves = defaultdict(list), []
    for r in rows:
        later = closes.get((r["asset_code"], r["market_time"] + dt.timedelta(minutes=30)))
        if later:
            hits[r["asset_code"]].append(r["lower"] <= later <= r["upper"])
            moves.append(abs(later / r["close_price"] - 1))
    held = sum(map(sum, hits.values()))
    assert 0.8 <= held / len(moves) <= 0.97
    assert all(sum(h) >= 0.6 * len(h) for h in hits.values() if len(h) >= 100)
    widths = sorted((r["upper"] - r["lower"]) / r["close_price"] for r in rows)
    assert widths[len(widths) // 2] <= 2 * sorted(moves)[held - 1]


def test_later_bars_change_no_range(spark, data_dir):
    bars = history(spark, data_dir)
    cut = dt.datetime(2026, 3, 3, 11, 0)
    early = {tuple(r) for r in forecast_bands(bars.where(bars.market_time <= cut)).collect()}
    assert early and early == {tuple(r) for r in forecast_bands(bars).collect() if r["market_time"] <= cut}


def plain_matches(rows):
    """Share by share, with one queue per side."""
    trades = {}
    for t in rows:
        if t["quantity"] and t["price"] is not None and t["asset_code"] and t["side"]:
            trades[t["trade_id"]] = t
    queues = defaultdict(lambda: {"BUY": deque(), "SELL": deque()})
    for t in sorted(trades.values(), key=lambda t: (t["traded_at"], t["trade_id"])):
        queues[t["asset_code"].strip()][t["side"].upper()].extend([t["trade_id"]] * t["quantity"])
    out = defaultdict(int)
    for code, q in queues.items():
        for n in range(max(len(q["BUY"]), len(q["SELL"]))):
            out[code, q["BUY"][n] if n < len(q["BUY"]) else None, q["SELL"][n] if n < len(q["SELL"]) else None] += 1
    want = set()
    for (code, b, s), n in out.items():
        buy, sell = trades.get(b), trades.get(s)
        if buy and sell:
            first = (buy["traded_at"], b) < (sell["traded_at"], s)
            profit = round(n * (sell["price"] - buy["price"]), 6)
            want.add((code, b, s, "long" if first else "short", n, profit, max(buy["traded_at"], sell["traded_at"])))
        else:
            want.add((code, b, s, "long" if buy else "short", n, None, None))
    return want


@pytest.mark.parametrize("block", [7, 1 << 18])
def test_matches_equal_share_by_share_queues(spark, data_dir, block):
    trades = spark.read.parquet(f"{data_dir}/sf0.01/trades.parquet")
    got = [tuple(r) for r in match_trades(trades, block).collect()]
    want = plain_matches(trades.collect())
    assert len(got) == len(want) > 1000
    assert {(*r[:5], None if r[5] is None else round(r[5], 6), r[6]) for r in got} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_history_passes_the_gate_and_stays(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    bars = history(spark, data_dir, folder)
    repaired = jobs.repair_history(spark, root)
    assert all(r["passed"] for r in dq_gate(repaired, spark.read.parquet(f"{root}/market_calendar.parquet")).collect())
    key = lambda r: (r["asset_type"], r["asset_code"], r["market_time"])
    good = lambda r: (r["close_price"] or 0) > 0 and (r["volume"] is None or r["volume"] >= 0)
    got = {key(r): r for r in repaired.collect()}
    versions = defaultdict(list)
    for r in bars.collect():
        versions[key(r)].append(r)
    polled, pushed = {}, {}
    for r in sorted(jobs._collected(spark, root, jobs.RUN_TIME).collect(), key=lambda r: r["slot"]):
        polled[r["asset_code"], r["market_time"]] = r
    for r in jobs.resample_ohlcv(spark, root).collect():
        pushed[r["asset_code"], r["market_time"]] = r
    sources = set()
    for k, rows in versions.items():
        fits = [r for r in rows if good(r)] if k[1] and k[2] else []
        feeds = [(s, f.get(k[1:])) for s, f in (("polled", polled), ("pushed", pushed))]
        feeds = [(s, r) for s, r in feeds if r and good(r)]
        if fits:
            latest = max(r["created_at"] or dt.datetime.min for r in fits)
            assert got[k]["source"] == "history" and (got[k]["created_at"] or dt.datetime.min) == latest
        elif feeds:
            source, r = feeds[0]
            assert (got[k]["source"], got[k]["close_price"], got[k]["volume"]) == (source, r["close_price"], r["volume"])
        else:
            assert k not in got
        sources.add(got[k]["source"] if k in got else None)
    assert set(got) <= set(versions) and {"history", "polled"} <= sources
