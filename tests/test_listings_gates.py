"""Listings to the asset master, and the schedule gates."""

import datetime as dt
import json

from tickbar.operators import gates as G
from tickbar.operators import master as M
from tickbar.operators.cleaning import select_targets

# Listing pages, codes and refresh times below are made up for the tests.
PAGES = "page_id bigint, fetched_at timestamp_ntz, page int, body string, error string"


def listing(records):
    return json.dumps({"return_code": 0, "list": records})


def test_listing_records_and_flags(spark):
    recs = [
        {"code": " 000010", "name": "Alpha", "kind": "A"},
        {"stk_cd": "0001Z0", "stk_nm": "Beta", "kind": "b"},
        {"code": "000030", "name": "Gamma", "kind": "B", "marketName": "x-etf"},
        {"code": "", "stk_cd": "000040", "name": "Delta", "kind": "Q"},
        {"code": " ", "stk_cd": "000050", "name": "Epsilon"},
        {"code": "000060"},
        7,
    ]
    t = dt.datetime(2024, 1, 2, 8, 10)
    pages = spark.createDataFrame([(1, t, 1, listing(recs), None)], PAGES)
    universe = spark.createDataFrame([(" 000010 ",), ("0001Z0",), ("",), (None,), ("0001Z0",)], "asset_code string")
    snap = M.master_snapshot(pages, universe, dt.datetime(2024, 1, 2, 8, 11))
    got = sorted((r["asset_code"], r["asset_type"], r["is_target"]) for r in snap.collect())
    assert got == [("000010", "STOCK", 1), ("000030", "ETF", 0), ("000040", "STOCK", 0), ("0001Z0", "BOND", 1)]
    summary = M.snapshot_summary(pages, universe).collect()[0]
    assert (summary["fetched"], summary["prepared"], summary["skipped"], summary["targets"]) == (6, 4, 2, 2)
    targets = [tuple(r) for r in select_targets(snap).collect()]
    assert targets == [("STOCK", "000010"), ("BOND", "0001Z0")]


def test_empty_master_is_an_error(spark):
    empty = spark.createDataFrame([], "asset_type string, asset_code string, asset_name string, is_tradable int, is_target int, created_at timestamp_ntz, updated_at timestamp_ntz")
    try:
        select_targets(empty)
    except ValueError:
        return
    raise AssertionError("expected an error for an empty master")


def _calendar(spark):
    rows = [(dt.date(2024, 1, 2), 1), (dt.date(2024, 1, 1), 0)]
    return spark.createDataFrame(rows, "market_date date, is_market_open int")


def _slots(spark, times):
    return spark.createDataFrame([(i, t) for i, t in enumerate(times)], "run_id bigint, slot timestamp_ntz")


def d(h, m, day=2):
    return dt.datetime(2024, 1, day, h, m)


def test_session_gate_reasons(spark):
    cases = {
        None: "missing_schedule_slot",
        d(9, 0, 3): "missing_calendar_row",
        d(9, 0, 1): "not_a_trading_day",
        d(8, 55): "outside_market_window",
        d(15, 35): "outside_market_window",
        d(9, 0): "market_window",
        d(15, 20): "market_window",
        d(15, 30): "market_window",
        d(15, 21): "closing_duplicate_window_1521_1529",
        d(15, 25): "closing_duplicate_window_1521_1529",
        d(15, 29): "closing_duplicate_window_1521_1529",
    }
    out = G.session_gate(_slots(spark, list(cases)), _calendar(spark)).collect()
    for r in out:
        assert r["reason"] == cases[r["slot"]], r
        assert r["allowed"] == (r["reason"] == "market_window")


def test_refresh_and_freshness_gates(spark):
    cal = _calendar(spark)
    stale = spark.createDataFrame([(d(23, 59, 1) + dt.timedelta(seconds=59),)], "refreshed_at timestamp_ntz")
    fresh = spark.createDataFrame([(d(0, 0),)], "refreshed_at timestamp_ntz")
    none = spark.createDataFrame([], "refreshed_at timestamp_ntz")

    def due(times, refreshes):
        return {r["slot"]: (r["allowed"], r["reason"]) for r in G.refresh_due_gate(_slots(spark, times), cal, refreshes).collect()}

    assert due([d(8, 10)], fresh)[d(8, 10)] == (True, "asset_master_schedule_0810")
    assert due([d(8, 10)], stale)[d(8, 10)] == (True, "asset_master_schedule_0810")
    assert due([d(8, 15), d(8, 55)], stale) == {
        d(8, 15): (True, "asset_master_retry_before_0900"), d(8, 55): (True, "asset_master_retry_before_0900")}
    assert due([d(8, 15)], none)[d(8, 15)] == (True, "asset_master_retry_before_0900")
    assert due([d(8, 15)], fresh)[d(8, 15)] == (False, "asset_master_already_updated_today")
    assert due([d(8, 5), d(9, 0)], fresh) == {
        d(8, 5): (False, "outside_asset_master_window"), d(9, 0): (False, "outside_asset_master_window")}

    def fr(times, refreshes):
        return {r["slot"]: (r["allowed"], r["reason"]) for r in G.freshness_gate(_slots(spark, times), refreshes).collect()}

    assert fr([d(8, 55)], fresh)[d(8, 55)] == (False, "before_ohlcv_window_0900")
    assert fr([d(9, 0)], none)[d(9, 0)] == (False, "no_asset_master_rows")
    assert fr([d(9, 0)], stale)[d(9, 0)] == (False, "asset_master_stale")
    assert fr([d(9, 0)], fresh)[d(9, 0)] == (True, "asset_master_updated_today")


def test_last_refresh_never_leaks_backwards(spark):
    refreshes = spark.createDataFrame(
        [(d(8, 10, 1),), (d(8, 12),), (d(8, 12),), (d(10, 0),)], "refreshed_at timestamp_ntz"
    )
    slots = _slots(spark, [d(8, 0, 1), d(8, 10, 1), d(9, 0), d(8, 11), d(12, 0), None])
    got = {r["slot"]: r["last_refresh"] for r in G.with_last_refresh(slots, refreshes).collect()}
    assert got == {
        d(8, 0, 1): None, d(8, 10, 1): d(8, 10, 1), d(9, 0): d(8, 12), d(8, 11): d(8, 10, 1),
        d(12, 0): d(10, 0), None: None,
    }
