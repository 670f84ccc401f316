"""Backfill plans, delays, listings, feed comparison, performance and typed entities."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import norm, rows_of
from tickbar import jobs
from tickbar.functions.times import iso_time
from tickbar.operators.grid import schedule_delays
from tickbar.operators.listing import Listing, answer_listings
from tickbar.operators.performance import performance_mart
from tickbar.sources.entities import load_reference_tables

LABELS = [*range(540, 921, 5), 930]


def test_backfill_plan_equals_a_plain_greedy_plan(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    times = defaultdict(set)
    for code, at in spark.read.parquet(f"{folder}/bar_history.parquet").select("asset_code", "market_time").collect():
        times[code].add(at)
    first = min(min(t) for t in times.values()).date()
    last = max(max(t) for t in times.values()).date()
    calendar = spark.read.parquet(f"{folder}/market_calendar.parquet").where("is_market_open = 1")
    days = {r["market_date"] for r in calendar.collect() if first <= r["market_date"] <= last}
    want = set()
    for code, have in times.items():
        for day in days:
            midnight = dt.datetime.combine(day, dt.time())
            left = [m for m in LABELS if midnight + dt.timedelta(minutes=m) not in have]
            while left:
                slot = max(m for m in LABELS if m - 30 <= left[0])
                got = [m for m in left if slot - 30 <= m <= slot]
                left = [m for m in left if m not in got]
                want.add((code, midnight + dt.timedelta(minutes=slot), len(got)))
    rows = [tuple(r) for r in jobs.plan_backfill(spark, folder).collect()]
    assert len(rows) == len(want) > 0
    assert set(rows) == want


def test_schedule_delays_against_all_pairs(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2026-03-0{text}+00:00")
    runs = [
        (1, at("3T00:00:00"), at("3T00:05:10")),
        (2, at("3T00:05:00"), at("3T00:04:00")),
        (3, at("3T00:10:00"), at("3T00:15:00")),
        (4, None, at("3T05:07:41")),
        (5, at("2T00:00:00"), at("4T00:00:00")),
        (6, at("3T00:10:00"), at("3T00:16:00")),
    ]
    df = spark.createDataFrame(runs, "run_id long, interval_start timestamp, started_at timestamp")
    got = {r["run_id"]: r for r in schedule_delays(df).collect()}
    assert got[4]["slot"] == got[4]["started_slot"] == dt.datetime(2026, 3, 3, 14, 5)
    assert got[2]["minutes_late"] == -10 and got[3]["minutes_late"] == 0
    start = {r[0]: r[2] for r in runs}
    for n, row in got.items():
        assert row["overtaken"] == any(o["slot"] > row["slot"] and start[m] < start[n] for m, o in got.items())


def test_listings_filter_order_limit_and_rank(spark):
    rows = [("a", 3), ("b", None), ("a", 1), (None, 2), ("x' OR '1'='1", 9), ("a", 3)]
    df = spark.createDataFrame(rows, "code string, n int")
    asked = {
        1: Listing(),
        2: Listing(where=(("code", "=", "a"), ("n", ">=", 2))),
        3: Listing(order=(("n", True),), limit=3),
        4: Listing(order=(("n", False), ("code", True))),
        5: Listing(where=(("code", "=", "x' OR '1'='1"),), limit=10),
    }
    got = defaultdict(list)
    for request, rank, *row in answer_listings(df, asked).collect():
        got[request].append((rank, *row))
    assert sorted(got[1], key=repr) == sorted([(None, *r) for r in rows], key=repr)
    assert got[2] == [(None, "a", 3)] * 2
    assert sorted(got[3]) == [(1, "x' OR '1'='1", 9), (2, "a", 3), (3, "a", 3)]
    assert sorted(got[4]) == [
        (1, "a", 1), (2, None, 2), (3, "a", 3), (4, "a", 3), (5, "x' OR '1'='1", 9), (6, "b", None)
    ]
    assert got[5] == [(None, "x' OR '1'='1", 9)]


def test_feed_comparison_covers_both_feeds(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    polled, slots = {}, {}
    for r in jobs.collect_bars(spark, folder).collect():
        key = (r["asset_code"], r["market_time"])
        if key not in slots or r["slot"] > slots[key]:
            slots[key] = r["slot"]
            polled[key] = tuple(r[c] for c in ("open_price", "high_price", "low_price", "close_price", "volume"))
    pushed = {
        (r["asset_code"], r["market_time"]): tuple(
            r[c] for c in ("open_price", "high_price", "low_price", "close_price", "volume")
        )
        for r in jobs.resample_ohlcv(spark, folder).collect()
    }
    want = []
    for key in polled.keys() | pushed.keys():
        a, b = polled.get(key), pushed.get(key)
        status = "pushed_only" if a is None else "polled_only" if b is None else "equal" if a == b else "different"
        want.append((*key, status, *((b[3] - a[3], b[4] - a[4]) if a and b else (None, None))))
    assert rows_of(jobs.reconcile_feeds(spark, folder)) == sorted((norm(r) for r in want), key=repr)


def test_performance_counts_each_trade_once(spark):
    t = lambda day, hour=10: dt.datetime(2026, 3, day, hour)
    history = spark.createDataFrame(
        [("A", t(3, 9), 90.0, t(3)), ("A", t(3, 15), 100.0, t(3)), ("A", t(4, 15), 110.0, t(4)), ("A", t(4, 16), 0.0, t(4))],
        "asset_code string, market_time timestamp_ntz, close_price double, created_at timestamp_ntz",
    )
    trades = spark.createDataFrame(
        [
            (1, " A", "buy", 10, 95.0, t(3)), (1, " A", "buy", 10, 95.0, t(3)), (2, "A", "SELL", 4, 105.0, t(4)),
            (3, "A", "BUY", 0, 1.0, t(4)), (4, "A", "BUY", 5, None, t(4)), (5, "B", "SELL", 1, 7.0, t(4)),
        ],
        "trade_id long, asset_code string, side string, quantity long, price double, traded_at timestamp_ntz",
    )
    assert rows_of(performance_mart(history, trades)) == [
        ("A", dt.date(2026, 3, 3), 100.0, None, 1, 10, 0, 10, 50.0),
        ("A", dt.date(2026, 3, 4), 110.0, 0.1, 1, 0, 4, 6, 130.0),
        ("B", dt.date(2026, 3, 4), None, None, 1, 0, 1, -1, None),
    ]


@pytest.mark.parametrize(
    "text, want",
    [
        ("2025-12-08", "2025-12-08T00:00:00"), ("20251208", "2025-12-08T00:00:00"),
        ("2025-12-08T02", "2025-12-08T02:00:00"), ("20251208T021530", "2025-12-08T02:15:30"),
        ("2025-12-08 02:15", "2025-12-08T02:15:00"), ("2025-12-08T02:15:30.1234567", "2025-12-08T02:15:30.123456"),
        ("2025-12-08T02:15:30+00", "2025-12-08T11:15:30"), ("2025-12-08T02:15Z", "2025-12-08T11:15:00"),
        ("2025-12-08T02:15:30-05:30", "2025-12-08T16:45:30"), ("2025-12-08T02:15:30+99:99", None),
        ("2025-1208", None), ("2025-02-29", None), ("2025-12-08T24:61", None), ("", None), ("soon", None),
    ],
)
def test_iso_times(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(iso_time(F.col("t"))).first()[0]
    assert got == (want and dt.datetime.fromisoformat(want))


def test_reference_tables_have_typed_columns(spark):
    docs = spark.createDataFrame(
        [
            (1, "asset", "p", '{"id":"1","source":"s","name":" n ","ticker":"t","type":"x","details":{"a":1},'
                              '"created_datetime":"2025-12-08T00:00:00Z","listed_datetime":""}'),
            (2, "ohlcv", "p", '{"open":1,"high":"2","low":1.5,"close":null,"volume":10,"datetime":"soon"}'),
            (3, "theme", "p", '{"id":"1","source":"s","name":"n","description":null,"details":null}'),
            (4, "theme", "p", '{"id":"1"}'),
        ],
        "doc_id long, entity_type string, path string, body string",
    )
    got = {r["doc_id"]: r for r in load_reference_tables(docs).collect()}
    assert set(got) == {1, 2, 3}
    asset, bar, theme = got[1], got[2], got[3]
    assert (asset["name"], asset["description"], asset["region"], asset["details"]) == (" n ", "", "", '{"a":1}')
    assert asset["created_datetime"] == dt.datetime(2025, 12, 8, 9) and asset["listed_datetime"] is None
    assert (bar["open"], bar["high"], bar["low"], bar["close"], bar["volume"]) == (1.0, None, 1.5, None, 10.0)
    assert bar["datetime"] is None and bar["asset_id"] == "" and bar["id"] is None
    assert theme["description"] is None and theme["details"] is None
