"""Snapshot replacement keeps the stored rows when the new snapshot is empty."""

import datetime as dt
import json

import pytest

from tickbar.plans.dimensions import refresh_asset_master, replace_calendar
from tickbar.store import EmptySnapshotError, TableStore

# Pages and sessions below are made up for the tests.
PAGES = "page_id bigint, fetched_at timestamp_ntz, page int, body string, error string"


def test_calendar_replacement(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    old = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 1, "09:00:00", None, None)],
        "market_date date, is_market_open int, market_open_time string, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    store.replace("market_calendar", old)
    sessions = spark.createDataFrame(
        [(dt.date(2026, 3, 3), dt.datetime(2026, 3, 3, 9, 0), dt.datetime(2026, 3, 3, 15, 30)),
         (dt.date(2026, 11, 19), dt.datetime(2026, 11, 19, 10, 0), dt.datetime(2026, 11, 19, 16, 30))],
        "market_date date, open_at timestamp_ntz, close_at timestamp_ntz",
    )
    as_of = dt.datetime(2026, 3, 16)
    stored = replace_calendar(spark, store, sessions, dt.date(2026, 3, 2), as_of)
    rows = {r["market_date"]: r for r in stored.collect()}
    assert len(rows) == 1461 and dt.date(2020, 1, 1) not in rows
    assert min(rows) == dt.date(2025, 1, 1) and max(rows) == dt.date(2028, 12, 31)
    assert rows[dt.date(2026, 3, 3)]["market_open_time"] == "09:00:00"
    assert rows[dt.date(2026, 11, 19)]["market_open_time"] == "10:00:00"
    assert rows[dt.date(2026, 3, 4)]["is_market_open"] == 0 and rows[dt.date(2026, 3, 4)]["market_open_time"] is None
    assert rows[dt.date(2026, 3, 3)]["created_at"] == as_of
    assert not store.replace_or_keep("market_calendar", stored.limit(0))
    assert store.read("market_calendar").count() == 1461


def test_empty_master_snapshot_keeps_stored_master(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    universe = spark.createDataFrame([("A",)], "asset_code string")
    good = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 2, 8, 10), 1, json.dumps({"return_code": 0, "list": [{"code": "A", "name": "a"}]}), None)], PAGES
    )
    first = refresh_asset_master(store, good, universe, dt.datetime(2024, 1, 2, 8, 11)).collect()
    assert [(r["asset_code"], r["is_target"], r["is_tradable"]) for r in first] == [("A", 1, 1)]
    failed = spark.createDataFrame([(2, dt.datetime(2024, 1, 3, 8, 10), 1, None, "timeout")], PAGES)
    with pytest.raises(EmptySnapshotError):
        refresh_asset_master(store, failed, universe, dt.datetime(2024, 1, 3, 8, 11))
    kept = store.read("asset_master").collect()
    assert [(r["asset_code"], r["updated_at"]) for r in kept] == [("A", dt.datetime(2024, 1, 2, 8, 11))]


def test_store_tables_outlive_the_store_object(spark, tmp_path):
    root = str(tmp_path / "shared")
    first = TableStore(spark, root)
    rows = spark.createDataFrame([(dt.date(2024, 1, 2), 1), (dt.date(2024, 1, 3), 2)], "partition_date date, v int")
    first.create_partitioned("t", rows)
    second = TableStore(spark, root)
    assert second.exists("t") and second.read("t").count() == 2
    spark.sql(f"DROP TABLE {second.table('t')}")
    third = TableStore(spark, root)
    assert sorted(r["v"] for r in third.read("t").collect()) == [1, 2]
    assert sorted(r["partition_date"].day for r in third.partitions("t").collect()) == [2, 3]


def test_every_accepted_master_is_kept(spark, tmp_path):
    """Two mornings list different assets; a third fetch fails and the schedule keeps the second master."""
    from tickbar.plans.dimensions import run_asset_master_schedule

    store = TableStore(spark, str(tmp_path / "store"))
    days = [dt.datetime(2026, 3, d, 8, 10) for d in (3, 4, 5)]
    page = lambda code: json.dumps({"return_code": 0, "list": [{"code": code, "name": code}]})
    pages = spark.createDataFrame(
        [(1, days[0], 1, page("A"), None), (2, days[1], 1, page("B"), None), (3, days[2], 1, None, "timeout")], PAGES
    )
    runs = spark.createDataFrame([(i, d) for i, d in enumerate(days, 1)], "run_id bigint, slot timestamp_ntz")
    runs = runs.selectExpr("run_id", "'scheduled' as run_type", "slot", "slot as started_at", "slot as interval_start")
    calendar = spark.createDataFrame([(d.date(), 1, "09:00:00") for d in days], "market_date date, is_market_open int, market_open_time string")
    run_asset_master_schedule(store, runs, calendar, pages, spark.createDataFrame([("A",)], "asset_code string"))
    versions = {(r.run_id, r.asset_code, r.is_target) for r in store.read("asset_master_versions").collect()}
    assert versions == {(1, "A", 1), (2, "B", 0)}
    assert [(r.asset_code, r.updated_at) for r in store.read("asset_master").collect()] == [("B", days[1])]
