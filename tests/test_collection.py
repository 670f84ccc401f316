"""Collection of bars for gated slots and target assets, and the master schedule."""

import datetime as dt
import json

from tickbar.operators.grid import with_slot
from tickbar.plans.collection import collect_bars
from tickbar.plans.dimensions import schedule_master_snapshots

# Responses, listings and runs below are made up for the tests.
RESP = "response_id bigint, asset_code string, slot timestamp_ntz, attempt int, requested_at timestamp_ntz, body string, error string"
PAGES = "page_id bigint, fetched_at timestamp_ntz, page int, body string, error string"
RUN_TIME = dt.datetime(2026, 3, 16)


def minute_body(slot):
    t = slot.strftime("%Y%m%d%H%M") + "00"
    return json.dumps({"return_code": 0, "stk_min_pole_chart_qry": [
        {"cntr_tm": t, "open_pric": "10", "high_pric": "11", "low_pric": "9", "cur_prc": "10", "trde_qty": "5"}]})


def listing(records):
    return json.dumps({"return_code": 0, "list": records})


def test_targets_gates_and_types(spark):
    day = dt.date(2024, 1, 2)
    s1, s2, s3 = dt.datetime(2024, 1, 2, 9, 5), dt.datetime(2024, 1, 2, 10, 0), dt.datetime(2024, 1, 2, 15, 25)
    rows, rid = [], 1
    for slot in (s1, s2, s3):
        for code in ("A", "B", "C"):
            rows.append((rid, code, slot, 1, slot, minute_body(slot), None))
            rid += 1
    responses = spark.createDataFrame(rows, RESP)
    calendar = spark.createDataFrame([(day, 1)], "market_date date, is_market_open int")
    pages = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 2, 8, 10), 1, listing([{"code": "A", "name": "a", "kind": "A"}]), None),
        (2, dt.datetime(2024, 1, 2, 9, 30), 1, listing([{"code": "A", "name": "a", "kind": "B"},
                                                         {"code": "B", "name": "b"}]), None),
    ], PAGES)
    universe = spark.createDataFrame([(" A",), ("B",)], "asset_code string")
    out = collect_bars(responses, calendar, pages, universe, RUN_TIME).collect()
    got = sorted((r["slot"].strftime("%H:%M"), r["asset_code"], r["asset_type"], r["market_time"].strftime("%H:%M")) for r in out)
    # 09:05: only A is listed yet (as a stock); 10:00: A is a bond by then and B is listed;
    # 15:25 is the closing-auction skip; C is never in the universe.
    assert got == [("09:05", "A", "STOCK", "09:05"), ("10:00", "A", "BOND", "10:00"), ("10:00", "B", "STOCK", "10:00")]
    assert all(r["created_at"] == RUN_TIME and r["volume"] == 5 for r in out)


def test_master_schedule_takes_the_listing_of_its_window(spark):
    runs = spark.sql(
        "SELECT 1L AS run_id, 'scheduled' AS run_type, TIMESTAMP_LTZ'2024-01-01 23:05:00+00:00' AS interval_start, "
        "TIMESTAMP_LTZ'2024-01-01 23:10:02+00:00' AS started_at "
        "UNION ALL SELECT 2L, 'scheduled', TIMESTAMP_LTZ'2024-01-01 23:10:00+00:00', TIMESTAMP_LTZ'2024-01-01 23:15:01+00:00' "
        "UNION ALL SELECT 3L, 'scheduled', TIMESTAMP_LTZ'2024-01-01 23:15:00+00:00', TIMESTAMP_LTZ'2024-01-01 23:20:01+00:00' "
    )
    calendar = spark.createDataFrame([(dt.date(2024, 1, 2), 1)], "market_date date, is_market_open int")
    pages = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 2, 8, 10, 5), 1, listing([{"code": "A", "name": "a"}]), None),
        (2, dt.datetime(2024, 1, 2, 8, 10, 9), 1, listing([{"code": "A", "name": "a"}, {"code": "B", "name": "b"}]), None),
        (3, dt.datetime(2024, 1, 2, 8, 15, 0), 1, None, "timeout"),
    ], PAGES)
    universe = spark.createDataFrame([("B",)], "asset_code string")
    decisions, snaps = schedule_master_snapshots(with_slot(runs), calendar, pages, universe)
    reasons = {r["run_id"]: (r["allowed"], r["reason"]) for r in decisions.collect()}
    assert reasons[1] == (True, "asset_master_schedule_0810")
    assert reasons[2] == (False, "asset_master_already_updated_today")
    assert reasons[3] == (False, "asset_master_already_updated_today")
    got = sorted((r["run_id"], r["asset_code"], r["is_target"], r["updated_at"]) for r in snaps.collect())
    assert got == [(1, "A", 0, dt.datetime(2024, 1, 2, 8, 10)), (1, "B", 1, dt.datetime(2024, 1, 2, 8, 10))]


def test_run_times_do_not_shift_with_session_zone(spark):
    from tickbar.operators.keyed import list_rows

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        test_targets_gates_and_types(spark)
        t = dt.datetime(2024, 3, 10, 2, 30)  # inside New York's spring-forward gap
        schema = "asset_type string, asset_code string, market_time timestamp_ntz, created_at timestamp_ntz"
        df = spark.createDataFrame([("STOCK", "A", t, None), ("STOCK", "A", t - dt.timedelta(minutes=5), None)], schema)
        got = [r["market_time"] for r in list_rows(df, "A", t).collect()]
        assert got == [t]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
