"""Minute-chart responses to bars: dedupe, latest per minute, buckets, failures."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tickbar.operators import bars as B
from tickbar.operators.reports import collection_summary, error_samples
from tickbar.sources.landed import explode_minutes, validate_responses

# All responses below are made up for the tests, including deliberately broken
# bodies (truncated JSON, impossible dates, non-object elements).
SLOT = dt.datetime(2024, 1, 2, 9, 10)
SCHEMA = "response_id bigint, asset_code string, slot timestamp_ntz, attempt int, requested_at timestamp_ntz, body string, error string"


def rec(t, o, h, lo, c, v):
    r = {"cntr_tm": t, "cur_prc": c, "trde_qty": v}
    if o is not None:
        r["open_pric"] = o
    if h is not None:
        r["high_pric"] = h
    if lo is not None:
        r["low_pric"] = lo
    return r


def worked_body():
    records = [
        rec("20240102091000", "+106", "+108", "+105", "+107", "10"),
        rec("20240102090600", "-104", "-106", "-103", "-105", "1,000"),
        rec("20240102090500", "103", "104", "102", "104", "5"),
        rec("20240102090500", "900", "900", "900", "900", "900"),
        rec("20240102090100", "800", "800", "800", "800", "800"),
        rec("20240102090130", None, None, "", "-101", "7"),
        rec("20240102090000", "100", "100", "99", "100", "50"),
        rec("0901", "1", "1", "1", "1", "1"),
        rec("20240102091100", "700", "700", "700", "700", "700"),
        7,
    ]
    return json.dumps({"return_code": 0, "stk_min_pole_chart_qry": records})


def responses(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_worked_bars(spark):
    df = responses(spark, [(1, "A", SLOT, 1, SLOT, worked_body(), None)])
    o = B.chosen_outcomes(df).collect()[0]
    got = {b["label"].strftime("%H:%M"): b for b in o["bars"]}
    assert got["09:00"]["status"] == "bar"
    assert [got["09:00"][c] for c in B.BAR_COLUMNS] == [100, 100, 99, 100, 50]
    assert [got["09:05"][c] for c in B.BAR_COLUMNS] == [101, 104, 101, 104, 12]
    assert [got["09:10"][c] for c in B.BAR_COLUMNS] == [104, 108, 103, 107, 1010]
    missing = sorted(k for k, b in got.items() if b["status"] == "missing")
    assert missing == ["08:40", "08:45", "08:50", "08:55"]
    mb = B.missing_bars(df).select(F.date_format("label", "HH:mm").alias("l")).collect()
    assert sorted(r["l"] for r in mb) == missing


def test_dedupe_and_latest(spark):
    df = responses(spark, [(1, "A", SLOT, 1, SLOT, worked_body(), None)])
    dd = sorted(r["pos"] for r in B.dedupe_quotes(df).collect())
    assert dd == [0, 1, 2, 4, 5, 6, 8]
    lp = {r["minute"].strftime("%H:%M"): r["pos"] for r in B.latest_per_minute(df).collect()}
    assert lp == {"09:10": 0, "09:06": 1, "09:05": 2, "09:01": 5, "09:00": 6, "09:11": 8}
    ex = explode_minutes(df).collect()
    assert sorted(r["pos"] for r in ex) == list(range(9))


def test_partial_failure_counts(spark):
    empty = json.dumps({"return_code": 0, "stk_min_pole_chart_qry": []})
    yesterday = json.dumps({"return_code": 0, "output": [rec("20240101150000", "1", "1", "1", "1", "1")]})
    bad_month = json.dumps({"return_code": 0, "stk_min_pole_chart_qry": [rec("20241302090100", "1", "1", "1", "1", "1")]})
    rows = [
        (1, "A", SLOT, 1, SLOT, worked_body(), None),
        (2, "B", SLOT, 1, SLOT, None, "timeout"),
        (3, "B", SLOT, 2, SLOT, None, "timeout"),
        (4, "C", SLOT, 1, SLOT, empty, None),
        (5, "D", SLOT, 1, SLOT, yesterday, None),
        (6, "E", SLOT, 1, SLOT, bad_month, None),
    ]
    df = responses(spark, rows)
    outcomes = B.chosen_outcomes(df)
    s = collection_summary(outcomes, df.select("slot")).collect()[0].asDict()
    assert s == {
        "slot": SLOT, "targets": 5, "assets_with_rows": 1, "bars": 3, "bars_per_asset": 7,
        "no_row": 2, "fetch_errors": 2, "parse_errors": 0, "missing_slots": 11,
    }
    iso = {r["asset_code"]: (r["status"], r["response_id"], r["error"]) for r in B.isolate_failures(df).collect()}
    assert iso["B"] == ("failed", 3, "timeout")
    assert iso["E"] == ("failed", 6, "invalid_time")
    assert iso["A"] == ("ok", 1, None)
    samples = {(r["kind"], r["rank"]): r["text"] for r in error_samples(outcomes).collect()}
    assert samples[("fetch_error", 1)] == "B: timeout"
    assert samples[("fetch_error", 2)] == "E: invalid_time"
    assert samples[("missing", 1)] == "A=08:55,08:50,08:45,08:40"
    assert samples[("missing", 2)].startswith("D=09:10,09:05")


def test_first_successful_attempt_wins(spark):
    rows = [
        (10, "A", SLOT, 1, SLOT, "{bad", None),
        (11, "A", SLOT, 2, SLOT, worked_body(), None),
        (12, "A", SLOT, 3, SLOT, worked_body(), None),
    ]
    iso = B.isolate_failures(responses(spark, rows)).collect()[0]
    assert (iso["status"], iso["response_id"]) == ("ok", 11)


def test_validation_reasons(spark):
    bodies = {
        1: ('{"return_code": 0}', None, None),
        2: (None, "boom", "transport_error"),
        3: ("{bad", None, "invalid_json"),
        4: ("[1, 2]", None, "not_object"),
        5: ('{"return_code": "00"}', None, "api_error"),
        6: ('{"return_code": 1}', None, "api_error"),
        7: ('{"return_code": ""}', None, "api_error"),
        8: ('{"return_code": "0"}', None, None),
        9: ('{"return_code": null}', None, None),
        10: ("   ", None, None),
        11: (None, None, None),
        12: ('{"return_code": 0.0}', None, None),
        13: ('{"a": 1, "a": 2}', None, None),
    }
    rows = [(k, "A", SLOT, 1, SLOT, b, e) for k, (b, e, _) in bodies.items()]
    got = {r["response_id"]: r["reason"] for r in validate_responses(responses(spark, rows)).collect()}
    assert got == {k: want for k, (_, _, want) in bodies.items()}


def test_output_list_fallback(spark):
    body = json.dumps({"stk_min_pole_chart_qry": [], "output": [{"cntr_tm": "20240102091000", "cls_prc": "5"}, "x"]})
    df = responses(spark, [(1, "A", SLOT, 1, SLOT, body, None)])
    ex = explode_minutes(df).collect()
    assert [(r["pos"], r["record"]["cls_prc"]) for r in ex] == [(0, "5")]


def test_records_keep_their_text(spark):
    """Nested values and numbers come out as the body writes them, without white space."""
    from tickbar.sources.landed import explode_listings

    record = '{"b": {"z": 1, "a": [2, 1]}, "n": 70100.0, "e": 1E3, "s": " x\\u00e9 ", "t": true, "o": null, "k": 1, "k": "2"}'
    want = {"b": '{"z":1,"a":[2,1]}', "n": "70100.0", "s": " xé ", "t": "true", "o": None, "k": "2"}
    pages = spark.createDataFrame(
        [(1, f'{{"return_code": 0, "list": [7, {record}, "{{}}", [1], null, {{}}]}}'), (2, '{"list": {"a": 1}}')],
        "page_id long, body string",
    ).selectExpr("page_id", "timestamp_ntz'2024-01-02 08:10:00' as fetched_at", "body", "string(null) as error")
    got = [(r.page_id, r.pos, r.record) for r in explode_listings(pages).collect()]
    assert [g[:2] for g in got] == [(1, 1), (1, 5)] and got[1][2] == {}
    assert float(got[0][2].pop("e")) == 1000 and got[0][2] == want
    for body in (f'{{"output": [{record}]}}', f'{{"stk_min_pole_chart_qry": [], "output": [3, {record}]}}',
                 f'{{"stk_min_pole_chart_qry": [{record}], "output": [{{}}]}}'):
        rows = pages.limit(1).selectExpr("page_id as response_id", "'A' as asset_code", "fetched_at as slot", "1 as attempt",
                                         f"'{body}' as body".replace("\\", "\\\\"), "error")
        found = explode_minutes(rows).collect()[0].record
        found.pop("e")
        assert found == want


def test_typed_records_equal_the_members_of_the_parsed_body(spark):
    from tickbar.functions import json as J
    from tickbar.sources.landed import minute_list, with_minute_records, with_validation

    # Made-up bodies, many of them deliberately odd.
    bodies = [
        '{"output":[7,{"cntr_tm":"a","open":1.50}]}',
        '{"output":[{"cntr_tm":20240102090100,"open":{"a":1}},null,{"cntr_tm":null},[1],"x",{"close":true}]}',
        '{"stk_min_pole_chart_qry":[],"output":[{"open":"1","open":"2"}]}',
        '{"stk_min_pole_chart_qry":{"open":"1"},"output":[{"open":"1"}]}',
        '{"output":[{"open":"1"}],"stk_min_pole_chart_qry":[[],{"open":"3"}]}',
        '{"output":[{"OPEN":"1","volume":1e3,"open": -10000000.5,"cntr_tm":20240102090100.0}]}',
        '{"stk_min_pole_chart_qry":0,"output":"abc"}',
        ' {"output":[{"open":-0.0},{}]} ',
    ]
    rows = spark.createDataFrame([(i, b, None) for i, b in enumerate(bodies)], "id int, body string, error string")
    fields = ["cntr_tm", "open", "close", "volume"]
    valid = with_validation(rows)
    members = valid.select("id", J.object_records(minute_list(F.col("_json"))).alias("r")).collect()
    typed = with_minute_records(valid, fields).select("id", "records").collect()
    want = {r["id"]: [(e["pos"], *[e["record"].get(f) for f in fields]) for e in r["r"] or []] for r in members}
    assert {r["id"]: [(e["pos"], *e["record"]) for e in r["records"]] for r in typed} == want
