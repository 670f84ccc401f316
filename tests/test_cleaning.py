"""Number, time and text cleaning rules on hand-worked values."""

import datetime as dt

from pyspark.sql import functions as F

from tickbar.functions.numbers import clean_number
from tickbar.functions.text import strip
from tickbar.functions.times import bucket_label, parse_compact_time
from tickbar.operators.cleaning import assign_entity_ids
from tickbar.operators.grid import assign_slots


# Values below are made up for the tests, including junk that must not parse.
def test_clean_number_cases(spark):
    cases = {
        "+70100": 70100.0, "-70,100": 70100.0, " -1.5 ": 1.5, "-.5": 0.5, "-5.": 5.0, "0": 0.0,
        "-1e3": -1000.0, "1,234,567": 1234567.0, " 7　": 7.0,
        "": None, "+": None, "-": None, "--5": None, "abc": None, "1d": None, "0x1p3": None,
        "nan": None, "inf": None, "1_000": None, "1e999": None, "N/A": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r["v"]: r["x"] for r in df.select("v", clean_number(F.col("v")).alias("x")).collect()}
    for k, want in cases.items():
        assert got[k] == want, k
    assert got[None] is None


def test_strip_matches_python(spark):
    values = ["  a ", "\t\nb\r\x0b", " c　", "\x1cd\x1f", "e​"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip(F.col("v"))).collect()]
    assert got == [v.strip() for v in values]


def test_compact_times(spark):
    rows = [
        ("20240102091000", dt.datetime(2024, 1, 2, 9, 10), False, True),
        (" 20240229235959xyz ", dt.datetime(2024, 2, 29, 23, 59, 59), False, True),
        ("20241302090100", None, True, True),
        ("20230229000000", None, True, True),
        ("20240102240000", None, True, True),
        ("20240102096000", None, True, True),
        ("20240102090060", None, True, True),
        ("0901", None, False, False),
        ("2024010209100a", None, False, False),
        (None, None, False, False),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    out = parse_compact_time(df, "t").collect()
    by = {r["t"]: r for r in out}
    for text, time, bad, timed in rows:
        r = by[text]
        assert (r["_ct_time"], r["_ct_bad"], r["_ct_timed"]) == (time, bad, timed), text


def test_bucket_labels_are_right_closed(spark):
    minutes = {
        dt.datetime(2024, 1, 2, 9, 1): dt.datetime(2024, 1, 2, 9, 5),
        dt.datetime(2024, 1, 2, 9, 5): dt.datetime(2024, 1, 2, 9, 5),
        dt.datetime(2024, 1, 2, 9, 0): dt.datetime(2024, 1, 2, 9, 0),
        dt.datetime(2024, 1, 2, 23, 56): dt.datetime(2024, 1, 3, 0, 0),
    }
    df = spark.createDataFrame([(m,) for m in minutes], "m timestamp_ntz")
    got = dict(df.select("m", bucket_label(F.col("m")).alias("l")).collect())
    assert got == minutes


def test_slots_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Seoul", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            runs = spark.sql(
                "SELECT 1L AS run_id, TIMESTAMP_LTZ'2024-01-02 04:55:00+00:00' AS interval_start "
                "UNION ALL SELECT 2L, TIMESTAMP_LTZ'2024-03-10 06:58:31.5+00:00' "
                "UNION ALL SELECT 3L, CAST(NULL AS TIMESTAMP_LTZ)"
            )
            results.append(sorted(tuple(r) for r in assign_slots(runs).collect()))
        assert results[0] == results[1] == results[2]
        assert results[0][0] == (1, dt.datetime(2024, 1, 2, 14, 0))
        assert results[0][1] == (2, dt.datetime(2024, 3, 10, 16, 3))
        assert results[0][2] == (3, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_entity_ids(spark):
    df = spark.createDataFrame([(" KR/00_1 ",), (" 000610 ",), ("_/",), ("",), (None,), ("a:b\\c",)], "asset_code string")
    got = {r["asset_code"]: (r["ok"], r["entity_id"], r["safe_id"]) for r in assign_entity_ids(df).collect()}
    assert got[" KR/00_1 "] == (True, "KR001_exchange_asset", "KR001_exchange_asset")
    assert got[" 000610 "] == (True, "000610_exchange_asset", "000610_exchange_asset")
    assert got["_/"] == (False, None, None)
    assert got[""] == (False, None, None)
    assert got[None] == (False, None, None)
    assert got["a:b\\c"] == (True, "a:b\\c_exchange_asset", "a_b_c_exchange_asset")


def test_compact_times_that_are_no_real_date_time_are_bad(spark):
    # Made-up times, some of them deliberately impossible.
    good = {
        "20240229235959": dt.datetime(2024, 2, 29, 23, 59, 59),
        " 20240102090100\n": dt.datetime(2024, 1, 2, 9, 1),
        "20240102090100.5+09\nx": dt.datetime(2024, 1, 2, 9, 1),
    }
    bad = ["20230229000000", "00000101000000", "20240102240000", "20240102096000", "20240102090060", "20241301000000"]
    none = ["2024010209010", "2024-01-02 09:01:00", "", None]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad, *none]], "t string")
    got = {r["t"]: (r["_ct_timed"], r["_ct_bad"], r["_ct_time"]) for r in parse_compact_time(rows, "t").collect()}
    assert got == {
        **{t: (True, False, time) for t, time in good.items()},
        **{t: (True, True, None) for t in bad},
        **{t: (False, False, None) for t in none},
    }
