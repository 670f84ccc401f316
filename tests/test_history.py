"""History merges, keyed-table operations, quality checks and the warehouse."""

import datetime as dt

from pyspark.sql import functions as F

from tickbar.operators import keyed as K
from tickbar.operators import quality as Q
from tickbar.plans import history as PH
from tickbar.plans import warehouse as PW
from tickbar.store import TableStore

# Bars below are made up for the tests, including deliberately bad values.
COLS = ("asset_type string, asset_code string, market_time timestamp_ntz, open_price double, high_price double, "
        "low_price double, close_price double, volume bigint, partition_date date, partition_hour int, created_at timestamp_ntz")
T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 1, 2)


def bar(h, m, close, created, day=2):
    t = dt.datetime(2024, 1, day, h, m)
    return ("STOCK", "A", t, 1.0, 1.0, 1.0, close, 5, t.date(), t.hour, created)


def test_merge_actions_and_idempotence(spark):
    hist = spark.createDataFrame(
        [bar(8, 55, 99.0, T0), bar(9, 0, 100.0, T0), bar(9, 5, 103.0, T0), bar(9, 15, None, T0)], COLS
    )
    staged = spark.createDataFrame([bar(9, 0, 100.0, T1), bar(9, 5, 104.0, T1), bar(9, 10, 107.0, T1), bar(9, 15, None, T1)], COLS)
    merged = K.merge_rows(hist, staged)
    got = {r["market_time"].strftime("%H:%M"): (r["action"], r["close_price"], r["created_at"]) for r in merged.collect()}
    assert got == {
        "08:55": ("unchanged", 99.0, T0), "09:00": ("unchanged", 100.0, T0), "09:05": ("update", 104.0, T1),
        "09:10": ("insert", 107.0, T1), "09:15": ("unchanged", None, T0),
    }
    keep = {r["market_time"].strftime("%H:%M"): r["created_at"] for r in K.merge_rows(hist, staged, keep_first_created_at=True).collect()}
    assert keep["09:05"] == T0
    counts = K.merge_counts(merged, staged).collect()[0].asDict()
    assert counts == {"staged": 4, "inserted": 1, "updated": 1, "affected": 3}
    again = K.merge_rows(merged.drop("action"), staged)
    assert K.merge_counts(again, staged).collect()[0]["affected"] == 0


def test_partition_delta(spark):
    hist = spark.createDataFrame([bar(9, 0, 1.0, T0)], COLS)
    t = dt.datetime(2026, 8, 14, 9, 0)
    staged = spark.createDataFrame([("STOCK", "A", t, 1.0, 1.0, 1.0, 1.0, 1, t.date(), 9, T1), bar(9, 5, 1.0, T1)], COLS)
    got = [tuple(r) for r in K.missing_partitions(staged, hist).collect()]
    assert got == [(dt.date(2026, 8, 14), "p_2026_08_14", dt.date(2026, 8, 15))]


def test_keyed_operations(spark):
    hist = spark.createDataFrame([bar(9, 0, 100.0, T0), bar(9, 0, 100.0, T0), bar(9, 5, 103.0, T0)], COLS)
    changes = spark.createDataFrame([bar(9, 5, None, T1), bar(9, 10, 107.0, T1)], COLS)
    assert K.lookup_rows(hist, changes).count() == 1
    assert K.delete_rows(hist, changes).count() == 2
    upd = {r["market_time"].minute: (r["close_price"], r["updated"]) for r in K.update_rows(hist, changes, ["close_price", "volume"]).collect()}
    assert upd == {0: (100.0, False), 5: (None, True)}
    app = sorted((r["market_time"].minute, r["status"]) for r in K.append_rows(hist, changes).collect())
    assert app == [(0, "existing"), (0, "existing"), (5, "existing"), (5, "rejected"), (10, "appended")]
    ups = K.upsert_rows(hist, changes, ["close_price", "volume", "partition_date", "partition_hour", "created_at"])
    got = sorted((r["market_time"].minute, r["open_price"], r["close_price"]) for r in ups.collect())
    assert got == [(0, 1.0, 100.0), (0, 1.0, 100.0), (5, 1.0, None), (10, None, 107.0)]


def test_quality_checks(spark):
    rows = [bar(9, 0, None, T0), bar(9, 5, 1.0, T0), bar(9, 5, 1.0, T0), bar(9, 10, 0.0, T0)]
    neg = list(bar(9, 15, 1.0, T0))
    neg[7] = -1
    zero = list(bar(9, 20, 1.0, T0))
    zero[7] = 0
    hist = spark.createDataFrame(rows + [tuple(neg), tuple(zero)], COLS)
    nulls = {r["column_name"]: r["null_count"] for r in Q.dq_nulls(hist).collect()}
    assert nulls == {"asset_code": 0, "market_time": 0, "close_price": 1}
    assert Q.dq_duplicates(hist).count() == 1
    rng = Q.dq_ranges(hist).collect()[0]
    assert (rng["bad_close"], rng["bad_volume"], rng["range_errors"]) == (1, 1, 2)
    cal = spark.createDataFrame([(dt.date(2024, 1, 2), 1)], "market_date date, is_market_open int")
    gaps = Q.dq_gaps(hist, cal).collect()[0]
    assert gaps["missing"] == 78 - 5 and abs(gaps["gap_ratio"] - 73 / 78) < 1e-12
    gate = Q.dq_gate(hist, cal).collect()[0]
    assert (gate["nulls"], gate["duplicate_keys"], gate["range_errors"], gate["passed"]) == (1, 1, 2, False)


def test_gap_ratio_of_75_labels(spark):
    from tickbar.spec import DEFAULT_SPEC

    labels = DEFAULT_SPEC.session_labels()
    assert len(labels) == 78
    rows = [bar(m // 60, m % 60, 1.0, T0) for m in labels[:75]]
    hist = spark.createDataFrame(rows, COLS)
    cal = spark.createDataFrame([(dt.date(2024, 1, 2), 1)], "market_date date, is_market_open int")
    g = Q.dq_gaps(hist, cal).collect()[0]
    assert g["missing"] == 3 and abs(g["gap_ratio"] - 3 / 78) < 1e-12


def test_export_and_purge(spark, tmp_path):
    days = [1, 2, 3, 4]
    rows = [bar(9, 0, 1.0, T0, day=dd) for dd in days]
    store = TableStore(spark, str(tmp_path / "store"))
    store.create_partitioned("h", spark.createDataFrame(rows, COLS))
    history = store.read("h")
    verdicts = spark.createDataFrame([(dt.date(2024, 1, dd), True) for dd in days], "partition_date date, passed boolean")
    manifest = PW.export_bronze(spark, history, verdicts, str(tmp_path / "lake"))
    assert sorted((r["partition_date"].day, r["row_count"]) for r in manifest.collect()) == [(1, 1), (2, 1), (3, 1), (4, 1)]
    partial = manifest.where(F.col("partition_date") != dt.date(2024, 1, 1))
    plan = PW.purge_history(store, "h", partial, dt.datetime(2024, 1, 5, 3, 0))
    dropped = sorted(r["partition_date"].day for r in plan.where("dropped").collect())
    assert dropped == [2]
    assert sorted(r["partition_date"].day for r in store.read("h").collect()) == [1, 3, 4]


def test_replay_heals_skipped_runs(spark):
    hist = spark.createDataFrame([], COLS)

    def stage(slot_h, slot_m, closes):
        slot = dt.datetime(2024, 1, 2, slot_h, slot_m)
        out = []
        for k, c in enumerate(closes):
            t = slot - dt.timedelta(minutes=5 * k)
            out.append((slot, "STOCK", "A", t, 1.0, 1.0, 1.0, c, 1, T1))
        return out

    schema = ("slot timestamp_ntz, asset_type string, asset_code string, market_time timestamp_ntz, open_price double, "
              "high_price double, low_price double, close_price double, volume bigint, created_at timestamp_ntz")
    near = spark.createDataFrame(stage(10, 0, [1.0] * 7) + stage(10, 35, [2.0] * 7), schema)
    far = spark.createDataFrame(stage(10, 0, [1.0] * 7) + stage(10, 40, [2.0] * 7), schema)
    labels = lambda df: {r["market_time"].strftime("%H:%M") for r in PH.replay(hist, df).collect()}
    assert "10:05" in labels(near)
    assert "10:05" not in labels(far)
    final = {r["market_time"].strftime("%H:%M"): r["close_price"] for r in PH.replay(hist, near).collect()}
    assert final["10:05"] == 2.0 and final["09:30"] == 1.0


def test_band_signals_against_python(spark):
    import statistics

    from tickbar.operators.signals import band_signals

    closes = [100.0] * 20 + [100.0, 90.0, 100.0, 100.0, 120.0, 100.0]
    base = dt.datetime(2024, 1, 2, 9, 0)
    rows = []
    for i, c in enumerate(closes):
        t = base + dt.timedelta(minutes=5 * i)
        rows.append(("STOCK", "A", t, c, c, c, c, 1, t.date(), t.hour, T0))
    # A stale copy of the last bar, created earlier, must not count.
    t = base + dt.timedelta(minutes=5 * (len(closes) - 1))
    rows.append(("STOCK", "A", t, 1.0, 1.0, 1.0, 1.0, 1, t.date(), t.hour, dt.datetime(2023, 1, 1)))
    out = sorted(band_signals(spark.createDataFrame(rows, COLS)).collect(), key=lambda r: r["market_time"])
    assert len(out) == len(closes)
    prev = None
    for i, r in enumerate(out):
        if i < 19:
            assert r["middle_band"] is None and r["signal"] is None
            continue
        win = closes[i - 19:i + 1]
        mid, sd = statistics.fmean(win), statistics.pstdev(win)
        lo, hi = mid - 2 * sd, mid + 2 * sd
        assert abs(r["middle_band"] - mid) < 1e-9 and abs(r["upper_band"] - hi) < 1e-9
        want = None
        if prev is not None and closes[i] < lo and closes[i - 1] >= prev[0]:
            want = "buy"
        elif prev is not None and closes[i] > hi and closes[i - 1] <= prev[1]:
            want = "sell"
        assert r["signal"] == want, i
        prev = (lo, hi)
    assert [r["signal"] for r in out].count("buy") == 1
    assert [r["signal"] for r in out].count("sell") == 1


def test_purged_days_stay_away_in_a_fresh_catalog(spark, data_dir):
    from tickbar.operators.keyed import HISTORY_COLUMNS
    from tickbar.store import TableStore, day_values

    history = spark.read.parquet(f"{data_dir}/sf0.001/bar_history.parquet").select(*HISTORY_COLUMNS)
    store = TableStore(spark)
    store.create_partitioned("h", history)
    days = day_values(history)
    store.drop_partitions("h", days[:2])
    spark.sql(f"DROP TABLE {store.table('h')}")
    assert day_values(TableStore(spark, store.root).read("h")) == days[2:]
    store.overwrite_partitions("h", history.where(history.partition_date == days[0]))
    spark.sql(f"DROP TABLE {store.table('h')}")
    assert day_values(TableStore(spark, store.root).read("h")) == [days[0], *days[2:]]


def test_text_after_json_is_invalid(spark):
    from tickbar.functions import json as J

    texts = ['{"return_code":0} trailing', '{"return_code":0}}', "[1] x", "1, 2", "", '{"a": [1]}', " [] ", "null"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r[0] for r in rows.where(J.parse(rows.t).isNotNull()).select("i").collect()}
    assert found == {5, 6, 7}


def test_merge_reads_and_creates_only_its_days(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.create_partitioned("h", spark.createDataFrame([bar(9, 0, 1.0, T0, day=d) for d in (1, 2, 3)], COLS))
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "store" / "h").rglob("*.parquet")}
    plan = PH.stored_days(store, "h", [dt.date(2024, 1, 2)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_date" in plan and "(partition_date" in plan
    staged = spark.createDataFrame([bar(9, 0, 2.0, T1), bar(9, 5, 1.0, T1, day=9), bar(9, 0, 1.0, T1, day=3)], COLS)
    assert PH.apply_merge(store, "h", staged) == {"staged": 3, "inserted": 1, "updated": 1, "affected": 3}
    assert [d.day for d in store.partition_days("h")] == [1, 2, 3, 9]
    assert sorted((r.partition_date.day, r.close_price) for r in store.read("h").collect()) == [(1, 1.0), (2, 2.0), (3, 1.0), (9, 1.0)]
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "store" / "h").rglob("*.parquet")}
    same = {p.parent.name for p in before.items() & after.items() for p in p[:1]}
    assert same == {"partition_date=2024-01-01", "partition_date=2024-01-03"}
    assert PH.apply_merge(store, "h", staged)["affected"] == 0


def test_missing_partitions_are_created_before_the_write(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.create_partitioned("h", spark.createDataFrame([bar(9, 0, 1.0, T0)], COLS))
    days = [dt.date(2024, 1, 2), dt.date(2024, 1, 5)]
    assert store.add_partitions("h", days) == days[1:] and store.partition_days("h") == days
    assert store.add_partitions("h", days) == [] and store.read("h").count() == 1
