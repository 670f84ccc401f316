"""The quote stream gives the batch bars, survives a restart, and never double counts."""

import datetime as dt

from tickbar.operators.bars import resample_ohlcv
from tickbar.streaming.bars import emitted_bars, final_bars, start_bar_stream
from tickbar.streaming.history import keep_responses, kept_responses

# The quote feed below is made up for the test.
SCHEMA = ("quote_id bigint, asset_code string, cntr_tm string, open_pric string, high_pric string, low_pric string, "
          "cur_prc string, trde_qty string, received_at timestamp_ntz")


def quotes(n_minutes=40):
    base = dt.datetime(2024, 1, 2, 9, 0)
    rows, qid = [], 1
    for m in range(n_minutes):
        for s in (5, 30, 59):
            t = base + dt.timedelta(minutes=m, seconds=s)
            price = str(100 + m)
            rows.append((qid, "A", t.strftime("%Y%m%d%H%M%S"), price, price, price, price, str(10 * (s + 1)), t))
            qid += 1
    return rows


def write_batches(spark, rows, folder, size):
    """Land the rows as files of ``size`` rows each, in arrival order."""
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_equals_batch_and_restarts(spark, tmp_path):
    rows = quotes()
    redelivered = [r[:-1] + (r[-1] + dt.timedelta(seconds=1),) for r in rows[:10]]
    src = tmp_path / "src"
    write_batches(spark, rows[:60] + redelivered, str(src), 30)
    q = start_bar_stream(spark, str(src), spark.createDataFrame([], SCHEMA).schema,
                         str(tmp_path / "log"), str(tmp_path / "ckpt"), files_per_trigger=1)
    q.awaitTermination()
    write_batches(spark, rows[60:], str(src), 30)
    q = start_bar_stream(spark, str(src), spark.createDataFrame([], SCHEMA).schema,
                         str(tmp_path / "log"), str(tmp_path / "ckpt"), files_per_trigger=1)
    q.awaitTermination()
    streamed = sorted(map(tuple, final_bars(spark, str(tmp_path / "log"), feed_ended=True).collect()))
    batch = sorted(map(tuple, resample_ohlcv(spark.createDataFrame(rows + redelivered, SCHEMA)).collect()))
    assert streamed == batch
    assert len(batch) == 9


def test_final_bars_never_change(spark, tmp_path):
    """A bar becomes final once the watermark has passed it, and late quotes then change nothing."""
    rows = quotes(60)
    late = [(9000 + i, "A", f"202401020902{s:02d}", "1", "1", "1", "1", "1", r[-1]) for i, (s, r) in enumerate(zip((40, 59), rows))]
    src, log = str(tmp_path / "src"), str(tmp_path / "log")
    write_batches(spark, rows[:150] + late + rows[150:], src, 30)
    for _ in range(2):
        start_bar_stream(spark, src, spark.createDataFrame([], SCHEMA).schema, log, str(tmp_path / "ckpt"),
                         files_per_trigger=1).awaitTermination()
        write_batches(spark, [(9999, "A", "20240102100500", "7", "7", "7", "7", "7", rows[-1][-1])], src, 30)
    versions = {}
    for r in emitted_bars(spark, log).collect():
        versions.setdefault(r.market_time, []).append((r.batch, r.state == "final", r.close_price, r.volume))
    final = {t: v for t, v in versions.items() if any(f for _, f, *_ in v)}
    # The latest quote is of 10:05, so labels up to 09:29 are settled and the last ones still open.
    assert max(final) == dt.datetime(2024, 1, 2, 9, 25) and len(versions) > len(final) >= 5
    for found in final.values():
        found.sort()
        assert [f for _, f, *_ in found].count(True) == 1 and found[-1][1]
        assert len({v[2:] for v in found[-2:]}) == 1
    assert {r.market_time for r in final_bars(spark, log).collect()} <= set(final)
    batch = {r.market_time: r.close_price for r in resample_ohlcv(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(r.close_price == batch[r.market_time] for r in final_bars(spark, log).collect())


def test_responses_are_kept_by_day(spark, tmp_path):
    days = [dt.datetime(2024, 1, d, 9, 5) for d in (2, 3, 4)]
    schema = "response_id long, slot timestamp_ntz"
    folder = str(tmp_path / "kept")
    for batch in (0, 1, 1):
        rows = spark.createDataFrame([(10 * batch + i, t) for i, t in enumerate(days)], schema)
        keep_responses(rows, batch, folder)
    kept = kept_responses(spark, folder, rows.schema, [days[0].date(), days[2].date()])
    assert sorted(r.response_id for r in kept.collect()) == [0, 2, 10, 12]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [day" in plan and "PushedFilters: []" in plan
