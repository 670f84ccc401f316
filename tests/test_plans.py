"""Physical plans keep the shapes the jobs are designed for."""

import datetime as dt

from tickbar.operators import bars as B
from tickbar.operators import gates as G
from tickbar.operators.reports import error_samples
from tickbar.sources.tables import read_table
from tickbar.streaming.bars import bar_updates


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_resample_has_one_hash_exchange_and_no_python(spark, data_dir):
    quotes = spark.read.parquet(f"{data_dir}/sf0.01/minute_quotes.parquet")
    plan = plan_text(B.resample_ohlcv(quotes))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_response_analysis_needs_no_shuffle_until_attempts_are_chosen(spark, data_dir):
    responses = spark.read.parquet(f"{data_dir}/sf0.01/minute_responses.parquet")
    analyzed = plan_text(B.analyze_responses(responses))
    assert "Exchange" not in analyzed and "EvalPython" not in analyzed
    chosen = plan_text(B.chosen_outcomes(responses))
    assert chosen.count("Exchange hashpartitioning") == 1, chosen


def test_a_filter_on_the_quote_time_does_not_repeat_its_parse(spark, data_dir):
    quotes = spark.read.parquet(f"{data_dir}/sf0.01/minute_quotes.parquet")
    plan = plan_text(B.assign_buckets(quotes))
    assert plan.count("trim(") <= 20, plan


def test_streamed_bars_do_not_repeat_the_parse_of_the_quote_time(spark, data_dir):
    quotes = spark.read.parquet(f"{data_dir}/sf0.01/minute_quotes.parquet")
    plan = plan_text(bar_updates(quotes))
    assert plan.count("trim(") <= 40, plan.count("trim(")


def test_error_samples_analyze_each_response_once(spark, data_dir):
    responses = spark.read.parquet(f"{data_dir}/sf0.01/minute_responses.parquet")
    plan = plan_text(error_samples(B.chosen_outcomes(responses)))
    assert plan.count("FileScan") == 1, plan


def test_calendar_is_broadcast_in_gates(spark, data_dir):
    calendar = read_table(spark, f"{data_dir}/sf0.01", "market_calendar")
    slots = spark.createDataFrame([(1, dt.datetime(2026, 3, 3, 9, 0))], "run_id bigint, slot timestamp_ntz")
    plan = plan_text(G.session_gate(slots, calendar))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan, plan
