"""Jobs over a folder of landed tables, one function per job.

Each function takes a SparkSession and the folder that holds the landed
tables (``<root>/<table>.parquet``) and returns the job's result as a
DataFrame.  Jobs that write (snapshots, the stage, the lake) write under a
fresh folder of the session's shared checkpoint root and return what they
read back.  Run-time parameters (the run's clock, the calendar's "today")
are keyword arguments whose defaults replay the collection span of the
landed data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickbar.operators import bars as B
from tickbar.operators import backfill as BF
from tickbar.operators import backtest as BT
from tickbar.operators import cleaning as C
from tickbar.operators import forecast as FC
from tickbar.operators import gates as G
from tickbar.operators import grid
from tickbar.operators import keyed as K
from tickbar.operators import listing as LS
from tickbar.operators import master as M
from tickbar.operators import performance as PF
from tickbar.operators import positions as PO
from tickbar.operators import quality as Q
from tickbar.operators import reconcile as RC
from tickbar.operators import reports as R
from tickbar.operators import signals as SG
from tickbar.plans import collection as PC
from tickbar.plans import dimensions as PD
from tickbar.plans import history as PH
from tickbar.plans import repair as PR
from tickbar.plans import warehouse as PW
from tickbar.session import run_folder, spread_partitions
from tickbar.sources import entities as E
from tickbar.sources import landed as L
from tickbar.sources import lake
from tickbar.sources.tables import read_table, stream_path
from tickbar.store import TableStore
from tickbar.streaming import bars as SB

# Run clock of a replay: audit columns are stamped with it, never the wall clock.
RUN_TIME = dt.datetime(2026, 3, 16, 0, 0, 0)
# "Today" for the calendar load: the span runs one year back and two forward.
CALENDAR_TODAY = dt.date(2026, 3, 2)
# Retention check time of the warehouse job.
PURGE_AS_OF = dt.datetime(2026, 3, 6, 3, 0, 0)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --------------------------------------------------------------------------- #
# Landed responses and listings
# --------------------------------------------------------------------------- #
def validate_responses(spark: SparkSession, root: str) -> DataFrame:
    return L.validate_responses(_t(spark, root, "minute_responses"))


def explode_minutes(spark: SparkSession, root: str) -> DataFrame:
    return L.explode_minutes(_t(spark, root, "minute_responses"))


def explode_listings(spark: SparkSession, root: str) -> DataFrame:
    return L.explode_listings(_t(spark, root, "listing_pages"))


def normalize_listings(spark: SparkSession, root: str) -> DataFrame:
    rec = L.explode_listings(_t(spark, root, "listing_pages"))
    return C.normalize_listings(rec).select("page_id", "pos", "asset_code", "asset_name")


def classify_assets(spark: SparkSession, root: str) -> DataFrame:
    return C.classify_assets(L.explode_listings(_t(spark, root, "listing_pages")))


def flag_universe(spark: SparkSession, root: str) -> DataFrame:
    rec = C.normalize_listings(L.explode_listings(_t(spark, root, "listing_pages")))
    flagged = C.flag_universe(rec.select("page_id", "pos", "asset_code"), _t(spark, root, "universe_codes"))
    return flagged.select("page_id", "pos", "asset_code", "is_target")


def snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.snapshot_summary(_t(spark, root, "listing_pages"), _t(spark, root, "universe_codes"))


def refresh_asset_master(spark: SparkSession, root: str, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    store = TableStore(spark)
    return PD.refresh_asset_master(store, _t(spark, root, "listing_pages"), _t(spark, root, "universe_codes"), as_of)


def select_targets(spark: SparkSession, root: str, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    master = M.master_snapshot(_t(spark, root, "listing_pages"), _t(spark, root, "universe_codes"), as_of)
    return C.select_targets(master)


def assign_entity_ids(spark: SparkSession, root: str) -> DataFrame:
    return C.assign_entity_ids(_t(spark, root, "universe_codes"))


# --------------------------------------------------------------------------- #
# Quote feed
# --------------------------------------------------------------------------- #
def clean_numbers(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_numbers(_t(spark, root, "minute_quotes"))


def parse_quote_times(spark: SparkSession, root: str) -> DataFrame:
    return C.parse_quote_times(_t(spark, root, "minute_quotes"))


def assign_buckets(spark: SparkSession, root: str) -> DataFrame:
    return B.assign_buckets(_t(spark, root, "minute_quotes"))


def resample_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    return B.resample_ohlcv(_t(spark, root, "minute_quotes"))


def stream_bars(spark: SparkSession, root: str, allowance_minutes: int = 35) -> DataFrame:
    """The quote feed as a stream into provisional-then-final bars; returns the final bars."""
    quotes = _t(spark, root, "minute_quotes")
    work = run_folder(spark, "stream-bars")
    q = SB.start_bar_stream(
        spark, stream_path(root, "minute_quotes"), quotes.schema,
        f"{work}/changelog", f"{work}/checkpoint", allowance_minutes,
        spread_partitions=spread_partitions(spark),
    )
    q.awaitTermination()
    return SB.final_bars(spark, f"{work}/changelog", feed_ended=True)


# --------------------------------------------------------------------------- #
# Minute-chart responses
# --------------------------------------------------------------------------- #
def resolve_quote_fields(spark: SparkSession, root: str) -> DataFrame:
    return C.resolve_quote_fields(L.explode_minutes(_t(spark, root, "minute_responses")))


def dedupe_quotes(spark: SparkSession, root: str) -> DataFrame:
    return B.dedupe_quotes(_t(spark, root, "minute_responses"))


def latest_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return B.latest_per_minute(_t(spark, root, "minute_responses"))


def isolate_failures(spark: SparkSession, root: str) -> DataFrame:
    return B.isolate_failures(_t(spark, root, "minute_responses"))


def missing_bars(spark: SparkSession, root: str) -> DataFrame:
    return B.missing_bars(_t(spark, root, "minute_responses"))


def trailing_labels(spark: SparkSession, root: str) -> DataFrame:
    return grid.trailing_labels(_t(spark, root, "minute_responses"))


def collection_summary(spark: SparkSession, root: str) -> DataFrame:
    responses = _t(spark, root, "minute_responses")
    return R.collection_summary(B.chosen_outcomes(responses), responses.select("slot"))


def error_samples(spark: SparkSession, root: str) -> DataFrame:
    return R.error_samples(B.chosen_outcomes(_t(spark, root, "minute_responses")))


def _collected(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    return PC.collect_bars(
        _t(spark, root, "minute_responses"),
        _t(spark, root, "market_calendar"),
        _t(spark, root, "listing_pages"),
        _t(spark, root, "universe_codes"),
        as_of,
    )


def collect_bars(spark: SparkSession, root: str, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """Gate, collect and stage the bars of every slot; returns the stored stage."""
    store = TableStore(spark)
    return PC.run_collection(
        store,
        _t(spark, root, "minute_responses"),
        _t(spark, root, "market_calendar"),
        _t(spark, root, "listing_pages"),
        _t(spark, root, "universe_codes"),
        as_of,
    )


def bar_revisions(spark: SparkSession, root: str, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    return PC.bar_revisions(_collected(spark, root, as_of))


def reconcile_feeds(spark: SparkSession, root: str, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """Bars of the polled and of the pushed feed side by side."""
    return RC.reconcile_feeds(RC.latest_collected(_collected(spark, root, as_of)), resample_ohlcv(spark, root))


# --------------------------------------------------------------------------- #
# Scheduler runs and gates
# --------------------------------------------------------------------------- #
def _runs(spark: SparkSession, root: str) -> DataFrame:
    return grid.with_slot(_t(spark, root, "scheduler_runs"))


def _refreshes(spark: SparkSession, root: str) -> DataFrame:
    return M.refreshes(_t(spark, root, "listing_pages"))


def assign_slots(spark: SparkSession, root: str) -> DataFrame:
    return grid.assign_slots(_t(spark, root, "scheduler_runs"))


def schedule_delays(spark: SparkSession, root: str) -> DataFrame:
    return grid.schedule_delays(_t(spark, root, "scheduler_runs"))


def normalize_market_times(spark: SparkSession, root: str) -> DataFrame:
    return C.normalize_market_times(_t(spark, root, "scheduler_runs"))


def trading_day_gate(spark: SparkSession, root: str) -> DataFrame:
    g = G.trading_day_gate(_runs(spark, root), _t(spark, root, "market_calendar"))
    return g.select("run_id", "slot", "allowed", "reason")


def session_gate(spark: SparkSession, root: str) -> DataFrame:
    g = G.session_gate(_runs(spark, root), _t(spark, root, "market_calendar"))
    return g.select("run_id", "slot", "allowed", "reason")


def last_refresh(spark: SparkSession, root: str) -> DataFrame:
    g = G.with_last_refresh(_runs(spark, root), _refreshes(spark, root))
    return g.select("run_id", "slot", "last_refresh")


def refresh_due_gate(spark: SparkSession, root: str) -> DataFrame:
    g = G.refresh_due_gate(_runs(spark, root), _t(spark, root, "market_calendar"), _refreshes(spark, root))
    return g.select("run_id", "slot", "allowed", "reason")


def freshness_gate(spark: SparkSession, root: str) -> DataFrame:
    g = G.freshness_gate(_runs(spark, root), _refreshes(spark, root))
    return g.select("run_id", "slot", "allowed", "reason")


def schedule_decisions(spark: SparkSession, root: str) -> DataFrame:
    g = G.schedule_decisions(_runs(spark, root), _t(spark, root, "market_calendar"), _refreshes(spark, root))
    return g.select("run_id", "run_type", "slot", "ohlcv_allowed", "ohlcv_reason", "master_allowed", "master_reason")


def run_asset_master_schedule(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark)
    return PD.run_asset_master_schedule(
        store,
        _runs(spark, root),
        _t(spark, root, "market_calendar"),
        _t(spark, root, "listing_pages"),
        _t(spark, root, "universe_codes"),
    )


# --------------------------------------------------------------------------- #
# Calendar
# --------------------------------------------------------------------------- #
def build_calendar(spark: SparkSession, root: str, today: dt.date = CALENDAR_TODAY) -> DataFrame:
    return grid.build_calendar(spark, _t(spark, root, "exchange_sessions"), today)


def load_market_calendar(
    spark: SparkSession, root: str, today: dt.date = CALENDAR_TODAY, as_of: dt.datetime = RUN_TIME
) -> DataFrame:
    store = TableStore(spark)
    return PD.load_market_calendar(spark, store, _t(spark, root, "exchange_sessions"), today, as_of)


# --------------------------------------------------------------------------- #
# Bar history
# --------------------------------------------------------------------------- #
def _staged(spark: SparkSession, root: str, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    return PH.staged_quote_bars(_t(spark, root, "minute_quotes"), _t(spark, root, "listing_pages"), as_of)


def add_partition_columns(spark: SparkSession, root: str) -> DataFrame:
    return C.add_partition_columns(_t(spark, root, "bar_history"))


def merge_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the quote-feed merge into the history, taken before any write."""
    staged = _staged(spark, root)
    return K.merge_counts(K.merge_rows(_t(spark, root, "bar_history"), staged), staged)


def partition_delta(spark: SparkSession, root: str) -> DataFrame:
    return K.missing_partitions(_staged(spark, root), _t(spark, root, "bar_history"))


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    return K.append_rows(_t(spark, root, "bar_history"), _staged(spark, root))


def lookup_rows(spark: SparkSession, root: str) -> DataFrame:
    return K.lookup_rows(_t(spark, root, "bar_history"), _staged(spark, root))


def list_rows(
    spark: SparkSession, root: str, code: str = "050000", since: dt.datetime = dt.datetime(2026, 3, 3, 9, 0)
) -> DataFrame:
    return K.list_rows(_t(spark, root, "bar_history"), code, since)


#: Listings of the bar history that users ask for: everything, active stocks, the
#: largest volumes, old bars by price, and a code that looks like SQL but is text.
HISTORY_LISTINGS = {
    1: LS.Listing(),
    2: LS.Listing(where=(("asset_type", "=", "STOCK"), ("volume", ">=", 10000))),
    3: LS.Listing(order=(("volume", True),), limit=50),
    4: LS.Listing(
        where=(("market_time", "<", dt.datetime(2026, 3, 3)),), order=(("close_price", False), ("asset_code", True))
    ),
    5: LS.Listing(where=(("asset_code", "=", "x' OR '1'='1"),), limit=10),
}


def list_requests(
    spark: SparkSession, root: str, listings: dict[int, LS.Listing] = HISTORY_LISTINGS
) -> DataFrame:
    return LS.answer_listings(_t(spark, root, "bar_history"), listings)


def plan_backfill(spark: SparkSession, root: str) -> DataFrame:
    return BF.plan_backfill(_t(spark, root, "bar_history"), _t(spark, root, "market_calendar"))


def performance_mart(spark: SparkSession, root: str) -> DataFrame:
    return PF.performance_mart(_t(spark, root, "bar_history"), _t(spark, root, "trades"))


def update_rows(spark: SparkSession, root: str) -> DataFrame:
    return K.update_rows(_t(spark, root, "bar_history"), _staged(spark, root), ["close_price", "volume"])


def delete_rows(spark: SparkSession, root: str) -> DataFrame:
    return K.delete_rows(_t(spark, root, "bar_history"), _staged(spark, root))


def upsert_rows(spark: SparkSession, root: str) -> DataFrame:
    supplied = ["close_price", "volume", "partition_date", "partition_hour", "created_at"]
    return K.upsert_rows(_t(spark, root, "bar_history"), _staged(spark, root), supplied)


# --------------------------------------------------------------------------- #
# Quality and lake
# --------------------------------------------------------------------------- #
def band_signals(spark: SparkSession, root: str, window: int = 20, width: float = 2.0) -> DataFrame:
    """Bollinger bands of every asset's bar history and the band-crossing signals."""
    return SG.band_signals(_t(spark, root, "bar_history"), window, width)


def backtest_signals(spark: SparkSession, root: str, window: int = 20, width: float = 2.0) -> DataFrame:
    """Round trips of the band strategy over the whole bar history."""
    return BT.backtest_signals(_t(spark, root, "bar_history"), window, width)


def forecast_bands(spark: SparkSession, root: str) -> DataFrame:
    """The range that should hold each bar's close half an hour later."""
    return FC.forecast_bands(_t(spark, root, "bar_history"))


def match_trades(spark: SparkSession, root: str) -> DataFrame:
    """Closed and open positions of the strategy's trades, first in, first out."""
    return PO.match_trades(_t(spark, root, "trades"))


def repair_history(spark: SparkSession, root: str, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """The bar history with its broken bars refilled from the feeds, as stored."""
    return PR.repair_history(
        TableStore(spark), "bar_history", _t(spark, root, "bar_history"), _t(spark, root, "minute_responses"),
        _t(spark, root, "market_calendar"), _t(spark, root, "listing_pages"), _t(spark, root, "universe_codes"),
        _t(spark, root, "minute_quotes"), as_of,
    )


def dq_nulls(spark: SparkSession, root: str) -> DataFrame:
    return Q.dq_nulls(_t(spark, root, "bar_history"))


def dq_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return Q.dq_duplicates(_t(spark, root, "bar_history"))


def dq_ranges(spark: SparkSession, root: str) -> DataFrame:
    return Q.dq_ranges(_t(spark, root, "bar_history"))


def dq_gaps(spark: SparkSession, root: str) -> DataFrame:
    return Q.dq_gaps(_t(spark, root, "bar_history"), _t(spark, root, "market_calendar"))


def dq_gate(spark: SparkSession, root: str) -> DataFrame:
    return Q.dq_gate(_t(spark, root, "bar_history"), _t(spark, root, "market_calendar"))


def export_bronze(spark: SparkSession, root: str) -> DataFrame:
    history = _t(spark, root, "bar_history")
    verdicts = Q.dq_gate(history, _t(spark, root, "market_calendar"))
    return PW.export_bronze(spark, history, verdicts, f"{run_folder(spark, 'lake')}/bronze/bar_history")


def export_objects(
    spark: SparkSession, root: str, prefix: str = "/lake/bronze/", key: str = "/bar_history/"
) -> DataFrame:
    return lake.export_objects(spark, _t(spark, root, "bar_history"), run_folder(spark, "lake"), prefix, key)


# --------------------------------------------------------------------------- #
# Reference data
# --------------------------------------------------------------------------- #
def load_entities(spark: SparkSession, root: str) -> DataFrame:
    return E.load_entities(_t(spark, root, "entity_documents"))


def load_reference_tables(spark: SparkSession, root: str) -> DataFrame:
    return E.load_reference_tables(_t(spark, root, "entity_documents"))


def json_columns(spark: SparkSession, root: str) -> DataFrame:
    return E.json_columns(_t(spark, root, "entity_documents"))
