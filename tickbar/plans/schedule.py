"""The intraday schedule: gate every run, collect its slot and merge its bars."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tickbar.operators.gates import schedule_decisions
from tickbar.operators.grid import with_slot
from tickbar.operators.keyed import HISTORY_COLUMNS
from tickbar.operators.master import refreshes
from tickbar.plans.history import apply_merge, latest_staged, replay_counts, staged_days, stored_days

log = logging.getLogger(__name__)


def run_intraday_schedule(
    store, name: str, runs: DataFrame, calendar: DataFrame, pages: DataFrame, collected: DataFrame
) -> DataFrame:
    """Replay all scheduler runs on the stored history and return it.

    ``collected`` holds the bars of every slot.  Each decision with its reason,
    and the rows that each run's merge affects, are kept as tables of the store.
    """
    decisions = store.materialize(schedule_decisions(with_slot(runs), calendar, refreshes(pages)))
    judged = store.write_report("schedule_decisions", decisions)
    allowed = decisions.where("ohlcv_allowed").select("run_id", "slot", "started_at")
    stage = store.materialize(collected.join(allowed, "slot"))
    order = ["started_at", "run_id"]
    merges = store.write_report("merge_counts", replay_counts(stored_days(store, name, staged_days(stage)), stage, order))
    log.info("%d runs judged, %d merged; see schedule_decisions and merge_counts", judged, merges)
    apply_merge(store, name, latest_staged(stage, order))
    return store.read(name).select(*HISTORY_COLUMNS)
