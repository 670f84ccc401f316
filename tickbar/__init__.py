"""tickbar: market time-series jobs on Spark DataFrames.

Cleans landed broker quote and listing feeds, resamples one-minute quotes into
five-minute OHLCV bars, applies trading-calendar, session and freshness gates,
keeps a day-partitioned bar history current through idempotent merges, and runs
quality checks before lake export and retention.  Every job is a DataFrame plan,
so the same code serves one five-minute slot or a multi-year backfill.
"""

from tickbar.spec import MarketSpec, DEFAULT_SPEC

__all__ = ["MarketSpec", "DEFAULT_SPEC"]
