"""Settings that change results, gathered in one frozen value."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MarketSpec:
    """Market clock, grid and schedule rules.

    Times of day are minutes after midnight on the market clock.
    """

    # IANA zone of the exchange's wall clock.
    time_zone: str = "Asia/Seoul"
    # Step between collection slots, in minutes.
    step_minutes: int = 5
    # Width of one bar bucket, in minutes; independent of the step.
    bucket_minutes: int = 5
    # Bars each collection run recomputes: the slot and the ones before it.
    bars_per_run: int = 7
    # Session window in which bars are collected, ends included (09:00-15:30).
    session_open: int = 9 * 60
    session_close: int = 15 * 60 + 30
    # Closing-auction minutes skipped by the collector (15:21-15:29).
    auction_start: int = 15 * 60 + 21
    auction_end: int = 15 * 60 + 29
    # Daily asset-master refresh at 08:10, retried until 08:55.
    master_refresh: int = 8 * 60 + 10
    master_retry_until: int = 8 * 60 + 55
    # Dense calendar span around "today", in whole years.
    calendar_years_back: int = 1
    calendar_years_forward: int = 2
    # Samples of each error kind reported per slot.
    error_samples: int = 5
    # History retention before purge, in hours.
    retention_hours: int = 48

    def __post_init__(self) -> None:
        if self.step_minutes < 1 or self.bucket_minutes < 1:
            raise ValueError("step and bucket width must be at least one minute")
        if self.bars_per_run < 1:
            raise ValueError("a run recomputes at least one bar")
        if self.calendar_years_back < 0 or self.calendar_years_forward < 0:
            raise ValueError("calendar span must not be negative")

    def session_labels(self) -> list[int]:
        """Minutes of day of the in-session labels the session gate allows."""
        return [
            m
            for m in range(self.session_open, self.session_close + 1, self.step_minutes)
            if not (self.auction_start <= m <= self.auction_end)
        ]


DEFAULT_SPEC = MarketSpec()
