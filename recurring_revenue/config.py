"""Reporting window and business constants shared by every revenue job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Only subscriptions billed in this currency count toward ARR; the value is
# compared exactly, so 'eur' or 'EUR ' do not qualify.
ARR_CURRENCY = "EUR"


class WindowError(ValueError):
    """A reporting window whose bounds are in the wrong order."""


@dataclass(frozen=True)
class ReportingWindow:
    """Calendar bounds of a revenue build.

    history_start   first day of the calendar; balances are computed from here.
    reporting_start first month end whose movements are published.
    reporting_end   last calendar day, inclusive; None means today.
    require_history refuse a window whose history does not start strictly
                    before reporting, so the first published month always has
                    a real opening balance.
    """

    history_start: dt.date
    reporting_start: dt.date
    reporting_end: dt.date | None = None
    require_history: bool = True

    def validate(self) -> ReportingWindow:
        if self.reporting_end is not None:
            if self.history_start > self.reporting_end:
                raise WindowError(
                    f"history start {self.history_start} is after the reporting end {self.reporting_end}"
                )
            if self.reporting_start > self.reporting_end:
                raise WindowError(
                    f"reporting start {self.reporting_start} is after the reporting end {self.reporting_end}"
                )
        if self.history_start > self.reporting_start:
            raise WindowError(
                f"history start {self.history_start} is after the reporting start {self.reporting_start}"
            )
        if self.require_history and self.history_start >= self.reporting_start:
            raise WindowError(
                f"history start {self.history_start} must be before the reporting start "
                f"{self.reporting_start} so the first reported month has an opening balance"
            )
        return self

    def end_or_today(self) -> dt.date:
        return self.reporting_end if self.reporting_end is not None else dt.date.today()

    def month_end_dates(self) -> list[dt.date]:
        """Month ends of the calendar, in order. Bounded by the window, not by data."""
        end = self.end_or_today()
        out: list[dt.date] = []
        year, month = self.history_start.year, self.history_start.month
        while True:
            nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
            last = nxt - dt.timedelta(days=1)
            if last > end:
                break
            if last >= self.history_start:
                out.append(last)
            year, month = nxt.year, nxt.month
        return out


# The production window: history from 2020, movements published from 2021,
# closing on the extracts' as-of date.
PRODUCTION_WINDOW = ReportingWindow(
    history_start=dt.date(2020, 1, 1),
    reporting_start=dt.date(2021, 1, 1),
    reporting_end=dt.date(2026, 10, 31),
)
