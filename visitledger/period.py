"""Reporting periods.

An export assigns each row to the period containing its date. ``Period`` is a single period and
``MonthRange`` spans many, so the same plan can build one month or the full history in one pass.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitledger.functions.dates import date_literal


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``stop``, inclusive."""

    start: date
    stop: date

    def __post_init__(self) -> None:
        if self.start > self.stop:
            raise ValueError(
                f"period starts on {self.start}, after its end on {self.stop}"
            )

    @staticmethod
    def month_of(day: date) -> Period:
        """Return the calendar month containing ``day``."""
        _, days_in_month = calendar.monthrange(day.year, day.month)
        return Period(day.replace(day=1), day.replace(day=days_in_month))

    @property
    def label(self) -> str:
        """The period as it appears in directory names."""
        return f"{self.start}_{self.stop}"

    def covers(self, day: Column) -> Column:
        return day.between(date_literal(self.start), date_literal(self.stop))

    def start_of(self, day: Column) -> Column:
        """Return the start date of the period containing ``day``, which must be in range."""
        return date_literal(self.start)

    def stop_of(self, day: Column) -> Column:
        """Return the end date of the period containing ``day``, which must be in range."""
        return date_literal(self.stop)


@dataclass(frozen=True)
class MonthRange(Period):
    """Whole calendar months from ``start`` to ``stop``, each a separate reporting period."""

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.start.day != 1 or self.stop != Period.month_of(self.stop).stop:
            raise ValueError(
                f"{self.start} to {self.stop} is not a run of whole months"
            )

    def start_of(self, day: Column) -> Column:
        return F.trunc(day, "month")

    def stop_of(self, day: Column) -> Column:
        return F.last_day(day)


ALL_MONTHS = MonthRange(date.min, date.max)
DEFAULT_PERIOD = Period(date(2025, 7, 1), date(2025, 7, 31))
