"""The reporting window: everything at or after midnight of ``as_of`` minus
``days`` days, with no upper bound. Rows with a null time drop out."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import ntz


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return today_utc()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Period:
    """A reporting window ``(as_of, days)``."""

    as_of: dt.date
    days: int

    @classmethod
    def of(cls, as_of: dt.date | str | None, days: int) -> "Period":
        return cls(as_date(as_of), int(days))

    @property
    def start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.days)

    def contains(self, col: str | Column) -> Column:
        """Predicate ``col >= start`` for a timestamp column; Catalyst folds the
        bound to a literal and pushes it to the scan."""
        c = F.col(col) if isinstance(col, str) else col
        return c >= ntz(self.start)

    def halves(self) -> tuple[tuple[dt.date, dt.date], tuple[dt.date, dt.date]]:
        """``(current, previous)`` half-open date ranges for trends: current is
        ``[as_of - days div 2, as_of)`` and previous the ``days - days div 2``
        days before it, so the ``as_of`` day is in neither."""
        half = self.days // 2
        cur = (self.as_of - dt.timedelta(days=half), self.as_of)
        prev = (self.as_of - dt.timedelta(days=self.days), cur[0])
        return cur, prev


def windowed(df: DataFrame, time_col: str, as_of, days: int) -> DataFrame:
    """Rows of ``df`` inside the window ``(as_of, days)`` on ``time_col``."""
    return df.filter(Period.of(as_of, days).contains(time_col))


def between(col: str | Column, lo: dt.date, hi: dt.date) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz(lo)) & (c < ntz(hi))
