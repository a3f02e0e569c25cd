"""Calendar arithmetic for regular frequencies.

A frequency indexes its grid points with consecutive integers ``t``, counted from the Unix
epoch. Aligning a price, shifting a series or finding the next business day is therefore a
row-level expression that needs no calendar table join, and ``t`` stays stable when earlier
or later data arrives.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    expr,
    least,
    lit,
    median,
    month,
    pmod,
    unix_date,
    year,
)

_WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
_EPOCH_WEEKDAY = _WEEKDAYS.index("THU")
_CLOCK_SECONDS = {"h": 3_600, "H": 3_600, "min": 60, "T": 60, "s": 1, "S": 1}
_PERIOD_MONTHS = {"M": 1, "Q": 3, "Y": 12}


def truncate_to_day(ts: Column) -> Column:
    """Truncate ``ts`` to 00:00 on the same day."""
    return ts.cast("date").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds between two dates or timestamps."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast(
        "decimal(18,6)"
    )


def _epoch_day(ts: Column) -> Column:
    return unix_date(ts.cast("date")).cast("bigint")


@dataclass(frozen=True)
class Frequency(ABC):
    """A regular grid of dates or timestamps."""

    name: str

    @abstractmethod
    def floor(self, ts: Column) -> Column:
        """Return the index of the latest grid point at or before ``ts``."""

    @abstractmethod
    def point(self, t: Column) -> Column:
        """Return the date at index ``t``, or the timestamp for an intraday grid."""

    def ceil(self, ts: Column) -> Column:
        """Return the index of the earliest grid point at or after ``ts``."""
        return self.floor(ts - expr("INTERVAL '0.000001' SECOND")) + 1

    def period(self, ts: Column) -> Column:
        """Return the index of the grid point that ends the period containing ``ts``, ignoring time of day."""
        return self.ceil(truncate_to_day(ts))

    def span(self, earliest: Column, latest: Column) -> tuple[Column, Column]:
        """Return the first and last calendar indices for data observed between two timestamps."""
        return self.period(earliest), self.floor(latest)


@dataclass(frozen=True)
class BusinessDayFrequency(Frequency):
    """Monday to Friday, holidays included."""

    def floor(self, ts: Column) -> Column:
        day = _epoch_day(ts) + _EPOCH_WEEKDAY
        return F.floor(day / 7) * 5 + least(pmod(day, lit(7)), lit(4))

    def point(self, t: Column) -> Column:
        return date_from_unix_date(
            (t + F.floor(t / 5) * 2 - _EPOCH_WEEKDAY).cast("int")
        )


@dataclass(frozen=True)
class DayFrequency(Frequency):
    """Every ``days`` days, starting ``offset`` days after the epoch."""

    days: int
    offset: int = 0

    def floor(self, ts: Column) -> Column:
        return F.floor((_epoch_day(ts) - self.offset) / self.days)

    def point(self, t: Column) -> Column:
        return date_from_unix_date((t * self.days + self.offset).cast("int"))


@dataclass(frozen=True)
class MonthFrequency(Frequency):
    """The first or last day of every month, quarter or year."""

    months: int
    at_end: bool

    def floor(self, ts: Column) -> Column:
        day = date_add(ts.cast("date"), int(self.at_end))
        return F.floor(((year(day) - 1970) * 12 + month(day) - 1) / self.months)

    def point(self, t: Column) -> Column:
        start = add_months(expr("DATE'1970-01-01'"), (t * self.months).cast("int"))
        return date_sub(start, int(self.at_end))


@dataclass(frozen=True)
class IntradayFrequency(Frequency):
    """Every ``seconds`` seconds, nights and weekends included."""

    seconds: int

    def floor(self, ts: Column) -> Column:
        epoch_seconds = _epoch_day(ts) * 86_400 + (ts - truncate_to_day(ts)).cast(
            "bigint"
        )
        return F.floor(epoch_seconds / self.seconds)

    def point(self, t: Column) -> Column:
        elapsed = expr("INTERVAL '1' SECOND") * (t.cast("bigint") * self.seconds)
        return expr("TIMESTAMP_NTZ'1970-01-01'") + elapsed

    def period(self, ts: Column) -> Column:
        return self.ceil(ts)

    def span(self, earliest: Column, latest: Column) -> tuple[Column, Column]:
        """Round the bounds outward to cover all quotes, which rarely fall exactly on an intraday grid."""
        return self.floor(earliest), self.ceil(latest)


def parse_frequency(name: str) -> Frequency:
    """Parse a pandas-style frequency alias.

    Supported aliases are ``B``, ``D`` or ``3D``, ``W`` or ``W-FRI``, ``ME``/``QE``/``YE`` (period
    ends; the ``E`` is optional), ``MS``/``QS``/``YS`` (starts) and ``h``, ``15min`` or ``30s``.
    """
    if name == "B":
        return BusinessDayFrequency(name)
    if match := re.fullmatch(rf"W(?:-({'|'.join(_WEEKDAYS)}))?", name):
        return DayFrequency(
            name, 7, _WEEKDAYS.index(match[1] or "SUN") - _EPOCH_WEEKDAY
        )
    if match := re.fullmatch(r"([MQY])([ES]?)", name):
        return MonthFrequency(name, _PERIOD_MONTHS[match[1]], at_end=match[2] != "S")
    if match := re.fullmatch(r"([1-9]\d*)?D", name):
        return DayFrequency(name, int(match[1] or 1))
    if match := re.fullmatch(rf"([1-9]\d*)?({'|'.join(_CLOCK_SECONDS)})", name):
        return IntradayFrequency(name, int(match[1] or 1) * _CLOCK_SECONDS[match[2]])
    raise ValueError(f"unknown frequency {name!r}; try B, D, W-FRI, ME, MS, h or 15min")


@dataclass(frozen=True)
class Calendar:
    """The grid points ``first`` to ``last`` of a frequency; empty if ``last < first``."""

    frequency: Frequency
    first: int = 0
    last: int = -1

    @property
    def length(self) -> int:
        return max(0, self.last - self.first + 1)

    def including(self, other: Calendar) -> Calendar:
        """Return a calendar that spans both this calendar and ``other``."""
        return Calendar(
            self.frequency, min(self.first, other.first), max(self.last, other.last)
        )

    def dates(self, spark: SparkSession) -> DataFrame:
        """Return one ``(t, date)`` row per grid point."""
        index_df = spark.range(self.first, self.first + self.length).toDF("t")
        return index_df.withColumn("date", self.frequency.point(col("t")))

    def base_step_seconds(self, spark: SparkSession) -> float | None:
        """Return the median gap between consecutive dates, or None if there are fewer than two dates.

        Using the median treats a business-day calendar as daily despite its weekend gaps.
        """
        gap = seconds_between(self.frequency.point(col("t") - 1), col("date"))
        return (
            self.dates(spark).where(col("t") > self.first).agg(median(gap)).first()[0]
        )
