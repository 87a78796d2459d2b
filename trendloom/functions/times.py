"""Timestamp arithmetic on epoch offsets, so results are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.period import DAY, EPOCH, Cadence

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)


def time_bucket(
    timestamp: Column | str, width: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return a timestamp's bucket index, ``floor((timestamp - origin) / width)``."""
    offset_micros = F.unix_micros(timestamp) - (origin - EPOCH) // MICROSECOND
    width_micros = F.lit(width // MICROSECOND)
    return F.call_function(
        "div", offset_micros - F.pmod(offset_micros, width_micros), width_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return ``end - start`` in fractional units; negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (unit // MICROSECOND)


def shift_timestamp(timestamp: Column | str, by: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + by // MICROSECOND)


def run_time(cadence: Cadence, run_number: Column) -> Column:
    """Return the scheduled timestamp for a zero-based run number."""
    offset_micros = run_number * (cadence.every // MICROSECOND)
    return F.timestamp_micros(F.unix_micros(F.lit(cadence.first)) + offset_micros)


def run_times(cadence: Cadence) -> Column:
    """Return an array of all scheduled run timestamps."""
    numbers = run_numbers(
        cadence, F.lit(cadence.first - MICROSECOND), F.lit(cadence.last)
    )
    return F.transform(numbers, lambda run_number: run_time(cadence, run_number))


def run_numbers(cadence: Cadence, after: Column, until: Column) -> Column:
    """Return an array of the run numbers scheduled in ``(after, until]``."""
    first = F.greatest(time_bucket(after, cadence.every, cadence.first) + 1, F.lit(0))
    last = time_bucket(
        F.least(until, F.lit(cadence.last)), cadence.every, cadence.first
    )
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array())


def next_run_time(cadence: Cadence, timestamp: Column | str) -> Column:
    """Return the first scheduled run time at or after a timestamp, or null if no runs remain."""
    run_number = (
        time_bucket(
            shift_timestamp(timestamp, -MICROSECOND), cadence.every, cadence.first
        )
        + 1
    )
    next_run = run_time(cadence, F.greatest(run_number, F.lit(0)))
    return F.when(next_run <= cadence.last, next_run)
