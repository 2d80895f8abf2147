"""Row-wise Column helpers on sensor epochs and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NANOS_PER_SECOND = 1e9
SECONDS_PER_HOUR = 3600.0


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """NaN and null both mean "no reading": map NaN to null so aggregates skip it."""
    c = as_column(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def hour_of_day(time_of_day: Column | str) -> Column:
    """Fractional hour of the day from nanoseconds since midnight: (ns / 1e9) / 3600."""
    return (as_column(time_of_day) / F.lit(NANOS_PER_SECOND)) / F.lit(SECONDS_PER_HOUR)


def hour_slot(time_of_day: Column | str) -> Column:
    """Whole hour 0..23 of an epoch, the floor of :func:`hour_of_day`."""
    return F.floor(hour_of_day(time_of_day)).cast("int")


def day_axis(relative_day: Column | str, time_of_day: Column | str) -> Column:
    """Continuous day axis: relative day plus the elapsed fraction of the day."""
    return as_column(relative_day) + hour_of_day(time_of_day) / F.lit(24.0)


def hex_id(id_col: Column | str) -> Column:
    """A participant id (hexadecimal text) as a whole number; null when it is not hex."""
    return F.conv(as_column(id_col), 16, 10).cast("long")


def minutes_from_epochs(rows: Column, epoch_seconds: float = 5.0) -> Column:
    """Minutes covered by a count of epochs: rows x 5 / 60."""
    return rows.cast("double") * F.lit(epoch_seconds) / F.lit(60.0)
