"""Column expressions over a 24-slot average-day profile (one column per hour slot)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS = 24


def ring_window_means(slots: Sequence[Column], width: int) -> list[Column]:
    """Mean of every run of ``width`` consecutive slots around the ring (windows wrap past midnight).

    A window that contains a null slot is null.
    """
    n = len(slots)
    windows = []
    for start in range(n):
        total = slots[start % n]
        for k in range(1, width):
            total = total + slots[(start + k) % n]
        windows.append(total / F.lit(float(width)))
    return windows


def least_active_window(slots: Sequence[Column], width: int = 5) -> Column:
    """L5: the least ``width``-hour rolling mean; windows holding a null slot are skipped."""
    return F.least(*ring_window_means(slots, width))


def most_active_window(slots: Sequence[Column], width: int = 10) -> Column:
    """M10: the greatest ``width``-hour rolling mean; windows holding a null slot are skipped."""
    return F.greatest(*ring_window_means(slots, width))


def relative_amplitude(l5: Column, m10: Column) -> Column:
    """RA = (M10 - L5) / (M10 + L5) when the sum is positive, else 0 (also when either is null)."""
    total = m10 + l5
    return F.when(total > F.lit(0.0), (m10 - l5) / total).otherwise(F.lit(0.0))
