"""Column expressions that turn continuous severity scores into classes and confidences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from circadia.functions.columns import as_column

DEFAULT_CUTS = (0.5, 1.5, 2.5)


def apply_thresholds(pred: Column | str, cuts: Sequence[float] = DEFAULT_CUTS) -> Column:
    """Class = index of the first cut the prediction is below, else the last class.

    A value exactly on a cut goes up; NaN is above every cut (last class);
    null stays null. Cuts are applied in the given order, sorted or not.
    """
    p = as_column(pred)
    expr = F.when(p.isNull(), F.lit(None).cast("int"))
    for k, t in enumerate(cuts):
        expr = expr.when(p < F.lit(float(t)), F.lit(k))
    return expr.otherwise(F.lit(len(cuts))).cast("int")


def round_to_class(pred: Column | str, low: float = 0.0, high: float = 3.0, clip: bool = True) -> Column:
    """Clip to [low, high], then round half to even; null stays null."""
    p = as_column(pred)
    v = F.least(F.greatest(p, F.lit(low)), F.lit(high)) if clip else p
    return F.when(p.isNull(), F.lit(None).cast("int")).otherwise(F.bround(v, 0).cast("int"))


def integer_confidence(pred: Column | str) -> Column:
    """1 - 2 |p - round_half_even(p)|, clipped to [0, 1]: 1 on a whole class, 0 half-way."""
    p = as_column(pred)
    raw = F.lit(1.0) - F.lit(2.0) * F.abs(p - F.bround(p, 0))
    return F.when(p.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)))


def threshold_margin(pred: Column | str, cuts: Sequence[float] = DEFAULT_CUTS) -> Column:
    """Distance from the prediction to the nearest cut (not bounded by 1)."""
    p = as_column(pred)
    return F.least(*[F.abs(p - F.lit(float(t))) for t in cuts])


def chained_summaries(cols: Sequence[Column | str]) -> dict[str, Column]:
    """Row summaries of base predictions, each statistic covering those before it.

    mean of the predictions; std = sample std of (predictions, mean), which
    equals their population std; min = least(predictions, mean, std);
    max = greatest(predictions, mean, std, min).
    """
    xs = [as_column(c) for c in cols]
    n = len(xs)
    mean = sum(xs[1:], xs[0]) / F.lit(float(n))
    with_mean = xs + [mean]
    m2 = sum(with_mean[1:], with_mean[0]) / F.lit(float(n + 1))
    ss = sum([(x - m2) * (x - m2) for x in with_mean[1:]], (with_mean[0] - m2) * (with_mean[0] - m2))
    std = F.sqrt(ss / F.lit(float(n)))
    mn = F.least(*xs, mean, std)
    mx = F.greatest(*xs, mean, std, mn)
    return {"mean": mean, "std": std, "min": mn, "max": mx}


def independent_summaries(cols: Sequence[Column | str]) -> dict[str, Column]:
    """Row summaries computed independently: mean, sample std, min, max of the predictions only."""
    xs = [as_column(c) for c in cols]
    n = len(xs)
    mean = sum(xs[1:], xs[0]) / F.lit(float(n))
    ss = sum([(x - mean) * (x - mean) for x in xs[1:]], (xs[0] - mean) * (xs[0] - mean))
    std = F.sqrt(ss / F.lit(float(n - 1))) if n > 1 else F.lit(None).cast("double")
    return {"mean": mean, "std": std, "min": F.least(*xs), "max": F.greatest(*xs)}


def row_mean_std(cols: Sequence[Column | str]) -> tuple[Column, Column]:
    """Mean and population std across columns, skipping nulls (a missing fold is left out)."""
    arr = F.filter(F.array(*[as_column(c).cast("double") for c in cols]), lambda x: x.isNotNull())
    n = F.size(arr).cast("double")
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    mean = F.when(n > 0, total / n)
    sq = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    std = F.when(n > 0, F.sqrt(sq / n))
    return mean, std


def argmax_class(probs: Sequence[Column | str]) -> Column:
    """Index of the greatest value, the lowest index on ties."""
    ps = [as_column(p) for p in probs]
    best = F.greatest(*ps)
    expr = None
    for k, p in enumerate(ps):
        expr = F.when(p == best, F.lit(k)) if expr is None else expr.when(p == best, F.lit(k))
    return expr.cast("int")
