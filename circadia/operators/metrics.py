"""Model scores per group (model, fold, ...) in one job each.

Quadratic weighted kappa is computed from the confusion counts: the rows are
first reduced to (group, actual, predicted) counts with a partial aggregate
(at most classes^2 rows per group), and every later step works on that tiny
table. The kappa-maximising cut search scans the rows once into a histogram
on the cut grid, then scores every cut triple of the grid from cumulative
counts; no step rescans the rows per candidate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circadia.functions.ordinal import DEFAULT_CUTS, apply_thresholds


def _by(by: Sequence[str] | None) -> list[str]:
    return list(by) if by else []


def rmse(df: DataFrame, label: str, pred: str, by: Sequence[str] | None = None) -> DataFrame:
    """Rows and root mean squared error of the raw prediction per group."""
    err = F.col(pred).cast("double") - F.col(label).cast("double")
    return df.groupBy(*_by(by)).agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def accuracy(df: DataFrame, label: str, cls: str, by: Sequence[str] | None = None) -> DataFrame:
    """Share of rows whose class equals the label, per group."""
    hit = (F.col(cls).cast("double") == F.col(label).cast("double")).cast("double")
    return df.groupBy(*_by(by)).agg(F.avg(hit).alias("accuracy"))


def confusion_counts(df: DataFrame, label: str, cls: str, by: Sequence[str] | None = None) -> DataFrame:
    """(group..., actual, predicted, rows) for observed pairs only."""
    return df.groupBy(*_by(by), F.col(label).cast("int").alias("actual"), F.col(cls).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def _group_classes(counts: DataFrame, by: list[str]) -> DataFrame:
    """Sorted distinct classes present in either column, per group (at most a handful)."""
    return counts.groupBy(*by).agg(
        F.array_sort(F.array_union(F.collect_set("actual"), F.collect_set("predicted"))).alias("classes")
    )


def confusion_matrix(df: DataFrame, label: str, cls: str, by: Sequence[str] | None = None) -> DataFrame:
    """Counts of actual x predicted over all pairs of the group's classes, zeros included."""
    by = _by(by)
    counts = confusion_counts(df, label, cls, by)
    grid = (
        _group_classes(counts, by)
        .select(*by, F.explode("classes").alias("actual"), "classes")
        .select(*by, "actual", F.explode("classes").alias("predicted"))
    )
    return grid.join(counts, [*by, "actual", "predicted"], "left").select(
        *by, "actual", "predicted", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def kappa_from_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """Quadratic weighted kappa per group from (actual, predicted, rows) counts.

    Classes are the distinct values present in either column, ranked 0..K-1;
    with a = rank(actual), b = rank(predicted) over n rows:
    kappa = 1 - n sum (a-b)^2 / (n sum a^2 + n sum b^2 - 2 sum a sum b),
    null when the expected disagreement is 0 (which includes K < 2).
    """
    keyed = counts if by else counts.withColumn("_all", F.lit(0))
    keys = by or ["_all"]
    ranked = keyed.join(_group_classes(keyed, keys), keys)
    a = (F.array_position(F.col("classes"), F.col("actual")) - 1).cast("double")
    b = (F.array_position(F.col("classes"), F.col("predicted")) - 1).cast("double")
    w = F.col("rows").cast("double")
    sums = ranked.groupBy(*keys).agg(
        F.sum(w).alias("n"),
        F.sum(w * a).alias("sa"),
        F.sum(w * b).alias("sb"),
        F.sum(w * a * a).alias("saa"),
        F.sum(w * b * b).alias("sbb"),
        F.sum(w * (a - b) * (a - b)).alias("sdd"),
    )
    expected = F.col("n") * F.col("saa") + F.col("n") * F.col("sbb") - F.lit(2.0) * F.col("sa") * F.col("sb")
    kappa = F.when(expected != F.lit(0.0), F.lit(1.0) - F.col("n") * F.col("sdd") / expected)
    return sums.select(*by, kappa.alias("qwk"))


def quadratic_kappa(df: DataFrame, label: str, cls: str, by: Sequence[str] | None = None) -> DataFrame:
    """Cohen's kappa with quadratic weights between label and class, per group."""
    by = _by(by)
    return kappa_from_counts(confusion_counts(df, label, cls, by), by)


def score_groups(df: DataFrame, label: str, pred: str, cls: str, by: Sequence[str]) -> DataFrame:
    """rows, rmse, accuracy and qwk per group in one pass plus one tiny kappa step."""
    by = _by(by)
    err = F.col(pred).cast("double") - F.col(label).cast("double")
    hit = (F.col(cls).cast("double") == F.col(label).cast("double")).cast("double")
    basic = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(hit).alias("accuracy")
    )
    return basic.join(quadratic_kappa(df, label, cls, by), by, "left")


def cv_summary(scores: DataFrame, metrics: Sequence[str] = ("rmse", "accuracy", "qwk"), model: str = "model") -> DataFrame:
    """Mean and population std of each metric over a model's folds."""
    parts = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    long = scores.selectExpr(model, f"stack({len(metrics)}, {parts}) as (metric, value)")
    return long.groupBy(model, "metric").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def residual_table(df: DataFrame, label: str, pred: str, id_col: str = "id") -> DataFrame:
    """actual, predicted and residual = predicted - actual per row."""
    return df.select(
        id_col,
        F.col(label).cast("double").alias("actual"),
        F.col(pred).cast("double").alias("predicted"),
        (F.col(pred) - F.col(label)).cast("double").alias("residual"),
    )


def residual_range(residuals: DataFrame) -> tuple[float | None, float | None]:
    """Joint minimum and maximum of actual and predicted (the chart's axis range)."""
    r = residuals.agg(
        F.least(F.min("actual"), F.min("predicted")).alias("lo"), F.greatest(F.max("actual"), F.max("predicted")).alias("hi")
    ).collect()[0]
    return r["lo"], r["hi"]


# ----------------------------------------------------------------------------
# Kappa-maximising cuts
# ----------------------------------------------------------------------------

GRID_STEP_DIVISOR = 20  # cut grid 0, 0.05, ..., 3 held as k / 20
GRID_MAX_INDEX = 60
CLASSES = 4


def _grid_index(pred: Column) -> Column:
    """Largest grid index k with k/20 <= pred (-1 below the grid, 60 at or above 3 and for NaN).

    Computed from floor(pred * 20) and corrected by one step either way, so
    the comparison is made against the very doubles k/20 later used as cuts.
    """
    k0 = F.floor(pred * F.lit(float(GRID_STEP_DIVISOR)))
    up = F.when((k0 + 1) / F.lit(float(GRID_STEP_DIVISOR)) <= pred, k0 + 1)
    down = F.when(k0 / F.lit(float(GRID_STEP_DIVISOR)) > pred, k0 - 1)
    k = F.coalesce(up, down, k0)
    return F.when(F.isnan(pred), GRID_MAX_INDEX).otherwise(F.least(F.greatest(k, F.lit(-1)), F.lit(GRID_MAX_INDEX))).cast("int")


def fit_thresholds(df: DataFrame, label: str, pred: str, by: Sequence[str] | None = None) -> DataFrame:
    """Cuts t1 <= t2 <= t3 on the grid 0, 0.05, ..., 3 maximising kappa, per group.

    1. One pass: counts per (group, label class, grid index) — at most
       4 x 62 rows per group, whatever the number of rows.
    2. Per (group, label): ge[t] = rows with grid index >= t for t = -1..61
       (ge[-1] is every row of that label), built with higher-order
       functions over the small histogram.
    3. Every triple (39,711 per group, generated with ``sequence``/``explode``
       on the group row, independent of the data size) gets its 4 x 4
       confusion matrix from ge and its kappa (classes present in either
       column, ranked); the best triple wins, ties to the cuts closest to the default ones.
    Returns (group..., t1, t2, t3, qwk, default_qwk). The grid holds the
    default cuts, so qwk >= default_qwk.
    """
    by = _by(by)
    valid = df.where(F.col(pred).isNotNull() & F.col(label).isNotNull())
    rows = valid.select(*by, F.col(label).cast("int").alias("y"), _grid_index(F.col(pred).cast("double")).alias("k"))
    hist = rows.groupBy(*by, "y", "k").agg(F.count(F.lit(1)).alias("c"))
    per_y = hist.groupBy(*by, "y").agg(F.collect_list(F.struct("k", "c")).alias("h"))
    ge = F.transform(
        F.sequence(F.lit(-1), F.lit(GRID_MAX_INDEX + 1)),
        lambda t: F.aggregate(F.filter("h", lambda e: e["k"] >= t), F.lit(0).cast("long"), lambda acc, e: acc + e["c"]),
    )
    per_y = per_y.select(*by, "y", ge.alias("ge"))
    arrays = per_y.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("y", "ge"))).alias("G"))

    empty = F.array_repeat(F.lit(0).cast("long"), GRID_MAX_INDEX + 3)
    arrays = arrays.select(*by, *[F.coalesce(F.col("G").getItem(y), empty).alias(f"g{y}") for y in range(CLASSES)])
    cand = arrays.select("*", F.explode(F.sequence(F.lit(0), F.lit(GRID_MAX_INDEX))).alias("k1"))
    cand = cand.select("*", F.explode(F.sequence(F.col("k1"), F.lit(GRID_MAX_INDEX))).alias("k2"))
    cand = cand.select("*", F.explode(F.sequence(F.col("k2"), F.lit(GRID_MAX_INDEX))).alias("k3"))
    scored = _triple_kappa(cand, by)
    from_default = sum((F.abs(F.col(k) - round(cut * GRID_STEP_DIVISOR)) for k, cut in zip(("k1", "k2", "k3"), DEFAULT_CUTS)), F.lit(0))
    best_w = Window.partitionBy(*by).orderBy(F.col("qwk").desc_nulls_last(), from_default, "k1", "k2", "k3")
    best = scored.withColumn("_r", F.row_number().over(best_w)).where(F.col("_r") == 1)
    best = best.select(
        *by,
        (F.col("k1") / F.lit(float(GRID_STEP_DIVISOR))).alias("t1"),
        (F.col("k2") / F.lit(float(GRID_STEP_DIVISOR))).alias("t2"),
        (F.col("k3") / F.lit(float(GRID_STEP_DIVISOR))).alias("t3"),
        "qwk",
    )
    default = quadratic_kappa(valid.withColumn("_cls", apply_thresholds(F.col(pred), DEFAULT_CUTS)), label, "_cls", by)
    default = default.withColumnRenamed("qwk", "default_qwk")
    if by:
        return best.join(default, by, "left")
    return best.withColumn("default_qwk", F.lit(default.collect()[0]["default_qwk"]).cast("double"))


def _triple_kappa(cand: DataFrame, by: list[str]) -> DataFrame:
    """Kappa of cuts (k1, k2, k3) / 20 from arrays g0..g3 (position t + 2: rows of that label with index >= t).

    Built in three projections (cells, marginals and ranks, kappa) so every
    step stays a compact generated method.
    """
    def ge(y: int, k: Column | int) -> Column:
        pos = k + F.lit(2) if isinstance(k, Column) else F.lit(k + 2)
        return F.element_at(F.col(f"g{y}"), pos).cast("double")

    k1, k2, k3 = F.col("k1"), F.col("k2"), F.col("k3")
    cells = []
    for y in range(CLASSES):
        cells += [
            (ge(y, -1) - ge(y, k1)).alias(f"c{y}0"),
            (ge(y, k1) - ge(y, k2)).alias(f"c{y}1"),
            (ge(y, k2) - ge(y, k3)).alias(f"c{y}2"),
            ge(y, k3).alias(f"c{y}3"),
        ]
    step1 = cand.select(*by, "k1", "k2", "k3", *cells)

    c = {(y, j): F.col(f"c{y}{j}") for y in range(CLASSES) for j in range(CLASSES)}
    row_tot = {y: sum([c[(y, j)] for j in range(1, CLASSES)], c[(y, 0)]) for y in range(CLASSES)}
    col_tot = {j: sum([c[(y, j)] for y in range(1, CLASSES)], c[(0, j)]) for j in range(CLASSES)}
    step2 = step1.select(
        "*",
        *[row_tot[y].alias(f"r{y}") for y in range(CLASSES)],
        *[col_tot[j].alias(f"s{j}") for j in range(CLASSES)],
    )
    present = {v: ((F.col(f"r{v}") + F.col(f"s{v}")) > F.lit(0.0)).cast("double") for v in range(CLASSES)}
    step3 = step2.select("*", *[sum([present[u] for u in range(v)], F.lit(0.0)).alias(f"q{v}") for v in range(CLASSES)])

    rank = {v: F.col(f"q{v}") for v in range(CLASSES)}
    r = {y: F.col(f"r{y}") for y in range(CLASSES)}
    s_ = {j: F.col(f"s{j}") for j in range(CLASSES)}
    n = sum([r[y] for y in range(1, CLASSES)], r[0])
    sa = sum([r[y] * rank[y] for y in range(1, CLASSES)], r[0] * rank[0])
    sb = sum([s_[j] * rank[j] for j in range(1, CLASSES)], s_[0] * rank[0])
    saa = sum([r[y] * rank[y] * rank[y] for y in range(1, CLASSES)], r[0] * rank[0] * rank[0])
    sbb = sum([s_[j] * rank[j] * rank[j] for j in range(1, CLASSES)], s_[0] * rank[0] * rank[0])
    sdd = F.lit(0.0)
    for y in range(CLASSES):
        for j in range(CLASSES):
            if y != j:
                d = rank[y] - rank[j]
                sdd = sdd + c[(y, j)] * d * d
    step4 = step3.select(*by, "k1", "k2", "k3", n.alias("_n"), sa.alias("_sa"), sb.alias("_sb"), saa.alias("_saa"), sbb.alias("_sbb"), sdd.alias("_sdd"))
    expected = F.col("_n") * F.col("_saa") + F.col("_n") * F.col("_sbb") - F.lit(2.0) * F.col("_sa") * F.col("_sb")
    kappa = F.when(expected != F.lit(0.0), F.lit(1.0) - F.col("_n") * F.col("_sdd") / expected)
    return step4.select(*by, "k1", "k2", "k3", kappa.alias("qwk"))
