"""Combining predictions: out-of-fold pivots, fold blends, soft votes, fold reports.

Row-wise combinations are narrow projections (no shuffle). Fold scores used as
blend weights are one number per (model, fold), so they are read once and
written into the projection as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circadia.functions.ordinal import argmax_class, chained_summaries, independent_summaries, integer_confidence, round_to_class, row_mean_std


def oof_table(preds: DataFrame, models: Sequence[str], id_col: str = "id", label: str = "sii", model_col: str = "model", pred_col: str = "pred") -> DataFrame:
    """One column per base model beside the label, matched by id (never by position).

    Pivot with the model list given, so Spark skips the distinct-values job;
    one shuffle keyed by id.
    """
    return preds.groupBy(id_col, label).pivot(model_col, list(models)).agg(F.first(pred_col))


def fold_mean_std(df: DataFrame, fold_cols: Sequence[str], id_col: str = "id") -> DataFrame:
    """Mean and population std of the fold predictions per row; a missing fold is left out."""
    mean, std = row_mean_std(fold_cols)
    return df.select(id_col, mean.alias("sii_raw"), std.alias("sii_std"))


def blend_weight(score: float | None) -> float:
    """Blend weight of a fold: its validation kappa floored at 0; 1 when no score is stored."""
    if score is None:
        return 1.0
    return max(0.0, float(score))


def weighted_blend(cols: Sequence[str], weights: Sequence[float]) -> Column:
    """sum(w x q) / sum(w); the plain mean of the predictions when every weight is 0."""
    if sum(weights) <= 0.0:
        return sum([F.col(c) for c in cols[1:]], F.col(cols[0])) / F.lit(float(len(cols)))
    total = sum([F.col(c) * F.lit(w) for c, w in zip(cols[1:], weights[1:])], F.col(cols[0]) * F.lit(weights[0]))
    return total / F.lit(float(sum(weights)))


def weighted_fold_blend(
    df: DataFrame, fold_cols: dict[str, Sequence[str]], scores: dict[tuple[str, int], float | None], id_col: str = "id"
) -> DataFrame:
    """Per model, blend its fold columns with weights from the stored fold scores.

    ``fold_cols`` maps a model name to its fold prediction columns (fold 1..k
    in order); ``scores`` maps (model, fold) to the fold's validation kappa.
    """
    out = [F.col(id_col)]
    for model, cols in fold_cols.items():
        w = [blend_weight(scores.get((model, i + 1))) for i in range(len(cols))]
        out.append(weighted_blend(cols, w).alias(model))
    return df.select(*out)


def meta_features(df: DataFrame, cols: Sequence[str], mode: str = "chained") -> DataFrame:
    """Append mean, std, min, max of the base predictions (chained or independent)."""
    stats = chained_summaries(cols) if mode == "chained" else independent_summaries(cols)
    return df.select("*", *[v.alias(k) for k, v in stats.items()])


def soft_vote(df: DataFrame, prob_cols: Sequence[Sequence[str]], id_col: str = "id", classes: int = 4) -> DataFrame:
    """Mean class probabilities over classifiers and the most likely class (lowest on ties).

    ``prob_cols[m][c]`` is classifier m's probability column for class c.
    """
    m = len(prob_cols)
    means = []
    for c in range(classes):
        total = sum([F.col(p[c]) for p in prob_cols[1:]], F.col(prob_cols[0][c]))
        means.append(total / F.lit(float(m)))
    names = [f"p{c}" for c in range(classes)]
    staged = df.select(id_col, *[v.alias(n) for v, n in zip(means, names)])
    return staged.select("*", argmax_class(names).alias("cls"))


def fold_report(df: DataFrame, fold_cols: Sequence[str], id_col: str = "id") -> DataFrame:
    """fold{k}_pred, fold{k}_conf, average_pred and its unclipped half-even rounding."""
    k = len(fold_cols)
    preds = [F.col(c).alias(f"fold{i + 1}_pred") for i, c in enumerate(fold_cols)]
    confs = [integer_confidence(c).alias(f"fold{i + 1}_conf") for i, c in enumerate(fold_cols)]
    avg = sum([F.col(c) for c in fold_cols[1:]], F.col(fold_cols[0])) / F.lit(float(k))
    return df.select(
        id_col, *preds, *confs, avg.alias("average_pred"), round_to_class(avg, clip=False).alias("average_rounded")
    )
