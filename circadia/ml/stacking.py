"""Level-two stacking on out-of-fold base predictions, and batch scoring with fold ensembles.

Scoring is one narrow plan per input: the features of a row are gathered once,
every fold model adds its prediction column, then blends, summaries, the meta
model and class cuts are projections. No shuffle.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circadia.functions.ordinal import DEFAULT_CUTS, apply_thresholds, threshold_margin
from circadia.ml.boosting import BoostedTrees, Task, boosted_outputs, grow
from circadia.ml.design import feature_cells
from circadia.ml.estimators import fit_regressor
from circadia.ml.linear import LINEAR_KINDS, fit_linear
from circadia.ml.presets import META_PRESETS, BoostPreset
from circadia.ml.store import Bundle
from circadia.operators import ensemble, metrics
from circadia.session import materialize

SUMMARIES = ["mean", "std", "min", "max"]
META_MODELS = (*LINEAR_KINDS, *META_PRESETS)
BOOSTED_META = tuple(name for name, preset in META_PRESETS.items() if isinstance(preset, BoostPreset))


@dataclass
class Stack:
    name: str
    model: PipelineModel
    inputs: list[str]
    mode: str
    cuts: tuple[float, float, float]
    predictions: DataFrame  # id, sii, pred
    scores: dict[str, float]


def stack_inputs(wide: DataFrame, base_names: list[str], mode: str = "chained") -> DataFrame:
    absent = [b for b in base_names if b not in wide.columns]
    if absent:
        raise ValueError(f"out-of-fold table lacks base-model column(s): {', '.join(absent)}")
    return ensemble.meta_features(wide, base_names, mode)


def meta_predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Meta model prediction as column ``pred``, whatever its kind."""
    out = model.transform(df).withColumnRenamed("prediction", "pred")
    return out.drop("features", *[c for c in out.columns if c.startswith("_f_")])


def grow_metas(data: DataFrame, inputs: list[str], tasks: list[tuple[str, int]], label: str = "sii") -> dict[tuple[str, int], PipelineModel]:
    """Boosted meta models side by side, unweighted; each is named with the fold it must not learn from (0: none)."""
    grown = grow(data, inputs, label, [Task(meta, META_PRESETS[meta], fold) for meta, fold in tasks]) if tasks else []
    return {task: PipelineModel([g.model]) for task, g in zip(tasks, grown)}


def fit_meta(data: DataFrame, inputs: list[str], meta: str, label: str = "sii") -> PipelineModel:
    """Fit one of META_MODELS on the named columns, unweighted."""
    if meta in LINEAR_KINDS:
        return fit_linear(data, inputs, label, kind=meta)
    if meta in BOOSTED_META:
        return grow_metas(data, inputs, [(meta, 0)], label)[meta, 0]
    if meta in META_PRESETS:
        return fit_regressor(data, inputs, label, META_PRESETS[meta])
    raise ValueError(f"unknown meta model '{meta}', expected one of {META_MODELS}")


def fit_stack(
    wide: DataFrame, base_names: list[str], meta: str = "ridge", mode: str = "chained", label: str = "sii", model: PipelineModel | None = None
) -> Stack:
    """Unweighted meta fit on all out-of-fold rows, unless ``model`` is that fit; cuts tuned on its in-sample predictions."""
    data = stack_inputs(wide, base_names, mode)
    inputs = list(base_names) + SUMMARIES
    model = model or fit_meta(data, inputs, meta, label)
    preds = meta_predict(model, data).select("id", F.col(label).cast("double").alias(label), "pred").persist()
    cut_row = metrics.fit_thresholds(preds, label, "pred").collect()[0]
    cuts = (cut_row["t1"], cut_row["t2"], cut_row["t3"])
    scored = preds.withColumn("cls", apply_thresholds("pred", cuts))
    s = metrics.score_groups(scored.withColumn("_g", F.lit(meta)), label, "pred", "cls", ["_g"]).collect()[0]
    scores = {"rmse": s["rmse"], "accuracy": s["accuracy"], "qwk": s["qwk"], "default_qwk": cut_row["default_qwk"]}
    return Stack(meta, model, inputs, mode, cuts, preds, scores)


def score_models(df: DataFrame, models: dict[str, dict[int, PipelineModel]]) -> tuple[DataFrame, dict[str, list[str]]]:
    """One prediction column ``<model>_fold<k>`` per fold model that applies, and these columns by model.

    The features are gathered from the row once for all models that use the same ones, and all boosted models
    among them score a batch of rows together. Fold models that cannot score the table are named and skipped.
    """
    columns: dict[str, list[str]] = {name: [] for name in models}
    boosted: dict[tuple[str, ...], dict[str, BoostedTrees]] = {}
    others: dict[str, tuple[tuple[str, ...], PipelineModel]] = {}
    for name, folds in models.items():
        for fold, model in sorted(folds.items()):
            try:
                model.transform(df).schema  # analysis errors surface here, before the fold is used
            except Exception as exc:
                print(f"skipping fold model {name}/{fold}: {exc}")
                continue
            column, first = f"{name}_fold{fold}", model.stages[0]
            columns[name].append(column)
            features = tuple(first.getOrDefault(first.features))
            if isinstance(first, BoostedTrees) and not first.classes:
                boosted.setdefault(features, {})[column] = first
            else:
                others[column] = features, model
    known = {f: f"_cells{k}" for k, f in enumerate(dict.fromkeys([*boosted, *(f for f, _ in others.values())]))}
    out = df.select("*", *[feature_cells(list(f)).alias(c) for f, c in known.items()])
    for features, group in boosted.items():
        found = boosted_outputs(list(group.values()), F.col(known[features]))
        out = out.withColumn("_boosted", found).select(*out.columns, *[F.col("_boosted")[k].alias(c) for k, c in enumerate(group)])
    for column, (features, model) in others.items():
        staged = model.stages[0].filled(F.col(known[features]))
        scored = PipelineModel(model.stages[1:]).transform(out.withColumn("features", staged))
        out = scored.select(*out.columns, F.col("prediction").alias(column))
    return out.select(*df.columns, *[c for found in columns.values() for c in found]), columns


def score_folds(df: DataFrame, fold_models: dict[int, PipelineModel], prefix: str) -> tuple[DataFrame, list[str]]:
    """One prediction column ``<prefix>_fold<k>`` per fold model that applies; failing folds are skipped."""
    scored, columns = score_models(df, {prefix: fold_models})
    return scored, columns[prefix]


def predict_single(df: DataFrame, bundle: Bundle, model: str, id_col: str = "id") -> tuple[DataFrame, tuple[float, ...]]:
    """sii (class by saved or default cuts), sii_raw, sii_std (population), sii_confidence (margin to a cut)."""
    scored, cols = score_folds(df, bundle.base[model], model)
    if not cols:
        raise ValueError(f"no fold model of '{model}' could score the input")
    cuts = tuple(bundle.cuts.get(model) or DEFAULT_CUTS)
    ms = ensemble.fold_mean_std(scored, cols, id_col)
    return (
        ms.select(
            id_col,
            apply_thresholds("sii_raw", cuts).alias("sii"),
            "sii_raw",
            "sii_std",
            threshold_margin("sii_raw", cuts).alias("sii_confidence"),
        ),
        cuts,
    )


def predict_stack(df: DataFrame, bundle: Bundle, id_col: str = "id") -> DataFrame:
    """Kappa-weighted fold blends per base model, chained summaries, meta model, meta cuts."""
    if bundle.meta is None:
        raise ValueError("model bundle has no meta model")
    base_names = [b for b in bundle.meta_inputs if b not in SUMMARIES]
    absent = [b for b in base_names if b not in bundle.base or not bundle.base[b]]
    if absent:
        raise ValueError(f"model bundle lacks fold models of: {', '.join(absent)}")
    staged, fold_cols = score_models(df, {b: bundle.base[b] for b in base_names})
    weights = {}
    for b, cols in fold_cols.items():
        for c in cols:
            fold = int(c.rsplit("fold", 1)[1])
            weights[(b, cols.index(c) + 1)] = bundle.fold_qwk.get((b, fold))
    blended = ensemble.weighted_fold_blend(staged, fold_cols, weights, id_col)
    inputs = ensemble.meta_features(blended, base_names, bundle.meta_mode)
    pred = meta_predict(bundle.meta, inputs)
    cuts = tuple(bundle.meta_cuts or DEFAULT_CUTS)
    return pred.select(id_col, F.col("pred").alias("sii"), apply_thresholds("pred", cuts).alias("sii_rounded"))



def cross_fitted_stack_score(
    wide: DataFrame, folds: DataFrame, base_names: list[str], meta: str = "ridge", mode: str = "chained", label: str = "sii"
) -> dict[str, float]:
    """Meta-model score measured on rows it was not fitted on.

    For each fold k the meta model and its class cuts are fitted on the
    out-of-fold table without fold k and applied to fold k; the held-out
    predictions of all folds are scored together. The in-sample score of
    ``fit_stack`` reuses the same rows for fitting, cutting and scoring. The
    table is put together once for all folds.
    """
    data = materialize(wide.join(folds.select("id", "fold"), "id"))
    parts = []
    for k in sorted(r["fold"] for r in data.select("fold").distinct().collect()):
        st = fit_stack(data.where(F.col("fold") != k).drop("fold"), base_names, meta, mode, label)
        held = stack_inputs(data.where(F.col("fold") == k), base_names, mode)
        pred = meta_predict(st.model, held).select("id", F.col(label).cast("double").alias(label), "pred")
        parts.append(pred.withColumn("cls", apply_thresholds("pred", st.cuts)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    s = metrics.score_groups(out.withColumn("_g", F.lit(meta)), label, "pred", "cls", ["_g"]).collect()[0]
    return {"rmse": s["rmse"], "accuracy": s["accuracy"], "qwk": s["qwk"]}


def compare_meta_models(
    wide: DataFrame, base_names: list[str], metas: tuple[str, ...] = META_MODELS, label: str = "sii", parallelism: int = 8
) -> tuple[dict[str, Stack], DataFrame]:
    """Every meta model fitted on an out-of-fold table (id, fold, label, base predictions), and their scores.

    ``cv_rmse`` is taken over all rows, each predicted by a fit without its fold; the other scores are in-sample.
    All boosted models grow together.
    """
    inputs = [*base_names, *SUMMARIES]
    folds = sorted(r["fold"] for r in wide.select("fold").distinct().collect())
    data = materialize(stack_inputs(wide, base_names).drop("fold").join(wide.select("id", "fold"), "id"))
    boosted = grow_metas(data, inputs, [(m, f) for m in metas if m in BOOSTED_META for f in (0, *folds)], label)

    def held_out(task: tuple[str, int]) -> DataFrame:
        meta, fold = task
        model = boosted.get(task) or fit_meta(data.where(F.col("fold") != fold), inputs, meta, label)
        held = meta_predict(model, data.where(F.col("fold") == fold))
        return held.select(F.lit(meta).alias("meta_model"), F.pow(F.col("pred") - F.col(label), 2).alias("loss"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        stacks = dict(zip(metas, pool.map(lambda m: fit_stack(wide, base_names, m, label=label, model=boosted.get((m, 0))), metas)))
        parts = list(pool.map(held_out, [(m, f) for m in metas for f in folds]))
    losses = reduce(DataFrame.unionByName, parts).groupBy("meta_model").agg(F.sqrt(F.avg("loss")).alias("cv_rmse"))
    rows = [(m, *[s.scores[k] for k in ("rmse", "accuracy", "qwk")]) for m, s in stacks.items()]
    fitted = wide.sparkSession.createDataFrame(rows, "meta_model string, rmse double, accuracy double, qwk double")
    return stacks, fitted.join(losses, "meta_model", "left")
