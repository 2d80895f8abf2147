"""Cross-fitting base models: stratified folds, class weights, fold models, out-of-fold rows.

The folded design table is persisted once. Boosters that stop early grow side by
side in shared passes over it. Every other (model, fold) fit is an independent
distributed MLlib job; they are submitted concurrently from a small thread pool,
which keeps a cluster busy when single fits are too small to fill it. Out-of-fold predictions of all fits are one union of held-out
``transform``s, scored for every (model, fold) in one grouped job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circadia.functions.ordinal import DEFAULT_CUTS, apply_thresholds, round_to_class
from circadia.ml.boosting import Task, grow
from circadia.ml.estimators import WEIGHT_COL, fit_regressor
from circadia.ml.presets import BASE_MODELS, DEFAULT_BASE_MODELS, BoostPreset
from circadia.operators import metrics
from circadia.operators.folds import class_weights, stratified_folds
from circadia.session import materialize

ID = "id"
LABEL = "sii"


@dataclass
class CrossFit:
    features: list[str]
    folded: DataFrame  # id, label, fold, features...
    oof: DataFrame  # id, model, fold, pred, sii
    models: dict[tuple[str, int], PipelineModel]
    scores: DataFrame  # model, fold, rows, rmse, accuracy, qwk
    cuts: dict[str, tuple[float, float, float]] = field(default_factory=dict)
    rounds: dict[tuple[str, int], int] = field(default_factory=dict)
    curves: dict[tuple[str, int], list[float]] = field(default_factory=dict)

    def fold_qwk(self) -> dict[tuple[str, int], float | None]:
        return {(r["model"], r["fold"]): r["qwk"] for r in self.scores.select("model", "fold", "qwk").collect()}


def fold_table(prepared: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Labelled rows with their stratified fold, checkpointed once for the many fits that read them."""
    return materialize(stratified_folds(prepared, LABEL, k=k, seed=seed))


def cross_fit(
    prepared: DataFrame,
    features: list[str],
    model_names: tuple[str, ...] = DEFAULT_BASE_MODELS,
    k: int = 5,
    seed: int = 42,
    weighted: bool = True,
    weight_power: float = 0.5,
    parallelism: int = 8,
    early_stopping: bool = True,
    cls_rule: str = "cuts",
    presets: dict | None = None,
) -> CrossFit:
    """Fit every chosen model on each fold's training split and predict its held-out fold.

    ``presets`` maps model names to presets; names not in it use the base presets.
    """
    chosen = {**BASE_MODELS, **(presets or {})}
    folded = fold_table(prepared, k, seed)
    weights = class_weights(folded, LABEL, "fold", k, weight_power).collect() if weighted else []
    by_fold = {}
    for r in weights:
        by_fold.setdefault(r["fold"], {})[int(r[LABEL])] = float(r["weight"])

    def training(fold: int) -> DataFrame:
        train = folded.where(F.col("fold") != fold)
        if not weighted:
            return train
        w = by_fold.get(fold, {})
        expr = F.lit(1.0)
        for c, v in sorted(w.items()):
            expr = F.when(F.col(LABEL).cast("int") == F.lit(c), F.lit(float(v))).otherwise(expr)
        return train.withColumn(WEIGHT_COL, expr)

    def fit(task: tuple[str, int]):
        name, fold = task
        return task, fit_regressor(training(fold), features, LABEL, chosen[name], WEIGHT_COL if weighted else None), None, None

    stopping = lambda preset: isinstance(preset, BoostPreset) and early_stopping and preset.patience
    tasks = [(m, f) for m in model_names for f in range(1, k + 1)]
    together = [t for t in tasks if stopping(chosen[t[0]])]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        others = pool.map(fit, [t for t in tasks if t not in together])
        grown = grow(folded, features, LABEL, [Task(m, chosen[m], f, by_fold.get(f)) for m, f in together], ID) if together else []
        results = [(t, PipelineModel([g.model]), g.rounds, g.curve) for t, g in zip(together, grown)] + list(others)
    models = {t: m for t, m, _, _ in results}
    rounds = {t: r for t, _, r, _ in results if r is not None}
    curves = {t: c for t, _, _, c in results if c is not None}

    parts = []
    for (name, fold), model in models.items():
        held = folded.where(F.col("fold") == fold)
        pred = model.transform(held).select(ID, F.lit(name).alias("model"), F.col("fold").cast("int"), F.col("prediction").alias("pred"), F.col(LABEL).cast("double"))
        parts.append(pred)
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    # A union keeps every input's partitions; narrow it back without a shuffle.
    oof = materialize(oof.coalesce(int(folded.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    cls = apply_thresholds("pred", DEFAULT_CUTS) if cls_rule == "cuts" else round_to_class("pred")
    scores = metrics.score_groups(oof.withColumn("cls", cls), LABEL, "pred", "cls", ["model", "fold"]).persist()
    cuts_df = metrics.fit_thresholds(oof, LABEL, "pred", ["model"]).collect()
    cuts = {r["model"]: (r["t1"], r["t2"], r["t3"]) for r in cuts_df}
    return CrossFit(features, folded, oof, models, scores, cuts, rounds, curves)
