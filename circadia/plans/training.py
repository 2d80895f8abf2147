"""Training and scoring jobs: cross-fitted base models, stacking, scoring and diagnostics.

Training is the expensive step, so a session keeps one cross-fit per
(tables folder, model set) and every job that needs the same fold models
reuses it. ``run_*`` entry points take input and output paths.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circadia.functions.ordinal import apply_thresholds, argmax_class, round_to_class
from circadia.ml import diagnostics, estimators
from circadia.ml.boosting import Task, grow
from circadia.ml.crossfit import CrossFit, cross_fit, fold_table
from circadia.ml.design import design_matrix, feature_names
from circadia.ml.presets import BALANCED_BOOSTERS, BOOSTERS, DEFAULT_BASE_MODELS, FOREST_BASE, FOREST_CLASSIFIER, GBT_BASE, GBT_CLASSIFIER, BoostPreset
from circadia.ml.stacking import Stack, compare_meta_models, fit_stack, predict_single, predict_stack, score_folds, score_models
from circadia.ml.store import Bundle, load_bundle, save_bundle
from circadia.operators import cleaning as cl
from circadia.operators import ensemble, metrics
from circadia.operators.folds import class_weights
from circadia.plans import sensor as sensor_plans
from circadia.plans import subjects as subject_plans
from circadia.plans.tables import table, table_version
from circadia.session import materialize, scratch_path
from circadia.sources import scores as score_store
from circadia.sources.tables import require_columns, write_table_csv

LABEL = "sii"
_CROSS_FITS: dict[tuple, tuple[tuple, "Trained"]] = {}


@dataclass
class Trained:
    prepared: DataFrame
    features: list[str]
    cf: CrossFit
    stack: Stack | None
    bundle: Bundle
    root: str


def _prepared_labelled(spark: SparkSession, tables: str, with_sensor: bool = False) -> DataFrame:
    prepared = subject_plans.subject_prep_job(spark, tables)
    if with_sensor:
        joined, _, _ = sensor_plans.feature_table(spark, sensor_plans.series(spark, tables), prepared)
        prepared = joined
    return prepared


def train(
    spark: SparkSession, tables: str, models: tuple[str, ...] = DEFAULT_BASE_MODELS, meta: str = "ridge", with_sensor: bool = False
) -> Trained:
    """Prepare, cross-fit base models, stack, save the bundle; kept for the session until its tables change."""
    key = (tables, models, meta, with_sensor)
    version = (spark.sparkContext.applicationId, table_version(spark, tables, ["subjects", "field_dictionary"] + ["actigraphy"] * with_sensor))
    if key in _CROSS_FITS:
        known, trained = _CROSS_FITS.pop(key)
        if known == version:
            _CROSS_FITS[key] = known, trained
            return trained
        if known[0] == version[0]:
            trained.prepared.unpersist()
    subjects = table(spark, tables, "subjects")
    require_columns(subjects, ["id", LABEL], "participant table")
    prepared = _prepared_labelled(spark, tables, with_sensor).persist()
    features = feature_names(prepared)
    cf = cross_fit(prepared, features, models)
    wide = ensemble.oof_table(cf.oof, list(models))
    stack = fit_stack(wide, list(models), meta) if len(models) > 1 else None
    training_imputer = subject_plans.fit_training_imputer(spark, subjects, subject_plans.dictionary(spark, tables))
    bundle = Bundle(
        features=features,
        base={m: {f: cf.models[(m, f)] for (mm, f) in cf.models if mm == m} for m in models},
        cuts={m: list(c) for m, c in cf.cuts.items()},
        fold_qwk=cf.fold_qwk(),
        meta=stack.model if stack else None,
        meta_name=stack.name if stack else None,
        meta_inputs=stack.inputs if stack else [],
        meta_mode=stack.mode if stack else "chained",
        meta_cuts=list(stack.cuts) if stack else None,
        train_columns=[c for c in prepared.columns if c not in ("id", LABEL)],
        fills=training_imputer.fills,
    )
    root = scratch_path(spark, "models")
    save_bundle(spark, bundle, root)
    score_store.write_scores(score_store.to_long(cf.scores, ["rmse", "accuracy", "qwk"]), f"{root}/scores")
    if stack is not None:
        meta_scores = [(stack.name, 0, k, float(v) if v is not None else None) for k, v in stack.scores.items()]
        score_store.write_scores(spark.createDataFrame(meta_scores, score_store.SCORE_SCHEMA), f"{root}/meta_scores")
        est = stack.model.stages[-1]
        weights = est.coefficients.toArray() if hasattr(est, "coefficients") else est.featureImportances.toArray()
        print(f"meta model {stack.name}: " + ", ".join(f"{n}={w:.4f}" for n, w in zip(stack.inputs, weights)))
    trained = Trained(prepared, features, cf, stack, bundle, root)
    _CROSS_FITS[key] = version, trained
    return trained


# --- design matrix and single fits ---------------------------------------------------


def design_matrix_job(spark: SparkSession, tables: str) -> DataFrame:
    """id, label and the numeric feature values (array) of prepared labelled participants."""
    return design_matrix(subject_plans.subject_prep_job(spark, tables))[0]


def _labelled_features(spark: SparkSession, tables: str) -> tuple[DataFrame, list[str]]:
    prepared = subject_plans.subject_prep_job(spark, tables).persist()
    return prepared, feature_names(prepared)


def boosted_regressor_fit_job(spark: SparkSession, tables: str) -> DataFrame:
    """In-sample predictions of one booster (base preset, 500 rounds) over all labelled rows."""
    prepared, names = _labelled_features(spark, tables)
    model = estimators.fit_regressor(prepared, names, LABEL, GBT_BASE)
    model.write().overwrite().save(scratch_path(spark, "gbt-regressor"))
    return model.transform(prepared).select("id", F.col("prediction").alias("pred"))


def forest_regressor_fit_job(spark: SparkSession, tables: str) -> DataFrame:
    """In-sample predictions of a 200-tree, depth-8 forest over all labelled rows (model saved)."""
    prepared, names = _labelled_features(spark, tables)
    model = estimators.fit_regressor(prepared, names, LABEL, FOREST_BASE)
    model.write().overwrite().save(scratch_path(spark, "forest-regressor"))
    return model.transform(prepared).select("id", F.col("prediction").alias("pred"))


def balanced_class_weights(rows: DataFrame, label: str) -> dict[int, float]:
    """Per class the number of rows over the number of classes times the class's own rows."""
    counts = {r["c"]: r["count"] for r in rows.groupBy(F.col(label).cast("int").alias("c")).count().collect() if r["c"] is not None}
    return {c: sum(counts.values()) / (len(counts) * n) for c, n in counts.items()}


def _class_table(probs: DataFrame) -> DataFrame:
    return probs.select("id", "p0", "p1", "p2", "p3", argmax_class(["p0", "p1", "p2", "p3"]).alias("cls"))


def class_probabilities(scored: DataFrame) -> DataFrame:
    """id and p0..p3 of rows that a boosted classifier has scored."""
    return scored.select("id", *[F.col("probability")[c].alias(f"p{c}") for c in range(4)])


def boosted_classifier_fit_job(spark: SparkSession, tables: str, balanced: bool = False) -> DataFrame:
    """In-sample class probabilities and class of one booster for all classes (model saved).

    With no held-out fold, a tenth of the rows decides when it stops.
    """
    prepared, names = _labelled_features(spark, tables)
    weights = balanced_class_weights(prepared, LABEL) if balanced else None
    grown = grow(prepared, names, LABEL, [Task("classifier", replace(GBT_CLASSIFIER, own_rows=True), 0, weights, 4)])[0]
    grown.model.write().save(scratch_path(spark, "boosted-classifier"))
    return _class_table(class_probabilities(grown.model.transform(prepared)))


def forest_classifier_fit_job(spark: SparkSession, tables: str) -> DataFrame:
    """In-sample class probabilities and class of a class-balanced forest (model saved)."""
    prepared, names = _labelled_features(spark, tables)
    data = estimators.balanced_weights(prepared, LABEL, 1.0)
    model = estimators.fit_forest_classifier(data, names, LABEL, FOREST_CLASSIFIER, estimators.WEIGHT_COL)
    model.write().overwrite().save(scratch_path(spark, "forest-classifier"))
    return _class_table(estimators.forest_probabilities(model, prepared))


def early_stopped_boosting_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per fold: boost on the other folds, stop after 50 rounds without a lower held-out RMSE; models are saved."""
    prepared, names = _labelled_features(spark, tables)
    folded = fold_table(prepared)
    preset = BoostPreset("early", rounds=500, depth=5, patience=50)
    root = scratch_path(spark, "early-stopped")
    rows = []
    for fold, grown in enumerate(grow(folded, names, LABEL, [Task("early", preset, f) for f in range(1, 6)]), 1):
        grown.model.write().save(f"{root}/fold={fold}")
        rows.append((fold, grown.rounds, grown.curve[grown.rounds - 1] if grown.curve else None))
    return spark.createDataFrame(rows, "fold int, rounds int, valid_rmse double")


# --- cross-fitting and stacking ------------------------------------------------------


def base_model_cross_fit_job(spark: SparkSession, tables: str) -> DataFrame:
    """Out-of-fold prediction of every base model for every labelled participant."""
    t = train(spark, tables)
    return t.cf.oof.select("id", "model", "fold", "pred", "sii")


def run_base_model_cross_fit(spark: SparkSession, tables: str, output_dir: str) -> Trained:
    """Entry point: cross-fit, save fold models, out-of-fold table, fold scores, cuts and their summary."""
    t = train(spark, tables)
    save_bundle(spark, t.bundle, output_dir)
    wide = ensemble.oof_table(t.cf.oof, list(t.bundle.base))
    write_table_csv(wide, os.path.join(output_dir, "oof"))
    score_store.write_scores(score_store.to_long(t.cf.scores, ["rmse", "accuracy", "qwk"]), os.path.join(output_dir, "scores"))
    for r in metrics.cv_summary(t.cf.scores).collect():
        print(f"{r['model']} {r['metric']}: mean {r['mean']:.4f}, std {r['std']:.4f}")
    return t


def base_preset_comparison_job(spark: SparkSession, tables: str, presets: tuple = (*BOOSTERS, FOREST_BASE)) -> DataFrame:
    """Mean and spread of held-out RMSE, accuracy and kappa of every base preset over the same folds.

    Classes are cut where a fold's own kappa is highest. Saves every fold model, the out-of-fold table with
    a column per preset, and kappa per preset and fold.
    """
    prepared = materialize(_prepared_labelled(spark, tables))
    chosen = {p.name: p for p in presets}
    cf = cross_fit(prepared, feature_names(prepared), tuple(chosen), presets=chosen)
    root = scratch_path(spark, "base-presets")
    for (name, fold), model in cf.models.items():
        model.write().save(f"{root}/models/{name}/fold={fold}")
    write_table_csv(ensemble.oof_table(cf.oof, list(chosen)), f"{root}/oof")
    keys = ["model", "fold"]
    cuts = metrics.fit_thresholds(cf.oof, LABEL, "pred", keys).select(*keys, F.array("t1", "t2", "t3").alias("cuts"))
    classes = F.size(F.filter("cuts", lambda cut: F.col("pred") >= cut))
    scores = materialize(metrics.score_groups(cf.oof.join(F.broadcast(cuts), keys).withColumn("cls", classes), LABEL, "pred", "cls", keys))
    score_store.write_scores(score_store.to_long(scores, ["qwk"]), f"{root}/scores")
    return scores.groupBy(F.col("model").alias("preset")).agg(
        F.sum("rows").cast("long").alias("rows"), F.avg("rmse").alias("rmse"), F.stddev_pop("rmse").alias("rmse_std"),
        F.avg("accuracy").alias("accuracy"), F.avg("qwk").alias("qwk"), F.stddev_pop("qwk").alias("qwk_std"),
    )


def stack_meta_training_job(spark: SparkSession, tables: str) -> DataFrame:
    """In-sample RMSE, accuracy and kappa of the meta model with its fitted cuts."""
    t = train(spark, tables)
    s = t.stack
    return spark.createDataFrame([(s.name, s.scores["rmse"], s.scores["accuracy"], s.scores["qwk"])], "meta_model string, rmse double, accuracy double, qwk double")


def read_out_of_fold(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """An out-of-fold table from a header CSV, and the names of its base models."""
    from circadia.sources.tables import read_table

    wide = read_table(spark, path)
    require_columns(wide, ["id", LABEL], "out-of-fold table")
    return wide, [c for c in wide.columns if c not in ("id", "fold", LABEL)]


def save_stack(spark: SparkSession, stack: Stack, path: str) -> None:
    """Save a meta model with its inputs and cuts, and its scores as text."""
    save_bundle(spark, Bundle([], {}, meta=stack.model, meta_name=stack.name, meta_inputs=stack.inputs, meta_cuts=list(stack.cuts)), path)
    scores = [(stack.name, 0, k, None if stack.scores[k] is None else float(stack.scores[k])) for k in ("rmse", "accuracy", "qwk")]
    score_store.write_scores(spark.createDataFrame(scores, score_store.SCORE_SCHEMA), f"{path}/scores")


def run_meta_training(spark: SparkSession, input_path: str, output_path: str, meta: str = "ridge") -> Stack:
    """Entry point: an out-of-fold CSV in; the saved meta model, its cuts and its scores out."""
    wide, base_names = read_out_of_fold(spark, input_path)
    stack = fit_stack(wide, base_names, meta)
    save_stack(spark, stack, output_path)
    return stack


def meta_model_comparison(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Fit, save and score every meta model on one out-of-fold CSV that also has a fold column."""
    wide, base_names = read_out_of_fold(spark, input_path)
    require_columns(wide, ["fold"], "out-of-fold table")
    stacks, scores = compare_meta_models(wide, base_names)
    for name, stack in stacks.items():
        save_stack(spark, stack, f"{output_path}/{name}")
    return scores


def sensor_feature_uplift_job(spark: SparkSession, tables: str, model: str = "forest", presets: dict | None = None) -> DataFrame:
    """Out-of-fold scores of one base model with and without the sensor features.

    Both fits use the same folds; participants without recordings stay in, their gaps filled with the means
    of the training rows. Scores are given for all participants and for those with recordings.
    """
    recorded = sensor_plans.series(spark, tables).select("id").distinct().withColumn("recorded", F.lit(True))
    parts = []
    for name, with_sensor in (("table", False), ("table_sensor", True)):
        prepared = materialize(_prepared_labelled(spark, tables, with_sensor))
        oof = cross_fit(prepared, feature_names(prepared), (model,), presets=presets).oof
        parts.append(oof.select("id", LABEL, "pred", F.lit(name).alias("feature_set")))
    scored = parts[0].unionByName(parts[1]).join(recorded, "id", "left").withColumn("cls", apply_thresholds("pred"))
    cohorts = F.explode(F.when(F.col("recorded"), F.array(F.lit("all"), F.lit("recorded"))).otherwise(F.array(F.lit("all"))))
    keys = ["feature_set", "cohort"]
    scores = metrics.score_groups(scored.withColumn("cohort", cohorts), LABEL, "pred", "cls", keys)
    every = spark.createDataFrame([(s, c) for s in ("table", "table_sensor") for c in ("all", "recorded")], "feature_set string, cohort string")
    return every.join(scores, keys, "left").select(*keys, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "rmse", "accuracy", "qwk")


def stack_cross_fitted_score_job(spark: SparkSession, tables: str) -> DataFrame:
    """Meta model scored on held-out folds of the out-of-fold table, beside its in-sample score."""
    from circadia.ml.stacking import cross_fitted_stack_score

    t = train(spark, tables)
    wide = ensemble.oof_table(t.cf.oof, list(t.bundle.base))
    held = cross_fitted_stack_score(wide, t.cf.folded, list(t.bundle.base), t.stack.name, t.stack.mode)
    row = (t.stack.name, held["rmse"], held["accuracy"], held["qwk"], t.stack.scores["rmse"], t.stack.scores["qwk"])
    return spark.createDataFrame(
        [row], "meta_model string, rmse double, accuracy double, qwk double, in_sample_rmse double, in_sample_qwk double"
    )


def oof_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Out-of-fold predictions pivoted to one column per base model beside the label."""
    t = train(spark, tables)
    return ensemble.oof_table(t.cf.oof, list(t.bundle.base))


def _new_aligned(spark: SparkSession, tables: str, bundle: Bundle) -> DataFrame:
    prepared = subject_plans.new_subject_prep_job(spark, tables)
    return cl.align_columns(cl.ensure_id(prepared), bundle.train_columns)


def single_model_scoring_job(spark: SparkSession, tables: str, model: str = "gbt") -> DataFrame:
    t = train(spark, tables)
    out, cuts = predict_single(_new_aligned(spark, tables, t.bundle), t.bundle, model)
    print(f"cuts used for {model}: {cuts}")
    return out


def run_single_model_scoring(
    spark: SparkSession, model_dir: str, new_subjects_path: str, dictionary_path: str | None, output_path: str, model: str = "gbt"
) -> DataFrame:
    """Entry point: one base model's fold models from a saved bundle score new participants (header CSV)."""
    from circadia.sources.tables import dictionary_map, read_table

    bundle = load_bundle(spark, model_dir, required=[model])
    prepared, _ = cl.prepare_subjects(read_table(spark, new_subjects_path), dictionary_map(spark, dictionary_path))
    out, cuts = predict_single(cl.align_columns(cl.ensure_id(prepared), bundle.train_columns), bundle, model)
    print(f"cuts used for {model}: {cuts}")
    write_table_csv(out, output_path)
    return out


def stack_scoring_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stacked-ensemble scores and classes of the prepared, aligned new participants."""
    t = train(spark, tables)
    return predict_stack(_new_aligned(spark, tables, t.bundle), t.bundle)


def run_stack_scoring(spark: SparkSession, model_dir: str, new_subjects_path: str, dictionary_path: str | None, output_path: str) -> DataFrame:
    """Entry point: load a saved bundle, prepare and align new participants, score, write header CSV."""
    from circadia.sources.tables import dictionary_map, read_table

    bundle = load_bundle(spark, model_dir)
    prepared, _ = cl.prepare_subjects(read_table(spark, new_subjects_path), dictionary_map(spark, dictionary_path))
    out = predict_stack(cl.align_columns(cl.ensure_id(prepared), bundle.train_columns), bundle)
    write_table_csv(out, output_path)
    return out


def new_subject_scoring_job(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Train with sensor features attached, score new participants with their own sensor features.

    Writes the training table, the aligned scoring table and the predictions
    (header CSV) next to the saved model bundle.
    """
    t = train(spark, tables, with_sensor=True)
    new_table = sensor_plans.new_subject_feature_table_full(spark, tables)
    aligned = cl.align_columns(cl.ensure_id(new_table), t.bundle.train_columns)
    out = predict_stack(aligned, t.bundle)
    root = output_dir or t.root
    write_table_csv(t.prepared, os.path.join(root, "training_table"))
    write_table_csv(aligned, os.path.join(root, "scoring_table"))
    write_table_csv(out, os.path.join(root, "predictions"))
    return out


def run_new_subject_scoring(spark: SparkSession, tables: str, output_dir: str) -> DataFrame:
    """Entry point: folder of tables in, training/scoring tables, models and predictions out."""
    t = train(spark, tables, with_sensor=True)
    save_bundle(spark, t.bundle, os.path.join(output_dir, "models"))
    return new_subject_scoring_job(spark, tables, output_dir)


def model_store_roundtrip_job(spark: SparkSession, tables: str) -> DataFrame:
    """Fold-model predictions before saving and after loading the bundle back."""
    t = train(spark, tables)
    aligned = _new_aligned(spark, tables, t.bundle)
    loaded = load_bundle(spark, t.root, required=list(t.bundle.base))
    assert loaded.features == t.bundle.features and loaded.cuts == {m: list(c) for m, c in t.bundle.cuts.items()}
    versions = {f"saved_{m}": f for m, f in t.bundle.base.items()} | {f"loaded_{m}": f for m, f in loaded.base.items()}
    scored, columns = score_models(aligned, versions)
    pairs = [
        F.struct(F.lit(model).alias("model"), F.lit(fold).alias("fold"), F.col(f"saved_{model}_fold{fold}").alias("pred_saved"), F.col(f"loaded_{model}_fold{fold}").alias("pred_loaded"))
        for model, folds in t.bundle.base.items() for fold in sorted(folds) if f"loaded_{model}_fold{fold}" in columns[f"loaded_{model}"]
    ]
    return scored.select("id", F.inline(F.array(*pairs)))


def model_importance_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per fold model and the meta model: importance of each feature."""
    t = train(spark, tables)
    models = dict(t.cf.models)
    features = {k: t.features for k in models}
    if t.stack is not None:
        models[(t.stack.name, 0)] = t.stack.model
        features[(t.stack.name, 0)] = t.stack.inputs
    return diagnostics.model_importance(spark, models, features)


def top_features_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most important features per fold model; all for the meta model."""
    return diagnostics.top_features(model_importance_job(spark, tables))


def permutation_importance_job(spark: SparkSession, tables: str, model: str = "gbt") -> DataFrame:
    """Mean and spread of the score loss when one feature is permuted in held-out fold 1."""
    t = train(spark, tables)
    held = t.cf.folded.where(F.col("fold") == 1)
    return diagnostics.permutation_importance(t.cf.models[(model, 1)], held, t.features)


def boosting_iteration_curve_job(spark: SparkSession, tables: str, model: str = "gbt") -> DataFrame:
    """Held-out RMSE after each boosting round of every boosted fold model."""
    t = train(spark, tables)
    curves = {(name, fold): curve[: t.cf.rounds[name, fold]] for (name, fold), curve in sorted(t.cf.curves.items()) if name == model}
    rows = [(name, fold, at, loss) for (name, fold), curve in curves.items() for at, loss in enumerate(curve, 1)]
    return spark.createDataFrame(rows, "model string, fold int, round int, rmse double")


def learning_curve_job(spark: SparkSession, tables: str) -> DataFrame:
    """Train and held-out accuracy of a forest classifier at growing training shares."""
    prepared, names = _labelled_features(spark, tables)
    return diagnostics.learning_curve(spark, fold_table(prepared), names)


def held_out_forest(folded: DataFrame, names: list[str], fold: int, balanced: bool = True):
    """A forest classifier fitted without one fold, and its class probabilities for that fold."""
    rows = folded.where(F.col("fold") != fold)
    data = estimators.balanced_weights(rows, LABEL, 1.0) if balanced else rows
    model = estimators.fit_forest_classifier(data, names, LABEL, FOREST_CLASSIFIER, estimators.WEIGHT_COL if balanced else None)
    return model, estimators.forest_probabilities(model, folded.where(F.col("fold") == fold))


def classifier_preset_comparison_job(spark: SparkSession, tables: str, presets: tuple[BoostPreset, ...] = BOOSTERS) -> DataFrame:
    """Held-out log loss, accuracy and kappa of every classifier preset and fold, and the rounds it took.

    Saves every fold model, the held-out log loss after every round, mean and spread of accuracy and kappa,
    and confusion counts.
    """
    prepared, names = _labelled_features(spark, tables)
    folded = fold_table(prepared)
    folds = sorted(r["fold"] for r in folded.select("fold").distinct().collect())
    weights = {f: balanced_class_weights(folded.where(F.col("fold") != f), LABEL) for f in folds}
    root = scratch_path(spark, "classifier-presets")
    tasks = [Task(p.name, p, f, weights[f] if p.name in BALANCED_BOOSTERS else None, 4) for p in presets for f in folds]
    held = lambda f: folded.where(F.col("fold") == f)
    with ThreadPoolExecutor(max_workers=5) as pool:
        forests = pool.map(lambda f: held_out_forest(folded, names, f), folds)
        grown = grow(folded, names, LABEL, tasks)
        fitted = [(t.name, t.fold, g.model, class_probabilities(g.model.transform(held(t.fold)))) for t, g in zip(tasks, grown)]
        fitted += [("forest", f, *found) for f, found in zip(folds, forests)]
    for name, fold, model, _ in fitted:
        model.write().save(f"{root}/models/{name}/fold={fold}")
    curves = [(t.name, t.fold, at, loss) for t, g in zip(tasks, grown) for at, loss in enumerate(g.curve, 1)]
    write_table_csv(spark.createDataFrame(curves, "preset string, fold int, round int, log_loss double"), f"{root}/curves")
    parts = [probs.select("*", F.lit(name).alias("model"), F.lit(fold).alias("fold")) for name, fold, _, probs in fitted]
    out = reduce(DataFrame.unionByName, parts).join(folded.select("id", LABEL), "id")
    chance = F.array("p0", "p1", "p2", "p3")[F.col(LABEL).cast("int")]
    out = materialize(out.withColumns({"cls": argmax_class(["p0", "p1", "p2", "p3"]), "loss": -F.log(F.greatest(chance, F.lit(1e-15)))}))
    classifier_reports(out, root)
    rounds = spark.createDataFrame([(t.name, t.fold, g.rounds, len(g.curve) or g.rounds) for t, g in zip(tasks, grown)], "model string, fold int, best_round int, last_round int")
    keys = ["model", "fold"]
    scores = metrics.score_groups(out.withColumn("_p", F.col("cls").cast("double")), LABEL, "_p", "cls", keys)
    losses = out.groupBy(*keys).agg(F.avg("loss").alias("log_loss"))
    return scores.join(losses, keys).join(rounds, keys, "left").select(
        F.col("model").alias("preset"), "fold", F.col("rows").cast("long"), "best_round", "last_round", "log_loss", "accuracy", "qwk"
    )


def classifier_cross_fit(spark: SparkSession, tables: str, balanced: bool = True) -> tuple[DataFrame, DataFrame]:
    """Out-of-fold classes and probabilities of a boosted and a forest classifier per fold.

    Returns (long table id, model, fold, p0..p3, cls, sii) and the folded frame.
    """
    prepared, names = _labelled_features(spark, tables)
    folded = fold_table(prepared)
    root = scratch_path(spark, "classifiers")
    weights = {f: balanced_class_weights(folded.where(F.col("fold") != f), LABEL) if balanced else None for f in range(1, 6)}

    def scored(name: str, fold: int, model, probs: DataFrame) -> DataFrame:
        model.write().save(f"{root}/{name}/fold={fold}")
        return probs.select("*", F.lit(name).alias("model"), F.lit(fold).alias("fold"))

    def forest(fold: int) -> DataFrame:
        return scored("forest_classifier", fold, *held_out_forest(folded, names, fold, balanced))

    with ThreadPoolExecutor(max_workers=5) as pool:
        forests = pool.map(forest, range(1, 6))
        grown = grow(folded, names, LABEL, [Task("gbt_classifier", GBT_CLASSIFIER, f, weights[f], 4) for f in range(1, 6)])
        parts = [scored("gbt_classifier", f, g.model, class_probabilities(g.model.transform(folded.where(F.col("fold") == f)))) for f, g in enumerate(grown, 1)]
        parts += forests
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))
    out = out.join(folded.select("id", LABEL), "id").withColumn("cls", argmax_class(["p0", "p1", "p2", "p3"]))
    return materialize(out), folded


def classifier_reports(out: DataFrame, root: str) -> None:
    """Accuracy and kappa per (model, fold) with their mean and spread, and confusion counts per model."""
    scores = metrics.score_groups(out.withColumn("_p", F.col("cls").cast("double")), LABEL, "_p", "cls", ["model", "fold"])
    write_table_csv(scores.select("model", "fold", "rows", "accuracy", "qwk"), os.path.join(root, "fold_scores"))
    write_table_csv(metrics.cv_summary(scores, ("accuracy", "qwk")), os.path.join(root, "score_summary"))
    write_table_csv(metrics.confusion_matrix(out, LABEL, "cls", ["model"]), os.path.join(root, "confusion"))


def classifier_cross_fit_job(spark: SparkSession, tables: str) -> DataFrame:
    """Out-of-fold class of boosted and forest classifiers, with score reports written."""
    out, _ = classifier_cross_fit(spark, tables)
    classifier_reports(out, scratch_path(spark, "classifier-reports"))
    return out.select("id", "model", "fold", "cls", F.col(LABEL).cast("double"))


def soft_vote_ensemble_training_job(spark: SparkSession, tables: str) -> DataFrame:
    """Four cross-fitted classifiers (boosted and forest, balanced and not), soft-voted out of fold."""
    plain, _ = classifier_cross_fit(spark, tables, balanced=False)
    weighted, _ = classifier_cross_fit(spark, tables, balanced=True)
    frames = []
    for tag, df in (("plain", plain), ("balanced", weighted)):
        for name in ("gbt_classifier", "forest_classifier"):
            key = f"{name}_{tag}"
            frames.append((key, df.where(F.col("model") == name).select("id", *[F.col(f"p{c}").alias(f"{key}_p{c}") for c in range(4)])))
    joined = frames[0][1]
    for _, f in frames[1:]:
        joined = joined.join(f, "id")
    vote = ensemble.soft_vote(joined, [[f"{k}_p{c}" for c in range(4)] for k, _ in frames])
    vote = materialize(vote)
    labelled = vote.join(plain.where(F.col("model") == "gbt_classifier").select("id", LABEL), "id")
    s = metrics.score_groups(labelled.withColumn("_g", F.lit("soft_vote")).withColumn("_p", F.col("cls").cast("double")), LABEL, "_p", "cls", ["_g"])
    r = s.collect()[0]
    print(f"soft vote: accuracy {r['accuracy']}, kappa {r['qwk']}")
    return vote


def regression_cross_fit_job(spark: SparkSession, tables: str) -> DataFrame:
    """Unweighted cross-fit, classes by clipped half-even rounding, and a fold-by-fold report for new participants."""
    prepared, names = _labelled_features(spark, tables)
    cf = cross_fit(prepared, names, DEFAULT_BASE_MODELS, weighted=False, cls_rule="round")
    root = scratch_path(spark, "regression-cross-fit")
    train_cols = [c for c in prepared.columns if c not in ("id", LABEL)]
    aligned = cl.align_columns(cl.ensure_id(subject_plans.new_subject_prep_job(spark, tables)), train_cols)
    for model in DEFAULT_BASE_MODELS:
        folds = {f: m for (name, f), m in cf.models.items() if name == model}
        for f, m in folds.items():
            m.write().overwrite().save(f"{root}/models/{model}/fold={f}")
        scored, cols = score_folds(aligned, folds, model)
        write_table_csv(ensemble.fold_report(scored, cols), os.path.join(root, f"fold_report_{model}"))
    return cf.oof.select("id", "model", "fold", "pred", round_to_class("pred").alias("cls"))


def stacking_one_shot_job(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-fit, then per-model cuts fitted on all out-of-fold rows; the meta level is optional."""
    t = train(spark, tables)
    cuts = metrics.fit_thresholds(t.cf.oof, LABEL, "pred", ["model"])
    return cuts.select("model", "t1", "t2", "t3", "qwk", "default_qwk")


def score_folds_job(spark: SparkSession, tables: str, model: str = "gbt") -> DataFrame:
    """One prediction column per available fold model of a base model for new participants."""
    t = train(spark, tables)
    scored, cols = score_folds(_new_aligned(spark, tables, t.bundle), t.bundle.base[model], model)
    return scored.select("id", *cols)


def class_weights_job(spark: SparkSession, tables: str) -> DataFrame:
    """Softened class weights per fold's training split of the stratified folds."""
    prepared, _ = _labelled_features(spark, tables)
    return class_weights(fold_table(prepared), LABEL, "fold")


def stratified_folds_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every labelled participant with its stratified fold (seed 42)."""
    from circadia.operators.folds import stratified_folds

    return stratified_folds(table(spark, tables, "subjects"), LABEL).select("id", F.col(LABEL).cast("double"), "fold")



def run_equal_frequency_classes(spark: SparkSession, input_path: str, output_path: str, score: str = "sii_raw") -> DataFrame:
    """Entry point: raw scores (id, sii_raw) in, quartile classes out as header CSV, rows per class reported."""
    from circadia.operators.ranking import equal_frequency_classes, ordinal_rank
    from circadia.sources.tables import read_table

    scores = read_table(spark, input_path)
    require_columns(scores, ["id", score], "score table")
    n = scores.where(F.col(score).isNotNull()).count()
    out = equal_frequency_classes(ordinal_rank(scores, score, "id"), n).select("id", score, "sii_mapped")
    write_table_csv(out, output_path)
    for r in out.groupBy("sii_mapped").count().orderBy("sii_mapped").collect():
        print(f"class {r['sii_mapped']}: {r['count']} rows")
    return out
