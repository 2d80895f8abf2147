"""Meta models trained from a stored out-of-fold table, and the gain from sensor features."""

import os

import numpy as np
import pytest

from circadia.ml import boosting, stacking
from circadia.ml.presets import ForestPreset
from circadia.ml.stacking import SUMMARIES, compare_meta_models
from circadia.plans import training


@pytest.fixture(scope="module")
def out_of_fold(spark):
    """Made-up predictions of two base models around a known label."""
    rng = np.random.default_rng(5)
    y = rng.integers(0, 4, 200)
    a, b = y + rng.normal(0, 0.5, 200), 0.5 * y + rng.normal(0, 0.8, 200)
    rows = [(f"{n:08x}", n % 5 + 1, float(a[n]), float(b[n]), float(y[n])) for n in range(200)]
    return spark.createDataFrame(rows, "id string, fold int, a double, b double, sii double").coalesce(1).cache()


def test_linear_meta_models_minimise_their_objectives(spark, out_of_fold):
    stacks, scores = compare_meta_models(out_of_fold, ["a", "b"], ("ridge", "lasso", "least_squares"))
    rows = {r.meta_model: r for r in scores.collect()}
    assert min(rows, key=lambda m: rows[m].rmse) == "least_squares" and all(r.cv_rmse > 0 for r in rows.values())
    table = np.array([[r.a, r.b, np.mean([r.a, r.b]), 0, 0, 0, r.sii] for r in out_of_fold.collect()])
    plain = np.column_stack([table[:, :2], np.abs(table[:, 0] - table[:, 1]), np.ones(len(table))])
    best = np.linalg.lstsq(plain, table[:, -1], rcond=None)[0]
    assert rows["least_squares"].rmse <= np.sqrt(np.mean((plain @ best - table[:, -1]) ** 2)) + 1e-6
    # At the lasso's minimum no coefficient has a gradient beyond the penalty.
    from circadia.ml.stacking import stack_inputs

    inputs = ["a", "b", *SUMMARIES]
    x = np.array([[r[c] for c in (*inputs, "sii")] for r in stack_inputs(out_of_fold, ["a", "b"]).collect()])
    fitted = stacks["lasso"].model.stages[-1]
    coef = fitted.coefficients.toArray()
    residual = x[:, -1] - x[:, :-1] @ coef - fitted.intercept
    gradient = x[:, :-1].T @ residual / len(x)
    assert abs(residual.mean()) < 1e-4 and np.all(np.abs(gradient) <= 0.01 + 1e-4)
    assert np.allclose(gradient[coef != 0], 0.01 * np.sign(coef[coef != 0]), atol=1e-4)


def test_boosted_meta_models_grow_together(spark, out_of_fold, monkeypatch):
    calls = []
    monkeypatch.setattr(stacking, "grow", lambda rows, names, label, tasks: calls.append(tasks) or boosting.grow(rows, names, label, tasks))
    metas = ("boosted_leaves", "boosted_penalised")
    stacks, scores = compare_meta_models(out_of_fold, ["a", "b"], metas)
    assert [[(t.name, t.fold) for t in tasks] for tasks in calls] == [[(m, f) for m in metas for f in range(6)]]
    plain, penalised = sorted(scores.collect())
    assert plain.rmse < penalised.rmse < penalised.cv_rmse < 1 and plain.rmse < plain.cv_rmse < 1
    alone = stacking.fit_stack(out_of_fold.drop("fold"), ["a", "b"], "boosted_leaves")
    assert alone.scores["rmse"] == pytest.approx(plain.rmse, abs=1e-9) and alone.cuts == stacks["boosted_leaves"].cuts


def test_held_out_stack_score_puts_its_table_together_once(spark, out_of_fold, monkeypatch):
    plans, fit = [], stacking.fit_stack
    monkeypatch.setattr(stacking, "fit_stack", lambda wide, *args: plans.append(wide._jdf.queryExecution().toString()) or fit(wide, *args))
    found = stacking.cross_fitted_stack_score(out_of_fold.drop("fold"), out_of_fold, ["a", "b"])
    assert len(plans) == 5 and not any("Join" in plan for plan in plans)
    assert 0 < found["rmse"] < 1 and 0.5 < found["qwk"] <= 1


def test_uplift_scores_both_cohorts_from_the_same_rows(spark, sf_dir):
    small = {"forest": ForestPreset("forest", trees=5, depth=3)}
    rows = {(r.feature_set, r.cohort): r for r in training.sensor_feature_uplift_job(spark, sf_dir, presets=small).collect()}
    assert len(rows) == 4
    for cohort in ("all", "recorded"):
        assert rows[("table", cohort)].rows == rows[("table_sensor", cohort)].rows
    labelled = spark.read.parquet(os.path.join(sf_dir, "subjects.parquet")).where("sii is not null").count()
    assert rows[("table", "all")].rows == labelled and rows[("table", "all")].rmse > 0
