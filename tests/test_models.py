import os
import pathlib
import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from circadia.ml import boosting, estimators
from circadia.ml.boosting import Task, grow
from circadia.ml.presets import BoostPreset, ForestPreset
from circadia.ml.stacking import  score_folds, score_models
from circadia.ml.design import design_matrix, feature_names
from circadia.plans import subjects


@pytest.fixture(scope="module")
def planted(spark):
    """Rows with a label driven by x1; x2 is noise and x3 is constant (made up for these tests)."""
    rng = random.Random(5)
    rows = []
    for i in range(160):
        x1 = rng.uniform(0, 3)
        y = float(min(3, max(0, round(x1 + rng.gauss(0, 0.3)))))
        rows.append((f"{i:08x}", x1, rng.uniform(0, 1), 1.0, y))
    return spark.createDataFrame(rows, "id string, x1 double, x2 double, x3 double, sii double").persist()


def _folds(rows):
    return rows.withColumn("fold", F.when(F.col("id") < "00000078", 1).otherwise(2))


def test_boosters_stop_after_their_patience_and_keep_the_best_round(spark, planted):
    presets = [BoostPreset("a", rounds=200, depth=3, patience=5), BoostPreset("b", rounds=12, depth=2, penalty=5.0, patience=50), BoostPreset("c", rounds=60, depth=3, own_rows=True, patience=4)]
    grown = grow(_folds(planted), ["x1", "x2"], "sii", [Task(p.name, p, 2) for p in presets])
    held = _folds(planted).where("fold = 2")
    for preset, g in zip(presets, grown):
        assert len(g.curve) == min(preset.rounds, g.rounds + preset.patience) and g.curve[g.rounds - 1] == min(g.curve)
        assert g.model.getNumTrees == g.rounds
        if not preset.own_rows:
            loss = g.model.transform(held).select(F.sqrt(F.avg((F.col("prediction") - F.col("sii")) ** 2))).first()[0]
            assert loss == pytest.approx(g.curve[g.rounds - 1], abs=1e-9)


def test_a_table_of_many_blocks_gives_the_same_models(spark, planted, monkeypatch):
    presets = [BoostPreset("a", rounds=6, depth=3, row_sample=0.8, column_sample="0.5", patience=5), BoostPreset("b", rounds=4, depth=2, penalty=5.0, patience=2)]
    tasks = [Task("a", presets[0], 2), Task("b", presets[1], 1, {0: 2.0, 3: 0.5}), Task("c", presets[1], 2, classes=4)]
    whole = grow(_folds(planted), ["x1", "x2"], "sii", tasks)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 40)
    monkeypatch.setattr(boosting._Table, "refresh", 3)
    for one, many in zip(whole, grow(_folds(planted), ["x1", "x2"], "sii", tasks)):
        assert many.rounds == one.rounds and many.curve == pytest.approx(one.curve, abs=1e-9)


def test_a_table_of_few_blocks_grows_without_passes(spark, planted, monkeypatch):
    tasks = [Task("a", BoostPreset("a", rounds=6, depth=3, row_sample=0.8, patience=5), 2), Task("b", BoostPreset("b", rounds=4, depth=2, patience=2), 1, classes=4)]
    whole = grow(_folds(planted), ["x1", "x2"], "sii", tasks)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 60)
    monkeypatch.setattr(boosting, "_Table", None)
    for one, few in zip(whole, grow(_folds(planted), ["x1", "x2"], "sii", tasks)):
        assert few.rounds == one.rounds and few.curve == pytest.approx(one.curve, abs=1e-9)


def test_one_round_matches_its_definition(spark):
    """One split on made-up rows: leaf values are shrunk sums of residuals, and missing values go left."""
    rows = [(f"{k}", None if k == 0 else float(k), float(k >= 6)) for k in range(12)]
    data = spark.createDataFrame(rows, "id string, x double, sii double")
    for penalty in (0.0, 6.0):
        preset = BoostPreset("p", rounds=2, depth=1, penalty=penalty, patience=None, learning_rate=0.5)
        model = grow(data, ["x"], "sii", [Task("p", preset)])[0].model
        got = {r["id"]: r["prediction"] for r in model.transform(data).collect()}
        first = 0.5 * 6 * 0.5 / (6 + penalty)
        step = first + 0.5 * 6 * (0.5 - first) / (6 + penalty)
        assert got == pytest.approx({f"{k}": 0.5 + (step if k >= 6 else -step) for k in range(12)})


def test_leaf_limit_and_smallest_leaf_hold(spark, planted):
    preset = BoostPreset("l", rounds=3, depth=6, leaves=5, min_leaf=20, patience=None)
    _, _, rounds = grow(planted, ["x1", "x2"], "sii", [Task("l", preset)])[0].model._parts()
    bins = boosting.binned(np.array(planted.select("x1", "x2").collect(), dtype=float), boosting.feature_edges(planted, ["x1", "x2"]))
    for (tree,) in rounds:
        sizes = np.unique(tree.leaves(bins), return_counts=True)[1]
        assert len(sizes) <= 5 and sizes.min() >= 20


def test_boosting_odd_tables(spark, planted, out_dir):
    preset = BoostPreset("o", rounds=3, depth=2, patience=2)
    empty = grow(_folds(planted).limit(0), ["x1"], "sii", [Task("o", preset, 1), Task("o", preset, 1, classes=4)])
    assert [g.rounds for g in empty] == [0, 0]
    constant = grow(planted, ["x3"], "sii", [Task("o", preset)])[0].model
    constant.write().save(f"{out_dir}/model")
    mean = planted.agg(F.avg("sii")).first()[0]
    assert {round(r[0], 9) for r in boosting.BoostedTrees.load(f"{out_dir}/model").transform(planted).select("prediction").collect()} == {round(mean, 9)}


def test_forest_beats_mean_and_stays_in_label_range(spark, planted):
    model = estimators.fit_regressor(planted, ["x1", "x2"], "sii", ForestPreset("f", trees=20, depth=4))
    out = model.transform(planted).select("prediction", "sii").toPandas()
    assert out.prediction.between(0, 3).all()
    assert ((out.prediction - out.sii) ** 2).mean() < ((out.sii.mean() - out.sii) ** 2).mean()


def test_class_probabilities_sum_to_one_and_absent_class_is_zero(spark, planted):
    data = planted.where("sii < 3")
    forest = estimators.fit_forest_classifier(data, ["x1", "x2"], "sii", ForestPreset("fc", trees=10, depth=4, column_sample="sqrt"))
    probs = estimators.forest_probabilities(forest, data).toPandas()
    assert np.allclose(probs[["p0", "p1", "p2", "p3"]].sum(1), 1.0, atol=1e-9) and (probs.p3 == 0).all()
    boosted = grow(data, ["x1", "x2"], "sii", [Task("bc", BoostPreset("bc", rounds=5, depth=2), classes=4)])[0].model
    p = np.array([r[0] for r in boosted.transform(data).select("probability").collect()])
    assert np.allclose(p.sum(1), 1.0, atol=1e-9) and (p[:, 3] == 0).all()


def test_design_matrix_has_the_fixed_feature_list(spark, sf_dir):
    prepared = subjects.subject_prep_job(spark, sf_dir)
    dm, names = design_matrix(prepared)
    assert names == feature_names(prepared) and len(names) == 29
    assert names[:2] == ["basic_demos_age", "basic_demos_sex"] and "basic_demos_enroll_site" not in names
    assert dm.count() == prepared.count() and dict(dm.dtypes)["features"] == "array<double>"


def test_cross_fit_laws_on_many_rows(spark):
    from circadia.ml.crossfit import cross_fit

    # Made-up participants: the label follows x1 with noise; x2 is noise.
    rng = random.Random(21)
    rows = []
    for i in range(600):
        x1 = rng.uniform(0, 3)
        y = float(min(3, max(0, round(x1 + rng.gauss(0, 0.5)))))
        rows.append((f"{i:08x}", x1, rng.uniform(0, 1), y))
    df = spark.createDataFrame(rows, "id string, x1 double, x2 double, sii double")
    presets = {"gbt": BoostPreset("gbt", rounds=30, depth=3, patience=5), "forest": ForestPreset("forest", trees=20, depth=5)}
    cf = cross_fit(df, ["x1", "x2"], ("gbt", "forest"), presets=presets, parallelism=4)
    oof = cf.oof.toPandas()
    assert len(oof) == 1200 and oof.groupby(["id", "model"]).size().max() == 1
    folds = cf.folded.toPandas()
    sizes = folds.groupby(["sii", "fold"]).size().unstack()
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    base = ((oof.sii - df.toPandas().sii.mean()) ** 2).mean() ** 0.5
    scores = cf.scores.toPandas()
    for model in ("gbt", "forest"):
        part = oof[oof.model == model]
        assert ((part.pred - part.sii) ** 2).mean() ** 0.5 < base
        assert (scores[scores.model == model].qwk > 0).all()
    # Every out-of-fold prediction comes from the fit that excluded the row's fold.
    one = cf.folded.where("fold = 2")
    again = cf.models[("forest", 2)].transform(one).select("id", "prediction").toPandas().set_index("id").prediction
    got = oof[(oof.model == "forest") & (oof.fold == 2)].set_index("id").pred
    assert (again.loc[got.index] == got).all()


def test_stack_tuned_cuts_never_lose_to_default_cuts(spark, planted):
    from circadia.ml.stacking import fit_stack

    # Made-up base predictions: two noisy views of the label.
    wide = planted.select("id", "sii", (F.col("x1") * 0.9).alias("a"), (F.col("x1") * 0.7 + F.col("x2")).alias("b"))
    st = fit_stack(wide, ["a", "b"], "ridge")
    assert st.scores["qwk"] >= st.scores["default_qwk"] - 1e-12
    assert st.inputs == ["a", "b", "mean", "std", "min", "max"]
    with pytest.raises(ValueError, match="c"):
        fit_stack(wide, ["a", "c"], "ridge")


def test_boosted_classes_share_their_rounds_and_stop_together(spark, planted):
    preset = BoostPreset("bc", rounds=500, depth=3, patience=50)
    grown = grow(_folds(planted), ["x1", "x2"], "sii", [Task("bc", preset, 2, classes=4)])[0]
    assert len(grown.curve) == grown.rounds + 50 < 500
    held = grown.model.transform(_folds(planted).where("fold = 2"))
    loss, right = held.select(F.avg(-F.log(F.greatest(F.col("probability")[F.col("sii").cast("int")], F.lit(1e-15)))), F.avg((F.col("prediction") == F.col("sii")).cast("int"))).first()
    assert loss == pytest.approx(min(grown.curve), abs=1e-9) and right > 0.6


def test_failing_fold_model_is_skipped(spark, planted):
    good = estimators.fit_regressor(planted, ["x1", "x2"], "sii", ForestPreset("f", trees=5, depth=3))
    needs_x3 = estimators.fit_regressor(planted, ["x1", "x3"], "sii", ForestPreset("f", trees=5, depth=3))
    scored, cols = score_folds(planted.select("id", "x1", "x2"), {1: good, 2: needs_x3}, "m")
    assert cols == ["m_fold1"] and scored.count() == planted.count()


def test_fold_models_share_one_gathering_of_features(spark, planted):
    """Boosted and forest models, rows with gaps, against every model's own pipeline."""
    rows = planted.withColumn("x1", F.when(F.col("id") < "00000010", None).otherwise(F.col("x1")))
    names = ["x1", "x2"]
    grown = grow(_folds(planted), names, "sii", [Task("b", BoostPreset("b", rounds=4, depth=2), f) for f in (1, 2)])
    forests = {f: estimators.fit_regressor(_folds(planted).where(F.col("fold") != f), names, "sii", ForestPreset("f", trees=4, depth=3)) for f in (1, 2)}
    models = {"boosted": {f: PipelineModel([g.model]) for f, g in enumerate(grown, 1)}, "forest": forests}
    scored, columns = score_models(rows, models)
    assert columns == {m: [f"{m}_fold1", f"{m}_fold2"] for m in models} and scored.columns == [*rows.columns, *columns["boosted"], *columns["forest"]]
    for name, folds in models.items():
        for fold, model in folds.items():
            own = {r["id"]: r["prediction"] for r in model.transform(rows).collect()}
            assert own == {r["id"]: r[f"{name}_fold{fold}"] for r in scored.collect()}
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array(coalesce(x1") == 1


NEW_PROCESS = """
import sys
from circadia.ml.stacking import score_folds
from circadia.ml.store import load_bundle
from circadia.session import build_session

spark = build_session("local[1]", 1)
bundle = load_bundle(spark, sys.argv[1] + "/bundle")
scored, _ = score_folds(spark.read.parquet(sys.argv[1] + "/rows"), bundle.base["m"], "m")
scored.write.parquet(sys.argv[1] + "/scored")
"""
