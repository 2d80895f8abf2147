"""Fitting MLlib tree ensembles and linear models as saved-able pipelines.

Every fitted model is a ``PipelineModel``: a feature vector (gaps filled with
means of the training rows) and the estimator, so scoring new rows and
saving/loading need no extra bookkeeping.

Boosters that stop early, and classifiers of several classes, are grown by ``circadia.ml.boosting``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circadia.ml.design import FeatureVector, fill_values
from circadia.ml.presets import BoostPreset, ForestPreset

LABEL_COL = "_label"
WEIGHT_COL = "weight"


def _with_label(df: DataFrame, label: str, weight: str | None) -> DataFrame:
    out = df.withColumn(LABEL_COL, F.col(label).cast("double"))
    if weight is not None and weight not in out.columns:
        out = out.withColumn(weight, F.lit(1.0))
    return out


def gbt_regressor(p: BoostPreset, rounds: int | None = None, weight: str | None = None) -> GBTRegressor:
    est = GBTRegressor(
        maxIter=rounds or p.rounds,
        maxDepth=p.depth,
        stepSize=p.learning_rate,
        subsamplingRate=p.row_sample,
        featureSubsetStrategy=p.column_sample,
        minInstancesPerNode=p.min_leaf,
        seed=p.seed,
        lossType="squared",
        labelCol=LABEL_COL,
        featuresCol="features",
    )
    return est.setWeightCol(weight) if weight else est


def forest_regressor(p: ForestPreset, weight: str | None = None) -> RandomForestRegressor:
    est = RandomForestRegressor(
        numTrees=p.trees, maxDepth=p.depth, featureSubsetStrategy=p.column_sample, seed=p.seed, labelCol=LABEL_COL, featuresCol="features"
    )
    return est.setWeightCol(weight) if weight else est


def _pipeline(names: list[str], fills: dict[str, float], estimator) -> Pipeline:
    return Pipeline(stages=[FeatureVector.of(names, fills), estimator])


def fit_regressor(train: DataFrame, names: list[str], label: str, preset, weight: str | None = None, rounds: int | None = None) -> PipelineModel:
    """Fit a boosted or forest regressor of ``label`` on the named feature columns."""
    data = _with_label(train, label, weight)
    fills = fill_values(data, names)
    if isinstance(preset, BoostPreset):
        est = gbt_regressor(preset, rounds, weight)
    else:
        est = forest_regressor(preset, weight)
    return _pipeline(names, fills, est).fit(data)


def fit_forest_classifier(
    train: DataFrame, names: list[str], label: str, preset: ForestPreset, weight: str | None = None, fills: dict[str, float] | None = None
) -> PipelineModel:
    """Fit a forest classifier; ``fills`` are the means of the training rows, if they are known."""
    data = train.withColumn(LABEL_COL, F.col(label).cast("double"))
    if weight and weight not in data.columns:
        data = data.withColumn(weight, F.lit(1.0))
    est = RandomForestClassifier(
        numTrees=preset.trees, maxDepth=preset.depth, featureSubsetStrategy=preset.column_sample, seed=preset.seed,
        labelCol=LABEL_COL, featuresCol="features",
    )
    if weight:
        est = est.setWeightCol(weight)
    return _pipeline(names, fill_values(data, names) if fills is None else fills, est).fit(data)


def forest_probabilities(model: PipelineModel, df: DataFrame, id_col: str = "id", classes: int = 4, keep: tuple[str, ...] = ()) -> DataFrame:
    """id, the columns to keep, and p0..p3 from a forest classifier; classes beyond the fitted label range get 0."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(df).withColumn("_pv", vector_to_array("probability"))
    out = [F.col(c) for c in (id_col, *keep)]
    for c in range(classes):
        out.append(F.coalesce(F.try_element_at(F.col("_pv"), F.lit(c + 1)), F.lit(0.0)).alias(f"p{c}"))
    return scored.select(*out)


def balanced_weights(df: DataFrame, label: str, power: float = 1.0, out: str = WEIGHT_COL) -> DataFrame:
    """Row weight (n / (C n_c)) ^ power from class counts of ``df`` (a table of at most a few rows)."""
    counts = df.groupBy(F.col(label).cast("int").alias("_c")).agg(F.count(F.lit(1)).alias("_nc"))
    stats = counts.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_C")).collect()[0]
    n, c = stats["_n"], stats["_C"]
    w = counts.select("_c", F.pow(F.lit(float(n)) / (F.lit(float(c)) * F.col("_nc")), F.lit(power)).alias(out))
    return df.join(F.broadcast(w), F.col(label).cast("int") == F.col("_c"), "left").drop("_c")
