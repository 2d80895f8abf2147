"""Design matrices: numeric features in table order, gap filling and assembly for MLlib."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

ID = "id"
LABEL = "sii"


def feature_names(df: DataFrame, id_col: str = ID, label: str = LABEL) -> list[str]:
    """Numeric columns other than id and the label, in table order (text columns are left out)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in (id_col, label)]


def design_matrix(df: DataFrame, id_col: str = ID, label: str = LABEL) -> tuple[DataFrame, list[str]]:
    """(id, label double, features array<double>) and the feature names in order."""
    names = feature_names(df, id_col, label)
    out = df.select(
        F.col(id_col),
        F.col(label).cast("double").alias("label"),
        F.array(*[F.col(f"`{c}`").cast("double") for c in names]).alias("features"),
    )
    return out, names


def fill_values(df: DataFrame, names: list[str]) -> dict[str, float]:
    """Means of the fitting rows per feature (0 for a column without any value), from one aggregate."""
    row = df.agg(*[F.avg(F.col(f"`{c}`").cast("double")).alias(f"m{i}") for i, c in enumerate(names)]).collect()[0]
    return {c: (float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0) for i, c in enumerate(names)}


def fill_values_of_samples(df: DataFrame, names: list[str], samples: list[Column]) -> list[dict[str, float]]:
    """``fill_values`` of several samples of the rows, each given by a condition, from one aggregate."""
    drawn = df.withColumn("_sample", F.explode(F.filter(F.array(*[F.when(c, F.lit(k)) for k, c in enumerate(samples)]), lambda k: k.isNotNull())))
    means = drawn.groupBy("_sample").agg(F.array(*[F.coalesce(F.avg(F.col(f"`{c}`").cast("double")), F.lit(0.0)) for c in names]).alias("means"))
    found = {r["_sample"]: r["means"] for r in means.collect()}
    return [dict(zip(names, found.get(k, [0.0] * len(names)))) for k in range(len(samples))]


def feature_cells(names: list[str]) -> Column:
    """The named columns of a row as one array of doubles, NaN where a value is missing."""
    return F.array(*[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float("nan"))) for c in names])


class FeatureVector(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that adds the vector ``features``; missing cells take values fitted on the training rows."""

    features = Param(Params._dummy(), "features", "names of the feature columns", TypeConverters.toListString)
    fills = Param(Params._dummy(), "fills", "value of each feature where a row has none", TypeConverters.toListFloat)

    @classmethod
    def of(cls, names: list[str], fills: dict[str, float]) -> FeatureVector:
        stage = cls()
        stage._set(features=list(names), fills=[float(fills.get(c, 0.0)) for c in names])
        return stage

    def filled(self, cells: Column) -> Column:
        """The vector of a row's ``feature_cells``."""
        fills = F.array(*map(F.lit, self.getOrDefault(self.fills)))
        return array_to_vector(F.zip_with(cells, fills, lambda x, fill: F.when(F.isnan(x), fill).otherwise(x)))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("features", self.filled(feature_cells(self.getOrDefault(self.features))))
