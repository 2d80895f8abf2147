"""Cross-validation score store: JSON lines readable without Spark, read back with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

SCORE_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("fold", IntegerType()),
        StructField("metric", StringType()),
        StructField("value", DoubleType()),
    ]
)


def write_scores(scores: DataFrame, path: str) -> str:
    """Write a long (model, fold, metric, value) score table as JSON lines, one small file."""
    scores.select(*[f.name for f in SCORE_SCHEMA.fields]).coalesce(1).write.mode("overwrite").json(path)
    return path


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).json(path)


def to_long(wide: DataFrame, metrics: list[str], model: str = "model", fold: str = "fold") -> DataFrame:
    """(model, fold, metric, value) from one column per metric."""
    parts = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    return wide.selectExpr(f"CAST({model} AS STRING) AS model", f"CAST({fold} AS INT) AS fold", f"stack({len(metrics)}, {parts}) as (metric, value)")


def fold_scores(spark: SparkSession, path: str, metric: str = "qwk") -> dict[tuple[str, int], float | None]:
    """(model, fold) -> score, for blend weights at scoring time (one entry per fold model)."""
    rows = read_scores(spark, path).where(f"metric = '{metric}'").collect()
    return {(r["model"], r["fold"]): r["value"] for r in rows}
