"""Feature-against-target tables (the data behind exploration charts) and the sensor timeline.

Features are unpivoted to (feature, x, y) once; each table is then one
``groupBy`` over that long frame. Per-feature statistics (min, max, distinct
count) are one row per feature, so joining them back is a broadcast of a
table bounded by the number of features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from circadia.functions.columns import day_axis, hour_of_day
from circadia.operators.profiling import q
from circadia.session import materialize
from circadia.sources.tables import require_columns


def feature_long(df: DataFrame, features: list[str], label: str = "sii") -> DataFrame:
    """(feature, x, y) rows, dropping rows whose feature value or label is missing."""
    parts = ", ".join("'" + f + "', CAST(`" + f + "` AS DOUBLE)" for f in features)
    long = df.selectExpr(f"stack({len(features)}, {parts}) as (feature, x)", f"CAST(`{label}` AS DOUBLE) as y")
    return long.where(F.col("x").isNotNull() & ~F.isnan("x") & F.col("y").isNotNull())


def feature_stats(long: DataFrame) -> DataFrame:
    return long.groupBy("feature").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.countDistinct("x").alias("distinct"), F.count(F.lit(1)).alias("n")
    )


def _equal_width_bin(bins: int) -> Column:
    """Right-closed bin 0..bins-1 of ``x`` between ``lo`` and ``hi``."""
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw = F.ceil((F.col("x") - F.col("lo")) / width) - F.lit(1)
    return F.when(F.col("x") == F.col("lo"), F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))).cast("int")


def binned_target_profile(df: DataFrame, features: list[str], label: str = "sii", bins: int = 50, max_distinct: int = 50) -> DataFrame:
    """Equal-width, right-closed bins of each feature with more than ``max_distinct`` values.

    bin = 0 at the minimum, else ceil((x - min) / width) - 1, clamped to
    0..bins-1; one row per non-empty bin with the mean feature value, mean
    label and row count.
    """
    long = feature_long(df, features, label)
    stats = feature_stats(long).where(F.col("distinct") > max_distinct)
    binned = long.join(F.broadcast(stats), "feature").withColumn("bin", _equal_width_bin(bins))
    return binned.groupBy("feature", "bin").agg(
        F.avg("x").alias("feature_mean"), F.avg("y").alias("sii_mean"), F.count(F.lit(1)).alias("rows")
    )


def target_by_value(df: DataFrame, features: list[str], label: str = "sii", max_distinct: int = 50) -> DataFrame:
    """Mean label and rows per distinct value of each feature with at most ``max_distinct`` values."""
    long = feature_long(df, features, label)
    few = feature_stats(long).where(F.col("distinct") <= max_distinct).select("feature")
    return (
        long.join(F.broadcast(few), "feature")
        .groupBy("feature", F.col("x").alias("value"))
        .agg(F.avg("y").alias("sii_mean"), F.count(F.lit(1)).alias("rows"))
    )


def univariate_trend(df: DataFrame, features: list[str], label: str = "sii", points: int = 100) -> DataFrame:
    """Least-squares line of the label on each feature, sampled at ``points`` even x values.

    A constant feature has slope 0 and the mean label as intercept.
    """
    long = feature_long(df, features, label)
    fit = long.groupBy("feature").agg(
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_icpt"),
        F.avg("y").alias("_ybar"),
    )
    fit = fit.select(
        "feature",
        "lo",
        "hi",
        F.coalesce("_slope", F.lit(0.0)).alias("slope"),
        F.when(F.col("_slope").isNull(), F.col("_ybar")).otherwise(F.col("_icpt")).alias("intercept"),
    )
    grid = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    return grid.select(
        "feature",
        F.col("point").cast("int").alias("point"),
        x.alias("x"),
        (F.col("intercept") + F.col("slope") * x).alias("fitted"),
        "slope",
        "intercept",
    )


def feature_target_report(df: DataFrame, label: str = "sii", id_col: str = "id", bins: int = 50, max_distinct: int = 50) -> DataFrame:
    """Mean label per group of every column's values, and how well a line through them fits.

    Groups are equal-width bins of numeric columns with more than ``max_distinct`` values, else the single
    values or texts in order. ``r2`` belongs to the whole feature. Columns without any value are named and
    left out.
    """
    require_columns(df, [label], "joined table")
    types = {f.name: f.dataType for f in df.schema.fields if f.name not in (label, id_col)}
    text = [c for c, t in types.items() if isinstance(t, StringType)]
    rows = df.where(F.col(label).isNotNull())
    cells = [
        F.struct(F.lit(c).alias("feature"), (F.lit(None) if c in text else q(c)).cast("double").alias("x"), (q(c) if c in text else F.lit(None)).cast("string").alias("category"))
        for c in types
    ]
    long = rows.select(F.col(label).cast("double").alias("y"), F.inline(F.array(*cells))).where("category is not null or (x is not null and not isnan(x))")
    # Equal values first become one row, so everything below is as small as the number of distinct values.
    x, y = F.col("x"), F.col("y")
    fit = F.when(F.count("x") == 0, None).when(F.min("y") == F.max("y"), 1.0).when(F.min("x") == F.max("x"), 0.0).otherwise(F.regr_r2("y", "x"))
    stats = materialize(long.groupBy("feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.countDistinct("x").alias("distinct"), fit.alias("r2")))
    empty = set(types) - {r["feature"] for r in stats.select("feature").collect()}
    if empty:
        print(f"feature_target_report: no values in {', '.join(sorted(empty))}")
    values = long.groupBy("feature", "x", "category").agg(F.sum(y).alias("y"), F.count(F.lit(1)).alias("n")).join(F.broadcast(stats), "feature")
    binned = values.where(F.col("distinct") > max_distinct).withColumn("kind", F.lit("bin")).withColumn("grp", _equal_width_bin(bins))
    place = F.row_number().over(Window.partitionBy("feature").orderBy("x", "category")) - 1
    single = values.where(F.col("distinct") <= max_distinct).withColumn("kind", F.when(x.isNull(), "category").otherwise("value")).withColumn("grp", place)
    return binned.unionByName(single).groupBy("feature", "kind", "grp", "category", "r2").agg(
        (F.sum(x * F.col("n")) / F.sum("n")).alias("feature_mean"), (F.sum("y") / F.sum("n")).alias("sii_mean"), F.sum("n").alias("rows")
    ).select("feature", "kind", "grp", "category", "feature_mean", "sii_mean", "rows", "r2")


TIMELINE_SIGNALS = ["enmo", "anglez", "light", "time_of_day", "non_wear_flag"]


def series_timeline(series: DataFrame) -> DataFrame | None:
    """Per-epoch rows on a continuous day axis with raw signals; None (with a message) if signals are absent."""
    absent = [c for c in TIMELINE_SIGNALS + ["relative_date_pciat"] if c not in series.columns]
    if absent:
        print(f"series_timeline: skipping input without {', '.join(absent)}")
        return None
    return series.select(
        "id",
        "step",
        day_axis("relative_date_pciat", "time_of_day").alias("real_time"),
        hour_of_day("time_of_day").alias("hour"),
        "enmo",
        "anglez",
        "light",
        "non_wear_flag",
        "time_of_day",
    )


def feature_target_correlation(df: DataFrame, features: list[str], label: str = "sii") -> DataFrame:
    """Pearson and Spearman correlation of the label with each feature, over rows with both values.

    Spearman is the Pearson correlation of average ranks (ties share their mean rank). Rows are first
    counted per (feature, value, label), so ties never gather in one task.
    """
    from circadia.operators.ranking import group_average_ranks

    pairs = materialize(feature_long(df, features, label).groupBy("feature", "x", "y").agg(F.count(F.lit(1)).alias("n")))
    rx = group_average_ranks(pairs, "feature", "x", "rx", count="n")
    ry = group_average_ranks(pairs, "feature", "y", "ry", count="n")
    ranked = pairs.join(rx, ["feature", "x"]).join(ry, ["feature", "y"])
    mean = lambda c: (F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(f"mean_{c}")
    means = pairs.groupBy("feature").agg(mean("x"), mean("y"), ((F.sum("n") + 1) / 2).alias("mean_rx"), ((F.sum("n") + 1) / 2).alias("mean_ry"))

    def correlation(a: str, b: str) -> Column:
        da, db, n = F.col(a) - F.col(f"mean_{a}"), F.col(b) - F.col(f"mean_{b}"), F.col("n")
        varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return F.when(varies, F.sum(n * da * db) / F.sqrt(F.sum(n * da * da) * F.sum(n * db * db)))

    return ranked.join(F.broadcast(means), "feature").groupBy("feature").agg(
        F.sum("n").alias("rows"), correlation("x", "y").alias("pearson"), correlation("rx", "ry").alias("spearman")
    )
