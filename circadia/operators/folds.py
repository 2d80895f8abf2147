"""Stratified cross-validation folds and per-fold class weights.

Fold assignment ranks rows within their class by a seeded hash of the id and
deals them round-robin into k folds, so class counts per fold differ by at
most one. The per-class rank is distributed: rows are spread over hash
buckets within each class, numbered inside their (class, bucket) window, and
shifted by the bucket's starting offset (counts per (class, bucket), a table
of classes x buckets rows, broadcast back). A class holding most rows is
spread over all buckets instead of one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_folds(
    df: DataFrame, label: str = "sii", k: int = 5, seed: int = 42, id_col: str = "id", buckets: int | None = None, fold_col: str = "fold"
) -> DataFrame:
    """Every labelled row once, with ``fold`` in 1..k; deterministic for a seed and data.

    Buckets are ranges of the hash, in order, so their number does not change the folds; it follows the
    session's shuffle partitions unless given.
    """
    buckets = buckets or max(64, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = df.where(F.col(label).isNotNull())
    h = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    staged = rows.withColumn("_h", h).withColumn("_b", F.floor((F.col("_h") / 2.0**64 + 0.5) * buckets).cast("int"))
    w = Window.partitionBy(label, "_b").orderBy("_h", id_col)
    staged = staged.withColumn("_rn", F.row_number().over(w))
    counts = staged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        label,
        "_b",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    ranked = staged.join(F.broadcast(offsets), [label, "_b"])
    fold = (F.pmod(F.col("_off") + F.col("_rn") - F.lit(1), F.lit(k)) + F.lit(1)).cast("int")
    return ranked.withColumn(fold_col, fold).drop("_h", "_b", "_rn", "_off")


def class_weights(df: DataFrame, label: str = "sii", fold_col: str = "fold", k: int = 5, power: float = 0.5) -> DataFrame:
    """(fold, class, rows, weight) on each fold's training split: (n / (C n_c)) ^ power.

    Computed from counts per (fold, class) — a table of k x classes rows — so
    the full table is scanned once.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(fold_col).alias("_f"), F.col(label).cast("int").alias("_c")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    totals = counts.groupBy("_c").agg(F.sum("_n").alias("_total"))
    per_fold = totals.select("_c", "_total", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"))
    # Training rows of class c for fold f: all rows of class c minus those in fold f.
    held = counts.select(F.col("_f").alias("fold"), "_c", F.col("_n").alias("_held"))
    train = per_fold.join(held, ["fold", "_c"], "left").select(
        "fold", F.col("_c").alias(label), (F.col("_total") - F.coalesce("_held", F.lit(0))).alias("rows")
    )
    w = Window.partitionBy("fold")
    train = train.where(F.col("rows") > 0).withColumn("_n", F.sum("rows").over(w)).withColumn("_C", F.count(F.lit(1)).over(w))
    weight = F.pow(F.col("_n") / (F.col("_C") * F.col("rows")), F.lit(power))
    return train.select(F.col("fold").cast("int"), F.col(label).cast("int"), F.col("rows").cast("long"), weight.alias("weight"))


def attach_weights(df: DataFrame, weights: DataFrame, fold: int, label: str = "sii") -> DataFrame:
    """Training rows of ``fold`` with their class weight as column ``weight``."""
    w = weights.where(F.col("fold") == fold).select(F.col(label).alias("_c"), "weight")
    return df.join(F.broadcast(w), F.col(label).cast("int") == F.col("_c"), "left").drop("_c")
