"""Key-preserving joins of feature families onto participants."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circadia.operators.profiling import is_missing, q


def with_stored_order(df: DataFrame, name: str) -> DataFrame:
    """Add a sortable column that follows stored order: file path, then row within the file.

    Text files don't number their rows. They are read in blocks, each by one task from start to end, so the
    start of the block and the order within the task take the number's place. Rows that no longer come
    straight from files are taken in the order of their partitions.
    """
    within = F.monotonically_increasing_id()
    for order in (("_metadata.file_path", "_metadata.row_index"), ("_metadata.file_path", "_metadata.file_block_start", within.alias("at"))):
        try:
            return df.withColumn(name, F.struct(*order))
        except AnalysisException:
            continue
    return df.withColumn(name, within)


def dedupe_first(df: DataFrame, key: str = "id", order_by: str | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` (or the first in stored order).

    ``groupBy`` + ``min_by`` aggregates partially on each task before the
    shuffle, so a key repeated on many rows never lands whole on one task
    (a ``row_number`` window would sort all of a hot key's rows in one task).
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    payload = F.struct(*[q(c).alias(c) for c in others])
    order = q(order_by) if order_by else F.col("_stored")
    df = df if order_by else with_stored_order(df, "_stored")
    picked = df.groupBy(q(key).alias(key)).agg(F.min_by(payload, order).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in others])


def attach_features(subjects: DataFrame, features: DataFrame, on: str = "id", dedupe: bool = True) -> DataFrame:
    """Left join of features onto participants by exact key; never adds rows.

    Clashing names get ``_x`` (participant side) and ``_y`` (feature side).
    The join strategy is left to AQE: it broadcasts the feature side only when
    its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    falls back to a sort-merge join otherwise.
    """
    if on not in subjects.columns or on not in features.columns:
        side = "participant table" if on not in subjects.columns else "feature table"
        raise ValueError(f"{side} lacks the key column '{on}'")
    feats = dedupe_first(features, on) if dedupe else features
    clash = (set(subjects.columns) & set(feats.columns)) - {on}
    left = subjects.select(*[q(c).alias(c + "_x" if c in clash else c) for c in subjects.columns])
    right = feats.select(*[q(c).alias(c + "_y" if c in clash else c) for c in feats.columns])
    return left.join(right, on=on, how="left")


def combine_feature_sets(a: DataFrame, b: DataFrame, on: str = "id") -> DataFrame:
    """Inner 1:1 join of two per-participant feature families (each one row per key)."""
    return dedupe_first(a, on).join(dedupe_first(b, on), on=on, how="inner")


def join_coverage(joined: DataFrame, columns: list[str]) -> DataFrame:
    """Rows left without each attached column, from one aggregate."""
    stats = joined.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(is_missing(joined, c)).alias(f"n{i}") for i, c in enumerate(columns)]
    )
    parts = ", ".join("'" + c + "', " + f"`n{i}`" for i, c in enumerate(columns))
    return stats.selectExpr(f"stack({len(columns)}, {parts}) as (column, nulls)", "_rows as rows").select(
        "column", F.col("nulls").cast("long").alias("nulls"), F.col("rows").cast("long").alias("rows")
    )


def union_tables(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column absent from one frame is null in its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
