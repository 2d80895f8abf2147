"""Running totals over groups of any size, without one task for a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def bucket_count(spark: SparkSession) -> int:
    """Buckets that split the order of a group: some for every shuffle partition."""
    return 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(order: Column, buckets: int) -> Column:
    """Bucket of a pseudo-random long, such that a larger bucket holds larger hashes (read as unsigned)."""
    return F.shiftright(F.shiftrightunsigned(order, 33) * F.lit(buckets), 31).cast("int")


def running_total(rows: DataFrame, group: list[str], bucket: str, order: list[str], measure: str, before: str, total: str) -> DataFrame:
    """Add ``before``, the sum of ``measure`` over earlier rows of the group, and ``total``, the group's sum.

    Rows are ordered by ``bucket``, then ``order``. Only one bucket of a group is ever sorted together; the
    buckets' own sums, a small table, carry the totals across buckets. Group columns must not be null.
    """
    sums = rows.groupBy(*group, bucket).agg(F.sum(measure).alias("_sum"))
    whole = Window.partitionBy(*group)
    starts = sums.select(
        *group,
        bucket,
        (F.sum("_sum").over(whole.orderBy(bucket)) - F.col("_sum")).alias("_start"),
        F.sum("_sum").over(whole).alias(total),
    )
    within = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(starts, [*group, bucket])
        .withColumn(before, F.col("_start") + F.sum(measure).over(within) - F.col(measure))
        .drop("_start")
    )
