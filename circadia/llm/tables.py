"""Reading the text tables, and small fixed-size filters that are safe to send to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_BITS = 1 << 23
#: Rows of the bitmap that ``likely_matches`` sends to every task, 64 bits each.
FILTER_WORDS = 1 << 18


def text_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap of FILTER_BITS bits (1 MiB) in which every key of ``column`` sets one bit.

    Its size does not depend on the number of keys: more keys only let more foreign keys through, so
    whoever uses it must still join with the real keys. Each task sets bits before the shuffle.
    """
    words = (
        keys.where(F.col(column).isNotNull())
        .select((F.col(column).cast("long").bitwiseAND(F.lit(FILTER_BITS - 1))).alias("bit"))
        .groupBy(F.shiftright("bit", 5).cast("int").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 31 as int)))").alias("bits"))
        .collect()
    )
    bitmap = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    for row in words:
        bitmap[row["word"]] = row["bits"]
    return bitmap


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where a key is certainly not in the filter."""
    bit = keys.astype(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (bitmap[(bit >> np.uint64(5)).astype(np.int64)] >> (bit & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def likely_matches(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``keys``, dropped where they are read.

    Use it before a join that would move wide rows. Every match stays; the bitmap holds at most FILTER_WORDS
    rows however many keys there are, so some others stay as well and the join must still follow.
    """
    place = F.xxhash64(F.col(column).cast("string"))  # int and long keys of equal value hash alike
    word, bit = F.shiftrightunsigned(place, 32).bitwiseAND(F.lit(FILTER_WORDS - 1)), place.bitwiseAND(F.lit(63)).cast("int")
    marks = keys.where(F.col(column).isNotNull()).select(word.alias("_word"), bit.alias("_bit"))
    bitmap = marks.groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    placed = rows.where(F.col(column).isNotNull()).withColumn("_word", word)
    return placed.join(F.broadcast(bitmap), "_word").where(F.getbit("_bits", bit) == 1).select(*rows.columns)


def order_hash(seed: int, *columns: str | Column) -> Column:
    """A seeded pseudo-random long for shuffling rows in a repeatable order."""
    return F.xxhash64(F.lit(seed), *columns)
