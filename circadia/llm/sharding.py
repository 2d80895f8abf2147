"""Shards that each hold the same mixture of sources, by proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circadia.llm.running import bucket_count, hash_bucket, running_total
from circadia.llm.tables import order_hash, text_table

SHARDS = 8


def interleave(docs: DataFrame, shards: int = SHARDS, seed: int = 0, identity: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0).

    Rows are shuffled within their source by a seeded hash of ``identity`` and get a fractional rank there.
    Sorted by that rank, every stretch of the table holds the sources in their overall shares; it is cut
    into shards whose row counts differ by one at most. A missing source is a source of its own. The
    columns of ``docs`` are kept, those named shard or slot are replaced.
    """
    payload = [c for c in docs.columns if c not in ("shard", "slot")]
    buckets = bucket_count(docs.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in payload])
    order = order_hash(seed, *[F.col(f"`{c}`") for c in identity])
    rows = docs.select(row.alias("row"), F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"), order.alias("order"), F.lit(1).cast("long").alias("one"))
    ranked = running_total(rows.withColumn("bucket", hash_bucket(F.col("order"), buckets)), ["stratum"], "bucket", ["order"], "one", "rank", "size")
    share = ranked.withColumn("fraction", (2 * F.col("rank") + 1) / (2 * F.col("size"))).drop("size", "rank", "bucket")
    placed = running_total(
        share.withColumn("bucket", F.floor(F.col("fraction") * buckets).cast("int")).withColumn("all", F.lit(0)), ["all"], "bucket", ["fraction", "stratum", "order"], "one", "position", "size"
    )
    shard = F.expr(f"position * {int(shards)} div size")
    first = F.expr(f"(shard * size + {int(shards) - 1}) div {int(shards)}")
    return placed.withColumn("shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = 0) -> None:
    """Write the shards as folders ``shard=<n>`` of Parquet files."""
    interleave(docs, shards, seed).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document in 8 shards of near-equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = text_table(spark, tables, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return interleave(docs, identity=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
