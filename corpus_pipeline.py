"""From raw documents to training shards: quality, near duplicates, benchmark leaks, mixture, shards.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; ``run`` writes what it keeps as
Parquet below the session's checkpoint folder and reads it again for the next one, so a lost executor
never sets a run back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from circadia.llm.decontaminate import drop_contaminated
from circadia.llm.mixing import mix_sources
from circadia.llm.near_dedup import drop_near_duplicates
from circadia.llm.quality import keep_good
from circadia.llm.sharding import interleave
from circadia.llm.tables import text_table
from circadia.session import scratch_path


def good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, text_table(spark, tables, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word sequences."""
    return drop_near_duplicates(docs, 5)


def no_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, text_table(spark, tables, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document once, and those of small sources up to twice."""
    return mix_sources(docs).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with their training shard and place in it."""
    return interleave(docs)


STAGES = [("quality", good_text), ("near duplicates", one_of_each), ("benchmark", no_benchmark), ("mixture", mixed), ("shards", sharded)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = text_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage{number}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
