"""Streaming sensor jobs: running per-participant features and running missing counts.

Epoch files arriving in a folder are read as a file stream with the explicit
epoch schema. The feature aggregates are the same algebraic aggregates as the
batch job, so Spark keeps them as per-participant running state in its state
store; the checkpoint folder records which files were consumed and the state
after each micro-batch, so a restarted query resumes without losing or
double-counting rows. Each micro-batch rewrites the result table from the
complete state (one row per participant, bounded by participants, not epochs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from circadia.operators import series_features as sf
from circadia.operators.profiling import is_missing
from circadia.schemas import SERIES_SCHEMA


def epoch_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Epochs of a table as a stream; ``path`` is one Parquet file or a folder of part files."""
    reader = spark.readStream.schema(SERIES_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream takes a plain path for a folder; a pattern, even of one name, may also be a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_feature_stream(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running 14 features per participant, written as a Parquet table after every micro-batch."""
    features = sf.series_features(stream)
    writer = features.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_overwrite(output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def missingness_aggregate(stream: DataFrame) -> DataFrame:
    return stream.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(is_missing(stream, c)).alias(f"n{i}") for i, c in enumerate(stream.columns)]
    )


def _missing_long(columns: list[str], path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parts = ", ".join(f"'{c}', `n{i}`" for i, c in enumerate(columns))
        long = batch.selectExpr("_rows as total", f"stack({len(columns)}, {parts}) as (column, missing)")
        out = long.select(
            "column",
            F.col("missing").cast("long").alias("missing"),
            F.col("total").cast("long").alias("total"),
            (F.lit(100.0) * F.col("missing") / F.col("total")).alias("percent"),
        )
        out.write.mode("overwrite").parquet(path)

    return write


def start_missingness_stream(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running missing count per column over all epochs read so far."""
    agg = missingness_aggregate(stream)
    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_missing_long(stream.columns, output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait, however long it takes, until an available-now query has consumed every file present at its start.

    A failed query raises its error here, so a partial result is never taken for the whole.
    """
    query.awaitTermination()
