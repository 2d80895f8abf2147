"""Sensor jobs: features, profiles, missingness, timeline, transcoding and the joined feature table.

Functions named ``*_job`` take (spark, tables) where ``tables`` is a folder of
named tables and return the result DataFrame; ``run_*`` entry points take
input and output paths and write their results.
"""

from __future__ import annotations

import io
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from circadia.operators import recordings as rec
from circadia.operators import series_features as sf
from circadia.operators.explore import series_timeline
from circadia.operators.profiling import series_missingness
from circadia.operators.relational import attach_features, join_coverage
from circadia.plans import subjects as subject_plans
from circadia.plans.tables import series, table_path
from circadia.schemas import SERIES_FEATURES, SERIES_SCHEMA
from circadia.session import materialize, scratch_path
from circadia.sources.series import first_subjects, read_recordings, read_series, union_series
from circadia.sources.tables import require_columns, write_table_csv

EMPTY_FILE_BYTES = 64 << 10


def series_features_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 14 sensor features per participant of the epoch table (every id, never-worn ids with nulls)."""
    return sf.series_features(series(spark, tables))


def rhythm_features_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rhythm, night, moment and weekend features for participants with worn epochs."""
    return sf.rhythm_features(series(spark, tables))


def behaviour_features_job(spark: SparkSession, tables: str) -> DataFrame:
    """Light-and-movement proxies for participants with worn epochs."""
    return sf.behaviour_features(series(spark, tables))


def hourly_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    """Average-day profile: 24 rows per participant with worn epochs."""
    return sf.hourly_profile(series(spark, tables))


def wear_days_job(spark: SparkSession, tables: str) -> DataFrame:
    """Epochs, worn epochs, worn hours and mean worn movement per participant and relative day."""
    return sf.wear_days(series(spark, tables))


def run_series_features(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read epochs (explicit schema, id as text), compute the 14 features, write them as header CSV."""
    feats = sf.series_features(read_series(spark, input_path))
    write_table_csv(feats, output_path)
    return feats


def csv_series_features(spark: SparkSession, root: str) -> DataFrame:
    """The 14 features from per-participant CSV recordings; files that cannot be used are named and left out."""
    epochs, skipped = read_recordings(spark, root)
    for r in skipped.toLocalIterator():
        print(f"skipped {r['path']}: {r['reason']}")
    return sf.series_features(epochs)


def run_csv_series_features(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Entry point: a folder of id=<id> CSV recordings in, the feature table as header CSV out."""
    features = csv_series_features(spark, input_path)
    write_table_csv(features, output_path)
    return features


# --- recordings ----------------------------------------------------------------


def epoch_deduplication_job(spark: SparkSession, tables: str) -> DataFrame:
    """The epoch table with one of each re-sent copy and without conflicting readings."""
    return rec.deduplicate_epochs(series(spark, tables))


def run_epoch_deduplication(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Entry point: writes clean epochs and quarantined rows as Parquet, and counts per id as CSV; returns the counts."""
    epochs = read_series(spark, input_path)
    parts = {"clean": rec.deduplicate_epochs(epochs), "quarantine": rec.conflicting_epochs(epochs)}
    for name, rows in parts.items():
        rows.write.mode("overwrite").parquet(f"{output_dir}/{name}")
    report = rec.deduplication_report(epochs, *[spark.read.parquet(f"{output_dir}/{name}") for name in parts])
    write_table_csv(report, f"{output_dir}/report")
    return report


def nightly_rest_bouts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Longest motionless stretch per participant and night."""
    return rec.nightly_rest_bouts(series(spark, tables))


def rhythm_regularity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Interdaily stability and intradaily variability per participant."""
    return rec.rhythm_regularity(series(spark, tables))


# --- feature cleaning --------------------------------------------------------


def clean_features(features: DataFrame, threshold: float = 0.3, columns: list[str] | None = None) -> tuple[DataFrame, dict]:
    """Drop feature columns with null share strictly above ``threshold``, fill the rest with means.

    Returns the cleaned table and a report {removed, filled, means}. Null
    shares and means come from one single-row aggregate.
    """
    cols = [c for c in (columns or SERIES_FEATURES) if c in features.columns]
    stats = features.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull() | F.isnan(c)).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.avg(F.when(~F.isnan(c), F.col(c))).alias(f"m{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    rows = stats["_rows"] or 0
    shares = {c: (stats[f"n{i}"] / rows if rows else 0.0) for i, c in enumerate(cols)}
    means = {c: stats[f"m{i}"] for i, c in enumerate(cols)}
    removed = [c for c in cols if shares[c] > threshold]
    filled = [c for c in cols if c not in removed and shares[c] > 0 and means[c] is not None]
    exprs = []
    for c in features.columns:
        if c in removed:
            continue
        if c in filled:
            exprs.append(F.when(F.col(c).isNull() | F.isnan(c), F.lit(means[c])).otherwise(F.col(c)).alias(c))
        else:
            exprs.append(F.col(c))
    kept_means = {c: means[c] for c in cols if c not in removed}
    return features.select(*exprs), {"removed": removed, "filled": filled, "means": kept_means}


def feature_cleaning_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sensor features with mostly-missing columns dropped and remaining gaps filled with means."""
    return clean_features(materialize(series_features_job(spark, tables)))[0]


def run_feature_cleaning(spark: SparkSession, input_path: str, output_path: str) -> dict:
    """Clean a feature table (CSV or Parquet) and write it as header CSV; returns the report."""
    from circadia.sources.tables import read_table

    cleaned, report = clean_features(read_table(spark, input_path))
    write_table_csv(cleaned, output_path)
    print(f"feature cleaning: removed {report['removed']}, filled {report['filled']}")
    return report


# --- joined feature table -----------------------------------------------------


def feature_table(spark: SparkSession, epochs: DataFrame, prepared: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """(joined, cleaned features, attached feature names) for prepared participants and epochs."""
    require_columns(epochs, ["id"], "sensor epochs")
    require_columns(prepared, ["id"], "participant table")
    cleaned, _ = clean_features(materialize(sf.series_features(epochs)))
    attached = [c for c in SERIES_FEATURES if c in cleaned.columns]
    joined = attach_features(prepared, cleaned, on="id")
    return joined, cleaned, attached


def series_feature_table_job(spark: SparkSession, tables: str) -> DataFrame:
    """Prepared labelled participants with their cleaned sensor features attached by id."""
    prepared = subject_plans.subject_prep_job(spark, tables)
    joined, _, attached = feature_table(spark, series(spark, tables), prepared)
    return joined.select("id", "sii", *attached)


def run_series_feature_table(
    spark: SparkSession, series_path: str, subjects_path: str, dictionary_path: str | None, output_dir: str
) -> DataFrame:
    """Entry point: epochs + participants -> cleaned features and joined table, both as header CSV."""
    from circadia.sources.tables import dictionary_map, read_table

    subjects = read_table(spark, subjects_path)
    require_columns(subjects, ["id"], "participant table")
    prepared, _ = subject_plans.prepare(subjects, dictionary_map(spark, dictionary_path))
    joined, cleaned, attached = feature_table(spark, read_series(spark, series_path), prepared)
    write_table_csv(cleaned, os.path.join(output_dir, "features_clean"))
    write_table_csv(joined, os.path.join(output_dir, "joined"))
    for r in join_coverage(joined, attached).collect():
        print(f"{r['column']}: {r['nulls']} of {r['rows']} participants without it")
    return joined


def join_coverage_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per attached feature column: participants of the joined table left without it."""
    prepared = subject_plans.subject_prep_job(spark, tables)
    joined, _, attached = feature_table(spark, series(spark, tables), prepared)
    return join_coverage(joined, attached)


def new_subject_feature_table_full(spark: SparkSession, tables: str) -> DataFrame:
    """Prepared new participants with their own sensor features (cleaned on their own statistics) attached."""
    prepared = subject_plans.new_subject_prep_job(spark, tables)
    joined, _, _ = feature_table(spark, series(spark, tables, "actigraphy_new"), prepared)
    return joined


def new_subject_feature_table_job(spark: SparkSession, tables: str) -> DataFrame:
    joined = new_subject_feature_table_full(spark, tables)
    return joined.select("id", *[c for c in SERIES_FEATURES if c in joined.columns])


def run_new_subject_feature_table(
    spark: SparkSession, series_path: str, subjects_path: str, dictionary_path: str | None, output_path: str
) -> DataFrame:
    """Entry point: new participants' prepared table with their cleaned sensor features, as header CSV."""
    from circadia.sources.tables import dictionary_map, read_table

    prepared, _ = subject_plans.prepare(read_table(spark, subjects_path), dictionary_map(spark, dictionary_path))
    joined, _, _ = feature_table(spark, read_series(spark, series_path), prepared)
    write_table_csv(joined, output_path)
    return joined


# --- missingness, timeline, union, transcoding --------------------------------


def series_missingness_job(spark: SparkSession, tables: str) -> DataFrame:
    """Missing count and percent per column over both epoch tables together."""
    frames = {name: series(spark, tables, name) for name in ("actigraphy", "actigraphy_new")}
    return series_missingness(frames)


def run_series_missingness(spark: SparkSession, input_paths: list[str], output_path: str) -> DataFrame:
    """Missing counts over several epoch tables; reports tables and rows read, writes header CSV."""
    frames = {p: read_series(spark, p) for p in input_paths}
    for name, df in frames.items():
        print(f"read {name}: {df.count()} rows")
    out = series_missingness(frames)
    write_table_csv(out, output_path)
    return out


def series_timeline_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every epoch on a continuous day axis with its raw signals."""
    return series_timeline(series(spark, tables))


def series_union_job(spark: SparkSession, tables: str) -> DataFrame:
    """Both epoch tables stacked by column name with their source."""
    return union_series({name: series(spark, tables, name) for name in ("actigraphy", "actigraphy_new")})


def first_subjects_series_job(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """Every epoch of the n smallest participant ids (text order)."""
    return first_subjects(series(spark, tables), n)


def series_to_csv(epochs: DataFrame, output_dir: str) -> DataFrame:
    """One folder ``id=<id>`` per participant holding header CSV of its epochs.

    The write goes through Spark's committer: files become visible only
    when the job commits, and ``overwrite`` replaces an earlier partial run,
    so a rerun after a stop leaves exactly one complete copy per participant.
    Rows are clustered by id with a ``rebalance`` hint: AQE keeps each
    participant together but splits a participant that holds a large share of
    all rows over several tasks (several header CSV parts in its folder)
    instead of writing it from one task.
    """
    epochs.hint("rebalance", "id").write.mode("overwrite").option("header", True).partitionBy("id").csv(output_dir)
    return epochs.groupBy("id").agg(F.count(F.lit(1)).alias("rows_written"))


def series_transcode_csv_job(spark: SparkSession, tables: str) -> DataFrame:
    """Writes per-participant CSV folders under the shared scratch area; rows written per id."""
    out = scratch_path(spark, "series-csv")
    counts = series_to_csv(series(spark, tables), out)
    return counts


def run_series_transcode_csv(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Entry point: epochs in, one id=<id> CSV folder per participant out."""
    return series_to_csv(read_series(spark, input_path), output_dir)


def read_series_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read back ``id=<id>`` CSV folders with id taken from the folder name as text."""
    return read_series(spark, root, fmt="csv")


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Scan per-participant Parquet files, skipping unreadable ones; files read, rows read and errors.

    A file counts as read if decoding all its columns gives as many rows as its footer promises, so one with
    damaged pages is an error and adds no rows. A file without rows is read if its footer is sound.
    """
    reader = spark.read.option("ignoreCorruptFiles", "true").option("pathGlobFilter", "*.parquet").schema(SERIES_SCHEMA)
    path = F.col("_metadata.file_path").alias("path")
    promised = reader.parquet(root).groupBy(path).agg(F.count(F.lit(1)).alias("promised"))
    decoded = reader.parquet(root).select(path, F.xxhash64(*SERIES_SCHEMA.names).alias("h")).groupBy("path").agg(F.bit_xor("h").alias("sum"), F.count(F.lit(1)).alias("rows"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(root)
    # A file without rows is little more than its footer; larger ones are never loaded whole.
    empty = files.where(F.col("length") < EMPTY_FILE_BYTES).select(path, _sound_and_empty("content").alias("empty")).where("empty")
    states = files.select(path).join(promised, "path", "left").join(decoded.where("sum is not null"), "path", "left").join(empty, "path", "left")
    whole = F.coalesce(F.col("rows") == F.col("promised"), F.col("empty"), F.lit(False))
    return states.agg(
        F.count_if(whole).alias("files_read"),
        F.coalesce(F.sum(F.when(whole, F.col("rows"))), F.lit(0)).alias("rows_read"),
        F.count_if(~whole).alias("errors"),
    )


@F.pandas_udf(BooleanType())
def _sound_and_empty(contents: pd.Series) -> pd.Series:
    def check(content: bytes) -> bool:
        try:
            return pq.ParquetFile(io.BytesIO(content)).metadata.num_rows == 0
        except (pa.ArrowException, OSError):
            return False

    return contents.map(check).astype(bool)


# --- streaming ----------------------------------------------------------------------


def series_features_stream_job(spark: SparkSession, tables: str, name: str = "actigraphy") -> DataFrame:
    """Stream the epoch table through the running-state feature query; return the final result table."""
    from circadia.streaming import series_stream as ss

    out, ckpt = scratch_path(spark, "stream-features"), scratch_path(spark, "stream-features-ckpt")
    q = ss.start_feature_stream(ss.epoch_stream(spark, table_path(tables, name)), out, ckpt)
    ss.run_to_completion(q)
    return spark.read.parquet(out)


def series_missingness_stream_job(spark: SparkSession, tables: str, name: str = "actigraphy") -> DataFrame:
    from circadia.streaming import series_stream as ss

    out, ckpt = scratch_path(spark, "stream-missing"), scratch_path(spark, "stream-missing-ckpt")
    q = ss.start_missingness_stream(ss.epoch_stream(spark, table_path(tables, name)), out, ckpt)
    ss.run_to_completion(q)
    return spark.read.parquet(out)


# --- feature against target ---------------------------------------------------------


def labelled_behaviour(spark: SparkSession, tables: str) -> DataFrame:
    """The six behaviour features joined (exact id text) to labelled participants."""
    from circadia.plans.tables import table

    labels = table(spark, tables, "subjects").where(F.col("sii").isNotNull()).select("id", "sii")
    return materialize(sf.behaviour_features(series(spark, tables))).join(labels, "id")


def binned_target_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mean label per equal-width bin of each behaviour feature with many distinct values."""
    from circadia.operators.explore import binned_target_profile
    from circadia.schemas import BEHAVIOUR_FEATURES

    return binned_target_profile(labelled_behaviour(spark, tables), BEHAVIOUR_FEATURES)


def target_by_value_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mean label per distinct value of each behaviour feature with few distinct values."""
    from circadia.operators.explore import target_by_value
    from circadia.schemas import BEHAVIOUR_FEATURES

    return target_by_value(labelled_behaviour(spark, tables), BEHAVIOUR_FEATURES)


def univariate_trend_job(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares line of the label on each behaviour feature at 100 points."""
    from circadia.operators.explore import univariate_trend
    from circadia.schemas import BEHAVIOUR_FEATURES

    return univariate_trend(labelled_behaviour(spark, tables), BEHAVIOUR_FEATURES)


def feature_target_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mean label per group of every column of the joined training table, with the fit of a trend line."""
    from circadia.operators.explore import feature_target_report

    joined, _, _ = feature_table(spark, series(spark, tables), subject_plans.subject_prep_job(spark, tables))
    return feature_target_report(materialize(joined))


def feature_target_correlation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson and Spearman correlation of the label with each behaviour feature."""
    from circadia.operators.explore import feature_target_correlation
    from circadia.schemas import BEHAVIOUR_FEATURES

    return feature_target_correlation(labelled_behaviour(spark, tables), BEHAVIOUR_FEATURES)
