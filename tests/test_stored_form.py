"""Readers and writers keep what is stored: columns by name, text as it is, rows in order."""

import os

import pytest
from pyspark.errors import AnalysisException

from circadia.ml.boosting import stopping_round
from circadia.operators.cleaning import ensure_id
from circadia.operators.relational import dedupe_first
from circadia.operators.series_features import series_features
from circadia.sources.series import read_series
from circadia.sources.tables import read_table, write_table_csv
from circadia.streaming import series_stream


def test_csv_columns_are_matched_by_header(spark, out_dir):
    path = os.path.join(out_dir, "epochs.csv")
    with open(path, "w") as f:
        f.write("id,anglez,enmo,step\n00000042,30.5,0.25,7\n")
    row = read_series(spark, path, fmt="csv").first()
    assert (row["id"], row["anglez"], row["enmo"], row["step"]) == ("00000042", 30.5, 0.25, 7)


def test_an_absent_column_stays_absent(spark, sf_dir, out_dir):
    path = os.path.join(out_dir, "no-enmo.parquet")
    spark.read.parquet(os.path.join(sf_dir, "actigraphy.parquet")).drop("enmo").limit(5).write.parquet(path)
    epochs = read_series(spark, path)
    assert "enmo" not in epochs.columns
    with pytest.raises(AnalysisException):
        series_features(epochs).collect()


def test_written_text_keeps_its_blanks(spark, out_dir):
    path = os.path.join(out_dir, "sites")
    write_table_csv(spark.createDataFrame([("1", "  Site A "), ("2", "b")], "id string, site string"), path)
    assert {r["site"] for r in spark.read.option("header", True).csv(path).collect()} == {"  Site A ", "b"}


def test_the_first_stored_row_of_an_id_stays(spark, out_dir):
    path = os.path.join(out_dir, "repeated")
    spark.createDataFrame([("a", 9.0), ("a", 1.0)], "id string, x double").coalesce(1).write.parquet(path)
    assert dedupe_first(spark.read.parquet(path)).first()["x"] == 9.0


def test_rows_of_several_csv_files_keep_their_order(spark, out_dir):
    """The second file is the larger one, which Spark reads first, and both are read in many blocks."""
    sizes, number = (200, 3000), 0
    for part, size in enumerate(sizes):
        with open(os.path.join(out_dir, f"part-{part}.csv"), "w") as f:
            f.write("key,x\n")
            for _ in range(size):
                f.write(f"k{number % 50},{number}\n")
                number += 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        table = read_table(spark, out_dir)
        assert all(int(r["id"]) == r["x"] for r in ensure_id(table).collect())
        assert {r["key"]: r["x"] for r in dedupe_first(table, "key").collect()} == {f"k{k}": k for k in range(50)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_boosting_ends_before_a_late_second_minimum():
    curve = [5.0, 4.0, 4.5, 4.5, 4.5, 3.0]
    assert stopping_round(curve, patience=3) == 2
    assert stopping_round(curve, patience=4) == 6


def test_stream_reads_a_table_of_many_part_files(spark, sf_dir, out_dir):
    table = os.path.join(out_dir, "actigraphy.parquet")
    epochs = spark.read.parquet(os.path.join(sf_dir, "actigraphy.parquet"))
    epochs.repartition(5).write.parquet(table)
    out = os.path.join(out_dir, "counts")
    query = series_stream.start_missingness_stream(series_stream.epoch_stream(spark, table), out, os.path.join(out_dir, "state"))
    series_stream.run_to_completion(query)
    assert {r["total"] for r in spark.read.parquet(out).collect()} == {epochs.count()}
