import os

import pytest

from circadia.plans import sensor, subjects, training


def _csv_rows(spark, path):
    return spark.read.option("header", True).csv(path)


def test_run_subject_prep_writes_header_csv(spark, sf_dir, out_dir):
    out = os.path.join(out_dir, "prepared")
    subjects.run_subject_prep(
        spark, os.path.join(sf_dir, "subjects.parquet"), os.path.join(sf_dir, "field_dictionary.parquet"), out
    )
    back = _csv_rows(spark, out)
    assert back.columns[0] == "id" and "sii" in back.columns
    assert back.count() == subjects.subject_prep_job(spark, sf_dir).count()


def test_run_subject_prep_names_a_missing_label(spark, out_dir):
    path = os.path.join(out_dir, "no_label.parquet")
    spark.createDataFrame([("a", 1.0)], "id string, x double").write.parquet(path)
    with pytest.raises(ValueError, match="sii"):
        subjects.run_subject_prep(spark, path, None, os.path.join(out_dir, "x"))


def test_run_series_feature_table(spark, sf_dir, out_dir):
    joined = sensor.run_series_feature_table(
        spark,
        os.path.join(sf_dir, "actigraphy.parquet"),
        os.path.join(sf_dir, "subjects.parquet"),
        os.path.join(sf_dir, "field_dictionary.parquet"),
        out_dir,
    )
    back = _csv_rows(spark, os.path.join(out_dir, "joined"))
    assert back.count() == joined.count()
    assert _csv_rows(spark, os.path.join(out_dir, "features_clean")).count() == 15


def test_feature_table_names_a_missing_id(spark, sf_dir, out_dir):
    path = os.path.join(out_dir, "no_id.parquet")
    spark.createDataFrame([(1.0,)], "x double").write.parquet(path)
    with pytest.raises(ValueError, match="id"):
        sensor.run_series_feature_table(spark, os.path.join(sf_dir, "actigraphy.parquet"), path, None, out_dir)


def test_run_equal_frequency_classes(spark, out_dir):
    path = os.path.join(out_dir, "scores.csv")
    with open(path, "w") as fh:
        fh.write("id,sii_raw\n" + "".join(f"{i:08x},{v}\n" for i, v in enumerate([5, 1, 3, 2, 6, 4])))
    out = training.run_equal_frequency_classes(spark, path, os.path.join(out_dir, "classes"))
    got = {r.id: r.sii_mapped for r in out.collect()}
    assert [got[f"{i:08x}"] for i in (1, 3, 2, 5, 0, 4)] == [0, 0, 1, 2, 3, 3]
    bad = os.path.join(out_dir, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("id,score\na,1\n")
    with pytest.raises(ValueError, match="sii_raw"):
        training.run_equal_frequency_classes(spark, bad, os.path.join(out_dir, "never"))


def test_run_series_missingness_reports_and_writes(spark, sf_dir, out_dir, capsys):
    paths = [os.path.join(sf_dir, "actigraphy.parquet"), os.path.join(sf_dir, "actigraphy_new.parquet")]
    sensor.run_series_missingness(spark, paths, os.path.join(out_dir, "missing"))
    assert "rows" in capsys.readouterr().out
    assert _csv_rows(spark, os.path.join(out_dir, "missing")).count() == 11
