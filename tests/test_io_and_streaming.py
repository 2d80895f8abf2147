import os
import shutil

import pytest
from pyspark.sql import Row

from _compare import assert_matches_sql
from circadia.operators import series_features as sf
from circadia.plans import sensor
from circadia.schemas import SERIES_COLUMNS, SERIES_SCHEMA
from circadia.sources import scores as score_store
from circadia.sources.series import read_series
from circadia.streaming import series_stream as ss


def _epochs(spark, ids):
    rows = []
    for n, i in enumerate(ids):
        rows.append(Row(id=i, step=n, enmo=0.01 * n, anglez=1.0, non_wear_flag=0.0, light=None if n % 2 else 7.0,
                        battery_voltage=4000.0, time_of_day=int(n * 5e9), weekday=1, quarter=1, relative_date_pciat=-2))
    return spark.createDataFrame(rows, SERIES_SCHEMA)


def test_transcode_round_trip_keeps_leading_zeros(spark, out_dir):
    df = _epochs(spark, ["00000000", "00000042", "00000042", "0a0b0c0d"])
    counts = {r.id: r.rows_written for r in sensor.series_to_csv(df, os.path.join(out_dir, "csv")).collect()}
    assert counts == {"00000000": 1, "00000042": 2, "0a0b0c0d": 1}
    folders = sorted(f for f in os.listdir(os.path.join(out_dir, "csv")) if f.startswith("id="))
    assert folders == ["id=00000000", "id=00000042", "id=0a0b0c0d"]
    back = read_series(spark, os.path.join(out_dir, "csv"), fmt="csv").select(*SERIES_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    # A second run replaces the first: still one copy per participant.
    sensor.series_to_csv(df, os.path.join(out_dir, "csv"))
    assert read_series(spark, os.path.join(out_dir, "csv"), fmt="csv").count() == 4


def test_partition_id_stays_text_beside_other_files(spark, out_dir):
    root = os.path.join(out_dir, "series")
    _epochs(spark, ["00000042"]).drop("id").coalesce(1).write.parquet(os.path.join(root, "id=00000042"))
    with open(os.path.join(root, "id=00000042", "export.csv"), "w") as fh:
        fh.write("not,part,of,the,data\n")
    r = read_series(spark, root).collect()
    assert len(r) == 1 and r[0].id == "00000042"


def test_ingest_audit_skips_unreadable_files(spark, out_dir):
    root = os.path.join(out_dir, "audit")
    _epochs(spark, ["a", "a", "b"]).write.partitionBy("id").parquet(root)
    # A deliberately corrupted file, made up for this test.
    with open(os.path.join(root, "id=b", "part-broken.parquet"), "wb") as fh:
        fh.write(b"this is not parquet")
    r = sensor.ingest_audit(spark, root).collect()[0]
    assert r.rows_read == 3 and r.errors == 1 and r.files_read >= 2


def test_score_store_round_trip(spark, out_dir):
    df = spark.createDataFrame([("m1", 1, "qwk", 0.25), ("m1", 2, "qwk", None)], score_store.SCORE_SCHEMA)
    path = os.path.join(out_dir, "scores")
    score_store.write_scores(df, path)
    assert sorted(map(tuple, score_store.read_scores(spark, path).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert score_store.fold_scores(spark, path) == {("m1", 1): 0.25, ("m1", 2): None}
    # The files are plain JSON lines, readable without Spark.
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"value":0.25' in text


def test_series_missingness_matches_sql(spark, sf_dir):
    from circadia.plans.subjects_sql import SERIES_MISSINGNESS_SQL

    assert_matches_sql(sensor.series_missingness_job(spark, sf_dir), sf_dir, SERIES_MISSINGNESS_SQL)


def test_feature_table_joins_without_adding_rows(spark, sf_dir):
    from circadia.plans import subjects

    prepared = subjects.subject_prep_job(spark, sf_dir)
    joined = sensor.series_feature_table_job(spark, sf_dir)
    assert joined.count() == prepared.count()
    assert joined.select("id").distinct().count() == prepared.count()
    assert "00000000" not in {r.id for r in joined.select("id").collect()}


def test_stream_equals_batch_and_resumes_from_checkpoint(spark, sf_dir, out_dir):
    src = os.path.join(out_dir, "incoming")
    os.makedirs(src)
    series = read_series(spark, os.path.join(sf_dir, "actigraphy.parquet"))
    parts = series.randomSplit([0.5, 0.5], seed=7)
    parts[0].write.parquet(os.path.join(out_dir, "p0"))
    parts[1].write.parquet(os.path.join(out_dir, "p1"))
    out, ckpt = os.path.join(out_dir, "features"), os.path.join(out_dir, "ckpt")

    def deliver(name):
        for f in os.listdir(os.path.join(out_dir, name)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(out_dir, name, f), os.path.join(src, f"{name}-{f}"))

    deliver("p0")
    ss.run_to_completion(ss.start_feature_stream(ss.epoch_stream(spark, src, max_files_per_trigger=2), out, ckpt))
    deliver("p1")
    # A new query on the same checkpoint reads only the new files.
    ss.run_to_completion(ss.start_feature_stream(ss.epoch_stream(spark, src, max_files_per_trigger=2), out, ckpt))
    got = {r.id: r for r in spark.read.parquet(out).collect()}
    want = {r.id: r for r in sf.series_features(series).collect()}
    assert set(got) == set(want)
    for i, w in want.items():
        for k, v in w.asDict().items():
            if isinstance(v, float):
                assert got[i][k] == pytest.approx(v, rel=1e-9, abs=1e-9), (i, k)
            else:
                assert got[i][k] == v


def test_missingness_stream_counts(spark, sf_dir):
    out = sensor.series_missingness_stream_job(spark, sf_dir)
    rows = {r.column: r for r in out.collect()}
    total = read_series(spark, os.path.join(sf_dir, "actigraphy.parquet")).count()
    assert len(rows) == 11 and all(r.total == total for r in rows.values())
    assert rows["id"].missing == 0


def test_csv_participant_ids_stay_text(spark, out_dir):
    from circadia.sources.tables import read_table

    path = os.path.join(out_dir, "subjects.csv")
    with open(path, "w") as fh:
        fh.write("id,age,sii\n00012345,9,NA\n0a0b0c0d,12,2\n")
    df = read_table(spark, path)
    assert dict(df.dtypes)["id"] == "string" and dict(df.dtypes)["age"] == "int"
    assert sorted(r.id for r in df.collect()) == ["00012345", "0a0b0c0d"]
    assert df.where("sii is null").count() == 1
