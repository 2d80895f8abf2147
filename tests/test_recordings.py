"""Epoch de-duplication, nightly rest, daily regularity, CSV recordings and the file audit."""

import math
import os

import pytest
from pyspark.sql import functions as F

from _compare import assert_matches_sql
from circadia.operators import recordings as rec
from circadia.operators.explore import feature_target_report
from circadia.plans import sensor
from circadia.schemas import SERIES_SCHEMA
from circadia.sources.series import read_recordings

HOUR = 3600 * 10**9
NAN = float("nan")


def epochs(spark, rows):
    """Rows of (id, step, enmo, flag, time_of_day, day); the other readings do not matter here."""
    return spark.createDataFrame([(i, s, e, 1.0, w, 2.0, 4000.0, t, 1, 1, d) for i, s, e, w, t, d in rows], SERIES_SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recording_jobs_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_matches_sql(sensor.epoch_deduplication_job(spark, tables), tables, rec.DEDUPLICATE_EPOCHS_SQL)
    assert_matches_sql(sensor.nightly_rest_bouts_job(spark, tables), tables, rec.NIGHTLY_REST_BOUTS_SQL)
    assert_matches_sql(sensor.rhythm_regularity_job(spark, tables), tables, rec.RHYTHM_REGULARITY_SQL)


def test_copies_go_and_conflicts_are_set_aside(spark, out_dir):
    rows = [("a", 1, NAN, 0.0, 0, 1), ("a", 1, NAN, 0.0, 0, 1), ("a", 2, None, 0.0, 0, 1), ("a", 2, NAN, 0.0, 0, 1), ("a", 2, NAN, 0.0, 0, 1), ("b", 1, 0.5, None, 0, 1)]
    source = os.path.join(out_dir, "epochs.parquet")
    epochs(spark, rows).write.parquet(source)
    report = {r.id: (r.read, r.copies_removed, r.quarantined) for r in sensor.run_epoch_deduplication(spark, source, out_dir).collect()}
    assert report == {"a": (5, 2, 2), "b": (1, 0, 0)}
    kept = spark.read.parquet(os.path.join(out_dir, "clean"))
    assert sorted((r.id, r.step) for r in kept.collect()) == [("a", 1), ("b", 1)]
    assert rec.deduplicate_epochs(kept).count() == 2


def test_a_rest_crosses_midnight_and_ends_at_movement(spark):
    tick = 5 * 10**9
    late = [("a", n, 0.0, 0.0, 24 * HOUR - (3 - n) * tick, 4) for n in range(3)]
    early = [("a", 3 + n, 0.0, 0.0, n * tick, 5) for n in range(3)]
    moved = [("a", 9, 0.2, 0.0, 3 * tick, 5), ("a", 10, NAN, 0.0, 4 * tick, 5), ("a", 11, 0.0, 1.0, 5 * tick, 5), ("b", 1, 0.0, None, 0, 5)]
    got = [tuple(r) for r in rec.nightly_rest_bouts(epochs(spark, late + early + moved + early)).collect()]
    assert got == [("a", 4, 8, 6, 0.5)]


def test_regularity_of_constant_and_alternating_movement(spark):
    same = [("flat", h, 0.1, 0.0, h * HOUR + k, 1) for h in range(5) for k in range(3)]
    days = [("days", h, 0.1 * (h % 2), 0.0, h * HOUR, d) for d in (1, 2) for h in range(24)]
    got = {r.id: tuple(r)[1:] for r in rec.rhythm_regularity(epochs(spark, same + days + [("one", 1, 0.3, 0.0, 0, 1)])).collect()}
    assert got["flat"] == (5, None, None) and got["one"] == (1, None, None)
    assert got["days"] == (48, pytest.approx(1.0), pytest.approx(4.0))


def test_csv_recordings_are_matched_by_header(spark, out_dir):
    files = {
        "00000042": "step,enmo,anglez,light,non_wear_flag,time_of_day,weekday\n1,0.5,10,,0,0,1\n2,NaN,11,3,0,5000000000,1\n",
        "a b": "weekday,time_of_day,non_wear_flag,light,anglez,enmo,step\n1,0,0,7,20,0.25,1\n",
        "short": "step,anglez\n1,2\n",
        "quoted": '\ufeff"enmo","step","anglez","light","non_wear_flag","time_of_day"\r\n"0.75","1","5","1","0","0"\r\n0.5,2\r\n',
        "blank": "\n",
    }
    for name, text in files.items():
        os.makedirs(os.path.join(out_dir, f"id={name}"))
        with open(os.path.join(out_dir, f"id={name}", "data.csv"), "w") as out:
            out.write(text)
    read, skipped = read_recordings(spark, out_dir)
    rows = {(r.id, r.step): (r.enmo, r.anglez, r.light) for r in read.collect()}
    assert rows[("00000042", 1)] == (0.5, 10.0, None) and rows[("a b", 1)] == (0.25, 20.0, 7.0)
    assert rows[("quoted", 1)] == (0.75, 5.0, 1.0) and rows[("quoted", 2)] == (0.5, None, None)
    assert len(rows) == 5 and math.isnan(rows[("00000042", 2)][0])
    reasons = {os.path.basename(os.path.dirname(r.path)): r.reason for r in skipped.collect()}
    assert reasons == {"id=short": "lacks enmo, light, non_wear_flag, time_of_day", "id=blank": "no readable header"}


def test_long_recordings_keep_their_header(spark, out_dir):
    """Files of many batches of lines, read in turn by few tasks."""
    names = ["step", "enmo", "anglez", "light", "non_wear_flag", "time_of_day"]
    for number in range(6):
        order = names[number:] + names[:number]
        os.makedirs(os.path.join(out_dir, f"id={number}"))
        with open(os.path.join(out_dir, f"id={number}", "data.csv"), "w") as out:
            out.write(",".join(order) + "\n")
            for step in range(25_000):
                out.write(",".join(str({"step": step, "enmo": number}.get(c, 7)) for c in order) + "\n")
    read, skipped = read_recordings(spark, out_dir)
    got = read.groupBy("id").agg(F.count("*"), F.sum("step"), F.min("enmo"), F.max("enmo"), F.max("light")).collect()
    assert sorted(map(tuple, got)) == [(str(n), 25_000, 25_000 * 24_999 // 2, n, n, 7) for n in range(6)]
    assert skipped.count() == 0


def test_a_long_recording_is_read_by_several_tasks(spark, out_dir):
    os.makedirs(os.path.join(out_dir, "id=00000000"))
    with open(os.path.join(out_dir, "id=00000000", "data.csv"), "w") as out:
        out.write("time_of_day,step,enmo,anglez,light,non_wear_flag\n")
        out.writelines(f"5,{step},0.5,7,7,0\n" for step in range(20_000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        read, skipped = read_recordings(spark, out_dir)
        written = [p for p in read.inputFiles() if "recordings-" in p]
        assert read.agg(F.count("*"), F.sum("step"), F.min("enmo"), F.max("time_of_day")).first() == (20_000, 20_000 * 19_999 // 2, 0.5, 5)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(written) >= 5 and skipped.count() == 0


def test_audit_tells_empty_from_damaged_files(spark, out_dir):
    rows = epochs(spark, [("x", n, n / 7, 0.0, n, 1) for n in range(20000)]).drop("id").coalesce(1)
    for name, part in (("a b", rows), ("none", rows.where("step < 0")), ("page", rows), ("footer", rows)):
        part.write.parquet(os.path.join(out_dir, f"id={name}"))
    # Deliberately damaged copies: one inside a data page, one without its end.
    for name, start, size in (("page", 0.3, 4000), ("footer", 0.9, None)):
        folder = os.path.join(out_dir, f"id={name}")
        path = next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))
        data = bytearray(open(path, "rb").read())
        at = int(len(data) * start)
        data = data[:at] if size is None else data[:at] + b"\xff" * size + data[at + size :]
        with open(path, "wb") as out:
            out.write(data)
        if os.path.exists(os.path.join(folder, f".{os.path.basename(path)}.crc")):
            os.remove(os.path.join(folder, f".{os.path.basename(path)}.crc"))
    assert tuple(sensor.ingest_audit(spark, out_dir).collect()[0]) == (2, 20000, 2)


def test_target_report_groups_numbers_and_text(spark, capsys):
    rows = [(str(n), float(n % 4), float(n), n % 2, " B" if n % 3 else "a", None) for n in range(100)]
    df = spark.createDataFrame(rows, "id string, sii double, many double, few int, site string, gap double")
    got = {(r.feature, r.grp): r for r in feature_target_report(df).collect()}
    assert "gap" in capsys.readouterr().out
    assert {f for f, _ in got} == {"many", "few", "site"}
    assert [got[("few", g)].sii_mean for g in (0, 1)] == [1.0, 2.0] and got[("few", 0)].kind == "value"
    assert got[("site", 0)].category == " B" and got[("site", 0)].rows == 66 and got[("site", 1)].r2 is None
    assert sum(r.rows for (f, _), r in got.items() if f == "many") == 100 and len([1 for f, _ in got if f == "many"]) == 50
    assert got[("few", 0)].r2 == pytest.approx(0.2)
    with pytest.raises(ValueError, match="sii"):
        feature_target_report(df.drop("sii"))


def test_conflicting_readings_without_an_id_are_set_aside(spark):
    rows = spark.createDataFrame([(None, 1, 0.1), (None, 1, 0.2), (None, 2, 0.3), ("a", 1, 0.4), ("a", 1, 0.4)], "id string, step long, enmo double")
    assert sorted(r["enmo"] for r in rec.conflicting_epochs(rows).collect()) == [0.1, 0.2]
    assert sorted(r["enmo"] for r in rec.deduplicate_epochs(rows).collect()) == [0.3, 0.4]


def test_epochs_are_grouped_a_bounded_number_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(rec, "EPOCH_ROWS", 50)
    rows = epochs(spark, [("a", n // 2, 0.1, 0.0, n // 2, 1) for n in range(1000)])
    parts = rec.deduplicate_epochs(rows).groupBy(F.spark_partition_id()).count().collect()
    assert sum(p["count"] for p in parts) == 500 and len(parts) > 15 and max(p["count"] for p in parts) < 60
