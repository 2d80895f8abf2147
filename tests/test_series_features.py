import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from _compare import assert_matches_sql
from circadia.operators import series_features as sf
from circadia.schemas import SERIES_SCHEMA
from circadia.sources.series import read_series


@pytest.fixture(scope="module")
def series(spark, sf_dir):
    return read_series(spark, os.path.join(sf_dir, "actigraphy.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_series_features_match_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = sf.series_features(read_series(spark, os.path.join(d, "actigraphy.parquet")))
    assert_matches_sql(got, d, sf.SERIES_FEATURES_SQL)


def test_rhythm_and_behaviour_match_sql(spark, series, sf_dir):
    assert_matches_sql(sf.rhythm_features(series), sf_dir, sf.RHYTHM_FEATURES_SQL)
    assert_matches_sql(sf.behaviour_features(series), sf_dir, sf.BEHAVIOUR_FEATURES_SQL)


def test_hourly_profile_matches_sql(spark, series, sf_dir):
    assert_matches_sql(sf.hourly_profile(series), sf_dir, sf.HOURLY_PROFILE_SQL)


def _rows(spark, rows):
    full = []
    for r in rows:
        base = dict(id="a", step=0, enmo=0.0, anglez=0.0, non_wear_flag=0.0, light=0.0,
                    battery_voltage=4000.0, time_of_day=0, weekday=1, quarter=1, relative_date_pciat=0)
        base.update(r)
        full.append(Row(**base))
    return spark.createDataFrame(full, SERIES_SCHEMA)


def _hour(h, minute=0):
    return int((h * 3600 + minute * 60) * 1e9)


def test_midnight_wrap_profile(spark):
    # Profile 0 in hours 22..2, 1 elsewhere: the least 5-hour window wraps midnight.
    rows = [dict(time_of_day=_hour(h), enmo=0.0 if h >= 22 or h <= 2 else 1.0) for h in range(24)]
    r = sf.series_features(_rows(spark, rows)).collect()[0]
    assert r.L5 == 0.0 and r.M10 == 1.0 and r.RA == 1.0


def test_one_observed_hour(spark):
    r = sf.series_features(_rows(spark, [dict(time_of_day=_hour(12), enmo=1.0)])).collect()[0]
    assert r.L5 == 0.0 and r.M10 == pytest.approx(0.1) and r.RA == 1.0


def test_no_movement_gives_zero_ra_and_null_moments(spark):
    rows = [dict(time_of_day=_hour(h), enmo=0.0) for h in range(5)]
    r = sf.series_features(_rows(spark, rows)).collect()[0]
    assert r.RA == 0.0 and r.ENMO_Skewness is None and r.ENMO_Kurtosis is None


def test_never_worn_keeps_row_with_nulls(spark):
    rows = [dict(id="b", non_wear_flag=1.0), dict(id="b", non_wear_flag=None)]
    r = sf.series_features(_rows(spark, rows)).collect()
    assert len(r) == 1 and all(r[0][c] is None for c in r[0].asDict() if c != "id")
    assert sf.rhythm_features(_rows(spark, rows)).count() == 0


def test_boundaries_of_night_and_light(spark):
    # 05:30 is night for restlessness (before 6) but not for screen use (before 5).
    rows = [dict(time_of_day=_hour(5, 30), light=6.0, enmo=0.05, anglez=1.0),
            dict(time_of_day=_hour(5, 30), light=5.0, enmo=0.05, anglez=3.0)]
    r = sf.series_features(_rows(spark, rows)).collect()[0]
    assert r.Night_ENMO_Mean == pytest.approx(0.05)
    assert r.Night_Screen_Proxy_Minutes == 0.0
    # light = 5 is indoor; both rows are indoor and sedentary.
    assert r.Indoor_Sedentary_Ratio == 1.0


def test_moments_population(spark):
    rows = [dict(enmo=v) for v in (1.0, 2.0, 3.0, 10.0)]
    r = sf.series_features(_rows(spark, rows)).collect()[0]
    assert r.ENMO_Skewness == pytest.approx(1.018234, abs=1e-6)
    assert r.ENMO_Kurtosis == pytest.approx(-0.7696, abs=1e-4)


def test_nan_is_missing(spark):
    rows = [dict(light=float("nan"), enmo=0.05), dict(light=10.0, enmo=0.05)]
    r = sf.series_features(_rows(spark, rows)).collect()[0]
    assert r.Indoor_Sedentary_Ratio == 0.5
    assert r.Gaming_Micro_Movement_Ratio == 1.0


def test_single_scan_single_exchange(spark, series):
    plan = sf.series_features(series)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_result_independent_of_partitioning(spark, series):
    a = sf.series_features(series).orderBy("id").collect()
    b = sf.series_features(series.repartition(13, F.rand(7))).orderBy("id").collect()
    for x, y in zip(a, b):
        for k in x.asDict():
            if isinstance(x[k], float):
                assert y[k] == pytest.approx(x[k], rel=1e-9, abs=1e-12)
            else:
                assert x[k] == y[k]


def test_wear_days_match_sql(spark, series, sf_dir):
    assert_matches_sql(sf.wear_days(series), sf_dir, sf.WEAR_DAYS_SQL)


def test_rhythm_joined_with_behaviour_equals_all_features_of_worn_ids(spark, series):
    from circadia.operators.relational import combine_feature_sets

    joined = combine_feature_sets(sf.rhythm_features(series), sf.behaviour_features(series))
    full = sf.series_features(series).where(F.col("L5").isNotNull() | F.col("Indoor_Sedentary_Ratio").isNotNull())
    a = sorted(map(tuple, joined.select(*full.columns).collect()))
    b = sorted(map(tuple, full.collect()))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0]
        for u, v in zip(x[1:], y[1:]):
            assert (u is None and v is None) or u == pytest.approx(v, rel=1e-9, abs=1e-12)


def _scan_line(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return next(line for line in plan.splitlines() if "FileScan parquet" in line)


def test_scan_reads_only_used_columns(spark, series):
    scan = _scan_line(sf.series_features(series))
    for unused in ("battery_voltage", "step", "quarter", "relative_date_pciat"):
        assert unused not in scan.split("ReadSchema")[-1]


def test_worn_filter_is_pushed_into_the_scan(spark, series):
    scan = _scan_line(sf.rhythm_features(series))
    assert "PushedFilters: [IsNotNull(non_wear_flag), EqualTo(non_wear_flag,0.0)]" in scan
