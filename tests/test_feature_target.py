import os

import pytest

from _compare import assert_matches_sql
from circadia.operators import series_features as sf
from circadia.plans import sensor


@pytest.mark.parametrize(
    "job, statement",
    [
        (sensor.binned_target_profile_job, sf.BINNED_TARGET_PROFILE_SQL),
        (sensor.target_by_value_job, sf.TARGET_BY_VALUE_SQL),
        (sensor.univariate_trend_job, sf.UNIVARIATE_TREND_SQL),
        (sensor.feature_target_correlation_job, sf.FEATURE_TARGET_CORRELATION_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_target_tables_match_sql(spark, data_root, folder, job, statement):
    d = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, d), d, statement)


def test_correlation_of_a_monotone_feature(spark):
    from circadia.operators.explore import feature_target_correlation

    # Made-up rows: x grows with the label but not linearly, and has ties.
    rows = [(float(x), float(y)) for x, y in [(1, 0), (1, 0), (2, 1), (8, 2), (30, 3), (31, 3)]]
    df = spark.createDataFrame(rows, "x double, sii double")
    r = feature_target_correlation(df, ["x"]).collect()[0]
    rx = [1.5, 1.5, 3.0, 4.0, 5.0, 6.0]  # average ranks of x (two tied at 1)
    ry = [1.5, 1.5, 3.0, 4.0, 5.5, 5.5]  # average ranks of the label (ties at 0 and 3)
    mx, my = sum(rx) / 6, sum(ry) / 6
    cov = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    want = cov / (sum((a - mx) ** 2 for a in rx) * sum((b - my) ** 2 for b in ry)) ** 0.5
    assert r.spearman == pytest.approx(want) and 0 < r.pearson < r.spearman and r.rows == 6
