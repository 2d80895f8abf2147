import os

import pytest
from pyspark.sql import functions as F

from _compare import assert_matches_sql, duck_rows
from circadia.operators import cleaning as cl
from circadia.operators import profiling as pr
from circadia.plans import subjects as jobs
from circadia.plans import subjects_sql as sql
from circadia.sources.tables import READ_DICTIONARY_SQL, read_dictionary


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.subject_prep_job, sql.SUBJECT_PREP_SQL),
        (jobs.new_subject_prep_job, sql.NEW_SUBJECT_PREP_SQL),
        (jobs.subject_prep_no_impute_job, sql.SUBJECT_PREP_NO_IMPUTE_SQL),
        (jobs.drop_leaky_columns_job, sql.DROP_LEAKY_COLUMNS_SQL),
        (jobs.column_missingness_job, sql.COLUMN_MISSINGNESS_SQL),
        (jobs.row_missingness_job, sql.ROW_MISSINGNESS_SQL),
        (jobs.row_missingness_summary_job, sql.ROW_MISSINGNESS_SUMMARY_SQL),
        (jobs.label_class_counts_job, sql.LABEL_CLASS_COUNTS_SQL),
        (jobs.read_dictionary_job, READ_DICTIONARY_SQL),
        (jobs.subject_missingness_report_job, sql.SUBJECT_MISSINGNESS_REPORT_SQL),
        (jobs.drop_sparse_columns_job, sql.DROP_SPARSE_COLUMNS_SQL),
        (jobs.mean_imputation_job, sql.MEAN_IMPUTATION_SQL),
        (jobs.align_new_columns_job, sql.ALIGN_NEW_COLUMNS_SQL),
        (jobs.impute_with_training_means_job, sql.IMPUTE_WITH_TRAINING_MEANS_SQL),
        (jobs.subject_table_drift_job, sql.SUBJECT_TABLE_DRIFT_SQL),
        (jobs.cleaning_audit_job, sql.CLEANING_AUDIT_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_participant_jobs_match_sql(spark, data_root, folder, job, statement):
    d = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, d), d, statement)


def test_dictionary_later_row_wins_and_missing_file_is_empty(spark, sf_dir, tmp_path):
    d = {r.Field: r.Type for r in read_dictionary(spark, os.path.join(sf_dir, "field_dictionary.parquet")).collect()}
    assert d["physical_weight"] == "int"  # the correction listed after the original 'float'
    assert read_dictionary(spark, str(tmp_path / "absent.parquet")).count() == 0


def test_fill_rules_first_match_wins():
    from pyspark.sql.types import DoubleType, StringType

    assert cl.fill_rule("categorical int", DoubleType()) == "code"
    assert cl.fill_rule("Float ", DoubleType()) == "mean"
    assert cl.fill_rule("str", StringType()) == "text"
    assert cl.fill_rule(None, DoubleType()) == "mean"
    assert cl.fill_rule("numeric", StringType()) == "text"


def test_strict_drop_names_the_absent_column(spark):
    df = spark.createDataFrame([("a", 1.0)], "id string, bia_bia_bmc double")
    with pytest.raises(ValueError, match="bia_bia_fat"):
        cl.drop_leaky_columns(df, strict=True)


def test_sparse_threshold_is_strict(spark):
    # 3 of 10 null is kept (0.3 is not above 0.3); 4 of 10 is dropped.
    rows = [(str(i), None if i < 3 else 1.0, None if i < 4 else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "id string, a double, b double")
    report, kept = cl.drop_sparse_columns(df, 0.3)
    assert kept.columns == ["id", "a"]
    assert {r.column: r.dropped for r in report.collect()} == {"a": False, "b": True}


def test_mean_imputation_report_and_types(spark):
    df = spark.createDataFrame([("a", 1, None, None), ("b", None, 4.0, None), ("c", 3, 2.0, None)], "id string, n bigint, x double, e double")
    report, filled = cl.impute_mean(df)
    rep = {r.column: (r.fill_value, r.filled) for r in report.collect()}
    assert rep == {"n": (2.0, 1), "x": (3.0, 1), "e": (None, 0)}
    assert dict(filled.dtypes)["n"] == "double"
    assert [r.x for r in filled.orderBy("id").collect()] == [3.0, 4.0, 2.0]


def test_training_means_are_recorded_for_every_column(spark, sf_dir):
    imputer = jobs.fit_training_imputer(spark, jobs.table(spark, sf_dir, "subjects"), jobs.dictionary(spark, sf_dir))
    kept = [c for c in jobs.training_columns(jobs.table(spark, sf_dir, "subjects"))]
    assert set(imputer.fills) == set(kept)
    out = jobs.impute_with_training_means_job(spark, sf_dir)
    assert out.count() == jobs.table(spark, sf_dir, "new_subjects").count()


def test_align_adds_zero_and_drops_extras(spark):
    df = spark.createDataFrame([("a", 1.0, 9.0)], "id string, x double, extra double")
    out = cl.align_columns(df, ["y", "x"])
    assert out.columns == ["id", "y", "x"] and out.collect()[0].asDict() == {"id": "a", "y": 0.0, "x": 1.0}


def test_ensure_id_numbers_rows_in_order(spark):
    df = spark.range(0, 25, numPartitions=4).select((F.col("id") * 10).alias("v"))
    out = cl.ensure_id(df).collect()
    assert [int(r.id) for r in out] == list(range(25)) and [r.v for r in out] == [10 * i for i in range(25)]


def test_distinct_counts_exact_when_small(spark, sf_dir):
    subjects = jobs.table(spark, sf_dir, "subjects")
    got = {r.column: r.distinct for r in pr.distinct_counts_approx(subjects).collect()}
    exact = subjects.agg(*[F.countDistinct(F.col(c)).alias(c) for c in subjects.columns]).collect()[0].asDict()
    for c, n in exact.items():
        if n <= 50:
            assert got[c] == n, c
        else:
            assert abs(got[c] - n) <= 0.1 * n, c


def test_approx_quartiles_within_rank_error(spark, sf_dir):
    subjects = jobs.table(spark, sf_dir, "subjects")
    values = sorted(r.percent for r in pr.row_missingness(subjects).collect())
    got = pr.row_missingness_quantiles_approx(subjects).collect()[0]
    n = len(values)
    for q, v in ((0.25, got.p25), (0.5, got.p50), (0.75, got.p75)):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_cleaning_audit_counts(spark, sf_dir):
    a = jobs.cleaning_audit_job(spark, sf_dir).collect()[0]
    subjects = jobs.table(spark, sf_dir, "subjects")
    assert a.rows_before == subjects.count() and a.rows_after == subjects.where("sii is not null").count()
    assert a.columns_before == 77 and a.columns_after == 32 and a.columns_dropped == 45


def test_most_incomplete_rows_is_a_top_k(spark, sf_dir):
    subjects = jobs.table(spark, sf_dir, "subjects")
    top = pr.most_incomplete_rows(subjects, k=5).collect()
    rest = duck_rows(sf_dir, sql.ROW_MISSINGNESS_SQL, ["id", "percent"])
    kept = {r.id for r in top}
    assert len(top) == 5
    assert min(r.percent for r in top) >= max(p for i, p in rest if i not in kept)


def test_dictionary_from_csv_keeps_stored_order(spark, tmp_path):
    path = tmp_path / "dictionary.csv"
    path.write_text("Instrument,Field,Description,Type\nA,x,first,float\nA,y,other,str\nA,x,corrected,int\n")
    d = {r.Field: r.Type for r in read_dictionary(spark, str(path)).collect()}
    assert d == {"x": "int", "y": "str"}
