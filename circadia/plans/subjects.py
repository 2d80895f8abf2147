"""Participant-table jobs: preparation, imputation, alignment and missing-value reports.

``*_job(spark, tables)`` functions read named tables from a folder and return
a DataFrame; ``run_*`` entry points take input and output paths.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from circadia.operators import cleaning as cl
from circadia.operators import profiling as pr
from circadia.plans.tables import table, table_path
from circadia.sources.tables import dictionary_map, read_dictionary, read_table, require_columns, write_table_csv

LABEL = "sii"


def dictionary(spark: SparkSession, tables: str) -> dict[str, str | None]:
    """Field -> Type map of the folder's data dictionary."""
    return dictionary_map(spark, table_path(tables, "field_dictionary"))


def prepare(subjects: DataFrame, dictionary_types: dict[str, str | None], impute: bool = True, strict: bool = False):
    """Label filter, leaky-column drops and dictionary imputation (fitted on the kept rows)."""
    return cl.prepare_subjects(subjects, dictionary_types, label=LABEL, impute=impute, strict_drops=strict)


def subject_prep_job(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled participants after column drops and dictionary-driven imputation."""
    return prepare(table(spark, tables, "subjects"), dictionary(spark, tables))[0]


def subject_prep_no_impute_job(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled participants after column drops, gaps left as they are."""
    return prepare(table(spark, tables, "subjects"), {}, impute=False, strict=True)[0]


def new_subject_prep_job(spark: SparkSession, tables: str) -> DataFrame:
    """New participants: same drops and dictionary rules, imputed from their own statistics."""
    return prepare(table(spark, tables, "new_subjects"), dictionary(spark, tables))[0]


def fit_training_imputer(spark: SparkSession, subjects: DataFrame, dictionary_types: dict) -> cl.Imputer:
    """Fill values of every kept column, fitted on labelled training rows (recorded gap or not)."""
    kept = cl.drop_leaky_columns(cl.drop_unlabeled(subjects, LABEL))
    return cl.fit_imputer(kept, dictionary_types, exclude=("id", LABEL), only_missing=False)


def impute_with_training_means_job(spark: SparkSession, tables: str, save_to: str | None = None) -> DataFrame:
    """Fit fill values on labelled training rows, save them (column, rule, value), apply to new participants."""
    from circadia.session import scratch_path

    imputer = fit_training_imputer(spark, table(spark, tables, "subjects"), dictionary(spark, tables))
    imputer.save(spark, save_to or scratch_path(spark, "training-fills"))
    return imputer.apply(cl.drop_leaky_columns(table(spark, tables, "new_subjects")))


def read_dictionary_job(spark: SparkSession, tables: str) -> DataFrame:
    """The data dictionary as Field -> Type rows, the later entry winning."""
    return read_dictionary(spark, table_path(tables, "field_dictionary"))


def drop_leaky_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every participant without season, questionnaire and listed body-composition columns."""
    return cl.drop_leaky_columns(table(spark, tables, "subjects"))


def drop_sparse_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    """Null share per column and whether it is above the 0.3 threshold."""
    return cl.drop_sparse_columns(table(spark, tables, "subjects"))[0]


def mean_imputation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per numeric column: the mean used as fill value and the gaps it fills."""
    return cl.impute_mean(table(spark, tables, "subjects"))[0]


def training_columns(subjects: DataFrame) -> list[str]:
    """Model columns of the training table: the kept columns minus id and the label, in order."""
    return [c for c in cl.drop_leaky_columns(subjects).columns if c not in ("id", LABEL)]


def align_new_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    """New participants with exactly the training columns in training order."""
    cols = training_columns(table(spark, tables, "subjects"))
    return cl.align_columns(table(spark, tables, "new_subjects"), cols)


def column_missingness_job(spark: SparkSession, tables: str) -> DataFrame:
    """Percent missing per participant column that has gaps."""
    return pr.column_missingness(table(spark, tables, "subjects"))


def row_missingness_job(spark: SparkSession, tables: str) -> DataFrame:
    """Percent missing per participant row."""
    return pr.row_missingness(table(spark, tables, "subjects"))


def row_missingness_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Distribution summary of per-row missing percentages."""
    return pr.row_missingness_summary(table(spark, tables, "subjects"))


def most_incomplete_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 participants with the highest missing share."""
    return pr.most_incomplete_rows(table(spark, tables, "subjects"))


def label_class_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Participants per severity class."""
    return pr.class_counts(table(spark, tables, "subjects"), LABEL)


def row_missingness_quantiles_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartiles of per-row missing percentages."""
    return pr.row_missingness_quantiles_approx(table(spark, tables, "subjects"))


def feature_distinct_counts_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct values per column, exact for small counts."""
    return pr.distinct_counts_approx(table(spark, tables, "subjects"))


def cleaning_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and columns before and after cleaning, columns imputed and gaps left."""
    subjects = table(spark, tables, "subjects")
    prepared, imputer = prepare(subjects, dictionary(spark, tables))
    return cl.cleaning_audit(subjects, prepared, len(imputer.fills) if imputer else 0)


def subject_missingness_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """The per-column part of the missing-value report (side reports via the run_ entry point)."""
    return pr.column_missingness(table(spark, tables, "subjects"))


def run_subject_missingness_report(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Per-column, top-50 row and distribution reports of a participant table, each as header CSV."""
    subjects = read_table(spark, input_path)
    columns = pr.column_missingness(subjects)
    write_table_csv(columns, os.path.join(output_dir, "column_missingness"))
    write_table_csv(pr.most_incomplete_rows(subjects), os.path.join(output_dir, "most_incomplete_rows"))
    write_table_csv(pr.row_missingness_summary(subjects), os.path.join(output_dir, "row_missingness_summary"))
    return columns


def run_subject_prep(
    spark: SparkSession, input_path: str, dictionary_path: str | None, output_path: str, impute: bool = True, label_required: bool = True
) -> DataFrame:
    """Entry point: clean a participant table and write it as header CSV, reporting what changed."""
    subjects = read_table(spark, input_path)
    require_columns(subjects, ["id", LABEL] if label_required else ["id"], "participant table")
    prepared, imputer = prepare(subjects, dictionary_map(spark, dictionary_path), impute=impute, strict=not impute)
    write_table_csv(prepared, output_path)
    audit = cl.cleaning_audit(subjects, prepared, len(imputer.fills) if imputer else 0).collect()[0]
    print(
        f"rows dropped {audit['rows_dropped']}, columns dropped {audit['columns_dropped']}, "
        f"columns imputed {audit['columns_imputed']}, nulls left {audit['nulls_left']}"
    )
    return prepared


def run_new_subject_prep(spark: SparkSession, input_path: str, dictionary_path: str | None, output_path: str) -> DataFrame:
    return run_subject_prep(spark, input_path, dictionary_path, output_path, label_required=False)


def subject_table_drift_job(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric model columns: labelled training rows against all new participants."""
    train = cl.drop_unlabeled(table(spark, tables, "subjects"), LABEL)
    new = table(spark, tables, "new_subjects")
    numeric = [c for c in pr.numeric_columns(cl.drop_leaky_columns(train), exclude=("id", LABEL)) if c in new.columns]
    return pr.column_drift(train, new, numeric)
