"""DuckDB statements stating what the participant-table and epoch-table jobs return.

They are written against views named after the tables (``subjects``,
``new_subjects``, ``field_dictionary``, ``actigraphy``, ``actigraphy_new``)
and are used by the tests as independent statements of the expected results.
"""

from __future__ import annotations

# Participant columns kept after the label filter and column drops, in order
# ('text' marks the one string column besides id).
KEPT_SUBJECT_COLUMNS = [
    ("basic_demos_age", "num"),
    ("basic_demos_sex", "num"),
    ("basic_demos_enroll_site", "text"),
    ("cgas_cgas_score", "num"),
    ("physical_bmi", "num"),
    ("physical_height", "num"),
    ("physical_weight", "num"),
    ("physical_waist_circumference", "num"),
    ("physical_diastolic_bp", "num"),
    ("physical_heartrate", "num"),
    ("physical_systolic_bp", "num"),
    ("fitness_endurance_max_stage", "num"),
    ("fitness_endurance_time_mins", "num"),
    ("fitness_endurance_time_sec", "num"),
    ("fgc_fgc_cu", "num"),
    ("fgc_fgc_cu_zone", "num"),
    ("fgc_fgc_pu", "num"),
    ("fgc_fgc_pu_zone", "num"),
    ("fgc_fgc_srl", "num"),
    ("fgc_fgc_srl_zone", "num"),
    ("fgc_fgc_tl", "num"),
    ("fgc_fgc_tl_zone", "num"),
    ("bia_bia_activity_level_num", "num"),
    ("bia_bia_bmi", "num"),
    ("bia_bia_frame_num", "num"),
    ("paq_a_paq_a_total", "num"),
    ("paq_c_paq_c_total", "num"),
    ("sds_sds_total_raw", "num"),
    ("sds_sds_total_t", "num"),
    ("preint_eduhx_computerinternet_hoursday", "num"),
]

_KEPT = ", ".join(c for c, _ in KEPT_SUBJECT_COLUMNS)

DROP_LEAKY_COLUMNS_SQL = f"SELECT id, {_KEPT}, sii FROM subjects"

SUBJECT_PREP_NO_IMPUTE_SQL = f"SELECT id, {_KEPT}, sii FROM subjects WHERE sii IS NOT NULL"

_DICTIONARY = """
dict AS (
  SELECT Field, lower(Type) AS t FROM (
    SELECT Field, Type, row_number() OVER (PARTITION BY Field ORDER BY rn DESC) AS k
    FROM (SELECT Field, Type, row_number() OVER () AS rn FROM field_dictionary)
  ) WHERE k = 1
)"""


def _filled(column: str, kind: str, source: str) -> str:
    if kind == "text":
        return f"coalesce({column}, 'Missing') AS {column}"
    rule = f"(SELECT t FROM dict WHERE Field = '{column}')"
    code = f"coalesce({rule} LIKE '%categorical%' OR {rule} LIKE '%str%', false)"
    return (
        f"CASE WHEN {column} IS NOT NULL THEN {column} "
        f"WHEN {code} THEN -1 ELSE (SELECT avg({column}) FROM {source}) END AS {column}"
    )


def _prep_sql(table: str, labelled: bool) -> str:
    where = "WHERE sii IS NOT NULL" if labelled else ""
    cols = ", ".join(_filled(c, k, "kept") for c, k in KEPT_SUBJECT_COLUMNS)
    tail = ", sii" if labelled else ""
    return f"WITH {_DICTIONARY}, kept AS (SELECT * FROM {table} {where}) SELECT id, {cols}{tail} FROM kept"


SUBJECT_PREP_SQL = _prep_sql("subjects", labelled=True)
NEW_SUBJECT_PREP_SQL = _prep_sql("new_subjects", labelled=False)

COLUMN_MISSINGNESS_SQL = """
SELECT "column", 100.0 * nulls / (SELECT count(*) FROM subjects) AS percent
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM subjects) ON COLUMNS(*) INTO NAME "column" VALUE nulls)
WHERE nulls > 0
"""

ROW_MISSINGNESS_SQL = """
SELECT _rid AS id, 100.0 * (77 - count(*)) / 77 AS percent
FROM (UNPIVOT (SELECT id AS _rid, COLUMNS(*)::VARCHAR FROM subjects) ON COLUMNS(* EXCLUDE _rid) INTO NAME c VALUE v)
GROUP BY _rid
"""

ROW_MISSINGNESS_SUMMARY_SQL = f"""
WITH p AS ({ROW_MISSINGNESS_SQL})
SELECT count(percent) AS count, avg(percent) AS mean, stddev_samp(percent) AS std, min(percent) AS min,
       quantile_cont(percent, 0.25) AS p25, quantile_cont(percent, 0.5) AS p50, quantile_cont(percent, 0.75) AS p75,
       max(percent) AS max
FROM p
"""

LABEL_CLASS_COUNTS_SQL = """
SELECT CAST(sii AS INTEGER) AS sii, count(*) AS rows FROM subjects WHERE sii IS NOT NULL GROUP BY 1
"""

_SERIES_COLS = [
    "id", "step", "enmo", "anglez", "non_wear_flag", "light", "battery_voltage",
    "time_of_day", "weekday", "quarter", "relative_date_pciat",
]


def _missing(c: str) -> str:
    numeric_nan = c in ("enmo", "anglez", "non_wear_flag", "light", "battery_voltage")
    cond = f"{c} IS NULL OR isnan({c})" if numeric_nan else f"{c} IS NULL"
    return f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {cond}) AS missing, count(*) AS total FROM u"


SERIES_MISSINGNESS_SQL = (
    "WITH u AS (SELECT * FROM actigraphy UNION ALL BY NAME SELECT * FROM actigraphy_new) "
    'SELECT "column", missing, 100.0 * missing / total AS percent FROM ('
    + " UNION ALL ".join(_missing(c) for c in _SERIES_COLS)
    + ")"
)

SERIES_UNION_SQL = (
    f"SELECT {', '.join(_SERIES_COLS)}, 'actigraphy' AS source FROM actigraphy "
    f"UNION ALL SELECT {', '.join(_SERIES_COLS)}, 'actigraphy_new' AS source FROM actigraphy_new"
)

FIRST_SUBJECTS_SERIES_SQL = f"""
SELECT {', '.join(_SERIES_COLS)} FROM actigraphy
WHERE id IN (SELECT DISTINCT id FROM actigraphy ORDER BY id LIMIT 5)
"""

SERIES_TIMELINE_SQL = """
SELECT id, step, relative_date_pciat + (time_of_day / 1e9) / 3600 / 24 AS real_time,
       (time_of_day / 1e9) / 3600 AS hour, enmo, anglez, light, non_wear_flag, time_of_day
FROM actigraphy
"""

# Numeric participant columns: everything but the id, the label, the season
# columns and the free-typed site name.
_NUMERIC = "COLUMNS(lambda c: c NOT LIKE '%season' AND c NOT IN ('id', 'sii', 'basic_demos_enroll_site'))"

DROP_SPARSE_COLUMNS_SQL = """
SELECT "column", null_share, null_share > 0.3 AS dropped
FROM (UNPIVOT (SELECT (count(*) - count(COLUMNS(* EXCLUDE id)))::DOUBLE / count(*) FROM subjects)
      ON COLUMNS(*) INTO NAME "column" VALUE null_share)
"""

# Values are wrapped in one-element lists so that UNPIVOT keeps null means.
MEAN_IMPUTATION_SQL = f"""
WITH m AS (
  SELECT "column", v[1] AS fill_value
  FROM (UNPIVOT (SELECT [avg({_NUMERIC})::DOUBLE] FROM subjects) ON COLUMNS(*) INTO NAME "column" VALUE v)
),
n AS (
  SELECT "column", v[1] AS nulls
  FROM (UNPIVOT (SELECT [count(*) - count({_NUMERIC})] FROM subjects) ON COLUMNS(*) INTO NAME "column" VALUE v)
)
SELECT m."column", m.fill_value, CASE WHEN m.fill_value IS NULL THEN 0 ELSE n.nulls END AS filled
FROM m JOIN n USING ("column")
"""

ALIGN_NEW_COLUMNS_SQL = f"SELECT id, {_KEPT} FROM new_subjects"

IMPUTE_WITH_TRAINING_MEANS_SQL = (
    f"WITH {_DICTIONARY}, train AS (SELECT * FROM subjects WHERE sii IS NOT NULL) SELECT id, "
    + ", ".join(_filled(c, k, "train") for c, k in KEPT_SUBJECT_COLUMNS)
    + " FROM new_subjects"
)

SUBJECT_MISSINGNESS_REPORT_SQL = COLUMN_MISSINGNESS_SQL


def _drift(c: str) -> str:
    return (
        f"SELECT '{c}' AS \"column\", (SELECT avg({c}) FROM train) AS train_mean, "
        f"(SELECT stddev_samp({c}) FROM train) AS train_std, "
        f"(SELECT (count(*) - count({c}))::DOUBLE / count(*) FROM train) AS train_null_share, "
        f"(SELECT avg({c}) FROM new_subjects) AS new_mean, "
        f"(SELECT (count(*) - count({c}))::DOUBLE / count(*) FROM new_subjects) AS new_null_share"
    )


SUBJECT_TABLE_DRIFT_SQL = (
    "WITH train AS (SELECT * FROM subjects WHERE sii IS NOT NULL), d AS ("
    + " UNION ALL ".join(_drift(c) for c, k in KEPT_SUBJECT_COLUMNS if k == "num")
    + ") SELECT *, CASE WHEN train_std > 0 THEN (new_mean - train_mean) / train_std END AS mean_shift FROM d"
)

_IMPUTED = " + ".join(f"CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END" for c, _ in KEPT_SUBJECT_COLUMNS)
_LEFT = " + ".join(f"(count(*) - count({c}))" for c in ["id"] + [c for c, _ in KEPT_SUBJECT_COLUMNS] + ["sii"])

CLEANING_AUDIT_SQL = f"""
SELECT b.rows_before, a.rows_after, b.rows_before - a.rows_after AS rows_dropped,
       b.columns_before, {len(KEPT_SUBJECT_COLUMNS) + 2} AS columns_after,
       b.columns_before - {len(KEPT_SUBJECT_COLUMNS) + 2} AS columns_dropped,
       i.columns_imputed, a.nulls_left
FROM (SELECT count(*) AS rows_before,
             CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'subjects') AS INTEGER) AS columns_before
      FROM subjects) b,
     (SELECT CAST({_IMPUTED} AS INTEGER) AS columns_imputed FROM subjects WHERE sii IS NOT NULL) i,
     (SELECT count(*) AS rows_after, {_LEFT} AS nulls_left FROM ({SUBJECT_PREP_SQL})) a
"""
