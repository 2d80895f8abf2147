"""Cleaning of participant tables: label filter, column drops, imputation, alignment.

Anything fitted (null shares, means, dictionary fill values) is computed in
ONE aggregate over the table and returned as a small Python map (one entry
per column, bounded by the table width), then applied in ONE ``select`` of
``coalesce`` expressions, so fitting and applying each cost a single pass.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from circadia.operators.profiling import is_missing, q

# Columns dropped before modelling: names ending in the season suffix, names
# containing the questionnaire prefix that defines the label, and these
# body-composition measures.
SEASON_SUFFIX = "season"
LEAKY_MARKER = "pciat"
BODY_COMPOSITION_DROPS = [
    "bia_bia_bmc",
    "bia_bia_bmr",
    "bia_bia_dee",
    "bia_bia_ecw",
    "bia_bia_fat",
    "bia_bia_ffm",
    "bia_bia_icw",
    "bia_bia_ldm",
    "bia_bia_lst",
    "bia_bia_smm",
    "bia_bia_tbw",
    "bia_bia_ffmi",
    "bia_bia_fmi",
]
MISSING_TEXT = "Missing"
CATEGORICAL_FILL = -1


def drop_unlabeled(df: DataFrame, label: str = "sii") -> DataFrame:
    """Rows with a label; a table without the label column is returned as is."""
    if label not in df.columns:
        return df
    return df.where(q(label).isNotNull())


def leaky_columns(
    columns: list[str],
    suffixes: tuple[str, ...] = (SEASON_SUFFIX,),
    contains: tuple[str, ...] = (LEAKY_MARKER,),
    names: tuple[str, ...] = tuple(BODY_COMPOSITION_DROPS),
    strict: bool = False,
) -> list[str]:
    """Names to drop: by suffix, by (case-sensitive) substring, and listed names.

    With ``strict`` an absent listed name is an error naming it.
    """
    if strict:
        absent = [n for n in names if n not in columns]
        if absent:
            raise ValueError(f"columns to drop are absent: {', '.join(absent)}")
    drop = []
    for c in columns:
        if any(c.endswith(s) for s in suffixes) or any(s in c for s in contains) or c in names:
            drop.append(c)
    return drop


def drop_leaky_columns(df: DataFrame, strict: bool = False) -> DataFrame:
    drop = set(leaky_columns(df.columns, strict=strict))
    return df.select(*[q(c) for c in df.columns if c not in drop])


def null_shares(df: DataFrame, exclude: tuple[str, ...] = ("id",)) -> dict[str, float]:
    """Share of missing values per column, from one aggregate."""
    names = [c for c in df.columns if c not in exclude]
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(names)],
    ).collect()[0]
    rows = row["_rows"]
    return {c: (row[f"n{i}"] / rows if rows else 0.0) for i, c in enumerate(names)}


def drop_sparse_columns(
    df: DataFrame, threshold: float = 0.3, exclude: tuple[str, ...] = ("id",)
) -> tuple[DataFrame, DataFrame]:
    """(report, table): columns whose null share is strictly above ``threshold`` are dropped."""
    shares = null_shares(df, exclude)
    dropped = {c for c, s in shares.items() if s > threshold}
    report = df.sparkSession.createDataFrame(
        [(c, float(s), c in dropped) for c, s in shares.items()], "column string, null_share double, dropped boolean"
    )
    return report, df.select(*[q(c) for c in df.columns if c not in dropped])


def column_means(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Means of the non-null (and non-NaN) values of numeric columns, from one aggregate."""
    if not columns:
        return {}
    row = df.agg(
        *[F.avg(F.when(~is_missing(df, c), q(c).cast("double"))).alias(f"m{i}") for i, c in enumerate(columns)]
    ).collect()[0]
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def _fill(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Replace missing values by per-column fill values in one projection.

    Integer columns are filled with the fill value cast to their own type, so
    column types never change; a null fill leaves the column as it is.
    """
    out = []
    for f in df.schema.fields:
        c = q(f.name)
        if f.name in fills and fills[f.name] is not None:
            value = F.lit(fills[f.name]).cast(f.dataType)
            missing = is_missing(df, f.name)
            out.append(F.when(missing, value).otherwise(c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def impute_mean(df: DataFrame, columns: list[str] | None = None, exclude: tuple[str, ...] = ("id", "sii")) -> tuple[DataFrame, DataFrame]:
    """(report, table): numeric nulls replaced by the column mean.

    Report rows: column, fill_value, filled (nulls replaced). An integer
    column that has nulls becomes double, as a mean is not a whole number.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
    cols = numeric if columns is None else [c for c in columns if c in numeric]
    stats = df.agg(
        *[F.avg(F.when(~is_missing(df, c), q(c).cast("double"))).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.count_if(is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)],
    ).collect()[0] if cols else None
    report_rows, exprs = [], []
    means = {c: stats[f"m{i}"] for i, c in enumerate(cols)} if cols else {}
    nulls = {c: stats[f"n{i}"] for i, c in enumerate(cols)} if cols else {}
    for fld in df.schema.fields:
        c = q(fld.name)
        if fld.name in means:
            m = means[fld.name]
            filled = nulls[fld.name] if m is not None else 0
            report_rows.append((fld.name, m, int(filled)))
            if m is not None and nulls[fld.name] > 0:
                exprs.append(F.when(is_missing(df, fld.name), F.lit(m)).otherwise(c.cast("double")).alias(fld.name))
                continue
        exprs.append(c)
    report = df.sparkSession.createDataFrame(report_rows, "column string, fill_value double, filled bigint")
    return report, df.select(*exprs)


def fill_rule(type_text: str | None, dtype: DataType) -> str:
    """Which fill a column gets from its dictionary type: 'code' (-1), 'text' ('Missing') or 'mean'.

    The type text is lower-cased; the first matching rule wins, so
    'categorical int' is a category, not a number.
    """
    t = type_text.lower() if type_text is not None else None
    numeric = isinstance(dtype, NumericType)
    if t is not None and ("categorical" in t or "str" in t):
        return "code" if numeric else "text"
    if t is not None and ("int" in t or "float" in t):
        return "mean" if numeric else "text"
    return "mean" if numeric else "text"


@dataclass
class Imputer:
    """Fill values per column, fitted on one table and applied to any other."""

    fills: dict[str, object] = field(default_factory=dict)
    rules: dict[str, str] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        return _fill(df, {c: v for c, v in self.fills.items() if c in df.columns})

    def to_json(self) -> str:
        return json.dumps({"fills": self.fills, "rules": self.rules}, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Imputer":
        d = json.loads(text)
        return cls(fills=d["fills"], rules=d["rules"])

    def save(self, spark, path: str) -> None:
        """Store the fill values as JSON lines: one (column, rule, value) record per column."""
        rows = [(c, self.rules.get(c), json.dumps(v)) for c, v in self.fills.items()]
        spark.createDataFrame(rows, "column string, rule string, value string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark, path: str) -> "Imputer":
        rows = spark.read.schema("column string, rule string, value string").json(path).collect()
        return cls(fills={r["column"]: json.loads(r["value"]) for r in rows}, rules={r["column"]: r["rule"] for r in rows})


def fit_imputer(
    df: DataFrame,
    dictionary: dict[str, str | None],
    exclude: tuple[str, ...] = ("id", "sii"),
    only_missing: bool = True,
) -> Imputer:
    """Fit dictionary-driven fill values on ``df``.

    With ``only_missing`` (the cleaning of one table) only columns holding a
    gap get a fill value; without it (training statistics reused at scoring
    time) every column is recorded, gap or not.
    """
    cols = [f for f in df.schema.fields if f.name not in exclude]
    rules = {f.name: fill_rule(dictionary.get(f.name), f.dataType) for f in cols}
    mean_cols = [c for c, r in rules.items() if r == "mean"]
    stats = df.agg(
        *[F.count_if(is_missing(df, f.name)).alias(f"n{i}") for i, f in enumerate(cols)],
        *[F.avg(F.when(~is_missing(df, c), q(c).cast("double"))).alias(f"m{j}") for j, c in enumerate(mean_cols)],
    ).collect()[0]
    nulls = {f.name: stats[f"n{i}"] for i, f in enumerate(cols)}
    means = {c: stats[f"m{j}"] for j, c in enumerate(mean_cols)}
    fills: dict[str, object] = {}
    kept_rules: dict[str, str] = {}
    for f in cols:
        if only_missing and nulls[f.name] == 0:
            continue
        r = rules[f.name]
        kept_rules[f.name] = r
        fills[f.name] = CATEGORICAL_FILL if r == "code" else MISSING_TEXT if r == "text" else means[f.name]
    return Imputer(fills=fills, rules=kept_rules)


def prepare_subjects(
    df: DataFrame,
    dictionary: dict[str, str | None] | None,
    label: str = "sii",
    impute: bool = True,
    strict_drops: bool = False,
) -> tuple[DataFrame, Imputer | None]:
    """Label filter, column drops, then dictionary imputation fitted on the kept rows."""
    kept = drop_leaky_columns(drop_unlabeled(df, label), strict=strict_drops)
    if not impute:
        return kept, None
    imputer = fit_imputer(kept, dictionary or {}, exclude=("id", label))
    return imputer.apply(kept), imputer


def align_columns(df: DataFrame, train_columns: list[str], id_col: str = "id", fill: float = 0.0) -> DataFrame:
    """id, then exactly the training columns in training order; absent ones added as ``fill``."""
    present = set(df.columns)
    cols = [q(id_col)] if id_col in present else []
    for c in train_columns:
        cols.append(q(c) if c in present else F.lit(float(fill)).cast("double").alias(c))
    return df.select(*cols)


def ensure_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep an existing id; otherwise number rows 0..n-1 in stored order: by file path, then row within the file."""
    if id_col in df.columns:
        return df
    from circadia.operators.ranking import ordinal_rank
    from circadia.operators.relational import with_stored_order

    placed = with_stored_order(df, "_stored").withColumn("_one", F.lit(0))
    ranked = ordinal_rank(placed, "_one", "_stored", "_rank")
    return ranked.select((F.col("_rank") - 1).cast("string").alias(id_col), *[q(c) for c in df.columns])


def cleaning_audit(before: DataFrame, after: DataFrame, imputed_columns: int) -> DataFrame:
    """Rows and columns before and after cleaning, columns imputed and nulls left, as one row."""
    b = before.agg(F.count(F.lit(1)).alias("rows")).collect()[0]["rows"]
    left = after.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(is_missing(after, c)).alias(f"n{i}") for i, c in enumerate(after.columns)]).collect()[0]
    a = left["rows"]
    nulls = sum(left[f"n{i}"] for i in range(len(after.columns)))
    row = (b, a, b - a, len(before.columns), len(after.columns), len(before.columns) - len(after.columns), imputed_columns, nulls)
    return before.sparkSession.createDataFrame(
        [row],
        "rows_before bigint, rows_after bigint, rows_dropped bigint, columns_before int, columns_after int, "
        "columns_dropped int, columns_imputed int, nulls_left bigint",
    )

