"""Missing-value profiling of participant tables and sensor epochs.

Every profile is one aggregate over the table (one partial aggregate per
task, one tiny final merge); wide results are turned long with ``stack``
on the single statistics row, never by scanning the table once per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def q(name: str) -> Column:
    """A column reference that tolerates dots, hyphens and spaces in names."""
    return F.col(f"`{name}`")


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating-point column."""
    dtype = df.schema[name].dataType.typeName()
    c = q(name)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_missingness(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Percent null per column, only columns with a gap, highest first."""
    names = [c for c in df.columns if c not in exclude]
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(df, c)).alias(f"nulls{i}") for i, c in enumerate(names)],
    )
    long = _long_with_rows(stats, names)
    return (
        long.where(F.col("nulls") > 0)
        .select("column", (F.lit(100.0) * F.col("nulls") / F.col("rows")).alias("percent"))
        .orderBy(F.col("percent").desc(), "column")
    )


def _long_with_rows(stats: DataFrame, names: list[str]) -> DataFrame:
    """Turn the single (rows, nulls0, nulls1, ...) statistics row into (rows, column, nulls) rows."""
    parts = []
    for i, n in enumerate(names):
        lit = "'" + n.replace("'", "''") + "'"
        parts.append(f"{lit}, `nulls{i}`")
    expr = f"stack({len(names)}, {', '.join(parts)}) as (column, nulls)"
    return stats.selectExpr("_rows as rows", expr)


def null_count_expr(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Number of missing values in a row, over ``columns`` (all by default)."""
    cols = columns if columns is not None else df.columns
    total = F.lit(0)
    for c in cols:
        total = total + is_missing(df, c).cast("int")
    return total


def row_missingness(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Percent of a row's values that are missing, over all columns (id included)."""
    n = len(df.columns)
    return df.select(q(id_col).alias(id_col), (F.lit(100.0) * null_count_expr(df) / F.lit(float(n))).alias("percent"))


def row_missingness_summary(df: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation), max of row percents.

    ``percentile`` keeps a value -> count map per task; a row percent takes at
    most (columns + 1) distinct values, so the buffer is bounded by the table
    width whatever the row count.
    """
    p = row_missingness(df).select("percent")
    quart = F.percentile(F.col("percent"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return p.agg(
        F.count("percent").alias("count"),
        F.avg("percent").alias("mean"),
        F.stddev_samp("percent").alias("std"),
        F.min("percent").alias("min"),
        quart.alias("_q"),
        F.max("percent").alias("max"),
    ).select(
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def row_missingness_quantiles_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of row percents (relative rank error about 1/accuracy)."""
    p = row_missingness(df).select("percent")
    a = F.percentile_approx("percent", [0.25, 0.5, 0.75], accuracy)
    return p.agg(a.alias("_q")).select(
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def most_incomplete_rows(df: DataFrame, k: int = 50, id_col: str = "id") -> DataFrame:
    """The k rows with the highest missing share (a top-k: each task keeps k rows)."""
    return row_missingness(df, id_col).orderBy(F.col("percent").desc(), F.col(id_col)).limit(k)


def class_counts(df: DataFrame, label: str = "sii") -> DataFrame:
    """Rows per non-null class, most frequent first."""
    return (
        df.where(q(label).isNotNull())
        .groupBy(q(label).cast("int").alias(label))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), label)
    )


def _as_text(df: DataFrame, name: str) -> Column:
    """A column's values as text for de-duplication; -0.0 and 0.0 are one value, NaN is missing."""
    c = q(name)
    dtype = df.schema[name].dataType.typeName()
    if dtype in ("double", "float"):
        return F.when(~F.isnan(c), (c + F.lit(0.0)).cast("string"))
    return c.cast("string")


def column_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value) rows: every non-missing cell of the listed columns, as text."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _as_text(df, c).alias("value")) for c in columns]))
    return df.select(pairs.alias("_p")).select("_p.column", "_p.value").where(F.col("value").isNotNull())


def distinct_counts_approx(df: DataFrame, rsd: float = 0.02, exact_below: int = 100) -> DataFrame:
    """Estimated distinct non-null values per column; exact for low-cardinality columns.

    Cells are unpivoted to (column, value) once and a single HyperLogLog++
    aggregate keyed by column estimates every column (one small sketch per
    column and task in the shuffle, whatever the table width). Columns whose
    estimate is at most ``exact_below`` are then counted exactly: their
    (column, value) pairs are de-duplicated with a partial aggregate, so the
    shuffle carries at most distinct values x tasks rows.
    """
    names = df.columns
    values = column_values(df, names)
    estimates = {r["column"]: int(r["d"]) for r in values.groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("d")).collect()}
    small = [c for c in names if estimates.get(c, 0) <= exact_below]
    exact: dict[str, int] = {}
    if small:
        pairs = column_values(df, small).distinct()
        exact = {r["column"]: int(r["count"]) for r in pairs.groupBy("column").count().collect()}
    rows = [(c, exact.get(c, 0) if c in small else estimates[c]) for c in names]
    return df.sparkSession.createDataFrame(rows, "column string, distinct bigint")


def series_missingness(frames: dict[str, DataFrame]) -> DataFrame:
    """Missing count and percent per column over several epoch tables stacked by name.

    A column absent from one table counts every row of that table as missing.
    """
    union = None
    for df in frames.values():
        union = df if union is None else union.unionByName(df, allowMissingColumns=True)
    names = union.columns
    stats = union.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(union, c)).alias(f"nulls{i}") for i, c in enumerate(names)],
    )
    long = _long_with_rows(stats, names)
    return long.select(
        "column",
        F.col("nulls").cast("long").alias("missing"),
        (F.lit(100.0) * F.col("nulls") / F.col("rows")).alias("percent"),
    )


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def _column_stats(df: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """One row per column: mean, sample std and null share over ``df`` (one aggregate, then ``stack``)."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.avg(q(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_samp(q(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)],
        *[F.count_if(is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    parts = ", ".join("'" + c.replace("'", "''") + f"', `m{i}`, `s{i}`, `n{i}`" for i, c in enumerate(columns))
    long = agg.selectExpr("_rows", f"stack({len(columns)}, {parts}) as (column, m, s, n)")
    return long.select(
        "column",
        F.col("m").alias(f"{prefix}_mean"),
        F.col("s").alias(f"{prefix}_std"),
        (F.col("n") / F.col("_rows")).alias(f"{prefix}_null_share"),
    )


def column_drift(train: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Per column, mean, spread and null share in two tables and the mean shift in training std units.

    Each table is summarised by one aggregate; the two summaries (one row per
    column each) are joined by column name.
    """
    a = _column_stats(train, columns, "train")
    b = _column_stats(new, columns, "new").drop("new_std")
    shift = F.when(F.col("train_std") > F.lit(0.0), (F.col("new_mean") - F.col("train_mean")) / F.col("train_std"))
    return a.join(b, "column").select(
        "column", "train_mean", "train_std", "train_null_share", "new_mean", "new_null_share", shift.alias("mean_shift")
    )
