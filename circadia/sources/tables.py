"""Participant tables, the data dictionary and generic CSV sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from circadia.functions.columns import missing_to_null

NA_TOKEN = "NA"


def read_table(spark: SparkSession, path: str, schema: StructType | None = None, text_columns: tuple[str, ...] = ("id",)) -> DataFrame:
    """Read a participant-level table from Parquet or a header CSV.

    CSV types are inferred only when no schema is given, and ``text_columns``
    (the id) are always read as text, so '00012345' keeps its leading zeros.
    The token ``NA`` and empty fields are read as null, and NaN in double
    columns becomes null.
    """
    if path.endswith(".csv") or (not path.endswith(".parquet") and holds_files(spark, path, "*.csv")):
        reader = spark.read.option("header", True).option("nullValue", NA_TOKEN).option("nanValue", "NaN")
        if schema is None:
            inferred = reader.option("inferSchema", True).csv(path).schema
            schema = StructType(
                [StructField(f.name, StringType(), True) if f.name in text_columns else f for f in inferred.fields]
            )
        df = reader.schema(schema).csv(path)
    else:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
    return nan_to_null(df)


def holds_files(spark: SparkSession, path: str, pattern: str = "*") -> bool:
    """Whether ``path`` is or holds a file of that name pattern, in any store that Spark reads; only names are listed."""
    try:
        listing = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(path)
        return not listing.select("path").isEmpty()
    except AnalysisException:
        return False


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column, so means and null counts agree."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            cols.append(missing_to_null(F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_table_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a table as header CSV (nulls as empty fields, text unchanged) and return the path."""
    df.write.mode(mode).option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Fail before any job starts when required columns are absent, naming them."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Field -> Type of the data dictionary, the later row winning for a repeated Field.

    Stored order is the file path and the row's position within its file
    (``_metadata.row_index``), so the result does not depend on how Spark
    splits the scan. A missing or unreadable dictionary gives no rows.
    """
    empty = spark.createDataFrame([], "Field string, Type string")
    try:
        if path.endswith(".csv"):
            # CSV has no row-index metadata; a dictionary file is a few
            # kilobytes read in one split, where the generated id follows
            # the file's line order.
            raw = spark.read.option("header", True).csv(path)
            row = F.monotonically_increasing_id()
        else:
            raw = spark.read.parquet(path)
            row = F.col("_metadata.row_index")
        if "Field" not in raw.columns or "Type" not in raw.columns:
            return empty
        d = raw.select("Field", "Type", F.col("_metadata.file_path").alias("_file"), row.alias("_row"))
        d.schema
    except Exception:
        return empty
    w = Window.partitionBy("Field").orderBy(F.col("_file").desc(), F.col("_row").desc())
    return (
        d.where(F.col("Field").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("Field", "Type")
    )


def dictionary_map(spark: SparkSession, path: str | None) -> dict[str, str | None]:
    """The dictionary as a Python map. Its size is one entry per documented
    column (bounded by the table width, not by the data), so it is collected
    as configuration for building column expressions."""
    if path is None:
        return {}
    return {r["Field"]: r["Type"] for r in read_dictionary(spark, path).collect()}


READ_DICTIONARY_SQL = """
SELECT Field, Type FROM (
  SELECT Field, Type, row_number() OVER (PARTITION BY Field ORDER BY rn DESC) AS k
  FROM (SELECT Field, Type, row_number() OVER () AS rn FROM field_dictionary)
) WHERE k = 1
"""
