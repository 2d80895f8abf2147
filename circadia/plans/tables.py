"""Locating the named tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circadia.sources.series import read_series
from circadia.sources.tables import holds_files, read_table


def table_path(tables: str, name: str) -> str:
    """``<tables>/<name>.parquet`` if present, else ``<tables>/<name>.csv``, else ``<tables>/<name>``."""
    for candidate in (f"{name}.parquet", f"{name}.csv", name):
        path = f"{tables.rstrip('/')}/{candidate}"
        if holds_files(SparkSession.active(), path):
            return path
    return f"{tables.rstrip('/')}/{name}.parquet"


def series(spark: SparkSession, tables: str, name: str = "actigraphy") -> DataFrame:
    path = table_path(tables, name)
    return read_series(spark, path, fmt="csv" if path.endswith(".csv") else "parquet")


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables, name))


def table_version(spark: SparkSession, tables: str, names: list[str]) -> tuple:
    """A value that changes when any file of the named tables does; only file listings are read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = [reader.load(table_path(tables, n)).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))) for n in names]
    return tuple(tuple(f.collect()[0]) for f in files)
