"""Sensor epoch sources and sinks.

Epochs are read with an explicit schema so that ``id`` is always text (a
folder ``id=00000042`` must not become the number 42) and no job pays for
schema inference. Files of other kinds lying beside the data (CSV exports,
charts) are skipped by a file-name filter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from circadia.schemas import SERIES_SCHEMA
from circadia.session import materialize, scratch_path

FEATURE_SIGNALS = ("enmo", "anglez", "light", "non_wear_flag", "time_of_day")


def _as_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_series(spark: SparkSession, paths: str | Iterable[str], fmt: str = "parquet") -> DataFrame:
    """Read epochs from one or more roots (a file, or folders ``id=<id>/part-*.parquet``).

    Several roots are stacked by column name; a column absent from one root is
    null in its rows, one absent from all of them is absent from the result.
    CSV columns are matched by their header.
    """
    frames = []
    for path in _as_list(paths):
        reader = spark.read.format(fmt).option("pathGlobFilter", f"*.{fmt}").option("header", True)
        present = reader.load(path).columns
        known = {f.name: f for f in SERIES_SCHEMA.fields}
        schema = StructType([known.get(c, StructField(c, StringType())) for c in present if fmt == "csv" or c in known])
        frames.append(reader.option("enforceSchema", False).schema(schema).load(path).select(*[c for c in known if c in present]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_recordings(spark: SparkSession, root: str, required: tuple[str, ...] = FEATURE_SIGNALS) -> tuple[DataFrame, DataFrame]:
    """(epochs, skipped) of the header CSV files in folders ``id=<id>`` below ``root``.

    Every file may order its columns in its own way. Readings are numbers, so only a header has a long word; the
    first such line of a file is its header. A long file is read by several tasks, which do not see its header:
    the text is read once and kept as Parquet below the checkpoint folder, and its lines meet the headers, one per
    file, when they are used. ``skipped`` has the path of each file that cannot be used, and the reason; files of
    zero bytes are not listed by Spark.
    """
    reader = spark.read.option("pathGlobFilter", "*.csv").option("ignoreCorruptFiles", True)
    lines = reader.schema("value string, id string").text(root).where("value != ''")
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("place")
    path = scratch_path(spark, "recordings")
    lines.select("id", F.col("_metadata.file_path").alias("file"), place, F.col("value").rlike("[A-Za-z_]{4}").alias("named"), "value").write.parquet(path)
    stored = spark.read.parquet(path)
    names = F.transform(F.split("header", ","), lambda name: F.trim(name, F.lit(' "\r\n\ufeff')))
    headers = stored.where("named").groupBy("file").agg(F.min("place").alias("first"), F.min_by("value", "place").alias("header")).withColumn("names", names)
    signals = [f for f in SERIES_SCHEMA.fields if f.name != "id"]
    at = {f.name: F.nullif(F.array_position("names", f.name), F.lit(0)).cast("int").alias(f"_{f.name}") for f in signals}
    lacks = F.array_join(F.array_except(F.array(*map(F.lit, required)), "names"), ", ").alias("lacks")
    headers = materialize(headers.select("file", "first", lacks, *at.values()))
    cells = stored.join(F.broadcast(headers.where("lacks = ''")), "file").where("place > first").withColumn("cells", F.split("value", ","))
    number = lambda f: F.trim(F.try_element_at("cells", F.col(f"_{f.name}")), F.lit(' "\r')).try_cast(f.dataType).alias(f.name)
    epochs = cells.select("id", *map(number, signals)).select(*[f.name for f in SERIES_SCHEMA.fields])
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).load(root)
    reason = F.when(F.col("lacks").isNull(), "no readable header").when(F.col("lacks") != "", F.concat(F.lit("lacks "), "lacks"))
    known = headers.select(_plain_path(F.col("file")).alias("path"), "lacks")
    skipped = listing.select(_plain_path(F.col("path")).alias("path")).join(known, "path", "left").select("path", reason.alias("reason"))
    return epochs, skipped.where("reason is not null")


def _plain_path(path: Column) -> Column:
    """A file's path as a reader takes it, from its URL-encoded form."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def union_series(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack epoch tables by column name, tagging each row with the name of its table."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn("source", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def first_subjects(series: DataFrame, n: int) -> DataFrame:
    """Keep every epoch of the ``n`` smallest ids (text order); ``n = 0`` keeps all.

    The id list is a top-n of distinct ids (``TakeOrderedAndProject``: each
    task keeps at most n, the final merge sees at most n x tasks), broadcast
    back as a semi-join key set of at most n rows.
    """
    if not n:
        return series
    keep = series.select("id").distinct().orderBy("id").limit(n)
    return series.join(F.broadcast(keep), on="id", how="left_semi")
