"""Removal of passages that repeat across documents, found as overlapping windows of three lines.

A line of several sentences counts as that many lines, so passages are found however they are wrapped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circadia.llm.tables import text_table

LINES = 3
#: Where a new line begins: after a line break, or after the blank that follows a sentence.
_STARTS = r"(?<=\n)|(?<=[.!?] )"


def _lines() -> Column:
    """The lines of a text with the blanks at their ends; joined, they give the text again."""
    return F.split("text", _STARTS, -1)


def repeated_lines(rows: DataFrame) -> DataFrame:
    """(row, gone): numbers of the lines of a row (row, doc_id, text) that lie in later places of repeated windows.

    The first place of a window is a partial aggregate and its other places are found by a join, so a
    passage that a third of all documents hold never gathers in one task. Every line that goes equals one
    at an earlier place, so the first of all equal lines of a passage stays.
    """
    bare = lambda x: F.trim(x, F.lit(" \t\r\n\f\v"))
    hashed = rows.select("doc_id", "row", F.transform(_lines(), lambda x: F.when(bare(x) != "", F.xxhash64(bare(x)))).alias("h"))
    spans = F.expr(f"""
        filter(
          transform(sequence(0, size(h) - {LINES}), i -> struct(i as at, slice(h, i + 1, {LINES}) as lines)),
          w -> exists(w.lines, x -> x is not null))""")
    places = hashed.where(F.size("h") >= LINES).select("doc_id", "row", F.explode(spans).alias("w")).select(F.xxhash64("w.lines").alias("window"), F.struct("doc_id", "row", "w.at").alias("place"))
    first = places.groupBy("window").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first <> last").select("window", "first")
    later = places.join(first, "window").where("place <> first")
    # A window that overlaps its own first place leaves the lines of that place alone.
    start = F.when(F.expr("place.row = first.row"), F.greatest("place.at", F.col("first.at") + LINES)).otherwise(F.col("place.at"))
    found = later.select(F.col("place.row").alias("row"), start.alias("start"), (F.col("place.at") + LINES - 1).alias("end")).where("start <= end")
    return found.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "end")))).alias("gone"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat earlier passages, and ``removed_lines``, their number.

    A window of three consecutive lines counts as repeated if it occurs anywhere else; the occurrence with
    the smallest doc_id and line stays, and the merged lines of all others go. Windows of blank
    lines don't count. Texts under three lines, empty and missing ones stay as they are. Rows that repeat
    both doc_id and text count as one document and are treated alike.
    """
    rows = docs.drop("removed_lines").withColumn("_row", F.xxhash64("doc_id", "text"))
    marks = repeated_lines(rows.select("doc_id", "text", F.col("_row").alias("row"))).toDF("_row", "_gone")
    joined = rows.join(marks, "_row", "left").withColumn("removed_lines", F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")))
    lines = joined.withColumn("_lines", F.when(F.col("removed_lines") > 0, _lines()))
    rest = F.expr("array_join(transform(array_except(sequence(0, size(_lines) - 1), _gone), i -> _lines[i]), '')")
    text = F.when(F.col("removed_lines") > 0, rest).otherwise(F.col("text"))
    return lines.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"], "removed_lines")


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without later copies of passages of three or more lines."""
    return drop_repeated_lines(text_table(spark, tables, "documents").select("doc_id", "text"))
