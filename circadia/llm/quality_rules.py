"""Quality rules for every document: plain counts, and how much its wording resembles trusted text."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circadia.llm.tables import likely_matches, text_table

WINDOW = 8
FEWEST_WORDS, MOST_REPEATED = 20, 30  # words; percent of words in repeated windows
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"
#: Hash buckets that word and word-pair counts share; the model is one number for each.
BUCKETS = 8192
#: Lowest mean log ratio of a document that is kept: just below 0, where it is as likely in trusted text as in any.
LIKE_TRUSTED = -0.1


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    Words are runs of anything but ASCII white space. A line repeats if it holds a word and equals an
    earlier line; a word repeats if it lies in a window of WINDOW words that occurs twice or more in the text.
    Missing and empty texts count as no words. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.expr("filter(split(coalesce(text, ''), '[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]+'), w -> w <> '')")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    plain = reduce(lambda t, symbol: F.replace(t, F.lit(symbol)), SYMBOLS, text)
    windows = docs.withColumns({"_words": words, "_lines": lines}).withColumn("_windows", F.transform("_words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):  # hashes of 2, 4 and then WINDOW words
        windows = windows.withColumn("_windows", F.expr(f"zip_with(_windows, slice(_windows, {step + 1}, size(_windows)), (a, b) -> xxhash64(a, b))"))
    windows = windows.withColumn("_windows", F.expr(f"slice(_windows, 1, greatest(size(_words) - {WINDOW - 1}, 0))"))
    # Equal windows stand side by side once sorted; most texts have none and skip this.
    placed = windows.withColumn("_sorted", F.expr("if(size(array_distinct(_windows)) < size(_windows), array_sort(transform(_windows, (h, i) -> struct(h, i))), array())"))
    starts = placed.withColumn("_starts", F.expr("array_sort(transform(filter(_sorted, (w, k) -> w.h = get(_sorted, k - 1).h or w.h = get(_sorted, k + 1).h), w -> w.i))"))
    # A window covers the words up to the next one; least() passes over the null behind the last.
    covered = F.expr(f"aggregate(zip_with(slice(_starts, 2, size(_starts)), _starts, (b, a) -> least(b - a, {WINDOW})), 0, (sum, x) -> sum + x)")
    counted = starts.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(plain)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": covered.cast("long"),
    })
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed).drop("_words", "_lines", "_windows", "_sorted", "_starts")


def with_sequences(docs: DataFrame) -> DataFrame:
    """``docs`` with _sequences: hashes of a text's words and runs of punctuation, in small letters, and of all neighbouring pairs."""
    parts = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"), F.lit(0))
    hashed = docs.withColumn("_parts", F.transform(parts, lambda part: F.xxhash64(part)))
    pairs = F.expr("zip_with(_parts, slice(_parts, 2, size(_parts)), (a, b) -> if(b is null, a, xxhash64(a, b)))")
    return hashed.withColumn("_sequences", F.concat("_parts", pairs)).drop("_parts")


def _bucket(sequence: str | Column) -> Column:
    return F.pmod(sequence, F.lit(BUCKETS)).cast("int")


def trusted_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``trusted``. Few other texts are moved to find them."""
    return likely_matches(docs, trusted, "doc_id").join(trusted.select("doc_id").distinct(), "doc_id")


def fit_trusted_ratio(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per bucket the log of its share in trusted text over its share in all text.

    All of ``docs`` is counted where it is read, in partial counts before the shuffle; the documents that
    ``trusted`` (doc_id) names are read once more and counted as trusted, too. Both shares are smoothed with
    one count a bucket. Without trusted text every ratio is 0.
    """
    good = trusted_texts(docs, trusted).select("text", F.lit(True).alias("_trusted"))
    texts = docs.select("text", F.lit(False).alias("_trusted")).union(good)
    # A plain explode() would first compute all sequences to drop texts without any, then compute them again.
    seen = with_sequences(texts).select("_trusted", F.explode_outer("_sequences").alias("sequence")).where("sequence is not null")
    rows = seen.groupBy(_bucket("sequence").alias("bucket")).agg(F.count_if(~F.col("_trusted")).alias("n"), F.count_if("_trusted").alias("good")).collect()
    counts = np.ones((2, BUCKETS))
    for r in rows:
        counts[:, r["bucket"]] += r["good"], r["n"]
    good, every = np.log(counts / counts.sum(axis=1, keepdims=True))
    return good - every if any(r["good"] for r in rows) else np.zeros(BUCKETS)


def with_likeness(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with likeness, the mean log ratio over a text's sequences; null without any."""
    total = F.aggregate("_sequences", F.lit(0.0), lambda sum, h: sum + F.get(F.lit(ratios), _bucket(h)))
    return with_sequences(docs).withColumn("likeness", total / F.nullif(F.size("_sequences"), F.lit(0))).drop("_sequences")


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with the counts of ``with_counts``, ``likeness`` and ``kept``.

    A document is kept if it passes the plain rules and its likeness reaches LIKE_TRUSTED. Every document
    is judged by the same threshold, so equal texts share their verdict.
    """
    scored = with_likeness(with_counts(docs), fit_trusted_ratio(docs.select("doc_id", "text"), trusted))
    return scored.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("likeness") >= LIKE_TRUSTED, F.lit(False)))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document; those labelled good are the trusted text."""
    good = text_table(spark, tables, "labels").where("quality = 1").select("doc_id")
    return judge(text_table(spark, tables, "documents").select("doc_id", "text"), good).drop("text")
