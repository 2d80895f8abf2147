"""Spelling variants: words of the corpus that differ by one letter, found by the letters they share."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from circadia.llm.tables import text_table
from circadia.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
SMALL = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHORTEST, RAREST = 7, 2
#: One in this many places of a word loses a letter, to see how well variants are grouped.
DAMAGED = 31
#: A word is taken as a variant of a near word that occurs this many times as often.
DOMINANCE = 10
#: One edit changes at most two letters of a multiset, so one of three parts stays whole.
PARTS = 3


def word_counts(docs: DataFrame, damaged: int | None = None) -> DataFrame:
    """(word, n): words of SHORTEST or more letters that occur at least RAREST times in all texts.

    With ``damaged``, one in so many runs of letters, chosen by a hash of doc_id and the run, loses a letter.
    A missing text has no words; without a doc_id no letter is lost.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{SHORTEST},}}"), F.lit(0))).alias("run"))
    # Most runs are in small letters already, which is cheaper to see than to bring about.
    words = runs.select("doc_id", F.when(F.lower("run") == F.col("run"), F.col("run")).otherwise(F.translate("run", *SMALL)).alias("word"))
    if damaged:
        h = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "word").cast("binary"))
        at = (h % F.length("word")).cast("int")
        cut = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = words.select(F.when(F.col("doc_id").isNotNull() & (h % damaged == 0), cut).otherwise(F.col("word")).alias("word"))
    return words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= RAREST)


@F.pandas_udf(ArrayType(LongType()))
def letter_parts(words: pd.Series) -> pd.Series:
    """The multiset of a word's letters as a binary vector, in PARTS parts, each as one number.

    The vector's dimensions are (letter, first or second or later occurrence). Dimensions are dealt to parts
    by a fixed rule and a part is the sum of its members' codes, whatever their order.
    """
    codes: dict[tuple[str, int], tuple[int, int]] = {}

    def parts(word: str) -> list[int]:
        sums, seen = [0] * PARTS, Counter()
        for letter in word:
            key = letter, seen[letter]
            seen[letter] += 1
            if key not in codes:
                mixed = (ord(letter) * 0x9E3779B97F4A7C15 + key[1] * 0xD6E8FEB86659FD93) % (1 << 61)
                codes[key] = (ord(letter) + key[1]) % PARTS, mixed ^ (mixed >> 29)
            part, code = codes[key]
            sums[part] += code
        return [s % (1 << 63) for s in sums]

    return words.map(parts)


def _kept_text(shorter: Column) -> list[Column]:
    """What one edit can leave of a word, for ``shorter`` letters in the shorter of both: two of its three thirds."""
    word, size = F.col("word"), F.length("word")
    first, second = F.floor(shorter / 3).cast("int"), F.floor(shorter * 2 / 3).cast("int")
    end = lambda length: F.substring(word, size - length + 1, length)
    return [F.substring(word, F.lit(1), second), end(shorter - first), F.concat_ws(" ", F.substring(word, F.lit(1), first), end(shorter - second))]


def _signatures(words: DataFrame, longer: int) -> DataFrame:
    """One row per signature of each word, taken as the one with ``longer`` letters more than the other."""
    shorter = F.length("word") - longer
    marks = [F.xxhash64(F.lit(k), F.lit(part), shorter, text, F.col("parts")[part]) for k, text in enumerate(_kept_text(shorter)) for part in range(PARTS)]
    return words.select("word", "n", F.lit(longer).alias("longer"), F.explode(F.array(*marks)).alias("signature"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): both directions of every pair of words that are one edit apart.

    Letters are compared first: words one edit apart differ in at most two dimensions of their letter
    multisets, so one of three parts is equal, and so are two thirds of their text. Pairs that share such a
    signature meet in an equi-join and are then compared letter by letter.
    """
    parts = materialize(words.withColumn("parts", letter_parts("word")))
    same = _signatures(parts, 0)
    other = same.unionByName(_signatures(parts, 1)).select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature", F.col("longer").alias("near_longer"))
    pairs = (
        same.join(other, "signature")
        .where("(near_longer = 1 or word < near) and levenshtein(word, near, 1) = 1")
        .select("word", "n", "near", "near_n")
        .distinct()
    )
    return pairs.select(F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")).select("p.*")


def variant_groups(words: DataFrame) -> DataFrame:
    """For every word (word, n) its number of near words, the form it is a variant of, and its group's root.

    A word's form is its most frequent near word, the first in code-point order among equals, if that
    occurs at least DOMINANCE times as often. Roots follow forms to the end; each step of a chain is
    DOMINANCE times as frequent, so chains are short. An empty table gives an empty result.
    """
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    )
    strong = -F.col("best.order") >= DOMINANCE * F.col("n")
    found = materialize(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(strong, F.col("best.form")).alias("form"), F.when(strong, -F.col("best.order")).alias("form_n"),
        )
    )
    forms = found.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        step = materialize(roots.join(forms, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Words of all documents, some damaged on purpose, with the form and root they are variants of."""
    return variant_groups(materialize(word_counts(text_table(spark, tables, "documents"), DAMAGED)))
