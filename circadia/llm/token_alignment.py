"""Alignment of two tokenizers over whole texts: where their tokens end together, and which ids meet there."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circadia.llm.tables import text_table
from circadia.session import scratch_path

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text merged in one batch, and tokens that a pointer may have to pass before its stretch ends.
BATCH_BYTES = 2 << 20
STRETCH = 256
#: How a byte-level text is split before merging, and blanks in a row that the faster encoder can't take.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANKS = re.compile(r"\s{1000}")
#: Pairs that make up at least one in this many links are sent to every task; there can't be more of them.
FREQUENT = 1 << 17
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """An encoder of many texts, and the bytes that each token id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]
    sizes: np.ndarray


def _vocabulary(encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]) -> Vocabulary:
    return Vocabulary(encode, tokens, np.array([len(t) for t in tokens], dtype=np.int64))


@cache
def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE file whose ids follow its merge order. Its entries spell every byte as one printable character.

    Two libraries give the same ids. The one that is five times as fast overflows its stack on very long
    runs of blanks, so texts with such runs go to the other.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores already
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    entries = json.loads(tokenizer.to_str())["model"]["vocab"]
    tokens = [b""] * (max(entries.values()) + 1)
    for entry, number in entries.items():
        tokens[number] = bytes(byte_of[c] for c in entry) if all(c in byte_of for c in entry) else entry.encode()
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    fast = Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks={tokens[k]: k for e, k in entries.items() if e not in special}, special_tokens={})

    def encode(text: str) -> list[int]:
        if LONG_BLANKS.search(text):
            return tokenizer.encode(" " + text, add_special_tokens=False).ids
        return fast.encode_ordinary(" " + text)

    return _vocabulary(lambda texts: [encode(t) for t in texts], tokens)


@cache
def piece_vocabulary(path: str) -> Vocabulary:
    """A sentence-piece file with byte fallback. It adds the space before a text by itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    tokens = [
        bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()
        for k, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    ]
    return _vocabulary(lambda texts: model.encode(texts, num_threads=1), tokens)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two rising lists of token ends at which both hold the same byte offset.

    The lists are cut into stretches of at most STRETCH tokens on either side, by offset. One pointer pair
    for every stretch moves forward in lockstep: each step advances whichever end lies behind, or both
    where they meet, which is a cut. Stretches that reach their end leave the state, so a long text takes
    no more steps than a short one.
    """
    if not len(ends_a) or not len(ends_b):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    limits = np.union1d(ends_a[STRETCH - 1 :: STRETCH], ends_b[STRETCH - 1 :: STRETCH])
    stop_a = np.append(np.searchsorted(ends_a, limits, "right"), len(ends_a))
    stop_b = np.append(np.searchsorted(ends_b, limits, "right"), len(ends_b))
    a, b = np.append(0, stop_a[:-1]), np.append(0, stop_b[:-1])
    found_a, found_b = [], []
    while True:
        going = (a < stop_a) & (b < stop_b)
        if not going.all():
            a, b, stop_a, stop_b = a[going], b[going], stop_a[going], stop_b[going]
        if not len(a):
            break
        end_a, end_b = ends_a[a], ends_b[b]
        met = end_a == end_b
        found_a.append(a[met])
        found_b.append(b[met])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


class _Spelling:
    """Token ids as text, each followed by the mark of its place in a group list."""

    def __init__(self, size: int):
        self.size = size
        self.texts = [f"{k}{mark}" for mark in ",|;" for k in range(size)]

    def groups(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3`` for tokens cut after the given positions."""
        code_a, code_b = a.copy(), b.copy()
        code_a[cut_a] += self.size
        code_b[cut_b] += 2 * self.size
        merged = np.empty(len(a) + len(b), dtype=np.int64)
        before_b = np.append(0, cut_b + 1)[np.searchsorted(cut_a, np.arange(len(a)))]
        before_a = (cut_a + 1)[np.searchsorted(cut_b, np.arange(len(b)))]
        merged[np.arange(len(a)) + before_b] = code_a
        merged[np.arange(len(b)) + before_a] = code_b
        return "".join(map(self.texts.__getitem__, merged.tolist()))[:-1]


def align(texts: list[str], a: Vocabulary, b: Vocabulary, spelling: _Spelling) -> Iterator[tuple]:
    """(n_a, n_b, n_groups, n_links, groups_sha256, pairs, times) of each text, all texts merged at once."""
    ids_a, ids_b = a.encode(texts), b.encode(texts)
    for k, text in enumerate(texts):
        whole = (" " + text).encode("utf-8", "surrogatepass")
        if not text or b"".join(map(a.tokens.__getitem__, ids_a[k])) != whole or b"".join(map(b.tokens.__getitem__, ids_b[k])) != whole:
            ids_a[k] = ids_b[k] = []
    flat_a, flat_b = (np.fromiter((i for ids in lists for i in ids), dtype=np.int64) for lists in (ids_a, ids_b))
    cut_a, cut_b = common_ends(np.cumsum(a.sizes[flat_a]), np.cumsum(b.sizes[flat_b]))
    stop_a, stop_b = (np.cumsum([len(ids) for ids in lists]) for lists in (ids_a, ids_b))
    from_a = from_b = from_cut = 0
    for to_a, to_b, to_cut in zip(stop_a, stop_b, np.searchsorted(cut_a, stop_a)):
        here_a, here_b, links = flat_a[from_a:to_a], flat_b[from_b:to_b], slice(from_cut, to_cut)
        if len(here_a):
            text = spelling.groups(here_a, here_b, cut_a[links] - from_a, cut_b[links] - from_b)
            pairs, times = np.unique((flat_a[cut_a[links]] << 32) | flat_b[cut_b[links]], return_counts=True)
            count = to_cut - from_cut
            yield len(here_a), len(here_b), count, count, hashlib.sha256(text.encode()).hexdigest(), pairs, times
        else:
            yield 0, 0, 0, 0, "", [], []
        from_a, from_b, from_cut = to_a, to_b, to_cut


def aligned_texts(docs: DataFrame, folder: str) -> DataFrame:
    """ALIGNED for every row of ``docs`` (row, doc_id, text), with tokenizer files from ``folder``.

    ``pairs`` holds the id pairs of tokens that end together (first id times 2**32 plus second id) and
    ``times`` how often each occurs in the text. Missing and empty texts have no tokens, nor do texts that
    a tokenizer can't give back byte by byte.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = byte_level_vocabulary(f"{folder}/{BYTE_LEVEL}"), piece_vocabulary(f"{folder}/{PIECES}")
        spelling = _Spelling(max(len(a.tokens), len(b.tokens)))
        for rows in batches:
            texts = rows["text"].fillna("")
            for _, part in rows.groupby(texts.str.len().cumsum() // BATCH_BYTES):
                found = pd.DataFrame(align(texts[part.index].tolist(), a, b, spelling), columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
                found.insert(0, "row", part["row"].to_numpy())
                found.insert(1, "doc_id", part["doc_id"].array)
                yield found

    return docs.select("row", "doc_id", "text").mapInPandas(run, ALIGNED)


def link_strength(aligned: DataFrame) -> DataFrame:
    """(row, n_best, count_sum): how a text's links compare with those of all texts.

    ``count_sum`` adds up the corpus-wide counts of its links' id pairs; ``n_best`` counts the links whose pair is
    the most frequent one of its second id. Only frequent pairs, at most FREQUENT of them, are sent to
    every task; links of rarer pairs are joined by a shuffle, where no pair is hot.
    """
    spark = aligned.sparkSession
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    path = scratch_path(spark, "token-pairs")
    links.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("second", second).write.parquet(path)
    counts = spark.read.parquet(path)
    best = counts.groupBy("second").agg(F.max("count").alias("most"))
    ranked = counts.join(best, "second").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    share = (counts.agg(F.sum("count")).first()[0] or 0) / FREQUENT
    frequent, rare = F.broadcast(ranked.where(F.col("count") >= share)), ranked.where(F.col("count") < share)
    met = links.join(frequent, "pair").unionByName(links.join(frequent, "pair", "left_anti").join(rare, "pair"))
    return met.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))


def compare_tokenizers(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document the tokens, groups and links of two tokenizers, and how usual its links are.

    ``folder`` holds the tokenizer files and defaults to the environment variable TOKENIZER_DIR. Rows may
    repeat a doc_id or lack one: each is counted by itself. Texts are encoded once, into the shared folder.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "aligned-texts")
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned_texts(numbered, folder or os.environ["TOKENIZER_DIR"]).write.parquet(path)
    aligned = spark.read.parquet(path)
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return aligned.drop("pairs", "times").join(link_strength(aligned), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"
    )


def tokenizer_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the byte-level and the sentence-piece tokenizer align over all documents."""
    return compare_tokenizers(text_table(spark, tables, "documents"))
