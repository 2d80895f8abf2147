"""Benchmark passages in training text: shared word sequences find them, an alignment scores them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circadia.llm.tables import key_filter, may_hold, text_table
from circadia.llm.words import sequence_hashes, word_hashes
from circadia.session import materialize

SEED_WORDS = 4
#: Seeds whose offsets between passage and item fall in one stretch of this many words share an alignment.
STRETCH = 64
SLACK = 16
MATCH, MISMATCH, GAP = 2, -1, -1
LEAKED = 0.6
_BATCH = 256


def _item_seeds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for item, words in zip(frame["item_id"], word_hashes(frame["text"])):
            seeds = sequence_hashes(words, SEED_WORDS).astype(np.int64)
            if len(seeds):
                yield pd.DataFrame({"item_id": item, "seed": seeds, "item_at": np.arange(len(seeds), dtype=np.int32)})


def _item_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"item_id": frame["item_id"], "item": [w.tobytes() for w in word_hashes(frame["text"])]})


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each item in its passage, as a share of the score of a full match."""
    length = np.array([len(i) for i in items])
    wide, long = max(map(len, passages), default=0), length.max(initial=0)
    left = np.zeros((len(items), long), dtype=np.uint64)
    right = np.zeros((len(items), wide), dtype=np.uint64)
    for k, (item, passage) in enumerate(zip(items, passages)):
        left[k, : len(item)], right[k, : len(passage)] = item, passage
    inside = np.arange(wide) < np.array([len(p) for p in passages])[:, None]
    slope = -GAP * np.arange(wide + 1)
    before = np.zeros((len(items), wide + 1), dtype=np.int64)
    best = np.zeros(len(items), dtype=np.int64)
    for row in range(long):
        equal = (left[:, row, None] == right) & inside & (row < length)[:, None]
        now = np.zeros_like(before)
        now[:, 1:] = np.maximum(before[:, :-1] + np.where(equal, MATCH, MISMATCH), before[:, 1:] + GAP)
        # A gap within the row costs the same for each word, so a running maximum finds the best start.
        before = np.maximum(np.maximum.accumulate(now + slope, axis=1) - slope, 0)
        best = np.maximum(best, before.max(axis=1))
    return best / np.maximum(MATCH * length, 1)


def _aligned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at in range(0, len(frame), _BATCH):
            part = frame.iloc[at : at + _BATCH].reset_index(drop=True)
            items = [np.frombuffer(x, dtype=np.uint64) for x in part["item"]]
            passages = [np.frombuffer(x, dtype=np.uint64) for x in part["passage"]]
            yield part[["doc_id", "item_id", "start_word"]].assign(score=alignment_scores(items, passages))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, leaked: float = LEAKED) -> DataFrame:
    """(doc_id, item_id, start_word, score) for every document that holds a copy of an item, edited or not.

    ``score`` is 1 for a full copy; ``start_word`` is near where it begins. All documents are searched for
    the items' 4-word sequences, and every place that holds one is aligned: a sequence may be common only
    because the leak itself was copied often. Texts and items under four words, missing ones included, and rows without id hold and match nothing. Of several copies of an
    item in one document, the best is returned.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    benchmark = benchmark.select("item_id", "text").where("item_id is not null")
    seeds = materialize(benchmark.mapInPandas(_item_seeds, "item_id long, seed long, item_at int"))
    wanted = spark.sparkContext.broadcast(key_filter(seeds, "seed"))

    def hits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seeds, places = [], []
            for words in word_hashes(frame["text"]):
                runs = sequence_hashes(words, SEED_WORDS)
                at = np.flatnonzero(may_hold(wanted.value, runs))
                seeds.append(runs[at].astype(np.int64))
                places.append(at.astype(np.int32))
            if seeds:
                doc_ids = np.repeat(frame["doc_id"].to_numpy(np.int64), [len(s) for s in seeds])
                yield pd.DataFrame({"doc_id": doc_ids, "seed": np.concatenate(seeds), "doc_at": np.concatenate(places)})

    met = docs.mapInPandas(hits, "doc_id long, seed long, doc_at int").join(seeds, "seed")
    offset = F.floor((F.col("doc_at") - F.col("item_at")) / STRETCH).cast("int")
    places = materialize(met.select("doc_id", "item_id", (offset * STRETCH).alias("offset")).distinct())

    holders = spark.sparkContext.broadcast(key_filter(places, "doc_id"))

    def holder_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[may_hold(holders.value, frame["doc_id"].to_numpy(np.int64))]
            for at in range(0, len(frame), 200):
                part = frame.iloc[at : at + 200]
                yield pd.DataFrame({"doc_id": part["doc_id"], "words": [w.tobytes() for w in word_hashes(part["text"])]})

    words = docs.mapInPandas(holder_words, "doc_id long, words binary")
    items = benchmark.mapInPandas(_item_words, "item_id long, item binary")
    start = F.greatest(F.col("offset") - SLACK, F.lit(0))
    length = F.length("item") + 8 * (STRETCH + 2 * SLACK)
    pairs = places.join(words, "doc_id").join(items, "item_id").select(
        "doc_id", "item_id", start.alias("start_word"), "item", F.substring("words", (start * 8 + 1).cast("int"), length.cast("int")).alias("passage")
    )
    scored = pairs.mapInPandas(_aligned, "doc_id long, item_id long, start_word int, score double").where(F.col("score") >= leaked)
    best = F.max(F.struct("score", (-F.col("start_word")).alias("start"))).alias("best")
    return scored.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", (-F.col("best.start")).alias("start_word"), F.col("best.score").alias("score"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; rows without doc_id stay."""
    found = benchmark_passages(docs, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"] == found["_found"], "left_anti")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, with the item, place and alignment score."""
    return benchmark_passages(text_table(spark, tables, "documents"), text_table(spark, tables, "benchmark"))
