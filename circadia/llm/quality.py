"""Quality scores from how well a text compresses with dictionaries of good and of bad text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circadia.llm.tables import text_table

#: Labelled documents of each class that a fit reads at most, and characters taken from each.
FIT_DOCUMENTS = 1500
FIT_CHARACTERS = 6000
DICTIONARY_BYTES = 64 << 10
#: Texts are compressed in pieces, so that a long one can't learn its own style and hide the difference.
PIECE = 2048
#: Bytes of a compressed piece that hold no text, and bytes added to both sides of a ratio.
FRAME, SMOOTHED = 6, 64
ACCEPTED = 0.7
HELD_OUT = 2


@dataclass(frozen=True)
class CompressionClassifier:
    """Two zstandard dictionaries and the weights that turn compressed sizes into a chance of quality."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def features(self, texts: pd.Series) -> np.ndarray:
        """(size with the bad dictionary - size with the good one) / their sum, the share of its length
        that a text shrinks to, which gives endless repetition away, and 1; no differences for an empty text."""
        tools = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_checksum=False, write_content_size=False, write_dict_id=False) for d in (self.good, self.bad)]
        out = np.tile([0.0, 0.0, 1.0], (len(texts), 1))
        for k, text in enumerate(texts):
            data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
            if data:
                good, bad = (sum(len(tool.compress(data[at : at + PIECE])) - FRAME for at in range(0, len(data), PIECE)) for tool in tools)
                out[k, :2] = (bad - good) / (bad + good), -np.log((good + SMOOTHED) / (len(data) + SMOOTHED))
        return out

    def score(self, texts: pd.Series) -> np.ndarray:
        inputs = self.features(texts) if self.good else np.tile([0.0, 0.0, 1.0], (len(texts), 1))
        return 1 / (1 + np.exp(-np.clip(inputs @ np.array(self.weights), -30, 30)))


def _calibrated(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> tuple[float, ...]:
    """Weights of a lightly smoothed logistic fit by Newton's method, each row standing for ``counts`` rows."""
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    design, counts = x / scale, counts / counts.mean()
    w, smooth = np.zeros(x.shape[1]), 0.1
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (counts * p * (1 - p))[:, None]).T @ design + smooth * np.eye(len(w))
        w -= np.linalg.solve(hessian, design.T @ (counts * (p - y)) + smooth * w)
    return tuple(float(v) for v in w / scale)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that no fit may read."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == HELD_OUT


def fit_quality(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Fit on a seeded sample of at most FIT_DOCUMENTS labelled documents of each class, held-out ones apart.

    Half of the sample builds the dictionaries, the other half calibrates, weighted by how often each class
    occurs among all labels. Without both classes every text
    gets the same score: the share of good labels, or 0.5 if there is none.
    """
    marked = labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1) & ~held_out()).dropDuplicates(["doc_id"])
    order = F.xxhash64(F.lit(7), "doc_id")
    chosen = [marked.where(F.col("quality") == q).orderBy(order, "doc_id").limit(FIT_DOCUMENTS) for q in (0, 1)]
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - FIT_CHARACTERS, F.lit(1))) + 1
    texts = docs.select("doc_id", F.substring("text", start.cast("int"), F.lit(FIT_CHARACTERS)).alias("text")).where("length(text) > 0")
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = sorted(texts.join(sample, "doc_id").select("quality", order.alias("o"), "text").collect())
    by_class = {q: [r["text"].encode("utf-8", "surrogatepass") for r in rows if r["quality"] == q] for q in (0, 1)}
    if min(map(len, by_class.values())) < 4:
        share = sum(r["quality"] for r in rows) / len(rows) if rows else 0.5
        return CompressionClassifier(b"", b"", (0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3)))))
    total = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    raw = CompressionClassifier(*(_dictionary(by_class[q][::2]) for q in (1, 0)), (0.0, 0.0, 0.0))
    tests = [(t.decode("utf-8", "surrogatepass"), q, total[q] / len(by_class[q])) for q in (0, 1) for t in by_class[q][1::2]]
    text, quality, counts = zip(*tests)
    return replace(raw, weights=_calibrated(raw.features(pd.Series(text)), np.array(quality, dtype=float), np.array(counts)))


def _dictionary(samples: list[bytes]) -> bytes:
    pieces = [s[at : at + PIECE] for s in samples for at in range(0, len(s), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def scorer(model: CompressionClassifier) -> Callable[[str], Column]:
    """A column function that scores whole texts."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts))

    return score


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scored below ACCEPTED."""
    return docs.where(scorer(fit_quality(docs, labels))("text") >= ACCEPTED)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, from 0 to 1, and whether it is good enough to keep."""
    docs = text_table(spark, tables, "documents")
    score = scorer(fit_quality(docs, text_table(spark, tables, "labels")))
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= ACCEPTED, 1).otherwise(0))
