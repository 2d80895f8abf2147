"""Near-duplicate documents by a multi-index Hamming join over minhash signatures.

A document is the set of its word sequences of one length. Its signature keeps the low 16 bits of each of 64
minhashes. Two signatures that differ in at most SLOT_DISTANCE slots have, among CHUNKS chunks, one with
at most SLOT_DISTANCE // CHUNKS differing slots; so every chunk is indexed once for each choice of slots
that may differ, and all pairs within the distance meet under an equal key. At a similarity of 0.8 a slot
differs with a chance of 0.2, and fewer than 2 in 10,000 such pairs lie beyond the distances used here.
Links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circadia.llm.components import connected_components
from circadia.llm.tables import key_filter, may_hold, text_table
from circadia.llm.words import PIECE_BYTES, mix, sequence_hashes, word_hashes
from circadia.session import materialize

#: Words of a sequence, unless the caller names another number. Longer sequences link fewer texts.
WORDS = 4
SIMILARITY_PERCENT = 80
SLOTS = 64
CHUNKS = 13
SLOT_DISTANCE = 25
#: Distance of the signatures cut to two bits a slot, compared before the full sets are.
SHORT_DISTANCE = 21
#: Sets that are compared with each other in one piece of work.
BLOCK = 256

_FACTORS = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)
_MASKS = mix(np.arange(1001, SLOTS + 1001, dtype=np.uint64))


def shingle_set(words: np.ndarray, n: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the n-word sequences; of the whole text if it is shorter."""
    return np.unique(sequence_hashes(words, min(n, len(words)))) if len(words) else words


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of SLOTS 16-bit values for each set; no set may be empty."""
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    joined = np.concatenate(sets)
    out = np.empty((len(sets), SLOTS), dtype=np.uint64)
    for k in range(SLOTS):
        out[:, k] = np.minimum.reduceat((joined ^ _MASKS[k]) * _FACTORS[k], starts)
    return out & np.uint64(0xFFFF)


def chunk_keys(slots: np.ndarray, chunks: int = CHUNKS, distance: int = SLOT_DISTANCE) -> np.ndarray:
    """Index keys of each signature: two rows that differ in at most ``distance`` slots share one."""
    errors, keys = distance // chunks, []
    for number, chunk in enumerate(np.array_split(np.arange(slots.shape[1]), chunks)):
        for kept in combinations(chunk, len(chunk) - errors):
            key = np.full(len(slots), number + 1, dtype=np.uint64)
            for slot in kept:
                key = mix(key * np.uint64(0x100000001B3) + slots[:, slot] + np.uint64((int(slot) + 1) << 16))
            keys.append(key)
    return np.stack(keys, axis=1)


def _short(slots: np.ndarray) -> np.ndarray:
    """Two bits a slot, packed in two longs."""
    half = (slots & np.uint64(3)).reshape(len(slots), 2, SLOTS // 2) << (np.arange(SLOTS // 2, dtype=np.uint64) * np.uint64(2))
    return np.bitwise_or.reduce(half, axis=2)


def _signed(frames: Iterator[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        held: list[tuple] = []
        size = 0
        for row, doc_id, words in zip(frame["row"], frame["doc_id"], word_hashes(frame["text"])):
            held.append((row, doc_id, shingle_set(words, n)))
            size += 8 * len(words)
            if size > 4 * PIECE_BYTES:
                yield _signed_rows(held)
                held, size = [], 0
        if held:
            yield _signed_rows(held)


def _signed_rows(held: list[tuple]) -> pd.DataFrame:
    full = [s for *_, s in held if len(s)]
    out = pd.DataFrame({"row": [r for r, *_ in held], "doc_id": pd.array([d for _, d, _ in held], dtype="Int64"), "n": [len(s) for *_, s in held]})
    out["set_id"] = pd.array([_set_id(s) for *_, s in held], dtype="Int64")
    slots = signatures(full) if full else np.empty((0, SLOTS), dtype=np.uint64)
    data = iter(slots.astype(np.uint16))
    out["signature"] = [next(data).tobytes() if len(s) else None for *_, s in held]
    return out


def _set_id(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int(mix(np.array([mix(shingles).sum() ^ np.bitwise_xor.reduce(shingles * np.uint64(3))]))[0].astype(np.int64))


def _indexed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at in range(0, len(frame), 5000):
            part = frame.iloc[at : at + 5000]
            keys = chunk_keys(_slots(part["signature"])).astype(np.int64)
            yield pd.DataFrame({"key": keys.ravel(), "id": np.repeat(part["set_id"].to_numpy(np.int64), keys.shape[1])})


def _slots(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint16).reshape(-1, SLOTS).astype(np.uint64)


def meeting_blocks(sets: DataFrame) -> DataFrame:
    """(meeting, id): blocks of sets to compare, such that all sets that share an index key meet once.

    Each set has one home, the key with most sets that it or a set beside it under any key has; a home with
    many sets is split into blocks of about BLOCK. Two blocks meet if any key occurs in both. So copies of one text fill few blocks, a pair
    of sets meets at one place however many keys it shares, and what is written grows with the number of
    sets, not of pairs.
    """
    index = sets.select("set_id", "n", "signature").mapInPandas(_indexed, "key long, id long")
    shared = index.groupBy("key").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    crowd = materialize(index.join(shared, "key"))
    own = crowd.groupBy("id").agg(F.max(F.struct("held", "key")).alias("home"))
    best = crowd.join(own, "id").groupBy("key").agg(F.max("home").alias("home"))
    homes = crowd.select("id", "key").join(best, "key").groupBy("id").agg(F.max("home").alias("best")).select("id", F.col("best.key").alias("home"))
    parts = homes.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    blocks = materialize(homes.join(parts, "home").select("id", F.xxhash64("home", F.pmod(F.xxhash64("id"), "parts")).alias("block")))
    places = materialize(crowd.join(blocks, "id").select("key", "block").distinct())
    meetings = places.toDF("key", "a").join(places.toDF("key", "b"), "key").where("a <= b").select("a", "b").distinct()
    sides = meetings.select(F.xxhash64("a", "b").alias("meeting"), F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    return sides.join(blocks, "block").select("meeting", "id")


def _groups(frames: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """Runs of equal ``column`` in sorted frames, joined where a run goes on in the next frame."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        values = frame[column].to_numpy()
        starts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(frame)]
        for start, end in zip(starts, starts[1:]):
            part = frame.iloc[start:end]
            if rest and rest[0][column].iloc[0] != values[start]:
                yield pd.concat(rest) if len(rest) > 1 else rest[0]
                rest = []
            rest.append(part)
    if rest:
        yield pd.concat(rest) if len(rest) > 1 else rest[0]


def _near_pairs(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs whose sizes and signatures allow a link, the closest first."""
    n = group["n"].to_numpy(np.int64)
    slots = _slots(group["signature"]).astype(np.uint16)
    short = _short(slots.astype(np.uint64))
    differ = np.zeros((len(n), len(n)), dtype=np.int64)
    for half in short.T:
        x = half[:, None] ^ half[None, :]
        differ += np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(0x5555555555555555))
    fit = np.triu((differ <= SHORT_DISTANCE) & (np.minimum.outer(n, n) * 100 >= np.maximum.outer(n, n) * SIMILARITY_PERCENT), 1)
    a, b = np.nonzero(fit)
    order = np.argsort(differ[a, b], kind="stable")
    return a[order], b[order]


def _with_partner(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(meeting, id) of the sets that have a possible partner in their meeting."""
    found: list[pd.DataFrame] = []
    for group in _groups(frames, "meeting"):
        if len(group) > 1:
            a, b = _near_pairs(group)
            if len(a):
                found.append(group[["meeting", "id"]].iloc[np.union1d(a, b)])
        if len(found) >= 1000:
            yield pd.concat(found)
            found = []
    if found:
        yield pd.concat(found)


def _confirmed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between sets that share enough; those that add nothing to a meeting's components are left out."""
    for group in _groups(frames, "meeting"):
        ids = group["id"].to_numpy(np.int64)
        full = [np.frombuffer(x, dtype=np.uint64) for x in group["shingles"]]
        root = np.arange(len(ids))
        links = []
        for a, b in zip(*_near_pairs(group)):
            if root[a] != root[b]:
                shared = len(np.intersect1d(full[a], full[b], assume_unique=True))
                if shared * 100 >= (len(full[a]) + len(full[b]) - shared) * SIMILARITY_PERCENT:
                    root[root == root[b]] = root[a]
                    links.append((ids[a], ids[b]))
        if links:
            yield pd.DataFrame(links, columns=["a", "b"])


def confirmed_links(docs: DataFrame, sets: DataFrame, n: int = WORDS) -> DataFrame:
    """Links (a, b) between set ids with the same components as all pairs that are similar enough."""
    spark = docs.sparkSession
    known = sets.select(F.col("set_id").alias("id"), F.col("n").cast("int").alias("n"), "signature")
    met = meeting_blocks(sets).join(known, "id").repartition("meeting").sortWithinPartitions("meeting")
    members = materialize(met.mapInPandas(_with_partner, "meeting long, id long"))
    readers = sets.join(members.select(F.col("id").alias("set_id")).distinct(), "set_id", "left_semi").select("set_id", F.coalesce("doc_id", F.lit(-1)).alias("doc_id"))
    readers = materialize(readers)
    wanted_docs = spark.sparkContext.broadcast(key_filter(readers, "doc_id"))
    wanted_sets = spark.sparkContext.broadcast(key_filter(readers, "set_id"))

    def full_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[may_hold(wanted_docs.value, frame["doc_id"].fillna(-1).to_numpy(np.int64))]
            found: list[tuple] = []
            size = 0
            for words in word_hashes(frame["text"]):
                shingles = shingle_set(words, n)
                key = _set_id(shingles)
                if key is not None and may_hold(wanted_sets.value, np.array([key]))[0]:
                    found.append((key, shingles.tobytes()))
                    size += len(shingles)
                if size > PIECE_BYTES:
                    yield pd.DataFrame(found, columns=["id", "shingles"])
                    found, size = [], 0
            if found:
                yield pd.DataFrame(found, columns=["id", "shingles"])

    full = docs.select("doc_id", "text").mapInPandas(full_sets, "id long, shingles binary").dropDuplicates(["id"])
    whole = members.join(known, "id").join(full, "id").repartition("meeting").sortWithinPartitions("meeting")
    return whole.mapInPandas(_confirmed, "a long, b long")


def _grouped(docs: DataFrame, n: int) -> DataFrame:
    """(row, doc_id, n, set_id, best) for every row of ``docs`` (row, doc_id, text).

    ``best`` is the row of its group that comes first by doc_id, as (missing, doc_id, row); null without words.
    It names the group's sets in the link graph, so the component found is the answer and needs no further join.
    """
    signed = materialize(docs.mapInPandas(lambda frames: _signed(frames, n), "row long, doc_id long, n long, set_id long, signature binary"))
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    sets = signed.where("set_id is not null").groupBy("set_id").agg(F.min(place).alias("best"), F.first("n").alias("n"), F.first("signature").alias("signature"))
    sets = materialize(sets.withColumn("doc_id", F.col("best.doc_id")))
    node = sets.select("set_id", F.struct("best", "set_id").alias("node"))
    links = confirmed_links(docs, sets, n).join(node.toDF("a", "_a"), "a").join(node.toDF("b", "_b"), "b")
    groups = connected_components(links.select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    linked = groups.select(F.col("node.set_id").alias("set_id"), F.col("component.best").alias("_group"))
    named = sets.select("set_id", "best").join(linked, "set_id", "left").select("set_id", F.coalesce("_group", "best").alias("best"))
    return signed.drop("signature").join(named, "set_id", "left")


def near_duplicates(docs: DataFrame, n: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text), by n-word sequences.

    Equal sets are one node of the link graph, so copies are never expanded into pairs. ``component_id``
    is the smallest doc_id reachable. Missing, empty and blank texts have no shingles and stand alone.
    Rows that repeat a doc_id are treated alike; a row without doc_id links its group but never names it.
    """
    component = F.coalesce("best.doc_id", "doc_id")
    return _grouped(docs.select(F.lit(0).cast("long").alias("row"), "doc_id", "text"), n).select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, n: int = WORDS) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, that of the smallest doc_id.

    Rows are told apart by doc_id and text, so a repeated or missing doc_id neither saves a copy nor costs a text
    of its own. Rows without words all stay.
    """
    row = F.xxhash64("doc_id", "text")
    found = _grouped(docs.select(row.alias("row"), "doc_id", "text"), n).where("set_id is not null")
    marks = found.groupBy("row").agg(F.count(F.lit(1)).alias("_copies"), F.first(F.expr("row <> best.row")).alias("_extra"))
    marks = materialize(marks.where("_extra or _copies > 1").withColumnRenamed("row", "_row"))
    packed = docs.select(F.struct("*").alias("_doc"), row.alias("_row"))
    rest = packed.join(marks, "_row", "left").where("not coalesce(_extra, false)")
    if marks.where("not _extra").isEmpty():
        return rest.select("_doc.*")
    return rest.where("_copies is null").unionByName(rest.where("_copies is not null").dropDuplicates(["_row"])).select("_doc.*")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(text_table(spark, tables, "documents"), 4)
