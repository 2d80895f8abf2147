"""Mixing sources to tempered weights, realised as whole and partial passes over each source."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circadia.llm.running import bucket_count, hash_bucket, running_total
from circadia.llm.tables import order_hash, text_table
from circadia.session import materialize

MAX_REPEATS = 2.0
#: Sources up to which their weights are sent to every task; more are joined by a shuffle.
SENT_SOURCES = 10_000


def token_count(text: str = "text"):
    """Words between white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def find_exponent(shares: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None) -> float:
    """Smallest exponent whose weights meet the limit, by repeated bisection of the range.

    ``shares`` has one row per source with its token share p > 0. Weights are p ** exponent, normalised.
    With ``entropy``, they have at most that entropy (in nats); else no source is read more than
    ``max_repeats`` times as often as another. Each job tries fifteen exponents, so a round halves the
    range four times, and only the tried values reach the driver.
    """
    low, high = 0.0, (1.0 if entropy is None else 16.0)
    for _ in range(8):
        tried = [low + (high - low) * k / 16 for k in range(17)]
        measures = []
        for k, a in enumerate(tried):
            if entropy is None:
                measures.append((F.max(F.pow("p", F.lit(a - 1))) / F.min(F.pow("p", F.lit(a - 1)))).alias(f"v{k}"))
            else:
                z = F.sum(F.pow("p", F.lit(a)))
                measures.append((F.log(z) - F.lit(a) * F.sum(F.pow("p", F.lit(a)) * F.log("p")) / z).alias(f"v{k}"))
        values = shares.agg(*measures).first()
        limit = (max_repeats if entropy is None else entropy) * (1 + 1e-12)
        met = next((k for k in range(17) if values[k] is None or values[k] <= limit), 16)
        if met == 0:
            return low
        low, high = tried[met - 1], tried[met]
    return high


def source_budgets(docs: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None, tokens: int | None = None) -> DataFrame:
    """(stratum, weight, passes, rest): whole passes over each source and the tokens of the last, partial one.

    Without a total of ``tokens``, the total is the smallest at which every row is read at least once.
    Sources without any word have no weight and are read once.
    """
    totals = materialize(docs.groupBy("stratum").agg(F.sum("tokens").alias("held")))
    held = totals.agg(F.sum("held")).first()[0] or 0
    shares = totals.where("held > 0").withColumn("p", F.col("held") / F.lit(float(held or 1)))
    a = find_exponent(shares, max_repeats, entropy)
    scale, least = shares.agg(F.sum(F.pow("p", F.lit(a))), F.max(F.pow("p", F.lit(1 - a)))).first()
    total = tokens if tokens is not None else (held * least * scale if held else 0.0)
    weight = F.when(F.col("held") > 0, F.pow(F.col("held") / F.lit(float(held or 1)), F.lit(a)) / F.lit(scale or 1.0)).otherwise(F.lit(0.0))
    budget = F.round(F.lit(float(total)) * F.col("weight")).cast("long")
    return materialize(
        totals.withColumn("weight", weight)
        .withColumn("budget", budget)
        .selectExpr("stratum", "weight", "if(held > 0, budget div held, 1) as passes", "if(held > 0, budget % held, 0) as rest")
    )


def mix_sources(
    docs: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None, tokens: int | None = None, seed: int = 0, identity: tuple[str, ...] = ("doc_id", "text")
) -> DataFrame:
    """Rows of ``docs`` as often as their source's budget asks, with weight, block and place in the block.

    Every block is a seeded permutation of its source: sorted by ``mix_order``, the whole blocks hold each
    row once, and the last holds the rows up to the one that reaches the budget. A missing source is a
    source of its own. Columns named mix_weight, mix_block or mix_order are replaced.
    """
    spark = docs.sparkSession
    payload = [c for c in docs.columns if c not in ("mix_weight", "mix_block", "mix_order")]
    words = F.col("tokens").cast("long") if "tokens" in docs.columns else token_count()
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in payload]).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"),
        F.coalesce(words, F.lit(0)).alias("tokens"),
        F.xxhash64(*[F.col(f"`{c}`") for c in identity]).alias("identity"),
    )
    budgets = source_budgets(rows, max_repeats, entropy, tokens)
    budgets = F.broadcast(budgets) if budgets.count() <= SENT_SOURCES else budgets
    planned = rows.join(budgets, "stratum").withColumn("order", order_hash(seed, "passes", "identity"))
    planned = planned.withColumn("bucket", hash_bucket(F.col("order"), bucket_count(spark)))
    summed = running_total(planned, ["stratum"], "bucket", ["order"], "tokens", "before", "held")
    copies = F.col("passes") + F.when(F.col("before") < F.col("rest"), 1).otherwise(0)
    blocks = summed.withColumn("copies", copies).where("copies > 0").withColumn("block", F.explode(F.expr("sequence(0L, copies - 1)")))
    return blocks.select("row.*", F.col("weight").alias("mix_weight"), F.col("block").alias("mix_block"), order_hash(seed, "block", "identity").alias("mix_order"))


def mixture_entropy(weights: list[float]) -> float:
    """Entropy in nats of normalised weights."""
    return -sum(w * math.log(w) for w in weights if w > 0)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Reading plan of all documents in which small sources are read up to twice as often as large ones."""
    docs = text_table(spark, tables, "documents").select("doc_id", "source", token_count().alias("tokens"))
    return mix_sources(docs, identity=("doc_id",))
