"""Cleaning whole recordings, and measures of rest and of daily regularity.

All of it first aggregates epochs by keys that include the time, so a participant with a third of all
epochs is spread over many tasks; what is ordered afterwards is one night or the hours of one participant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circadia.functions.columns import hour_of_day, minutes_from_epochs
from circadia.operators.series_features import DEFAULT_CONFIG, FeatureConfig

EPOCH_KEY = ["id", "step"]
NANOS = 1_000_000_000
#: Rows that one task groups by epoch. Nearly every row is a group of its own, held in memory with two values per column.
EPOCH_ROWS = 500_000


def _same(c: str) -> Column:
    """Whether a column holds one value in all rows of a group; null equals null, NaN equals NaN."""
    return F.min(c).eqNullSafe(F.max(c)) & F.count(c).isin(F.lit(0), F.count(F.lit(1)))


def _by_epoch(series: DataFrame) -> DataFrame:
    """One row per (id, step). Rows are dealt out before they are grouped, so a task's memory does not grow with the table."""
    dealt = series.repartition(1 + series.count() // EPOCH_ROWS, *EPOCH_KEY)
    readings = [c for c in series.columns if c not in EPOCH_KEY]
    same = F.lit(True)
    for c in readings:
        same = same & _same(c)
    return dealt.groupBy(*EPOCH_KEY).agg(*[F.min(c).alias(c) for c in readings], same.alias("_agree"))


def deduplicate_epochs(series: DataFrame) -> DataFrame:
    """One row for each (id, step) whose rows are all copies of each other; conflicting ones are left out.

    Minimum, maximum and count of every column tell copies from conflicts, so one shuffle is enough.
    """
    return _by_epoch(series).where("_agree").select(*series.columns)


def conflicting_epochs(series: DataFrame) -> DataFrame:
    """The rows, without copies, of each (id, step) that has different readings."""
    conflicts = _by_epoch(series).where(~F.col("_agree")).select(*[F.col(c).alias(f"_{c}") for c in EPOCH_KEY])
    same_epoch = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EPOCH_KEY]  # a missing id is a key like any other
    return series.join(conflicts, same_epoch, "left_semi").distinct()


def deduplication_report(series: DataFrame, kept: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per id: rows read, copies removed and rows quarantined."""
    part = lambda df, read, good, bad: df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).select("id", *[(F.col("n") * k).alias(c) for c, k in (("read", read), ("kept", good), ("quarantined", bad))])
    counts = part(series, 1, 0, 0).unionByName(part(kept, 0, 1, 0)).unionByName(part(quarantined, 0, 0, 1))
    total = counts.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("read", "kept", "quarantined")])
    return total.select("id", "read", (F.col("read") - F.col("kept") - F.col("quarantined")).alias("copies_removed"), "quarantined")


def nightly_rest_bouts(series: DataFrame, still_below: float = 0.01, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per participant and night, worn epochs and the longest unbroken run of worn epochs without movement.

    A night starts at 22:00 of its day and ends at 6:00 of the next one. Rows of the same time are one
    epoch, worn and still only if all of them are. A run ends at a gap, an unworn epoch or movement.
    """
    hour, evening = hour_of_day("time_of_day"), hour_of_day("time_of_day") >= cfg.night_start
    worn = F.coalesce(F.col("non_wear_flag") == 0, F.lit(False))
    still = F.coalesce(F.col("enmo") < still_below, F.lit(False))
    rows = series.where(evening | (hour < cfg.night_end)).select(
        "id",
        F.when(evening, F.col("relative_date_pciat")).otherwise(F.col("relative_date_pciat") - 1).alias("night"),
        F.when(evening, F.col("time_of_day")).otherwise(F.col("time_of_day") + 24 * 3600 * NANOS).alias("at"),
        worn.alias("worn"),
        (worn & still).alias("rest"),
    )
    epochs = rows.groupBy("id", "night", "at").agg(F.bool_and("worn").alias("worn"), F.bool_and("rest").alias("rest"))
    order = Window.partitionBy("id", "night").orderBy("at")
    follows = F.col("rest") & F.lag("rest").over(order) & (F.col("at") - F.lag("at").over(order) == int(cfg.epoch_seconds * NANOS))
    bouts = epochs.withColumn("first", (~F.coalesce(follows, F.lit(False))).cast("long")).withColumn("bout", F.sum("first").over(order))
    runs = bouts.groupBy("id", "night", "bout").agg(F.count_if("worn").alias("worn"), F.count_if("rest").alias("rest"))
    nights = runs.groupBy("id", "night").agg(F.sum("worn").alias("worn_epochs"), F.max("rest").alias("longest_rest_epochs")).where("worn_epochs > 0")
    return nights.withColumn("longest_rest_minutes", minutes_from_epochs(F.col("longest_rest_epochs"), cfg.epoch_seconds))


def rhythm_regularity(series: DataFrame) -> DataFrame:
    """Interdaily stability (how alike the days are) and intradaily variability (how broken up a day is).

    Both compare mean movement of clock hours with its variance over all clock hours of the participant;
    they are null if movement never varies, the second one also without two neighbouring hours.
    """
    worn = series.where((F.col("non_wear_flag") == 0) & F.col("enmo").isNotNull() & ~F.isnan("enmo"))
    # The mean of equal readings is taken as the reading itself, free of rounding.
    level = F.when(F.min("enmo") == F.max("enmo"), F.min("enmo")).otherwise(F.avg("enmo"))
    slot = F.floor(hour_of_day("time_of_day"))
    hours = worn.groupBy("id", F.col("relative_date_pciat").cast("long").alias("day"), slot.alias("slot")).agg(level.alias("x"))
    person = Window.partitionBy("id")
    order = person.orderBy("hour")
    placed = hours.withColumn("hour", F.col("day") * 24 + F.col("slot")).select(
        "id",
        "x",
        F.avg("x").over(person).alias("mean"),
        F.avg("x").over(Window.partitionBy("id", "slot")).alias("usual"),
        F.when(F.col("hour") - F.lag("hour").over(order) == 1, F.col("x") - F.lag("x").over(order)).alias("change"),
    )
    square = lambda c: F.avg(c * c)
    spread = F.when(F.min("x") < F.max("x"), square(F.col("x") - F.col("mean")))
    return placed.groupBy("id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.when(spread > 0, F.least(F.lit(1.0), square(F.col("usual") - F.col("mean")) / spread)).alias("interdaily_stability"),
        F.when(spread > 0, square(F.col("change")) / spread).alias("intradaily_variability"),
    )


DEDUPLICATE_EPOCHS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM actigraphy)
QUALIFY count(*) OVER (PARTITION BY id, step) = 1
"""

NIGHTLY_REST_BOUTS_SQL = """
WITH n AS (
  SELECT id, CASE WHEN time_of_day / 1e9 / 3600 >= 22 THEN relative_date_pciat ELSE relative_date_pciat - 1 END AS night,
         relative_date_pciat * 17280 + time_of_day // 5000000000 AS tick,
         bool_and(coalesce(non_wear_flag = 0, false)) AS worn,
         bool_and(coalesce(enmo < 0.01, false)) AS still
  FROM actigraphy WHERE time_of_day / 1e9 / 3600 >= 22 OR time_of_day / 1e9 / 3600 < 6
  GROUP BY ALL
),
runs AS (
  SELECT id, night, count(*) AS length FROM (
    SELECT id, night, tick - row_number() OVER (PARTITION BY id, night ORDER BY tick) AS run FROM n WHERE worn AND still
  ) GROUP BY id, night, run
),
longest AS (SELECT id, night, max(length) AS length FROM runs GROUP BY id, night)
SELECT n.id, n.night, count(*) AS worn_epochs, coalesce(max(length), 0) AS longest_rest_epochs,
       coalesce(max(length), 0) * 5 / 60 AS longest_rest_minutes
FROM n LEFT JOIN longest USING (id, night) WHERE worn GROUP BY n.id, n.night
"""

RHYTHM_REGULARITY_SQL = """
WITH h AS (
  SELECT id, relative_date_pciat AS day, floor(time_of_day / 1e9 / 3600) AS slot, avg(enmo) AS x
  FROM actigraphy WHERE non_wear_flag = 0 AND enmo IS NOT NULL AND NOT isnan(enmo) GROUP BY ALL
),
m AS (SELECT id, count(*) AS hours, avg(x) AS mean, var_pop(x) AS v, min(x) < max(x) AS varies FROM h GROUP BY id),
p AS (SELECT id, slot, avg(x) AS usual, count(*) AS days FROM h GROUP BY id, slot),
s AS (SELECT id, sum(days * power(usual - mean, 2)) / any_value(hours) AS s FROM p JOIN m USING (id) GROUP BY id),
d AS (
  SELECT a.id, avg(power(a.x - b.x, 2)) AS d FROM h a JOIN h b ON a.id = b.id AND a.day * 24 + a.slot = b.day * 24 + b.slot + 1
  GROUP BY a.id
)
SELECT m.id, hours, CASE WHEN varies THEN s / v END AS interdaily_stability, CASE WHEN varies THEN d / v END AS intradaily_variability
FROM m JOIN s USING (id) LEFT JOIN d USING (id)
"""
