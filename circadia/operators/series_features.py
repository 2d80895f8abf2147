"""Per-participant daily-rhythm and light-behaviour features from sensor epochs.

Everything is computed in ONE scan and ONE ``groupBy(id)`` of conditional
aggregates: the 24-slot average-day profile, night and weekend statistics,
population moments and the light/movement counts. All aggregates are
algebraic (count, sum, avg, central moments), so Spark runs a map-side
partial aggregate first. A participant that holds a third of all epochs (the
placeholder id) therefore costs one partial row per map task in the shuffle,
never a hot reducer. The profile windows (L5, M10) are then plain arithmetic
over the 24 slot columns of one row per participant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circadia.functions.columns import hour_of_day, missing_to_null, minutes_from_epochs
from circadia.functions.rhythm import least_active_window, most_active_window, relative_amplitude
from circadia.schemas import BEHAVIOUR_FEATURES, RHYTHM_FEATURES, SERIES_FEATURES

HOURS = 24


@dataclass(frozen=True)
class FeatureConfig:
    """Cut-offs of the sensor features (light in lux, enmo in g, hours of the day)."""

    least_window: int = 5  # L5 width in hours
    most_window: int = 10  # M10 width in hours
    night_start: float = 22.0  # restlessness night: hour >= 22 or hour < 6
    night_end: float = 6.0
    screen_night_end: float = 5.0  # screen-use night ends earlier: hour < 5
    indoor_light_min: float = 5.0  # indoor: 5 <= light < 500
    indoor_light_max: float = 500.0
    sedentary_enmo_min: float = 0.01  # sedentary: 0.01 < enmo < 0.2
    sedentary_enmo_max: float = 0.2
    outdoor_light_min: float = 1000.0  # outdoor active: light >= 1000 and enmo >= 0.5
    outdoor_enmo_min: float = 0.5
    screen_light_min: float = 5.0  # night screen: light > 5 and enmo > 0.01
    screen_enmo_min: float = 0.01
    micro_enmo_min: float = 0.01  # fine movement: 0.01 < enmo < 0.1
    micro_enmo_max: float = 0.1
    epoch_seconds: float = 5.0


DEFAULT_CONFIG = FeatureConfig()


def epochs(series: DataFrame) -> DataFrame:
    """Project raw epochs to the columns the features use, NaN read as missing.

    ``worn`` is true only for ``non_wear_flag = 0``; a null flag is not worn.
    """
    return series.select(
        F.col("id"),
        F.coalesce(F.col("non_wear_flag") == F.lit(0.0), F.lit(False)).alias("worn"),
        hour_of_day("time_of_day").alias("hour"),
        missing_to_null("enmo").alias("enmo"),
        missing_to_null("anglez").alias("anglez"),
        missing_to_null("light").alias("light"),
        F.col("weekday"),
    )


def _between_open(c: Column, low: float, high: float) -> Column:
    return (c > F.lit(low)) & (c < F.lit(high))


def _aggregates(cfg: FeatureConfig, worn: Column) -> list[Column]:
    """Conditional aggregates over the epochs of one participant, ``worn`` selecting the rows used."""
    hour, enmo, light = F.col("hour"), F.col("enmo"), F.col("light")
    slot = F.floor(hour)
    night = (hour >= F.lit(cfg.night_start)) | (hour < F.lit(cfg.night_end))
    screen_night = (hour >= F.lit(cfg.night_start)) | (hour < F.lit(cfg.screen_night_end))
    indoor = (light >= F.lit(cfg.indoor_light_min)) & (light < F.lit(cfg.indoor_light_max))
    sedentary = _between_open(enmo, cfg.sedentary_enmo_min, cfg.sedentary_enmo_max)
    outdoor = (light >= F.lit(cfg.outdoor_light_min)) & (enmo >= F.lit(cfg.outdoor_enmo_min))
    screen = screen_night & (light > F.lit(cfg.screen_light_min)) & (enmo > F.lit(cfg.screen_enmo_min))
    micro = _between_open(enmo, cfg.micro_enmo_min, cfg.micro_enmo_max)
    weekday = F.col("weekday")

    aggs = [F.count_if(worn).alias("_worn_rows")]
    for h in range(HOURS):
        in_slot = worn & (slot == F.lit(h))
        aggs.append(F.avg(F.when(in_slot, enmo)).alias(f"_mean_{h}"))
        aggs.append(F.count_if(in_slot).alias(f"_rows_{h}"))
    aggs += [
        F.stddev_samp(F.when(worn & night, F.col("anglez"))).alias("Night_AngleZ_Std"),
        F.avg(F.when(worn & night, enmo)).alias("Night_ENMO_Mean"),
        F.skewness(F.when(worn, enmo)).alias("ENMO_Skewness"),
        F.kurtosis(F.when(worn, enmo)).alias("ENMO_Kurtosis"),
        F.avg(F.when(worn & weekday.isin(6, 7), enmo)).alias("_weekend_mean"),
        F.avg(F.when(worn & weekday.isin(1, 2, 3, 4, 5), enmo)).alias("_weekday_mean"),
        F.count_if(worn & indoor & sedentary).alias("_indoor_sedentary"),
        F.count_if(worn & outdoor).alias("_outdoor_active"),
        F.count_if(worn & screen).alias("_night_screen"),
        F.count_if(worn & indoor).alias("_indoor"),
        F.count_if(worn & indoor & micro).alias("_indoor_micro"),
    ]
    return aggs


def _profile_slots() -> list[Column]:
    """Average-day slot means: 0 for a slot without worn rows, null when its rows lack enmo."""
    return [
        F.when(F.col(f"_rows_{h}") == F.lit(0), F.lit(0.0)).otherwise(F.col(f"_mean_{h}"))
        for h in range(HOURS)
    ]


def _finish(agg: DataFrame, cfg: FeatureConfig) -> DataFrame:
    """Derive the fourteen features from one aggregate row per participant."""
    slots = _profile_slots()
    l5 = least_active_window(slots, cfg.least_window)
    m10 = most_active_window(slots, cfg.most_window)
    worn_rows = F.col("_worn_rows")
    has_worn = worn_rows > F.lit(0)
    isd = F.col("_indoor_sedentary")
    oam = minutes_from_epochs(F.col("_outdoor_active"), cfg.epoch_seconds)
    ism = minutes_from_epochs(isd, cfg.epoch_seconds)
    staged = agg.select(
        "id",
        has_worn.alias("_has_worn"),
        l5.alias("L5"),
        m10.alias("M10"),
        "Night_AngleZ_Std",
        "Night_ENMO_Mean",
        "ENMO_Skewness",
        "ENMO_Kurtosis",
        (F.col("_weekend_mean") - F.col("_weekday_mean")).alias("Weekend_Activity_Diff"),
        (isd.cast("double") / worn_rows.cast("double")).alias("Indoor_Sedentary_Ratio"),
        ism.alias("Indoor_Sedentary_Minutes"),
        oam.alias("Outdoor_Active_Minutes"),
        minutes_from_epochs(F.col("_night_screen"), cfg.epoch_seconds).alias("Night_Screen_Proxy_Minutes"),
        F.when(F.col("_indoor") > F.lit(0), F.col("_indoor_micro").cast("double") / F.col("_indoor").cast("double"))
        .otherwise(F.lit(0.0))
        .alias("Gaming_Micro_Movement_Ratio"),
        (ism / (oam + F.lit(1.0))).alias("Screen_Obsession_Index"),
    )
    ra = relative_amplitude(F.col("L5"), F.col("M10"))
    out = []
    for name in SERIES_FEATURES:
        value = ra if name == "RA" else F.col(name)
        # A participant without any worn epoch keeps its row with every feature null.
        out.append(F.when(F.col("_has_worn"), value.cast("double")).alias(name))
    return staged.select("id", *out)


def series_features(series: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """All fourteen features, one row per distinct id (ids without worn epochs get nulls)."""
    e = epochs(series)
    agg = e.groupBy("id").agg(*_aggregates(cfg, F.col("worn")))
    return _finish(agg, cfg)


def rhythm_features(series: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """L5, M10, RA, night, moment and weekend features for ids with worn epochs."""
    worn = series.where(F.col("non_wear_flag") == F.lit(0.0))  # pushed down to the Parquet scan
    agg = epochs(worn).groupBy("id").agg(*_aggregates(cfg, F.lit(True)))
    return _finish(agg, cfg).select("id", *RHYTHM_FEATURES)


def behaviour_features(series: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Indoor, outdoor, night-screen and fine-movement proxies for ids with worn epochs."""
    worn = series.where(F.col("non_wear_flag") == F.lit(0.0))
    agg = epochs(worn).groupBy("id").agg(*_aggregates(cfg, F.lit(True)))
    return _finish(agg, cfg).select("id", *BEHAVIOUR_FEATURES)


def hourly_profile(series: DataFrame) -> DataFrame:
    """Average-day profile: (id, hour 0..23, mean_enmo, worn_rows), 24 rows per worn id.

    Epochs are averaged per (id, hour); the at most 24 results of a participant then become a map, from
    which every hour is read, so empty hours need no join with a grid of hours.
    """
    worn = epochs(series.where(F.col("non_wear_flag") == F.lit(0.0)))
    hours = worn.groupBy("id", F.floor("hour").cast("int").alias("slot")).agg(F.avg("enmo").alias("mean"), F.count(F.lit(1)).alias("rows"))
    agg = hours.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("slot", F.struct("mean", "rows")))).alias("found"))
    filled = agg.select("id", "found", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("hour")).withColumn("at", F.try_element_at("found", F.col("hour")))
    return filled.select(
        "id",
        "hour",
        F.when(F.col("at").isNull(), F.lit(0.0)).otherwise(F.col("at.mean")).alias("mean_enmo"),
        F.coalesce("at.rows", F.lit(0)).cast("long").alias("worn_rows"),
    )


# DuckDB statement giving the same rows as series_features(actigraphy); the
# moments are written out as population central moments, as Spark computes them.
SERIES_FEATURES_SQL = """
WITH e AS (
  SELECT id,
         coalesce(non_wear_flag = 0, false) AS worn,
         (time_of_day / 1e9) / 3600 AS hour,
         CASE WHEN isnan(enmo) THEN NULL ELSE enmo END AS enmo,
         CASE WHEN isnan(anglez) THEN NULL ELSE anglez END AS anglez,
         CASE WHEN isnan(light) THEN NULL ELSE light END AS light,
         weekday
  FROM actigraphy
),
ids AS (SELECT DISTINCT id FROM e),
w AS (SELECT * FROM e WHERE worn),
slots AS (
  SELECT i.id, h.slot,
         CASE WHEN count(w.id) = 0 THEN 0.0 ELSE avg(w.enmo) END AS m
  FROM (SELECT DISTINCT id FROM w) i
  CROSS JOIN (SELECT range AS slot FROM range(24)) h
  LEFT JOIN w ON w.id = i.id AND floor(w.hour) = h.slot
  GROUP BY i.id, h.slot
),
ring AS (
  SELECT s.id, s.slot AS start, k.k, r.m
  FROM slots s
  CROSS JOIN (SELECT range AS k FROM range(10)) k
  JOIN slots r ON r.id = s.id AND r.slot = (s.slot + k.k) % 24
),
win AS (
  SELECT id, start,
         CASE WHEN count(*) FILTER (WHERE k < 5 AND m IS NULL) > 0 THEN NULL
              ELSE sum(m) FILTER (WHERE k < 5) / 5 END AS w5,
         CASE WHEN count(*) FILTER (WHERE m IS NULL) > 0 THEN NULL
              ELSE sum(m) / 10 END AS w10
  FROM ring GROUP BY id, start
),
lm AS (SELECT id, min(w5) AS L5, max(w10) AS M10 FROM win GROUP BY id),
mom AS (
  SELECT w.id,
         count(w.enmo) AS n,
         avg(w.enmo) AS mu,
         min(w.enmo) = max(w.enmo) AS flat
  FROM w GROUP BY w.id
),
cm AS (
  SELECT w.id,
         avg(power(w.enmo - mom.mu, 2)) AS m2,
         avg(power(w.enmo - mom.mu, 3)) AS m3,
         avg(power(w.enmo - mom.mu, 4)) AS m4
  FROM w JOIN mom ON w.id = mom.id
  WHERE w.enmo IS NOT NULL AND NOT mom.flat
  GROUP BY w.id
),
agg AS (
  SELECT id,
         stddev_samp(anglez) FILTER (WHERE hour >= 22 OR hour < 6) AS Night_AngleZ_Std,
         avg(enmo) FILTER (WHERE hour >= 22 OR hour < 6) AS Night_ENMO_Mean,
         avg(enmo) FILTER (WHERE weekday IN (6, 7)) - avg(enmo) FILTER (WHERE weekday IN (1, 2, 3, 4, 5))
           AS Weekend_Activity_Diff,
         count(*) AS n_worn,
         count(*) FILTER (WHERE light >= 5 AND light < 500 AND enmo > 0.01 AND enmo < 0.2) AS isd,
         count(*) FILTER (WHERE light >= 1000 AND enmo >= 0.5) AS oa,
         count(*) FILTER (WHERE (hour >= 22 OR hour < 5) AND light > 5 AND enmo > 0.01) AS ns,
         count(*) FILTER (WHERE light >= 5 AND light < 500) AS ind,
         count(*) FILTER (WHERE light >= 5 AND light < 500 AND enmo > 0.01 AND enmo < 0.1) AS mic
  FROM w GROUP BY id
)
SELECT ids.id,
       lm.L5, lm.M10,
       CASE WHEN agg.id IS NULL THEN NULL
            WHEN lm.M10 + lm.L5 > 0 THEN (lm.M10 - lm.L5) / (lm.M10 + lm.L5) ELSE 0.0 END AS RA,
       agg.Night_AngleZ_Std, agg.Night_ENMO_Mean,
       CASE WHEN cm.m2 > 0 THEN cm.m3 / power(cm.m2, 1.5) END AS ENMO_Skewness,
       CASE WHEN cm.m2 > 0 THEN cm.m4 / (cm.m2 * cm.m2) - 3 END AS ENMO_Kurtosis,
       agg.Weekend_Activity_Diff,
       agg.isd / agg.n_worn AS Indoor_Sedentary_Ratio,
       agg.isd * 5.0 / 60.0 AS Indoor_Sedentary_Minutes,
       agg.oa * 5.0 / 60.0 AS Outdoor_Active_Minutes,
       agg.ns * 5.0 / 60.0 AS Night_Screen_Proxy_Minutes,
       CASE WHEN agg.id IS NULL THEN NULL WHEN agg.ind > 0 THEN agg.mic / agg.ind ELSE 0.0 END
         AS Gaming_Micro_Movement_Ratio,
       (agg.isd * 5.0 / 60.0) / (agg.oa * 5.0 / 60.0 + 1) AS Screen_Obsession_Index
FROM ids
LEFT JOIN agg ON agg.id = ids.id
LEFT JOIN lm ON lm.id = ids.id
LEFT JOIN cm ON cm.id = ids.id
"""

RHYTHM_FEATURES_SQL = (
    "SELECT id, L5, M10, RA, Night_AngleZ_Std, Night_ENMO_Mean, ENMO_Skewness, ENMO_Kurtosis, "
    "Weekend_Activity_Diff FROM (" + SERIES_FEATURES_SQL + ") WHERE id IN "
    "(SELECT id FROM actigraphy WHERE non_wear_flag = 0)"
)

BEHAVIOUR_FEATURES_SQL = (
    "SELECT id, Indoor_Sedentary_Ratio, Indoor_Sedentary_Minutes, Outdoor_Active_Minutes, "
    "Night_Screen_Proxy_Minutes, Gaming_Micro_Movement_Ratio, Screen_Obsession_Index FROM ("
    + SERIES_FEATURES_SQL
    + ") WHERE id IN (SELECT id FROM actigraphy WHERE non_wear_flag = 0)"
)

HOURLY_PROFILE_SQL = """
WITH w AS (
  SELECT id, floor((time_of_day / 1e9) / 3600) AS slot,
         CASE WHEN isnan(enmo) THEN NULL ELSE enmo END AS enmo
  FROM actigraphy WHERE non_wear_flag = 0
)
SELECT i.id, CAST(h.slot AS INTEGER) AS hour,
       CASE WHEN count(w.id) = 0 THEN 0.0 ELSE avg(w.enmo) END AS mean_enmo,
       count(w.id) AS worn_rows
FROM (SELECT DISTINCT id FROM w) i
CROSS JOIN (SELECT range AS slot FROM range(24)) h
LEFT JOIN w ON w.id = i.id AND w.slot = h.slot
GROUP BY i.id, h.slot
"""

_LABELLED_LONG = (
    "WITH b AS (" + BEHAVIOUR_FEATURES_SQL + "), "
    "j AS (SELECT b.*, s.sii FROM b JOIN subjects s ON s.id = b.id WHERE s.sii IS NOT NULL), "
    "long AS (SELECT feature, x, sii FROM (UNPIVOT j ON Indoor_Sedentary_Ratio, Indoor_Sedentary_Minutes, "
    "Outdoor_Active_Minutes, Night_Screen_Proxy_Minutes, Gaming_Micro_Movement_Ratio, Screen_Obsession_Index "
    "INTO NAME feature VALUE x) WHERE x IS NOT NULL), "
    "st AS (SELECT feature, min(x) AS lo, max(x) AS hi, count(DISTINCT x) AS nd FROM long GROUP BY feature)"
)

# DuckDB statements over the labelled behaviour features (feature-against-target tables).
BINNED_TARGET_PROFILE_SQL = _LABELLED_LONG + """
SELECT feature, bin, avg(x) AS feature_mean, avg(sii) AS sii_mean, count(*) AS rows FROM (
  SELECT l.feature, l.x, l.sii,
         CAST(CASE WHEN l.x = st.lo THEN 0
                   ELSE least(greatest(ceil((l.x - st.lo) / ((st.hi - st.lo) / 50)) - 1, 0), 49) END AS INTEGER) AS bin
  FROM long l JOIN st USING (feature) WHERE st.nd > 50
) GROUP BY feature, bin
"""

TARGET_BY_VALUE_SQL = _LABELLED_LONG + """
SELECT l.feature, l.x AS value, avg(l.sii) AS sii_mean, count(*) AS rows
FROM long l JOIN st USING (feature) WHERE st.nd <= 50 GROUP BY l.feature, l.x
"""

UNIVARIATE_TREND_SQL = _LABELLED_LONG + """,
fit AS (
  SELECT feature, min(x) AS lo, max(x) AS hi,
         coalesce(regr_slope(sii, x), 0.0) AS slope,
         CASE WHEN regr_slope(sii, x) IS NULL THEN avg(sii) ELSE regr_intercept(sii, x) END AS intercept
  FROM long GROUP BY feature
)
SELECT feature, CAST(p.range AS INTEGER) AS point, lo + p.range * (hi - lo) / 99 AS x,
       intercept + slope * (lo + p.range * (hi - lo) / 99) AS fitted, slope, intercept
FROM fit CROSS JOIN range(100) p
"""


def wear_days(series: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per participant and relative day: epochs, worn epochs, worn hours and mean worn movement.

    Shows whether a recording covers enough worn time for the daily-rhythm
    features to mean something. One aggregate keyed by (id, day), partial per task.
    """
    worn = F.coalesce(F.col("non_wear_flag") == F.lit(0.0), F.lit(False))
    enmo = missing_to_null("enmo")
    return series.groupBy("id", F.col("relative_date_pciat").alias("day")).agg(
        F.count(F.lit(1)).alias("epochs"),
        F.count_if(worn).alias("worn_epochs"),
        (F.count_if(worn).cast("double") * F.lit(cfg.epoch_seconds) / F.lit(3600.0)).alias("worn_hours"),
        F.avg(F.when(worn, enmo)).alias("worn_mean_enmo"),
    )


WEAR_DAYS_SQL = """
SELECT id, relative_date_pciat AS day, count(*) AS epochs,
       count(*) FILTER (WHERE non_wear_flag = 0) AS worn_epochs,
       count(*) FILTER (WHERE non_wear_flag = 0) * 5.0 / 3600.0 AS worn_hours,
       avg(CASE WHEN isnan(enmo) THEN NULL ELSE enmo END) FILTER (WHERE non_wear_flag = 0) AS worn_mean_enmo
FROM actigraphy GROUP BY id, relative_date_pciat
"""

FEATURE_TARGET_CORRELATION_SQL = _LABELLED_LONG + """,
r AS (
  SELECT feature, x, sii,
         rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY feature ORDER BY sii) + (count(*) OVER (PARTITION BY feature, sii) - 1) / 2.0 AS ry
  FROM long
)
SELECT feature, count(*) AS rows, corr(x, sii) AS pearson, corr(rx, ry) AS spearman FROM r GROUP BY feature
"""
