"""Explicit schemas of the inputs whose shape is known in advance."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# One row per 5-second sensor epoch of a participant. ``id`` is text: ids such
# as '00012345' must keep their leading zeros.
SERIES_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("step", LongType()),
        StructField("enmo", DoubleType()),
        StructField("anglez", DoubleType()),
        StructField("non_wear_flag", DoubleType()),
        StructField("light", DoubleType()),
        StructField("battery_voltage", DoubleType()),
        StructField("time_of_day", LongType()),
        StructField("weekday", IntegerType()),
        StructField("quarter", IntegerType()),
        StructField("relative_date_pciat", IntegerType()),
    ]
)

SERIES_COLUMNS = [f.name for f in SERIES_SCHEMA.fields]

# Names of the fourteen per-participant sensor features, in output order.
RHYTHM_FEATURES = [
    "L5",
    "M10",
    "RA",
    "Night_AngleZ_Std",
    "Night_ENMO_Mean",
    "ENMO_Skewness",
    "ENMO_Kurtosis",
    "Weekend_Activity_Diff",
]
BEHAVIOUR_FEATURES = [
    "Indoor_Sedentary_Ratio",
    "Indoor_Sedentary_Minutes",
    "Outdoor_Active_Minutes",
    "Night_Screen_Proxy_Minutes",
    "Gaming_Micro_Movement_Ratio",
    "Screen_Obsession_Index",
]
SERIES_FEATURES = RHYTHM_FEATURES + BEHAVIOUR_FEATURES

DICTIONARY_SCHEMA = StructType(
    [
        StructField("Instrument", StringType()),
        StructField("Field", StringType()),
        StructField("Description", StringType()),
        StructField("Type", StringType()),
    ]
)
