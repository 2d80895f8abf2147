"""circadia: wearable-sensor features and ordinal severity models on Spark.

The package turns 5-second wrist-sensor epochs and wide, sparse participant
tables into per-participant features, cleaned design matrices, cross-fitted
models and scored predictions of an ordinal severity band (0..3).

Layout:
    sources    readers and writers (Parquet, CSV, JSON score store, model store)
    functions  Column -> Column helpers (hour of day, class cuts, confidences)
    operators  DataFrame -> DataFrame building blocks (features, profiling,
               cleaning, joins, metrics, folds, ensembles)
    ml         MLlib model fitting, cross-fitting, stacking and scoring
    plans      end-to-end jobs taking input and output paths
    streaming  Structured Streaming versions of the sensor jobs
"""

__version__ = "0.1.0"
