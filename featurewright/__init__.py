"""featurewright: feature engineering, training-set assembly and model jobs on Spark.

The package is organised by what a piece of code takes and returns:

* ``functions``  -- ``Column -> Column`` helpers (time bucketing, parsing, hashing).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks (dedup, windowed
  features, lookups, profiling, splits, encoders, metrics).
* ``sources``    -- readers and writers (declared schemas, catalog tables,
  partitioned scans, binary files, keyed feature tables).
* ``models``     -- training, tuning, model storage and the run/registry logs.
* ``streaming``  -- Structured Streaming jobs (feature upserts, watermarked counts).
* ``plans``      -- the end-user jobs; each takes ``(spark, data_dir)`` and
  returns a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "models", "streaming", "plans"]
