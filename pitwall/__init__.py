"""pitwall: an incremental lakehouse for motor-racing results on Apache Spark.

The package loads dated deliveries of a racing results feed into typed, partitioned Parquet
tables (the *processed* layer), keeps reporting tables current (the *presentation* layer) and
answers analytical questions over them -- all as Spark DataFrame plans.

Sub-packages:

* ``pitwall.sources``   -- feed declarations and readers for landing folders and Parquet stores.
* ``pitwall.functions`` -- column expressions shared by the jobs (missing markers, names, times).
* ``pitwall.operators`` -- table lifecycle (overwrite, partition replace, upsert) and generic
  DataFrame operators (latest version per key, ranking, lower median).
* ``pitwall.plans``     -- the jobs and queries: ingestion, reports, dominance, audits, analytics.
* ``pitwall.streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
