"""starmart: turn raw travel-arrivals sources into a checked Parquet star schema on Spark.

Layers:

* ``starmart.functions`` -- Column expressions (missing values, SAS dates, calendar parts, keys).
* ``starmart.operators`` -- generic DataFrame -> DataFrame operators (cleaning, profiling,
  quality checks, joins, approximate aggregates, graph algorithms).
* ``starmart.sources`` -- declared schemas, readers and the Parquet table sink.
* ``starmart.model`` -- the arrivals warehouse: source cleaners, dimensions, roll-ups, the fact
  and the load pipelines.
* ``starmart.streaming`` -- Structured Streaming versions of the arrivals loads.
* ``starmart.plans`` -- ready-made queries, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
