"""clickfeed: clickstream extraction and contract-checked record feeds on Spark.

The package turns raw web-hit logs into purchase rows, visits and reports, and
reshapes company, rating, order, listing and stock files into JSON extracts,
keyed tables and framed, contract-checked messages.  Every job is a Spark plan
built from DataFrame operations, so the same code runs on a laptop and on a
cluster.

Layout:
  functions/  Column -> Column expressions (parsing rules of the feeds)
  sources/    readers and writers (TSV, CSV, JSON, parquet, topic sinks)
  operators/  DataFrame -> DataFrame building blocks (ordering, dedup, visits,
              messages, upserts, components, item sets, sketches)
  plans/      the jobs and reports, each a function of (spark, data_dir)
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
