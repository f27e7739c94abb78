"""vitalframe: public-health analytics as lazy Spark DataFrame jobs.

Layout:
  functions/  Column -> Column building blocks (numeric grammar, text repair, code tables)
  sources/    table readers with declared schemas, registry-driven scans, sinks
  operators/  reusable DataFrame operators (latest-per-group, percentile ranks, shares, upsert...)
  plans/      the analytic jobs, each a function of (spark, tables_dir) returning a DataFrame
  streaming/  incremental jobs over landed feeds (Structured Streaming + foreachBatch)
"""

__version__ = "0.1.0"
