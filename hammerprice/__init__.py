"""hammerprice: used-vehicle auction analytics on Spark.

The package turns raw auction feeds and stored listing pages into clean tables and
computes market statistics, bid caps, budgeted purchase lists, win probabilities,
profiles, segments and price models, all as Spark DataFrame jobs.

Layout:
  sources/    readers and writers (tables, load files, JSON records, zone sinks)
  functions/  reusable Column expressions (text keys, numbers, dates, quantiles)
  operators/  DataFrame -> DataFrame jobs grouped by domain
  plans/      end-to-end jobs of (spark, root) that read tables and run operators
  streaming/  Structured Streaming versions of the ingest and name jobs
"""

__version__ = "0.1.0"
