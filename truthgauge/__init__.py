"""truthgauge: check model-generated prices and reviews against ground truth with Spark.

The package turns raw language-model replies into run-tracked tables, cleans their
numeric series and free-text ratings, and reports accuracy, bias, trend, variance
suppression, drift, outliers and normality, with quality gates and an audit log.

Layout:
    sources    reading and writing tables (parquet snapshots, CSV sheets)
    functions  column expressions (rating and price parsing, months, rounding, normal law)
    operators  reusable DataFrame operators (latest write per key, global order,
               histograms, box statistics, normality tests)
    plans      the reports and jobs, each a function of DataFrames or of a table folder
    streaming  Structured Streaming versions of the ingest and monitoring jobs
"""

__version__ = "0.1.0"
