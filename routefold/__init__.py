"""routefold: service-routing change data and endpoint traffic analytics on Apache Spark.

The package turns container lifecycle feeds, versioned CSV route files and key-value
catalog logs into ordered route change logs, folds those logs into current and
historical host-to-endpoint tables, and analyses proxy request logs (error ratios,
high-dynamic-range latency histograms, outliers, rolling windows, sessions, quotas).

Every operator is a plain function from DataFrames to DataFrames; Spark plans and runs
the work. Sub-packages:

- ``sources``    readers and decoders for the input tables
- ``functions``  Column-level expressions (URL parsing, env parsing, histogram bins)
- ``operators``  DataFrame-level operators (folds, joins, windows, aggregates)
- ``plans``      named end-to-end jobs ``(spark, data_dir) -> DataFrame`` plus writers
- ``streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
