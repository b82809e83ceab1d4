"""contrail: batch and streaming ingestion and analytics jobs on Apache Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions grouped by role:

* ``contrail.sources``   readers and writers: Parquet tables, JDBC, HTTP, catalog sinks
* ``contrail.functions`` column expressions (UTC time arithmetic, text rendering, JSON checks)
* ``contrail.operators`` reusable relational, nested-data, graph and skew-handling operators
* ``contrail.plans``     the analytical and loading jobs built from those operators
* ``contrail.streaming`` Structured Streaming versions of the incremental jobs

Every job takes a ``SparkSession`` (or DataFrames) and returns a lazy DataFrame, so the
caller decides when and where it runs.
"""

__version__ = "0.1.0"
