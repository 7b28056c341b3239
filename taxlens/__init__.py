"""taxlens: Spark jobs for tax-administration records.

The package turns raw receipt lines, purchase invoices, monthly tax reports,
registry versions, audit outcomes and analysis requests into clean tables,
per-taxpayer feature tables, peer clusters, time-series anomaly scores and
audit-risk rankings. Every job is a DataFrame plan executed by Spark.

Layout:

* ``functions``  column expressions (id and code normalisation, period flags)
* ``sources``    typed readers and writers (Parquet, CSV, JSON, JDBC, requests)
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming jobs over arriving receipts and reports
"""

__version__ = "0.1.0"
