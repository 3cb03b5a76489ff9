"""strata: feature engineering, customer segmentation and batch scoring on Spark.

The package is organised by role:

* ``sources``   - typed scans, sinks, catalog registration and the retail ingest job.
* ``functions`` - column expressions (scalar features) built from Spark built-ins.
* ``operators`` - DataFrame-to-DataFrame operators: cleaning, joins (including the
  point-in-time lookup), window features, profiling statistics, encoders, factor
  analysis, clustering, feature tables and models.
* ``plans``     - the end-to-end jobs (retail, credit, trips, wine, passengers,
  churn, scans), each a function of ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming jobs that keep feature tables current.
"""

__version__ = "0.1.0"
