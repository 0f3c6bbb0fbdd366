"""courierlens: delivery analytics on Spark.

Turns raw tables of an on-demand delivery service (orders, customers, riders,
reviews, ETA quote requests) into business KPIs, feature tables, trained and
evaluated models, bulk scores and streaming score tables. Everything is
DataFrame in, DataFrame out, planned by Catalyst; fitted state lives in
``pyspark.ml`` pipeline models so it saves and loads with Spark's own
persistence.

Sub-packages:

* ``sources``   declared schemas, readers and ingest jobs
* ``functions`` reusable column expressions (labels, checks, formatting)
* ``operators`` DataFrame operators: dedupe, features, splits, text, metrics
* ``ml``        the five models: fit, save, load, score
* ``plans``     runnable jobs of ``(spark, data_dir)`` returning a DataFrame
* ``streaming`` Structured Streaming versions of scoring and order upkeep
"""

__version__ = "0.1.0"
