"""The five models: delivery time, high-value customer, segments, rider rating
and review sentiment. Each fits a ``pyspark.ml`` PipelineModel whose first stage
is SQL with the fitted constants written in, so saving and loading uses Spark's
own model persistence."""
