"""Reusable column expressions, all built from ``pyspark.sql.functions``."""
