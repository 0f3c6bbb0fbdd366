"""Runnable jobs. Each public ``*(spark, data_dir)`` function reads the raw
tables of one data folder and returns a DataFrame; DataFrame-level building
blocks sit beside them so other jobs can reuse them on tables they already have."""
