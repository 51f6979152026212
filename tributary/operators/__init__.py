"""Batch jobs, grouped by domain. Each is a function of DataFrames."""
