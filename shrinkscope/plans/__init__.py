"""Runnable jobs: each reads the landed tables from a base folder and returns a DataFrame.

Every job has the signature ``job(spark, base_dir) -> DataFrame`` and only
builds the plan; the caller decides how to act on it (write, show,
collect a small result).
"""
