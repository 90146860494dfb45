"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Jobs that maintain tables write them under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they stored, read back.
"""
