"""Preparing text for language-model training: extraction, deduplication, filtering, encoding, storage.

Every operator takes DataFrames and returns DataFrames, and the heavy work runs in Spark tasks.
Files that several executors share go to the folder named by ``spark.checkpoint.dir``.
"""
