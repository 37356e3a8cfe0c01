"""tablestats: distributed table and text analytics written with Spark's DataFrame API.

Sub-packages:

* ``functions`` -- column expressions shared by the operators (name quoting, tokenizers,
  shingles, MD5-based hashing, chi-square tail probability, date parsing).
* ``sources`` -- readers for text files, whole documents and CSV files, plus the shared
  work folder used for written tables and checkpoints.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks: table operations, grouped
  statistics, outcome rates and tests, text counts, document similarity, clustering,
  change-feed merges and classifiers.
* ``plans`` -- named analyses over concrete tables, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming jobs for arriving lines, documents and updates.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
