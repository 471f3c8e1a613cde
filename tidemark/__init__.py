"""tidemark: keyed time-series and change-log analytics on Spark.

Operators are plain functions over DataFrames (batch or streaming) with
column names as parameters.  Named jobs that read a folder of Parquet tables
live in ``tidemark.plans``; continuous jobs live in ``tidemark.streaming``.
"""

__version__ = "0.1.0"
