"""Named jobs over a folder of Parquet tables.

Every job takes ``(spark, folder)`` plus keyword parameters, reads the tables
it needs from ``folder`` and returns a DataFrame.  Jobs that write (sinks,
streams) keep their files in a fresh folder under ``spark.checkpoint.dir``
and return what they wrote, read back.
"""
