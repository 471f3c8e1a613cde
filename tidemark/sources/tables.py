"""Named Parquet tables in a folder, and the typed views the jobs start from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

READING_COLUMNS = ["seq", "id", "timestamp", "temperature", "channel", "clock"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sensor readings in arrival order (``seq``), exact copies included."""
    return read_table(spark, folder, "readings")


def distinct_readings(spark: SparkSession, folder: str, *columns: str, where: Column | None = None) -> DataFrame:
    """Readings with exact copies removed, limited to ``columns`` (``seq`` always kept).

    Rows sharing a ``seq`` are equal, so ``where`` is applied first (and
    reaches the Parquet scan), then ``distinct`` drops the copies.
    """
    cols = list(columns) or READING_COLUMNS
    if "seq" not in cols:
        cols = ["seq", *cols]
    rows = readings(spark, folder)
    if where is not None:
        rows = rows.where(where)
    return rows.select(*cols).distinct()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream: ``<name>.parquet``, a file or a folder of part files, and later ``<name>-*.parquet``.

    Files are taken in modification order, ``max_files_per_trigger`` per
    micro-batch.  The schema comes from ``<name>.parquet``, so nothing is
    inferred per batch.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")
