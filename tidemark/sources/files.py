"""Text and CSV sources: bounded files and landing folders read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

READING_SCHEMA = "id STRING, timestamp BIGINT, temperature DOUBLE"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), numbered from 0 (``seq``) through all files in order of their paths.

    Rows of a file block stay together and in order within a task, so a line's
    number is its place in its block plus the lines of all earlier blocks.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"))
    blocks = lines.groupBy("_file", "_start").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_start", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return lines.join(blocks, ["_file", "_start"]).select(
        "value", (F.col("_before") + F.col("_row") - F.col("_first")).alias("seq"))


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of the files landing in ``folder``, as an unbounded stream."""
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(folder)


def csv_table(
    spark: SparkSession,
    path: str,
    schema: str = READING_SCHEMA,
    name: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Headerless CSV with a declared schema, optionally registered as ``name``.

    ``strict`` fails on malformed lines; otherwise they become nulls.
    """
    reader = spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST" if strict else "PERMISSIVE")
    reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    df = reader.csv(path)
    if name:
        df.createOrReplaceTempView(name)
    return df


def parse_readings(lines: DataFrame, column: str = "value", strict: bool = True) -> DataFrame:
    """Split CSV lines ``id,timestamp,temperature`` into typed columns.

    Extra fields are ignored.  With ``strict`` a missing field or bad number
    fails the query (ANSI casts); otherwise the row gets nulls.
    """
    parts = F.split(F.col(column), ",", -1)
    if strict:
        id_, ts, temp = parts[0], parts[1].cast("bigint"), F.trim(parts[2]).cast("double")
    else:
        id_ = F.get(parts, 0)
        ts = F.get(parts, 1).try_cast("bigint")
        temp = F.trim(F.get(parts, 2)).try_cast("double")
    keep = [c for c in lines.columns if c != column]
    return lines.select(*keep, id_.alias("id"), ts.alias("timestamp"), temp.alias("temperature"))
