"""File sinks: headerless CSV folders and resumable streaming copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "escape": '"',
}
# Quoted line breaks belong to their field; only a bare empty field is null, a quoted one is empty text.
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": "true", "nullValue": "\0", "mode": "FAILFAST"}


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as headerless CSV files; text is written exactly (no trimming)."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by :func:`csv_sink` back with ``schema``."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def store_apart(df: DataFrame, reason: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` once to ``path`` and read it back as accepted and rejected rows.

    Rows with a non-null ``reason`` are rejected.  They stay in the folder
    ``outcome=rejected`` for inspection and replay.
    """
    outcome = F.when(F.col(reason).isNull(), "accepted").otherwise("rejected")
    df.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    schema = StructType([*df.schema.fields, StructField("outcome", StringType())])
    rows = df.sparkSession.read.schema(schema).parquet(path)
    return tuple(rows.where(F.col("outcome") == name).drop("outcome") for name in ("accepted", "rejected"))


def resumable_sink(
    stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append a stream to a folder with durable progress.

    The file sink records each batch in its metadata log after its files are
    written, and readers of the folder use that log, so files of a batch
    that did not finish are never read and a replayed batch is not repeated.
    ``partition_by`` gives each value of these columns its own subfolder.
    """
    writer = stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.partitionBy(*partition_by) if partition_by else writer
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
