"""Topic sinks: reading texts as messages, to a broker or to a message folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.strings import double_text


def reading_text(id_: Column, timestamp: Column, temperature: Column) -> Column:
    """``SensorReading(<id>,<timestamp>,<temperature>)``."""
    return F.concat(
        F.lit("SensorReading("), id_, F.lit(","), timestamp.cast("string"), F.lit(","), double_text(temperature), F.lit(")")
    )


def reading_messages(df: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One keyless message per reading, its value the reading text."""
    return df.select(
        *keep,
        F.lit(None).cast("string").alias("msg_key"),
        reading_text(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("value"),
    )


def csv_messages(df: DataFrame, columns: tuple[str, ...] = ("id", "temperature"), keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One CSV message per row: strings as stored (quoted when needed), doubles in shortest form."""
    texts = []
    for c in columns:
        col = F.col(c)
        dtype = dict(df.dtypes)[c]
        if dtype in ("double", "float"):
            texts.append(F.coalesce(double_text(col), F.lit("")))
        else:
            s = col.cast("string")
            needs_quotes = F.regexp_like(s, F.lit('[",\\r\\n]'))
            quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
            texts.append(F.coalesce(F.when(needs_quotes, quoted).otherwise(s), F.lit("")))
    return df.select(*keep, F.concat_ws(",", *texts).alias("value"))


def publish(messages: DataFrame, topic: str, servers: str, key: str = "msg_key", value: str = "value") -> None:
    """Send messages to a broker topic through the Kafka data source."""
    out = messages.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def publish_to_folder(messages: DataFrame, path: str, topic: str) -> None:
    """Append messages to a folder laid out as a topic (Parquet, one partition column)."""
    messages.withColumn("topic", F.lit(topic)).write.mode("append").partitionBy("topic").parquet(path)
