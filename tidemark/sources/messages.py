"""Topic messages: decoding CSV readings, with a quarantine for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.strings import java_split

# Declared schema of a parsed reading.
READING_FIELDS = "id STRING, timestamp BIGINT, temperature DOUBLE"
INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_NUMBERS = ("NaN", "Infinity", "-Infinity")


def _checks(value: Column):
    fields = java_split(value, ",")
    ts_text = F.get(fields, 1)
    temp_text = F.trim(F.get(fields, 2))
    ts = F.when(F.regexp_like(ts_text, F.lit(INTEGER)), ts_text.try_cast("bigint"))
    temp_ok = F.regexp_like(temp_text, F.lit(DECIMAL)) | temp_text.isin(*SPECIAL_NUMBERS)
    temp = F.when(temp_ok, temp_text.try_cast("double"))
    reason = (
        F.when(value.isNull() | (value == ""), "empty")
        .when(F.size(fields) < 3, "fields")
        .when(ts.isNull(), "timestamp")
        .when(temp.isNull(), "temperature")
    )
    return fields, ts, temp, reason


def check_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_reason`` (null when the message parses) and the parsed fields."""
    fields, ts, temp, reason = _checks(F.col(value))
    return messages.select(
        "*",
        F.get(fields, 0).alias("_id"),
        ts.alias("_timestamp"),
        temp.alias("_temperature"),
        reason.alias("_reason"),
    )


def parse_messages(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Well-formed messages as typed readings ``(*keep, id, timestamp, temperature)``.

    Fields are the comma-separated pieces with trailing empty pieces dropped;
    the id is kept exactly, the timestamp must be a plain signed integer and
    the temperature a decimal number (or NaN/Infinity), spaces around it
    ignored.  Extra fields are ignored.
    """
    checked = check_messages(messages, value)
    return checked.where(F.col("_reason").isNull()).select(
        *keep,
        F.col("_id").alias("id"),
        F.col("_timestamp").alias("timestamp"),
        F.col("_temperature").alias("temperature"),
    )


def quarantine_messages(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Rejected messages with the first rule they break (``empty``, ``fields``, ``timestamp``, ``temperature``)."""
    checked = check_messages(messages, value)
    return checked.where(F.col("_reason").isNotNull()).select(*keep, value, F.col("_reason").alias("reason"))


def decode_topic_strings(records: DataFrame) -> DataFrame:
    """Rows of a topic reader (binary key and value) as strings, keeping position columns."""
    cols = [F.col(c) for c in records.columns if c not in ("key", "value")]
    return records.select(*cols, F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def topic_csv_source(records: DataFrame, schema: str = READING_FIELDS) -> DataFrame:
    """A topic of CSV messages as a typed table (lenient: unparsable fields become null)."""
    decoded = decode_topic_strings(records) if dict(records.dtypes).get("value") == "binary" else records
    return decoded.select("*", F.from_csv(F.col("value"), schema).alias("_r")).select(
        *[c for c in decoded.columns], "_r.*"
    )
